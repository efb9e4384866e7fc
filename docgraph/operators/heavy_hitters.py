"""Heavy hitters with bounded memory: Misra-Gries summaries merged across partitions.

Each task keeps at most ``k`` counters while it streams its Arrow batches (a batch is counted,
merged into the summary, and the summary is cut back to k counters by subtracting the (k+1)-th
largest count). Summaries are mergeable: their sum has an undercount of at most n / (k + 1) for
every key, where n is the number of rows (Agarwal et al., Mergeable Summaries, 2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docgraph.session import checkpoint_root


def misra_gries(df: DataFrame, key: str, k: int) -> DataFrame:
    """(key, estimate, rows): per-key lower-bound estimates and the rows each task read.

    Every key with true count c has estimate in [c - n/(k+1), c] after summing the rows of all
    tasks; a key missing from the output has c <= n/(k+1).
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Defined inside so the task function travels by value, without the package on workers.
        def prune(counts: pd.Series) -> pd.Series:
            if len(counts) <= k:
                return counts
            cut = counts.nlargest(k + 1).iloc[-1]
            counts = counts - cut
            return counts[counts > 0]

        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            values = batch[key].dropna()
            rows += len(values)
            summary = summary.add(values.value_counts(), fill_value=0).astype("int64")
            summary = prune(summary)
        counters = pd.DataFrame({key: summary.index.astype(str),
                                 "estimate": summary.values.astype("int64"), "rows": 0})
        # One more row per task carries the number of rows the task read.
        read = pd.DataFrame({key: [None], "estimate": [0], "rows": [rows]})
        yield pd.concat([counters, read], ignore_index=True)

    schema = T.StructType([T.StructField(key, T.StringType()),
                           T.StructField("estimate", T.LongType()),
                           T.StructField("rows", T.LongType())])
    return df.select(key).mapInPandas(summarize, schema)


def heavy_hitters(df: DataFrame, key: str, share: float, k: int) -> DataFrame:
    """Keys whose estimated count is at least ``share`` of all rows, with the estimate.

    Returns (key, estimate, total). With k counters the estimate undercounts by at most
    total / (k + 1). The rows are read once: the tasks' summaries are kept, and tell their number too.
    """
    checkpoint_root(df.sparkSession)
    parts = misra_gries(df, key, k).checkpoint(eager=True)
    total = F.lit(parts.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])
    merged = (parts.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.sum("estimate").alias("estimate")))
    return (merged.withColumn("total", total)
            .where(F.col("estimate") >= F.col("total") * F.lit(share)))
