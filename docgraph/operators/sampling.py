"""Uniform sampling without replacement within groups, reproducible from a seed.

Each row gets a pseudo-random key from a seeded hash of its identity; the k smallest keys of a
group are a uniform sample of size min(n, k). The ranking is a top-k per group, limited before
the shuffle, so a hot group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docgraph.operators.ranking import top_k_per_group


def sample_per_group(df: DataFrame, group: str, identity: list[str], k: int, seed: int) -> DataFrame:
    draw = F.xxhash64(F.lit(seed), F.col(group), *[F.col(c) for c in identity])
    keyed = df.withColumn("_draw", draw)
    order = [F.col("_draw").asc()] + [F.col(c).asc() for c in identity]
    return top_k_per_group(keyed, group, order, k, rank_name="_pick").drop("_draw", "_pick")
