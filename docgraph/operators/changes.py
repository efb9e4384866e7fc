"""Change logs: the records that change a key's current value, in message order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def change_log(records: DataFrame, key: str, value: str, old: str, new: str,
               block: int = 1 << 16) -> DataFrame:
    """Records whose value differs from the previous non-null value of the same key.

    A key can carry a large share of all records, so its history is not sorted in one task:
    records are cut into blocks of offsets, the previous value is found inside each
    (key, block), and the first record of a block takes the last value of the key's previous
    block from a small table with one row per (key, block).
    """
    carried = (records.where(F.col(value).isNotNull()).select(key, "partition", "offset", value)
               .withColumn("_block", F.floor(F.col("offset") / F.lit(block))))
    within = Window.partitionBy(key, "_block").orderBy("offset", "partition")
    stepped = carried.withColumn("_prev", F.lag(value).over(within))
    last = (carried.groupBy(key, "_block")
            .agg(F.max_by(value, F.struct("offset", "partition")).alias("_last")))
    before = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_block")))
    joined = stepped.join(before.select(key, "_block", "_carry"), [key, "_block"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    changed = joined.where(prev.isNull() | (prev != F.col(value)))
    return changed.select(key, "partition", "offset", prev.alias(old), F.col(value).alias(new))
