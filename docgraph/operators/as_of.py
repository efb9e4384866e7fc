"""As-of lookups: the value that was current at each row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def value_as_of(rows: DataFrame, changes: DataFrame, key: str, time: str, value: str, order: list[str],
                block_seconds: int = DAY) -> DataFrame:
    """The rows with ``value``: of the key's changes up to and at the row's time, the one that is last
    in ``order``; null if there is none or the row has no time.

    ``changes`` has key, time, value and order columns. Their order may differ from that of their
    times. Time is cut into blocks: within a block of a key, changes and rows are scanned together, and
    what a block starts with comes from a small table of one row per key and block. So no key is
    sorted in one task.
    """
    block = F.floor(F.unix_micros(time) / (block_seconds * 1_000_000))
    change = F.struct(*order, F.col(value).alias("value"))
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    asked = rows.where(F.col(time).isNotNull()).select(
        F.col(key).alias("key"), F.col(time).alias("time"), block.alias("block"), row.alias("row"))
    known = changes.where(F.col(value).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("key"), F.col(time).alias("time"), block.alias("block"), change.alias("change"))
    both = known.unionByName(asked, allowMissingColumns=True)
    # A range frame takes in all changes of the row's own instant.
    so_far = Window.partitionBy("key", "block").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = both.withColumn("here", F.max("change").over(so_far)).where("row IS NOT NULL")
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = both.groupBy("key", "block").agg(F.max("change").alias("last")).select(
        "key", "block", F.max("last").over(earlier).alias("before"))
    dated = scanned.join(starts, ["key", "block"], "left").select("row.*", F.greatest("here", "before")["value"].alias(value))
    return dated.unionByName(rows.where(F.col(time).isNull()), allowMissingColumns=True)
