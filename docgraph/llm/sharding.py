"""Sharding a corpus so that every shard has the mixture of the whole.

Rows are shuffled within their source by a seeded hash and ranked. A row's rank, less a shift
between 0 and 1 that is hashed from the source's name, divided by the source's size is its place in
the mixture: sorting all rows by that fraction interleaves the sources in proportion, and cutting
the sorted order into equal runs gives the shards. The shifts spread sources of few rows, which
would otherwise all have the same fractions.

No source and no shard is ever sorted in one task: ranks are counted inside small hash buckets and
shifted by the sizes of the buckets before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docgraph.llm.tables import read_table, without_columns

SHARDS = 16

#: Twice the number of different shifts; a shift is an odd number of parts of it.
SHIFT_PARTS = 1 << 17


def interleave_into_shards(rows: DataFrame, key: str, source: str, shards: int = SHARDS,
                           seed: int = 17, buckets: int = 4096) -> DataFrame:
    """The rows with ``shard`` (0 to shards - 1) and ``slot`` (place in the shard, gapless from 0).

    Shard sizes differ by one row at most. A source's rows per shard are in proportion, up to rounding
    at both cuts and the chance by which sources of few rows fall on either side of them. Rows without a source form a source of their own. Repeated rows each get a slot;
    rows that share a key are ordered by their content. Input columns named ``shard`` or ``slot``
    are replaced. An empty table gives an empty result. The whole row travels through two
    shuffles, so pass only the columns that the result needs.
    """
    hashable = [F.col(f"`{c}`") for c, kind in rows.dtypes if "map<" not in kind and kind != "variant"]
    spread = F.xxhash64(F.lit(seed), F.col(key))
    placed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in without_columns(rows, "shard", "slot").columns]).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("stratum"),
        spread.alias("spread"), F.xxhash64(*hashable).alias("tie"),
        F.pmod(spread, F.lit(buckets)).alias("bucket"))

    in_stratum = Window.partitionBy("stratum")
    runs = placed.groupBy("stratum", "bucket").agg(F.count(F.lit(1)).alias("n")).select(
        "stratum", "bucket", F.sum("n").over(in_stratum).alias("size"),
        (F.sum("n").over(in_stratum.orderBy("bucket")) - F.col("n")).alias("before"),
        (2 * F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(SHIFT_PARTS // 2)) + 1).alias("shift"))
    in_run = Window.partitionBy("stratum", "bucket").orderBy("spread", "tie")
    ranked = placed.join(runs, ["stratum", "bucket"]).withColumn(
        "rank", F.col("before") + F.row_number().over(in_run))

    # A row's block is its fraction in units of 1/buckets.
    ranked = ranked.select("row", "stratum", "spread", "tie",
                           ((F.col("rank") * SHIFT_PARTS - F.col("shift")) / (F.col("size") * SHIFT_PARTS)).alias("fraction"),
                           F.expr(_block("rank", buckets)).alias("block"))
    in_block = Window.partitionBy("block").orderBy("fraction", "stratum", "spread", "tie")
    position = F.col("ahead") + F.row_number().over(in_block) - 1
    placed_rows = ranked.join(_block_offsets(runs, buckets), "block").select(
        "row", "total", position.alias("position"), F.lit(shards).cast("long").alias("shards"))
    return placed_rows.withColumn("shard", F.expr("position * shards div total")).select(
        "row.*", F.col("shard").cast("int").alias("shard"),
        F.expr("position - (shard * total + shards - 1) div shards").alias("slot"))


def _block(rank: str, buckets: int) -> str:
    return f"({rank} * {SHIFT_PARTS} - shift) * {buckets} div (size * {SHIFT_PARTS})"


def _block_offsets(runs: DataFrame, buckets: int) -> DataFrame:
    """Rows ahead of each block of fractions, from the sources' sizes alone.

    A source with fewer rows than there are blocks adds one row per rank, a larger one adds one row
    per block, so this never makes more rows than the corpus has.
    """
    upto = f"(size * {SHIFT_PARTS} * {{}} + shift * {buckets} - 1) div {SHIFT_PARTS * buckets}"
    steps = runs.groupBy("stratum").agg(F.first("size").alias("size"), F.first("shift").alias("shift")).select(
        "size", "shift", F.explode(F.sequence(F.lit(1).cast("long"),
                                     F.least("size", F.lit(buckets)))).alias("i"))
    small = F.col("size") < buckets
    blocks = steps.select(
        F.when(small, F.expr(_block("i", buckets))).otherwise(F.col("i") - 1).alias("block"),
        F.when(small, F.lit(1)).otherwise(F.expr(f"{upto.format('i')} - {upto.format('(i - 1)')}")).alias("n"))
    every = Window.partitionBy(F.lit(0))
    return blocks.groupBy("block").agg(F.sum("n").alias("n")).select(
        "block", F.sum("n").over(every).alias("total"),
        (F.sum("n").over(every.orderBy("block")) - F.col("n")).alias("ahead"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, with its size and checksum, to lay out training files.

    A document's size is its text's UTF-8 length plus one separator byte; a null text has no bytes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return interleave_into_shards(docs, "doc_id", "source").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
