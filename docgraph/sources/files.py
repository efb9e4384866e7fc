"""Documents from JSON-lines files (plain or gzip), as message rows with a line order.

Each line is one document. Lines get their order where they are read, before any shuffle:
files in path order, then lines in file order. The order becomes the message ``offset``
(partition 0), so newest-wins resolution treats a later line as a newer record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_document_lines(spark: SparkSession, paths: list[str], topic: str) -> DataFrame:
    """Message rows (topic, partition, offset, timestamp, value) for the non-blank lines.

    ``monotonically_increasing_id`` numbers lines within a read partition, and a file block lies
    in one read partition; blocks are ordered by (file, block start), and a small table of block
    sizes turns those into global line numbers.
    """
    lines = (spark.read.text(paths)
             .select("value", F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("row")))
    blocks = lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"),
                                                 F.min("row").alias("first_row"))
    order = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file block: the running sum runs over a table the size of the file listing.
    bases = blocks.withColumn("base", F.coalesce(F.sum("n").over(order), F.lit(0)))
    numbered = lines.join(bases.select("file", "block", "base", "first_row"), ["file", "block"])
    offset = F.col("base") + F.col("row") - F.col("first_row")
    return (numbered.where(F.trim("value") != "")
            .select(F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
                    offset.cast("long").alias("offset"),
                    F.lit(None).cast("timestamp").alias("timestamp"), "value"))
