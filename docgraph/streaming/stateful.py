"""Stateful streaming operators over message feeds.

* :class:`DistinctMessages` keeps each message once, however late its first delivery is. Copies carry
  the same broker timestamp, so only messages of a batch's own span of time are looked up.
* :func:`review_stats_updates` and :func:`reviewer_count_updates` keep running per-product
  review statistics; their update-mode output is written per batch into a table keyed by asin.
* :func:`daily_review_windows` counts reviews per product and UTC day of review in event-time
  windows; the watermark closes windows and drops reviews that arrive after their window closed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docgraph.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA, REVIEWS_FEED
from docgraph.session import path_exists
from docgraph.sources.decode import valid_records
from docgraph.sources.messages import MESSAGE_KEY, distinct_messages


class DistinctMessages:
    """A table of messages that takes each (topic, partition, offset) once, batch by batch.

    The table itself is the memory of what has been seen, so a stream keeps no state for it, and a
    late message is told from a late copy. A retried batch overwrites its own folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def messages(self) -> DataFrame:
        schema = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("batch", T.LongType())])
        if not path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.folder)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        arrived = distinct_messages(batch.select(*MESSAGE_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            first, last = arrived.agg(F.min("timestamp"), F.max("timestamp")).select(
                *[F.unix_micros(F.col(f"{f}(timestamp)")) for f in ("min", "max")]).first()
            time = lambda micros: F.timestamp_micros(F.lit(micros).cast("long"))
            seen = self.messages().where((F.col("batch") != batch_id) & F.col("timestamp").between(time(first), time(last)))
            new = arrived.join(seen.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
            new.write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}")
        finally:
            arrived.unpersist()


def review_stats_updates(messages: DataFrame) -> DataFrame:
    """Running per-asin totals of distinct messages: reviews, rated reviews, rating sum, first and last
    review time."""
    reviews = valid_records(messages, REVIEWS_FEED)
    return reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("overall").alias("rated"),
        F.sum("overall").alias("rating_sum"),
        F.min("unixReviewTime").alias("first_time"), F.max("unixReviewTime").alias("last_time"))


def reviewer_count_updates(messages: DataFrame) -> DataFrame:
    """Running number of distinct reviewers per asin (state: the distinct (asin, reviewer) pairs)."""
    pairs = valid_records(messages, REVIEWS_FEED).dropDuplicates(["asin", "reviewerID"])
    return pairs.groupBy("asin").agg(F.count(F.lit(1)).alias("reviewers"))


def daily_review_windows(messages: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Reviews per (asin, UTC day of review) emitted when the watermark closes the day.

    One watermark, on review time, serves both the de-duplication of redelivered messages
    (copies carry the same review time) and the closing of the daily windows.
    """
    reviews = (valid_records(messages, REVIEWS_FEED)
               .withColumn("review_time", F.timestamp_seconds("unixReviewTime"))
               .where(F.col("review_time").isNotNull())
               .withWatermark("review_time", lateness)
               .dropDuplicatesWithinWatermark(["partition", "offset"]))
    windowed = (reviews.groupBy(F.window("review_time", "1 day"), "asin")
                .agg(F.count(F.lit(1)).alias("reviews")))
    return windowed.select("asin", F.to_date(F.col("window.start")).alias("day"),
                           F.col("window.start").alias("window_start"),
                           F.col("window.end").alias("window_end"), "reviews")


class KeyedUpdates:
    """A table keyed by one column, updated per micro-batch.

    Each batch's update rows go to their own folder (a retried batch overwrites it); readers
    take the newest row per key.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.key = key

    def write(self, updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}")

    def current(self) -> DataFrame:
        rows = self.spark.read.parquet(self.folder)
        values = [c for c in rows.columns if c not in (self.key, "batch")]
        return (rows.groupBy(self.key).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
                .select(self.key, "_v.*"))


def item_review_counts(stats: DataFrame, reviewers: DataFrame) -> DataFrame:
    """The final per-asin statistics from the two keyed tables."""
    joined = stats.join(reviewers, "asin", "left")
    return joined.select(
        "asin", "reviews", F.coalesce(F.col("reviewers"), F.lit(0)).alias("reviewers"), "rated",
        (F.col("rating_sum") / F.col("rated")).alias("avg_rating"),
        F.timestamp_seconds("first_time").alias("first_review"),
        F.timestamp_seconds("last_time").alias("last_review"))
