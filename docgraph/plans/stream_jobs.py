"""Streaming jobs over the message feeds: de-duplication, running statistics, daily windows,
publishing clean records, stage counts of a load, and schema discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docgraph.operators.document_fields import field_history, inferred_schema
from docgraph.operators.store import GraphStore
from docgraph.plans.load_jobs import topic_stream
from docgraph.plans.product_graph import ProductGraph
from docgraph.schema import FEEDS, METADATA_EDGE_LABELS, REVIEW_EDGE_LABELS
from docgraph.session import scratch_path
from docgraph.sources.messages import TOPIC_TABLES, read_messages
from docgraph.sources.publish import clean_metadata_messages, publish_in_arrival_order, write_topic
from docgraph.streaming.job import message_file_stream
from docgraph.streaming import stateful
from docgraph.streaming.loader import GraphLoader


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _distinct_messages(spark: SparkSession, data_dir: str, topics) -> stateful.DistinctMessages:
    """The topics as one stream, each message written once."""
    root = scratch_path(spark, "distinct_messages")
    table, stream = stateful.DistinctMessages(spark, f"{root}/messages"), None
    for topic in topics:
        s = topic_stream(spark, data_dir, topic)
        stream = s if stream is None else stream.unionByName(s)
    _run_to_end(stream.writeStream.foreachBatch(table.write).option("checkpointLocation", f"{root}/_checkpoint")
                .trigger(availableNow=True).start())
    return table


def stream_dedup_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three feeds as one stream, each message once, written to a Parquet table."""
    return _distinct_messages(spark, data_dir, TOPIC_TABLES).messages().drop("batch")


def stream_item_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-product review statistics, updated per batch into tables keyed by asin.

    The distinct messages are written first and streamed from there, so late ones count too.
    """
    messages = f"{_distinct_messages(spark, data_dir, ['reviews']).folder}/*"
    root = scratch_path(spark, "item_review_counts")
    tables = []
    for name, updates in (("stats", stateful.review_stats_updates), ("reviewers", stateful.reviewer_count_updates)):
        tables.append(stateful.KeyedUpdates(spark, f"{root}/{name}", "asin"))
        _run_to_end(updates(message_file_stream(spark, messages)).writeStream.outputMode("update")
                    .foreachBatch(tables[-1].write).option("checkpointLocation", f"{root}/_checkpoint_{name}")
                    .trigger(availableNow=True).start())
    return stateful.item_review_counts(*[table.current() for table in tables])


def stream_daily_review_windows(spark: SparkSession, data_dir: str, lateness: str = "3 days") -> DataFrame:
    """Daily review counts per product from closed event-time windows.

    The review backlog is replayed in arrival order, a range of offsets per micro-batch, so
    the watermark advances as newer reviews arrive: a day's window is emitted once the
    watermark passes it, and a review arriving after its day closed is dropped.
    """
    root = scratch_path(spark, "daily_windows")
    backlog = f"{root}/_backlog"
    files_per_block = publish_in_arrival_order(
        spark.read.parquet(f"{data_dir.rstrip('/')}/{TOPIC_TABLES['reviews']}.parquet"), backlog)
    stream = message_file_stream(spark, backlog, max_files_per_trigger=max(files_per_block, 1))
    query = (stateful.daily_review_windows(stream, lateness)
             .writeStream.outputMode("append").format("parquet")
             .option("path", f"{root}/windows").option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    _run_to_end(query)
    return spark.read.parquet(f"{root}/windows")


def publish_clean_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid metadata record once as standard JSON keyed by asin, in source order,
    written to a Parquet topic with its source partition and offset."""
    records = ProductGraph(spark, data_dir).records("metadata", distinct=True)
    folder = f"{scratch_path(spark, 'clean_metadata')}/topic"
    write_topic(clean_metadata_messages(records), folder)
    return spark.read.parquet(folder).select("partition", "offset", "key", "value")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows entering and leaving each stage of the core load, per feed, over the whole input.

    The input is loaded as one batch, and the jobs that load it count the rows on the way.
    """
    loader = GraphLoader(GraphStore(spark, scratch_path(spark, "stage_counts")), "load")
    loader.load_batch(read_messages(spark, data_dir, "metadata").unionByName(
        read_messages(spark, data_dir, "reviews")), 0)
    labels = {"metadata": METADATA_EDGE_LABELS, "reviews": REVIEW_EDGE_LABELS}
    stages = [(feed, stage) for feed, of in labels.items() for stage in
              ("messages", "distinct_messages", "rejected", "valid",
               *[f"{label}_{end}" for label in of for end in ("listed", "distinct")])]
    return spark.createDataFrame([(*stage, loader.stage_rows[stage]) for stage in stages],
                                 "feed string, stage string, rows long")


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema discovered from each feed's documents, field by field, beside the declared type.

    The documents are read once. The result is meant to be pinned as the feed's declared schema, so
    later loads neither re-infer nor drift with the batch.
    """
    rows = []
    for topic, feed in FEEDS.items():
        # One row per field and type, however many documents there are.
        inferred = inferred_schema(field_history(read_messages(spark, data_dir, topic), feed).collect(), feed)
        found, declared = ({f.name: f.dataType.simpleString() for f in s.fields} for s in (inferred, feed.schema))
        rows += [(topic, name, found.get(name), declared.get(name)) for name in {**found, **declared}]
    return spark.createDataFrame(rows, "topic string, field string, inferred_type string, declared_type string").withColumn(
        "agrees", F.col("inferred_type") == F.col("declared_type"))
