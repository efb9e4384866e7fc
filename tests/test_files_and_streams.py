"""JSON-lines file loads and streaming loads: order, resume from checkpoint, replay, idle stop."""

import gzip
import os

from pyspark.sql import functions as F

from conftest import make_messages
from docgraph.sources.files import read_document_lines
from docgraph.streaming.job import FeedLoad, message_file_stream
from docgraph.streaming.loader import GraphLoader
from fixture_feeds import METADATA_BATCH_1, METADATA_BATCH_2, REVIEWS


def _write_lines(path, lines, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\n".join(lines) + "\n").encode()
    with (gzip.open(path, "wb") if compress else open(path, "wb")) as fh:
        fh.write(data)


def test_lines_keep_file_order_and_skip_blank_lines(spark, scratch):
    _write_lines(f"{scratch}/a/part-0.txt", ["one", "", "two"])
    _write_lines(f"{scratch}/a/part-1.txt.gz", ["three", "four"], compress=True)
    rows = read_document_lines(spark, [f"{scratch}/a"], "metadata").orderBy("offset").collect()
    assert [r["value"] for r in rows] == ["one", "two", "three", "four"]
    assert [r["offset"] for r in rows] == [0, 2, 3, 4]


def _append_to_topic(folder, df):
    """Append one file of messages to a topic folder, as a producer would."""
    df.coalesce(1).write.mode("append").parquet(folder)


def test_stream_resumes_from_checkpoint_and_replay_changes_nothing(spark, scratch):
    meta = make_messages(spark, "metadata", METADATA_BATCH_1 + METADATA_BATCH_2)
    reviews = make_messages(spark, "reviews", REVIEWS)
    topic = f"{scratch}/topic"
    _append_to_topic(topic, meta.where(F.col("offset") < 3))
    graph, checkpoint = f"{scratch}/graph", f"{scratch}/ckpt"
    job = FeedLoad(spark, graph, checkpoint, "core", 100)
    first = {r["label"]: r["elements"] for r in
             job.run(message_file_stream(spark, topic), ("metadata", "reviews")).collect()}
    assert first["Item"] == 4 and first["Customer"] == 0
    # New messages arrive; a restart with the same checkpoint reads only the new file.
    _append_to_topic(topic, meta.where(F.col("offset") >= 3).unionByName(reviews))
    again = FeedLoad(spark, graph, checkpoint, "core", 100)
    assert again.run_id == job.run_id
    counts = {r["label"]: r["elements"] for r in
              again.run(message_file_stream(spark, topic), ("metadata", "reviews")).collect()}
    assert counts["Customer"] == 3 and counts["reviewed"] == 3 and counts["Item"] == 4
    batches = spark.read.parquet(f"{graph}/_load_log").where(F.col("batch_id") >= 0)
    assert batches.select("batch_id").distinct().count() == 2
    # A replay from the start under a new checkpoint leaves every element as it was.
    before = sorted(map(repr, again.store.vertices("Item").collect()))
    replay = FeedLoad(spark, graph, f"{scratch}/ckpt2", "core", 100)
    assert replay.run_id != job.run_id
    replayed = {r["label"]: r["elements"] for r in
                replay.run(message_file_stream(spark, topic), ("metadata", "reviews")).collect()}
    assert replayed == counts
    assert sorted(map(repr, replay.store.vertices("Item").collect())) == before


def test_parts_keep_the_cap_and_read_each_message_once(spark, scratch, monkeypatch):
    """Copies of a message don't push a part above the cap, and 100 parts read what one reads."""
    loaded, read = [], spark.sparkContext.accumulator(0)
    load = GraphLoader.load_batch
    monkeypatch.setattr(GraphLoader, "load_batch", lambda self, messages, *args, **kwargs: (
        loaded.append(messages.groupBy("partition").count().agg(F.max("count")).first()[0]), load(self, messages, *args, **kwargs))[1])
    reviews = [f'{{"reviewerID": "C{i}", "asin": "{i % 7}"}}' for i in range(20)]
    messages = make_messages(spark, "reviews", reviews).unionByName(make_messages(spark, "reviews", reviews, partition=1))
    messages.unionByName(messages).repartition(3).write.parquet(f"{scratch}/topic")
    counted = F.udf(lambda value: (read.add(1), value)[1], "string")
    totals = []
    for cap in (3, None):
        stream = message_file_stream(spark, f"{scratch}/topic").withColumn("value", counted("value"))
        FeedLoad(spark, f"{scratch}/g{cap}", f"{scratch}/c{cap}", "core", cap).run(stream, ("reviews",))
        totals.append((len(loaded), max(loaded), read.value))
        loaded.clear()
        read.value = 0
    assert totals == [(7, 3, 80), (1, 20, 80)]


def test_idle_feeds_stop_the_load_from_the_caller(spark, scratch):
    topic = f"{scratch}/topic"
    _append_to_topic(topic, make_messages(spark, "reviews", REVIEWS))
    job = FeedLoad(spark, f"{scratch}/graph", f"{scratch}/ckpt", "core", 100, idle_batches=2,
                   interval_seconds=0.5)
    counts = {r["label"]: r["elements"] for r in
              job.run(message_file_stream(spark, topic), ("metadata", "reviews"),
                      available_now=False).collect()}
    assert counts["reviewed"] == 3
    phases = [r["phase"] for r in job.report().orderBy("batch_order", "step").collect()]
    assert phases == ["Start", "decode", "Customer vertices", "reviewed edges", "Final"]


def test_daily_windows_close_and_drop_late_reviews(spark, scratch):
    import datetime as dt
    import json
    from docgraph.schema import MESSAGE_SCHEMA
    from docgraph.sources.publish import publish_in_arrival_order
    from docgraph.streaming.stateful import daily_review_windows

    day = 86400
    base = 1_300_000_000 - 1_300_000_000 % day

    def review(offset, asin, review_day, arrival_day):
        doc = {"reviewerID": f"R{offset}", "asin": asin, "unixReviewTime": base + review_day * day}
        arrived = dt.datetime.fromtimestamp(base + arrival_day * day + 60, dt.timezone.utc)
        return ("reviews", 0, offset, arrived, json.dumps(doc))

    rows = [review(0, "A", 0, 0), review(1, "A", 0, 0), review(2, "B", 1, 1), review(3, "A", 10, 10),
            review(4, "A", 20, 20), review(5, "B", 0, 30), review(6, "A", 30, 30),
            review(6, "A", 30, 30)]  # the last row is a redelivered copy
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    files = publish_in_arrival_order(messages, f"{scratch}/topic", blocks=4)
    query = (daily_review_windows(message_file_stream(spark, f"{scratch}/topic", max_files_per_trigger=files))
             .writeStream.outputMode("append").format("memory").queryName("daily_windows_test")
             .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start())
    query.awaitTermination()
    got = {(r["asin"], (r["window_start"] - dt.datetime(1970, 1, 1)).days - base // day, r["reviews"])
           for r in spark.table("daily_windows_test").collect()}
    # Day 0 of A holds two reviews; B's review of day 0 arrived on day 30, well after day 0
    # closed (lateness is decided by the watermark of the batch before, as Spark does when
    # several stateful operators are chained).
    assert ("A", 0, 2) in got and ("B", 1, 1) in got and ("A", 10, 1) in got
    assert not any(asin == "B" and d == 0 for asin, d, _ in got)


def test_late_messages_are_told_from_late_copies(spark, scratch):
    """The second batch brings a first delivery a year late, copies of both ages and a new message."""
    from docgraph.streaming.stateful import DistinctMessages
    table = DistinctMessages(spark, f"{scratch}/t")
    message = lambda offset, year: ("reviews", 0, offset, f"{year}-01-01 00:00:00", f"v{offset}")
    batches = [[message(1, 2011), message(5, 2013), message(5, 2013)],
               [message(1, 2011), message(2, 2012), message(5, 2013), message(6, 2014)], []]
    for number, rows in [*enumerate(batches), (1, batches[1])]:  # the second is retried in the end
        columns = "topic string, partition int, offset long, timestamp string, value string"
        table.write(spark.createDataFrame(rows, columns).withColumn("timestamp", F.to_timestamp("timestamp")), number)
    assert [r["offset"] for r in table.messages().orderBy("offset").collect()] == [1, 2, 5, 6]
