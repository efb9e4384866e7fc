"""Load one batch of messages into the graph store.

The same function serves a streaming query's ``foreachBatch`` and batch loads of files. For a
batch it decodes each feed once (rejects go to their own table), writes vertices before the
edges that use them, and appends one metrics row per phase. Every write goes to the batch's
own folder, so a retried batch leaves the graph unchanged, and a replayed batch adds rows that
resolve to the same elements.

Profiles:

* ``core``: Items (described and stubs of also_viewed, also_bought, bought_together targets),
  Categories, belongs_in_category, viewed_with, also_bought, purchased_with; Customers and
  reviewed edges without properties.
* ``full``: core plus stubs for buy_after_viewing targets and reviewed products, Categories of
  salesRank names, bought_after_viewing and has_salesRank edges, review properties, Questions.
"""

from __future__ import annotations

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from threading import Lock

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docgraph.functions.columns import element_id, helpful_ratio, seconds_to_timestamp
from docgraph.operators.erasure import erased_digests, without_erased_messages, without_erased_reviews
from docgraph.operators.store import REJECTS_TABLE, GraphStore, conform, edge_rows, vertex_rows
from docgraph.schema import (CORE_RELATED_LISTS, FEEDS, GRAPH_LABELS, RELATED_LIST_LABELS,
                             RELATED_LISTS)
from docgraph.sources.decode import decode_messages
from docgraph.sources.messages import distinct_messages, with_seq

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("batch_id", T.LongType()),
    T.StructField("step", T.IntegerType()), T.StructField("feed", T.StringType()),
    T.StructField("phase", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("seconds", T.DoubleType()), T.StructField("rows", T.LongType()),
    T.StructField("vertices_total", T.LongType()), T.StructField("edges_total", T.LongType()),
    T.StructField("rate_limit", T.IntegerType()), T.StructField("logged_at", T.TimestampType()),
])
LOAD_LOG_TABLE = "_load_log"
PROFILES = ("core", "full")


@dataclass
class PhaseLog:
    run_id: str
    batch_id: int
    rate_limit: int | None
    rows: list = field(default_factory=list)

    def add(self, feed, phase, kind, seconds, rows, vertices_total=None, edges_total=None):
        self.rows.append((self.run_id, self.batch_id, len(self.rows), feed, phase, kind,
                          float(seconds) if seconds is not None else None, rows, vertices_total,
                          edges_total, self.rate_limit, datetime.now(timezone.utc)))

    def extend(self, other: "PhaseLog") -> None:
        for row in other.rows:
            self.rows.append((row[0], row[1], len(self.rows)) + tuple(row[3:]))


def _run_together(tasks, parallel: bool = True):
    """Run independent Spark writes as concurrent jobs; results in task order."""
    if len(tasks) <= 1 or not parallel:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


class GraphLoader:
    """Loads message batches of the three feeds into a :class:`GraphStore`."""

    def __init__(self, store: GraphStore, run_id: str, profile: str = "core",
                 rate_limit: int | None = None, parallel_writes: bool = True,
                 decode_partitions: int | None = None, labels: tuple[str, ...] | None = None,
                 numbers_as_text: bool = False):
        """``labels`` restricts what is written to some labels; the profile's others are left out.

        With ``numbers_as_text``, numbers that messages give as text are read as numbers.
        """
        if profile not in PROFILES:
            raise ValueError(f"unknown profile {profile!r}")
        self.store = store
        self.spark: SparkSession = store.spark
        self.run_id = run_id
        self.profile = profile
        self.rate_limit = rate_limit
        self.parallel_writes = parallel_writes
        # A topic with few partitions hands over few, large input partitions; spreading the
        # raw messages round-robin first lets every core decode.
        self.decode_partitions = decode_partitions
        self.labels = labels
        self.numbers_as_text = numbers_as_text
        #: Rows per (feed, stage) over all batches, counted by the jobs that load them.
        self.stage_rows: Counter = Counter()
        self._counting = Lock()

    def _count(self, stage: tuple[str, str], rows: int) -> None:
        with self._counting:  # batches may load side by side
            self.stage_rows[stage] += rows

    # -- phases --------------------------------------------------------------------------------
    def _write(self, log: PhaseLog, feed: str, phase: str, kind: str, table: str,
               rows: DataFrame) -> None:
        self._write_group(log, feed, [(phase, kind, table, rows)])

    def _write_group(self, log: PhaseLog, feed: str, writes: list[tuple]) -> None:
        """Write several tables of one batch concurrently; log a phase row for each, in order."""
        writes = [w for w in writes if self.labels is None or w[2] in self.labels]

        def task(phase, kind, table, rows, listed=None):
            def run():
                obs = Observation()
                started = time.perf_counter()
                self.store.write_batch(table, rows.observe(obs, F.count(F.lit(1)).alias("rows")),
                                       self.run_id, log.batch_id, feed)
                if listed:
                    self._count((feed, f"{table}_distinct"), obs.get["rows"])
                    self._count((feed, f"{table}_listed"), listed.get["listed"])
                return phase, kind, time.perf_counter() - started, obs.get["rows"]
            return run

        for phase, kind, seconds, count in _run_together([task(*w) for w in writes],
                                                         self.parallel_writes):
            log.add(feed, phase, kind, seconds, count)

    def _decode(self, log: PhaseLog, feed_name: str, messages: DataFrame,
                cached: list) -> DataFrame:
        """Decode a feed's messages; write its rejects; return the valid records.

        The decoded batch is cached for the phases that follow and added to ``cached`` so the
        batch releases it when it ends.
        """
        started = time.perf_counter()
        decoded = decode_messages(messages, FEEDS[feed_name], self.numbers_as_text).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(decoded)
        # One job decodes the batch into the cache, writes the rejects and counts the valid records.
        obs = Observation()
        observed = decoded.observe(obs, F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
                                   F.count("reason").alias("rejected"))
        rejects = observed.where(F.col("reason").isNotNull()).select(
            "topic", "partition", "offset", "reason", "value")
        erased = erased_digests(self.store)
        if erased is not None:
            rejects = without_erased_messages(rejects, erased)
        self.store.write_batch(REJECTS_TABLE, rejects, self.run_id, log.batch_id, feed_name)
        valid = with_seq(decoded.where(F.col("reason").isNull()).drop("reason", "value"))
        if erased is not None and feed_name == "reviews":
            valid = without_erased_reviews(valid, erased)
        self._count((feed_name, "valid"), obs.get["valid"])
        self._count((feed_name, "rejected"), obs.get["rejected"])
        log.add(feed_name, "decode", "decode", time.perf_counter() - started, obs.get["valid"])
        return valid

    def _metadata(self, log: PhaseLog, meta: DataFrame) -> None:
        full = self.profile == "full"
        lists = RELATED_LISTS if full else CORE_RELATED_LISTS
        props = {p: F.col(p) for p in ("title", "description", "price", "imUrl", "brand")}
        described = vertex_rows(meta, "Item", F.col("asin"), props,
                                extra={"described": F.lit(True)})
        targets = meta.select(F.explode(F.array(*[F.col(f"related.{n}") for n in lists])).alias("t"))
        targets = targets.select(F.explode("t").alias("key")).where(F.col("key").isNotNull()).distinct()
        stubs = conform("Item", targets.select(element_id("Item", "key").alias("id"), "key",
                                               F.lit(False).alias("described")))
        paths = meta.select("asin", "seq", F.explode("categories").alias("path"))
        names = paths.select("asin", F.explode("path").alias("name")).where(F.col("name").isNotNull())
        category_keys = names.select("name")
        if full:
            category_keys = category_keys.unionByName(
                meta.select(F.explode(F.map_keys("salesRank")).alias("name")))
        categories = vertex_rows(category_keys, "Category", F.col("name"), {})
        # Vertices first, then the edges that use them; tables within each step are independent.
        self._write_group(log, "metadata", [
            ("Item vertices", "vertex", "Item", described.unionByName(stubs)),
            ("Category vertices", "vertex", "Category", categories)])

        listed = Observation()
        edge_writes = [("belongs_in_category edges", "edge", "belongs_in_category",
                        edge_rows(names, "belongs_in_category", element_id("Item", "asin"),
                                  element_id("Category", "name"), seen=listed), listed)]
        for list_name in lists:
            label = RELATED_LIST_LABELS[list_name]
            pairs = (meta.select("asin", "seq", F.explode(f"related.{list_name}").alias("target"))
                     .where(F.col("target").isNotNull()))
            listed = Observation()
            edges = edge_rows(pairs, label, element_id("Item", "asin"), element_id("Item", "target"), seen=listed)
            edge_writes.append((f"{label} edges", "edge", label, edges, listed))
        if full:
            ranks = meta.select("asin", "seq", F.explode("salesRank").alias("category", "rank"))
            fits = F.col("rank").between(-(1 << 31), (1 << 31) - 1)
            edges = edge_rows(ranks, "has_salesRank", element_id("Item", "asin"),
                              element_id("Category", "category"),
                              {"rank": F.when(fits, F.col("rank").cast("int"))})
            edge_writes.append(("has_salesRank edges", "edge", "has_salesRank", edges))
        self._write_group(log, "metadata", edge_writes)

    def _reviews(self, log: PhaseLog, reviews: DataFrame) -> None:
        customers = vertex_rows(reviews, "Customer", F.col("reviewerID"),
                                {"name": F.col("reviewerName")})
        vertex_writes = [("Customer vertices", "vertex", "Customer", customers)]
        src, dst = element_id("Customer", "reviewerID"), element_id("Item", "asin")
        listed = Observation()
        if self.profile == "full":
            reviewed_items = conform("Item", reviews.select(F.col("asin").alias("key")).distinct()
                                     .select(element_id("Item", "key").alias("id"), "key",
                                             F.lit(False).alias("described")))
            vertex_writes.append(("Item vertices", "vertex", "Item", reviewed_items))
            props = {"rating": F.col("overall"), "summary": F.col("summary"),
                     "reviewText": F.col("reviewText"),
                     "timestamp": seconds_to_timestamp("unixReviewTime"),
                     "timestampAsText": F.col("reviewTime"),
                     "helpful": helpful_ratio("helpful")}
            edges = edge_rows(reviews, "reviewed", src, dst, props, seen=listed)
        else:
            edges = edge_rows(reviews, "reviewed", src, dst, seen=listed)
        self._write_group(log, "reviews", vertex_writes)
        self._write_group(log, "reviews", [("reviewed edges", "edge", "reviewed", edges, listed)])

    def _questions(self, log: PhaseLog, questions: DataFrame) -> None:
        props = {"question": F.col("question"), "answer": F.col("answer"),
                 "questionType": F.col("questionType"), "answerType": F.col("answerType"),
                 "timestamp": seconds_to_timestamp("unixTime"),
                 "timestampAsText": F.col("answerTime")}
        vertices = vertex_rows(questions, "Question", F.col("id"), props)
        self._write(log, "questions", "Question vertices", "vertex", "Question", vertices)

    # -- a batch -------------------------------------------------------------------------------
    def feeds(self) -> tuple[str, ...]:
        return ("metadata", "reviews", "questions") if self.profile == "full" else ("metadata", "reviews")

    def load_batch(self, messages: DataFrame, batch_id: int, distinct: bool = False) -> list[tuple]:
        """Load one batch (any mix of topics); returns the phase rows written to the load log.

        ``distinct`` tells that no message comes twice and that reading them again is cheap.
        """
        log = PhaseLog(self.run_id, batch_id, self.rate_limit)
        if self.decode_partitions:
            messages = messages.repartition(self.decode_partitions)
        seen = Observation()
        messages = messages.observe(seen, *[F.count(F.when(F.col("topic") == f, 1)).alias(f) for f in FEEDS])
        batch = messages if distinct else distinct_messages(messages).persist(StorageLevel.MEMORY_AND_DISK)
        cached = [] if distinct else [batch]
        try:
            present = {r["topic"]: r["n"] for r in
                       batch.groupBy("topic").agg(F.count(F.lit(1)).alias("n")).collect()}

            for feed in present:  # without any message, nothing was observed
                self._count((feed, "messages"), seen.get[feed])
                self._count((feed, "distinct_messages"), present[feed])

            def load_feed(feed):
                def run():
                    feed_log = PhaseLog(self.run_id, batch_id, self.rate_limit)
                    valid = self._decode(feed_log, feed, batch.where(F.col("topic") == feed), cached)
                    {"metadata": self._metadata, "reviews": self._reviews,
                     "questions": self._questions}[feed](feed_log, valid)
                    return feed_log
                return run

            # Feeds share no element that one writes and another reads, so they load together.
            feeds = [f for f in self.feeds() if present.get(f)]
            for feed_log in _run_together([load_feed(f) for f in feeds], self.parallel_writes):
                log.extend(feed_log)
            self.write_log(log)
            return log.rows
        finally:
            for df in cached:
                df.unpersist()

    def write_log(self, log: PhaseLog) -> None:
        rows = self.spark.createDataFrame(log.rows, LOAD_LOG_SCHEMA)
        self.store.write_batch(LOAD_LOG_TABLE, rows.coalesce(1), self.run_id, log.batch_id, "log")

    def snapshot(self, phase: str, batch_id: int, labels) -> dict[str, int]:
        """Count the resolved graph, log a snapshot row (Start or Final); elements per label."""
        counts = {r["label"]: r["elements"] for r in self.store.element_counts(labels).collect()}
        vertices = sum(n for label, n in counts.items() if GRAPH_LABELS[label].kind == "vertex")
        edges = sum(n for label, n in counts.items() if GRAPH_LABELS[label].kind == "edge")
        log = PhaseLog(self.run_id, batch_id, self.rate_limit)
        log.add(None, phase, "snapshot", None, None, vertices, edges)
        self.write_log(log)
        return counts
