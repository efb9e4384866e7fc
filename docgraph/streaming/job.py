"""Streaming graph loads: sources, the foreachBatch query, idle detection and the load report.

A load is one streaming query over the union of the feeds' sources; ``foreachBatch`` splits each
micro-batch by topic and hands it to :class:`GraphLoader`. Positions are checkpointed, so a
restart with the same checkpoint resumes after the last committed batch, and a new checkpoint
replays the feeds from their start into the existing graph (which the upserts leave unchanged).
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docgraph.operators.load_metrics import REPORT_COLUMNS, tsv_lines
from docgraph.operators.store import GraphStore
from docgraph.schema import CORE_LABELS, FULL_LABELS, GRAPH_LABELS, MESSAGE_COLUMNS, MESSAGE_SCHEMA
from docgraph.session import path_exists
from docgraph.sources.messages import distinct_messages
from docgraph.streaming.loader import LOAD_LOG_SCHEMA, LOAD_LOG_TABLE, GraphLoader


# -- sources --------------------------------------------------------------------------------------

#: A micro-batch of message files ends at this size, however long the backlog is.
BATCH_BYTES = 16 << 30
#: Capped parts of a micro-batch that may load side by side if one takes longer than an interval.
PARTS_AT_ONCE = 8


def message_file_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed archived as Parquet message files; new files are new messages.

    ``path`` is a folder, or a pattern that files and folders of files may match. A micro-batch takes
    so many files, or files up to :data:`BATCH_BYTES`.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.load(path).select(*MESSAGE_COLUMNS)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                         rate_limit: int | None = None, partitions: int = 1,
                         interval_seconds: float = 1.0, starting_offsets: str = "earliest") -> DataFrame:
    """Topics of a Kafka cluster as message rows (needs the Kafka connector on the classpath).

    The per-partition rate cap becomes ``maxOffsetsPerTrigger`` = cap x partitions x interval.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if rate_limit:
        reader = reader.option("maxOffsetsPerTrigger",
                               str(int(rate_limit * partitions * interval_seconds)))
    return (reader.load()
            .select("topic", "partition", "offset", "timestamp",
                    F.col("value").cast("string").alias("value")))


# -- run identity ---------------------------------------------------------------------------------

def run_id_for(spark: SparkSession, checkpoint: str) -> str:
    """The run id kept beside a checkpoint: the same on restart, new for a new checkpoint."""
    marker = f"{checkpoint.rstrip('/')}/_graph_run_id"
    if path_exists(spark, marker):
        return spark.read.text(marker).first()[0]
    run_id = uuid.uuid4().hex
    spark.createDataFrame([(run_id,)], "value string").coalesce(1).write.text(marker)
    return run_id


# -- the load -------------------------------------------------------------------------------------

class FeedLoad:
    """One graph load: a streaming query of message batches into a graph store."""

    def __init__(self, spark: SparkSession, graph_root: str, checkpoint: str,
                 profile: str = "core", rate_limit: int | None = 10000, idle_batches: int = 1,
                 interval_seconds: float = 1.0):
        if idle_batches < 1:
            raise ValueError("idle_batches must be at least 1")
        self.spark = spark
        self.store = GraphStore(spark, graph_root)
        self.checkpoint = checkpoint
        self.run_id = run_id_for(spark, checkpoint)
        self.loader = GraphLoader(self.store, self.run_id, profile, rate_limit)
        self.labels = FULL_LABELS if profile == "full" else CORE_LABELS
        self.rate_limit = rate_limit
        self.idle_batches = idle_batches
        self.interval_seconds = interval_seconds
        self._batches: list[set] = []
        self._turn, self._next_start = Lock(), 0.0

    def _wait_for_turn(self) -> None:
        """Return once per interval at most, so that the rate cap holds for every partition."""
        if self.rate_limit:
            with self._turn:
                time.sleep(max(0.0, self._next_start - time.monotonic()))
                self._next_start = time.monotonic() + self.interval_seconds

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Load a micro-batch in parts that keep the rate cap.

        A part holds the messages of one range of ``rate_limit`` offsets, all partitions at once,
        so none of them gives more than that many; copies of a message are dropped before. The batch
        is read from its source once and kept in the order of offsets, so that a part is found without
        reading the others. A part's number follows from the batch and the range, so a retried batch
        writes the same parts again.

        One part begins per interval, even if earlier ones are still loading: elements are the same in
        whatever order parts are written.
        """
        # Ranges are named by text: numbers would become part of the generated code, and every range
        # would then have all its code compiled anew.
        size = self.rate_limit or 1 << 62
        name = F.lpad(F.floor(F.col("offset") / size).cast("string"), 19, "0")
        kept = distinct_messages(batch).withColumn("range", name).sortWithinPartitions("range").persist(
            StorageLevel.MEMORY_AND_DISK)
        feeds = set()
        try:
            ranges = sorted(r["range"] for r in kept.select("range").distinct().collect())

            def load(part: int, own: str) -> list[tuple]:
                self._wait_for_turn()
                messages = kept.where(F.col("range") == own).drop("range")
                return self.loader.load_batch(messages, (batch_id << 24) + part, distinct=True)

            pool = ThreadPoolExecutor(max_workers=PARTS_AT_ONCE)
            try:
                for rows in pool.map(load, range(len(ranges)), ranges):
                    feeds |= {r[3] for r in rows if r[5] == "decode"}
            finally:  # after a failure, parts that haven't begun are left to the retry
                pool.shutdown(cancel_futures=True)
        finally:
            kept.unpersist()
        self._batches.append(feeds)

    def start(self, stream: DataFrame, available_now: bool = True):
        writer = (stream.writeStream.foreachBatch(self._on_batch)
                  .option("checkpointLocation", f"{self.checkpoint}/query"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.interval_seconds} seconds")
        return writer.start()

    def run(self, stream: DataFrame, feeds: tuple[str, ...], available_now: bool = True) -> DataFrame:
        """Start snapshot, load until drained (or idle), Final snapshot; returns label counts.

        With ``available_now`` the query processes what is present and stops by itself. Otherwise
        the caller's thread counts, per feed, the trigger intervals in which that feed brought
        no data, resets a feed's count when data arrives, and stops the query once every feed
        has been idle for ``idle_batches`` intervals in a row.
        """
        self.loader.snapshot("Start", -1, self.labels)
        query = self.start(stream, available_now)
        try:
            if available_now:
                query.awaitTermination()
            else:
                self._wait_until_idle(query, feeds)
        finally:
            if query.isActive:
                query.stop()
        if query.exception() is not None:
            raise query.exception()
        counts = self.loader.snapshot("Final", -2, self.labels)
        return self.spark.createDataFrame([(label, counts.get(label, 0)) for label in self.labels],
                                          "label string, elements bigint")

    def _wait_until_idle(self, query, feeds) -> None:
        idle = {feed: 0 for feed in feeds}
        seen = 0
        while query.isActive:
            time.sleep(self.interval_seconds)
            new = self._batches[seen:]
            seen += len(new)
            busy = query.status.get("isDataAvailable") or query.status.get("isTriggerActive")
            arrived = set().union(*new)
            for feed in feeds:
                idle[feed] = 0 if (feed in arrived or busy) else idle[feed] + 1
            if all(n >= self.idle_batches for n in idle.values()):
                break

    # -- report --------------------------------------------------------------------------------
    def load_log(self) -> DataFrame:
        return self.store.read_side_table(LOAD_LOG_TABLE, LOAD_LOG_SCHEMA)

    def report(self) -> DataFrame:
        return load_report_of(self.store, self.run_id)


def load_report_of(store: GraphStore, run_id: str | None = None) -> DataFrame:
    """The seven-column load report of a store's load log.

    Phase rows: elements first written by that phase (new to the graph), and the phase's time
    booked as vertex time or edge time (decode counts as edge time). Snapshot rows: absolute
    graph size and the cumulative times up to them. Net-new counts come from one aggregation per
    label over the stored rows at report time, not from recounting the graph after every phase.
    """
    log = store.read_side_table(LOAD_LOG_TABLE, LOAD_LOG_SCHEMA)
    if run_id is not None:
        log = log.where(F.col("run_id") == run_id)
    firsts = []
    for label, spec in GRAPH_LABELS.items():
        stored = store.stored(label)
        ident = ["id"] if spec.kind == "vertex" else ["src", "dst"]
        first = (stored.groupBy(*ident).agg(F.min(F.struct("run", "batch")).alias("f"))
                 .groupBy(F.col("f.run").alias("run_id"), F.col("f.batch").alias("batch_id"))
                 .agg(F.count(F.lit(1)).alias("new"))
                 .withColumn("kind", F.lit(spec.kind))
                 .withColumn("table", F.lit(label)))
        firsts.append(first)
    new = firsts[0]
    for f in firsts[1:]:
        new = new.unionByName(f)
    # A table written by two phases of one batch books its new elements on the first of them.
    phases = (log.withColumn("table", F.regexp_extract("phase", r"^(\S+) (vertices|edges)$", 1))
              .withColumn("first_step", F.min("step").over(
                  Window.partitionBy("run_id", "batch_id", "table"))))
    new = new.drop("kind").withColumnRenamed("new", "_new")
    joined = (phases.join(new, ["run_id", "batch_id", "table"], "left")
              .withColumn("new", F.when(F.col("step") == F.col("first_step"), F.col("_new"))))
    order = Window.partitionBy("run_id").orderBy("batch_order", "step").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    snapshot = F.col("kind") == "snapshot"
    secs = F.coalesce(F.col("seconds"), F.lit(0.0))
    v_time = F.when(F.col("kind") == "vertex", secs).otherwise(0.0)
    e_time = F.when(F.col("kind").isin("edge", "decode"), secs).otherwise(0.0)
    ordered = (joined.withColumn("batch_order", F.when(F.col("batch_id") == -1, F.lit(-(1 << 62)))
                                 .when(F.col("batch_id") == -2, F.lit(1 << 62))
                                 .otherwise(F.col("batch_id")))
               .withColumn("cum_v", F.sum(v_time).over(order))
               .withColumn("cum_e", F.sum(e_time).over(order)))
    v_sec = F.when(snapshot, F.col("cum_v")).otherwise(v_time)
    e_sec = F.when(snapshot, F.col("cum_e")).otherwise(e_time)
    new_of = F.coalesce(F.col("new"), F.lit(0))
    return ordered.select(
        "run_id", "batch_order", "step", "phase", "rate_limit",
        F.when(snapshot, F.col("vertices_total"))
        .when(F.col("kind") == "vertex", new_of).otherwise(0).alias("vertices_loaded"),
        v_sec.alias("vertex_seconds"),
        F.when(snapshot, F.col("edges_total"))
        .when(F.col("kind") == "edge", new_of).otherwise(0).alias("edges_loaded"),
        e_sec.alias("edge_seconds"),
        (v_sec + e_sec).alias("total_seconds"))


def print_report(report: DataFrame) -> list[str]:
    """Print the report tab-separated without a header; returns the printed lines."""
    lines = [r["line"] for r in tsv_lines(report.orderBy("run_id", "batch_order", "step"),
                                          REPORT_COLUMNS).collect()]
    for line in lines:
        print(line)
    return lines
