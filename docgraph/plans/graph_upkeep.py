"""Upkeep of a loaded graph: what changed in a period, erasing customers, working off rejects."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docgraph.operators.element_history import changes_since, metadata_facts, question_facts, review_facts
from docgraph.operators.erasure import erase_customers as erase
from docgraph.plans.load_jobs import load_full_graph, load_into
from docgraph.plans.product_graph import ProductGraph
from docgraph.schema import CORE_LABELS
from docgraph.session import scratch_path
from docgraph.sources.messages import TOPIC_TABLES, read_messages
from docgraph.streaming.repair import quarantine, repair_quarantine


def graph_changes(spark: SparkSession, data_dir: str, start: datetime = datetime(2013, 1, 1, tzinfo=timezone.utc),
                  end: datetime = datetime(2014, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Every element of the full graph that was added or changed from ``start`` up to ``end``: what a
    copy of the graph as it was then needs to catch up.

    The graph at a time holds the messages that had arrived before it.
    """
    arrived = {t: read_messages(spark, data_dir, t).where(F.col("timestamp") < F.lit(end)) for t in TOPIC_TABLES}
    graph = ProductGraph(spark, messages=arrived)
    facts = metadata_facts(graph.metadata).unionByName(review_facts(graph.reviews)).unionByName(question_facts(graph.questions))
    return changes_since(facts, F.lit(start))


def erase_customers(spark: SparkSession, data_dir: str,
                    reviewer_ids: tuple[str, ...] = ("A9HOTQUICKRVWR", "A9ZZBULKRATER1")) -> DataFrame:
    """Load both feeds, then erase some customers from the graph and its quarantine; elements per
    label, and rejected messages, before and after."""
    store = load_into(spark, data_dir, ("metadata", "reviews"), scratch_path(spark, "graph_erasure"), "core")

    def sizes() -> dict[str, int]:
        counts = {r["label"]: r["elements"] for r in store.element_counts(CORE_LABELS).collect()}
        return counts | {"rejected": quarantine(store).count()}

    before = sizes()
    erase(store, list(reviewer_ids))
    after = sizes()
    return spark.createDataFrame([(label, n, after[label]) for label, n in before.items()],
                                 "label string, before long, after long")


def repair_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three feeds, then repair the rejected messages whose numbers arrived as text; every
    rejected message with its reason and whether it is in the graph now."""
    return repair_quarantine(load_full_graph(spark, data_dir, scratch_path(spark, "graph_repair")))
