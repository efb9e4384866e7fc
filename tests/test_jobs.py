"""Jobs over whole message tables: layouts, rate caps, resuming, required tables and time zones."""

import threading
import time

import pytest
from docgraph.plans import graph_jobs, stream_jobs
from docgraph.plans.product_graph import ProductGraph
from docgraph.session import checkpoint_root


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def counts(df):
    return {r["label"]: r["elements"] for r in df.collect()}


def rows(df):
    return sorted(map(str, df.collect()))


def test_labels_loaded_alone_equal_those_derived_from_the_feeds(spark, small):
    graph = ProductGraph(spark, small)
    for loaded, derived in ((graph_jobs.vertices_question, graph.question_vertices()),
                            (graph_jobs.edges_bought_after_viewing, graph.related("buy_after_viewing")),
                            (graph_jobs.edges_has_sales_rank, graph.has_sales_rank())):
        got = loaded(spark, small)
        assert got.columns == derived.columns and rows(got) == rows(derived) != []


def test_stage_counts_agree_with_the_tables(spark, small):
    got = {(r["feed"], r["stage"]): r["rows"] for r in stream_jobs.stage_row_counts(spark, small).collect()}
    raw = spark.read.parquet(f"{small}/review_messages.parquet")
    assert got["reviews", "messages"] == raw.count()
    assert got["reviews", "distinct_messages"] == raw.select("partition", "offset").distinct().count()
    rejected = {r["topic"]: r["count"] for r in graph_jobs.rejected_messages(spark, small).groupBy("topic").count().collect()}
    graph = ProductGraph(spark, small)
    for feed in ("metadata", "reviews"):
        assert got[feed, "rejected"] == rejected.get(feed, 0)
        assert got[feed, "distinct_messages"] == got[feed, "rejected"] + got[feed, "valid"]
    assert got["reviews", "reviewed_listed"] == got["reviews", "valid"]
    assert got["reviews", "reviewed_distinct"] == graph.reviewed().count()
    assert got["metadata", "viewed_with_distinct"] == graph.related("also_viewed").count() <= got["metadata", "viewed_with_listed"]


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://head:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="share"):
        checkpoint_root(Session())
