"""Plan properties the jobs rely on at scale: one parse per document, one scan per feed in
whole-graph jobs, no Python evaluation in graph jobs, top-k limited before the shuffle, and
scans reading only the columns a job needs."""

import pytest

from docgraph.plans import graph_jobs, reports
from docgraph.plans.product_graph import ProductGraph
from docgraph.schema import FULL_LABELS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def smallest(data_root):
    return f"{data_root}/sf0.001"


def test_each_document_is_parsed_once(spark, smallest):
    plan = _plan(graph_jobs.vertices_item(spark, smallest))
    lines = [line for line in plan.split("\n") if "from_json(" in line]
    # The strict parse sits in the generator, once; the all-text parse appears only in the
    # branch taken for documents the strict parse flagged.
    assert sum(line.count("from_json(") for line in lines if "Generate" in line) == 1
    assert all("Generate" in line or "_corrupt_record" in line for line in lines)


@pytest.mark.parametrize("job", [graph_jobs.graph_element_counts, graph_jobs.verify_load,
                                 graph_jobs.graph_scan])
def test_whole_graph_jobs_read_each_feed_once(spark, smallest, job):
    plan = _plan(job(spark, smallest))
    assert plan.count("meta_messages.parquet") == 1
    assert plan.count("review_messages.parquet") == 1


def test_counts_of_the_full_graph_read_each_feed_once(spark, smallest):
    graph = ProductGraph(spark, smallest)
    counts = graph_jobs.full_graph_counts(graph, FULL_LABELS)
    plan = _plan(counts)
    for table in ("meta_messages", "review_messages", "question_messages"):
        assert plan.count(f"{table}.parquet") == 1
    got = {r["label"]: r["elements"] for r in counts.collect()}
    assert set(got) == set(FULL_LABELS)
    for label, elements in (("Item", graph.full_items()), ("Category", graph.full_categories()),
                            ("Question", graph.question_vertices()), ("has_salesRank", graph.has_sales_rank()),
                            ("bought_after_viewing", graph.related("buy_after_viewing"))):
        assert got[label] == elements.count()


@pytest.mark.parametrize("job", [graph_jobs.vertices_item, graph_jobs.edges_reviewed_properties,
                                 reports.item_review_summary, reports.co_reviewed_item_pairs,
                                 graph_jobs.verify_load])
def test_graph_jobs_stay_in_the_jvm(spark, smallest, job):
    plan = _plan(job(spark, smallest))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("job", [
                                 reports.top_items_per_category, reports.helpful_reviews_top_k])
def test_top_k_is_limited_before_the_shuffle(spark, smallest, job):
    assert "WindowGroupLimit" in _plan(job(spark, smallest))


def test_scans_read_only_needed_columns(spark, smallest):
    plan = _plan(graph_jobs.edges_reviewed(spark, smallest))
    assert "ReadSchema: struct<value:string>" in plan
