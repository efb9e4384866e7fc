"""The product graph from hand-written feeds: pure projections, store loads, upsert laws."""

import pytest
from pyspark.sql import functions as F

from conftest import make_messages
from docgraph.operators.store import GraphCatalog, GraphStore
from docgraph.plans.product_graph import ProductGraph
from docgraph.schema import FULL_LABELS
from docgraph.streaming.loader import GraphLoader
from fixture_feeds import METADATA_BATCH_1, METADATA_BATCH_2, REVIEWS

CORE_EXPECTED = {"Item": 4, "Category": 4, "Customer": 3, "belongs_in_category": 5,
                 "viewed_with": 3, "also_bought": 1, "purchased_with": 1, "reviewed": 3}
FULL_EXPECTED = dict(CORE_EXPECTED, Item=6, Question=0, bought_after_viewing=1, has_salesRank=1)


def _feeds(spark):
    meta = make_messages(spark, "metadata", METADATA_BATCH_1 + METADATA_BATCH_2)
    reviews = make_messages(spark, "reviews", REVIEWS)
    return meta, reviews


def _counts(df):
    return {r["label"]: r["elements"] for r in df.collect()}


def _load(spark, root, profile, batches, run="r1"):
    store = GraphStore(spark, root)
    loader = GraphLoader(store, run, profile)
    for batch_id, df in enumerate(batches):
        loader.load_batch(df, batch_id)
    return store


def test_stub_is_filled_by_later_batch(spark, scratch):
    meta, _ = _feeds(spark)
    store = _load(spark, scratch, "core", [meta.where(F.col("offset") < 3)])
    nine = store.vertices("Item").where(F.col("key") == "0000000009").first()
    assert nine["title"] is None and not nine["described"]
    GraphLoader(store, "r1", "core").load_batch(meta.where(F.col("offset") >= 3), 1)
    nine = store.vertices("Item").where(F.col("key") == "0000000009").first()
    assert nine["title"] == "Kettle" and nine["described"]


def _snapshot(store, labels):
    out = {}
    for label in labels:
        rows = store.elements(label).collect()
        out[label] = sorted(repr(sorted(r.asDict().items())) for r in rows)
    return out


def test_retry_replay_and_any_split_give_the_same_graph(spark, scratch):
    meta, reviews = _feeds(spark)
    everything = meta.unionByName(reviews)
    once = _load(spark, f"{scratch}/once", "full", [everything])
    expected = _snapshot(once, FULL_LABELS)
    # A retried batch overwrites its own folder.
    retried = _load(spark, f"{scratch}/retry", "full", [everything, everything.limit(0)])
    GraphLoader(retried, "r1", "full").load_batch(everything, 0)
    assert _snapshot(retried, FULL_LABELS) == expected
    # A replay under a new run adds rows that resolve to the same elements.
    GraphLoader(retried, "r2", "full").load_batch(everything, 0)
    assert _snapshot(retried, FULL_LABELS) == expected
    # Four interleaved batches in reverse order, then one batch of redeliveries.
    parts = [everything.where(F.col("offset") % 4 == k) for k in (3, 2, 1, 0)]
    split = _load(spark, f"{scratch}/split", "full", parts + [everything.where(F.col("offset") < 2)])
    assert _snapshot(split, FULL_LABELS) == expected


def test_store_equals_pure_projection(spark, scratch):
    meta, reviews = _feeds(spark)
    store = _load(spark, scratch, "core", [meta.unionByName(reviews)])
    g = ProductGraph.of_messages(spark, metadata=meta, reviews=reviews)
    assert sorted(store.vertices("Item").select("id", "title", "price").collect()) == \
        sorted(g.items().select("id", "title", "price").collect())
    assert sorted(store.edges("reviewed").select("src", "dst").collect()) == \
        sorted(g.reviewed().select("src", "dst").collect())
    assert sorted(store.vertices("Customer").select("id", "name").collect()) == \
        sorted(g.customers().select("id", "name").collect())


def test_create_empty_graph_and_refuse_reset(spark, scratch):
    store = GraphStore.create(spark, f"{scratch}/g", FULL_LABELS)
    assert all(v == 0 for v in _counts(store.element_counts(FULL_LABELS)).values())
    assert store.vertices("Item").columns[:3] == ["id", "key", "title"]
    with pytest.raises(FileExistsError):
        GraphStore.create(spark, f"{scratch}/g", FULL_LABELS)


def test_compaction_keeps_every_element_and_value(spark, scratch):
    meta, reviews = _feeds(spark)
    everything = meta.unionByName(reviews)
    parts = [everything.where(F.col("offset") % 3 == k) for k in range(3)]
    store = _load(spark, f"{scratch}/g", "full", parts + parts[:1])
    compacted = store.compact(f"{scratch}/c", FULL_LABELS)
    assert _snapshot(compacted, FULL_LABELS) == _snapshot(store, FULL_LABELS)
    assert compacted.stored("Customer").count() == compacted.vertices("Customer").count()


def test_undeclared_elements_are_refused(spark, scratch):
    store = GraphStore.create(spark, f"{scratch}/g", FULL_LABELS)
    edge = spark.createDataFrame([("Customer:C1", "Item:1")], "src string, dst string")
    store.write_batch("reviewed", edge, "r", 0)
    refused = [("likes", edge, "undeclared label"),
               ("reviewed", edge.withColumn("mood", F.lit("good")), "no property 'mood'"),
               ("reviewed", edge.withColumn("rating", F.lit("5.0")), "declared as double"),
               ("reviewed", edge.select(F.col("dst").alias("src"), F.col("src").alias("dst")), "vertex of Customer"),
               ("also_bought", edge, "vertex of Item, not Customer:C1"),
               ("also_bought", edge.select(F.col("dst").alias("src"), F.lit(None).alias("dst")), "not null"),
               ("Item", edge.select(F.col("src").alias("id")), "vertex of Item")]
    for label, rows, message in refused:
        with pytest.raises(Exception, match=message):
            store.write_batch(label, rows, "r", 1)
    assert store.edges("reviewed").count() == 1 and store.edges("also_bought").count() == store.vertices("Item").count() == 0


def test_a_name_leads_to_its_last_version(spark, scratch):
    catalog = GraphCatalog(spark, f"{scratch}/names")
    assert catalog.graph("g") is None
    catalog.drop("g")
    for version in ("one", "two"):
        catalog.publish("g", GraphStore(spark, f"{scratch}/{version}"))
        catalog.publish("other", GraphStore(spark, f"{scratch}/other"))
        assert catalog.graph("g").root == f"{scratch}/{version}"
    catalog.drop("g")
    assert catalog.graph("g") is None and catalog.graph("other").root == f"{scratch}/other"
