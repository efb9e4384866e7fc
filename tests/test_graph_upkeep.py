"""Changes between two times, erased customers and repaired messages, against graphs loaded anew."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from conftest import make_messages
from docgraph.operators.erasure import erase_customers
from docgraph.operators.store import GraphStore
from docgraph.plans import graph_upkeep
from docgraph.schema import CORE_LABELS, FULL_LABELS, GRAPH_LABELS
from docgraph.sources.messages import TOPIC_TABLES, read_messages
from docgraph.streaming.loader import GraphLoader
from fixture_feeds import  REVIEWS


def load(spark, root, messages, profile="core", run="r1"):
    store = GraphStore(spark, root)
    GraphLoader(store, run, profile).load_batch(messages, 0)
    return store


def elements(store, labels):
    """Every element with its declared properties, by label and ids."""
    out = {}
    for label in labels:
        ends = ["id"] if GRAPH_LABELS[label].kind == "vertex" else ["src", "dst"]
        for r in store.elements(label).select(*ends, *GRAPH_LABELS[label].properties).collect():
            out[(label, *r[:len(ends)])] = tuple(r[len(ends):])
    return out


def test_changes_turn_the_old_graph_into_the_new(spark, scratch, data_root):
    sf, year = f"{data_root}/sf0.001", lambda y: datetime(y, 1, 1, tzinfo=timezone.utc)
    everything = None
    for topic in TOPIC_TABLES:
        feed = read_messages(spark, sf, topic)
        everything = feed if everything is None else everything.unionByName(feed)
    old, new = (elements(load(spark, f"{scratch}/{y}", everything.where(F.col("timestamp") < F.lit(year(y))), "full"), FULL_LABELS)
                for y in (2012, 2014))
    expected = {(k, "added" if k not in old else "changed") for k, v in new.items() if old.get(k, "none") != v}
    got = [((r["label"], *([r["id"]] if r["id"] else [r["src"], r["dst"]])), r["change"])
           for r in graph_upkeep.graph_changes(spark, sf, year(2012), year(2014)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert {"added", "changed"} == {change for _, change in got}


def test_files_of_other_processes_are_not_removed(spark, scratch):
    load(spark, f"{scratch}/g", make_messages(spark, "reviews", REVIEWS))
    other = GraphStore(spark, f"{scratch}/g")
    with pytest.raises(PermissionError, match="written by others"):
        erase_customers(other, ["C1"])
    assert other.vertices("Customer").where("key = 'C1'").count() == 1
    own = other.compact(f"{scratch}/compacted", CORE_LABELS)
    erase_customers(own, ["C1"])
    assert own.vertices("Customer").where("key = 'C1'").count() == own.edges("reviewed").where("src = 'Customer:C1'").count() == 0
    assert own.edges("reviewed").count() == other.edges("reviewed").count() - 1


# Numbers as text, each with whether it is one number of the declared kind.
RATINGS = [("5.0", True), ("4", True), ("-1e2", True), (" 5.0", False), ("5.0\\n", False), ("05", False), ("five", False), ("", False)]
TIMES = [("1386028800", True), ("1386028800.0", False), ("1e9", False), ("99999999999999999999", False)]
