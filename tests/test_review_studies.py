"""Similar sets and as-of values against plain Python, with one key that holds many rows."""

import json
import random
import re
from collections import defaultdict

import pytest
import regex
from conftest import make_messages
from docgraph.operators.as_of import value_as_of
from docgraph.plans.graph_jobs import edges_belongs_in_category, edges_reviewed_properties
from docgraph.plans.review_studies import review_words_by_rating


def test_value_as_of_equals_brute_force(spark):
    rng, day = random.Random(6), 86_400
    changes = [(rng.choice("aaab"), rng.randrange(6 * day) // 7200 * 7200, rng.choice([None, 0.0, 1.5, 2.5, 3.5]), o) for o in range(300)]
    asked = [(i, rng.choice("aaabc"), rng.choice([None, rng.randrange(-day, 7 * day) // 7200 * 7200]), "x") for i in range(400)]
    table = lambda rows, columns: spark.createDataFrame(rows, columns).selectExpr("*", "timestamp_seconds(t) AS time").drop("t")
    got = value_as_of(table(asked, "id int, k string, t long, change string"), table(changes, "k string, t long, price double, o long"),
                      "k", "time", "price", ["o"])
    assert got.columns == ["id", "k", "change", "time", "price"]
    for r, (i, k, t, _) in zip(got.orderBy("id").collect(), asked):
        known = [(o, p) for key, at, p, o in changes if key == k and p is not None and t is not None and at <= t]
        assert (r["id"], r["price"]) == (i, max(known)[1] if known else None)


def test_words_by_rating_equal_a_count_by_hand(spark, data_root):
    sf, found = f"{data_root}/sf0.001", defaultdict(list)
    categories = defaultdict(set)
    for r in edges_belongs_in_category(spark, sf).collect():
        categories[r["src"]].add(r["dst"].removeprefix("Category:"))
    for r in edges_reviewed_properties(spark, sf).collect():
        for word in {w.lower() for t in (r["summary"], r["reviewText"]) for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", t or "")}:
            for category in categories[r["dst"]]:
                found[category, word].append(r["rating"])
    rows = {(r["category"], r["word"]): (r["reviews"], r["avg_rating"]) for r in review_words_by_rating(spark, sf).collect()}
    rated = {k: [x for x in v if x is not None] for k, v in found.items()}
    assert len(rows) > 1000 and rows.keys() == found.keys()
    assert all(rows[k] == (len(v), pytest.approx(sum(rated[k]) / len(rated[k])) if rated[k] else None) for k, v in found.items())


def test_words_are_added_up_per_category_before_they_move(spark, scratch):
    """No row is sent for each word of each product; the messages are made up for the test."""
    feeds = {"metadata": [{"asin": f"p{i}", "categories": [["All", "Tea" if i % 2 else "Rice"]]} for i in range(6)],
             "reviews": [{"reviewerID": f"C{c}", "asin": f"p{i}", "overall": float(1 + c), "reviewText": "Good good", "summary": f"w{i}"}
                         for c in range(3) for i in range(7)]}
    for topic, table in (("metadata", "meta_messages"), ("reviews", "review_messages")):
        make_messages(spark, topic, [json.dumps(d) for d in feeds[topic]]).write.parquet(f"{scratch}/{table}.parquet")
    words = review_words_by_rating(spark, scratch)
    moved = re.findall(r"hashpartitioning\((.*?)\)", words._jdf.queryExecution().executedPlan().toString())
    assert [re.sub(r"#\d+", "", keys).split(", ")[:2] for keys in moved if "word#" in keys] == [["category", "word"]]
    got = {(r["category"], r["word"]): (r["reviews"], r["avg_rating"]) for r in words.collect()}
    assert got == {("All", "good"): (18, 2.0), ("Tea", "good"): (9, 2.0), ("Rice", "good"): (9, 2.0)} | {
        (category, f"w{i}"): (3, 2.0) for i in range(6) for category in ("All", "Tea" if i % 2 else "Rice")}
