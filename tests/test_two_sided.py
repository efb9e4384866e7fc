"""Cores and fair ratings against plain Python, with one product that many customers reviewed."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docgraph.operators.two_sided import TwoSidedEdges, edge_cores, fair_ratings


@pytest.fixture(scope="module")
def reviews():
    rng = random.Random(8)
    dense = {(f"c{rng.randrange(25)}", f"p{rng.randrange(20)}") for _ in range(250)}
    thin = {(f"c{rng.randrange(300)}", f"p{int(rng.paretovariate(0.7)) % 90}") for _ in range(400)}
    pairs = dense | thin | {(f"c{i}", "hot") for i in range(200)}
    return [(c, p, rng.choice([1.0, 2.5, 4.0, 5.0, 5.0])) for c, p in sorted(pairs)]


@pytest.mark.parametrize("edges_in_part", [1_000_000, 20])
def test_edge_cores_equal_peeling(spark, reviews, edges_in_part):
    left, expected, k = {(c, p) for c, p, _ in reviews}, {}, 0
    while left:
        k += 1
        while True:
            n = Counter(x for pair in left for x in pair)
            kept = {(c, p) for c, p in left if min(n[c], n[p]) >= k}
            if kept == left:
                break
            left = kept
        expected |= dict.fromkeys(left, k)
    got = edge_cores(spark.createDataFrame(reviews + reviews[:9], "src string, dst string, rating double"), edges_in_part)
    rows = [((r["src"], r["dst"]), r["core"]) for r in got.collect()]
    assert k > 5 and len(rows) == len(expected) and dict(rows) == expected


@pytest.mark.parametrize("edges_in_part", [1_000_000, 20])
def test_fair_ratings_satisfy_both_rules(spark, reviews, edges_in_part):
    fair, trust = fair_ratings(spark.createDataFrame(reviews, "src string, dst string, rating double"), edges_in_part=edges_in_part)
    fair, trust = ({r[0]: r[1] for r in values.collect()} for values in (fair, trust))
    mean = lambda found: sum(found) / len(found)
    assert len(fair) == len({p for _, p, _ in reviews}) and len(trust) == len({c for c, _, _ in reviews})
    for customer, value in trust.items():
        assert value == pytest.approx(1 - mean([abs(r - fair[p]) / 4 for c, p, r in reviews if c == customer]), abs=1e-6)
    for product, value in fair.items():
        assert value == pytest.approx(3 + mean([trust[c] * (r - 3) for c, p, r in reviews if p == product]), abs=1e-6)


def test_no_reviews_have_no_cores_and_no_ratings(spark):
    empty = spark.createDataFrame([], "src string, dst string, rating double")
    assert edge_cores(empty).isEmpty() and all(values.isEmpty() for values in fair_ratings(empty))


def test_only_values_move_to_edges_kept_in_place(spark, reviews):
    sides = TwoSidedEdges(spark.createDataFrame([r[:2] for r in reviews], "src string, dst string"))
    sides.keep_in_place()
    for end, other in (("src", "dst"), ("dst", "src")):
        values = sides.edges.groupBy(end).agg(F.count("*").alias("value")).checkpoint().hint("merge")
        plan = sides.gather(values, end, F.sum("value"))._jdf.queryExecution().executedPlan().toString()
        # One shuffle for the values and one for the totals.
        assert plan.count("ENSURE_REQUIREMENTS") <= 2 and f"hashpartitioning({other}" in plan
    sides.release()
