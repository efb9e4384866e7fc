"""Operators checked against brute-force versions on small rows that the tests build."""

import itertools
import math
import random
from collections import Counter

import pytest

from docgraph.operators import heavy_hitters, pairs, sampling


def test_shared_group_pairs_matches_brute_force_with_tiny_buckets(spark):
    rng = random.Random(3)
    membership = {(f"c{c}", f"i{rng.randint(0, 30)}") for c in range(40) for _ in range(rng.randint(1, 6))}
    # One group holding a large share of all members, as a hot customer would.
    membership |= {("hot", f"i{i}") for i in range(31)}
    df = spark.createDataFrame(sorted(membership), "g string, m string")
    got = {(r["member_a"], r["member_b"]): r["shared"] for r in
           pairs.shared_group_pairs(df, "g", "m", min_shared=2, block=4).collect()}
    groups = {}
    for g, m in membership:
        groups.setdefault(g, set()).add(m)
    brute = Counter()
    for members in groups.values():
        for a, b in itertools.combinations(sorted(members), 2):
            brute[(a, b)] += 1
    assert got == {k: v for k, v in brute.items() if v >= 2}


@pytest.mark.parametrize("least, large", [(1, 62), (1, 2), (2, 2), (3, 3)])
def test_shared_group_pairs_with_large_and_small_groups(spark, monkeypatch, least, large):
    monkeypatch.setattr(pairs, "LARGE_GROUPS", large)
    rng = random.Random(8)
    groups = {f"g{g}": {f"i{rng.randrange(30):02}" for _ in range(3 + 60 // (g + 1))} for g in range(25)}
    df = spark.createDataFrame([(g, m) for g, members in groups.items() for m in members], "g string, m string")
    brute = Counter(pair for members in groups.values() for pair in itertools.combinations(sorted(members), 2))
    got = pairs.shared_group_pairs(df, "g", "m", min_shared=least, block=4).collect()
    assert {(r[0], r[1]): r[2] for r in got} == {k: v for k, v in brute.items() if v >= least}


def test_pairs_that_share_one_large_group_stay_in_the_join(spark):
    rows = [("hot", f"i{i}") for i in range(100)] + [("warm", "i1"), ("warm", "i2")]
    met = pairs.met_pairs(spark.createDataFrame(rows, "g string, m string"), 2, 16)
    assert [tuple(r) for r in met.collect()] == [("i1", "i2", 2, 0)]


def test_misra_gries_bounds(spark):
    rng = random.Random(1)
    keys = ["hot"] * 3000 + ["warm"] * 800 + [f"k{rng.randint(0, 5000)}" for _ in range(16000)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(6)
    n, k = len(keys), 50
    found = {r["key"]: r["estimate"] for r in heavy_hitters.heavy_hitters(df, "key", 0.02, k).collect()}
    truth = Counter(keys)
    assert "hot" in found and "warm" in found
    for key, est in found.items():
        assert truth[key] - n / (k + 1) * 1.0001 <= est <= truth[key]


def test_sample_per_group_is_uniform_sized_and_reproducible(spark):
    rows = [(f"g{g}", f"s{i}") for g in range(20) for i in range(g)]
    df = spark.createDataFrame(rows, "g string, s string")
    a = sorted(sampling.sample_per_group(df, "g", ["s"], 5, seed=3).collect())
    b = sorted(sampling.sample_per_group(df, "g", ["s"], 5, seed=3).collect())
    c = sorted(sampling.sample_per_group(df, "g", ["s"], 5, seed=4).collect())
    assert a == b and a != c
    per = Counter(r["g"] for r in a)
    assert all(per[f"g{g}"] == min(g, 5) for g in range(1, 20))
    assert len(set(a)) == len(a)


def test_change_log_across_offset_blocks(spark):
    from docgraph.operators.changes import change_log
    rng = random.Random(8)
    rows = []
    for offset in range(300):
        key = "hot" if rng.random() < 0.6 else f"k{rng.randint(0, 4)}"
        value = rng.choice([None, "a", "b", "b "])
        rows.append((key, rng.randint(0, 1), offset, value))
    df = spark.createDataFrame(rows, "key string, partition int, offset long, v string")
    got = sorted(change_log(df, "key", "v", "old", "new", block=7).collect())
    last, expected = {}, []
    for key, part, offset, value in sorted(rows, key=lambda r: (r[2], r[1])):
        if value is None:
            continue
        if last.get(key) != value:
            expected.append((key, part, offset, last.get(key), value))
        last[key] = value
    assert [tuple(r) for r in got] == sorted(expected)


def test_category_rating_trends_follow_the_monthly_means(spark, data_root):
    from docgraph.plans import reports
    sf = f"{data_root}/sf0.001"
    monthly = {(r["category"], r["month"]): r["avg_rating"]
               for r in reports.category_monthly_ratings(spark, sf).collect()}
    for r in reports.category_rating_trends(spark, sf).collect():
        earlier = [m for (c, m) in monthly if c == r["category"] and m < r["month"]]
        if not earlier:
            assert r["previous_month"] is None and r["change"] is None
        else:
            assert r["previous_month"] == max(earlier)
            prev = monthly[(r["category"], max(earlier))]
            if prev is not None and r["avg_rating"] is not None:
                assert abs(r["change"] - (r["avg_rating"] - prev)) < 1e-9
