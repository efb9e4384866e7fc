"""Ranks of held-out products against plain Python, with one product that most customers reviewed."""

import random
from collections import defaultdict

import pytest

from docgraph.operators.backtest import rank_last_items


@pytest.mark.parametrize("edges_in_part", [1_000_000, 15])
def test_ranks_equal_brute_force(spark, edges_in_part):
    rng = random.Random(3)
    product = lambda: rng.choice(["hot", *[f"p{i}" for i in range(12)]])
    reviews = [(f"c{rng.randrange(60)}", product(), rng.choice([None, *range(20)])) for _ in range(260)] + [(None, "hot", 3)]
    named = [(product(), rng.choice(["viewed", "bought"]), product(), rng.randrange(25)) for _ in range(220)]
    seconds = lambda rows, columns, time: spark.createDataFrame(rows, f"{columns}, t long").selectExpr("*", f"timestamp_seconds(t) AS {time}").drop("t")
    got = rank_last_items(seconds(reviews, "reviewerID string, asin string", "time"),
                          seconds(named, "asin string, list string, target string", "timestamp"), edges_in_part)
    first = defaultdict(dict)
    for customer, asin, time in reviews:
        if customer and time is not None:
            first[customer][asin] = min(time, first[customer].get(asin, 99))
    expected = set()
    for customer, own in first.items():
        until, held = max((t, a) for a, t in own.items())
        history, found = own.keys() - {held}, defaultdict(set)
        for asin, name, target, since in named:
            if asin in history and target not in history and since < until:
                found[target].add((asin, name))
        order = sorted(found, key=lambda a: (-len(found[a]), a))
        if history:
            expected.add((customer, held, len(history), len(found), order.index(held) + 1 if held in found else None))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected) and set(rows) == expected and any(r[-1] for r in rows)
