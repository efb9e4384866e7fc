"""Graph algorithms against brute-force versions on small graphs built by the tests."""

import itertools
import random

import numpy as np
import pytest

from docgraph.operators import graph_algorithms as GA


def _graph(spark, edges, extra_vertices=()):
    vs = sorted({v for e in edges for v in e} | set(extra_vertices))
    return (spark.createDataFrame([(v,) for v in vs], "id string"),
            spark.createDataFrame(edges, "src string, dst string"), vs)


def test_components_on_a_long_chain_and_islands(spark):
    chain = [(f"v{i:03d}", f"v{i + 1:03d}") for i in range(60)]
    edges = chain[::-1] + [("x1", "x2"), ("x2", "x1"), ("y", "y")]
    vertices, e, _ = _graph(spark, edges, ["lonely"])
    got = {r["id"]: r["component"] for r in GA.connected_components(vertices, e).collect()}
    assert all(got[f"v{i:03d}"] == "v000" for i in range(61))
    assert got["x1"] == got["x2"] == "x1" and got["y"] == "y" and got["lonely"] == "lonely"


def test_components_of_a_path_in_an_unkind_order(spark):
    path = [0, *range(999, 0, -1)]
    edges = [(f"{a:04d}", f"{b:04d}") for a, b in zip(path, path[1:])]
    vertices, e, _ = _graph(spark, edges)
    assert {r["component"] for r in GA.connected_components(vertices, e).collect()} == {"0000"}


def test_components_of_random_graphs(spark):
    rng = random.Random(8)
    edges = [(f"n{rng.randint(0, 299)}", f"n{rng.randint(0, 299)}") for _ in range(170)]
    vertices, e, vs = _graph(spark, edges)
    least = {v: v for v in vs}
    for _ in vs:
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    assert {r["id"]: r["component"] for r in GA.connected_components(vertices, e).collect()} == least
    assert GA.linked_components(e.where("false")).count() == 0


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(2)
    edges = sorted({(f"n{rng.randint(0, 14)}", f"n{rng.randint(0, 14)}") for _ in range(40)})
    edges = [e for e in edges if e[0] != e[1]]
    vertices, e, vs = _graph(spark, edges, ["n99"])
    got = {r["id"]: r["rank"] for r in GA.pagerank(vertices, e).collect()}
    idx = {v: i for i, v in enumerate(vs)}
    n = len(vs)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    r = np.full(n, 1 / n)
    for _ in range(500):
        new = np.full(n, 0.15 / n) + 0.85 * r[out == 0].sum() / n
        for s, d in edges:
            new[idx[d]] += 0.85 * r[idx[s]] / out[idx[s]]
        r = new
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[v] - r[idx[v]]) / r[idx[v]] for v in vs) < 1e-6


@pytest.mark.parametrize("algorithm", [GA.pagerank, GA.label_propagation])
def test_rounds_do_not_move_edges(spark, monkeypatch, algorithm):
    vertices, e, _ = _graph(spark, [(f"n{a}", f"n{b}") for a, b in itertools.permutations(range(6), 2)])
    kept, keep = {}, GA._in_place

    def noting(df, key, partitions):
        kept.setdefault(key, df)
        return keep(df, key, partitions)

    monkeypatch.setattr(GA, "_in_place", noting)
    algorithm(vertices, e)
    edges, values = keep(kept["src"], "src", 2), keep(kept["id"].withColumnRenamed("id", "src"), "src", 2)
    assert edges.count() == 30 and values.count() == 6
    plan = edges.join(values.hint("merge"), "src")._jdf.queryExecution().executedPlan().toString()
    assert "ENSURE_REQUIREMENTS" not in plan


def test_triangles_match_brute_force(spark):
    rng = random.Random(4)
    edges = [(f"n{rng.randint(0, 12)}", f"n{rng.randint(0, 12)}") for _ in range(45)]
    edges += [("hub", f"n{i}") for i in range(13)]
    vertices, e, vs = _graph(spark, edges)
    got = {r["id"]: (r["triangles"], r["degree"]) for r in GA.triangle_counts(vertices, e).collect()}
    adj = {v: set() for v in vs}
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    tri = {v: 0 for v in vs}
    for a, b, c in itertools.combinations(vs, 3):
        if b in adj[a] and c in adj[a] and c in adj[b]:
            for v in (a, b, c):
                tri[v] += 1
    assert got == {v: (tri[v], len(adj[v])) for v in vs}


def test_triangle_candidates_travel_in_lists_not_as_rows(spark):
    vertices, e, _ = _graph(spark, [(f"n{a}", f"n{b}") for a, b in itertools.combinations(range(30), 2)])
    counts = GA.triangle_counts(vertices, e)
    assert {(r["triangles"], r["degree"]) for r in counts.collect()} == {(29 * 28 // 2, 29)}
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and "array_intersect" in plan and not any(" AND " in line for line in joins)


def test_reachable_within_hops(spark):
    edges = [("s", "a"), ("a", "b"), ("b", "c"), ("c", "d"), ("a", "s"), ("s", "c")]
    _, e, _ = _graph(spark, edges)
    got = {r["id"]: r["hops"] for r in GA.reachable_within(e, "s", 3).collect()}
    assert got == {"a": 1, "c": 1, "b": 2, "d": 2}


def test_label_propagation_separates_two_cliques(spark):
    left = [(f"a{i}", f"a{j}") for i in range(5) for j in range(5) if i < j]
    right = [(f"b{i}", f"b{j}") for i in range(5) for j in range(5) if i < j]
    vertices, e, _ = _graph(spark, left + right + [("a0", "b0")], ["solo"])
    got = {r["id"]: r["community"] for r in GA.label_propagation(vertices, e).collect()}
    assert len({got[f"a{i}"] for i in range(1, 5)}) == 1
    assert len({got[f"b{i}"] for i in range(1, 5)}) == 1
    assert got["a1"] != got["b1"] and got["solo"] == "solo"
