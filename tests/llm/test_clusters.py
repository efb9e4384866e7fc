import hashlib
import math

import numpy as np
import pytest

from docgraph.llm.clusters import choose_pivots, cluster_vectors, distances, nearest_centroids


def by_hand(rows, clusters, rounds, dimensions, scale):
    """All distances to all centroids in every round, in whole numbers."""
    kept = [(k, [math.floor(x * scale) for x in v]) for k, v in rows
            if k is not None and v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]
    def assign():
        return [min((sum((x - y) ** 2 for x, y in zip(v, c)), i) for i, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        near = assign()
        for i in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, near) if c == i]
            if own:
                centroids[i] = [sum(column) // len(own) for column in zip(*own)]
    near = assign()
    sums = {i: sum(d for d, c in near if c == i) for i in range(len(centroids))}
    return sorted((k, c, d, sums[c], sum(sums.values()), tuple(centroids[c])) for (k, _), (d, c) in zip(kept, near))


def clustered(rows, **options):
    return sorted((r["vec_id"], r["cluster"], r["distance"], r["cluster_inertia"], r["inertia"], tuple(r["centroid"]))
                  for r in cluster_vectors(rows, **options).collect())


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_equals_brute_force(spark, spread):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(5, 12))[rng.integers(0, 5, 400)] + rng.normal(size=(400, 12)) * spread
    vectors[50:180] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    options = {"clusters": 6, "rounds": 4, "dimensions": 12, "scale": 100}
    assert clustered(table, **options) == by_hand(rows, **options)


def test_bounds_spare_distances():
    rng = np.random.default_rng(7)
    centroids = rng.integers(-100_000, 100_000, (20, 16))
    vectors = centroids[rng.integers(0, 20, 2000)] + rng.integers(-500, 500, (2000, 16))
    pivots = choose_pivots(vectors, 8)
    cluster, distance, measured = nearest_centroids(vectors, distances(vectors, pivots), centroids, distances(centroids, pivots))
    every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert np.array_equal(cluster, every.argmin(axis=1)) and np.array_equal(distance, every.min(axis=1))
    assert measured < 0.2 * every.size


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 0.5]), (2, None), (3, [nan, 1.0]), (4, [1.0]), (5, []), (6, [inf, 0.0]), (7, [None, 1.0]),
            (None, [1.0, 1.0]), (8, [0.5, 0.5]), (8, [0.5, 0.5]), (9, [-0.1, 3.0])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, key string, cluster int")
    options = {"clusters": 3, "rounds": 2, "dimensions": 2, "scale": 10}
    assert clustered(table, **options) == by_hand(rows, **options)
    huge = spark.createDataFrame([(1, [1e300, 0.0])], "vec_id long, embedding array<double>")
    assert clustered(huge, **options) == clustered(table.where("false"), **options) == []
