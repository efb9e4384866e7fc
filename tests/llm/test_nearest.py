import numpy as np

from docgraph.llm.nearest import nearest_neighbours


def exact(keys, vectors, own, query, n):
    rows = sorted((-float(np.dot(v, query)), k) for k, v in zip(keys, vectors) if k != own)
    return [k for _, k in rows[:n]], [-s for s, _ in rows[:n]]


def frame(spark, keys, vectors):
    rows = [(int(k), [float(c) for c in v], "x") for k, v in zip(keys, vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")


def answers(result):
    found = {}
    for r in result.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    return found


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(90, 8)) * rng.random((90, 1)) * 5
    vectors[10:40] = vectors[7]
    table = frame(spark, range(90), vectors)
    got = answers(nearest_neighbours(table, table.where("vec_id % 9 = 7"), neighbours=6, block_rows=25))
    assert set(got) == set(range(7, 90, 9))
    for own, rows in got.items():
        keys, scores = exact(range(90), vectors, own, vectors[own], 6)
        assert [r[0] for r in rows] == [1, 2, 3, 4, 5, 6]
        assert [r[1] for r in rows] == keys and np.allclose([r[2] for r in rows], scores, atol=1e-12)


def test_recall_of_unclustered_vectors(spark):
    """The hardest case: directions spread evenly, with copies of one vector among them."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(6000, 32))
    vectors[4000:] = vectors[3]
    table = frame(spark, range(6000), vectors)
    got = answers(nearest_neighbours(table, table.where("vec_id % 60 = 0 AND vec_id < 4000"), candidates=400, block_rows=3000))
    hits = [len({r[1] for r in rows} & {*exact(range(6000), vectors, own, vectors[own], 20)[0]}) for own, rows in got.items()]
    assert len(hits) == 67 and np.mean(hits) / 20 >= 0.9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]),
            (7, [2.0, 1.0]), (8, [1.0]), (None, [1.0, 1.0]), (9, []), (7, [3.0, 1.0]), (10, [2.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = answers(nearest_neighbours(table, table.where("vec_id <> 7 OR vec_id IS NULL")))
    assert {k: [r[1] for r in v] for k, v in got.items()} == {1: [7, 7, 10], 10: [7, 7, 1]}
    repeated = table.where("vec_id = 1").union(table.where("vec_id = 1"))
    assert {k: [r[1] for r in v] for k, v in answers(nearest_neighbours(table, repeated)).items()} == {1: [7, 7, 10]}
    assert nearest_neighbours(table.where("false"), table).count() == 0
    assert nearest_neighbours(table, table.where("false")).count() == 0
