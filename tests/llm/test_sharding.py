from collections import Counter

from docgraph.llm.sharding import interleave_into_shards


def test_every_shard_has_the_mixture(spark):
    rows = [(i, "big" if i % 10 < 7 else "small" if i % 10 < 9 else None) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    got = interleave_into_shards(docs, "doc_id", "source", shards=8, buckets=16).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(2000))
    by_shard = Counter(r["shard"] for r in got)
    assert set(by_shard) == set(range(8)) and set(by_shard.values()) == {250}
    for source, total in (("big", 1400), ("small", 400), (None, 200)):
        per = Counter(r["shard"] for r in got if r["source"] == source)
        assert all(abs(per[s] - total / 8) <= 2 for s in range(8))
    for s in range(8):
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(250))


def test_many_sources_of_one_row_leave_room_for_a_large_one(spark):
    docs = spark.range(9000).selectExpr("id AS doc_id", "IF(id < 6000, 'large', concat('host', id)) AS source")
    got = interleave_into_shards(docs, "doc_id", "source").collect()
    assert len({(r["shard"], r["slot"]) for r in got}) == 9000
    large = Counter(r["shard"] for r in got if r["source"] == "large")
    assert all(abs(large[s] - 375) < 75 for s in range(16))


def test_order_is_fixed_by_the_seed_alone(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "'a' AS source")
    place = lambda df, **kw: {r["doc_id"]: (r["shard"], r["slot"])
                              for r in interleave_into_shards(df, "doc_id", "source", 4, **kw).collect()}
    assert place(docs) == place(docs.repartition(7))
    assert place(docs) != place(docs, seed=18)


def test_odd_rows(spark):
    schema = "doc_id long, source string, shard string, Slot int"
    docs = spark.createDataFrame([(None, None, "x", 1), (5, "a", None, 2), (5, "a", None, 2), (5, "a", "y", 3)], schema)
    got = interleave_into_shards(docs, "doc_id", "source", shards=3)
    assert got.columns == ["doc_id", "source", "shard", "slot"]
    rows = got.collect()
    assert sorted(Counter(r["shard"] for r in rows).values()) == [1, 1, 2]
    assert [r["doc_id"] for r in rows].count(5) == 3
    assert interleave_into_shards(docs.where("false"), "doc_id", "source").count() == 0
