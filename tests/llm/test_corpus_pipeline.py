import random

import corpus_pipeline as C
from docgraph.llm.surrogates import find_personal_data


def make_tables(spark, folder):
    """A small corpus; its personal data is made up."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["the", "ing", "er", "on", "at", "re"]) for _ in range(rng.randint(1, 3)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage = prose(40)
    copied = prose(400)
    texts = {
        1: prose(300), 2: copied, 3: copied, 4: copied.replace("the ", "THE "), 5: f"{prose(60)} {passage} {prose(60)}",
        6: f"{prose(80)} mail ann.b1@mail.example.com now {prose(50)}", 7: None, 8: "", 9: "12 ... !!", 10: prose(3000),
    }
    rows = [(i, t, "en" if i != 1 else None, "src", len(t or ""), "own") for i, t in texts.items()]
    rows += [rows[0], rows[1]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, score string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts


def test_each_stage_decides_about_what_is_left(spark, scratch):
    texts = make_tables(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns = docs.columns
    left = {"language": [1, 1, 2, 2, 3, 4, 5, 6, 10], "near_duplicates": [1, 2, 5, 6, 10],
            "decontamination": [1, 2, 6, 10], "personal_data": [1, 2, 6, 10]}
    for name, stage in C.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        rows = docs.collect()
        assert docs.columns == columns and all(r["score"] == "own" for r in rows)
        assert sorted(r["doc_id"] for r in rows) == left[name], name
        docs = spark.createDataFrame(rows, docs.schema)
    final = {r["doc_id"]: r for r in rows}
    assert all(final[i]["text"] == texts[i] for i in (1, 2, 10))
    assert "ann.b1" not in final[6]["text"] and len(find_personal_data(final[6]["text"])) == 1
    assert all(r["n_chars"] == len(r["text"]) for r in rows)


def test_each_group_of_near_duplicates_keeps_one_row(spark, scratch):
    """Also where ids repeat with different texts or are missing."""
    x, y, z, u = (" ".join(f"{c}{i}" for i in range(50)) for c in "xyzu")
    rows = [(3, x), (5, x), (5, y), (7, y), (9, z), (9, u), (None, u), (None, "alone"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = C.drop_near_duplicates(spark, docs, scratch).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(3, x), (5, y), (9, z), (9, u), (None, "alone")], key=str)


def test_run_packs_what_is_left(spark, scratch):
    make_tables(spark, scratch)
    assert {r["doc_id"] for r in C.run(spark, scratch).collect()} == {1, 2, 6, 10}


def test_stages_take_an_empty_table(spark, scratch):
    make_tables(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet").where("false")
    for _, stage in C.STAGES:
        assert stage(spark, docs, scratch).count() == 0


def test_other_and_doubtful_languages_go(spark, scratch):
    rows = [(1, "the cat and the hat are in the house", "en"), (2, "le chat et la souris sont dans la maison", "fr"),
            (3, "qqq", None), (4, "THE HAT AND THE CAT", None), (5, "la maison et le chat", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = lambda **options: [r["doc_id"] for r in C.keep_known_languages(spark, docs, scratch, **options).orderBy("doc_id").collect()]
    assert kept() == [1, 2, 4, 5] and kept(least_score=0.0) == [1, 2, 3, 4, 5]
    assert kept(wanted=("fr",)) == [2, 5] and kept(wanted=("de",)) == []
