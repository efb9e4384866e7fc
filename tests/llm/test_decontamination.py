import random
import re

from docgraph.llm.decontamination import find_benchmark_passages, text_without_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute_force(doc, items, width=10):
    words, inside, found = WORD.findall(lower(doc)), set(), set()
    for item, text in items:
        own = WORD.findall(lower(text))
        size = min(width, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                inside |= set(range(i, i + size))
                found.add(str(item) if item is not None else "")
    return len(words), sorted(inside), sorted(found)


def cases():
    rng = random.Random(5)
    word = lambda: rng.choice(["été", "a", "B", "c1", "dd", "x,y", "É", "straße"])
    items = [(i, " ".join(word() for _ in range(rng.choice([3, 9, 10, 14, 30])))) for i in range(12)]
    items += [(90, None), (91, ""), (92, "..."), (None, "only one null id here"), (1, items[0][1]), (93, "solo")]
    docs = [" ".join(word() for _ in range(rng.randrange(60))) for _ in range(40)]
    docs += [f"intro {t} - outro" for _, t in items if t] + [items[4][1].upper() * 2, None, "", "!!", "solo\0SOLO"]
    return docs, items


def check(spark, **kw):
    docs, items = cases()
    table = spark.createDataFrame([(i, d, 7, 8, 9) for i, d in enumerate(docs)], "doc_id long, text string, items int, found0 int, row int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_passages(table, bench, **kw).orderBy("doc_id").collect()
    for row, doc in zip(got, docs, strict=True):
        assert (row["found0"], row["row"]) == (8, 9)
        inside = [i for s in row["spans"] for i in range(s["first"], s["last"] + 1)]
        assert (row["n_words"], inside, list(row["items"])) == brute_force(doc, items), doc


def test_equals_brute_force(spark):
    check(spark)


def test_a_benchmark_in_parts_gives_the_same(spark):
    check(spark, broadcast_bytes=400)


def test_cutting_spans_leaves_the_rest(spark):
    passage = "One two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Before, {passage}! After."), (2, "Clean text.")], "doc_id long, text string")
    bench = spark.createDataFrame([("q", passage)], "item_id string, text string")
    got = find_benchmark_passages(docs, bench).select("doc_id", text_without_spans("text", "spans").alias("t"))
    assert {r["doc_id"]: r["t"] for r in got.collect()} == {1: "Before, ! After.", 2: "Clean text."}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id string, text string")
    assert find_benchmark_passages(docs, bench).first()["items"] == []
    assert find_benchmark_passages(docs.where("false"), bench).count() == 0
