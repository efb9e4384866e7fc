import math
import re
from collections import Counter

import numpy as np
import pytest

from docgraph.llm import ngram_model as N


def tokens_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall("[^\x20\x09-\x0D]+", lower), None]


@pytest.mark.parametrize("top", [70, 10**5, 2**40])
def test_elias_fano_reads_and_finds(top):
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, top, 50 if top == 70 else 5000))
    row = N.EliasFano(values, top)
    assert (row[np.arange(len(values))] == values).all()
    place = {int(v): i for i, v in enumerate(values)}
    asked = np.concatenate([values, rng.integers(0, top, 5000)])
    assert row.find(asked.astype(np.uint64)).tolist() == [place.get(int(a), -1) for a in asked]


def test_trie_finds_counts_of_known_pairs_only():
    rng = np.random.default_rng(2)
    keys = np.unique((rng.integers(0, 300, 20000).astype(np.uint64) << np.uint64(40)) + rng.integers(0, 3000, 20000).astype(np.uint64))
    known, counts = keys[::2], rng.integers(1, 60, len(keys[::2]))
    trie = N.PairTrie(known, counts)
    expected = np.zeros(len(keys), int)
    expected[::2] = counts
    assert (N.COUNTS[trie.find(keys)] == expected).all()
    assert (N.PairTrie(known[:0], counts[:0]).find(keys) == 0).all()


def check_counts(spark, texts, held):
    docs = spark.createDataFrame([(i, t, h, "x") for i, (t, h) in enumerate(zip(texts, held))],
                                 "doc_id long, text string, held_out boolean, score string")
    got = {r["doc_id"]: r for r in N.score_texts(docs).collect()}
    counts = Counter(t for text, h in zip(texts, held) if not h for t in tokens_of(text))
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        own = tokens_of(text)
        base = sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert got[i]["held_out"] == held[i] and abs(got[i]["base_score"] - base) < 1e-9 * max(1, -base)
    return got


def test_counts_and_scores(spark, monkeypatch):
    rng = np.random.default_rng(4)
    after = {w: rng.permutation(40)[:4] for w in range(40)}  # each word has four followers

    def text():
        word, out = int(rng.integers(40)), []
        for _ in range(int(rng.integers(5, 120))):
            out.append(f"Wé{word}" if word % 7 else f"W{word}")
            word = int(after[word][rng.integers(4)])
        return " ".join(out)

    texts = [text() for _ in range(200)] + [None, "", " \t", "unseen words", "Wé1 " * 5000, "a\x85b\x1cc"]
    held = [i % 5 == 0 for i in range(len(texts))]
    monkeypatch.setattr(N, "SECTION_KEYS", 2000)
    got = check_counts(spark, texts, held)
    for i in range(0, 200, 5):  # four followers of forty words: a tenth of a token's uncertainty each
        assert got[i]["score"] > got[i]["base_score"] + 0.5 * (got[i]["n_tokens"] - 2)


def test_nothing_to_learn_from_and_no_documents(spark):
    got = check_counts(spark, ["a b", None], [True, True])
    assert got[0]["score"] == got[0]["base_score"] == 0
    docs = spark.createDataFrame([], "doc_id long, text string, held_out boolean")
    assert N.score_texts(docs).count() == 0


def test_probabilities_of_different_texts_stay_below_one(spark):
    train = ["a b a c", "b a", "c a b b", "a"] * 30
    words = ["a", "b", "c", "unknown"]
    texts = train + words + [f"{u} {w}" for u in words for w in words]
    got = check_counts(spark, texts, [False] * len(train) + [True] * 20)
    assert 0.3 < sum(10 ** got[i]["score"] for i in range(len(train), len(texts))) < 1.01
