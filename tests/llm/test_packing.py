import itertools
import os

import numpy as np
import pytest

from docgraph.llm.packing import choose_cuts, pack_documents

TEXTS = [
    "The quick brown fox. It's there!", None, "", "   \n ", "ÉTÉ Straße İstanbul ΣΑΣ don't 12,5 éa", "x" * 5000,
    "word " * 3000, "<|endoftext|> a b\x1cc\x85d", "!!! ... '' 's'str", "Un. Deux. Trois! " * 400, "日本語。テスト",
]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("length", [256, 20])
def test_pieces_join_to_the_tokenised_documents(spark, tokenizer, length):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS * 2)], "doc_id long, text string, offset int")
    got = pack_documents(docs.coalesce(1), tokenizer, length=length).collect()
    for i, text in enumerate(TEXTS * 2):
        own = sorted((r for r in got if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r["doc_tokens"] == len(ids) for r in own)
        assert [r["start"] for r in own] == [0, *itertools.accumulate(len(r["ids"]) // 4 for r in own)][:-1]
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], len(r["ids"]) // 4, r["doc_id"]))
    total = 0
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [0, *itertools.accumulate(p[1] for p in pieces)][:-1]
        assert [p[2] for p in pieces] == sorted(p[2] for p in pieces)
        assert sum(p[1] for p in pieces) <= length
        total += sum(p[1] for p in pieces)
    assert total / (length * len(sequences)) > (0.95 if length > 64 else 0.7)


def test_cuts_cost_the_least():
    rng = np.random.default_rng(3)
    for _ in range(60):
        n, length = int(rng.integers(1, 14)), 4
        costs = rng.integers(-1, 6, n + 1)
        costs[0] = costs[n] = 0
        if np.diff(np.flatnonzero(costs >= 0)).max() > length:
            continue
        def price(cuts):
            edges = [0, *cuts]
            return sum(length - (b - a) + costs[b] for a, b in zip(edges, cuts))
        allowed = [p for p in range(1, n) if costs[p] >= 0]
        every = [[*c, n] for k in range(len(allowed) + 1) for c in itertools.combinations(allowed, k)]
        best = min(price(c) for c in every if max(np.diff([0, *c])) <= length)
        cuts = choose_cuts(costs, length)
        assert price(cuts) == best and max(np.diff([0, *cuts])) <= length


def test_blocks_carry_their_last_sequence_on(spark, tokenizer):
    docs = spark.range(0, 400, 1, 1).selectExpr("id AS doc_id", "repeat('some words here. ', 40) AS text")
    got = pack_documents(docs, tokenizer, length=2048).collect()
    sizes = {}
    for r in got:
        sizes[r["sequence_id"]] = sizes.get(r["sequence_id"], 0) + len(r["ids"]) // 4
    assert sum(sizes.values()) == 400 * 161
    assert len(sizes) <= 1.02 * sum(sizes.values()) / 2048 + 1


def test_empty_table(spark, tokenizer):
    assert pack_documents(spark.range(0).selectExpr("id AS doc_id", "'' AS text"), tokenizer).count() == 0
