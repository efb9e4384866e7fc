import os
import random

import pytest

from docgraph.llm import pieces
from docgraph.llm.pieces import decode_pieces, encode_pieces

# Made up for the test: runs of spaces, markers, bytes that the vocabulary lacks, special names.
TEXTS = [None, "", " ", "  ", "a", "a ", "a  ", "   a b", "▁a▁▁ b▁", "a\x00b", "\n", "one\ntwo\t three", "﻿a", "<s> </s> <unk> <0x41>",
         "日本語 テスト", "👩‍👩‍👧 ok", "é é", "x" * 30000, "word " * 20000, " " * 5000, "word　word"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(spark, model, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    library, rng = SentencePieceProcessor(model_file=model), random.Random(4)
    texts = TEXTS + ["".join(rng.choices("ab  ▁.\né字1", k=rng.randrange(40))) for _ in range(500)] + TEXTS
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id int, text string, IDS string, decoded string")
    got = decode_pieces(encode_pieces(docs, model), model)
    assert got.columns == ["doc_id", "text", "ids", "decoded"]
    rows = got.collect()
    assert [r["doc_id"] for r in rows] == [*range(len(texts))]
    for row in rows:
        ids = library.encode(row["text"] or "")
        assert row["ids"] == ids and row["decoded"] == library.decode(ids)


def test_table_starts_anew_when_full(model, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 50)
    table = pieces.WordTable(model)
    for i in range(0, 300, 30):
        texts = [f"number {n} of  {n * n}" for n in range(i, i + 30)]
        ids, sizes = table.encode(texts)
        assert ids.tolist() == sum(table.model.encode(texts), []) and sizes.tolist() == [*map(len, table.model.encode(texts))]


def test_empty_table(spark, model):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_pieces(encode_pieces(docs, model), model).count() == 0
    nothing = spark.createDataFrame([(None,), ([],), ([264, 259],)], "ids array<int>")
    assert [r["decoded"] for r in decode_pieces(nothing, model).collect()] == ["", "", "a  "]
