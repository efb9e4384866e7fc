"""Encoding texts into the pieces of a SentencePiece model, and decoding them.

Pieces of the usual vocabularies never reach over the marker that stands for a space: they hold
markers at their start only. A text's pieces are then those of its marked words in turn, so each
different marked word (its spaces and what follows up to the next space) is segmented once and kept
in a table. A text's ids are read from that table, in the order of its words.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docgraph.llm.tables import keep_in_worker, read_table, without_columns

MARKER = "▁"

#: Marked words that a Python worker remembers, about 250 bytes each.
REMEMBERED_WORDS = 300_000
#: Ids that it remembers, as single words can be as long as texts.
REMEMBERED_IDS = 2_000_000
#: Bytes of text, or ids, that are worked on at once. A larger row is a group of its own.
BYTES_AT_ONCE = 1_000_000

_MARKED_WORD = re.compile(" +[^ ]*")


def _processor(path: str):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=path)


class WordTable:
    """Ids of marked words, each segmented when first met."""

    def __init__(self, path: str):
        self.model = _processor(path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces) or self.model.normalize("Ａ  b ") != "▁Ａ▁▁b▁":
            raise ValueError(f"{path} has pieces that span words, or changes texts before it segments them")
        self.forget()

    def forget(self):
        self.numbers: dict[str, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def _learn(self, words: list[str]):
        # The model puts a marker before a text unless it is empty.
        found = self.model.encode([word[1:] for word in words], num_threads=1)
        if " " in words:
            found[words.index(" ")] = [self.model.piece_to_id(MARKER)]
        self.numbers.update(zip(words, count(len(self.numbers))))
        self.ends.extend(accumulate(map(len, found[1:]), initial=len(self.ids) + len(found[0])) if found else ())
        self.ids.extend(chain.from_iterable(found))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in turn, and how many each text has."""
        split = [_MARKED_WORD.findall(" " + t.replace(MARKER, " ")) if t else [] for t in texts]
        new = set(chain.from_iterable(split)).difference(self.numbers)
        if len(self.numbers) + len(new) > REMEMBERED_WORDS or len(self.ids) > REMEMBERED_IDS:
            self.forget()
            new = set(chain.from_iterable(split))
        self._learn([*new])
        words = np.fromiter(map(len, split), np.int64, len(split))
        number = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64, words.sum())
        ends = np.array(self.ends)
        start, size = ends[number], ends[number + 1] - ends[number]
        before = np.cumsum(size) - size
        ids = np.array(self.ids, np.int32)[np.repeat(start - before, size) + np.arange(size.sum())]
        return ids, np.diff(np.append(before, len(ids))[np.append(0, np.cumsum(words))])


def _groups(column: pa.Array, sizes: pa.Array, at_once: int) -> Iterator[pa.Array]:
    """The column in parts, in which rows that hold more than ``at_once`` in all don't come together."""
    start, size = 0, 0
    for row, own in enumerate(sizes.fill_null(0).to_pylist()):
        if row > start and size + own > at_once:
            yield column[start:row]
            start, size = row, 0
        size += own
    yield column[start:]


def encode_pieces(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """The documents with ``ids``, the piece ids of each whole text, as the model itself gives them.

    No begin or end ids are added. A null or empty text has none; repeated rows are each encoded. An
    input column ``ids`` is replaced. ``model`` is a file that every worker can open; one whose
    pieces span words or that normalises texts is refused.
    """
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = keep_in_worker(WordTable, model)
        for texts in batches:
            for group in _groups(texts, pc.binary_length(texts), BYTES_AT_ONCE):
                ids, sizes = table.encode([t or "" for t in group.to_pylist()])
                yield pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), ids)

    return without_columns(docs, "ids").withColumn("ids", encode(F.col(text).cast("string")))


def decode_pieces(docs: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """The documents with ``decoded``, the text that the model makes of each row's ids.

    Null or no ids give an empty text. An input column ``decoded`` is replaced.
    """
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = keep_in_worker(WordTable, model).model
        for rows in batches:
            for group in _groups(rows, rows.value_lengths(), BYTES_AT_ONCE):
                every, ends = group.flatten().to_numpy(), np.cumsum(group.value_lengths().fill_null(0).to_numpy())
                yield pa.array([processor.decode(every[a:b].tolist()) for a, b in zip([0, *ends], ends)], pa.string())

    return without_columns(docs, "decoded").withColumn("decoded", decode(F.col(ids)))


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Checksums of all documents' piece ids and of the texts decoded from them.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names, unless given.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    return decode_pieces(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
