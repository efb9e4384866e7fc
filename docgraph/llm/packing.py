"""Packing tokenised documents into sequences of a fixed length, in their order.

Documents are laid end to end. Where to cut that stream is chosen by dynamic programming: a
sequence that isn't full costs its padding, a cut inside a document costs a penalty that is small
at a sentence's end and larger elsewhere. The best earlier cut for each position is the minimum of
a sliding window, which a monotone queue gives in constant time per position.

Every task packs the documents it reads, block by block, and carries the last sequence of a block
into the next one, so nothing is shuffled and only a task's last sequence is padded for want of
text.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docgraph.llm.tables import keep_in_worker, read_table

SEQUENCE_TOKENS = 2048
END_ID = 1

#: Costs in padding tokens of a cut at a sentence's end, and of one elsewhere in a document.
SENTENCE_CUT, OTHER_CUT = 16, 48
#: Cuts away from sentence ends are tried at multiples of this many tokens.
CUT_STEP = 64
#: Tokens that are packed at once.
BLOCK_TOKENS = 1 << 20

#: Words that a Python worker remembers the ids of, about 250 bytes each.
REMEMBERED_WORDS = 1_000_000

_WORD_AND_SIGNS = regex.compile(r"(\p{L}+)([^\s\p{L}\p{N}']*)")


class _WordIds(dict):
    """Token ids, as unsigned 32-bit integers, of stretches without spaces.

    The tokenizer drops white space and lets no token span it, so a text's ids are those of its
    stretches in turn. Letters followed by signs go to its merges apart and in lower case, as the
    tokenizer would send them: this keeps the number of different words small.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.normalize = self.tokenizer.model, self.tokenizer.normalizer.normalize_str
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.parts: dict[str, bytes] = {}

    def _merged(self, part: str) -> bytes:
        """Ids of letters, or of signs, that are already normal."""
        ids = self.parts.get(part)
        if ids is None:
            symbols = part if part.isascii() else self.bytes.pre_tokenize_str(part)[0][0]
            ids = self.parts[part] = array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()
        return ids

    def __missing__(self, stretch: str) -> bytes:
        if len(self) + len(self.parts) > REMEMBERED_WORDS:
            self.clear()
            self.parts.clear()
        normal = stretch.lower() if stretch.isascii() else self.normalize(stretch)
        if match := _WORD_AND_SIGNS.fullmatch(normal):
            ids = self._merged(match[1]) + (self._merged(match[2]) if match[2] else b"")
        else:
            ids = np.array(self.tokenizer.encode(stretch, add_special_tokens=False).ids, "<u4").tobytes()
        self[stretch] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def sentence_ends(self) -> np.ndarray:
        """For each id, whether its token closes a sentence."""
        ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for i in range(len(ends)):
            ends[i] = self.tokenizer.decode([i]).strip().endswith((".", "!", "?", "…", "。", "！", "？"))
        return ends


def choose_cuts(costs: np.ndarray, length: int) -> list[int]:
    """Cut positions of least total cost.

    ``costs[p]`` is the cost of a cut before token p, negative where none may be; the last position
    is always cut. Two allowed positions in turn must not be further apart than ``length``.
    """
    positions = np.flatnonzero(costs >= 0)
    cost = costs[positions].tolist()
    positions = positions.tolist()
    # reach[i]: least cost of all up to position i, plus the position itself
    reach, before, queue = [0], [0], deque([0])
    for j in range(1, len(positions)):
        here = positions[j]
        while positions[queue[0]] < here - length:
            queue.popleft()
        best = queue[0]
        value = reach[best] + length + cost[j]
        reach.append(value)
        before.append(best)
        while queue and reach[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(positions) - 1
    while j:
        cuts.append(positions[j])
        j = before[j]
    return cuts[::-1]


def _pack(documents: Iterable[tuple], ends: np.ndarray, length: int) -> Iterator[list[tuple]]:
    """Lists of pieces (key, start, document tokens, sequence, offset, ids) of (key, ids)."""
    waiting, size, sequence = [], 0, 0

    def flush(last: bool):
        nonlocal waiting, size, sequence
        stream = np.concatenate([ids for _, _, _, ids in waiting])
        costs = np.full(len(stream) + 1, -1, np.int64)
        costs[::min(CUT_STEP, length)] = OTHER_CUT
        costs[np.flatnonzero(ends[stream]) + 1] = SENTENCE_CUT
        costs[np.cumsum([0, *(len(ids) for _, _, _, ids in waiting)])] = 0
        cuts = deque(choose_cuts(costs, length))
        pieces, rest, at, offset = [], [], 0, 0
        for key, start, total, ids in waiting:
            while len(ids):
                if len(cuts) == 1 and not last:
                    rest.append((key, start, total, ids))
                    break
                piece = ids[:cuts[0] - at]
                pieces.append((key, start, total, sequence, offset, piece))
                ids, start, at, offset = ids[len(piece):], start + len(piece), at + len(piece), offset + len(piece)
                if at == cuts[0]:
                    cuts.popleft()
                    sequence, offset = sequence + 1, 0
        waiting, size = rest, sum(len(ids) for _, _, _, ids in rest)
        return pieces

    for key, ids in documents:
        waiting.append((key, 0, len(ids), ids))
        size += len(ids)
        if size >= BLOCK_TOKENS:
            yield flush(False)
    if waiting:
        yield flush(True)


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens.

    One row per piece: the key, ``start`` (the document's tokens before it), ``doc_tokens`` (all of
    the document's, its end mark included), ``sequence_id``, ``offset`` in the sequence and the
    piece's ``ids`` as little-endian unsigned 32-bit integers. Pieces of a sequence follow each
    other without gaps, and each token lies in exactly one piece. A null or empty text is just its
    end mark. Documents keep the order in which they are read; repeated ones are each packed. Other
    columns are not carried. ``tokenizer`` is a file that every worker can open.
    """
    def run(batches):
        words = keep_in_worker(_WordIds, tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 36
        kind = None

        def documents():
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field(0).type
                for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                    yield k, np.frombuffer(words.of(t.as_py() or "") + end, "<u4")

        for pieces in _pack(documents(), words.sentence_ends(), length):
            keys, starts, totals, sequences, offsets, ids = zip(*pieces) if pieces else [()] * 6
            yield pa.RecordBatch.from_arrays([
                pa.array(keys, kind), pa.array(starts, pa.int64()), pa.array(totals, pa.int64()),
                pa.array([first + s for s in sequences], pa.int64()), pa.array(offsets, pa.int64()),
                pa.array([i.tobytes() for i in ids], pa.binary())],
                names=[key, "start", "doc_tokens", "sequence_id", "offset", "ids"])

    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, start long, doc_tokens long, sequence_id long, "
                                "offset long, ids binary")


def document_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into training sequences, one row per piece with its ids' checksum.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names, unless given.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
