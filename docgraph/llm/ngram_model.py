"""Scoring texts with a bigram language model that is spread over the cluster.

Documents are numbered word by word into chunks that are written once. Each chunk then asks for the
training counts of its different words and word pairs. Questions are dealt by key to sections of
bounded size; a section gathers all chunks' counts, keeps its pairs in a compact trie and answers
every chunk. So the model may outgrow any machine, and a word or pair crosses the network once per
chunk, however often it occurs there. A frequent word's successors are dealt to many sections.

A pair's probability mixes the share of the first word's occurrences that the second one follows
with the second word's own probability. How much of each depends on how frequent the first word is,
and is learned from all training tokens, each left out of the counts that it is judged by.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docgraph.llm.tables import held_out, materialize, read_table

#: Tokens in a chunk, and questions that a section answers, on average.
CHUNK_TOKENS = 2_000_000
SECTION_KEYS = 1_500_000

#: A text's last token. Words have no white space, so none equals it.
_END = b" "
#: Bits of a pair's key that tell successors of one context apart.
_SUCCESSOR_BITS = 24
#: Counts that a trie distinguishes: all up to 63, then steps of an eighth.
COUNTS = np.concatenate([np.arange(64), np.floor(64 * 1.125 ** np.arange(192))]).astype(np.int64)
#: Steps per doubling in which the pair model's advantage over the word model is kept.
_STEPS, _LEAST = 32, -16


class EliasFano:
    """A sorted sequence of integers: low parts as they are, high parts as runs of ones that a zero
    ends, with the zeros and ones before each 64 bits counted."""

    def __init__(self, values: np.ndarray, top: int):
        values = values.astype(np.uint64)
        spare = max(int(top) // max(len(values), 1), 1).bit_length()
        self.shift = next(s for s in (8, 16, 32, 56) if s >= min(spare, 56))
        self.low = (values & np.uint64((1 << self.shift) - 1)).astype(
            {8: np.uint8, 16: np.uint16, 32: np.uint32, 56: np.uint64}[self.shift])
        bits = np.zeros(-(-(len(values) + (int(top) >> self.shift) + 2) // 64) * 64, bool)
        bits[(values >> np.uint64(self.shift)).astype(np.int64) + np.arange(len(values))] = True
        self.high = np.packbits(bits, bitorder="little").view("<u8")
        ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)
        self.ones = np.concatenate([[0], ones])
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones

    def _select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """Position of the k-th (from 0) zero or one."""
        before = self.ones if bit else self.zeros
        word = np.searchsorted(before, k, "right") - 1
        rest, at = k - before[word], word * 64
        bits = self.high[word] if bit else ~self.high[word]
        for step in (32, 16, 8, 4, 2, 1):
            n = np.bitwise_count(bits & np.uint64((1 << step) - 1)).astype(np.int64)
            beyond = rest >= n
            rest, at = rest - n * beyond, at + step * beyond
            bits = np.where(beyond, bits >> np.uint64(step), bits)
        return at

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        return ((self._select(i, 1) - i) << self.shift) + self.low[i].astype(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value in the sequence, or -1."""
        high = (values >> np.uint64(self.shift)).astype(np.int64)
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), 0) - high + 1, 0)
        return _search(self.low, start, self._select(high, 0) - high,
                       (values & np.uint64((1 << self.shift) - 1)).astype(self.low.dtype))


def _search(row: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value between its start and end, where ``row`` is sorted, or -1."""
    low, high = start.copy(), end.copy()
    last = max(len(row) - 1, 0)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        less = open_ & (row[np.minimum(middle, last)] < values)
        low = np.where(less, middle + 1, low)
        high = np.where(open_ & ~less, middle, high)
    return np.where((low < end) & (row[np.minimum(low, last)] == values), low, -1) if len(row) else low - 1


class PairTrie:
    """Counts of word pairs: contexts, where each one's successors begin, successors and quantised
    counts, all in flat arrays that can be saved and mapped into memory."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        """``keys`` are sorted and different; their low bits name the successor."""
        contexts, first = np.unique(keys >> np.uint64(_SUCCESSOR_BITS), return_index=True)
        base = contexts[0] if len(contexts) else np.uint64(0)
        self.base = base
        self.contexts = EliasFano(contexts - base, int(contexts[-1] - base) + 1 if len(contexts) else 1)
        self.pointers = EliasFano(np.append(first, len(keys)), len(keys) + 1)
        self.successors = (keys & np.uint64((1 << _SUCCESSOR_BITS) - 1)).astype(np.uint32)
        self.counts = (np.searchsorted(COUNTS, counts, "right") - 1).astype(np.uint8)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the pairs' counts in ``COUNTS``, 0 for unknown pairs."""
        contexts = keys >> np.uint64(_SUCCESSOR_BITS)
        found = np.zeros(len(keys), np.uint8)
        within = np.flatnonzero((contexts >= self.base) & (contexts <= self.base + np.uint64(self._reach())))
        context = self.contexts.find(contexts[within] - self.base)
        within, context = within[context >= 0], context[context >= 0]
        if len(within):
            place = _search(self.successors, self.pointers[context], self.pointers[context + 1],
                            (keys[within] & np.uint64((1 << _SUCCESSOR_BITS) - 1)).astype(np.uint32))
            found[within[place >= 0]] = self.counts[place[place >= 0]]
        return found

    def _reach(self) -> int:
        n = len(self.contexts.low)
        return int(self.contexts[np.array([n - 1])][0]) if n else 0


def _packed(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, those of equal weight together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes.T).tobytes())


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(size, -1).T).reshape(-1).view(kind)


def _packed_keys(keys: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, "u8"), dtype=np.uint64)


def _pair_width(tokens: int) -> int:
    """Bits of a pair's key: enough that one unknown pair in a million is taken for a known one."""
    return min(64, max(40, tokens.bit_length() + 20))


def _pair_keys(words: np.ndarray, first: np.ndarray, second: np.ndarray, width: int) -> np.ndarray:
    """Keys of pairs of word numbers. A context is a word with one of 4096 shares of its possible
    successors, so that no section has to hold all that follows a very frequent word."""
    follower = words[second]
    context = (words[first] ^ (follower >> np.uint64(52)) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    context = (context ^ context >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - width + _SUCCESSOR_BITS)
    return context << np.uint64(_SUCCESSOR_BITS) | follower & np.uint64((1 << _SUCCESSOR_BITS) - 1)


class _Chunk:
    """A chunk's tokens, with its different words and pairs in the order of their keys."""

    def __init__(self, row: dict, width: int):
        self.lengths, tokens = _unpacked(row["lengths"], "i8"), _unpacked(row["tokens"], "u4")
        words = np.frombuffer(row["words"], np.uint64)
        order = np.argsort(words)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.words, self.tokens = words[order], place[tokens]
        self.end = place[0]
        before = np.concatenate([[self.end], self.tokens[:-1]])
        self.before = before
        self.pairs, self.pair = np.unique(_pair_keys(self.words, before, self.tokens, width), return_inverse=True)
        self.trained = np.repeat(~np.array(row["held_out"], bool), self.lengths)


def _make_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (key, held_out, text) as rows of many documents' word numbers."""
    part, serial = TaskContext.get().partitionId() << 32, itertools.count()

    def chunk(keys, held, tokens, numbers):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
        lengths = np.array([*map(len, tokens)], np.int64)
        return pa.RecordBatch.from_arrays([
            pa.array([part + next(serial)], pa.int64()), pa.array([keys], pa.list_(kind)),
            pa.array([held], pa.list_(pa.bool_())), pa.array([_packed(lengths)], pa.binary()),
            pa.array([_packed(np.concatenate(tokens))], pa.binary()), pa.array([hashes.tobytes()], pa.binary()),
            pa.array([int(lengths.sum())], pa.int64())],
            names=["chunk", "keys", "held_out", "lengths", "tokens", "words", "n_tokens"])

    def fresh():
        numbers = defaultdict(itertools.count().__next__)
        return [], [], [], numbers, numbers[_END]

    keys, held, tokens, numbers, size = fresh()
    for batch in batches:
        kind = batch.schema.field(0).type
        for key, out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
            words.append(_END)
            tokens.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
            keys.append(key)
            held.append(out)
            size += len(words)
            if size >= CHUNK_TOKENS:
                yield chunk(keys, held, tokens, numbers)
                keys, held, tokens, numbers, size = fresh()
    if keys:
        yield chunk(keys, held, tokens, numbers)


def _questions(bits: int, width: int):
    """For each chunk, its words and pairs with their training counts, by section: the first bits
    of their keys."""
    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                chunk = _Chunk(row, width)
                rows = []
                for level, size, keys, of in ((1, 64, chunk.words, chunk.tokens), (2, width, chunk.pairs, chunk.pair)):
                    counts = np.bincount(of[chunk.trained], minlength=len(keys)).astype(np.uint32)
                    section = (keys >> np.uint64(size - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
                    edges = np.searchsorted(section, np.arange((1 << bits) + 1))
                    rows += [(s, level, row["chunk"], _packed_keys(keys[a:b]), _packed(counts[a:b]))
                             for s, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                    names=["section", "level", "chunk", "keys", "counts"])
    return ask


def _answer(table: pa.Table) -> pa.Table:
    """A section's answers: training counts of words, and numbers of quantised counts of pairs."""
    answers = []
    for level in (1, 2):
        rows = [r for r in table.to_pylist() if r["level"] == level]
        if not rows:
            continue
        asked = [_unpacked_keys(r["keys"]) for r in rows]
        keys, place = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.bincount(place, np.concatenate([_unpacked(r["counts"], "u4") for r in rows])).astype(np.int64)
        known = counts > 0
        if level == 2:
            trie = PairTrie(keys[known], counts[known])
        for i, (row, own) in enumerate(zip(rows, asked)):
            found = trie.find(own) if level == 2 else counts[np.searchsorted(keys, own)]
            first = level == 1 and i == 0
            answers.append((row["chunk"], level, row["section"], _packed(found),
                            int(counts.sum()) if first else 0, int(known.sum()) if first else 0))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*answers), (
        pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64()))],
        names=["chunk", "level", "section", "found", "n", "v"])


def _advantage(pairs: np.ndarray, words: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """How many times likelier a token is after its context than alone, as a number of steps, with
    the context's frequency class above it; 0 steps if the pair is unknown."""
    with np.errstate(divide="ignore", invalid="ignore"):
        steps = np.round((np.log2(pairs / (words * chance)) - _LEAST) * _STEPS)
    steps = np.where(pairs > 0, np.clip(steps, 1, 2047), 0).astype(np.int64)
    return np.minimum(np.log2(np.maximum(words, 1)).astype(np.int64), 30) + (words > 0) << 11 | steps


def _judged(n: int, v: int, width: int):
    """Per chunk: its documents' counts and base scores, each token's advantage, and how often each
    advantage occurs when training tokens are left out of their own counts."""
    def judge(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        chunk = _Chunk(row, width)
        replies = sorted(right.to_pylist(), key=lambda r: (r["level"], r["section"]))
        words = np.concatenate([_unpacked(r["found"], "i8") for r in replies if r["level"] == 1])
        pairs = COUNTS[np.concatenate([_unpacked(r["found"], "u1") for r in replies if r["level"] == 2])]
        count, pair, context = words[chunk.tokens], pairs[chunk.pair], words[chunk.before]
        chance = (count + 1) / (n + v + 1)
        seen = _advantage(pair, context, chance).astype(np.uint16)
        own = chunk.trained
        without = _advantage(pair[own] - 1, context[own] - 1, chance[own])
        classes = np.bincount(without, minlength=1 << 16)
        first = np.cumsum(chunk.lengths) - chunk.lengths
        used = np.flatnonzero(classes)
        return pa.table([
            left["keys"], left["held_out"], pa.array([chunk.lengths], pa.list_(pa.int64())),
            pa.array([np.add.reduceat((count > 0).astype(np.int64), first)], pa.list_(pa.int64())),
            pa.array([np.add.reduceat(np.log10(chance), first)], pa.list_(pa.float64())),
            pa.array([_packed(seen)], pa.binary()), pa.array([used], pa.list_(pa.int64())),
            pa.array([classes[used]], pa.list_(pa.int64()))],
            names=["keys", "held_out", "n_tokens", "n_known", "base_score", "seen", "classes", "times"])
    return judge


def mixing_weights(classes: np.ndarray, times: np.ndarray, rounds: int = 60) -> np.ndarray:
    """The word model's weight for each frequency class of contexts: expectation maximisation."""
    frequency, steps = classes >> 11, classes & 2047
    advantage = np.where(steps > 0, 2.0 ** (steps / _STEPS + _LEAST), 0)
    total = np.bincount(frequency, times, 32)
    weight = np.where(total > 0, 0.5, 1.0)
    weight[0] = 1
    for _ in range(rounds):
        by_word = weight[frequency] / (weight[frequency] + (1 - weight[frequency]) * advantage)
        weight = np.where(total > 0, np.bincount(frequency, times * by_word, 32) / np.maximum(total, 1), 1.0)
        weight[0] = 1
    return np.maximum(weight, 1e-4)


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", held_out: str = "held_out") -> DataFrame:
    """One row per document: key, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``.

    Tokens are the words between ASCII white space, with A-Z in lower case, and one end. The model
    learns from the rows whose column ``held_out`` is false. ``n_known`` counts tokens that occur
    there, ``train_tokens`` all of theirs. Scores are log10 probabilities of the text: ``base_score``
    by single tokens with one added to each count, ``score`` by the bigram model. A null text is
    empty. Repeated rows are each scored, and learned from. Other columns are not carried. Without
    training rows, both scores give each token the same probability.
    """
    rows = docs.select(F.col(key), F.col(held_out), F.col(text).cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    chunks = materialize(rows.mapInArrow(_make_chunks, f"chunk long, keys array<{kind}>, held_out array<boolean>, "
                                                       "lengths binary, tokens binary, words binary, n_tokens long"))
    total = chunks.agg(F.sum("n_tokens")).first()[0] or 0
    bits = max(total // SECTION_KEYS, 0).bit_length()
    width = _pair_width(total)
    asked = chunks.mapInArrow(_questions(bits, width), "section long, level int, chunk long, keys binary, counts binary")
    answers = materialize(asked.groupBy("section").applyInArrow(
        _answer, "chunk long, level int, section long, found binary, n long, v long"))
    n, v = answers.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("v"), F.lit(0))).first()
    judged = materialize(chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _judged(n, v, width), f"keys array<{kind}>, held_out array<boolean>, n_tokens array<long>, n_known array<long>, "
                             "base_score array<double>, seen binary, classes array<long>, times array<long>"))
    classes = judged.select(F.explode(F.arrays_zip("classes", "times")).alias("c")).groupBy("c.classes").agg(
        F.sum("c.times").alias("times")).toPandas()
    weights = mixing_weights(classes["classes"].to_numpy(np.int64), classes["times"].to_numpy(np.float64))
    every = np.arange(1 << 16)
    weight = weights[every >> 11]
    gain = np.log10(weight + (1 - weight) * np.where(every & 2047, 2.0 ** ((every & 2047) / _STEPS + _LEAST), 0))

    def score(batches):
        for batch in batches:
            for i, row in enumerate(batch.select(["n_tokens", "base_score", "seen"]).to_pylist()):
                lengths = np.array(row["n_tokens"])
                gains = np.add.reduceat(gain[_unpacked(row["seen"], "u2")], np.cumsum(lengths) - lengths)
                one = lambda name: batch.column(name)[i].values
                yield pa.RecordBatch.from_arrays(
                    [one("keys"), one("held_out"), one("n_tokens"), one("n_known"), one("base_score"),
                     pa.array(gains + np.array(row["base_score"]))],
                    names=["key", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return judged.drop("classes", "times").mapInArrow(
        score, f"key {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double").select(
        F.col("key").alias(key), "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability, under a model of six sevenths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs.select("doc_id", "text", held_out("doc_id", 7, 2).alias("held_out")))
