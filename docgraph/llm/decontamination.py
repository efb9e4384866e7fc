"""Finding benchmark passages inside training documents.

Benchmark items are cut into windows of consecutive normalised words. The windows are sent to every
task as a hash set; a task slides the same window over each document's words, looks the hashes up
and compares the words behind a hit before it counts. Documents never move between machines.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from docgraph.llm.tables import read_table, without_columns

WINDOW_WORDS = 10

#: Bytes of benchmark text in one broadcast. A larger benchmark is searched part by part.
BROADCAST_BYTES = 32 << 20

#: A word is a run of ASCII letters, digits and any non-ASCII characters; A-Z count as a-z.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_HITS = "n_words long, spans array<struct<first: int, last: int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def _window_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """One hash per window of that many word numbers, in order of the windows' first words."""
    n = len(ids) - length + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(length if n > 0 else 0):
        out = out * _FACTOR + ids[k:k + n]
    return out


class _Windows:
    """The windows of some benchmark items, by length and hash."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        self.numbers: dict[bytes, int] = {}
        self.items = defaultdict(set)
        lengths = defaultdict(set)
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            length = min(width, len(ids))
            for i in range(len(ids) - length + 1 if ids else 0):
                window = tuple(ids[i:i + length])
                self.items[window].add(item)
                lengths[length].add(window)
        self.hashes = {length: np.unique(_window_hashes(
            np.array([*windows], np.uint64).reshape(-1), length)[::length]) for length, windows in lengths.items()}

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[str]]:
        """Runs of words (first, last) that lie in occurring windows, and the items these are of."""
        get = self.numbers.get
        ids = np.fromiter((get(w, 0) for w in words), np.uint64, len(words))
        inside, found = np.zeros(len(words) + 1, np.int32), set()
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        for length, hashes in self.hashes.items():
            at = np.flatnonzero(unknown[length:] == unknown[:-length]) if len(words) >= length else ()
            if len(at):
                at = at[np.isin(_window_hashes(ids, length)[at], hashes)]
            for i in at:
                items = self.items.get(tuple(ids[i:i + length].tolist()))
                if items:
                    found |= items
                    inside[i] += 1
                    inside[i + length] -= 1
        if not found:
            return [], []
        edges = np.diff(np.concatenate([[0], np.cumsum(inside) > 0, [0]]).astype(np.int8))
        return ([*zip(np.flatnonzero(edges == 1).tolist(), (np.flatnonzero(edges == -1) - 1).tolist())],
                sorted(found))


def _hits(text: Column, items: list[tuple[str, str]], width: int, spark: SparkSession) -> Column:
    sent = spark.sparkContext.broadcast(items)

    @F.pandas_udf(_HITS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        windows = _Windows(sent.value, width)
        for texts in batches:
            rows = []
            for t in texts:
                words = words_of(t)
                rows.append((len(words), *windows.find(words)))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return scan(text)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                            item: str = "item_id", item_text: str = "text",
                            width: int = WINDOW_WORDS, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The documents with ``n_words``, ``spans`` and ``items``.

    ``spans`` are the runs of words (first and last word number, from 0) that lie inside an
    occurrence of a benchmark window; they don't overlap. ``items`` are the ids, as text and
    sorted, of the items whose windows occur. An item with fewer words than the window is one
    window; an item without words has none. A null text has no words, an item's null id counts as
    empty text. Repeated documents are each judged. Input columns of the three names are replaced.

    A benchmark beyond ``broadcast_bytes`` is split by hash and searched part by part.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text).alias("text")).where("text IS NOT NULL")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 20), F.lit(0))).first()[0]
    parts = 1 + size // broadcast_bytes
    own = without_columns(docs, "n_words", "spans", "items")
    # The row travels as one column, so that names made here can't clash with its own.
    found = own.select(F.struct("*").alias("row"), *[_hits(F.col(text), [tuple(r) for r in items.where(
        F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()], width, spark).alias(f"found{part}")
        for part in range(parts)])
    columns = [F.col(f"row.`{c}`").alias(c) for c in own.columns]
    if parts == 1:
        return found.select(*columns, "found0.*")
    every = [F.col(f"found{i}") for i in range(parts)]
    return found.select(
        *columns, every[0]["n_words"].alias("n_words"),
        joined_spans(F.array_sort(F.flatten(F.array(*[f["spans"] for f in every])))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[f["items"] for f in every])))).alias("items"))


def joined_spans(spans: Column) -> Column:
    """Sorted spans with those that touch or overlap made one."""
    none = F.array().cast("array<struct<first: int, last: int>>")

    def join(done, span):
        last = F.element_at(done, -1)
        return F.when((F.size(done) == 0) | (span["first"] > last["last"] + 1),
                      F.concat(done, F.array(span))).otherwise(
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last")))))

    return F.aggregate(spans, none, lambda done, span: F.when(F.size(done) == 0, F.array(span)).otherwise(join(done, span)))


@F.pandas_udf(StringType())
def text_without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without the words of the given spans and what stands between those words."""
    def cut(text, runs):
        if text is None or runs is None or not len(runs):
            return text
        words, kept, at = [m.span() for m in _WORD.finditer(text)], [], 0
        for run in runs:
            kept.append(text[at:words[run["first"]][0]])
            at = words[run["last"]][1]
        return "".join([*kept, text[at:]])
    return pd.Series([cut(t, s) for t, s in zip(texts, spans)], dtype=object)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    found = find_benchmark_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                    read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
