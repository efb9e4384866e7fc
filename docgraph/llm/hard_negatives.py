"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

Scores are inner products of whole numbers, so they are exact and thresholds on them hold for sure.
Tiles of anchors and of other rows are multiplied by Strassen's recursion: seven products of half
the size instead of eight. Each task keeps only the best rows it has met for every anchor, as heaps
that merge with those of other tasks: first the anchors' positives, then, once these are known, the
negatives in the window of scores below each positive.

Anchors go to all tasks in groups of bounded size; each group scans the table twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docgraph.llm.tables import materialize, read_table
from docgraph.session import scratch_path

POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this share of its positive, as a fraction.
LEAST_SHARE = (4, 5)
#: Components are multiplied by this before they are rounded down.
SCALE = 256

#: Anchors sent to the tasks at once, on average: 17 MB for vectors of 64 components.
ANCHORS_AT_ONCE = 32_768
#: Rows and columns of a tile of scores.
TILE = 1024
#: Tiles with a shorter side are multiplied directly.
SMALLEST_HALVED = 64
#: Longer vectors could have scores that 64 bits don't hold.
LONGEST_VECTOR = 2.0 ** 30

_LOWEST = np.iinfo(np.int64).min


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of small matrices, in double precision where that is exact as well."""
    if not (a.size and b.size):
        return np.zeros((len(a), b.shape[1]), np.int64)
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2.0 ** 53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two matrices of 64-bit integers by Strassen's recursion.

    Odd sides get a row or column of zeros. Sums that overflow on the way cancel out again, so the
    product is exact if its own entries fit.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) < SMALLEST_HALVED:
        return _product(a, b)
    a, b = np.pad(a, ((0, rows % 2), (0, inner % 2))), np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.split(half, 2, axis=1) for half in np.split(a, 2))
    (b11, b12), (b21, b22) = (np.split(half, 2, axis=1) for half in np.split(b, 2))
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


class Heaps:
    """The best rows met for each of some places: highest score first, then smallest key."""

    def __init__(self, places: int, size: int):
        self.size, self.place, self.score, self.key = size, *np.zeros((3, 0), np.int64)
        #: A row below this score can't enter its place's heap any more.
        self.least = np.full(places, _LOWEST)

    def merge(self, place: np.ndarray, score: np.ndarray, key: np.ndarray):
        if not len(place):
            return
        place, score, key = (np.concatenate(pair) for pair in zip((self.place, self.score, self.key), (place, score, key)))
        order = np.lexsort([key, -score, place])
        place, score, key = place[order], score[order], key[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        kept = rank < self.size
        self.place, self.score, self.key = place[kept], score[kept], key[kept]
        full = rank == self.size - 1
        self.least[place[full]] = score[full]

    def merge_tile(self, places: np.ndarray, scores: np.ndarray, allowed: np.ndarray, keys: np.ndarray):
        """Rows that are allowed, one line of scores for each place."""
        allowed = allowed & (scores >= self.least[places][:, None])
        if scores.shape[1] > self.size:
            ranked = np.where(allowed, scores, _LOWEST)
            allowed &= ranked >= np.partition(ranked, -self.size, axis=1)[:, -self.size, None]
        line, column = np.nonzero(allowed)
        self.merge(places[line], scores[line, column], keys[column])


class Anchors(NamedTuple):
    keys: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists as lines of a matrix, padded with zeros or cut to one width."""
    values, ends = vectors.flatten().to_numpy(), np.append(0, np.cumsum(vectors.value_lengths().to_numpy()))
    sizes = np.diff(ends)
    table = np.zeros((len(sizes), int(sizes.max(initial=0)) if width is None else width), np.int64)
    line, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(ends[:-1], sizes)
    fits = place < table.shape[1]
    table[line[fits], place[fits]] = values[fits]
    return table


def _tiles(batches: Iterator[pa.RecordBatch], anchors: Anchors):
    """For each tile: numbers of its anchors, scores, whether the labels agree, whether the keys do,
    and the other rows' keys."""
    known = pd.Index(pd.unique(pd.Series(anchors.labels)))
    own = known.get_indexer(anchors.labels)
    for batch in batches:
        keys = batch.column("key").to_numpy()
        labels = known.get_indexer(batch.column("label").to_pandas())
        vectors = _matrix(batch.column("vector"), anchors.vectors.shape[1]).T
        for c in range(0, len(keys), TILE):
            there = slice(c, c + TILE)
            for a in range(0, len(own), TILE):
                here = np.arange(a, min(a + TILE, len(own)))
                yield (here, multiply(anchors.vectors[here], vectors[:, there]), own[here, None] == labels[there],
                       anchors.keys[here, None] == keys[there], keys[there])


def _usable(rows: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    wide = F.col(vector).cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    squares = F.aggregate(wide, F.lit(0.0), lambda total, x: total + x * x)
    return rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite
                      & (squares < (LONGEST_VECTOR / scale) ** 2)).select(
        F.col(key).cast("long").alias("key"), F.col(label).alias("label"),
        F.transform(wide, lambda x: F.floor(x * scale)).alias("vector"))


def _best(found: DataFrame, places: list[str], n: int) -> DataFrame:
    """Tasks' heaps merged into one for each place, with ranks from 1."""
    order = Window.partitionBy(*places).orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _positives(rows: DataFrame, anchors: Anchors, n: int) -> pd.DataFrame:
    """The best rows of each anchor's label: place (the anchor's number), key, score, rank."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(len(anchors.keys), n)
        for here, scores, alike, itself, keys in _tiles(batches, anchors):
            heaps.merge_tile(here, scores, alike & ~itself, keys)
        yield pa.RecordBatch.from_pydict({"place": heaps.place, "key": heaps.key, "score": heaps.score})

    return _best(rows.mapInArrow(search, "place long, key long, score long"), ["place"], n).toPandas()


def _negatives(rows: DataFrame, anchors: Anchors, positives: pd.DataFrame, n: int,
               least_share: tuple[int, int]) -> DataFrame:
    """The best rows of other labels in the window of each positive, with the anchor's key."""
    over, under = least_share
    ranks = int(positives["rank"].max())
    # One column of positives per rank; an anchor without that many has none there.
    key, score = np.zeros((2, len(anchors.keys), ranks), np.int64)
    there = np.zeros(key.shape, bool)
    spot = positives["place"].to_numpy(), positives["rank"].to_numpy() - 1
    key[spot], score[spot], there[spot] = positives["key"], positives["score"], True
    least = -(-over * score // under)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = [Heaps(len(anchors.keys), n) for _ in range(ranks)]
        for here, scores, alike, _, keys in _tiles(batches, anchors):
            for r, heap in enumerate(heaps):
                window = (scores >= least[here, r, None]) & (scores <= score[here, r, None])
                heap.merge_tile(here, scores, window & ~alike & there[here, r, None], keys)
        for r, heap in enumerate(heaps):
            yield pa.RecordBatch.from_pydict({
                "anchor_id": anchors.keys[heap.place], "positive_id": key[heap.place, r],
                "positive_rank": np.full(len(heap.place), r + 1, np.int32), "key": heap.key,
                "positive_score": score[heap.place, r], "score": heap.score})

    return _best(rows.mapInArrow(search, "anchor_id long, positive_id long, positive_rank int, key long, "
                                         "positive_score long, score long"), ["anchor_id", "positive_rank"], n)


def hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_share: tuple[int, int] = LEAST_SHARE, scale: int = SCALE,
                   anchors_at_once: int = ANCHORS_AT_ONCE) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score at most like the
    positive and at least ``least_share`` of it.

    Returns anchor_id, positive_id, rank (of the negative, from 1), negative_id, positive_score,
    negative_score and positive_rank. A positive is another row of the anchor's label, a negative a
    row of another label; higher scores come first, then smaller keys. Scores are inner products of
    the components times ``scale``, rounded down; shorter vectors count as if they went on with
    zeros. Rows whose key, label, vector or a component is null take no part, nor do those with
    non-finite components or longer than 2^30 after scaling. Keys are whole numbers. Rows that
    repeat a key are each candidates, and the least of them is the anchor. An anchor without
    positives, or a positive without negatives in its window, gives no row.
    """
    usable = _usable(rows, key, vector, label, scale)
    chosen = _usable(rows.where(is_anchor), key, vector, label, scale).groupBy("key").agg(
        F.min(F.struct("label", "vector")).alias("row"))
    chosen = materialize(chosen.select("key", "row.*"))
    groups = 1 + chosen.count() // anchors_at_once
    path = scratch_path(rows.sparkSession, "hard-negatives")
    nothing = "anchor_id long, positive_id long, positive_rank int, key long, positive_score long, score long, rank int"
    rows.sparkSession.createDataFrame([], nothing).write.parquet(f"{path}/group=-1")
    for group in range(groups):
        own = chosen.where(F.pmod(F.xxhash64("key"), F.lit(groups)) == group).toArrow().combine_chunks()
        if not len(own):
            continue
        anchors = Anchors(own["key"].to_numpy(), own["label"].to_pandas().to_numpy(), _matrix(own["vector"].combine_chunks()))
        best = _positives(usable, anchors, positives)
        if len(best):
            _negatives(usable, anchors, best, negatives, least_share).write.parquet(f"{path}/group={group}")
    return rows.sparkSession.read.schema(nothing).parquet(path).select(
        "anchor_id", "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"), "positive_rank")


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh has its label moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, data_dir, "embeddings").withColumn("label", moved)
    return hard_negatives(rows, F.col("vec_id") % 100 == 0)
