"""Approximate nearest neighbours by a forest of hash strings.

A tree gives every vector a string of symbols, each naming the axis of a random rotation that the
vector lies closest to, and keeps the strings sorted. A query descends to the vectors that share
the longest beginning of its own string; then all trees ascend together, one symbol at a time, to
shorter beginnings until enough vectors have been met. Those are compared exactly.

The index is cut into blocks of bounded size, each with its own forest, and queries into chunks;
every chunk visits every block, as tasks of their own. Equal vectors are indexed once, so a vector
with any number of copies doesn't crowd out others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docgraph.llm.tables import read_table

NEIGHBOURS = 20
TREES = 48
#: Symbols in a hash string.
DEPTH = 5
#: Vectors in a block, and queries in a chunk, on average.
BLOCK_ROWS = 12_000
#: A query compares at least so many different vectors in each block.
CANDIDATES = 1_500


def _symbols(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Number of the closest axis, counting both directions of each."""
    along = vectors @ rotation
    axis = np.abs(along).argmax(axis=1)
    return 2 * axis + (along[np.arange(len(axis)), axis] > 0)


class HashForest:
    """Sorted hash strings of some vectors, for largest inner products.

    Lengths count in inner products but not in directions, so vectors get one more component that
    makes them equally long; a query's is 0.
    """

    def __init__(self, vectors: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 29):
        norms = (vectors ** 2).sum(axis=1)
        self.vectors, self.depth = vectors, depth
        extra = np.sqrt(np.maximum(norms.max() - norms, 0))
        size = vectors.shape[1] + 1
        self.base, rng = 2 * size, np.random.default_rng(seed)
        self.depth = min(depth, int(62 / np.log2(self.base)))
        self.rotations = [[np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(self.depth)]
                          for _ in range(trees)]
        self.trees = []
        for rotation in self.rotations:
            strings = self._strings(np.column_stack([vectors, extra]), rotation)
            order = np.argsort(strings, kind="stable")
            self.trees.append((strings[order], order))

    def _strings(self, vectors: np.ndarray, rotations: list[np.ndarray]) -> np.ndarray:
        strings = np.zeros(len(vectors), np.int64)
        for rotation in rotations:
            strings = strings * self.base + _symbols(vectors, rotation)
        return strings

    def candidates(self, queries: np.ndarray, enough: int):
        """For each query, the vectors met when all trees have ascended to the same length of
        common beginning, the longest at which there are enough."""
        padded = np.column_stack([queries, np.zeros(len(queries))])
        strings = [self._strings(padded, rotation) for rotation in self.rotations]
        waiting, every = np.arange(len(queries)), np.arange(len(self.vectors))
        for cut in range(self.depth):
            unit = self.base ** cut
            ranges = []
            for (ordered, _), own in zip(self.trees, strings):
                start = own[waiting] // unit * unit
                ranges.append((np.searchsorted(ordered, start), np.searchsorted(ordered, start + unit)))
            later = []
            for i, query in enumerate(waiting):
                runs = [order[a[i]:b[i]] for (_, order), (a, b) in zip(self.trees, ranges) if a[i] < b[i]]
                if sum(map(len, runs)) >= enough:
                    met = np.zeros(len(every), bool)
                    for run in runs:
                        met[run] = True
                    if np.count_nonzero(met) >= enough:
                        yield query, np.flatnonzero(met)
                        continue
                later.append(query)
            waiting = np.array(later, np.int64)
        for query in waiting:
            yield query, every


def _usable(vector: Column) -> Column:
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, number) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(index: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding",
                       neighbours: int = NEIGHBOURS, candidates: int = CANDIDATES,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the neighbour's key and ``score``, its inner product with
    the query in double precision.

    Each query gets the neighbours of largest score that its candidates hold, ties to the smaller
    key; all others if there are no more. Rows with the query's own key don't count. Vectors that
    are null, zero or have null or non-finite components take no part, as queries or neighbours,
    nor do those of other lengths than the query's. Of queries that
    repeat a key the least vector counts. An index of at most ``candidates`` different
    vectors a block is searched exactly.
    """
    def usable(rows: DataFrame) -> DataFrame:
        wide = F.col(vector).cast("array<double>")
        return rows.select(F.col(key).alias("key"), wide.alias("vector")).where(
            F.col("key").isNotNull() & _usable(F.col("vector"))).withColumn("size", F.size("vector"))

    index = usable(index)
    queries = usable(queries.groupBy(key).agg(F.min(vector).alias(vector)))
    blocks = 1 + index.count() // block_rows
    chunks = 1 + queries.count() // block_rows
    number = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    parted = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "key"), F.lit(n)).cast("int")
    index = index.select("*", parted(blocks, 1).alias("block"), F.explode(number(chunks)).alias("chunk"))
    queries = queries.select("*", parted(chunks, 2).alias("chunk"), F.explode(number(blocks)).alias("block"))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            rows = rows.sort_values("key", kind="stable")
            keys = rows["key"].to_numpy()
            different, place = np.unique(np.stack(rows["vector"].to_numpy()), axis=0, return_inverse=True)
            # Keys of equal vectors stand together, smallest first.
            order = np.argsort(place.ravel(), kind="stable")
            first = np.searchsorted(place.ravel()[order], np.arange(len(different) + 1))
            vectors, own = np.stack(asked["vector"].to_numpy()), asked["key"].to_numpy()
            for query, met in HashForest(different).candidates(vectors, candidates):
                scores = different[met] @ vectors[query]
                best = met[scores >= np.partition(scores, -neighbours - 1)[-neighbours - 1]] if len(met) > neighbours + 1 else met
                # One key more than asked for, as one may be the query's own.
                near = np.concatenate([order[first[v]:first[v + 1]][:neighbours + 1] for v in best])
                near = near[keys[near] != own[query]]
                score = np.array([np.dot(different[v], vectors[query]) for v in place.ravel()[near]])
                top = np.lexsort([keys[near], -score])[:neighbours]
                found.append(pd.DataFrame({"query_id": own[query], "near": keys[near][top], "score": score[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "near": [], "score": []})

    kind = dict(index.dtypes)["key"]
    together = ["size", "block", "chunk"]
    met = index.groupBy(*together).cogroup(queries.groupBy(*together)).applyInPandas(
        search, f"query_id {kind}, near {kind}, score double")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "near")
    ranked = met.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", F.col("near").alias(key), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest others of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
