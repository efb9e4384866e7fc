"""Centroid clustering of whole-number vectors, with exact distances and few of them.

Every vector's distances to some fixed pivots are measured once and stored with it. By the triangle
inequality, a vector is at least as far from a centroid as their distances to any pivot differ. So
each round first bounds all centroids from the stored table, and measures only those that the bound
leaves in question. Distances that decide are sums of whole numbers: the result depends neither on
the pivots nor on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docgraph.llm.tables import materialize, read_table
from docgraph.session import scratch_path

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
#: Components are multiplied by this before they are rounded down.
SCALE = 1024
#: Vectors with larger components after that could have distances that 64 bits don't hold.
LARGEST_COMPONENT = 1 << 26

PIVOTS = 8
#: Pivots are chosen among at most this many vectors.
PIVOT_SAMPLE = 1024


def _vectors(column: pa.Array, dtype) -> np.ndarray:
    """Lists of one length as lines of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1).astype(dtype, copy=False)


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """From each vector to each point."""
    far = [np.sqrt(((vectors - p) ** 2).sum(axis=1, dtype=float)) for p in points]
    return np.array(far, float).reshape(len(points), len(vectors)).T


def choose_pivots(vectors: np.ndarray, n: int) -> np.ndarray:
    """Vectors far from each other: each has the greatest sum of distances to those before it."""
    total, chosen = np.zeros(len(vectors)), [0]
    while len(chosen) < min(n, len(vectors)):
        total += distances(vectors, vectors[chosen[-1:]])[:, 0]
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return vectors[chosen]


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
                      centroids_to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of and squared distance to each vector's nearest centroid, ties to the smaller number,
    and how many distances were measured."""
    bound = np.zeros((len(vectors), len(centroids)))
    for own, others in zip(to_pivots.T, centroids_to_pivots.T):
        # A little less than the difference, so that rounding never rules out a centroid.
        apart = np.abs(own[:, None] - others) - 1e-9 * (own[:, None] + others + 1)
        np.maximum(bound, apart, out=bound)
    squared = lambda rows, points: ((vectors[rows] - points) ** 2).sum(axis=1)
    first = bound.argmin(axis=1)
    cluster, distance, measured = first.copy(), squared(slice(None), centroids[first]), len(vectors)
    for number, centroid in enumerate(centroids):
        open_ = np.flatnonzero((bound[:, number] ** 2 <= distance) & (first != number))
        there = squared(open_, centroid)
        nearer = (there < distance[open_]) | ((there == distance[open_]) & (number < cluster[open_]))
        cluster[open_[nearer]], distance[open_[nearer]] = number, there[nearer]
        measured += len(open_)
    return cluster, distance, measured


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray):
    there = distances(centroids, pivots)
    for batch in filter(len, batches):
        vectors = _vectors(batch.column("vector"), np.int64)
        yield batch, vectors, *nearest_centroids(vectors, _vectors(batch.column("to_pivots"), float), centroids, there)[:2]


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: means of their vectors, rounded down."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, vectors, cluster, _ in _assigned(batches, centroids, pivots):
            for number in np.unique(cluster):
                own = vectors[cluster == number]
                total[number] += np.append(own.sum(axis=0), len(own))
        number, place = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"cluster": number.ravel(), "place": place.ravel(), "total": total.ravel()})

    totals = table.select("vector", "to_pivots").mapInArrow(sums, "cluster long, place long, total long").groupBy(
        "cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    total = {(r["cluster"], r["place"]): int(r["total"]) for r in totals.collect()}
    size = centroids.shape[1]
    return np.array([[total[c, i] // total[c, size] for i in range(size)] if total[c, size] else old
                     for c, old in enumerate(centroids)], np.int64)


def cluster_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = 3,
                    pivots: int = PIVOTS) -> DataFrame:
    """Each vector's ``cluster``, squared ``distance`` to its centroid, ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and ``centroid``.

    Components are multiplied by ``scale`` and rounded down. The first centroids are the vectors
    whose keys have the smallest SHA-256 with the seed, fewer if there are fewer vectors. Each round
    assigns all vectors (squared Euclidean distance, ties to the smaller number) and moves every
    centroid to the mean of its vectors, rounded down; one without vectors stays. Then all are
    assigned once more. Only vectors with exactly ``dimensions`` components take part, none of them
    null, non-finite or beyond 2^26 after scaling, and only rows with a key; repeated ones each
    count. Sums that 64 bits don't hold are null. Other columns are not carried.
    """
    spark, wide = rows.sparkSession, F.col(vector).cast("array<double>")
    small = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST_COMPONENT / scale))
    kept = rows.where(F.col(key).isNotNull() & (F.size(vector) == dimensions) & small).select(
        F.col(key).alias("key"), F.transform(wide, lambda x: F.floor(x * scale)).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    sample = kept.orderBy(order, "vector").limit(max(clusters, PIVOT_SAMPLE)).select("vector").toArrow()
    points = np.array(sample["vector"].to_pylist(), np.int64).reshape(-1, dimensions)
    centroids, pivot_points = points[:clusters], choose_pivots(points, pivots) if len(points) else points

    def with_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            far = distances(_vectors(batch.column("vector"), np.int64), pivot_points)
            ends = np.arange(0, far.size + 1, far.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, far.ravel())],
                                             names=["key", "vector", "to_pivots"])

    kind = kept.schema["key"].dataType.simpleString()
    path = scratch_path(spark, "pivot-distances")
    kept.mapInArrow(with_distances, f"key {kind}, vector array<long>, to_pivots array<double>").write.parquet(path)
    table = spark.read.parquet(path)
    for _ in range(rounds if len(points) else 0):
        moved = _moved(table, centroids, pivot_points)
        if np.array_equal(moved, centroids):
            break  # further rounds would change nothing
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in _assigned(batches, centroids, pivot_points):
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["key", "cluster", "distance"])

    assigned = materialize(table.mapInArrow(assign, f"key {kind}, cluster int, distance long"))
    sums = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fitting = lambda n: n if n < 1 << 63 else None
    about = [(c, fitting(n), fitting(sum(sums.values())), centroids[c].tolist()) for c, n in sums.items()]
    # One row per cluster.
    facts = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(facts), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds, with a checksum of each centroid."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
