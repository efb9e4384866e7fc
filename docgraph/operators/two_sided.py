"""Values of customers and products that depend on each other through the reviews between them.

Both algorithms go back and forth: each customer's value follows from those of the products they
reviewed, and the other way round, until nothing changes any more. Half a round is one join and one
grouped aggregate. Only values of vertices are written each time, never the edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docgraph.session import checkpoint_root

#: The edges of a busier vertex meet its value in several parts, each with about so many edges.
EDGES_IN_PART = 1_000_000
#: Edges of a partition where they are kept for many rounds.
EDGES_IN_PARTITION = 100_000
#: Parts are made larger if more vertices than this would be split.
MOST_SPLIT = 10_000


class TwoSidedEdges:
    """Edges from ``src`` to ``dst``, ready to take up values of either end again and again."""

    def __init__(self, edges: DataFrame, edges_in_part: int = EDGES_IN_PART):
        checkpoint_root(edges.sparkSession)
        edges = edges.checkpoint()
        limit, self._parts = max(edges_in_part, edges.count() // MOST_SPLIT), {}
        for end, other in (("src", "dst"), ("dst", "src")):
            # At most MOST_SPLIT vertices have more edges than the limit.
            split = edges.groupBy(end).agg(F.ceil(F.count(F.lit(1)) / limit).cast("int").alias("parts")).where("parts > 1")
            self._parts[end] = F.broadcast(split.checkpoint())
            edges = edges.join(self._parts[end], end, "left").withColumn(
                f"{end}_part", F.pmod(F.xxhash64(other), F.coalesce("parts", F.lit(1))).cast("int")).drop("parts")
        self.edges = edges.checkpoint()
        self._by_end = {"src": self.edges, "dst": self.edges}

    def keep_in_place(self) -> None:
        """Keep the edges partitioned by either end, so that only values move to them from now on."""
        # A single partition would not count as partitioned by anything.
        partitions = max(2, -(-self.edges.count() // EDGES_IN_PARTITION))
        self._by_end = {end: self.edges.repartition(partitions, end, f"{end}_part").persist() for end in self._by_end}
        for kept in self._by_end.values():
            kept.count()  # how rows are partitioned is known once they are there

    def release(self) -> None:
        for kept in self._by_end.values():
            kept.unpersist()

    def gather(self, values: DataFrame, end: str, *totals: Column, by: tuple[str, ...] = ()) -> DataFrame:
        """Totals for each vertex of the other end, over its edges with the ``value`` of ``end``."""
        last = F.coalesce("parts", F.lit(1)) - 1
        spread = values.select(end, "value").join(self._parts[end], end, "left").select(
            end, "value", F.explode(F.sequence(F.lit(0), last)).alias(f"{end}_part"))
        other = "dst" if end == "src" else "src"
        return self._by_end[end].join(spread, [end, f"{end}_part"]).groupBy(other, *by).agg(*totals)


def edge_cores(edges: DataFrame, edges_in_part: int = EDGES_IN_PART) -> DataFrame:
    """Distinct edges with ``core``: the greatest k for which the edge is in the k-core, the largest set
    of edges in which every vertex that occurs has at least k.

    A vertex's core is at most the greatest h for which h of its neighbours have cores of at least h.
    Starting from the numbers of edges, this bound is applied until it holds everywhere; the values are
    then the cores.
    """
    sides = TwoSidedEdges(edges.select("src", "dst").distinct(), edges_in_part)
    sides.keep_in_place()

    def bounded(values: DataFrame, end: str, other: str) -> DataFrame:
        # Neighbours are counted by value first, so a busy vertex has one row for each different value.
        counted = sides.gather(values, end, F.count(F.lit(1)).alias("n"), by=("value",))
        so_far = F.sum("n").over(Window.partitionBy(other).orderBy(F.desc("value")))
        return counted.withColumn("h", F.least("value", so_far)).groupBy(other).agg(F.max("h").alias("value")).checkpoint()

    src = sides.edges.groupBy("src").agg(F.count(F.lit(1)).alias("value")).checkpoint()
    total = None
    while True:
        dst = bounded(src, "src", "dst")
        src = bounded(dst, "dst", "src")
        # Values only fall, so equal sums mean equal values.
        before, total = total, src.agg(F.sum("value")).first()[0]
        if total == before:
            break
    sides.release()
    # An edge is in the cores that both its ends are in.
    ends = [values.select(end, F.col("value").alias(f"{end}_core")) for end, values in (("src", src), ("dst", dst))]
    return sides.edges.join(ends[0], "src").join(ends[1], "dst").select(
        "src", "dst", F.least("src_core", "dst_core").cast("int").alias("core"))


def fair_ratings(reviews: DataFrame, least: float = 1.0, greatest: float = 5.0, tolerance: float = 1e-7,
                 edges_in_part: int = EDGES_IN_PART) -> tuple[DataFrame, DataFrame]:
    """The fair rating of every ``dst`` and the trust in every ``src``, each as ``value``.

    ``reviews`` has src, dst and a rating between ``least`` and ``greatest``. Trust is 1 less the mean
    distance of one's ratings from the fair ones, as a share of the scale. A fair rating is the middle of
    the scale plus the mean of the ratings' distances from it, each weighted by trust. A round at least
    halves the distance from the only solution, so values are within ``tolerance`` of it once a round
    changes none by more.
    """
    sides, middle = TwoSidedEdges(reviews.select("src", "dst", "rating"), edges_in_part), (least + greatest) / 2
    sides.keep_in_place()
    distance = F.avg(F.abs(F.col("rating") - F.col("value"))) / (greatest - least)
    fair = sides.edges.groupBy("dst").agg(F.avg("rating").alias("value")).checkpoint()
    change = None
    while change is None or change > tolerance:
        trust = sides.gather(fair, "dst", (1 - distance).alias("value")).checkpoint()
        weighted = F.avg(F.col("value") * (F.col("rating") - middle)) + middle
        new = sides.gather(trust, "src", weighted.alias("value")).checkpoint()
        moved = new.join(fair.withColumnRenamed("value", "old"), "dst").agg(F.max(F.abs(F.col("value") - F.col("old"))))
        fair, change = new, moved.first()[0] or 0.0
    sides.release()
    return fair, trust
