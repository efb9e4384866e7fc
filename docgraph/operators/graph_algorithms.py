"""Graph algorithms over vertex and edge DataFrames, as iterative Spark jobs.

Vertices are a DataFrame with column ``id``; edges have ``src`` and ``dst``. Iterations are
joins and grouped aggregates; every few rounds the working table is checkpointed to the
cluster's checkpoint folder, which cuts the lineage so plans stay small and a lost executor
recomputes at most a few rounds. The driver only reads one number per round (a convergence
test); no vertex or edge passes through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docgraph.session import checkpoint_root

CHECKPOINT_EVERY = 4


EDGES_PER_PARTITION = 500_000


def _partitions(edges: DataFrame) -> int:
    """Partitions for the tables of an iterative job: one per 500,000 edges. Rounds repartition
    explicitly, which adaptive execution does not shrink, so the number follows the graph alone."""
    return max(1, -(-edges.count() // EDGES_PER_PARTITION))


def _by_key(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Hash-partition by ``key``; tables partitioned alike join without another shuffle."""
    return df.repartition(partitions, key)


def _in_place(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Hash-partition by ``key`` and keep the rows where they are, to be joined there again and again.

    A checkpoint's copy forgets how it was partitioned, so each join would move all its rows.
    """
    return _by_key(df, key, partitions).persist()


def _cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def undirected_simple(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, self-loops and parallel edges removed: (src, dst)."""
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def linked_components(edges: DataFrame) -> DataFrame:
    """(id, component): the least id of each component, for every vertex that has an edge.

    Contraction in random order: each round draws a number for every vertex, and a vertex joins
    the one with the least number among itself and its neighbours. Joined vertices become one and
    only edges between different ones stay, so a constant share of the vertices goes each round,
    whatever the graph's shape and the order of its ids; the rounds end when no edge is left. The
    chain of joins is then followed back. No round touches vertices that are already done.
    """
    live, joins = _cut(undirected_simple(edges)), []
    while not live.isEmpty():
        def draw(column, salt=len(joins)):
            return F.xxhash64(F.lit(salt), F.col(column))
        nearest = live.groupBy(F.col("src").alias("id")).agg(
            F.min(F.struct(draw("dst").alias("draw"), F.col("dst").alias("to"))).alias("least"))
        joined = _cut(nearest.select("id", F.when(draw("id") < F.col("least.draw"), F.col("id"))
                                     .otherwise(F.col("least.to")).alias("to")))
        joins.append(joined)
        live = _cut(live.join(joined.select(F.col("id").alias("src"), F.col("to").alias("a")), "src")
                    .join(joined.select(F.col("id").alias("dst"), F.col("to").alias("b")), "dst")
                    .where(F.col("a") != F.col("b"))
                    .select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())
    if not joins:
        return live.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    roots = joins.pop()
    while joins:
        later = roots.select(F.col("id").alias("to"), F.col("to").alias("root"))
        roots = _cut(joins.pop().join(later, "to", "left")
                     .select("id", F.coalesce("root", "to").alias("to")))
    least = roots.groupBy("to").agg(F.min("id").alias("component"))
    return _cut(roots.join(least, "to").select("id", "component"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): the least id of each vertex's component, direction ignored."""
    return (vertices.select("id").distinct().join(linked_components(edges), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-9, max_rounds: int = 200) -> DataFrame:
    """(id, pagerank): the PageRank fixed point; dangling vertices spread their score evenly.

    Each round: every edge carries rank(src) / outdegree(src) to dst; a vertex gets
    (1 - d) / N + d * (incoming + dangling mass / N). Stops when no vertex's rank changed by
    more than ``tolerance`` relative to its value, a test that means the same for a thousand
    vertices as for a billion. Raises an error if that takes more than ``max_rounds``.
    """
    ids = vertices.select("id").distinct().persist()
    n = ids.count()
    edges = _cut(edges.select("src", "dst").distinct())
    parts = _partitions(edges)
    # Edges are partitioned by source once; every round moves only one row per vertex to them.
    e = _in_place(edges, "src", parts)
    out_deg = e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("deg"))
    nodes = _in_place(_cut(ids.join(out_deg, "id", "left")
                           .select("id", F.coalesce("deg", F.lit(0)).alias("deg"))
                           .withColumn("rank", F.lit(1.0 / n))), "id", parts)
    ids.unpersist()
    kept = nodes
    # The dangling mass of a round and the change it made are read in one aggregate.
    dangling = nodes.agg(F.sum(F.when(F.col("deg") == 0, F.col("rank")).otherwise(0.0))).first()[0]
    for round_no in range(1, max_rounds + 1):
        shares = nodes.where(F.col("deg") > 0).select(
            F.col("id").alias("src"), (F.col("rank") / F.col("deg")).alias("share"))
        sent = (e.join(shares, "src")
                .groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("incoming")))
        updated = (nodes.join(sent, "id", "left")
                   .select("id", "deg", F.col("rank").alias("old"),
                           (F.lit((1 - damping) / n)
                            + F.lit(damping) * (F.coalesce("incoming", F.lit(0.0)) + F.lit(dangling / n)))
                           .alias("rank")))
        updated = _in_place(_cut(updated) if round_no % CHECKPOINT_EVERY == 0 else updated, "id", parts)
        delta, dangling = updated.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")),
            F.sum(F.when(F.col("deg") == 0, F.col("rank")).otherwise(0.0))).first()
        kept.unpersist()
        kept, nodes = updated, updated.drop("old")
        if delta < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank has not settled after {max_rounds} rounds")
    result = _cut(nodes)
    kept.unpersist()
    e.unpersist()
    return result.select("id", "rank")


def reachable_within(edges: DataFrame, start: str, max_hops: int) -> DataFrame:
    """(id, hops): vertices reachable from ``start`` along edge direction in 1..max_hops hops,
    with the least number of hops; the start itself is excluded."""
    e = _cut(edges.select("src", "dst").distinct())
    seen = e.sparkSession.createDataFrame([(start, 0)], "id string, hops int")
    frontier = seen.select("id")
    for hop in range(1, max_hops + 1):
        step = (frontier.withColumnRenamed("id", "src").join(e, "src")
                .select(F.col("dst").alias("id")).distinct()
                .join(seen.select("id"), "id", "left_anti"))
        step = _cut(step)
        seen = _cut(seen.unionByName(step.withColumn("hops", F.lit(hop))))
        frontier = step
    return seen.where(F.col("hops") > 0)


def triangle_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, triangles, degree) in the undirected simple graph.

    Edges are oriented from the endpoint of lower degree to that of higher degree (ties by number),
    so every vertex has at most sqrt(2m) outgoing edges. Each edge (u, v) then meets the list of v's
    outgoing edges with those of u that lead beyond v: what both have in common closes a triangle,
    which is found exactly once. Vertices go by number, so a candidate costs a few bytes of a list
    and not a row of ids. Hubs only receive edges, so no vertex expands a large neighbourhood.
    """
    und = _cut(undirected_simple(edges))
    degree = und.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    degree = _cut(degree.withColumn("number", F.monotonically_increasing_id()))
    end = lambda name: degree.select(F.col("id").alias(name), F.struct("degree", "number").alias(f"{name}_place"))
    oriented = und.join(end("src"), "src").join(end("dst"), "dst").where("src_place < dst_place")
    ahead = _cut(oriented.groupBy(F.col("src_place.number").alias("u")).agg(
        F.sort_array(F.collect_list("dst_place")).getField("number").alias("ahead")))
    sides = ahead.select("u", "ahead", F.posexplode("ahead").alias("place", "v")).select(
        "u", "v", F.slice("ahead", F.col("place") + 2, F.size("ahead")).alias("beyond")).where(F.size("beyond") > 0)
    closed = sides.join(ahead.withColumnRenamed("u", "v"), "v").select(
        "u", "v", F.array_intersect("beyond", "ahead").alias("w"))
    corner = lambda number, n: F.struct(number.alias("number"), n.cast("long").alias("n"))
    corners = closed.select(F.inline(F.concat(
        F.array(corner(F.col("u"), F.size("w")), corner(F.col("v"), F.size("w"))),
        F.transform("w", lambda w: corner(w, F.lit(1))))))
    per_vertex = corners.groupBy("number").agg(F.sum("n").alias("triangles"))
    return (vertices.select("id").distinct()
            .join(degree, "id", "left").join(per_vertex, "number", "left")
            .select("id", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"),
                    F.coalesce("degree", F.lit(0)).cast("long").alias("degree")))


def label_propagation(vertices: DataFrame, edges: DataFrame, rounds: int = 10) -> DataFrame:
    """(id, community): ``rounds`` rounds of synchronous label propagation on the undirected simple
    graph, fewer if no label changes any more.

    Labels need not settle: two groups can exchange theirs for ever. The number of rounds is
    therefore part of the result's definition, not a limit on the way to it.

    Each round a vertex adopts the label most frequent among its neighbours (ties: the least
    label); a vertex without neighbours keeps its own. Neighbour labels are counted per
    (vertex, label) before the choice, so a hub's choice reads one row per distinct label.
    """
    adj = _cut(undirected_simple(edges))
    parts = _partitions(adj)
    adj = _in_place(adj, "src", parts)
    adj.count()  # how rows are partitioned is known once they are there
    labels = kept = _in_place(_cut(vertices.select("id", F.col("id").alias("label")).distinct()), "id", parts)
    for round_no in range(1, rounds + 1):
        counted = (adj.join(labels.withColumnRenamed("id", "src"), "src")
                   .groupBy(F.col("dst").alias("id"), "label").agg(F.count(F.lit(1)).alias("n")))
        chosen = counted.groupBy("id").agg(
            F.min_by("label", F.struct((-F.col("n")).alias("n"), F.col("label").alias("l"))).alias("new"))
        updated = (labels.join(chosen, "id", "left")
                   .select("id", F.coalesce("new", "label").alias("label"), F.col("label").alias("old")))
        updated = _in_place(_cut(updated) if round_no % CHECKPOINT_EVERY == 0 else updated, "id", parts)
        changed = updated.agg(F.count(F.when(F.col("label") != F.col("old"), 1))).first()[0]
        kept.unpersist()
        kept, labels = updated, updated.drop("old")
        if changed == 0:
            break
    result = _cut(labels)
    kept.unpersist()
    adj.unpersist()
    return result.withColumnRenamed("label", "community")
