"""Testing lists of related products as a recommender, on what customers went on to review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docgraph.operators.two_sided import EDGES_IN_PART, TwoSidedEdges


def rank_last_items(reviews: DataFrame, named: DataFrame, edges_in_part: int = EDGES_IN_PART) -> DataFrame:
    """For each customer with two products or more: the one reviewed last (``held_out``), the number of
    others (``history``), the number of ``candidates`` and held_out's ``rank`` among them.

    ``reviews`` has reviewerID, asin and time; a product counts from its first review with a time, and of
    equally late ones the greatest asin is last. ``named`` has asin, list, target and timestamp. Candidates
    are the targets that products of the history named before the held-out review, without the history
    itself; they rank by how many lists of such products name them, then by asin. The rank is null if
    held_out is no candidate.
    """
    first = reviews.where("reviewerID IS NOT NULL AND asin IS NOT NULL AND time IS NOT NULL").groupBy(
        F.col("reviewerID").alias("src"), F.col("asin").alias("dst")).agg(F.min("time").alias("time"))
    last = first.groupBy("src").agg(F.max(F.struct("time", "dst")).alias("held"), F.count(F.lit(1)).alias("products")).where(
        "products > 1").select("src", F.col("held.dst").alias("held_out"), F.col("held.time").alias("until"),
                               (F.col("products") - 1).alias("history"))
    sides = TwoSidedEdges(first.join(last, "src").where("dst <> held_out").select("src", "dst", "until"), edges_in_part)
    lists = named.groupBy(F.col("asin").alias("dst"), "list", "target").agg(F.min("timestamp").alias("since")).select(
        "dst", F.struct("target", "since").alias("value"))
    scored = sides.gather(lists, "dst", F.count_if(F.col("value.since") < F.col("until")).alias("score"), by=("value.target",))
    known = sides.edges.select("src", F.col("dst").alias("target"))
    candidates = scored.where("score > 0").join(known, ["src", "target"], "left_anti").join(
        last.select("src", "held_out"), "src").checkpoint()
    # The held-out product's own score comes first; those before it are then counted, not sorted.
    own = candidates.where("target = held_out").select("src", F.col("score").alias("own"))
    before = (F.col("score") > F.col("own")) | ((F.col("score") == F.col("own")) & (F.col("target") <= F.col("held_out")))
    places = candidates.join(own, "src", "left").groupBy("src").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if(before).alias("before"))
    return last.join(places, "src", "left").select(
        F.col("src").alias("reviewerID"), "held_out", "history", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("before") > 0, F.col("before")).alias("rank"))
