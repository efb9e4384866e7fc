"""Counting pairs of members that share groups (co-reviewed products, co-occurring categories).

A plain self-join on the group key makes one task enumerate every pair of a large group, which
is quadratic in the largest group. Here each group's members are split into buckets of at most
``block`` members, and the join key is (group, left bucket, right bucket): a group of d members
becomes (d / block)^2 tasks of at most block^2 pairs each, spread over the cluster.

The largest groups make almost all pairs, and most of those share no other group. So every member
carries a bit for each of these groups that it is in: a pair shows by itself how many of them both
are in. It leaves the join once with that number, or not at all if they alone are too few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docgraph.operators.ranking import top_k
from docgraph.session import checkpoint_root

#: So many of the largest groups have a bit of their own in a member's mask (at most 62).
LARGE_GROUPS = 62


def with_large_groups(membership: DataFrame, group: str, member: str, size: str, most: int) -> DataFrame:
    """Adds ``bit``, which only the ``most`` largest groups have (others: 0), and ``mask``, the bits of all
    groups that the row's member is in."""
    sizes = membership.groupBy(group).agg(F.first(size).alias("_size"))
    large = top_k(sizes, [F.desc("_size"), F.asc(group)], most, "_place").select(
        group, F.expr("shiftleft(1L, _place - 1)").alias("bit"))
    marked = membership.join(F.broadcast(large), group, "left").withColumn("bit", F.coalesce("bit", F.lit(0).cast("long")))
    masks = marked.groupBy(member).agg(F.bit_or("bit").alias("mask"))
    return marked.join(masks, member)


def met_pairs(membership: DataFrame, min_shared: int, block: int) -> DataFrame:
    """Pairs of members (a < b) as groups ``g`` bring them together: ``n`` of their common groups, and
    ``more`` that go with each of the pair's rows but count once."""
    sizes = membership.groupBy("g").agg(F.count(F.lit(1)).alias("d"))
    buckets = F.greatest(F.lit(1), F.ceil(F.col("d") / F.lit(block))).cast("int")
    tagged = (with_large_groups(membership.join(sizes, "g"), "g", "m", "d", LARGE_GROUPS)
              .withColumn("nb", buckets)
              .withColumn("bucket", F.pmod(F.xxhash64("m"), F.col("nb")).cast("int")))
    others = F.sequence(F.lit(0), F.col("nb") - 1)
    left = tagged.select("g", "bit", F.col("m").alias("a"), F.col("mask").alias("mask_a"),
                         F.col("bucket").alias("bl"), F.explode(others).alias("br"))
    right = tagged.select("g", F.col("m").alias("b"), F.col("mask").alias("mask_b"),
                          F.explode(others).alias("bl"), F.col("bucket").alias("br"))
    both = F.col("mask_a").bitwiseAND(F.col("mask_b"))
    large, enough = F.bit_count(both), F.bit_count(both) >= min_shared
    # Of the large groups that a pair shares, the one with the lowest bit stands for all.
    stands = (F.col("bit") == 0) | (enough & (both.bitwiseAND(-both) == F.col("bit")))
    return left.join(right, ["g", "bl", "br"]).where((F.col("a") < F.col("b")) & stands).select(
        "a", "b", F.when(F.col("bit") == 0, 1).otherwise(large).alias("n"),
        F.when(enough, 0).otherwise(large).alias("more"))


def shared_group_pairs(membership: DataFrame, group: str, member: str, min_shared: int = 1,
                       block: int = 2048, names=("member_a", "member_b"),
                       count_name: str = "shared") -> DataFrame:
    """Unordered member pairs (a < b in text order) with the number of groups holding both.

    ``membership`` must have distinct (group, member) rows; they are written to the checkpoint folder
    once, as they are read several times. Only pairs sharing at least ``min_shared`` groups are returned.
    """
    checkpoint_root(membership.sparkSession)
    m = membership.select(F.col(group).alias("g"), F.col(member).alias("m")).checkpoint()
    counted = met_pairs(m, min_shared, block).groupBy(F.col("a").alias(names[0]), F.col("b").alias(names[1])).agg(
        (F.sum("n") + F.max("more")).alias(count_name))
    return counted.where(F.col(count_name) >= min_shared)
