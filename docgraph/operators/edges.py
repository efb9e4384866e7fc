"""Edge projections: one row per (src, dst) of a label, in the direction the data lists it.

Edges are never mirrored and self-loops are kept. Repeats within a list, across paths and across
records collapse into one edge; a later record never removes one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docgraph.functions.columns import element_id, helpful_ratio, seconds_to_timestamp
from docgraph.operators.vertices import category_names, related_targets
from docgraph.schema import RELATED_LIST_LABELS


def _edge(src, dst, label: str):
    return [src.alias("src"), dst.alias("dst"), F.lit(label).alias("label")]


def belongs_in_category_edges(metadata: DataFrame) -> DataFrame:
    pairs = category_names(metadata).distinct()
    return pairs.select(*_edge(element_id("Item", "asin"), element_id("Category", "name"),
                               "belongs_in_category"))


def related_edges(metadata: DataFrame, list_name: str) -> DataFrame:
    """Item-to-Item edges of the label loaded from one related-product list."""
    pairs = related_targets(metadata, (list_name,)).select("asin", "target").distinct()
    return pairs.select(*_edge(element_id("Item", "asin"), element_id("Item", "target"),
                               RELATED_LIST_LABELS[list_name]))


def related_edges_all(metadata: DataFrame, lists) -> DataFrame:
    """Item-to-Item edges of several lists in one pass over the records."""
    pairs = related_targets(metadata, lists).select("asin", "list", "target").distinct()
    label = F.col("list")
    for name, edge_label in RELATED_LIST_LABELS.items():
        label = F.when(F.col("list") == name, F.lit(edge_label)).otherwise(label)
    return pairs.select(element_id("Item", "asin").alias("src"),
                        element_id("Item", "target").alias("dst"), label.alias("label"))


def reviewed_edges(reviews: DataFrame) -> DataFrame:
    """Customer-to-Item, one per distinct (reviewerID, asin), without properties."""
    pairs = reviews.select("reviewerID", "asin").distinct()
    return pairs.select(*_edge(element_id("Customer", "reviewerID"), element_id("Item", "asin"),
                               "reviewed"))


REVIEW_FIELDS = ("overall", "summary", "reviewText", "unixReviewTime", "reviewTime", "helpful")


def newest_reviews(reviews: DataFrame, fields=REVIEW_FIELDS) -> DataFrame:
    """The newest review of each (reviewerID, asin), taken whole, so a null there stays null.

    Only the named fields are carried: a review's text is far larger than all else.
    """
    return (reviews.groupBy("reviewerID", "asin")
            .agg(F.max_by(F.struct(*fields), F.col("seq")).alias("r"))
            .select("reviewerID", "asin", "r.*"))


#: Field that each property of a reviewed edge comes from.
REVIEW_PROPERTIES = {"rating": "overall", "summary": "summary", "reviewText": "reviewText",
                     "timestamp": "unixReviewTime", "timestampAsText": "reviewTime", "helpful": "helpful"}


def reviewed_edges_with_properties(reviews: DataFrame, keep_votes: bool = False,
                                   properties=tuple(REVIEW_PROPERTIES)) -> DataFrame:
    """reviewed edges with the given properties of each pair's newest review."""
    fields = {REVIEW_PROPERTIES[p] for p in properties} | ({"helpful"} if keep_votes else set())
    newest = newest_reviews(reviews, [f for f in REVIEW_FIELDS if f in fields])
    extra = [F.get(F.col("helpful"), 0).alias("helpful_votes"),
             F.get(F.col("helpful"), 1).alias("total_votes")] if keep_votes else []
    made = {"timestamp": seconds_to_timestamp, "helpful": helpful_ratio}
    return newest.select(
        *_edge(element_id("Customer", "reviewerID"), element_id("Item", "asin"), "reviewed"),
        *[made.get(p, F.col)(REVIEW_PROPERTIES[p]).alias(p) for p in properties], *extra)


def sales_rank_entries(metadata: DataFrame) -> DataFrame:
    """(asin, category, rank) resolved from the newest record holding each salesRank entry."""
    entries = metadata.select("asin", "seq", F.explode("salesRank").alias("category", "rank"))
    newest = (entries.groupBy("asin", "category")
              .agg(F.max_by("rank", "seq").alias("rank")))
    fits = F.col("rank").between(-(1 << 31), (1 << 31) - 1)
    return newest.select("asin", "category",
                         F.when(fits, F.col("rank").cast("int")).alias("rank"))


def has_sales_rank_edges(metadata: DataFrame) -> DataFrame:
    entries = sales_rank_entries(metadata)
    return entries.select(*_edge(element_id("Item", "asin"), element_id("Category", "category"),
                                 "has_salesRank"), "rank")
