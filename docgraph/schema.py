"""Declared schemas: the three input documents and the property graph they load into.

Input documents are decoded against these schemas instead of inferring one per batch, so every
batch yields the same columns and a wrongly typed field is detected instead of widening the type.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Columns of a message as a topic consumer sees it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

# The four related-product lists of a metadata record.
RELATED_LISTS = ("also_viewed", "also_bought", "bought_together", "buy_after_viewing")

METADATA_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("imUrl", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("salesRank", T.MapType(T.StringType(), T.LongType())),
    T.StructField("categories", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("related", T.StructType(
        [T.StructField(name, T.ArrayType(T.StringType())) for name in RELATED_LISTS])),
])

REVIEW_SCHEMA = T.StructType([
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("helpful", T.ArrayType(T.LongType())),
    T.StructField("reviewText", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("reviewTime", T.StringType()),
])

QUESTION_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("questionType", T.StringType()),
    T.StructField("answerType", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("answer", T.StringType()),
    T.StructField("unixTime", T.LongType()),
    T.StructField("answerTime", T.StringType()),
])


@dataclass(frozen=True)
class FeedSpec:
    """How one topic's documents are decoded and which fields key a record."""

    topic: str
    schema: T.StructType
    keys: tuple[str, ...]
    literal_notation: bool = False  # single-quoted literal dictionaries instead of strict JSON


METADATA_FEED = FeedSpec("metadata", METADATA_SCHEMA, ("asin",), literal_notation=True)
REVIEWS_FEED = FeedSpec("reviews", REVIEW_SCHEMA, ("reviewerID", "asin"))
QUESTIONS_FEED = FeedSpec("questions", QUESTION_SCHEMA, ("id",))
FEEDS = {f.topic: f for f in (METADATA_FEED, REVIEWS_FEED, QUESTIONS_FEED)}


# ---------------------------------------------------------------------------------------------
# Property graph
# ---------------------------------------------------------------------------------------------

@dataclass(frozen=True)
class Label:
    name: str
    kind: str  # "vertex" or "edge"
    properties: dict = field(default_factory=dict)
    connection: tuple[str, str] | None = None  # (source label, target label) for edges


_TEXT, _DOUBLE, _INT, _TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.TimestampType()

# Vertex and edge labels of the product graph with their typed properties.
GRAPH_LABELS = {
    label.name: label for label in [
        Label("Item", "vertex", {"title": _TEXT, "description": _TEXT, "price": _DOUBLE,
                                 "imUrl": _TEXT, "brand": _TEXT}),
        Label("Category", "vertex"),
        Label("Customer", "vertex", {"name": _TEXT}),
        Label("Question", "vertex", {"question": _TEXT, "answer": _TEXT, "questionType": _TEXT,
                                     "answerType": _TEXT, "timestamp": _TS,
                                     "timestampAsText": _TEXT}),
        Label("viewed_with", "edge", {}, ("Item", "Item")),
        Label("also_bought", "edge", {}, ("Item", "Item")),
        Label("reviewed", "edge", {"rating": _DOUBLE, "summary": _TEXT, "reviewText": _TEXT,
                                   "timestamp": _TS, "timestampAsText": _TEXT,
                                   "helpful": _DOUBLE}, ("Customer", "Item")),
        Label("purchased_with", "edge", {}, ("Item", "Item")),
        Label("belongs_in_category", "edge", {}, ("Item", "Category")),
        Label("has_salesRank", "edge", {"rank": _INT}, ("Item", "Category")),
        Label("bought_after_viewing", "edge", {}, ("Item", "Item")),
    ]
}

# Item-to-Item edge label loaded from each related-product list.
RELATED_LIST_LABELS = {
    "also_viewed": "viewed_with",
    "also_bought": "also_bought",
    "bought_together": "purchased_with",
    "buy_after_viewing": "bought_after_viewing",
}
# Lists the live (core) load turns into edges and stubs.
CORE_RELATED_LISTS = ("also_viewed", "also_bought", "bought_together")

METADATA_VERTEX_LABELS = ("Item", "Category")
METADATA_EDGE_LABELS = ("belongs_in_category", "viewed_with", "also_bought", "purchased_with")
REVIEW_VERTEX_LABELS = ("Customer",)
REVIEW_EDGE_LABELS = ("reviewed",)
CORE_LABELS = METADATA_VERTEX_LABELS + METADATA_EDGE_LABELS + REVIEW_VERTEX_LABELS + REVIEW_EDGE_LABELS
FULL_LABELS = ("Item", "Category", "Customer", "Question", "belongs_in_category", "viewed_with",
               "also_bought", "purchased_with", "bought_after_viewing", "has_salesRank", "reviewed")
