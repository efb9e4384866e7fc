"""Decoding, quarantine and the vertex and edge tables of the product graph.

Each job reads the message tables in ``data_dir`` and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docgraph.operators import graph_stats
from docgraph.operators.store import REJECTS_TABLE, GraphStore
from docgraph.plans.product_graph import ProductGraph
from docgraph.session import scratch_path
from docgraph.schema import FEEDS, METADATA_EDGE_LABELS, REVIEW_EDGE_LABELS
from docgraph.sources.decode import decode_messages, rejected
from docgraph.sources.messages import distinct_messages, read_messages
from docgraph.streaming.loader import GraphLoader
from docgraph.streaming.repair import quarantine

_META_OUTPUT = ["partition", "offset", "asin", "title", "description", "price", "imUrl", "brand",
                "salesRank", "categories", "related"]
_REVIEW_OUTPUT = ["partition", "offset", "reviewerID", "asin", "reviewerName", "helpful",
                  "reviewText", "overall", "summary", "unixReviewTime", "reviewTime"]


def _decoded_valid(spark: SparkSession, data_dir: str, topic: str, columns: list[str]) -> DataFrame:
    decoded = decode_messages(read_messages(spark, data_dir, topic), FEEDS[topic])
    return (decoded.where(F.col("reason").isNull()).select(*columns)
            .dropDuplicates(["partition", "offset"]))


def decode_metadata_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed product records, one per distinct valid metadata message."""
    return _decoded_valid(spark, data_dir, "metadata", _META_OUTPUT)


def decode_review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review records, one per distinct valid review message."""
    return _decoded_valid(spark, data_dir, "reviews", _REVIEW_OUTPUT)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message of the three feeds that cannot be loaded, with its reason.

    The rejects are written to the quarantine table of a graph store and read back from it.
    """
    store = GraphStore(spark, scratch_path(spark, "quarantine"))
    for topic, feed in FEEDS.items():
        rejects = rejected(distinct_messages(read_messages(spark, data_dir, topic)), feed)
        store.write_batch(REJECTS_TABLE, rejects, "rejected_messages", 0, topic)
    return quarantine(store)


def load_labels(spark: SparkSession, data_dir: str, topic: str, *labels: str) -> GraphStore:
    """Load some labels of one topic into a graph of their own: rejects to the quarantine, vertices
    before the edges that use them, repeated elements upserted."""
    store = GraphStore(spark, scratch_path(spark, "-".join(labels)))
    GraphLoader(store, "load", "full", labels=labels).load_batch(read_messages(spark, data_dir, topic), 0)
    return store


# -- vertices -------------------------------------------------------------------------------------

def vertices_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Item per described product, each property newest-non-null-wins."""
    return ProductGraph(spark, data_dir).items()


def vertices_item_stub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bare Items for related-product targets that never got a valid metadata record."""
    return ProductGraph(spark, data_dir).item_stubs()


def vertices_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Category per distinct name at any depth of any category path."""
    return ProductGraph(spark, data_dir).categories()


def vertices_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Customer per reviewer, named by the newest non-null reviewer name."""
    return ProductGraph(spark, data_dir).customers()


def vertices_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Question per question id with its six declared properties."""
    return load_labels(spark, data_dir, "questions", "Question").vertices("Question").select(
        "id", "key", "question", "answer", "questionType", "answerType", "timestamp", "timestampAsText")


# -- edges ----------------------------------------------------------------------------------------

def edges_belongs_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-to-Category edges for every name on every category path of a product."""
    return ProductGraph(spark, data_dir).belongs_in_category()


def edges_viewed_with(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-to-Item edges from each product's also_viewed list."""
    return ProductGraph(spark, data_dir).related("also_viewed")


def edges_also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-to-Item edges from each product's also_bought list."""
    return ProductGraph(spark, data_dir).related("also_bought")


def edges_purchased_with(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-to-Item edges from each product's bought_together list."""
    return ProductGraph(spark, data_dir).related("bought_together")


def edges_bought_after_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-to-Item edges from each product's buy_after_viewing list, loaded after their Items."""
    return load_labels(spark, data_dir, "metadata", "Item", "bought_after_viewing").edges("bought_after_viewing")


def edges_has_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-to-Category edges with the rank of each salesRank entry of a product, loaded after the
    Categories that they name."""
    return load_labels(spark, data_dir, "metadata", "Item", "Category", "has_salesRank").edges("has_salesRank")


def edges_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-to-Item edges, one per customer and reviewed product, without properties."""
    return ProductGraph(spark, data_dir).reviewed()


def edges_reviewed_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """reviewed edges with the six review properties of the newest review of each pair."""
    return ProductGraph(spark, data_dir).reviewed_with_properties()


# -- whole graph ----------------------------------------------------------------------------------

def graph_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex and edge of the core graph: element, label, id, src, dst."""
    return graph_stats.scan_elements(ProductGraph(spark, data_dir).core_elements())


def graph_element_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices and edges of the core graph per label, with subtotals and a grand total."""
    return graph_stats.element_counts_of(ProductGraph(spark, data_dir).core_elements())


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge label: edges, and those whose source or target vertex is missing."""
    return graph_stats.missing_endpoints_of(ProductGraph(spark, data_dir).core_elements(),
                                            METADATA_EDGE_LABELS + REVIEW_EDGE_LABELS)


def category_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct products linked to each category by belongs_in_category edges."""
    return category_counts(ProductGraph(spark, data_dir))


def category_counts(graph: ProductGraph) -> DataFrame:
    """Products per category over a graph's belongs_in_category edges."""
    return graph_stats.in_degree_by_key(graph.belongs_in_category(), "Category", "category", "items")


def full_graph_counts(graph: ProductGraph, labels) -> DataFrame:
    """Distinct elements per label of the full profile of a graph, from one pass over each feed."""
    counts = graph.full_elements().groupBy("label").agg(F.count(F.lit(1)).alias("elements"))
    asked = graph.spark.createDataFrame([(label,) for label in labels], "label string")
    return asked.join(counts, "label", "left").select("label", F.coalesce("elements", F.lit(0)).alias("elements"))
