"""Graph analytics over the related-product graph: components, PageRank, reachability,
triangles and communities. Vertices are the core Items (described and stubs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docgraph.functions.columns import key_of
from docgraph.operators import graph_algorithms as GA
from docgraph.plans.product_graph import ProductGraph
from docgraph.schema import CORE_RELATED_LISTS


def _items(g: ProductGraph) -> DataFrame:
    return g.core_items().select("id")


def copurchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of also_bought and purchased_with edges, direction ignored."""
    g = ProductGraph(spark, data_dir)
    edges = g.item_to_item(("also_bought", "bought_together"))
    comps = GA.connected_components(_items(g), edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (comps.join(sizes, "component")
            .select(key_of("Item", "id").alias("asin"), key_of("Item", "component").alias("component"),
                    "size"))


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of core Items over also_bought edges without self-loops."""
    g = ProductGraph(spark, data_dir)
    edges = g.related("also_bought").where(F.col("src") != F.col("dst"))
    ranks = GA.pagerank(_items(g), edges)
    return ranks.select(key_of("Item", "id").alias("asin"), F.col("rank").alias("pagerank"))


def related_items_within_three_hops(spark: SparkSession, data_dir: str,
                                    start: str = "8800134679") -> DataFrame:
    """Items reachable from ``start`` in 1 to 3 hops along related-product edges."""
    g = ProductGraph(spark, data_dir)
    reached = GA.reachable_within(g.item_to_item(CORE_RELATED_LISTS), f"Item:{start}", 3)
    return reached.select(key_of("Item", "id").alias("asin"), F.col("hops").cast("int").alias("hops"))


def item_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each core Item and its number of distinct neighbours."""
    g = ProductGraph(spark, data_dir)
    counts = GA.triangle_counts(_items(g), g.item_to_item(CORE_RELATED_LISTS))
    return counts.select(key_of("Item", "id").alias("asin"), "triangles", "degree")


def item_communities(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """Communities of the related-product graph by label propagation: asin, community, size."""
    g = ProductGraph(spark, data_dir)
    labels = GA.label_propagation(_items(g), g.item_to_item(CORE_RELATED_LISTS), rounds)
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "community")
            .select(key_of("Item", "id").alias("asin"), key_of("Item", "community").alias("community"),
                    "size"))
