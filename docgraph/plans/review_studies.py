"""Studies of reviews: similar reviewers, prices at the time of writing, telling words, dense cores,
fair ratings, and a test of recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docgraph.functions.columns import key_of, seconds_to_timestamp
from docgraph.operators.as_of import value_as_of
from docgraph.operators.backtest import rank_last_items
from docgraph.operators.edges import newest_reviews
from docgraph.operators.similarity import most_similar
from docgraph.operators.two_sided import edge_cores, fair_ratings
from docgraph.operators.vertices import related_targets
from docgraph.plans.product_graph import ProductGraph
from docgraph.session import checkpoint_root, scratch_path


def reviewer_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every customer, the ten others whose reviewed products overlap most with theirs."""
    reviewed = ProductGraph(spark, data_dir).reviewed().select(
        key_of("Customer", "src").alias("reviewerID"), key_of("Item", "dst").alias("asin"))
    return most_similar(reviewed, "reviewerID", "asin")


def review_price_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review with the price that its product had when it was written.

    Only metadata messages up to the review's time count, and of these the newest with a price.
    """
    graph = ProductGraph(spark, data_dir)
    reviews = graph.records("reviews", distinct=True).select(
        "partition", "offset", "reviewerID", "asin", "overall", seconds_to_timestamp("unixReviewTime").alias("timestamp"))
    return value_as_of(reviews, graph.metadata.select("asin", "timestamp", "price", "offset", "partition"), "asin",
                       "timestamp", "price", ["offset", "partition"]).drop("timestamp")


def review_words_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, every word of its products' current reviews: reviews with the word and their
    average rating.

    Words are runs of letters, marks and digits, in lower case; a review counts once for each. Reviews
    meet their products' categories first, so each task adds up its words per category before any are
    sent on: what moves then are texts and a row per category and word, not the words of every product.
    """
    graph = ProductGraph(spark, data_dir)
    reviews = newest_reviews(graph.reviews, ("overall", "summary", "reviewText"))
    categories = graph.belongs_in_category().groupBy(key_of("Item", "src").alias("asin")).agg(
        F.collect_list(key_of("Category", "dst")).alias("categories"))
    text = F.concat_ws(" ", "summary", "reviewText")
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0), F.lower))
    used = reviews.join(categories, "asin").select("overall", "categories", F.explode(words).alias("word"))
    return used.select("overall", "word", F.explode("categories").alias("category")).groupBy("category", "word").agg(
        F.count(F.lit(1)).alias("reviews"), F.try_divide(F.sum("overall"), F.count("overall")).alias("avg_rating"))


def dense_review_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewed product of each customer with the densest core that it belongs to.

    The rows with a core of at least k are the largest set of reviews in which every customer and every
    product has k or more: dense data for training and comparing recommenders.
    """
    return edge_cores(ProductGraph(spark, data_dir).reviewed()).select(
        key_of("Customer", "src").alias("reviewerID"), key_of("Item", "dst").alias("asin"), "core")


def fair_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products' mean ratings beside fair ones, in which reviews count by the trust in their customers.

    The trust in every customer is written to a table of its own, in the checkpoint folder.
    """
    checkpoint_root(spark)
    reviews = ProductGraph(spark, data_dir).reviewed_with_properties("rating").where(
        F.col("rating").between(1, 5)).select("src", "dst", "rating").checkpoint()
    fair, trust = fair_ratings(reviews)
    trust.select(key_of("Customer", "src").alias("reviewerID"), F.col("value").alias("trust")).write.parquet(
        scratch_path(spark, "customer-trust"))
    plain = reviews.groupBy("dst").agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"))
    return plain.join(fair, "dst").select(key_of("Item", "dst").alias("asin"), "reviews", "avg_rating",
                                          F.col("value").alias("fair_rating"))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How high the related-product lists of a customer's earlier products rank the one reviewed last.

    Only lists that had arrived before that review count, so later metadata changes nothing.
    """
    graph = ProductGraph(spark, data_dir)
    reviews = graph.reviews.select("reviewerID", "asin", seconds_to_timestamp("unixReviewTime").alias("time"))
    return rank_last_items(reviews, related_targets(graph.metadata, kept=("timestamp",)))
