"""Analytical reports over the product graph: reviews, categories, brands, prices, lookups.

Every report that joins reviews to product attributes first aggregates the reviews per product,
so a product drawing a large share of all reviews reaches the join as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docgraph.functions.columns import key_of, utc_date
from docgraph.operators import heavy_hitters, pairs, quantiles, ranking, sampling
from docgraph.operators.vertices import category_names, related_targets, target_facts
from docgraph.plans.product_graph import ProductGraph
from docgraph.schema import RELATED_LISTS


def _membership(g: ProductGraph) -> DataFrame:
    """Distinct (asin, category) pairs of the belongs_in_category edges."""
    return category_names(g.metadata).select("asin", F.col("name").alias("category")).distinct()


def _per_product_reviews(g: ProductGraph) -> DataFrame:
    """Per reviewed product: reviewers, rated reviews, rating sum, vote sums (newest reviews)."""
    edges = g.reviewed_with_properties("rating", keep_votes=True)
    return edges.groupBy(key_of("Item", "dst").alias("asin")).agg(
        F.count(F.lit(1)).alias("reviewers"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("rating_sum"),
        F.sum(F.coalesce(F.col("helpful_votes"), F.lit(0))).alias("helpful_votes"),
        F.sum(F.coalesce(F.col("total_votes"), F.lit(0))).alias("total_votes"))


def item_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewed product: reviewers, average rating and vote sums of current reviews, title."""
    g = ProductGraph(spark, data_dir)
    per_product = _per_product_reviews(g)
    titles = g.items().select(F.col("key").alias("asin"), "title")
    return (per_product.join(titles, "asin", "left")
            .select("asin", "reviewers", (F.col("rating_sum") / F.col("rated")).alias("avg_rating"),
                    F.col("helpful_votes").cast("long").alias("helpful_votes"),
                    F.col("total_votes").cast("long").alias("total_votes"), "title"))


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with most reviewers in each category (ties by asin)."""
    g = ProductGraph(spark, data_dir)
    reviewers = _per_product_reviews(g).select("asin", "reviewers")
    scored = (_membership(g).join(reviewers, "asin", "left")
              .withColumn("reviewers", F.coalesce(F.col("reviewers"), F.lit(0)).cast("long")))
    top = ranking.top_k_per_group(scored, "category",
                                  [F.col("reviewers").desc(), F.col("asin").asc()], 10)
    return top.select("category", F.col("rank").cast("int").alias("rank"), "asin", "reviewers")


def customer_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: distinct review messages, products, mean rating, active period, name."""
    reviews = ProductGraph(spark, data_dir).records("reviews", distinct=True)
    return reviews.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("asin").alias("products"),
        F.avg("overall").alias("avg_rating"),
        F.timestamp_seconds(F.min("unixReviewTime")).alias("first_review"),
        F.timestamp_seconds(F.max("unixReviewTime")).alias("last_review"),
        F.max_by("reviewerName", F.when(F.col("reviewerName").isNotNull(), F.col("seq"))).alias("name"))


def category_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and UTC month of review: reviews and mean rating of current reviews."""
    g = ProductGraph(spark, data_dir)
    edges = g.reviewed_with_properties("rating", "timestamp").where(F.col("timestamp").isNotNull())
    per_product_month = edges.groupBy(
        key_of("Item", "dst").alias("asin"),
        F.trunc(utc_date("timestamp"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"),
        F.sum("rating").alias("rating_sum"))
    joined = per_product_month.join(_membership(g), "asin")
    return joined.groupBy("category", "month").agg(
        F.sum("reviews").alias("reviews"),
        (F.sum("rating_sum") / F.sum("rated")).alias("avg_rating"))


def brand_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current brand: products, reviews, mean rating and mean price."""
    g = ProductGraph(spark, data_dir)
    items = g.items().where(F.col("brand").isNotNull()).select(F.col("key").alias("asin"), "brand", "price")
    per_product = _per_product_reviews(g).select("asin", "reviewers", "rated", "rating_sum")
    joined = items.join(per_product, "asin", "left")
    return joined.groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("reviewers"), F.lit(0)).cast("long").alias("reviews"),
        (F.sum("rating_sum") / F.sum("rated")).alias("avg_rating"),
        F.avg("price").alias("avg_price"))


def price_band_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per price band of described products: products, reviews and mean rating."""
    g = ProductGraph(spark, data_dir)
    price = F.col("price")
    band = (F.when(price.isNull(), "unknown").when(price < 5, "0-5").when(price < 10, "5-10")
            .when(price < 20, "10-20").when(price < 50, "20-50").otherwise("50+"))
    items = g.items().select(F.col("key").alias("asin"), band.alias("band"))
    per_product = _per_product_reviews(g).select("asin", "reviewers", "rated", "rating_sum")
    joined = items.join(per_product, "asin", "left")
    return joined.groupBy("band").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("reviewers"), F.lit(0)).cast("long").alias("reviews"),
        (F.sum("rating_sum") / F.sum("rated")).alias("avg_rating"))


def helpful_reviews_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the three current reviews voted most helpful (at least 5 votes)."""
    edges = (ProductGraph(spark, data_dir).reviewed_with_properties("helpful", keep_votes=True)
             .where(F.col("helpful").isNotNull() & (F.col("total_votes") >= 5)))
    top = ranking.top_k_per_group(
        edges, "dst", [F.col("helpful").desc(), F.col("total_votes").desc(), F.col("src").asc()], 3)
    return top.select("dst", F.col("rank").cast("int").alias("rank"), "src", "helpful", "total_votes")


def repeat_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who reviewed a product more than once, with first and last rating."""
    reviews = ProductGraph(spark, data_dir).records("reviews", distinct=True)
    grouped = reviews.groupBy("reviewerID", "asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.min_by("overall", "seq").alias("first_rating"),
        F.max_by("overall", "seq").alias("last_rating"),
        F.min_by("offset", "seq").alias("first_offset"),
        F.max_by("offset", "seq").alias("last_offset"))
    return grouped.where(F.col("reviews") > 1)


def mutual_also_bought_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs listing each other as also_bought (self-loops excluded)."""
    pairs_ = (related_targets(ProductGraph(spark, data_dir).metadata, ("also_bought",))
              .where(F.col("asin") != F.col("target")))
    undirected = pairs_.select(F.least("asin", "target").alias("item_a"),
                               F.greatest("asin", "target").alias("item_b"),
                               (F.col("asin") < F.col("target")).alias("forward"))
    both = undirected.groupBy("item_a", "item_b").agg(F.countDistinct("forward").alias("ways"))
    return both.where(F.col("ways") == 2).select("item_a", "item_b")


def top_hub_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 products with most incoming related-product edges over the four list labels."""
    facts = target_facts(ProductGraph(spark, data_dir).metadata, RELATED_LISTS)
    per_target = facts.groupBy(F.col("key").alias("asin")).agg(
        F.count("src").alias("in_edges"), F.countDistinct("src").alias("sources"),
        F.max("described").alias("described"))
    top = ranking.top_k(per_target.where(F.col("in_edges") > 0),
                        [F.col("in_edges").desc(), F.col("asin").asc()], 100)
    return top.select(F.col("rank").cast("int").alias("rank"), "asin", "in_edges", "sources",
                      "described")


def customer_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's category holding most of their reviewed products (ties by name)."""
    g = ProductGraph(spark, data_dir)
    reviewed = g.reviews.select("reviewerID", "asin").distinct()
    per_cat = (reviewed.join(_membership(g), "asin")
               .groupBy("reviewerID", "category").agg(F.count(F.lit(1)).alias("products")))
    return per_cat.groupBy("reviewerID").agg(
        F.min_by("category", F.struct((-F.col("products")).alias("p"), F.col("category").alias("c")))
        .alias("category"),
        F.max("products").alias("products"),
        F.count(F.lit(1)).alias("categories"))


def co_reviewed_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs with at least two common reviewers, and how many they share."""
    reviewed = ProductGraph(spark, data_dir).reviews.select("reviewerID", "asin").distinct()
    return pairs.shared_group_pairs(reviewed, "reviewerID", "asin", min_shared=2,
                                    names=("item_a", "item_b"), count_name="shared")


def category_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of categories sharing products, with the number of shared products."""
    membership = _membership(ProductGraph(spark, data_dir))
    return pairs.shared_group_pairs(membership, "asin", "category", min_shared=1,
                                    names=("category_a", "category_b"), count_name="products")


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent-child links between adjacent names of category paths, products and least depth."""
    meta = ProductGraph(spark, data_dir).metadata
    paths = meta.select("asin", F.explode("categories").alias("path")).where(F.size("path") >= 2)
    links = paths.select("asin", F.posexplode(
        F.arrays_zip(F.slice("path", 1, F.size("path") - 1).alias("parent"),
                     F.slice("path", 2, F.size("path")).alias("child"))).alias("depth", "link"))
    links = links.select("asin", "depth", "link.parent", "link.child").where(
        F.col("parent").isNotNull() & F.col("child").isNotNull())
    return links.groupBy("parent", "child").agg(
        F.countDistinct("asin").alias("products"), F.min("depth").cast("int").alias("depth"))


def sales_rank_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-ranked products of each sales-rank category (ties by asin)."""
    edges = ProductGraph(spark, data_dir).has_sales_rank().where(F.col("rank").isNotNull())
    shaped = edges.select(key_of("Category", "dst").alias("category"),
                          key_of("Item", "src").alias("asin"), "rank")
    top = ranking.top_k_per_group(shaped, "category", [F.col("rank").asc(), F.col("asin").asc()],
                                  10, rank_name="position")
    return top.select("category", F.col("position").cast("int").alias("position"), "asin", "rank")


def related_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per related list, also those that no record has: records, entries, null, self and repeated
    entries, distinct edges."""
    meta = ProductGraph(spark, data_dir).records("metadata", distinct=True)
    lists = meta.select("asin", F.explode(F.array(*[
        F.struct(F.lit(n).alias("list"), F.col(f"related.{n}").alias("items"))
        for n in RELATED_LISTS])).alias("l")).select("asin", "l.list", "l.items")
    present = lists.where(F.col("items").isNotNull())
    per_record = present.select(
        "list", "asin",
        F.size("items").alias("entries"),
        F.size(F.filter("items", lambda x: x.isNull())).alias("nulls"),
        F.size(F.filter("items", lambda x: x == F.col("asin"))).alias("selfs"),
        (F.size("items") - F.size(F.array_distinct("items"))).alias("repeats"))
    stats = per_record.groupBy("list").agg(
        F.count(F.lit(1)).alias("records"), F.sum("entries").alias("entries"),
        F.sum("nulls").alias("null_entries"), F.sum("selfs").alias("self_entries"),
        F.sum("repeats").alias("repeated_entries"))
    edges = (related_targets(meta, RELATED_LISTS).select("list", "asin", "target").distinct()
             .groupBy("list").agg(F.count(F.lit(1)).alias("edges")))
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, RELATED_LISTS))).alias("list"))
    return (every.join(stats, "list", "left").join(edges, "list", "left")
            .select("list", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                              ("records", "entries", "null_entries", "self_entries", "repeated_entries", "edges")]))


def dangling_related_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Related-list targets without metadata: referrers and the number of lists naming them."""
    facts = target_facts(ProductGraph(spark, data_dir).metadata, RELATED_LISTS)
    per_target = facts.groupBy(F.col("key").alias("asin")).agg(
        F.max("described").alias("described"),
        F.countDistinct("src").alias("referrers"), F.countDistinct("list").cast("int").alias("lists"))
    return per_target.where(~F.col("described")).select("asin", "referrers", "lists")


def reviews_of_unknown_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed products that are not core Items, with distinct reviewers and review messages."""
    g = ProductGraph(spark, data_dir)
    reviews = g.records("reviews", distinct=True)
    per_product = reviews.groupBy("asin").agg(F.countDistinct("reviewerID").alias("reviewers"),
                                             F.count(F.lit(1)).alias("reviews"))
    known = g.core_items().select(F.col("key").alias("asin"))
    return per_product.join(known, "asin", "left_anti")


def question_summary_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: questions by type, and yes/no answers."""
    questions = ProductGraph(spark, data_dir).questions
    current = questions.groupBy("id").agg(
        F.max_by(F.struct("asin", "questionType", "answerType"), "seq").alias("q")).select("q.*")
    current = current.where(F.col("asin").isNotNull())
    qtype = F.lower(F.col("questionType"))
    return current.groupBy("asin").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count(F.when(qtype == "yes/no", 1)).alias("yes_no"),
        F.count(F.when(qtype == "open-ended", 1)).alias("open_ended"),
        F.count(F.when(F.col("answerType") == "Y", 1)).alias("answered_y"),
        F.count(F.when(F.col("answerType") == "N", 1)).alias("answered_n"))


def approx_distinct_reviewers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per category from per-product HLL sketches.

    One sketch per product is built where the reviews are read, joined to the product's
    categories, and the sketches are unioned per category: the reviews themselves never move to
    the category aggregation.
    """
    g = ProductGraph(spark, data_dir)
    sketches = g.reviews.groupBy("asin").agg(F.hll_sketch_agg("reviewerID", 14).alias("sketch"))
    joined = sketches.join(_membership(g), "asin")
    return joined.groupBy("category").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reviewers_estimate"))


def approx_rating_quantiles_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """10th, 50th and 90th percentile of current ratings per category (nearest rank).

    Ratings are counted per (product, rating) first, then per (category, rating); the
    percentiles are read from running counts over the distinct ratings of a category, which is
    exact and moves only distinct values.
    """
    g = ProductGraph(spark, data_dir)
    rated = g.reviewed_with_properties("rating").where(F.col("rating").isNotNull())
    per_product = rated.groupBy(key_of("Item", "dst").alias("asin"), "rating").agg(
        F.count(F.lit(1)).alias("w"))
    per_category = (per_product.join(_membership(g), "asin")
                    .groupBy("category", "rating").agg(F.sum("w").alias("w")))
    out = quantiles.weighted_nearest_rank(per_category, ["category"], "rating", "w",
                                          {"p10": 0.1, "p50": 0.5, "p90": 0.9})
    return out.select("category", F.col("n").cast("long").alias("ratings"), "p10", "p50", "p90")


def approx_top_reviewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products drawing at least 1% of distinct valid review messages (Misra-Gries, k=1000)."""
    reviews = ProductGraph(spark, data_dir).records("reviews", distinct=True)
    hits = heavy_hitters.heavy_hitters(reviews, "asin", share=0.0075, k=1000)
    return hits.select("asin", F.col("estimate").alias("reviews_estimate"))


def stratified_review_sample(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """Up to five current reviews per product, uniformly at random without replacement."""
    edges = ProductGraph(spark, data_dir).reviewed_with_properties("rating", "reviewText")
    picked = sampling.sample_per_group(edges, "dst", ["src"], 5, seed)
    return picked.select("dst", "src", "rating", "reviewText")


def category_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and month: mean rating, the previous month with reviews, and the change,
    to flag categories whose reviews turn worse.

    The window runs per category over its months only, a number bounded by the time span of
    the reviews, whatever the data volume.
    """
    monthly = category_monthly_ratings(spark, data_dir)
    w = Window.partitionBy("category").orderBy("month")
    return (monthly.withColumn("previous_month", F.lag("month").over(w))
            .withColumn("previous_avg_rating", F.lag("avg_rating").over(w))
            .withColumn("change", F.col("avg_rating") - F.col("previous_avg_rating"))
            .select("category", "month", "reviews", "avg_rating", "previous_month",
                    "previous_avg_rating", "change"))
