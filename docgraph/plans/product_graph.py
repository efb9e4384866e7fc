"""The product-review graph as DataFrames over the message tables of one folder.

``ProductGraph`` decodes each feed once per plan and exposes every vertex and edge label of the
core profile (what a live load produces) and of the full profile (every declared label).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docgraph.operators import edges as E
from docgraph.operators import vertices as V
from docgraph.schema import (CORE_RELATED_LISTS, METADATA_FEED, QUESTIONS_FEED, RELATED_LIST_LABELS,
                             RELATED_LISTS, REVIEWS_FEED)
from docgraph.sources.decode import valid_records
from docgraph.sources.messages import distinct_messages, read_messages, with_seq

VERTEX_COLUMNS = ["id", "key"]
EDGE_COLUMNS = ["src", "dst", "label"]


def _edge_to_item(el, label, src):
    """Element builder for an Item-to-Item edge towards a target key."""
    return lambda t: el("edge", label, src, F.concat(F.lit("Item:"), t))


class ProductGraph:
    """Vertices and edges of the product graph derived from decoded message feeds."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 messages: dict[str, DataFrame] | None = None):
        """Read the feeds from the message tables in ``data_dir``, or take them from
        ``messages`` (topic name to a DataFrame with the message columns)."""
        self.spark = spark
        self.data_dir = data_dir
        self._messages = dict(messages or {})

    @classmethod
    def of_messages(cls, spark: SparkSession, **messages: DataFrame) -> "ProductGraph":
        return cls(spark, None, messages)

    # -- feeds ---------------------------------------------------------------------------------
    def messages(self, topic: str, distinct: bool = False) -> DataFrame:
        if topic in self._messages:
            df = self._messages[topic]
        elif self.data_dir is not None:
            df = read_messages(self.spark, self.data_dir, topic)
        else:
            raise ValueError(f"no messages for topic {topic!r}")
        return distinct_messages(df) if distinct else df

    def records(self, topic: str, distinct: bool = False) -> DataFrame:
        """Valid records of a feed with ``seq``. ``distinct`` counts redeliveries once.

        Graph elements are idempotent in redeliveries (distinct keys, newest-wins by ``seq``),
        so they skip the de-duplication shuffle; counts of messages ask for it.
        """
        feed = {"metadata": METADATA_FEED, "reviews": REVIEWS_FEED,
                "questions": QUESTIONS_FEED}[topic]
        recs = with_seq(valid_records(self.messages(topic), feed))
        return recs.dropDuplicates(["partition", "offset"]) if distinct else recs

    @cached_property
    def metadata(self) -> DataFrame:
        return self.records("metadata")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.records("reviews")

    @cached_property
    def questions(self) -> DataFrame:
        return self.records("questions")

    # -- vertices --------------------------------------------------------------------------------
    def items(self) -> DataFrame:
        return V.item_vertices(self.metadata)

    def item_stubs(self, lists=CORE_RELATED_LISTS) -> DataFrame:
        return V.item_stub_vertices(self.metadata, lists)

    def core_items(self) -> DataFrame:
        """Described Items and related-target stubs: id, key."""
        keys = V.item_keys(self.metadata, CORE_RELATED_LISTS)
        return keys.select(F.concat(F.lit("Item:"), "key").alias("id"), "key")

    def full_items(self) -> DataFrame:
        """Items of the full profile: described, stubs of all four lists, reviewed products."""
        described = V.described_keys(self.metadata).select(F.col("asin").alias("key"))
        targets = V.related_targets(self.metadata, RELATED_LISTS).select(F.col("target").alias("key"))
        reviewed = self.reviews.select(F.col("asin").alias("key"))
        keys = described.unionByName(targets).unionByName(reviewed).distinct()
        return keys.select(F.concat(F.lit("Item:"), "key").alias("id"), "key")

    def categories(self) -> DataFrame:
        return V.category_vertices(self.metadata)

    def full_categories(self) -> DataFrame:
        """Categories named by paths or by salesRank keys."""
        names = V.category_names(self.metadata).select("name")
        ranked = self.metadata.select(F.explode(F.map_keys("salesRank")).alias("name"))
        keys = names.unionByName(ranked).where(F.col("name").isNotNull()).distinct()
        return keys.select(F.concat(F.lit("Category:"), "name").alias("id"), F.col("name").alias("key"))

    def customers(self) -> DataFrame:
        return V.customer_vertices(self.reviews)

    def question_vertices(self) -> DataFrame:
        return V.question_vertices(self.questions)

    # -- edges -----------------------------------------------------------------------------------
    def belongs_in_category(self) -> DataFrame:
        return E.belongs_in_category_edges(self.metadata)

    def related(self, list_name: str) -> DataFrame:
        return E.related_edges(self.metadata, list_name)

    def reviewed(self) -> DataFrame:
        return E.reviewed_edges(self.reviews)

    def reviewed_with_properties(self, *properties: str, keep_votes: bool = False) -> DataFrame:
        """reviewed edges with the named properties of the newest reviews, all if none is named."""
        return E.reviewed_edges_with_properties(self.reviews, keep_votes, properties or tuple(E.REVIEW_PROPERTIES))

    def has_sales_rank(self) -> DataFrame:
        return E.has_sales_rank_edges(self.metadata)

    def item_to_item(self, lists=CORE_RELATED_LISTS) -> DataFrame:
        return E.related_edges_all(self.metadata, lists)

    # -- whole graph -----------------------------------------------------------------------------
    def core_elements(self) -> DataFrame:
        """Every core element once: kind ('vertex' or 'edge'), label, a (id or src), b (dst)."""
        return self._elements(full=False)

    def full_elements(self) -> DataFrame:
        """Every element of the full profile once, as in :meth:`core_elements`."""
        return self._elements(full=True)

    def _elements(self, full: bool) -> DataFrame:
        """The elements of a profile.

        Built from one pass over each feed's records: every record emits all the elements it
        implies (its Item, its targets' Items, its Categories and its edges; or its Customer and
        reviewed edge) as rows of one generator, and a single distinct removes repeats.
        """
        def el(kind, label, a, b=None):
            return F.struct(F.lit(kind).alias("kind"), F.lit(label).alias("label"), a.alias("a"),
                            (b if b is not None else F.lit(None).cast("string")).alias("b"))

        asin_id = F.concat(F.lit("Item:"), F.col("asin"))
        names = F.flatten(F.transform(F.coalesce(F.col("categories"),
                                                 F.array().cast("array<array<string>>")),
                                      lambda path: F.coalesce(path, F.array().cast("array<string>"))))
        parts = [F.array(el("vertex", "Item", asin_id)),
                 F.transform(names, lambda n: el("vertex", "Category", F.concat(F.lit("Category:"), n))),
                 F.transform(names, lambda n: el("edge", "belongs_in_category", asin_id,
                                                 F.concat(F.lit("Category:"), n)))]
        if full:
            ranked = F.coalesce(F.map_keys("salesRank"), F.array().cast("array<string>"))
            parts += [F.transform(ranked, lambda n: el("vertex", "Category", F.concat(F.lit("Category:"), n))),
                      F.transform(ranked, lambda n: el("edge", "has_salesRank", asin_id,
                                                       F.concat(F.lit("Category:"), n)))]
        for list_name in RELATED_LISTS if full else CORE_RELATED_LISTS:
            targets = F.coalesce(F.col(f"related.{list_name}"), F.array().cast("array<string>"))
            label = RELATED_LIST_LABELS[list_name]
            parts.append(F.transform(targets, lambda t: el("vertex", "Item", F.concat(F.lit("Item:"), t))))
            parts.append(F.transform(targets, _edge_to_item(el, label, asin_id)))
        meta_rows = self.metadata.select(F.explode(F.concat(*parts)).alias("e"))
        review_rows = self.reviews.select(F.explode(F.array(
            el("vertex", "Customer", F.concat(F.lit("Customer:"), F.col("reviewerID"))),
            el("edge", "reviewed", F.concat(F.lit("Customer:"), F.col("reviewerID")), asin_id),
            *([el("vertex", "Item", asin_id)] if full else []))).alias("e"))
        rows = meta_rows.unionByName(review_rows)
        if full:
            rows = rows.unionByName(self.questions.select(
                el("vertex", "Question", F.concat(F.lit("Question:"), F.col("id"))).alias("e")))
        rows = rows.select("e.*")
        return rows.where(F.col("a").isNotNull() & ((F.col("kind") == "vertex") | F.col("b").isNotNull())).distinct()

    def core_vertices(self) -> DataFrame:
        """id, label of every core vertex."""
        return (self.core_elements().where(F.col("kind") == "vertex")
                .select(F.col("a").alias("id"), "label"))

    def core_edges(self) -> DataFrame:
        """src, dst, label of every core edge."""
        return (self.core_elements().where(F.col("kind") == "edge")
                .select(F.col("a").alias("src"), F.col("b").alias("dst"), "label"))
