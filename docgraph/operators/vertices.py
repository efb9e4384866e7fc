"""Vertex projections: one row per element id, each property resolved newest-non-null-wins.

Every function takes decoded records (with a ``seq`` column giving message order) and returns
``id, key`` plus the label's properties. Resolution is a grouped aggregate, planned with a
map-side partial step, so a key with millions of records (a hot product) is combined where its
records are read instead of being shuffled to one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docgraph.functions.columns import element_id, seconds_to_timestamp
from docgraph.schema import CORE_RELATED_LISTS


def newest_non_null(value: Column | str, seq_col: str = "seq") -> Column:
    """The value from the newest record in which it is not null (null if none has it).

    ``max_by`` ignores rows whose ordering is null, so records lacking the value never win and a
    later partial record cannot erase an earlier value.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.max_by(col, F.when(col.isNotNull(), F.col(seq_col)))


def resolve_properties(records: DataFrame, key: str, properties: dict[str, Column | str]) -> DataFrame:
    """Group records by ``key`` and resolve every property newest-non-null-wins."""
    return records.groupBy(key).agg(*[newest_non_null(expr).alias(name)
                                      for name, expr in properties.items()])


ITEM_PROPERTIES = ("title", "description", "price", "imUrl", "brand")


def item_vertices(metadata: DataFrame) -> DataFrame:
    """One Item per product with metadata: id, key, title, description, price, imUrl, brand."""
    resolved = resolve_properties(metadata.select("asin", "seq", *ITEM_PROPERTIES), "asin",
                                  {p: p for p in ITEM_PROPERTIES})
    return resolved.select(element_id("Item", "asin").alias("id"), F.col("asin").alias("key"),
                           *ITEM_PROPERTIES)


def described_keys(metadata: DataFrame) -> DataFrame:
    """Distinct asins that have at least one valid metadata record."""
    return metadata.select("asin").distinct()


def related_targets(metadata: DataFrame, lists=CORE_RELATED_LISTS, kept: tuple[str, ...] = ()) -> DataFrame:
    """(asin, list, target) for every non-null element of the given related lists, repeats kept; with
    the ``kept`` columns of the record."""
    exploded = metadata.select(
        "asin", *kept,
        F.explode(F.array(*[F.struct(F.lit(name).alias("list"),
                                     F.col(f"related.{name}").alias("targets")) for name in lists]))
        .alias("l"))
    return (exploded.select("asin", *kept, F.col("l.list").alias("list"),
                            F.explode("l.targets").alias("target"))
            .where(F.col("target").isNotNull()))


def item_keys(metadata: DataFrame, lists=CORE_RELATED_LISTS) -> DataFrame:
    """Every Item key with ``described``: true if a valid record has it, false for a key only
    named in the related ``lists``.

    One pass over the records and one grouped aggregate: each record contributes its own key
    and its targets, and the flags are combined per key, so no join is needed and a hub named
    by many products is combined map-side.
    """
    def flagged(col, described: bool):
        return F.struct(col.alias("key"), F.lit(described).alias("described"))

    targets = F.concat(*[F.coalesce(F.col(f"related.{n}"), F.array().cast("array<string>"))
                         for n in lists])
    rows = metadata.select(F.explode(F.concat(
        F.array(flagged(F.col("asin"), True)),
        F.transform(targets, lambda t: flagged(t, False)))).alias("k"))
    return (rows.select("k.key", "k.described").where(F.col("key").isNotNull())
            .groupBy("key").agg(F.max("described").alias("described")))


def item_stub_keys(metadata: DataFrame, lists=CORE_RELATED_LISTS) -> DataFrame:
    """Distinct related-list targets (of ``lists``) that no valid record describes: column ``key``."""
    return item_keys(metadata, lists).where(~F.col("described")).select("key")


def item_stub_vertices(metadata: DataFrame, lists=CORE_RELATED_LISTS) -> DataFrame:
    """Bare Items for related-product targets without metadata: id, key."""
    stubs = item_stub_keys(metadata, lists)
    return stubs.select(element_id("Item", "key").alias("id"), "key")


def category_names(metadata: DataFrame) -> DataFrame:
    """(asin, name) for every element of every category path, repeats kept, null names dropped."""
    paths = metadata.select("asin", F.explode("categories").alias("path"))
    return (paths.select("asin", F.explode("path").alias("name"))
            .where(F.col("name").isNotNull()))


def category_vertices(metadata: DataFrame) -> DataFrame:
    """One Category per distinct name at any depth of any path: id, key. Names compare exactly."""
    names = category_names(metadata).select("name").distinct()
    return names.select(element_id("Category", "name").alias("id"), F.col("name").alias("key"))


def customer_vertices(reviews: DataFrame) -> DataFrame:
    """One Customer per reviewerID, named by the newest non-null reviewerName: id, key, name."""
    resolved = resolve_properties(reviews.select("reviewerID", "reviewerName", "seq"),
                                  "reviewerID", {"name": "reviewerName"})
    return resolved.select(element_id("Customer", "reviewerID").alias("id"),
                           F.col("reviewerID").alias("key"), "name")


QUESTION_PROPERTIES = ("question", "answer", "questionType", "answerType", "timestamp",
                       "timestampAsText")


def question_vertices(questions: DataFrame) -> DataFrame:
    """One Question per id with its six properties, each newest-non-null-wins."""
    shaped = questions.select(
        "id", "seq", "question", "answer", "questionType", "answerType",
        seconds_to_timestamp("unixTime").alias("timestamp"),
        F.col("answerTime").alias("timestampAsText"))
    resolved = resolve_properties(shaped, "id", {p: p for p in QUESTION_PROPERTIES})
    return resolved.select(element_id("Question", "id").alias("id"), F.col("id").alias("key"),
                           *QUESTION_PROPERTIES)


def target_facts(metadata: DataFrame, lists) -> DataFrame:
    """Per Item key, from one pass over the records: ``described`` (a record has the key),
    and for each related-list edge into it its source and list: (key, described, src, list).

    Rows are distinct, so each (list, src, key) edge appears once; a record's own key appears
    as a row with null src and list.
    """
    def fact(key, described: bool, src, list_name):
        return F.struct(key.alias("key"), F.lit(described).alias("described"),
                        src.alias("src"), list_name.alias("list"))

    parts = [F.array(fact(F.col("asin"), True, F.lit(None).cast("string"), F.lit(None).cast("string")))]
    for name in lists:
        targets = F.coalesce(F.col(f"related.{name}"), F.array().cast("array<string>"))
        parts.append(F.transform(targets, _edge_fact(fact, name)))
    rows = metadata.select(F.explode(F.concat(*parts)).alias("f")).select("f.*")
    return rows.where(F.col("key").isNotNull()).distinct()


def _edge_fact(fact, list_name: str):
    return lambda t: fact(t, False, F.col("asin"), F.lit(list_name))
