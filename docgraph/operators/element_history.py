"""How a graph's elements differ between two points in time.

Every record of the feeds tells facts about elements: that they exist, and values of their
properties. One grouped aggregate over the facts resolves each element's state at both times, so
neither state of the graph is built, written or joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docgraph.functions.columns import element_id, helpful_ratio
from docgraph.schema import RELATED_LIST_LABELS

#: A vertex has up to so many properties.
MOST_PROPERTIES = 6


def _fact(label: str, ident: Column | None = None, src: Column | None = None, dst: Column | None = None,
          values: list[Column] = ()) -> Column:
    """An element with its properties' values as digests: long texts needn't travel to be compared."""
    text = lambda c: (F.lit(None) if c is None else c).cast("string")
    return F.struct(F.lit(label).alias("label"), text(ident).alias("id"), text(src).alias("src"), text(dst).alias("dst"),
                    F.array(*[F.sha2(v.cast("string"), 256) for v in values]).cast("array<string>").alias("values"))


def _whole(*properties: Column) -> Column:
    """All properties of an edge as one value: its newest record counts whole, nulls included."""
    return F.to_json(F.struct(*properties))


def _each(items: Column, fact) -> Column:
    return F.coalesce(F.transform(items, fact), F.array().cast(
        "array<struct<label: string, id: string, src: string, dst: string, values: array<string>>>"))


def _facts(records: DataFrame, *facts: Column) -> DataFrame:
    every = records.select("seq", "timestamp", F.inline(F.concat(*facts)))
    return every.where("id IS NOT NULL OR (src IS NOT NULL AND dst IS NOT NULL)")


def metadata_facts(metadata: DataFrame) -> DataFrame:
    item, names = element_id("Item", "asin"), F.flatten(F.filter("categories", lambda path: path.isNotNull()))
    fits = lambda rank: F.when(rank.between(-(1 << 31), (1 << 31) - 1), rank)
    facts = [F.array(_fact("Item", item, values=[F.col(p) for p in ("title", "description", "price", "imUrl", "brand")])),
             _each(names, lambda n: _fact("Category", element_id("Category", n))),
             _each(names, lambda n: _fact("belongs_in_category", src=item, dst=element_id("Category", n))),
             _each(F.map_keys("salesRank"), lambda n: _fact("Category", element_id("Category", n))),
             _each(F.map_entries("salesRank"), lambda e: _fact("has_salesRank", src=item, dst=element_id(
                 "Category", e["key"]), values=[_whole(fits(e["value"]).alias("rank"))]))]
    for name, label in RELATED_LIST_LABELS.items():
        targets = F.col(f"related.{name}")
        facts += [_each(targets, lambda t: _fact("Item", element_id("Item", t))), _related(label, item, targets)]
    return _facts(metadata, *facts)


def _related(label: str, item: Column, targets: Column) -> Column:
    return _each(targets, lambda t: _fact(label, src=item, dst=element_id("Item", t)))


def review_facts(reviews: DataFrame) -> DataFrame:
    customer, item = element_id("Customer", "reviewerID"), element_id("Item", "asin")
    review = _whole("overall", "summary", "reviewText", "unixReviewTime", "reviewTime", helpful_ratio("helpful").alias("helpful"))
    return _facts(reviews, F.array(_fact("Customer", customer, values=[F.col("reviewerName")]), _fact("Item", item),
                                   _fact("reviewed", src=customer, dst=item, values=[review])))


def question_facts(questions: DataFrame) -> DataFrame:
    properties = ("question", "answer", "questionType", "answerType", "unixTime", "answerTime")
    return _facts(questions, F.array(_fact("Question", element_id("Question", "id"), values=[F.col(p) for p in properties])))


def changes_since(facts: DataFrame, start: Column) -> DataFrame:
    """label, id, src, dst and ``change`` of the elements that the facts before ``start`` lack
    (added) or give another value in any property (changed).

    A property's value is that of the newest record in which it is not null.
    """
    states = []
    for i in range(MOST_PROPERTIES):
        value = F.get("values", F.lit(i))
        known = F.when(value.isNotNull(), F.col("seq"))
        states += [F.max_by(value, F.when(F.col("timestamp") < start, known)).alias(f"old{i}"),
                   F.max_by(value, known).alias(f"new{i}")]
    resolved = facts.groupBy("label", "id", "src", "dst").agg(F.min("timestamp").alias("since"), *states)
    differs = " OR ".join(f"NOT old{i} <=> new{i}" for i in range(MOST_PROPERTIES))
    change = F.when(F.col("since") >= start, "added").when(F.expr(differs), "changed")
    return resolved.select("label", "id", "src", "dst", change.alias("change")).where("change IS NOT NULL")
