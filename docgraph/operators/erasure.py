"""Erasing customers from a stored graph, for good.

Only files that hold rows of an erased customer are rewritten. A list of the erased ids' digests
stays with the graph, and loads leave their messages out, so a replay doesn't bring them back. The
list tells an id's length too, with which it is found inside messages that can't be parsed.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docgraph.operators.store import REJECTS_TABLE, GraphStore
from docgraph.session import path_exists

ERASED_TABLE = "_erased"
ERASED_SCHEMA = "length int, digest string"


def erase_customers(store: GraphStore, reviewer_ids: list[str]) -> None:
    """Remove the Customers with these ids, their reviews, and every rejected message that contains
    one of the ids anywhere.

    Ids compare exactly; unknown ones change nothing. Files can be removed only by the process that
    wrote them: :meth:`GraphStore.remove_rows` tells what to do about others. Items stay, also those
    that only an erased review named.
    """
    if not reviewer_ids:
        return
    digests = [(len(i), hashlib.sha256(i.encode()).hexdigest()) for i in reviewer_ids]
    # The list comes first: a load that runs meanwhile must not bring the customers back.
    store.write_batch(ERASED_TABLE, store.spark.createDataFrame(digests, ERASED_SCHEMA).coalesce(1), uuid.uuid4().hex, 0)
    contained = reduce(Column.__or__, [F.col("value").contains(i) for i in reviewer_ids])
    store.remove_rows({"Customer": F.col("key").isin(*reviewer_ids),
                       "reviewed": F.col("src").isin(*[f"Customer:{i}" for i in reviewer_ids]),
                       REJECTS_TABLE: contained})


def erased_digests(store: GraphStore) -> DataFrame | None:
    """Lengths and digests of the ids erased from a graph, None if there are none."""
    folder = f"{store.root}/{ERASED_TABLE}"
    return store.spark.read.schema(ERASED_SCHEMA).parquet(folder).distinct() if path_exists(store.spark, folder) else None


def without_erased_reviews(reviews: DataFrame, erased: DataFrame) -> DataFrame:
    known = erased.select(F.col("digest").alias("_digest"))
    return reviews.join(known, F.sha2("reviewerID", 256) == F.col("_digest"), "left_anti")


def without_erased_messages(rejects: DataFrame, erased: DataFrame) -> DataFrame:
    """Rejected messages that contain no erased id: all their parts of an id's length are looked up."""
    lengths = [r["length"] for r in erased.select("length").distinct().collect()]
    for length in lengths:
        last = F.length("value") - length + 1
        parts = F.when(last >= 1, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
                                              lambda i: F.sha2(F.substring("value", i, F.lit(length)), 256)))
        found = (rejects.select("topic", "partition", "offset", F.explode(parts).alias("digest"))
                 .join(erased.where(F.col("length") == length), "digest", "left_semi")
                 .select("topic", "partition", "offset").distinct())
        rejects = rejects.join(found, ["topic", "partition", "offset"], "left_anti")
    return rejects
