"""Allowing and blocking web pages by host and path rules.

A rule names a host, with all its subdomains, and the beginning of a path. Each URL is expanded
into the host-suffix and path-prefix expressions that could name a rule. Expressions meet rules on
a short prefix of their SHA-256 digests alone; the full digest then confirms the match, and the
longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docgraph.llm.tables import read_table

#: Host, beginning of the path, verdict.
DEFAULT_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

#: Rules are broadcast up to this number (about 100 bytes each) and shuffled beyond it.
BROADCAST_RULES = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The part between the first ``://`` and the path, query or fragment; A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def rules_frame(spark: SparkSession, rules) -> DataFrame:
    """Rules given as (host, path, verdict) as a table."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict"))
            for h, p, v in rules]
    if not rows:
        return spark.sql("SELECT '' AS host, '' AS path, '' AS verdict WHERE false")
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """One row per page: key, host, path, the ``rule`` that decides and its ``verdict``.

    The longest rule (host and path together) wins, between equally long ones that with the longer
    host. A rule given twice with different verdicts blocks. Pages that no rule fits get a null
    rule and the verdict ``otherwise``; so do pages whose URL is null or has no ``://``, whose host
    and path are empty. Repeated pages keep their number. Other columns are not looked at.
    """
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL").select(
        F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    rules = rules.groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict")).select(
        "rule_host", F.concat("rule_host", "rule_path").alias("rule"), F.length("rule_host").alias("host_length"),
        "verdict", F.sha2(F.concat("rule_host", "rule_path"), 256).alias("digest"),
        F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("path_length"))
    # Only expressions that some rule could have are worth making: those with the label count of a
    # rule's host and, once a host has rules, with the length of one of their paths.
    labels = rules.groupBy("labels").agg(F.count(F.lit(1)).alias("n")).collect()
    hosts = rules.groupBy(F.col("rule_host").alias("suffix")).agg(F.collect_set("path_length").alias("lengths"))
    rules = rules.select("rule", "host_length", "verdict", "digest", F.substring("digest", 1, 8).alias("short"))
    if sum(s["n"] for s in labels) <= BROADCAST_RULES:
        rules, hosts = F.broadcast(rules), F.broadcast(hosts)

    parts = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"),
                         url_path(F.col(url)).alias("path"))
    # The first suffix is null and meets no rule, so it stands for the page itself.
    suffixes = F.array_distinct(F.array(F.lit(None).cast("string"), *[
        F.substring_index("host", ".", -s["labels"]) for s in labels]))
    known = parts.select("key", "host", "path", F.posexplode(suffixes).alias("at", "suffix")).join(hosts, "suffix", "left")
    fitting = F.filter("lengths", lambda n: n <= F.length("path"))
    asked = known.select("key", "host", "path", "at", "suffix", F.explode_outer(fitting).alias("length")).withColumn(
        "asked", F.sha2(F.concat("suffix", F.expr("substring(path, 1, length)")), 256))
    met = asked.join(rules, F.substring("asked", 1, 8) == F.col("short"), "left")
    # Different expressions can share a short prefix; the full digests tell them apart.
    best = F.max(F.when(F.col("asked") == F.col("digest"),
                        F.struct(F.length("rule").alias("length"), "host_length", "rule", "verdict")))
    judged = met.groupBy("key", "host", "path").agg(
        best.alias("best"), F.sum((F.col("at") == 0).cast("int")).alias("copies"))
    return judged.select(
        F.col("key").alias(key), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).drop("copy")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, and the rule that says so."""
    return judge_urls(read_table(spark, data_dir, "pages"), rules_frame(spark, DEFAULT_RULES))
