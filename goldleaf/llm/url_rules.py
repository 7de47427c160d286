"""Allowing and blocking pages by rules on host and path.

Each address is expanded into the expressions a rule could have: its host and
parent domains, each with the beginnings of its path.  Expressions meet rules by
a short prefix of their digest; the full digest then confirms the rule, and the
longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.sources.tables import read_source

# Host, path and verdict.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
DEFAULT_VERDICT = "allow"
PREFIX_BITS = 32


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, A-Z lower-cased; empty without ://."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def digests(expression: Column) -> dict[str, Column]:
    digest = F.sha2(expression, 256)
    return {"digest": digest, "short": F.conv(F.substring(digest, 1, PREFIX_BITS // 4), 16, 10).cast("long")}


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """The verdict on every page and the rule behind it.

    ``rules`` has host, path and verdict.  A rule fits its host and all
    subdomains where the path starts with the rule's; the longest fitting rule
    wins, then the one with the longer host, then a block.  Returns page_id, host,
    path, rule and verdict, one row per input row; where no rule fits, rule is
    null and the default holds.  Null addresses and those without :// have empty host and
    path.  Other columns are ignored.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null").distinct()
    # Only as many labels and characters as rules have can matter.
    shapes = rules.agg(F.sort_array(F.collect_set(F.size(F.split("host", r"\.")))).alias("labels"),
                       F.sort_array(F.collect_set(F.length("path"))).alias("lengths")).first()
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    addresses = judged.select("host", "path").distinct()
    labels = F.array(*map(F.lit, shapes["labels"])).cast("array<int>")
    lengths = F.array(*map(F.lit, shapes["lengths"])).cast("array<int>")
    expressions = (
        addresses
        .withColumn("n", F.explode(F.filter(labels, lambda n: n <= F.size(F.split("host", r"\.")))))
        .withColumn("domain", F.expr("substring_index(host, '.', -n)"))
        .withColumn("length", F.explode(F.filter(lengths, lambda n: n <= F.length("path"))))
        .withColumn("expression", F.concat("domain", F.expr("left(path, length)")))
        .withColumns(digests(F.col("expression"))))
    known = rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
                         "verdict").withColumns(digests(F.col("rule")))
    best = (expressions.select("host", "path", "short", "digest").join(
        known.withColumnRenamed("digest", "rule_digest"), "short").where("digest = rule_digest")
        .groupBy("host", "path").agg(F.max(F.struct(
            F.length("rule").alias("length"), "host_length", (F.col("verdict") == "block").alias("blocks"), "rule",
            "verdict")).alias("best")))
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def url_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page by the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_source(spark, data_dir, "pages"), rules)
