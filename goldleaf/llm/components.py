"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.texts import stage


def _towards_least(links: DataFrame, least: DataFrame, keep: str) -> DataFrame:
    return (links.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a <> b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each node's component: columns node and component.

    ``links`` has columns a and b, in any direction.  Rounds of star contraction:
    first every node's larger neighbours move to its least neighbour, then its
    smaller ones do, until only stars around the least members are left.  No
    node's neighbours are ever gathered in one place.
    """
    links = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = _towards_least(both, least, "b > a")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = _towards_least(large, least, "true").unionByName(least.select("a", F.col("least").alias("b")))
        links = stage(small.distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
