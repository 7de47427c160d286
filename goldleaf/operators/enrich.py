"""Joining lookup data onto a fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def enrich(df: DataFrame, lookup: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Add the lookup's columns to every row of ``df``; lookup keys must be unique.

    No broadcast hint is given: with adaptive execution Spark turns the join
    into a broadcast join only when the lookup's measured size is under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``, and otherwise keeps a
    sort-merge join whose skewed partitions (a very frequent key) are split.
    """
    return df.join(lookup, on, how)
