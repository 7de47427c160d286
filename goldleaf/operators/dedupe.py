"""One row per key.

Every operator here reduces each key's copies inside the map tasks before the
shuffle (a partial group limit or a partial aggregate), so a key holding a
large share of the rows never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dealt_out(df: DataFrame) -> DataFrame:
    """``df`` in partitions of Spark's advisory size, for steps that sort or hash whole rows before their shuffle.

    A part of a compressed file can hold tens of millions of rows, too many for
    one task to sort.  Rows go by all their columns, so a frequent key is spread out.
    """
    return df.hint("rebalance", *df.columns)


def dedupe_latest(df: DataFrame, keys: list[str], order_by: list[Column | str]) -> DataFrame:
    """Keep, per key, the row greatest in ``order_by`` (compared in order, nulls lowest).

    The remaining columns break any tie that ``order_by`` leaves, so the
    survivor is the same under any partitioning or input order.  The
    ``row_number() = 1`` filter is planned as a partial group limit before
    the shuffle: each map task keeps one row per key, so a key holding a large
    share of the rows never reaches one task whole.
    """
    named = {c for c in order_by if isinstance(c, str)}
    rest = [c for c in df.columns if c not in keys and c not in named]
    order = [_c(c).desc_nulls_last() for c in order_by] + [F.col(c).desc_nulls_last() for c in rest]
    w = Window.partitionBy(*keys).orderBy(*order)
    return dealt_out(df).withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedupe_any(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one arbitrary row per key (the contract variant's ``dropDuplicates``)."""
    return df.dropDuplicates(keys)


def first_per_group(df: DataFrame, keys: list[str], order_by: list[Column | str],
                    value: str) -> DataFrame:
    """Per key, ``value`` of the row smallest in ``order_by`` (nulls lowest)."""
    ranked = F.struct(*[_c(c).alias(f"_o{i}") for i, c in enumerate(order_by)], F.col(value).alias("_v"))
    return df.groupBy(*keys).agg(F.min(ranked)["_v"].alias(value))
