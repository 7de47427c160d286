"""Places and running totals within groups of any size.

A window by group alone would bring a whole group into one task.  Here rows are
sorted in ranges or cut into stretches, and only totals of these pass from one
to the next.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.llm.texts import stage

# Places that one task adds up in turn.
STRETCH = 1 << 16


def numbered(rows: DataFrame, group: str, order: list[str], keep: list[str] | None = None) -> DataFrame:
    """``rows`` with ``position`` (from 0, by ``order``, nulls first) and ``size`` of their group.

    ``group`` must not be null.  ``keep`` names the columns to return, if not all.
    """
    keep = rows.columns if keep is None else keep
    keys = list(dict.fromkeys([group, *order]))
    placed = stage(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        *keep, F.monotonically_increasing_id().alias("_at")), "in-order").withColumn("_part", F.shiftright("_at", 33))
    parts = placed.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    own = Window.partitionBy(group)
    earlier = F.sum("_n").over(own.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(group, "_part", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_n").over(own).alias("size"))
    return placed.join(parts, [group, "_part"]).select(*keep, (F.col("_at") + F.col("_shift")).alias("position"), "size")


def running(rows: DataFrame, group: str, at: str, totals: dict[str, Column],
            aggregate: Callable[[Column], Column] = F.sum,
            combine: Callable[[Column, Column], Column] = operator.add) -> DataFrame:
    """``rows`` with totals over all earlier rows of their group, by ``at``, a row's place there.

    ``totals`` maps new names to what is added up.  ``aggregate`` totals a column
    and ``combine`` two totals; 0 must change neither, as for sums.
    """
    rows = rows.withColumn("_stretch", F.floor(F.col(at) / STRETCH))
    sums = rows.groupBy(group, "_stretch").agg(*[aggregate(value).alias(name) for name, value in totals.items()])
    earlier = Window.partitionBy(group).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(group, "_stretch", F.count(F.lit(1)).over(earlier).alias("_n"),
                       *[aggregate(F.col(name)).over(earlier).alias(f"_{name}") for name in totals])
    within = Window.partitionBy(group, "_stretch").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    counted = rows.select("*", *[aggregate(value).over(within).alias(name) for name, value in totals.items()])
    # Only groups of several stretches have anything to pass on.
    both = counted.join(sums.where("_n > 0"), [group, "_stretch"], "left")
    return both.select(*[c for c in rows.columns if c != "_stretch"], *[
        combine(F.coalesce(name, F.lit(0)), F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in totals])
