"""Profiles of landing files that merge: any period is described without reading its rows again.

Each file leaves a small row per column: its row and null counts, a HyperLogLog sketch of
its distinct texts and a KLL sketch of its numbers.  Sketches of a period are merged
from those of its files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.plans.orders import read_drops
from goldleaf.sources.landing import ORDER_COLUMNS
from goldleaf.sources.storage import Layers, new_workspace

FILE_PROFILES = "audit/file_profiles"
NUMBERS = ["quantity", "unit_price"]
PLAIN_NUMBER = r"^-?\d+(\.\d+)?$"
# HyperLogLog with 2^14 registers errs by 0.8% (one standard deviation); KLL of this size by under 1% of ranks.
HLL_REGISTERS_LOG2 = 14
KLL_SIZE = 400


def plain_number(column: str) -> Column:
    text = F.trim(column)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def file_profiles(drops: DataFrame, columns: list[str] = ORDER_COLUMNS, numbers: list[str] = NUMBERS) -> DataFrame:
    """One row per landing file and column, from one pass over the rows."""
    none = F.lit(None).cast("binary")
    totals = [F.count(F.lit(1)).alias("row_count")]
    for c in columns:
        totals += [F.count_if(F.col(c).isNull()).alias(f"{c}_nulls"), F.hll_sketch_agg(c, HLL_REGISTERS_LOG2).alias(f"{c}_texts")]
    for c in numbers:
        totals += [F.count(plain_number(c)).alias(f"{c}_count"), F.kll_sketch_agg_double(plain_number(c), KLL_SIZE).alias(f"{c}_numbers")]
    cells = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}_nulls").alias("null_count"), F.col(f"{c}_texts").alias("texts"),
        # A file without numbers adds nothing to the sketches of others.
        (F.when(F.col(f"{c}_count") > 0, F.col(f"{c}_numbers")) if c in numbers else none).alias("numbers")) for c in columns])
    return drops.groupBy("source_file", F.to_date("landed_at").alias("landing_date")).agg(*totals).select(
        "source_file", "landing_date", "row_count", F.inline(cells))


def rolling_profile(profiles: DataFrame, days: int = 28) -> DataFrame:
    """For every landing date and column: the rows landed on the ``days`` days up to it, from file profiles alone."""
    merged = [F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
              F.hll_union_agg("texts").alias("texts"), F.kll_merge_agg_double("numbers").alias("numbers")]
    daily = profiles.groupBy("landing_date", "column_name").agg(*merged)
    ends = F.explode(F.sequence("landing_date", F.date_add("landing_date", days - 1)))
    spread = daily.withColumn("landing_date", ends).join(profiles.select("landing_date").distinct(), "landing_date", "left_semi")
    return spread.groupBy("landing_date", "column_name").agg(*merged).select(
        "landing_date", "column_name", "row_count", "null_count", F.hll_sketch_estimate("texts").alias("distinct_count"),
        F.when(F.kll_sketch_get_n_double("numbers") > 0, F.kll_sketch_get_quantile_double("numbers", F.lit(0.5))).alias("median"))


def feed_profile_rolling_job(spark, data_dir, store=None):
    """Profile every landing file of the order feed once, store that, and describe the last 28 days on each landing day."""
    store = store or Layers(spark, new_workspace(spark, "feed-profiles"))
    return rolling_profile(store.append(file_profiles(read_drops(spark, data_dir)), FILE_PROFILES))
