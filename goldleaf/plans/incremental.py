"""Incremental refresh: new bronze rows change only the days that they touch.

A key's surviving copy is the one landed last.  So new rows settle their own keys,
together with older bronze rows only where these landed no earlier.  The keys'
rows in silver before and after tell which days change.  Those days are put together from what stays and
what is new, checked, and written over their partitions; all other days keep their
files.  The outcome equals a rebuild from all bronze rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.functions.timezones import ntz_literal, utc_wall_time
from goldleaf.plans import experiments, orders
from goldleaf.plans.ingest import RESEARCH, SALES, Product, bronze_as_drops, months_landed
from goldleaf.sources.landing import stamp_lineage
from goldleaf.sources.storage import Layers, new_workspace, written_once

CHANGED_DAYS = "audit/changed_days"


def unpublished_rows(store: Layers, product: Product) -> tuple[DataFrame, DataFrame]:
    """Bronze rows that silver does not reflect yet, and the earlier rows that may outlive them.

    Silver reflects what was ingested until it was last written, so rows of a run that
    failed or published nothing are taken up by the next one.
    """
    seen = store.history(product.silver).agg(F.max("written_at")).first()[0]
    bronze = store.read(product.bronze, evolved=True)
    if seen is None:
        return bronze, bronze.where("false")
    late, file = utc_wall_time(F.col("_ingestion_timestamp")) > ntz_literal(seen), F.col("_metadata.file_path")
    # A look at each file's times tells which ones to read: appended files, and older ones only if rows there landed no earlier.
    files = bronze.select(file.alias("file"), late.alias("late"), "landed_at").groupBy("file").agg(
        F.bool_or("late").alias("new"), F.min(F.when(F.col("late"), F.col("landed_at"))).alias("since"),
        F.max(F.when(~F.col("late"), F.col("landed_at"))).alias("until")).collect()
    new = bronze.where(file.isin([f["file"] for f in files if f["new"]]) & late)
    first = min((f["since"] for f in files if f["since"] is not None), default=None)
    rivals = [f["file"] for f in files if None not in (first, f["until"]) and f["until"] >= first]
    if not rivals:
        return new, bronze.where("false")
    return new, bronze.where(file.isin(rivals) & ~late & (F.col("landed_at") >= ntz_literal(first)))


def changed_rows(silver: DataFrame | None, new: DataFrame, earlier: DataFrame, product: Product) -> DataFrame:
    """Old and new silver row (structs ``old`` and ``now``, either may be null) of every key among the new bronze rows."""
    new, earlier = bronze_as_drops(new), bronze_as_drops(earlier)
    keys = product.keyed(new).select(product.key).distinct()
    rivals = product.keyed(earlier).join(keys, product.key, "left_semi")
    now = product.clean(product.keyed(new).unionByName(rivals, allowMissingColumns=True))
    now = now.select(product.key, F.struct(*now.columns).alias("now"))
    if silver is None:
        return now.withColumn("old", F.lit(None).cast(now.schema["now"].dataType))
    old = silver.join(keys, product.key, "left_semi").select(product.key, F.struct(*silver.columns).alias("old"))
    return now.join(old, product.key, "full_outer")


def refresh_days(store: Layers, product: Product, at: dt.date) -> DataFrame | None:
    """Bring silver and gold (one row a day) up to date with bronze, for the run of ``at``.

    Returns the days whose silver rows changed with their rows (``silver_rows``) and
    the product's headline figure in gold (0 where no rows are left).  Gates are
    checked before anything is written; ``GateFailed`` leaves all tables as they
    were.  If no silver row would be left at all, nothing is published and the
    result is None.  The dates of the changed days are collected, not their rows.
    """
    day = product.day
    new, earlier = unpublished_rows(store, product)
    silver = store.read(product.silver) if store.exists(product.silver) else None
    keyed = written_once(changed_rows(silver, new, earlier, product), "changed-keys")
    columns = keyed.schema["now"].dataType.fieldNames()
    differing = keyed.where(~F.struct(*[F.col(f"old.{c}").alias(c) for c in columns]).eqNullSafe(
        F.struct(*[F.col(f"now.{c}").alias(c) for c in columns])))
    days = [row[0] for row in differing.select(F.explode(F.array_compact(F.array(f"old.{day}", f"now.{day}")))).distinct().collect()]
    rows, before, days_before = keyed.where(F.col(f"now.{day}").isin(days)).select("now.*"), 0, 0
    if silver is not None:
        own = silver.where(F.col(day).isin(days))
        before, days_before = own.agg(F.count(F.lit(1)), F.count_distinct(day)).first()
        rows = rows.unionByName(own.select(*columns).join(keyed.select(product.key), product.key, "left_anti"))
    checked = store.check(rows, product.silver, product.silver_rules())
    if not checked.count and (silver is None or silver.where(~F.col(day).isin(days)).isEmpty()):
        return None
    gold = store.check(product.make_gold(checked.rows), product.gold, product.gold_rules())
    counts = checked.rows.groupBy(day).agg(F.count(F.lit(1)).alias("silver_rows"))
    figures = gold.rows.select(F.col(day).cast("date").alias(day), F.col(product.figure).cast("double").alias(product.figure))
    each = store.spark.range(1).select(F.explode(F.array(*map(F.lit, days)).cast("array<date>")).alias(day))
    changed = written_once(each.join(counts, day, "left").join(
        figures, day, "left").select(F.col(day).alias("activity_date"), F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
                                     F.coalesce(product.figure, F.lit(0.0)).alias(product.figure)), "changed-days")
    gone = [row[0] for row in changed.where("silver_rows = 0").select("activity_date").collect()]
    # Gold first: if the run stops in between, silver still shows the next one what to do.
    store.run_date = at
    store.publish_parts(gold, day, gone, days_before)
    store.publish_parts(checked, day, gone, before)
    store.run_date = None
    return changed


def refresh_months(store: Layers, landed: DataFrame, product: Product, domain: str) -> None:
    """Append landing rows month by month to bronze and refresh the days each month changes; log those days."""
    for first, rows in months_landed(landed):
        store.append(stamp_lineage(rows).drop("source_file"), product.bronze, partition_by=("_ingestion_date",))
        changed = refresh_days(store, product, first)
        if changed is not None:
            figures = [F.col(c) if c == product.figure else F.lit(None).cast("double").alias(c) for c in ("daily_revenue", "total_trials")]
            store.append(changed.select(F.lit(domain).alias("domain"), F.lit(first).alias("month"), "activity_date",
                                        "silver_rows", *figures), CHANGED_DAYS)


def incremental_refresh_job(spark, data_dir, store=None):
    """Keep both products current month after month; returns the days that each run changed."""
    store = store or Layers(spark, new_workspace(spark, "incremental"))
    refresh_months(store, orders.read_drops(spark, data_dir), SALES, "sales")
    refresh_months(store, experiments.read_drops(spark, data_dir), RESEARCH, "research_ops")
    return store.read(CHANGED_DAYS)
