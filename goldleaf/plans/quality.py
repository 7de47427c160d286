"""Data quality of the order and experiment feeds: gates, expectations, feed
statistics, profiles, completeness, version comparison and contract checks.

Per-file statistics are computed in two aggregation levels (first per file and
key or per distinct row, then per file), so each level pre-aggregates before
its shuffle and a file or key holding many rows is never handled whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.functions import parse
from goldleaf.operators import stats
from goldleaf.operators.compare import compare_by_digest, compare_versions
from goldleaf.operators.contracts import contract_violations
from goldleaf.operators.dedupe import dealt_out
from goldleaf.plans import experiments, orders
from goldleaf.plans.orders import RAW_FIELDS, order_survivors
from goldleaf.sources.storage import Layers, new_workspace, written_once
from goldleaf.sources.tables import read_source

# Declared expectations of the sales product, per landing file.
EXPECTATIONS = ["order_id_unique", "quantity_positive", "price_non_negative"]
PASS_TARGET = 0.999
COMPLETENESS_FLOOR = 0.99


def orders_gate_report(drops: DataFrame) -> DataFrame:
    """Per gate rule: rows checked, rows failing, passed.

    Rows checked are the survivors per key before validation, plus each row
    without a key.  Quantity and price are read as numbers (unparseable text is
    null); a null fails only the not-null rules and NaN fails the price rule.
    """
    surv = order_survivors(drops)
    keyless = (drops.where(~parse.present(F.trim("order_id")))
               .select(F.lit(None).cast("string").alias("order_id"), *RAW_FIELDS))
    rows = surv.select("order_id", *RAW_FIELDS).unionByName(keyless)
    q = F.col("quantity").try_cast("double")
    p = F.col("unit_price").try_cast("double")
    per_key = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(parse.iso_date("order_date").isNull()).alias("no_date"),
        F.count_if(q <= 0).alias("bad_q"),
        F.count_if((p < 0) | F.isnan(p)).alias("bad_p"))
    totals = per_key.agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("order_id").isNull(), F.col("n")).otherwise(0)).alias("no_key"),
        F.sum("no_date").alias("no_date"), F.sum("bad_q").alias("bad_q"), F.sum("bad_p").alias("bad_p"),
        F.sum(F.when(F.col("order_id").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)).alias("dup"))
    c = F.col
    cells = stats.unpivot_rows(["rule", "rows_checked", "rows_failed"], [
        ("not_null_order_id", c("rows"), c("no_key")),
        ("not_null_order_date", c("rows"), c("no_date")),
        ("quantity_positive", c("rows"), c("bad_q")),
        ("price_non_negative", c("rows"), c("bad_p")),
        ("unique_order_id", c("rows"), c("dup")),
        ("min_rows", F.lit(1).cast("bigint"),
         F.when(F.coalesce(c("rows"), F.lit(0)) >= 1, 0).otherwise(1).cast("bigint"))])
    return (totals.select(F.inline(cells))
            .select("rule", F.coalesce("rows_checked", F.lit(0)).cast("bigint").alias("rows_checked"),
                    F.coalesce("rows_failed", F.lit(0)).cast("bigint").alias("rows_failed"))
            .withColumn("passed", F.col("rows_failed") == 0))


def duplicate_keys(drops: DataFrame) -> DataFrame:
    """Trimmed order ids with more than one landing row: copies, versions, files."""
    keyed = dealt_out(orders.keyed_drops(drops).select("order_id", *RAW_FIELDS, "source_file"))
    version = F.struct(*[F.col(c) for c in RAW_FIELDS])
    return (keyed.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(version).alias("versions"),
        F.count_distinct("source_file").alias("files"))
        .where(F.col("copies") > 1))


def expectation_report(drops: DataFrame) -> DataFrame:
    """Per landing file and expectation: rows checked, failed, pass rate, target met."""
    key = F.trim("order_id")
    q_ok = F.coalesce(parse.integer("quantity") > 0, F.lit(False))
    p_ok = F.coalesce(parse.number("unit_price") >= 0, F.lit(False))
    per_key = drops.groupBy("source_file", key.alias("k")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("quantity").alias("q_checked"),
        F.count_if(F.col("quantity").isNotNull() & ~q_ok).alias("q_failed"),
        F.count("unit_price").alias("p_checked"),
        F.count_if(F.col("unit_price").isNotNull() & ~p_ok).alias("p_failed"))
    per_file = per_key.groupBy("source_file").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("k").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)).alias("dup"),
        F.sum("q_checked").alias("q_checked"), F.sum("q_failed").alias("q_failed"),
        F.sum("p_checked").alias("p_checked"), F.sum("p_failed").alias("p_failed"))
    c = F.col
    cells = stats.unpivot_rows(["expectation", "rows_checked", "rows_failed"], [
        ("order_id_unique", c("rows"), c("dup")),
        ("quantity_positive", c("q_checked"), c("q_failed")),
        ("price_non_negative", c("p_checked"), c("p_failed"))])
    rate = F.try_divide((F.col("rows_checked") - F.col("rows_failed")).cast("double"), F.col("rows_checked").cast("double"))
    return (per_file.select("source_file", F.inline(cells))
            .select("source_file", "expectation", F.col("rows_checked").cast("bigint").alias("rows_checked"),
                    F.col("rows_failed").cast("bigint").alias("rows_failed"))
            .withColumn("pass_rate", F.when(F.col("rows_checked") > 0, rate))
            .withColumn("met", F.col("pass_rate") >= PASS_TARGET))


def feed_file_stats(drops: DataFrame, key: Column, date_col: str, columns: list[str]) -> DataFrame:
    """Per landing file: rows, missing and distinct keys, exact repeats, bad dates, late rows.

    Rows are first counted per distinct complete row within a file, then per
    file, so both levels pre-aggregate before their shuffle.
    """
    distinct_rows = dealt_out(drops.select("source_file", "landed_at", *columns)).groupBy("source_file", "landed_at", *columns).agg(F.count(F.lit(1)).alias("n"))
    d = parse.iso_date(date_col)
    late = d.isNotNull() & (d < F.date_sub(F.to_date("landed_at"), 1))
    return distinct_rows.groupBy("source_file", "landed_at").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~parse.present(key), F.col("n")).otherwise(0)).alias("missing_keys"),
        F.count_distinct(F.when(parse.present(key), key)).alias("distinct_keys"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(d.isNull(), F.col("n")).otherwise(0)).alias("bad_dates"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late_rows"),
    ).select("source_file", "landed_at", *[F.col(c).cast("bigint").alias(c) for c in
                                           ["rows", "missing_keys", "distinct_keys", "repeated_rows", "bad_dates", "late_rows"]])


def drop_file_stats(drops: DataFrame) -> DataFrame:
    """Per order landing file: the feed statistics."""
    return feed_file_stats(drops, F.trim("order_id"), "order_date", ["order_id", *RAW_FIELDS])


def experiment_file_stats(drops: DataFrame) -> DataFrame:
    """Per experiment landing file: the feed statistics (ids standardized)."""
    return feed_file_stats(drops, parse.std_key("experiment_id"), "experiment_date",
                           ["experiment_id", *experiments.RAW_FIELDS])


def duplicate_experiment_keys(drops: DataFrame) -> DataFrame:
    """Standardized experiment ids landed more than once: copies, versions, files,
    and whether the copies disagree on the success flag."""
    keyed = dealt_out(experiments.keyed_drops(drops).select("experiment_id", *experiments.RAW_FIELDS, "source_file"))
    version = F.struct(*[F.col(c) for c in experiments.RAW_FIELDS])
    return (keyed.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(version).alias("versions"),
        F.count_distinct("source_file").alias("files"),
        (F.count_distinct(parse.flag("success")) > 1).alias("flipped_success"))
        .where(F.col("copies") > 1))


def experiments_gate_report(drops: DataFrame) -> DataFrame:
    """Per research silver gate rule: rows checked, rows failing, passed.

    Rows checked are the survivors per standardized id before validation plus
    each keyless row; values are read as numbers, a null fails only the
    not-null rules and NaN fails the duration rule.
    """
    surv = experiments.experiment_survivors(drops)
    keyless = (drops.where(~parse.present(parse.std_key("experiment_id")))
               .select(F.lit(None).cast("string").alias("experiment_id"), "experiment_date", "trial_count",
                       "duration_minutes"))
    rows = surv.select("experiment_id", "experiment_date", "trial_count", "duration_minutes").unionByName(keyless)
    t = F.col("trial_count").try_cast("double")
    dur = F.col("duration_minutes").try_cast("double")
    per_key = rows.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(parse.iso_date("experiment_date").isNull()).alias("no_date"),
        F.count_if(t <= 0).alias("bad_t"),
        F.count_if((dur < 0) | F.isnan(dur)).alias("bad_d"))
    totals = per_key.agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("experiment_id").isNull(), F.col("n")).otherwise(0)).alias("no_key"),
        F.sum("no_date").alias("no_date"), F.sum("bad_t").alias("bad_t"), F.sum("bad_d").alias("bad_d"),
        F.sum(F.when(F.col("experiment_id").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)).alias("dup"))
    c = F.col
    cells = stats.unpivot_rows(["rule", "rows_checked", "rows_failed"], [
        ("not_null_experiment_id", c("rows"), c("no_key")),
        ("not_null_experiment_date", c("rows"), c("no_date")),
        ("trials_positive", c("rows"), c("bad_t")),
        ("duration_non_negative", c("rows"), c("bad_d")),
        ("unique_experiment_id", c("rows"), c("dup")),
        ("min_rows", F.lit(1).cast("bigint"),
         F.when(F.coalesce(c("rows"), F.lit(0)) >= 1, 0).otherwise(1).cast("bigint"))])
    return (totals.select(F.inline(cells))
            .select("rule", F.coalesce("rows_checked", F.lit(0)).cast("bigint").alias("rows_checked"),
                    F.coalesce("rows_failed", F.lit(0)).cast("bigint").alias("rows_failed"))
            .withColumn("passed", F.col("rows_failed") == 0))


def column_profile(drops: DataFrame) -> DataFrame:
    """Per landing file and raw order column: rows, nulls, min and max text."""
    return stats.profile_columns(drops, ["order_id", *RAW_FIELDS], ["source_file"])


def orders_completeness(drops: DataFrame, silver: DataFrame) -> DataFrame:
    """Per order date: share of landed keys present in silver and of silver rows with required fields."""
    d = parse.iso_date("order_date")
    expected = (orders.keyed_drops(drops).where(d.isNotNull())
                .groupBy("order_id").agg(F.max(F.struct("landed_at", d.alias("d")))["d"].alias("order_date")))
    present = expected.join(silver.select("order_id", F.lit(1).alias("hit")), "order_id", "left")
    by_date = present.groupBy("order_date").agg(F.count(F.lit(1)).alias("expected"),
                                               F.count("hit").alias("present"))
    filled = silver.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(F.col("customer_id").isNotNull() & F.col("product").isNotNull()
                   & F.col("currency").isNotNull()).alias("filled"))
    out = by_date.join(filled, "order_date", "left")
    key_c = F.col("present") / F.col("expected")
    field_c = F.try_divide(F.col("filled").cast("double"), F.col("silver_rows").cast("double"))
    return out.select(
        "order_date", "expected", "present", key_c.alias("key_completeness"),
        F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"),
        field_c.alias("field_completeness"),
        F.coalesce((key_c >= COMPLETENESS_FLOOR) & (field_c >= COMPLETENESS_FLOOR), F.lit(False)).alias("meets_floor"))


SILVER_COMPARED = ["order_date", "customer_id", "product", "quantity", "unit_price", "currency"]


def access_event_contract() -> dict:
    """The documented audit-event contract of the access log."""
    return {
        "required": ["ts", "user", "data_product", "action", "outcome", "ip_address", "query"],
        "properties": {
            "user": {"pattern": r"^[^@\s]+@[^@\s]+\.[^@\s]+$"},
            "ip_address": {"format": "ipv4"},
            "action": {"enum": ["SELECT", "EXPORT", "INSERT", "UPDATE", "DELETE"]},
            "outcome": {"enum": ["ok", "failed", "denied"]},
            "rows_accessed": {"minimum": 0},
            "pii_fields_accessed": {"items": "non_empty_text"},
        },
        "dependent": {"business_justification":
                      F.coalesce(F.size("pii_fields_accessed") > 0, F.lit(False))},
    }


# -- jobs ------------------------------------------------------------------

def orders_quality_gate_job(spark, data_dir):
    """Gate report before publishing silver orders; silver is published only if all rules pass."""
    drops = orders.read_drops(spark, data_dir)
    report = written_once(orders_gate_report(drops), "gate-report")
    if report.where(~F.col("passed")).count() == 0:
        store = Layers(spark, new_workspace(spark, "orders-gated"))
        store.replace(orders.clean_orders(drops), "silver/sales/orders", rules=orders.silver_rules(), min_rows=1)
    return report


def duplicate_order_keys_job(spark, data_dir):
    return duplicate_keys(orders.read_drops(spark, data_dir))


def expectation_report_job(spark, data_dir):
    return expectation_report(orders.read_drops(spark, data_dir))


def drop_file_stats_job(spark, data_dir):
    return drop_file_stats(orders.read_drops(spark, data_dir))


def column_profile_job(spark, data_dir):
    return column_profile(orders.read_drops(spark, data_dir))


def orders_completeness_job(spark, data_dir):
    drops = orders.read_drops(spark, data_dir)
    return orders_completeness(drops, orders.clean_orders(drops))


def compare_silver_versions_job(spark, data_dir, at=dt.datetime(2025, 4, 1)):
    drops = orders.read_drops(spark, data_dir)
    return compare_versions(orders.orders_as_of(drops, at), orders.clean_orders(drops), ["order_id"],
                            SILVER_COMPARED)


def orders_changed_since_job(spark, data_dir, at=dt.datetime(2025, 6, 28)):
    """What the last deliveries changed in silver: only key buckets that differ from the state at ``at`` are joined."""
    drops = orders.read_drops(spark, data_dir)
    old = written_once(orders.orders_as_of(drops, at), "old-orders")
    new = written_once(orders.clean_orders(drops), "new-orders")
    return compare_by_digest(old, new, ["order_id"], SILVER_COMPARED)


def experiments_gold_violations_job(spark, data_dir):
    gold = experiments.daily_experiment_metrics(experiments.silver_of(spark, data_dir))
    return contract_violations(gold, experiments.experiments_gold_contract(), ["experiment_date"])


def access_event_violations_job(spark, data_dir):
    log = read_source(spark, data_dir, "access_log")
    return (contract_violations(log, access_event_contract(), ["access_id"])
            .withColumnRenamed("keyword", "rule").distinct())


def experiment_file_stats_job(spark, data_dir):
    return experiment_file_stats(experiments.read_drops(spark, data_dir))


def duplicate_experiment_keys_job(spark, data_dir):
    return duplicate_experiment_keys(experiments.read_drops(spark, data_dir))


def experiments_quality_gate_job(spark, data_dir):
    """Gate report before publishing silver experiments; silver is published only if all rules pass."""
    drops = experiments.read_drops(spark, data_dir)
    report = written_once(experiments_gate_report(drops), "gate-report")
    if report.where(~F.col("passed")).count() == 0:
        store = Layers(spark, new_workspace(spark, "experiments-gated"))
        store.replace(experiments.clean_experiments(drops), "silver/research_ops/experiments",
                      rules=experiments.silver_rules(), min_rows=1)
    return report
