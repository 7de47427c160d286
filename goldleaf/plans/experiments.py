"""Research experiments: landing rows to silver, research gold and reports.

Experiment ids are standardized (trimmed, upper-cased) before deduplication,
so `` exp1`` and ``EXP1`` are one experiment.  The survivor is the copy landed
last, ties to the copy greatest in its raw text, nulls lowest; it is kept
only if valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions import parse
from goldleaf.operators import stats
from goldleaf.operators.contracts import conform_to_contract
from goldleaf.operators.dedupe import dedupe_any, dedupe_latest, first_per_group
from goldleaf.sources.storage import Layers, new_workspace
from goldleaf.sources.tables import read_source

RAW_FIELDS = ["experiment_date", "trial_count", "success", "duration_minutes", "researcher_id", "notes"]
SILVER_COLUMNS = ["experiment_id", "experiment_date", "trial_count", "success", "duration_minutes",
                  "researcher_id", "landed_at"]

DAILY_METRICS = "gold/research_ops/daily_metrics"


def silver_rules() -> dict:
    return {
        "not_null_experiment_id": F.col("experiment_id").isNotNull(),
        "not_null_experiment_date": F.col("experiment_date").isNotNull(),
        "trials_positive": F.col("trial_count").isNotNull() & (F.col("trial_count") > 0),
        "duration_non_negative": F.col("duration_minutes").isNotNull() & (F.col("duration_minutes") >= 0),
    }

def gold_rules() -> dict:
    """Laws of the published research gold (its JSON contract restated as rules)."""
    return {
        "not_null_experiment_date": F.col("experiment_date").isNotNull(),
        "not_null_total_trials": F.col("total_trials").isNotNull(),
        "not_null_successful_trials": F.col("successful_trials").isNotNull(),
        "not_null_success_rate": F.col("success_rate").isNotNull(),
        "not_null_avg_duration_minutes": F.col("avg_duration_minutes").isNotNull(),
        "total_trials_min_1": F.col("total_trials") >= 1,
        "successful_trials_in_range": (F.col("successful_trials") >= 0)
        & (F.col("successful_trials") <= F.col("total_trials")),
        "success_rate_in_unit_range": F.col("success_rate").between(0, 1),
        "avg_duration_non_negative": F.col("avg_duration_minutes") >= 0,
    }


def read_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "experiment_drops")


def keyed_drops(drops: DataFrame) -> DataFrame:
    return (drops.where(F.col("experiment_id").isNotNull())
            .withColumn("experiment_id", parse.std_key("experiment_id"))
            .where(parse.present(F.col("experiment_id"))))


def experiment_survivors(drops: DataFrame) -> DataFrame:
    if "notes" not in drops.columns:
        drops = drops.withColumn("notes", F.lit(None).cast("string"))
    keyed = keyed_drops(drops).select("experiment_id", *RAW_FIELDS, "source_file", "landed_at")
    return dedupe_latest(keyed, ["experiment_id"], ["landed_at", "source_file", *RAW_FIELDS])


def typed_experiments(raw: DataFrame) -> DataFrame:
    return raw.select(
        "experiment_id",
        parse.iso_date("experiment_date").alias("experiment_date"),
        parse.integer("trial_count").alias("trial_count"),
        parse.flag("success").alias("success"),
        parse.number("duration_minutes").alias("duration_minutes"),
        parse.std_key("researcher_id").alias("researcher_id"),
        *[c for c in ("landed_at",) if c in raw.columns],
    )


def is_valid() -> Column:
    return (F.col("experiment_date").isNotNull() & (F.col("trial_count") > 0)
            & (F.col("duration_minutes") >= 0))


def valid_experiments(survivors: DataFrame) -> DataFrame:
    """Silver rows of surviving copies."""
    return typed_experiments(survivors).where(is_valid()).select(*SILVER_COLUMNS)


def clean_experiments(drops: DataFrame) -> DataFrame:
    """Silver experiments, latest-landed variant."""
    return valid_experiments(experiment_survivors(drops))


def clean_experiments_any(drops: DataFrame) -> DataFrame:
    """Silver experiments, contract variant: any one copy per standardized id."""
    picked = dedupe_any(keyed_drops(drops), ["experiment_id"])
    return typed_experiments(picked).where(is_valid()).select(*SILVER_COLUMNS[:-1])


def invalid_experiments(survivors: DataFrame) -> DataFrame:
    """Surviving copies that break a rule, with every rule they break."""
    bad = F.array_compact(F.array(
        F.when(parse.iso_date("experiment_date").isNull(), F.lit("bad_date")),
        F.when(~F.coalesce(parse.integer("trial_count") > 0, F.lit(False)), F.lit("bad_trials")),
        F.when(~F.coalesce(parse.number("duration_minutes") >= 0, F.lit(False)), F.lit("bad_duration")),
    ))
    return (survivors.select("experiment_id", "experiment_date", "trial_count", "duration_minutes",
                             "source_file", F.array_sort(bad).alias("reasons"))
            .where(F.size("reasons") > 0))


def keyless_experiments(drops: DataFrame) -> DataFrame:
    """One row per landing row that has no key (reason ``missing_key``)."""
    return (drops.where(~parse.present(parse.std_key("experiment_id")))
            .select(F.lit(None).cast("string").alias("experiment_id"), "experiment_date",
                    "trial_count", "duration_minutes", "source_file",
                    F.array(F.lit("missing_key")).alias("reasons")))


def experiment_rejects(drops: DataFrame) -> DataFrame:
    """Quarantine: keys whose survivor is invalid, and landing rows without a key."""
    return invalid_experiments(experiment_survivors(drops)).unionByName(keyless_experiments(drops))


def experiments_gold_contract() -> dict:
    """The research gold contract: five required fields, ranges, closed record."""
    return {
        "required": ["experiment_date", "total_trials", "successful_trials", "success_rate", "avg_duration_minutes"],
        "properties": {
            "experiment_date": {"type": "string", "pattern": r"^\d{4}-\d{2}-\d{2}$", "format": "date"},
            "total_trials": {"type": "number", "minimum": 1},
            "successful_trials": {"type": "number", "minimum": 0},
            "success_rate": {"type": "number", "minimum": 0, "maximum": 1},
            "avg_duration_minutes": {"type": "number", "minimum": 0},
        },
        "additionalProperties": False,
        "cross": {"successes_within_total": ("successful_trials",
                                             F.col("successful_trials") <= F.col("total_trials"))},
    }


def daily_experiment_metrics(silver: DataFrame) -> DataFrame:
    """Research gold conformed to its contract: five fields, date as text."""
    trials = F.col("trial_count").cast("bigint")
    agg = silver.groupBy("experiment_date").agg(
        F.sum(trials).alias("t"),
        F.sum(F.when(F.col("success"), trials).otherwise(0)).alias("s"),
        F.avg("duration_minutes").alias("d"))
    measures = agg.select(
        "experiment_date", F.col("t").alias("total_trials"), F.col("s").alias("successful_trials"),
        F.try_divide(F.col("s").cast("double"), F.col("t").cast("double")).alias("success_rate"),
        F.col("d").alias("avg_duration_minutes"))
    return conform_to_contract(measures, experiments_gold_contract())


def daily_experiment_counts(drops: DataFrame) -> DataFrame:
    """Notebook-variant gold: trials, experiment count and mean duration per date.

    Duration is read as decimal(10,2) here, so the mean is an exact
    decimal(14,6), rounded half up.
    """
    surv = experiment_survivors(drops)
    typed = surv.select(
        parse.iso_date("experiment_date").alias("experiment_date"),
        parse.integer("trial_count").alias("trial_count"),
        parse.number("duration_minutes").alias("duration_minutes"),
        F.col("duration_minutes").try_cast("decimal(10,2)").alias("duration_dec"))
    return typed.where(is_valid()).groupBy("experiment_date").agg(
        F.sum(F.col("trial_count").cast("bigint")).alias("total_trials"),
        F.count(F.lit(1)).alias("experiment_count"),
        F.avg("duration_dec").alias("avg_duration_minutes"))


def weekly_success_rate(gold: DataFrame, by_year: bool = True) -> DataFrame:
    """Plain mean of daily success rates per ISO week (and ISO week-year)."""
    d = F.to_date("experiment_date")
    keys = [F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("iso_year")] if by_year else []
    return gold.groupBy(*keys, F.weekofyear(d).alias("iso_week")).agg(
        F.avg("success_rate").alias("avg_weekly_success_rate"),
        F.count(F.lit(1)).alias("days"))


def experiment_summary(silver: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    succ = F.count_if(F.col("success"))
    return silver.agg(
        n.alias("total_experiments"),
        F.sum(F.col("trial_count").cast("bigint")).alias("total_trials"),
        F.coalesce(F.try_divide(100.0 * succ, n), F.lit(0.0)).alias("success_pct"),
        succ.alias("successful"),
        F.count_if(~F.col("success")).alias("failed"),
        F.avg("duration_minutes").alias("avg_duration"),
        F.min("duration_minutes").alias("min_duration"),
        F.max("duration_minutes").alias("max_duration"),
        F.avg(F.col("trial_count").cast("double")).alias("avg_trials"))


def success_shares(silver: DataFrame) -> DataFrame:
    """Experiments and percentage per success value; each value keeps its own label."""
    return stats.value_shares(silver.where(F.col("success").isNotNull()), "success",
                              count_name="experiment_count")


def first_trial_count(drops: DataFrame) -> DataFrame:
    """First reported integer trial count per experiment: earliest landed copy,
    ties to the smallest value; largest first."""
    keyed = keyed_drops(drops).withColumn("tc", parse.integer("trial_count")).where(F.col("tc").isNotNull())
    first = first_per_group(keyed, ["experiment_id"], ["landed_at", "tc"], "tc")
    return (first.select("experiment_id", F.col("tc").alias("trial_count"))
            .orderBy(F.col("trial_count").desc(), F.col("experiment_id").asc()))


def rate_experiments(silver: DataFrame, fast_minutes: float = 45) -> DataFrame:
    rating = (F.when(F.col("success") & (F.col("duration_minutes") < fast_minutes), "Excellent")
              .when(F.col("success"), "Good").otherwise("Needs Improvement"))
    return (silver.drop("landed_at").withColumn("performance_rating", rating)
            .orderBy(F.col("success").desc_nulls_last(), F.col("duration_minutes").asc(),
                     F.col("experiment_id").asc()))


def researcher_leaderboard(silver: DataFrame) -> DataFrame:
    trials = F.col("trial_count").cast("bigint")
    return (silver.groupBy("researcher_id").agg(
        F.count(F.lit(1)).alias("experiments"),
        F.sum(trials).alias("total_trials"),
        F.try_divide(F.sum(F.when(F.col("success"), trials).otherwise(0)).cast("double"),
                     F.sum(trials).cast("double")).alias("success_rate"),
        F.avg("duration_minutes").alias("avg_duration_minutes"))
        .orderBy(F.col("total_trials").desc(), F.col("researcher_id").asc_nulls_last()))


def research_daily_report(counts: DataFrame) -> DataFrame:
    return (counts.select("experiment_date", "experiment_count", "total_trials",
                          F.round("avg_duration_minutes", 2).cast("decimal(14,2)").alias("avg_duration_minutes"))
            .orderBy("experiment_date"))


def product_slice(gold: DataFrame, since: str, columns: list[str]) -> DataFrame:
    """Consumer query: chosen columns from ``since`` on (inclusive), newest first."""
    return (gold.where(F.to_date("experiment_date") >= F.lit(since).cast("date"))
            .select(*columns).orderBy(F.col("experiment_date").desc()))


# -- jobs ------------------------------------------------------------------

def silver_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_experiments(read_drops(spark, data_dir))


def publish_metrics(store: Layers, silver: DataFrame) -> DataFrame:
    return store.replace(daily_experiment_metrics(silver), DAILY_METRICS,
                         rules=gold_rules(), min_rows=1)


def experiments_silver_latest_job(spark, data_dir):
    store = Layers(spark, new_workspace(spark, "experiments-silver"))
    return store.replace(silver_of(spark, data_dir), "silver/research_ops/experiments",
                         rules=silver_rules(), min_rows=1)


def experiments_silver_any_job(spark, data_dir):
    store = Layers(spark, new_workspace(spark, "experiments-silver-any"))
    return store.replace(clean_experiments_any(read_drops(spark, data_dir)),
                         "silver/research_ops/experiments", rules=silver_rules(), min_rows=1)


def experiments_rejects_job(spark, data_dir):
    store = Layers(spark, new_workspace(spark, "experiments-rejects"))
    return store.replace(experiment_rejects(read_drops(spark, data_dir)), "quarantine/research_ops/experiments")


def daily_experiment_metrics_job(spark, data_dir):
    store = Layers(spark, new_workspace(spark, "research-gold"))
    return publish_metrics(store, silver_of(spark, data_dir))


def daily_experiment_counts_job(spark, data_dir):
    store = Layers(spark, new_workspace(spark, "research-gold-counts"))
    return store.replace(daily_experiment_counts(read_drops(spark, data_dir)),
                         "gold/research_ops/daily_counts", min_rows=1)


def experiment_summary_job(spark, data_dir):
    return experiment_summary(silver_of(spark, data_dir))


def success_shares_job(spark, data_dir):
    return success_shares(silver_of(spark, data_dir))


def duration_histogram_job(spark, data_dir):
    return stats.histogram(silver_of(spark, data_dir), "duration_minutes", 8)


def first_trial_count_job(spark, data_dir):
    return first_trial_count(read_drops(spark, data_dir))


def weekly_success_rate_job(spark, data_dir):
    return weekly_success_rate(daily_experiment_metrics(silver_of(spark, data_dir)))


def rate_experiments_job(spark, data_dir):
    return rate_experiments(silver_of(spark, data_dir))


def researcher_leaderboard_job(spark, data_dir):
    return researcher_leaderboard(silver_of(spark, data_dir))


def research_daily_report_job(spark, data_dir):
    return research_daily_report(daily_experiment_counts(read_drops(spark, data_dir)))


def research_product_slice_job(spark, data_dir, since="2025-01-01"):
    gold = daily_experiment_metrics(silver_of(spark, data_dir))
    return product_slice(gold, since, ["experiment_date", "total_trials", "success_rate"])
