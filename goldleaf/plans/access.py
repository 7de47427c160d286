"""Access-log analytics: deduplicated events, compliance reports, personal-data
alerts, grant reviews and approximate heavy-hitter and distinct counts.

Redelivered events repeat the whole row, so an event is one distinct
``access_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.functions.timezones import ntz_literal, utc_to_local
from goldleaf.sources.storage import written_once
from goldleaf.sources.tables import read_source

ALERT_ZONE = "Europe/Brussels"
VOLUME_FACTOR = 3.0
VOLUME_DAYS = 7


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per access_id (copies are identical, so any copy is the event)."""
    return log.dropDuplicates(["access_id"])


def has_pii() -> F.Column:
    return F.coalesce(F.size("pii_fields_accessed") > 0, F.lit(False))


def access_report_monthly(log: DataFrame) -> DataFrame:
    """Monthly accesses by user and by data product, with PII, failed and denied counts."""
    ev = distinct_events(log)
    keys = F.array(F.struct(F.lit("user").alias("by"), F.col("user").alias("value")),
                   F.struct(F.lit("data_product").alias("by"), F.col("data_product").alias("value")))
    return (ev.select(F.inline(keys), F.trunc(F.to_date("ts"), "month").alias("month"),
                      "pii_fields_accessed", "outcome", "rows_accessed")
            .groupBy("by", "value", "month").agg(
                F.count(F.lit(1)).alias("accesses"),
                F.count_if(has_pii()).alias("pii_accesses"),
                F.count_if(F.col("outcome") == "failed").alias("failed"),
                F.count_if(F.col("outcome") == "denied").alias("denied"),
                F.coalesce(F.sum("rows_accessed"), F.lit(0)).cast("bigint").alias("rows_accessed")))


def pii_access_alerts(log: DataFrame, zone: str = ALERT_ZONE, factor: float = VOLUME_FACTOR) -> DataFrame:
    """One row per personal-data event and alert: off_hours, first_time, failed, volume.

    The first-time test joins the events with one row per user, and the volume
    test works on one row per user and local day, so a very active account
    never brings its raw events together in one task.  The events that touch
    personal data are taken from the log once and written out.
    """
    ev = written_once(distinct_events(log.where(has_pii())).select("access_id", "user", "ts", "outcome", "rows_accessed"),
                      "personal-data-events")
    local = utc_to_local(F.col("ts"), zone)
    ev = ev.withColumn("local_day", F.to_date(local)).withColumn("_dow", F.dayofweek(local)) \
           .withColumn("_hour", F.hour(local))
    firsts = (ev.groupBy("user").agg(F.min(F.struct("ts", "access_id"))["access_id"].alias("access_id"))
              .select("access_id", F.lit(True).alias("_first")))
    daily = ev.groupBy("user", "local_day").agg(F.sum(F.coalesce("rows_accessed", F.lit(0))).alias("total"))
    day_no = F.datediff(F.col("local_day"), F.lit("1970-01-01"))
    w = Window.partitionBy("user").orderBy(day_no).rangeBetween(-VOLUME_DAYS, -1)
    daily = (daily.withColumn("_mean", F.coalesce(F.sum("total").over(w), F.lit(0)) / F.lit(VOLUME_DAYS))
             .where((F.col("_mean") > 0) & (F.col("total") > F.lit(factor) * F.col("_mean")))
             .select("user", "local_day", F.lit(True).alias("_volume")))
    flagged = (ev.join(firsts, "access_id", "left").join(daily, ["user", "local_day"], "left"))
    off = ~F.col("_dow").between(2, 6) | (F.col("_hour") < 9) | (F.col("_hour") >= 17)
    alerts = F.array_compact(F.array(
        F.when(off, F.lit("off_hours")),
        F.when(F.col("_first"), F.lit("first_time")),
        F.when(F.col("outcome").isin("failed", "denied"), F.lit("failed")),
        F.when(F.col("_volume"), F.lit("volume"))))
    return flagged.select("access_id", "user", "ts", F.explode(alerts).alias("alert"))


def pii_access_sessions(log: DataFrame, pause_minutes: int = 30, factor: float = VOLUME_FACTOR, days: int = VOLUME_DAYS) -> DataFrame:
    """Each user's personal-data accesses in sessions, which end with a pause of more than ``pause_minutes``.

    A session is a ``burst`` if it read more than ``factor`` times the mean of the user's
    sessions begun in the ``days`` days before.  Sessions are first found within each hour
    of a user and then joined across hours, so a busy account is spread over many tasks.
    """
    events = distinct_events(log.where(has_pii())).withColumn("hour", F.date_trunc("hour", "ts"))
    # A pause of exactly that length keeps a session going.
    window = F.session_window("ts", f"{pause_minutes} minutes")
    parts = events.groupBy("user", "hour", window).agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("events"),
        F.collect_set("data_product").alias("products"), F.count_if(F.col("outcome").isin("failed", "denied")).alias("refused"),
        F.coalesce(F.sum("rows_accessed"), F.lit(0)).alias("rows"))
    own = Window.partitionBy("user").orderBy("start")
    pause = F.timestamp_diff("MICROSECOND", F.lag("end").over(own), F.col("start"))
    numbered = parts.withColumn("begins", F.coalesce(pause > pause_minutes * 60_000_000, F.lit(True)).cast("int")).withColumn(
        "session", F.sum("begins").over(own))
    sessions = numbered.groupBy("user", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("events").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("products")))).cast("bigint").alias("data_products"),
        F.sum("refused").alias("refused"), F.sum("rows").alias("rows_accessed"))
    moment = F.timestamp_diff("MICROSECOND", ntz_literal(dt.date(1970, 1, 1)), F.col("session_start"))
    before = Window.partitionBy("user").orderBy(moment).rangeBetween(-days * 86_400_000_000, -1)
    mean = F.avg("rows_accessed").over(before)
    return sessions.withColumn("burst", F.coalesce((mean > 0) & (F.col("rows_accessed") > factor * mean), F.lit(False))).drop("session")


def stale_grants(grants: DataFrame, log: DataFrame, at: dt.datetime) -> DataFrame:
    """Grants to review: unused 90 days, expired, or over the temporary/emergency caps."""
    at_c = ntz_literal(at)
    live = grants.where((F.col("granted_at") <= at_c) & (F.col("revoked_at").isNull() | (F.col("revoked_at") > at_c)))
    used = (log.where((F.col("outcome") == "ok") & (F.col("ts") <= at_c))
            .groupBy("user", "data_product").agg(F.max("ts").alias("last_used")))
    j = live.join(used, ["user", "data_product"], "left")
    limit_90 = at_c - F.expr("INTERVAL 90 DAYS")
    reasons = F.array_compact(F.array(
        F.when((F.col("granted_at") <= limit_90) & (F.col("last_used").isNull() | (F.col("last_used") < limit_90)),
               F.lit("unused_90d")),
        F.when(F.col("expiry") < at_c, F.lit("expired")),
        F.when((F.col("kind") == "temporary") & (F.col("expiry").isNull()
               | (F.col("expiry") > F.col("granted_at") + F.expr("INTERVAL 30 DAYS"))), F.lit("over_temporary_cap")),
        F.when((F.col("kind") == "emergency") & (F.col("expiry").isNull()
               | (F.col("expiry") > F.col("granted_at") + F.expr("INTERVAL 24 HOURS"))), F.lit("over_emergency_cap"))))
    return (j.select("grant_id", "user", "data_product", "kind", "last_used", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def accesses_without_grant(log: DataFrame, grants: DataFrame) -> DataFrame:
    """Users who reached a data product at times when no grant allowed it.

    Reading needs a grant of either scope, changing data one to write.  Returns
    per user and product all successful events, those without a grant, and when
    the latter began and ended.
    """
    events = distinct_events(log.where("outcome = 'ok'")).withColumn("pii", has_pii()).select(
        "user", "data_product", "ts", "action", "pii")
    grant = grants.select(F.col("user").alias("holder"), F.col("data_product").alias("granted"), "scope", "granted_at",
                          "expiry", "revoked_at")
    changes = F.coalesce(F.col("action").isin("INSERT", "UPDATE", "DELETE"), F.lit(False))
    covers = ((F.col("user") == F.col("holder")) & (F.col("data_product") == F.col("granted"))
              & (F.col("granted_at") <= F.col("ts"))
              & (F.col("expiry").isNull() | (F.col("expiry") >= F.col("ts")))
              & (F.col("revoked_at").isNull() | (F.col("revoked_at") > F.col("ts")))
              & (~changes | (F.col("scope") == "write")))
    uncovered = events.join(grant, covers, "left_anti")
    # Both counts are taken before they meet, so a busy user's events are never joined with each other.
    pair = ["user", "data_product"]
    counts = events.groupBy(*pair).agg(F.count(F.lit(1)).alias("accesses")).unionByName(
        uncovered.groupBy(*pair).agg(F.count(F.lit(1)).alias("uncovered"), F.count_if("pii").alias("pii_uncovered"),
                                     F.min("ts").alias("first_at"), F.max("ts").alias("last_at")),
        allowMissingColumns=True)
    return counts.groupBy(*pair).agg(
        *[F.sum(c).alias(c) for c in ("accesses", "uncovered", "pii_uncovered")], F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at")).where("uncovered > 0")


def heavy_users(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Users producing at least ``share`` of all events, with their counts.

    Counts per user are exact (a grouped count costs no more than a sketch
    here); they are written out, and the total is summed from them.
    """
    per_user = written_once(distinct_events(log).groupBy("user").agg(F.count(F.lit(1)).alias("events")), "user-events")
    total = per_user.agg(F.sum("events")).first()[0] or 0
    return (per_user.where(F.col("events") >= F.lit(share * total))
            .withColumn("share", F.col("events") / F.lit(total)))


def distinct_ips(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct client addresses per data product and month."""
    return log.groupBy("data_product", F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.approx_count_distinct("ip_address", rsd).alias("ips"))


# -- jobs ------------------------------------------------------------------

def read_log(spark, data_dir):
    return read_source(spark, data_dir, "access_log")


def access_report_monthly_job(spark, data_dir):
    return access_report_monthly(read_log(spark, data_dir))


def pii_access_alerts_job(spark, data_dir):
    return pii_access_alerts(read_log(spark, data_dir))


def stale_grants_job(spark, data_dir, at=dt.datetime(2025, 7, 1)):
    return stale_grants(read_source(spark, data_dir, "access_grants"), read_log(spark, data_dir), at)


def approx_heavy_users_job(spark, data_dir):
    return heavy_users(read_log(spark, data_dir))


def approx_distinct_ips_job(spark, data_dir):
    return distinct_ips(read_log(spark, data_dir))


def access_without_grant_job(spark, data_dir):
    return accesses_without_grant(read_source(spark, data_dir, "access_log"),
                                  read_source(spark, data_dir, "access_grants"))


def pii_access_sessions_job(spark, data_dir):
    return pii_access_sessions(read_log(spark, data_dir))
