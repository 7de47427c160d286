"""Live alarms for products that must be updated every few minutes, every hour or every month.

The state of a product is its silences: updates that follow each other in time merge
into one stretch, and only where stretches begin and end is kept.  A timer wakes
the product when its silence becomes too long, so an alarm needs no further
commit.  Commits may arrive in any order: a late one that breaks a silence takes
back the alarms raised for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from goldleaf.functions.timezones import ntz_literal
from goldleaf.plans.sla import P1_LATE_HOURS, gap_products, gold_commits
from goldleaf.session import RECOMMENDED_CONF
from goldleaf.streaming.gold import session_settings, state_partitioning

EVENTS = ["product", "last_update", "severity", "raised_at", "raised", "change"]
EVENTS_SCHEMA = "product string, last_update long, severity string, raised_at long, raised boolean, change long"
TABLE_SCHEMA = ("product string, last_update timestamp_ntz, raised_at timestamp_ntz, severity string, raised boolean, "
                "change long")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
NEVER = 1 << 62


def merged(stretches: list[tuple[int, int]], allowed: int) -> list[tuple[int, int]]:
    """Stretches of updates in order, joined where the gap between them is allowed."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if out and start - out[-1][1] <= allowed:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def alarms_by(stretches: list[tuple[int, int]], allowed: int, now: int) -> tuple[dict, int]:
    """Alarms due before ``now`` as (last update, severity) -> moment, and when the next one would be.

    A silence is a P2 once it is longer than allowed.  It becomes a P1 after three
    more hours or half of what is allowed, whichever is sooner.
    """
    out, following = {}, NEVER
    more = min(int(P1_LATE_HOURS * 3_600_000_000), allowed // 2)
    for (_, end), (until, _) in zip(stretches, [*stretches[1:], (NEVER, NEVER)]):
        for severity, due in (("P2", end + allowed), ("P1", end + allowed + more)):
            if due < min(until, now):
                out[end, severity] = due
            elif due < until:
                following = min(following, due)
    return out, following


class SilenceAlarms(StatefulProcessor):
    """Raises and takes back the alarms of one product at a time.  Times are microseconds since 1970."""

    def __init__(self, at: int | None):
        self.at = at

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("silences", "allowed long, starts array<bigint>, ends array<bigint>, "
                                                      "raised array<string>, change long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        allowed, starts, ends, raised, change = self.state.get() if self.state.exists() else (0, [], [], [], 0)
        stretches = list(zip(starts, ends))
        for batch in rows:
            allowed = int(batch["allowed"].iloc[0])
            stretches = merged([*stretches, *((t, t) for t in batch["committed"].unique().tolist())], allowed)
        yield from self.judge(key[0], allowed, stretches, set(raised), change, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        allowed, starts, ends, raised, change = self.state.get()
        yield from self.judge(key[0], allowed, list(zip(starts, ends)), set(raised), change, timerValues)

    def judge(self, product: str, allowed: int, stretches: list, before: set[str], change: int, timers) -> Iterator[pd.DataFrame]:
        now = self.at if self.at is not None else timers.getCurrentProcessingTimeInMs() * 1000
        due, following = alarms_by(stretches, allowed, now)
        standing = {f"{end} {severity}": (end, severity, moment) for (end, severity), moment in due.items()}
        if stretches[0][0] <= now:
            # The product has been updated at all: no P0.
            standing["updated"] = (None, "P0", None)
        events = [(product, *standing[name], standing[name][1] != "P0", change) for name in standing.keys() - before]
        for name in before - standing.keys():
            end, severity = name.split()
            events.append((product, int(end), severity, None, False, change))
        self.state.update((allowed, [s for s, _ in stretches], [e for _, e in stretches], sorted(standing), change + 1))
        if self.at is None and following < NEVER:
            self.handle.registerTimer(following // 1000 + 1)
        if events:
            yield pd.DataFrame(events, columns=EVENTS).astype({"last_update": "Int64", "raised_at": "Int64"})

    def close(self) -> None:
        pass


def alarm_events(commits: DataFrame, catalog: DataFrame, at: dt.datetime | None = None, gaps: dict[str, int] | None = None) -> DataFrame:
    """Alarms raised and taken back, from a stream of commits.

    ``at`` judges a recorded log as of that moment; without it the clock counts.
    ``gaps`` gives the seconds allowed by the start of a product's freshness.
    """
    epoch = ntz_literal(dt.date(1970, 1, 1))
    products = gap_products(catalog, gaps) if gaps else gap_products(catalog)
    updates = gold_commits(commits).join(products, "product_id").select(
        "product", (F.col("allowed") * 1_000_000).alias("allowed"),
        F.timestamp_diff("MICROSECOND", epoch, F.col("committed_at")).alias("committed"))
    moment = None if at is None else int((at - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    events = updates.groupBy("product").transformWithStateInPandas(
        SilenceAlarms(moment), EVENTS_SCHEMA, "Append", "ProcessingTime" if at is None else "None")
    return events.select("product", *[F.timestamp_add("MICROSECOND", F.col(c), epoch).alias(c) for c in ("last_update", "raised_at")],
                         "severity", "raised", "change")


def start_alarms(commits: DataFrame, catalog: DataFrame, path: str, checkpoint: str, at: dt.datetime | None = None,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Append the events to the table at ``path``, each exactly once.

    With ``at`` the query ends when all commits that have arrived are judged;
    without it, it goes on and looks at the clock every minute.
    """
    trigger = {"processingTime": "1 minute"} if at is None else {"availableNow": True}
    # State with timers needs this store, whatever the session uses.
    store = {STATE_STORE: RECOMMENDED_CONF[STATE_STORE]}
    with session_settings(commits.sparkSession, store), state_partitioning(commits.sparkSession, state_partitions):
        return alarm_events(commits, catalog, at).writeStream.format("parquet").outputMode("append").option(
            "path", path).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The events that a query has written so far, if any."""
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


def standing_alarms(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Alarms that hold after all events: product, last_update, severity and raised_at.

    A product that was never updated is a P0.
    """
    last = events.groupBy("product", "last_update", "severity").agg(F.max(F.struct("change", "raised", "raised_at")).alias("last"))
    raised = last.where("last.raised").select("product", "last_update", "severity", "last.raised_at")
    silent = gap_products(catalog).join(events.where("severity = 'P0'").select("product"), "product", "left_anti").select(
        "product", F.lit(None).cast("timestamp_ntz").alias("last_update"), F.lit("P0").alias("severity"),
        F.lit(None).cast("timestamp_ntz").alias("raised_at"))
    return raised.unionByName(silent)
