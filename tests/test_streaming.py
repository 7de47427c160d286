"""Streaming jobs on small landing files written by the test (invented rows)."""

from __future__ import annotations

import calendar
import csv
import datetime as dt
import os
from decimal import Decimal

import pytest

from goldleaf.plans import orders, sales
from goldleaf.streaming import audit, gold


def write_csv(root, rel, header, rows, landed: dt.datetime):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])
    ts = calendar.timegm(landed.timetuple())
    os.utime(path, (ts, ts))


DAY1 = [("1", "2025-01-01", "C1", "Mouse", "2", "10.00", "EUR"),
        ("2", "2025-01-01", "C2", "Pad, large", "1", "5", "EUR"),
        ("2", "2025-01-01", "C2", "Pad, large", "1", "5", "EUR")]
DAY2 = [("1", "2025-01-01", "C1", "Mouse", "3", "10.00", "EUR"),     # correction of an earlier order
        ("2", "2025-01-01", "C2", "Pad, large", "0", "5", "EUR"),     # invalid newer copy removes the order
        ("3", "2024-12-20", "C3", "Cable", "1", "2.50", "usd")]       # late row for an old date
DAY3 = [("4", "2025-01-03", "C1", "Dock", "1", "99", "GBP")]

FILES = [("landing/sales/orders/orders_2025-01-02.csv", DAY1, dt.datetime(2025, 1, 2, 1)),
         ("landing/sales/orders/orders_2025-01-03.csv", DAY2, dt.datetime(2025, 1, 3, 1)),
         ("landing/sales/orders/orders_2025-01-04.csv", DAY3, dt.datetime(2025, 1, 4, 1))]


def test_replayed_batch_is_not_counted_twice_and_the_next_one_adds(spark, tmp_path):
    def deltas(day, rev):
        return spark.createDataFrame([(day, "2025-01-05", 1, rev)], "day string, landed string, n long, rev string")

    root = str(tmp_path / "gold")
    gold.DayStateSink(spark, root, {"rev": "decimal(38,2)"})(deltas("2025-01-01", "10.00"), 0)
    restarted = gold.DayStateSink(spark, root, {"rev": "decimal(38,2)"})
    restarted(deltas("2025-01-01", "10.00"), 0)
    restarted(deltas("2025-01-02", "5.00"), 1)
    restarted(deltas("2025-01-01", "1.00"), 2)
    got = gold.read_gold(spark, root, gold.publish_revenue).collect()
    assert sorted((r.order_date, r.daily_revenue) for r in got) == [("2025-01-01", 11.0), ("2025-01-02", 5.0)]


def test_keys_are_settled_natively_whatever_order_files_arrive_in(spark, tmp_path):
    """A batch that is run again starts from the survivors before it; a file that landed earlier changes nothing newer."""
    def rows(*copies):
        return spark.createDataFrame([(k, at, f"{at}.csv", ok, "2025-01-01", Decimal(rev)) for k, at, ok, rev in copies],
                                     "key string, landed string, source_file string, valid boolean, day string, rev decimal(20,2)")

    rank = ["landed", "source_file", "rev"]
    old = [("a", "t2", True, "1"), ("a", "t2", True, "3"), ("b", "t2", True, "10")]
    new = [("a", "t1", True, "7"), ("a", "t3", True, "5"), ("b", "t4", False, "0")]
    second = gold.settle(rows(*new), gold.settle(rows(*old), None, rank, ["rev"]), rank, ["rev"])
    assert "Python" not in second._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.landed, r.n, r.rev) for r in gold.day_changes(second, ["rev"]).collect()) == [
        ("t3", -1, -3), ("t3", 1, 5), ("t4", -1, -10)]
    root = str(tmp_path / "gold")
    for batch, copies in ((0, old), (1, new), (1, new)):
        gold.SurvivorSink(gold.DayStateSink(spark, root, {"rev": "decimal(38,2)"}), rank)(rows(*copies), batch)
    assert [tuple(r) for r in gold.read_gold(spark, root, gold.publish_revenue).collect()] == [("2025-01-01", 5.0)]


def test_running_sums_are_written_by_several_tasks(spark, tmp_path):
    """Research gold keeps a row per day and duration: far too many for one task."""
    root = str(tmp_path / "gold")
    deltas = spark.range(400_000).selectExpr("cast(id as string) AS day", "'t1' AS landed", "1L AS n", "id AS trials")
    with gold.session_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sink = gold.DayStateSink(spark, root, {"trials": "bigint"})
        sink(deltas, 0)
    assert len(spark.read.parquet(sink.latest()).inputFiles()) > 1


def test_audit_dedup_across_files(spark, tmp_path):
    schema = "access_id long, ts timestamp_ntz, user string, data_product string, outcome string, " \
             "pii_fields_accessed array<string>"
    incoming = str(tmp_path / "incoming")
    first = [(1, dt.datetime(2025, 1, 1, 10, 5), "a@x.io", "p", "ok", None),
             (2, dt.datetime(2025, 1, 1, 10, 50), "a@x.io", "p", "failed", ["email"])]
    later = [(1, dt.datetime(2025, 1, 1, 10, 5), "a@x.io", "p", "ok", None),       # redelivered copy
             (3, dt.datetime(2025, 1, 1, 9, 0), "b@x.io", "p", "denied", [])]      # late event
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{incoming}/a")

    def stream():
        return audit.audit_stream(spark, f"{incoming}/*", spark.createDataFrame(first, schema).schema)

    from goldleaf.sources.storage import Layers
    store = Layers(spark, str(tmp_path / "tables"))
    audit.run_dedup(stream(), str(tmp_path / "audit"), str(tmp_path / "ck1"), 2)
    audit.run_hourly_counts(stream(), store, "counts", str(tmp_path / "ck2"), 2)
    spark.createDataFrame(later, schema).coalesce(1).write.parquet(f"{incoming}/b")
    audit.run_dedup(stream(), str(tmp_path / "audit"), str(tmp_path / "ck1"), 2)
    audit.run_hourly_counts(stream(), store, "counts", str(tmp_path / "ck2"), 2)
    assert sorted(r.access_id for r in spark.read.parquet(str(tmp_path / "audit")).collect()) == [1, 2, 3]
    counts = {(r.window_start.hour, r.events, r.failed, r.denied, r.pii_events)
              for r in store.read("counts").collect()}
    assert counts == {(10, 2, 1, 0, 1), (9, 1, 0, 1, 0)}
