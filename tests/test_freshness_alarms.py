"""Live freshness alarms against the gaps found afterwards in the same log."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from goldleaf.streaming import freshness

AT = dt.datetime(2025, 7, 1)


def test_late_commit_takes_an_alarm_back():
    allowed, hour = 60, 3600
    assert freshness.alarms_by([(0, 0), (200, 200)], allowed, hour)[0] == {
        (0, "P2"): 60, (0, "P1"): 90, (200, "P2"): 260, (200, "P1"): 290}
    bridged = freshness.merged([(0, 0), (200, 200), (55, 55), (110, 110), (150, 150)], allowed)
    assert bridged == [(0, 200)]
    assert freshness.alarms_by(bridged, allowed, 261) == ({(200, "P2"): 260}, 290)


def test_silence_itself_raises_the_alarm(spark, tmp_path):
    """One commit and nothing after it: the timer goes off while the stream is idle."""
    catalog = spark.createDataFrame([(1, "p", "real-time")], "product_id long, product string, freshness string")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    log = spark.createDataFrame([(1, "gold", "WRITE", now)], "product_id long, layer string, operation string, committed_at timestamp_ntz")
    log.coalesce(1).write.parquet(str(tmp_path / "in"))
    events = freshness.alarm_events(spark.readStream.schema(log.schema).parquet(str(tmp_path / "in")), catalog,
                                    gaps={"real-time": 12})
    with freshness.state_partitioning(spark, 1):
        query = (events.writeStream.format("parquet").option("path", str(tmp_path / "events"))
                 .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(processingTime="1 second").start())
    try:
        until = time.time() + 90
        raised = []
        while len(raised) < 2 and time.time() < until:
            time.sleep(2)
            if (tmp_path / "events" / "_spark_metadata").exists():
                raised = freshness.read_events(spark, str(tmp_path / "events")).where("raised").collect()
    finally:
        query.stop()
    assert sorted((r.severity, (r.raised_at - now).seconds) for r in raised) == [("P1", 18), ("P2", 12)]
