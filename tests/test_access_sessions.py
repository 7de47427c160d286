"""Sessions of personal-data access against a plain loop over sorted events."""

from __future__ import annotations

import datetime as dt

import pytest

from goldleaf.plans import access

PAUSE, WEEK = dt.timedelta(minutes=30), dt.timedelta(days=7)


def expected(events):
    """events: distinct (access_id, user, ts, outcome, rows, product)."""
    sessions = {}
    for _, user, ts, outcome, rows, product in sorted(events, key=lambda e: e[2]):
        own = sessions.setdefault(user, [])
        if not own or ts - own[-1][1] > PAUSE:
            own.append([ts, ts, 0, set(), 0, 0])
        session = own[-1]
        session[1] = ts
        session[2] += 1
        session[3] |= {product} - {None}
        session[4] += outcome in ("failed", "denied")
        session[5] += rows or 0
    for user, own in sessions.items():
        for start, end, n, products, refused, rows in own:
            earlier = [s[5] for s in own if start - WEEK <= s[0] < start]
            mean = sum(earlier) / len(earlier) if earlier else 0
            yield user, start, end, n, len(products), refused, rows, mean > 0 and rows > 3 * mean


def held_against(spark, log):
    pii = {r.access_id: (r.access_id, r.user, r.ts, r.outcome, r.rows_accessed, r.data_product)
           for r in log.collect() if r.pii_fields_accessed}
    got = [tuple(r) for r in access.pii_access_sessions(log).collect()]
    assert sorted(got) == sorted(expected(pii.values()))
    return got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_plain_loop(spark, data_root, folder):
    got = held_against(spark, spark.read.parquet(f"{data_root}/{folder}/access_log.parquet"))
    assert any(r[-1] for r in got)


def test_pauses_midnight_and_redelivery(spark):
    """Made-up events: pauses of exactly thirty minutes and a little more, over midnight."""
    start = dt.datetime(2025, 1, 1, 23, 10)
    times = [start, start + PAUSE, start + 2 * PAUSE, start + 3 * PAUSE + dt.timedelta(microseconds=1), start + WEEK]
    rows = [(i, "ann@x.io", t, "p", "ok", 10 ** i, ["email"]) for i, t in enumerate(times)]
    log = spark.createDataFrame(rows + rows[:2], "access_id long, user string, ts timestamp_ntz, data_product string, "
                                                 "outcome string, rows_accessed long, pii_fields_accessed array<string>")
    assert [r[3] for r in sorted(held_against(spark, log))] == [3, 1, 1]
