"""Edge cases of cleaning, gates, storage, time zones and privacy."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from goldleaf.functions.timezones import local_to_utc
from goldleaf.operators.contracts import contract_violations
from goldleaf.operators.schema import SchemaRefused, check_evolution, evolve_schema
from goldleaf.plans import access, experiments, orders, quality, sales
from goldleaf.sources.storage import GateFailed, Layers, new_workspace
from tests.samples import experiment_drops, order_drops

T1 = dt.datetime(2025, 1, 2, 1, 0)
T2 = dt.datetime(2025, 1, 3, 1, 0)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_same_time_survivor_ignores_partitioning(spark):
    drops = order_drops(spark, [
        ("7", "2025-01-01", "C1", "A", "1", "10", "EUR", "f1.csv", T1),
        ("7", "2025-01-01", "C1", "B", "1", "10", "EUR", "f1.csv", T1),
        ("7", "2025-01-01", "C1", "A", "2", "10", "EUR", "f1.csv", T1),
    ])
    results = {tuple(orders.clean_orders(drops.repartition(n)).first()) for n in (1, 3, 7)}
    assert len(results) == 1
    assert next(iter(results))[3] == "B"


def test_ids_standardized_before_dedupe(spark):
    drops = experiment_drops(spark, [(" exp9", "2025-01-01", "5", "true", "10", "r1"),
                                     ("EXP9", "2025-01-01", "6", "true", "10", "R1")])
    out = experiments.clean_experiments(drops).collect()
    assert len(out) == 1 and out[0].experiment_id == "EXP9" and out[0].researcher_id == "R1"


def test_invalid_newer_copy_removes_key(spark):
    drops = order_drops(spark, [("1", "2025-01-01", "C1", "A", "2", "10", "EUR", "f1.csv", T1),
                                ("1", "2025-01-01", "C1", "A", "0", "10", "EUR", "f2.csv", T2)])
    assert orders.clean_orders(drops).count() == 0
    rej = orders.order_rejects(drops).collect()
    assert [(r.order_id, r.reasons) for r in rej] == [("1", ["bad_quantity"])]


@pytest.mark.parametrize("quantity,price,kept", [
    ("0.5", "10", False), ("1", "-0.001", False), ("1", "0", True), ("1", "NaN", False), ("1", None, False),
    ("abc", "1", False), ("1", "1,299.00", False), ("1", "12.345", False), ("3", "12.34", True)])
def test_validation_rules(spark, quantity, price, kept):
    drops = order_drops(spark, [("1", "2025-01-01", "C1", "A", quantity, price, "EUR")])
    assert (orders.clean_orders(drops).count() == 1) == kept


def test_impossible_date_is_rejected_without_error(spark):
    drops = order_drops(spark, [("1", "2025-02-30", "C1", "A", "1", "1", "EUR"),
                                ("2", "2025/01/02", "C1", "A", "1", "1", "EUR"),
                                ("3", "2025-01-02", "C1", "A", "1", "1", "EUR")])
    assert [r.order_id for r in orders.clean_orders(drops).collect()] == ["3"]


def test_two_currencies_one_day(spark):
    drops = order_drops(spark, [("1", "2025-01-01", "C1", "A", "1", "10", "EUR"),
                                ("2", "2025-01-01", "C1", "A", "1", "5", " usd")])
    silver = orders.clean_orders(drops)
    assert rows(sales.daily_revenue(silver), "order_date", "daily_revenue") == [("2025-01-01", 15.0)]
    assert rows(sales.revenue_by_currency_daily(silver), "currency") == [("EUR",), ("USD",)]


def test_success_rate_by_trials_and_percent_by_experiments(spark):
    drops = experiment_drops(spark, [("E1", "2025-01-01", "90", "yes", "10", "R1"),
                                     ("E2", "2025-01-01", "10", "no", "10", "R1")])
    silver = experiments.clean_experiments(drops)
    assert experiments.daily_experiment_metrics(silver).first().success_rate == 0.9
    assert experiments.experiment_summary(silver).first().success_pct == 50.0


def test_iso_weeks_of_different_years(spark):
    gold = spark.createDataFrame([("2024-01-03", 0.5), ("2024-12-30", 1.0)], "experiment_date string, success_rate double")
    assert rows(experiments.weekly_success_rate(gold), "iso_year", "iso_week") == [(2024, 1), (2025, 1)]
    assert experiments.weekly_success_rate(gold, by_year=False).count() == 1


def test_shares_keep_their_labels(spark):
    drops = experiment_drops(spark, [(f"E{i}", "2025-01-01", "1", "false" if i < 3 else "true", "1", "R")
                                     for i in range(4)])
    got = {r.success: r.experiment_count for r in experiments.success_shares(experiments.clean_experiments(drops)).collect()}
    assert got == {False: 3, True: 1}


def test_rating_edges(spark):
    drops = experiment_drops(spark, [("E1", "2025-01-01", "1", "true", "45", "R"),
                                     ("E2", "2025-01-01", "1", None, "10", "R")])
    got = {r.experiment_id: r.performance_rating
           for r in experiments.rate_experiments(experiments.clean_experiments(drops)).collect()}
    assert got == {"E1": "Good", "E2": "Needs Improvement"}


def test_due_times_across_clock_changes(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 30),), (dt.date(2025, 10, 26),)], "d date")
    got = [r.u for r in df.select(local_to_utc(F.col("d"), F.lit("02:00"), F.lit("Europe/Brussels")).alias("u"))
           .orderBy("u").collect()]
    assert got == [dt.datetime(2025, 3, 30, 1, 0), dt.datetime(2025, 10, 26, 0, 0)]


def test_first_pii_access_is_first_time_not_volume(spark):
    log = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 6, 10, 0), "a@x.io", "p", "SELECT", 10 ** 6, "q", "1.1.1.1", ["email"], "why", "ok")],
        "access_id long, ts timestamp_ntz, user string, data_product string, action string, rows_accessed long, "
        "query string, ip_address string, pii_fields_accessed array<string>, business_justification string, "
        "outcome string")
    assert [r.alert for r in access.pii_access_alerts(log).collect()] == ["first_time"]


def test_added_column_is_compatible_but_flagged(spark):
    old = spark.createDataFrame([("a",)], "x string")
    new = spark.createDataFrame([("b", "n")], "x string, notes string")
    combined = evolve_schema(old, new)
    assert rows(combined, "x", "notes") == [("a", None), ("b", "n")]
    with pytest.raises(SchemaRefused):
        check_evolution(new.schema, old.schema)
    contract = {"required": ["x"], "properties": {"x": {"type": "string"}}, "additionalProperties": False}
    flagged = contract_violations(new, contract, ["x"]).collect()
    assert [(r.field, r.keyword) for r in flagged] == [("notes", "additionalProperties")]


def test_failed_gate_keeps_previous_table(spark):
    store = Layers(spark, new_workspace(spark, "gate-test"))
    good = order_drops(spark, [("1", "2025-01-01", "C1", "A", "1", "10", "EUR")])
    store.replace(orders.clean_orders(good), "silver", rules=orders.silver_rules(), min_rows=1)
    bad = order_drops(spark, [("1", "bad", "C1", "A", "0", "10", "EUR")])
    with pytest.raises(GateFailed):
        store.replace(orders.clean_orders(bad), "silver", rules=orders.silver_rules(), min_rows=1)
    assert rows(store.read("silver"), "order_id") == [("1",)]
    assert store.history("silver").count() == 1


def test_gate_report_counts_nan_and_keyless_rows(spark):
    drops = order_drops(spark, [(None, "2025-01-01", "C1", "A", "1", "NaN", "EUR"),
                                ("2", "x", "C1", "A", "-1", "1", "EUR")])
    got = {r.rule: (r.rows_checked, r.rows_failed) for r in quality.orders_gate_report(drops).collect()}
    assert got["not_null_order_id"] == (2, 1) and got["price_non_negative"] == (2, 1)
    assert got["quantity_positive"] == (2, 1) and got["not_null_order_date"] == (2, 1)
    assert got["min_rows"] == (1, 0)


def test_appends_may_add_columns(spark):
    store = Layers(spark, new_workspace(spark, "evolve-test"))
    store.append(spark.createDataFrame([("a", dt.date(2025, 1, 1))], "x string, d date"), "t", partition_by=("d",))
    store.append(spark.createDataFrame([("b", "n", dt.date(2025, 4, 1))], "x string, notes string, d date"), "t",
                 partition_by=("d",))
    got = sorted((r.x, r.notes, r.d) for r in store.read("t", evolved=True).collect())
    assert got == [("a", None, dt.date(2025, 1, 1)), ("b", "n", dt.date(2025, 4, 1))]
    with pytest.raises(SchemaRefused):
        store.append(spark.createDataFrame([(1, dt.date(2025, 5, 1))], "x int, d date"), "t", partition_by=("d",))
    assert [r.version for r in store.history("t").orderBy("version").collect()] == [0, 1]
