"""Physical plans: no Python evaluation in batch jobs, filters reach the scan,
keyed work is pre-aggregated, and top-k per group is cut before the shuffle."""

from __future__ import annotations

import datetime as dt

import pytest

from goldleaf.plans import customers, experiments, history, orders, quality, sales


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [sales.daily_revenue, sales.product_leaderboard, sales.period_revenue, experiments.daily_experiment_metrics]


@pytest.mark.parametrize("fn", BATCH_JOBS, ids=lambda f: f.__name__)
def test_no_python_in_batch_plans(spark, data_root, fn):
    d = f"{data_root}/sf0.001"
    silver = (experiments.silver_of(spark, d) if fn is experiments.daily_experiment_metrics
              else sales.silver_of(spark, d))
    plan = plan_of(fn(silver))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_key_filter_pushed_to_scan(spark, data_root):
    plan = plan_of(sales.daily_revenue(sales.silver_of(spark, f"{data_root}/sf0.001")))
    assert "PushedFilters: [IsNotNull(order_id)]" in plan


def test_dedupe_limits_each_key_before_shuffle(spark, data_root):
    plan = plan_of(orders.clean_orders(orders.read_drops(spark, f"{data_root}/sf0.001")))
    # One group limit above the shuffle and one below it, inside the map tasks.
    assert plan.count("WindowGroupLimit") >= 2
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_regional_revenue_aggregates_orders_before_the_lookup(spark, data_root):
    d = f"{data_root}/sf0.001"
    df = customers.revenue_by_region(sales.silver_of(spark, d), customers.read_profiles(spark, d))
    phys = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = phys.index("Join LeftOuter")
    assert "Aggregate [customer_id" in phys[join_at:]


def test_top_k_per_group_is_limited_early(spark, data_root):
    d = f"{data_root}/sf0.001"
    df = customers.top_customers_by_region(sales.silver_of(spark, d), customers.read_profiles(spark, d))
    assert "WindowGroupLimit" in plan_of(df)


def test_as_of_filter_reaches_scan(spark, data_root):
    plan = plan_of(orders.orders_as_of(orders.read_drops(spark, f"{data_root}/sf0.001"), dt.datetime(2025, 4, 1)))
    assert "LessThanOrEqual(landed_at" in plan


def test_whole_rows_are_sorted_only_after_they_are_dealt_out(spark, data_root):
    """Otherwise one task sorts all rows of its part of a file, however many these are."""
    drops = orders.read_drops(spark, f"{data_root}/sf0.001")
    for df in (orders.clean_orders(drops), quality.column_profile(drops), quality.drop_file_stats(drops), quality.duplicate_keys(drops)):
        plan = plan_of(df)
        # The scan feeds a shuffle before anything sorts or aggregates.
        assert "REBALANCE" in plan[max(plan.rfind("Sort ["), plan.rfind("Aggregate(")):]
