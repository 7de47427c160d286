"""Known answers on the two four-row samples of the sales and research feeds."""

from __future__ import annotations

import pytest
from goldleaf.plans import experiments, orders, sales
from tests.samples import sample_experiments, sample_orders


@pytest.fixture(scope="module")
def silver(spark):
    return orders.clean_orders(sample_orders(spark)).cache()


@pytest.fixture(scope="module")
def esilver(spark):
    return experiments.clean_experiments(sample_experiments(spark)).cache()


def test_sales_layers(spark, silver):
    assert sample_orders(spark).count() == 4
    assert silver.count() == 3
    gold = sales.daily_revenue(silver).collect()
    assert [(r.order_date, r.daily_revenue) for r in gold] == [("2025-01-01", 1325.0)]


def test_revenue_summary(silver):
    r = sales.revenue_summary(silver).first()
    assert (r.total_days, float(r.total_revenue), float(r.avg_daily_revenue)) == (1, 1325.0, 1325.0)


def test_leaderboard_and_shares(silver):
    board = [(r.product, float(r.total_revenue)) for r in sales.product_leaderboard(silver).collect()]
    assert board == [("Laptop", 1200.0), ("Keyboard", 75.0), ("Mouse", 50.0)]
    shares = {r.product: round(r.pct, 1) for r in sales.product_order_shares(silver).collect()}
    assert shares == {"Laptop": 33.3, "Mouse": 33.3, "Keyboard": 33.3}


def test_sales_summary(silver):
    r = sales.sales_summary(silver).first()
    assert (r.total_orders, r.unique_products, r.total_quantity, r.top_product) == (3, 3, 4, "Laptop")
    assert round(r.avg_order_value, 2) == 441.67
    assert round(r.avg_unit_price, 2) == 433.33
    assert (float(r.min_unit_price), float(r.max_unit_price)) == (25.0, 1200.0)


def test_research_layers(spark, esilver):
    assert esilver.count() == 4
    g = experiments.daily_experiment_metrics(esilver).first()
    assert (g.total_trials, g.successful_trials, g.success_rate, g.avg_duration_minutes) == (200, 150, 0.75, 44.25)
    c = experiments.daily_experiment_counts(sample_experiments(spark)).first()
    assert (c.total_trials, c.experiment_count, float(c.avg_duration_minutes)) == (200, 4, 44.25)


def test_weekly_rate_and_summary(esilver):
    w = experiments.weekly_success_rate(experiments.daily_experiment_metrics(esilver)).first()
    assert (w.iso_year, w.iso_week, w.avg_weekly_success_rate) == (2025, 1, 0.75)
    s = experiments.experiment_summary(esilver).first()
    assert (s.success_pct, s.successful, s.failed, s.min_duration, s.max_duration, s.avg_trials) == \
        (75.0, 3, 1, 35.0, 52.0, 50.0)


def test_rating_order(esilver):
    got = [(r.experiment_id, r.performance_rating) for r in experiments.rate_experiments(esilver).collect()]
    assert got == [("EXP001", "Excellent"), ("EXP002", "Good"), ("EXP004", "Good"),
                   ("EXP003", "Needs Improvement")]
