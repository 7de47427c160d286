"""Approximate aggregates stay within their stated error bounds of the exact answer."""

from __future__ import annotations

import pytest

from goldleaf.plans import access, orders_sql, sales
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_customers_within_five_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.order_date: r.customers for r in sales.approx_daily_customers_job(spark, d).collect()}
    exact = duck(d, "WITH " + orders_sql.ORDERS_SILVER_CTE +
                 " SELECT order_date, count(DISTINCT customer_id) AS n FROM silver GROUP BY 1")
    want = {r.order_date.date(): r.n for r in exact.itertuples()}
    assert set(got) == set(want)
    for day, n in want.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_ips_within_five_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {(r.data_product, r.month): r.ips for r in access.approx_distinct_ips_job(spark, d).collect()}
    exact = duck(d, "SELECT data_product, CAST(date_trunc('month', ts) AS DATE) AS m, count(DISTINCT ip_address) AS n "
                    "FROM access_log GROUP BY 1, 2")
    want = {(r.data_product, r.m.date()): r.n for r in exact.itertuples()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_quantiles_rank_within_one_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    silver = sales.silver_of(spark, d)
    prices = {}
    for r in silver.select("currency", "unit_price").collect():
        prices.setdefault(r.currency, []).append(r.unit_price)
    for r in sales.approx_price_quantiles_job(spark, d).collect():
        values = sorted(prices[r.currency])
        n = len(values)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_users_bounds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.user: r.events for r in access.approx_heavy_users_job(spark, d).collect()}
    exact = duck(d, 'WITH ev AS (SELECT * FROM access_log QUALIFY row_number() OVER (PARTITION BY access_id) = 1) '
                    'SELECT "user", count(*) AS n FROM ev GROUP BY 1')
    total = int(exact.n.sum())
    for r in exact.itertuples():
        if r.n >= 0.01 * total:
            assert r.user in got and abs(got[r.user] - r.n) <= 0.005 * total
        if r.n < 0.005 * total:
            assert r.user not in got
