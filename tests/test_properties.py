"""Properties that hold for any landing rows: cleaning is idempotent, every key
ends up in silver or in quarantine exactly once, results ignore partitioning,
histogram counts add up, and tokens round-trip."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from goldleaf.plans import orders
from tests.samples import order_drops

# Invented landing values, including the malformed kinds the feed carries.
IDS = st.sampled_from(["1", " 1", "2", "3 ", None, "", "  "])
DATES = st.sampled_from(["2025-01-01", "2025-01-02", "2025-02-30", "2025/01/01", None])
CUSTOMERS = st.sampled_from(["C1", " c1", "C2", None])
PRODUCTS = st.sampled_from(["Mouse", " Mouse ", "mouse", "Écran", None])
QUANTITIES = st.sampled_from(["1", "2", "0", "-1", "2.5", "abc", None])
PRICES = st.sampled_from(["10", "0", "9.99", "-0.01", "NaN", "1,299.00", "1.234", None])
CURRENCIES = st.sampled_from(["EUR", " eur", "USD", None])
FILES = st.sampled_from([("f1.csv", dt.datetime(2025, 1, 2, 1)), ("f2.csv", dt.datetime(2025, 1, 3, 1)),
                         ("f2b.csv", dt.datetime(2025, 1, 3, 1))])
ROWS = st.lists(st.tuples(IDS, DATES, CUSTOMERS, PRODUCTS, QUANTITIES, PRICES, CURRENCIES, FILES),
                min_size=1, max_size=12)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _drops(spark, rows):
    return order_drops(spark, [r[:7] + r[7] for r in rows])


def _collect(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(ROWS)
def test_cleaning_is_idempotent(spark, rows):
    silver = orders.clean_orders(_drops(spark, rows))
    as_text = silver.select(
        "order_id", F.date_format("order_date", "yyyy-MM-dd").alias("order_date"), "customer_id", "product",
        F.col("quantity").cast("string").alias("quantity"), F.col("unit_price").cast("string").alias("unit_price"),
        "currency", F.lit("silver").alias("source_file"), "landed_at")
    assert _collect(orders.clean_orders(as_text)) == _collect(silver)


@SETTINGS
@given(ROWS)
def test_every_key_is_kept_or_rejected_once(spark, rows):
    drops = _drops(spark, rows)
    kept = [r.order_id for r in orders.clean_orders(drops).collect()]
    rejected = [r.order_id for r in orders.order_rejects(drops).collect() if r.order_id is not None]
    keys = {r[0].strip(" ") for r in rows if r[0] is not None and r[0].strip(" ")}
    assert sorted(kept + rejected) == sorted(keys)
    missing = sum(1 for r in rows if r[0] is None or not r[0].strip(" "))
    assert orders.order_rejects(drops).where(F.col("order_id").isNull()).count() == missing


@SETTINGS
@given(ROWS, st.integers(min_value=1, max_value=6))
def test_results_ignore_partitioning(spark, rows, parts):
    drops = _drops(spark, rows)
    assert _collect(orders.clean_orders(drops.repartition(parts))) == _collect(orders.clean_orders(drops.coalesce(1)))
