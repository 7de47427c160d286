"""Differences from the source system and the accuracy estimated from them."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from goldleaf.plans import history, orders, sales


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_differences_and_accuracy(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    silver = {r.order_id: r for r in orders.clean_orders(orders.read_drops(spark, data_dir)).collect()}
    source = {r.order_id: r for r in history.source_record(spark.read.parquet(f"{data_dir}/source_orders.parquet")).collect()}

    def clean(column, value):
        if value is None or column not in ("customer_id", "currency", "product"):
            return value
        return value.strip(" ") if column == "product" else value.strip(" ").upper()

    want = {}
    for key in silver.keys() | source.keys():
        if key not in silver or key not in source:
            want[key] = ("unknown" if key in silver else "missing", [])
        elif changed := [c for c in history.SOURCE_COMPARED if silver[key][c] != clean(c, source[key][c])]:
            want[key] = ("changed", changed)
    got = {r.order_id: (r.difference, r.changed_columns) for r in history.orders_source_differences_job(spark, data_dir).collect()}
    assert got == want
    daily = sales.orders_source_reconciliation_job(spark, data_dir).agg(F.sum("missing_orders"), F.sum("unknown_orders")).first()
    assert list(daily) == [sum(d == kind for d, _ in want.values()) for kind in ("missing", "unknown")]

    for row in history.accuracy_by_product_job(spark, data_dir).collect():
        own = sorted((k for k, r in silver.items() if r["product"] == row["product"]), key=lambda k: hashlib.sha256(k.encode()).hexdigest())
        sample = own[:1000]
        assert (row.orders, row.sampled, row.matching) == (len(own), len(sample), sum(k not in want for k in sample))


def test_bounds_cover_the_full_comparison(spark):
    """Made-up orders, of which every 25th is wrong; the sample is a tenth of them."""
    silver = spark.range(10_000).select(F.col("id").cast("string").alias("order_id"), F.lit(None).cast("string").alias("product"))
    wrong = silver.where(F.col("order_id") % 25 == 0)
    row = history.accuracy_by_product(silver, wrong).first()
    assert (row.orders, row.sampled) == (10_000, 1000) and row.low < 0.96 < row.high < 1 and row.below_target
    n, p, z = 1000, row.matching / 1000, 1.96
    half = z * math.sqrt(p * (1 - p) / n + z * z / 4 / n / n)
    assert row.low == pytest.approx((p + z * z / 2 / n - half) / (1 + z * z / n))
