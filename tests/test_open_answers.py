"""Queries whose exact rows are open: checked against what must hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from goldleaf.plans import experiments, history, orders


def _as_tuples(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_orders_silver_any(spark, data_root, folder):
    drops = orders.read_drops(spark, f"{data_root}/{folder}")
    got = orders.orders_silver_any_job(spark, f"{data_root}/{folder}")
    cols = got.columns
    cleaned = orders.typed_orders(orders.keyed_drops(drops))
    valid = cleaned.where(orders.is_valid(cleaned)).select(*[F.col(c).cast("double") if c == "unit_price" else c
                                                            for c in cols])
    options = _as_tuples(valid, cols)
    rows = [tuple(r[c] for c in cols) for r in got.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    assert all(r in options for r in rows)
    per_key = {}
    for r in cleaned.select("order_id", orders.is_valid(cleaned).alias("ok")).collect():
        per_key.setdefault(r.order_id, set()).add(bool(r.ok))
    keys = {r[0] for r in rows}
    assert not any(k in keys for k, oks in per_key.items() if oks == {False})
    uniform = valid.groupBy("order_id").agg(F.count_distinct(F.struct(*cols)).alias("v"),
                                            F.count(F.lit(1)).alias("n"))
    all_valid = cleaned.groupBy("order_id").agg(F.min(F.coalesce(orders.is_valid(cleaned), F.lit(False))).alias("all"))
    must = uniform.join(all_valid, "order_id").where("v = 1 AND all").select("order_id")
    assert {r.order_id for r in must.collect()} <= keys


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_experiments_silver_any(spark, data_root, folder):
    drops = experiments.read_drops(spark, f"{data_root}/{folder}")
    got = experiments.experiments_silver_any_job(spark, f"{data_root}/{folder}")
    cols = got.columns
    cleaned = experiments.typed_experiments(experiments.keyed_drops(drops))
    options = _as_tuples(cleaned.where(experiments.is_valid()), cols)
    rows = [tuple(r[c] for c in cols) for r in got.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    assert all(r in options for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_silver_accuracy_check(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = {r.column_name: r for r in history.silver_accuracy_check_job(spark, d).collect()}
    source = history.source_record(spark.read.parquet(f"{d}/source_orders.parquet"))
    sample = history.sample_by_key(source, "order_id", 0.1).collect()
    silver = {r.order_id: r for r in orders.clean_orders(orders.read_drops(spark, d)).collect()}
    for col in history.SOURCE_COMPARED:
        r = rows[col]
        assert r.sampled_keys == len(sample)
        assert r.present_in_silver == sum(s.order_id in silver for s in sample)
        assert r.matched == sum(s.order_id in silver and silver[s.order_id][col] == s[col] for s in sample)
