"""Generic operators on small frames built in the test."""

from __future__ import annotations

import datetime as dt
from goldleaf.operators.compare import compare_by_digest, compare_rows, compare_versions, differing_buckets
from goldleaf.operators.contracts import conform_to_contract
from goldleaf.operators.dedupe import dedupe_latest, first_per_group
from goldleaf.operators.schema import cast_columns
from goldleaf.plans import sales
from goldleaf.plans.orders import clean_orders
from goldleaf.sources.tables import query_tables
from tests.samples import order_drops


def test_cast_columns_try_cast_and_rename(spark):
    df = spark.createDataFrame([("1", "2.5", "x"), ("abc", None, "y")], "a string, b string, c string")
    out = cast_columns(df, {"a": "int", "b": "double"}, rename={"a": "n"}, keep_rest=True)
    assert out.columns == ["n", "b", "c"]
    assert [tuple(r) for r in out.collect()] == [(1, 2.5, "x"), (None, None, "y")]


def test_dedupe_latest_nulls_lowest_and_rest_breaks_ties(spark):
    df = spark.createDataFrame([("k", None, "a"), ("k", 1, "a"), ("k", 1, "b"), ("j", None, "z")],
                               "key string, t int, v string")
    got = {r.key: (r.t, r.v) for r in dedupe_latest(df, ["key"], ["t"]).collect()}
    assert got == {"k": (1, "b"), "j": (None, "z")}


def test_first_per_group(spark):
    df = spark.createDataFrame([("k", 2, 10), ("k", 1, 30), ("k", 1, 20)], "key string, t int, v int")
    assert first_per_group(df, ["key"], ["t", "v"], "v").first().v == 20


def test_compare_versions_and_rows(spark):
    old = spark.createDataFrame([("1", "a", None), ("2", "b", 1), ("3", "c", 1)], "k string, x string, y int")
    new = spark.createDataFrame([("1", "a", None), ("2", "b", 2), ("4", "d", 1)], "k string, x string, y int")
    got = {r.k: (r.change, r.changed_columns) for r in compare_versions(old, new, ["k"], ["x", "y"]).collect()}
    assert got == {"2": ("changed", ["y"]), "3": ("removed", []), "4": ("added", [])}
    rows = sorted((r.k, r.change) for r in compare_rows(old, new).collect())
    assert rows == [("2", "added"), ("2", "removed"), ("3", "removed"), ("4", "added")]


def test_conform_to_contract(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 2), 5, "extra")], "d date, n int, z string")
    contract = {"properties": {"d": {"type": "string", "format": "date"}, "n": {"type": "number"}}}
    out = conform_to_contract(df, contract)
    assert out.columns == ["d", "n"] and tuple(out.first()) == ("2025-01-02", 5.0)


def test_revenue_by_and_sql_over_views(spark):
    drops = order_drops(spark, [("1", "2025-01-01", "C1", "A", "2", "10", "EUR"),
                                ("2", "2025-01-01", "C1", "B", "1", "5", "usd")])
    silver = clean_orders(drops)
    assert [(r.currency, float(r.revenue)) for r in sales.revenue_by(silver, "currency").collect()] == \
        [("EUR", 20.0), ("USD", 5.0)]
    out = query_tables(spark, "SELECT count(*) AS n FROM s WHERE currency = 'USD'", s=silver)
    assert out.first().n == 1


def test_only_buckets_that_differ_are_compared(spark):
    old = spark.range(1000).selectExpr("id", "CASE WHEN id % 3 > 0 THEN id END AS x", "CASE WHEN id % 3 = 0 THEN id END AS y")
    # A value that moves to the next column changes the digest.
    new = old.where("id <> 7").selectExpr("id", "if(id = 8, null, x) AS x", "if(id = 8, x, y) AS y").unionByName(
        spark.sql("SELECT 2000L AS id, 1L AS x, 1L AS y")).repartition(5)
    got = sorted((r.id, r.change, r.changed_columns) for r in compare_by_digest(old, new, ["id"], ["x", "y"], 64).collect())
    assert got == [(7, "removed", []), (8, "changed", ["x", "y"]), (2000, "added", [])]
    assert 1 <= len(differing_buckets(old, new, ["id"], ["x", "y"], 64)) <= 3
    assert differing_buckets(old, old.repartition(3), ["id"], ["x", "y"], 64) == []
