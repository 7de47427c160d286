"""Erasure from all layers; the people in these tables are made up."""

from __future__ import annotations

import datetime as dt
import hashlib

import duckdb

from goldleaf.plans import customers, erasure, orders
from goldleaf.sources.storage import Layers, list_files
from tests.samples import order_drops

REQUEST_SCHEMA = "request_id long, customer_id string, customer_id_sha256 string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_log(data_dir):
    """Rows of every requested person in each layer, counted over plain Python lists."""
    def read(table, columns):
        return duckdb.sql(f"SELECT {columns} FROM '{data_dir}/{table}.parquet'").fetchall()

    def key(text):
        return digest(text.strip(" ").upper()) if text and text.strip(" ") else None

    profiles = [key(r[0]) for r in read("customer_profiles", "customer_id")]
    drops = [key(r[0]) for r in read("order_drops", "customer_id")]
    known = set(profiles)
    for request, clear, hashed in read("erasure_requests", "request_id, customer_id, customer_id_sha256"):
        who = key(clear) or hashed
        yield request, "customers_bronze", profiles.count(who) if who else 0
        yield request, "customers_silver", int(who in known and who is not None)
        yield request, "customers_gold", int(who in known and who is not None)
        yield request, "orders_bronze", drops.count(who) if who else 0


def test_log_counts_and_nobody_is_left(spark, data_root, tmp_path):
    data_dir, store = f"{data_root}/odd", Layers(spark, str(tmp_path))
    log = [tuple(r) for r in erasure.erase_all_layers_job(spark, data_dir, store).collect()]
    assert sorted(r for r in log if r[1] != "orders_silver") == sorted(expected_log(data_dir))
    requests = spark.read.parquet(f"{data_dir}/erasure_requests.parquet")
    people = erasure.people_asked_for(requests)
    silver = orders.clean_orders(orders.read_drops(spark, data_dir)).withColumn("person", erasure.person("customer_id"))
    held = {r.person: r["count"] for r in silver.groupBy("person").count().collect() if r.person}
    assert sorted(r for r in log if r[1] == "orders_silver") == sorted(
        (r.request_id, "orders_silver", held.get(r.person, 0)) for r in people.collect())
    assert erasure.people_in_files(store, people).isEmpty()
    left = silver.join(people, "person", "left_anti").drop("person")
    assert store.read(erasure.ORDERS_SILVER).select(left.columns).exceptAll(left).isEmpty()
    assert store.read(erasure.ORDERS_SILVER).count() == left.count()


def test_folders_without_erased_people_keep_their_files(spark, tmp_path):
    store = Layers(spark, str(tmp_path))
    names = [f"C{k}" for k in range(40)]
    drops = order_drops(spark, [(str(k), "2025-01-01", name, "A", "1", "10", "EUR") for k, name in enumerate([*names, None])])
    erasure.build_order_layers(store, drops)
    before = {f for t in (erasure.ORDERS_BRONZE, erasure.ORDERS_SILVER) for f in list_files(spark, store.path(t)) if f.endswith(".parquet")}
    requests = spark.createDataFrame([(1, " c7", None), (2, None, digest("C7")), (3, " ", None), (4, "C99", None)], REQUEST_SCHEMA)
    log = {(r.request_id, r.table_name): r.rows_deleted for r in erasure.erase_requested(store, requests, drops).collect()}
    assert len(log) == 20 and {k for k, n in log.items() if n} == {(r, t) for r in (1, 2) for t in ("orders_bronze", "orders_silver")}
    after = {f for t in (erasure.ORDERS_BRONZE, erasure.ORDERS_SILVER) for f in list_files(spark, store.path(t)) if f.endswith(".parquet")}
    assert {f for f in before if f"={'p' + digest('C7')[0]}/" not in f} <= after
    assert store.read(erasure.ORDERS_BRONZE).count() == 40
    assert [tuple(r) for r in store.read("audit/landing_files_with_people").select("rows").collect()] == [(1,)]


def test_people_are_sent_to_the_rows_not_the_rows_shuffled(spark, tmp_path):
    people = spark.createDataFrame([("a",), ("a",), (None,)], "person string")
    listed = erasure.list_people(Layers(spark, str(tmp_path)), people)
    rows = spark.range(100).selectExpr("cast(id as string) AS person")
    plan = rows.join(listed.rows, "person", "left_semi")._jdf.queryExecution().executedPlan().toString()
    assert listed.count == 1 and "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
