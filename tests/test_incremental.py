"""Incremental refresh against full rebuilds by SQL, month after month."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from goldleaf.plans import experiments, incremental, orders
from goldleaf.plans.experiments_sql import DAILY_EXPERIMENT_METRICS_SQL, EXPERIMENTS_SILVER_LATEST_SQL
from goldleaf.plans.ingest import RESEARCH, SALES
from goldleaf.plans.orders_sql import ORDERS_SILVER_LATEST_SQL
from goldleaf.plans.sales_sql import DAILY_REVENUE_SQL
from goldleaf.sources.storage import GateFailed, Layers
from tests.oracle import assert_same_rows
from tests.samples import order_drops

# Only files landed before this date are loaded.
UNTIL = "2025-04-01"
DOMAINS = {"sales": ("order_drops", ORDERS_SILVER_LATEST_SQL, DAILY_REVENUE_SQL, "order_date", "daily_revenue"),
           "research_ops": ("experiment_drops", EXPERIMENTS_SILVER_LATEST_SQL, DAILY_EXPERIMENT_METRICS_SQL,
                            "experiment_date", "total_trials")}


def by_day(rows, columns, day):
    out = {}
    for row in rows:
        row = dict(zip(columns, row))
        out.setdefault(row[day], set()).add(tuple(sorted((k, str(v)) for k, v in row.items())))
    return out


def expected_days(data_dir):
    """Days whose silver rows differ between full rebuilds after each month."""
    for domain, (table, silver_sql, gold_sql, day, figure) in DOMAINS.items():
        source = f"(FROM read_parquet('{data_dir}/{table}.parquet') WHERE landed_at < DATE '{UNTIL}')"
        published = {}
        for (month,) in duckdb.sql(f"SELECT DISTINCT CAST(date_trunc('month', landed_at) AS DATE) FROM {source} ORDER BY 1").fetchall():
            con = duckdb.connect()
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM {source} WHERE landed_at < DATE '{month}' + INTERVAL 1 MONTH")
            silver = con.sql(silver_sql)
            days = by_day(silver.fetchall(), silver.columns, day)
            gold = con.sql(gold_sql)
            figures = {row[gold.columns.index(day)]: row[gold.columns.index(figure)] for row in gold.fetchall()}
            if not days:
                continue
            for d in {*days, *published}:
                if days.get(d) != published.get(d):
                    value = round(float(figures.get(d.isoformat(), 0)), 2)
                    yield (domain, month, d, len(days.get(d, ())), *((value, None) if domain == "sales" else (None, value)))
            published = days


def test_changed_days_match_full_rebuilds(spark, data_root, tmp_path):
    data_dir, store = f"{data_root}/odd", Layers(spark, str(tmp_path))
    landed = {name: spark.read.parquet(f"{data_dir}/{name}.parquet").where(F.col("landed_at") < UNTIL)
              for name in ("order_drops", "experiment_drops")}
    incremental.refresh_months(store, landed["order_drops"], SALES, "sales")
    incremental.refresh_months(store, landed["experiment_drops"], RESEARCH, "research_ops")
    got = [(r.domain, r.month, r.activity_date, r.silver_rows, *[None if v is None else round(v, 2) for v in (r.daily_revenue, r.total_trials)])
           for r in store.read(incremental.CHANGED_DAYS).collect()]
    assert sorted(got, key=str) == sorted(expected_days(data_dir), key=str)
    for product, silver in ((SALES, orders.clean_orders(landed["order_drops"])),
                            (RESEARCH, experiments.clean_experiments(landed["experiment_drops"]))):
        kept = store.read(product.silver).select(*silver.columns)
        assert kept.exceptAll(silver).isEmpty() and silver.exceptAll(kept).isEmpty()
        gold = product.make_gold(silver)
        published = store.read(product.gold).withColumn(product.day, F.col(product.day).cast("string")).select(*gold.columns)
        assert_same_rows(published.toPandas(), gold.toPandas())


def files_by_day(store, table):
    out = {}
    for folder, _, names in os.walk(store.path(table)):
        out[os.path.basename(folder)] = {n for n in names if n.endswith(".parquet")}
    return {day: names for day, names in out.items() if "=" in day}


def land(spark, store, *rows):
    """Order rows made up for the test, appended to bronze and refreshed."""
    drops = order_drops(spark, list(rows))
    store.append(incremental.stamp_lineage(drops).drop("source_file"), SALES.bronze, partition_by=("_ingestion_date",))
    changed = incremental.refresh_days(store, SALES, dt.date(2025, 1, 1))
    return changed and {r.activity_date.day: (r.silver_rows, r.daily_revenue) for r in changed.collect()}


def order(key, day, price="10", landed=1, quantity="1"):
    return key, f"2025-01-{day:02}", "C1", "A", quantity, price, "EUR", f"f{landed}", dt.datetime(2025, 2, landed)


def test_only_touched_days_get_new_files(spark, tmp_path):
    store = Layers(spark, str(tmp_path))
    assert land(spark, store, order("1", 1), order("2", 2), order("3", 3, landed=2)) == {1: (1, 10), 2: (1, 10), 3: (1, 10)}
    before = {table: files_by_day(store, table) for table in (SALES.silver, SALES.gold)}
    # A correction moves order 2 to another day; an older copy of order 3 arrives late and changes nothing.
    assert land(spark, store, order("2", 4, landed=3), order("3", 9, landed=1, price="1")) == {2: (0, 0), 4: (1, 10)}
    for table, old in before.items():
        new = files_by_day(store, table)
        assert {d for d in new if new[d] != old.get(d)} == {"order_date=2025-01-02", "order_date=2025-01-04"}
    assert sorted(r.order_date.day for r in store.read(SALES.silver).collect()) == [1, 3, 4]


def test_published_files_are_read_again_only_for_rows_landed_no_earlier(spark, tmp_path):
    store = Layers(spark, str(tmp_path))
    land(spark, store, order("1", 1, landed=2))

    def waiting(row):
        store.append(incremental.stamp_lineage(order_drops(spark, [row])).drop("source_file"), SALES.bronze, partition_by=("_ingestion_date",))
        new, earlier = incremental.unpublished_rows(store, SALES)
        scans = "FileScan" in earlier._jdf.queryExecution().executedPlan().toString()
        return [r.order_id for r in new.orderBy("order_id").collect()], [r.order_id for r in earlier.collect()], scans

    assert waiting(order("2", 2, landed=3)) == (["2"], [], False)
    assert waiting(order("3", 3, landed=1)) == (["2", "3"], ["1"], True)


def test_rows_of_a_run_that_published_nothing_are_taken_up_later(spark, tmp_path):
    store = Layers(spark, str(tmp_path))
    land(spark, store, order("1", 1))
    # The only order becomes invalid, so no silver row would be left.
    assert land(spark, store, order("1", 1, landed=2, quantity="0")) is None
    assert store.read(SALES.silver).count() == 1
    assert land(spark, store, order("2", 2, landed=3)) == {1: (0, 0), 2: (1, 10)}


def test_failed_gate_leaves_tables_as_they_were(spark, tmp_path, monkeypatch):
    store = Layers(spark, str(tmp_path))
    land(spark, store, order("1", 1))
    strict = {"cheap": F.col("daily_revenue") < 100}
    product = incremental.Product(**{**SALES.__dict__, "gold_rules": lambda: strict})
    store.append(incremental.stamp_lineage(order_drops(spark, [order("2", 1, price="500", landed=2)])).drop("source_file"),
                 SALES.bronze, partition_by=("_ingestion_date",))
    with pytest.raises(GateFailed):
        incremental.refresh_days(store, product, dt.date(2025, 1, 1))
    assert store.read(SALES.silver).count() == 1
    assert orders.clean_orders(incremental.bronze_as_drops(store.read(SALES.bronze))).count() == 2
