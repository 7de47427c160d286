"""Jobs that publish into tables which outlive them."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import duckdb
import pytest
from pyspark.sql import functions as F

from goldleaf.plans import customers, ingest, orders
from goldleaf.plans.experiments_sql import DAILY_EXPERIMENT_METRICS_SQL, EXPERIMENTS_SILVER_LATEST_SQL
from goldleaf.plans.ingest import SALES
from goldleaf.plans.orders_sql import ORDERS_SILVER_LATEST_SQL
from goldleaf.plans.sales_sql import DAILY_REVENUE_SQL
from goldleaf.sources.storage import GateFailed, Layers
from tests.samples import order_drops

DOMAINS = {"sales": ("order_drops", ORDERS_SILVER_LATEST_SQL, DAILY_REVENUE_SQL),
           "research_ops": ("experiment_drops", EXPERIMENTS_SILVER_LATEST_SQL, DAILY_EXPERIMENT_METRICS_SQL)}


def expected_history(data_dir):
    """Every run's writes, counted by SQL over the rows landed until the end of its month."""
    for domain, (table, silver, gold) in DOMAINS.items():
        source = f"read_parquet('{data_dir}/{table}.parquet')"
        months = duckdb.sql(f"SELECT CAST(date_trunc('month', landed_at) AS DATE) m, count(*) FROM {source} "
                            "GROUP BY 1 ORDER BY 1").fetchall()
        total = published = 0
        for version, (month, landed) in enumerate(months):
            total += landed
            yield domain, "bronze", version, month, "Append", landed, total
            con = duckdb.connect()
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM {source} "
                        f"WHERE landed_at < DATE '{month}' + INTERVAL 1 MONTH")
            rows = [con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0] for sql in (silver, gold)]
            if rows[0]:
                for layer, n in zip(("silver", "gold"), rows):
                    yield domain, layer, published, month, "Overwrite", n, n
                published += 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_monthly_runs_share_their_tables(spark, data_root, folder, tmp_path):
    store = Layers(spark, str(tmp_path))
    got = ingest.product_table_history_job(spark, f"{data_root}/{folder}", store)
    assert sorted(map(tuple, got.collect())) == sorted(expected_history(f"{data_root}/{folder}"))
    assert Layers(spark, str(tmp_path)).read("gold/sales/daily_revenue").count() > 0


def same_rows(got, expected):
    got = got.select(*expected.columns)
    return got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_a_month_settles_only_the_keys_that_landed_in_it(spark, tmp_path):
    def order(key, month, quantity="1", day=1):
        # Orders made up for the test.
        return key, "2025-01-01", "C1", "A", quantity, "10", "EUR", f"f{month}-{day}", dt.datetime(2025, month, day)

    landed = order_drops(spark, [
        order("1", 1, "0"),  # No valid order yet, so this month publishes nothing.
        order("1", 2), order("2", 2), order("3", 2, "x"), order(None, 2),
        order("2", 3, "0"), order(" 3", 3), order("3", 3, "5", day=2), order(None, 3), order("4", 3)])
    seen = []

    def survivors(rows):
        seen.append(rows.count())
        return SALES.survivors(rows)

    store = Layers(spark, str(tmp_path))
    ingest.refresh_by_month(store, landed, replace(SALES, survivors=survivors))
    assert seen == [1, 5, 5]
    assert same_rows(store.read(SALES.silver), orders.clean_orders(landed))
    assert same_rows(store.read(SALES.quarantine), orders.order_rejects(landed))
    # The same rows once more, older than what is stored by now.
    ingest.refresh_by_month(store, landed, SALES)
    assert same_rows(store.read(SALES.silver), orders.clean_orders(landed))
    assert same_rows(store.read(SALES.quarantine), orders.order_rejects(landed.unionAll(landed)))


def changes(spark, *rows):
    """Change records of customers made up for the test: id, region and day of the update."""
    return spark.createDataFrame(
        [(key, "Ann Example", f"{key}@example.com", None, region, dt.date(2024, 1, 1), dt.datetime(2025, 1, day))
         for key, region, day in rows],
        "customer_id string, customer_name string, customer_email string, customer_phone string, region string, "
        "signup_date date, updated_at timestamp_ntz")


def no_orders(spark):
    return spark.createDataFrame([], "customer_id string, quantity int, unit_price decimal(10,2)")


@pytest.mark.parametrize("newest_first", [False, True])
def test_profiles_merge_in_any_order(spark, tmp_path, newest_first):
    store = Layers(spark, str(tmp_path))
    batches = [changes(spark, ("c1", "north", 1), ("c2", "north", 1)), changes(spark, (" C1", "south", 2), ("c3", None, 2))]
    for batch in reversed(batches) if newest_first else batches:
        gold = customers.refresh_customers(store, batch, no_orders(spark))
    current = store.read(customers.PROFILES).select("customer_id", "region").collect()
    assert sorted(map(tuple, current)) == [("C1", "south"), ("C2", "north"), ("C3", None)]
    assert store.read("bronze/sales/customer_profiles").count() == 4
    assert gold.agg(F.count("*"), F.sum("total_orders")).first() == (3, 0)


def test_failed_customer_gate_keeps_what_was_published(spark, tmp_path):
    store = Layers(spark, str(tmp_path))
    with pytest.raises(GateFailed):
        customers.refresh_customers(store, changes(spark), no_orders(spark))
    customers.refresh_customers(store, changes(spark, ("c1", "north", 1)), no_orders(spark))
    with pytest.raises(GateFailed):
        customers.refresh_customers(store, changes(spark, (None, "west", 3), ("c1", "west", 3)), no_orders(spark))
    assert [r["region"] for r in store.read(customers.PROFILES).collect()] == ["north"]
    assert [r["region"] for r in store.read(customers.CUSTOMER_GOLD).collect()] == ["north"]
