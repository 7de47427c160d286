"""Small landing tables built in the tests (invented rows, not real data)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

ORDER_DROP_SCHEMA = ("order_id string, order_date string, customer_id string, product string, quantity string, "
                     "unit_price string, currency string, source_file string, landed_at timestamp_ntz")
EXPERIMENT_DROP_SCHEMA = ("experiment_id string, experiment_date string, trial_count string, success string, "
                          "duration_minutes string, researcher_id string, notes string, source_file string, "
                          "landed_at timestamp_ntz")
PROFILE_SCHEMA = ("customer_id string, customer_name string, customer_email string, customer_phone string, "
                  "region string, signup_date date, updated_at timestamp_ntz")

LANDED = dt.datetime(2025, 1, 2, 1, 0)
FILE = "landing/sales/orders/orders_2025-01-01.csv"
EFILE = "landing/research_ops/experiments/experiments_2025-01-01.csv"


def order_drops(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (order_id, order_date, customer_id, product, quantity, unit_price, currency[, file[, landed]])."""
    full = [tuple(r) + ((FILE, LANDED)[len(r) - 7:] if len(r) < 9 else ()) for r in rows]
    return spark.createDataFrame(full, ORDER_DROP_SCHEMA)


def experiment_drops(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (id, date, trials, success, duration, researcher[, notes[, file[, landed]]])."""
    full = [tuple(r) + ((None, EFILE, LANDED)[len(r) - 6:] if len(r) < 9 else ()) for r in rows]
    return spark.createDataFrame(full, EXPERIMENT_DROP_SCHEMA)


def sample_orders(spark: SparkSession) -> DataFrame:
    """Four order rows of one day; the last repeats the third exactly."""
    return order_drops(spark, [
        ("1001", "2025-01-01", "C001", "Laptop", "1", "1200", "EUR"),
        ("1002", "2025-01-01", "C002", "Mouse", "2", "25", "EUR"),
        ("1003", "2025-01-01", "C001", "Keyboard", "1", "75", "EUR"),
        ("1003", "2025-01-01", "C001", "Keyboard", "1", "75", "EUR"),
    ])


def sample_experiments(spark: SparkSession) -> DataFrame:
    """Four distinct experiments of one day."""
    return experiment_drops(spark, [
        ("EXP001", "2025-01-01", "50", "true", "42", "R001"),
        ("EXP002", "2025-01-01", "50", "true", "48", "R002"),
        ("EXP003", "2025-01-01", "50", "false", "35", "R001"),
        ("EXP004", "2025-01-01", "50", "true", "52", "R003"),
    ])
