"""Sales orders: landing rows to one typed, valid row per order id (silver).

The key is the order id with surrounding spaces removed.  The survivor of a
key is the copy landed last; equal landing times go to the copy greatest in
its raw text fields, nulls lowest, so the choice never depends on partitioning.
Validation happens after the choice: an invalid newer copy removes the key,
and the key is quarantined with every rule its survivor breaks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions import parse
from goldleaf.functions.timezones import ntz_literal
from goldleaf.operators.dedupe import dedupe_any, dedupe_latest
from goldleaf.sources.storage import Layers, new_workspace
from goldleaf.sources.tables import read_source

RAW_FIELDS = ["order_date", "customer_id", "product", "quantity", "unit_price", "currency"]
SILVER_COLUMNS = ["order_id", "order_date", "customer_id", "product", "quantity", "unit_price",
                  "currency", "landed_at"]

def silver_rules() -> dict:
    """Rules every silver row meets; also the gate before silver is published."""
    return {
        "not_null_order_id": F.col("order_id").isNotNull(),
        "not_null_order_date": F.col("order_date").isNotNull(),
        "quantity_positive": F.col("quantity").isNotNull() & (F.col("quantity") > 0),
        "price_non_negative": F.col("unit_price").isNotNull() & (F.col("unit_price") >= 0),
    }


def keyed_drops(drops: DataFrame) -> DataFrame:
    """Landing rows with the trimmed key; rows without a key are left out."""
    return (drops.where(F.col("order_id").isNotNull())
            .withColumn("order_id", F.trim("order_id")).where(parse.present(F.col("order_id"))))


def order_survivors(drops: DataFrame) -> DataFrame:
    """The surviving raw copy per key: latest landed, raw-text tie-break."""
    keyed = keyed_drops(drops).select("order_id", *RAW_FIELDS, "source_file", "landed_at")
    return dedupe_latest(keyed, ["order_id"], ["landed_at", "source_file", *RAW_FIELDS])


def typed_orders(raw: DataFrame, keep: tuple[str, ...] = ("landed_at",)) -> DataFrame:
    """Parse and clean raw order text; invalid values become null.  Columns in
    ``keep`` that the input has are carried along unchanged."""
    return raw.select(
        "order_id",
        parse.iso_date("order_date").alias("order_date"),
        parse.std_key("customer_id").alias("customer_id"),
        F.trim("product").alias("product"),
        parse.integer("quantity").alias("quantity"),
        parse.price("unit_price").alias("unit_price"),
        parse.std_key("currency").alias("currency"),
        *[c for c in keep if c in raw.columns],
    )


def is_valid(df: DataFrame) -> Column:
    return (F.col("order_date").isNotNull() & (F.col("quantity") > 0)
            & F.col("unit_price").isNotNull())


def valid_orders(survivors: DataFrame) -> DataFrame:
    """Silver rows of surviving copies."""
    typed = typed_orders(survivors)
    return typed.where(is_valid(typed)).select(*SILVER_COLUMNS)


def clean_orders(drops: DataFrame) -> DataFrame:
    """Silver orders, latest-landed variant."""
    return valid_orders(order_survivors(drops))


def clean_orders_any(drops: DataFrame) -> DataFrame:
    """Silver orders, contract variant: one arbitrary copy per key, then cleaning.

    The price stays a double in this variant.
    """
    picked = dedupe_any(keyed_drops(drops), ["order_id"])
    typed = typed_orders(picked)
    return (typed.where(is_valid(typed))
            .select("order_id", "order_date", "customer_id", "product", "quantity",
                    F.col("unit_price").cast("double").alias("unit_price"), "currency"))


def invalid_orders(survivors: DataFrame) -> DataFrame:
    """Surviving copies that break a rule, with every rule they break."""
    bad = F.array_compact(F.array(
        F.when(parse.iso_date("order_date").isNull(), F.lit("bad_date")),
        F.when(~F.coalesce(parse.price("unit_price").isNotNull(), F.lit(False)), F.lit("bad_price")),
        F.when(~F.coalesce(parse.integer("quantity") > 0, F.lit(False)), F.lit("bad_quantity")),
    ))
    return (survivors.select("order_id", "order_date", "quantity", "unit_price", "source_file",
                             F.array_sort(bad).alias("reasons"))
            .where(F.size("reasons") > 0))


def keyless_orders(drops: DataFrame) -> DataFrame:
    """One row per landing row that has no key (reason ``missing_key``)."""
    return (drops.where(~parse.present(F.trim("order_id")) | F.col("order_id").isNull())
            .select(F.lit(None).cast("string").alias("order_id"), "order_date", "quantity",
                    "unit_price", "source_file", F.array(F.lit("missing_key")).alias("reasons")))


def order_rejects(drops: DataFrame) -> DataFrame:
    """Quarantine: keys whose survivor is invalid, and landing rows without a key."""
    return invalid_orders(order_survivors(drops)).unionByName(keyless_orders(drops))


def orders_as_of(drops: DataFrame, at: dt.datetime) -> DataFrame:
    """Silver orders as they stood at ``at``: only rows landed by then count."""
    return clean_orders(drops.where(F.col("landed_at") <= ntz_literal(at)))


def line_revenue() -> Column:
    """quantity x unit price, exact decimal."""
    return F.col("quantity") * F.col("unit_price")


# -- jobs ------------------------------------------------------------------

def read_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "order_drops")


def orders_silver_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver orders (latest variant) behind its gate and return them."""
    store = Layers(spark, new_workspace(spark, "orders-silver"))
    return store.replace(clean_orders(read_drops(spark, data_dir)), "silver/sales/orders",
                         rules=silver_rules(), min_rows=1)


def orders_silver_any_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver orders (contract variant) behind its gate and return them."""
    store = Layers(spark, new_workspace(spark, "orders-silver-any"))
    return store.replace(clean_orders_any(read_drops(spark, data_dir)), "silver/sales/orders",
                         rules=silver_rules(), min_rows=1)


def orders_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table of rejected order keys and return it."""
    store = Layers(spark, new_workspace(spark, "orders-rejects"))
    return store.replace(order_rejects(read_drops(spark, data_dir)), "quarantine/sales/orders")


def orders_as_of_job(spark: SparkSession, data_dir: str,
                     at: dt.datetime = dt.datetime(2025, 4, 1)) -> DataFrame:
    return orders_as_of(read_drops(spark, data_dir), at)
