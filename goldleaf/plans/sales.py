"""Sales gold and the sales reports, all computed from silver orders."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.operators import stats
from goldleaf.operators.contracts import conform_to_contract
from goldleaf.plans.orders import clean_orders, line_revenue, read_drops
from goldleaf.sources.storage import Layers, new_workspace
from goldleaf.sources.tables import read_source

DAILY_REVENUE = "gold/sales/daily_revenue"


def gold_rules() -> dict:
    """Published contract of sales gold: order_date text, revenue a non-negative number."""
    return {
        "not_null_order_date": F.col("order_date").isNotNull(),
        "not_null_daily_revenue": F.col("daily_revenue").isNotNull(),
        "revenue_non_negative": F.col("daily_revenue") >= 0,
    }


def sales_gold_contract() -> dict:
    """The published sales gold contract: a date as text and a non-negative number."""
    return {"required": ["order_date", "daily_revenue"],
            "properties": {"order_date": {"type": "string", "format": "date"},
                           "daily_revenue": {"type": "number", "minimum": 0}},
            "additionalProperties": False}


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Sales gold: revenue per order date, all currencies added, conformed to the contract."""
    per_day = silver.groupBy("order_date").agg(F.sum(line_revenue()).alias("daily_revenue"))
    return conform_to_contract(per_day, sales_gold_contract())


def revenue_by(silver: DataFrame, column: str) -> DataFrame:
    """Revenue per value of ``column``, highest first."""
    return (silver.groupBy(column).agg(F.sum(line_revenue()).alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col(column).asc_nulls_last()))


def publish_daily_revenue(store: Layers, silver: DataFrame) -> DataFrame:
    return store.replace(daily_revenue(silver), DAILY_REVENUE,
                         rules=gold_rules(), min_rows=1)


def silver_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_orders(read_drops(spark, data_dir))


def daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales gold from the landing rows, gate it and replace the gold table."""
    store = Layers(spark, new_workspace(spark, "sales-gold"))
    return publish_daily_revenue(store, silver_of(spark, data_dir))


def revenue_summary(silver: DataFrame) -> DataFrame:
    """One row: days with sales, exact total revenue and mean daily revenue (2 places)."""
    total = F.sum(line_revenue())
    days = F.count_distinct("order_date")
    return silver.agg(days.alias("total_days"), total.alias("_total")).select(
        "total_days",
        F.round("_total", 2).cast("decimal(38,2)").alias("total_revenue"),
        F.round(F.col("_total") / F.col("total_days"), 2).cast("decimal(38,2)").alias("avg_daily_revenue"))


def product_leaderboard(silver: DataFrame) -> DataFrame:
    """Per product (null is one row): orders, quantity, revenue, mean and top price."""
    return (silver.groupBy("product").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum(line_revenue()).alias("total_revenue"),
        F.avg(F.col("unit_price").cast("double")).alias("avg_unit_price"),
        F.max("unit_price").alias("max_unit_price"))
        .orderBy(F.col("total_revenue").desc(), F.col("product").asc_nulls_last()))


def product_order_shares(silver: DataFrame) -> DataFrame:
    """Orders and percentage per non-null product."""
    return stats.value_shares(silver.where(F.col("product").isNotNull()), "product",
                              count_name="order_count")


def revenue_by_currency_daily(silver: DataFrame) -> DataFrame:
    return silver.groupBy("order_date", "currency").agg(
        F.sum(line_revenue()).alias("revenue"), F.count(F.lit(1)).alias("order_count"))


def period_revenue(silver: DataFrame) -> DataFrame:
    """Revenue, orders and mean order revenue per ISO week (Monday) and per month."""
    out = stats.period_metrics(silver.withColumn("revenue", line_revenue()), "order_date", ["week", "month"],
                               ["revenue"], count_name="order_count")
    return out.select("grain", "period_start", "revenue", "order_count",
                      (F.col("revenue").cast("double") / F.col("order_count")).alias("avg_order_revenue"))


def sales_summary(silver: DataFrame) -> DataFrame:
    """One row of sales statistics, with the top product by revenue.

    Orders are first reduced to one row per product, then to one row, so the
    top product comes out of the same aggregation as the totals.
    """
    per_product = silver.groupBy("product").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(line_revenue()).alias("rev"),
        F.sum("quantity").alias("qty"),
        F.sum("unit_price").alias("price_sum"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"))
    best = F.min(F.when(F.col("product").isNotNull(),
                        F.struct((-F.col("rev")).alias("neg_rev"), F.col("product").alias("p"))))
    return per_product.agg(
        F.sum("n").alias("total_orders"),
        F.count("product").alias("unique_products"),
        F.sum("rev").cast("decimal(31,2)").alias("total_revenue"),
        (F.sum("rev").cast("double") / F.sum("n")).alias("avg_order_value"),
        F.sum("qty").cast("bigint").alias("total_quantity"),
        (F.sum("price_sum").cast("double") / F.sum("n")).alias("avg_unit_price"),
        F.min("min_price").alias("min_unit_price"),
        F.max("max_price").alias("max_unit_price"),
        best["p"].alias("top_product"))


def top_products(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, ranked; ties by product name."""
    by_product = (silver.where(F.col("product").isNotNull()).groupBy("product")
                  .agg(F.sum(line_revenue()).alias("revenue")))
    return stats.top_k(by_product, [F.col("revenue").desc(), F.col("product").asc()], k,
                       rank_name="rank").select("rank", "product", "revenue")


def recent_orders(silver: DataFrame, n: int = 100) -> DataFrame:
    """Preview: the ``n`` newest orders by order date, then order id."""
    return silver.orderBy(F.col("order_date").desc(), F.col("order_id").asc()).limit(n)


def missing_dates(silver: DataFrame, start: str, end: str) -> DataFrame:
    """Days in [start, end] without any silver order."""
    spark = silver.sparkSession
    days = spark.sql(f"SELECT explode(sequence(DATE'{start}', DATE'{end}')) AS missing_date")
    present = silver.select(F.col("order_date").alias("missing_date")).where(
        F.col("missing_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).distinct()
    return days.join(present, "missing_date", "left_anti")


def sample_by_key(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Repeatable sample: a key is in when the first 32 bits of SHA-256(key)
    fall below ``fraction`` x 2^32, on every run and under any partitioning."""
    bucket = F.conv(F.substring(F.sha2(F.col(key), 256), 1, 8), 16, 10).cast("bigint")
    return df.where(bucket < F.lit(math.ceil(fraction * 2 ** 32)))


def reconcile_with_source(silver: DataFrame, source: DataFrame) -> DataFrame:
    """Orders and revenue per day in silver beside those of the source system.

    ``source`` has numeric order ids and prices in cents; a quantity of 0 marks a
    cancelled order.  Each side counts an order on its own date.
    """
    ours = silver.select("order_id", F.struct("order_date", line_revenue().alias("revenue")).alias("ours"))
    cents = F.col("quantity").cast("decimal(19,0)") * F.col("unit_price_cents")
    theirs = source.where("quantity > 0").select(
        F.col("order_id").cast("string").alias("order_id"),
        F.struct("order_date", (cents / 100).cast("decimal(38,2)").alias("revenue")).alias("theirs"))

    def side(name: str, other: str) -> Column:
        own = F.col(name).isNotNull()
        return F.when(own, F.struct(
            F.col(f"{name}.order_date").alias("order_date"), F.lit(name).alias("side"),
            F.col(f"{name}.revenue").cast("decimal(38,2)").alias("revenue"), F.col(other).isNull().alias("alone")))

    each = ours.join(theirs, "order_id", "full_outer").select(F.explode(F.array_compact(F.array(
        side("ours", "theirs"), side("theirs", "ours")))).alias("o")).select("o.*")
    ours_, theirs_ = F.col("side") == "ours", F.col("side") == "theirs"

    def revenue(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col("revenue"))), F.lit(0))

    return each.groupBy("order_date").agg(
        F.count_if(ours_).alias("silver_orders"), F.count_if(theirs_).alias("source_orders"),
        revenue(ours_).cast("decimal(31,2)").alias("silver_revenue"),
        revenue(theirs_).cast("decimal(38,2)").alias("source_revenue"),
        (revenue(ours_) - revenue(theirs_)).cast("decimal(38,2)").alias("difference"),
        F.count_if(theirs_ & F.col("alone")).alias("missing_orders"),
        F.count_if(ours_ & F.col("alone")).alias("unknown_orders"))


def approx_daily_customers(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per order date (HyperLogLog++ sketches,
    merged across partitions, so memory per group stays fixed)."""
    return silver.groupBy("order_date").agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))


def approx_price_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of unit price per currency.

    Each value is an actual price whose rank is within n / ``accuracy`` of the
    exact rank; groups are summarized with mergeable sketches.
    """
    q = F.percentile_approx("unit_price", [0.5, 0.9, 0.99], accuracy)
    return silver.groupBy("currency").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "currency", "n", *[F.col("q")[i].cast("decimal(10,2)").alias(name)
                           for i, name in enumerate(["p50", "p90", "p99"])])


# -- jobs ------------------------------------------------------------------

def revenue_summary_job(spark, data_dir):
    return revenue_summary(silver_of(spark, data_dir))


def product_leaderboard_job(spark, data_dir):
    return product_leaderboard(silver_of(spark, data_dir))


def product_order_shares_job(spark, data_dir):
    return product_order_shares(silver_of(spark, data_dir))


def price_histogram_job(spark, data_dir):
    return stats.histogram(silver_of(spark, data_dir), "unit_price", 10)


def sales_summary_job(spark, data_dir):
    return sales_summary(silver_of(spark, data_dir))


def revenue_by_currency_daily_job(spark, data_dir):
    return revenue_by_currency_daily(silver_of(spark, data_dir))


def period_revenue_job(spark, data_dir):
    return period_revenue(silver_of(spark, data_dir))


def top_products_job(spark, data_dir):
    return top_products(silver_of(spark, data_dir))


def recent_orders_preview_job(spark, data_dir):
    return recent_orders(silver_of(spark, data_dir))


def missing_order_dates_job(spark, data_dir, start="2025-01-01", end="2025-06-30"):
    return missing_dates(silver_of(spark, data_dir), start, end)


def orders_sample_job(spark, data_dir, fraction=0.1):
    silver = silver_of(spark, data_dir).drop("landed_at")
    return sample_by_key(silver, "order_id", fraction)


def approx_daily_customers_job(spark, data_dir):
    return approx_daily_customers(silver_of(spark, data_dir))


def approx_price_quantiles_job(spark, data_dir):
    return approx_price_quantiles(silver_of(spark, data_dir))


def orders_source_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders per day against an extract of the shop system."""
    return reconcile_with_source(silver_of(spark, data_dir), read_source(spark, data_dir, "source_orders"))
