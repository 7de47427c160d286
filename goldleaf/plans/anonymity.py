"""Customer figures in groups that hide each person among at least k.

Groups start as regions and are cut in two at a median for as long as both parts
keep k people (Mondrian partitioning).  Customers are first counted per
region, signup date and number of orders.  Each round then cuts all groups at
once, so the work shrinks to these counts and no group comes together in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.functions.privacy import sha256_hex
from goldleaf.plans.customers import current_profiles, customer_gold
from goldleaf.plans.sales import silver_of
from goldleaf.sources.storage import written_once

MIN_PEOPLE = 10
# The columns that groups are cut by; the first one goes first when both have as many values.
CUT_BY = ["signup", "orders"]


def starting_groups(counts: DataFrame, k: int) -> DataFrame:
    """of (a region) -> group: regions below ``k`` people share one, filled up by the smallest others until it holds ``k``.

    Works on one row per region.
    """
    regions = counts.groupBy("region").agg(F.sum("people").alias("people"))
    in_order = Window.orderBy("people", F.col("region").asc_nulls_last())
    before = F.coalesce(F.sum("people").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    small = F.min("people").over(Window.partitionBy(F.lit(1))) < k
    # Regions are taken by size, so those below k come first.
    pooled = small & ((F.col("people") < k) | (before < k))
    return regions.select(F.col("region").alias("of"), F.when(pooled, "*").otherwise(F.concat(F.lit("="), F.coalesce("region", F.lit("")),
                                                                          F.col("region").isNull().cast("string"))).alias("group"))


def best_cuts(counts: DataFrame, k: int) -> DataFrame:
    """group -> the column and value to cut at, for groups that allow a cut.

    Values up to the lower median part from those above.
    """
    sides = F.array(*[F.struct(F.lit(-i).alias("column"), F.col(c).alias("value")) for i, c in enumerate(CUT_BY)])
    values = counts.select("group", "people", F.inline(sides)).groupBy("group", "column", "value").agg(F.sum("people").alias("people"))
    own = Window.partitionBy("group", "column")
    values = values.select("group", "column", "value", F.sum("people").over(own).alias("all"),
                           F.sum("people").over(own.orderBy("value")).alias("below"))
    cuts = values.where(F.col("below") * 2 >= F.col("all")).groupBy("group", "column", "all").agg(
        F.min(F.struct("value", "below")).alias("at"))
    distinct = values.groupBy("group", "column").agg(F.count(F.lit(1)).alias("values"))
    allowed = (F.col("at.below") >= k) & (F.col("all") - F.col("at.below") >= k)
    return cuts.where(allowed).join(distinct, ["group", "column"]).groupBy("group").agg(
        F.max(F.struct("values", "column", "at.value")).alias("cut")).select("group", "cut.column", F.col("cut.value").alias("cut"))


def anonymous_groups(customers: DataFrame, k: int = MIN_PEOPLE) -> DataFrame:
    """Customers in groups of at least ``k``, as fine as median cuts allow.

    ``customers`` has region, signup_date, total_orders and total_revenue.  Returns per
    group its region (``*`` for regions put together), the range of both columns,
    the number of customers and their revenue.  There are no rows below ``k``
    customers in all; otherwise every customer is counted once.
    """
    epoch = F.lit("1970-01-01").cast("date")
    counts = written_once(customers.groupBy("region", F.datediff("signup_date", epoch).cast("bigint").alias("signup"),
                                            F.col("total_orders").alias("orders")).agg(
        F.count(F.lit(1)).alias("people"), F.sum("total_revenue").cast("decimal(38,2)").alias("revenue")), "people")
    open_ = written_once(counts.join(starting_groups(counts, k), F.col("region").eqNullSafe(F.col("of"))).select(
        "group", F.when(F.col("group") != "*", F.col("region")).otherwise("*").alias("region"), *CUT_BY, "people", "revenue"), "groups")
    done = []
    while True:
        cut = written_once(open_.join(best_cuts(open_, k), "group", "left"), "cut-groups")
        done.append(cut.where("column is null").drop("column", "cut"))
        parted = cut.where("column is not null")
        if parted.isEmpty():
            break
        value: Column = reduce(lambda rest, ic: F.when(F.col("column") == -ic[0], F.col(ic[1])).otherwise(rest), enumerate(CUT_BY), F.lit(None))
        open_ = parted.withColumn("group", F.concat("group", F.when(value <= F.col("cut"), "<").otherwise(">"))).drop("column", "cut")

    def date(days: Column) -> Column:
        return F.date_add(epoch, days.cast("int"))

    return reduce(DataFrame.unionByName, done).groupBy("group", "region").agg(
        date(F.min("signup")).alias("signup_from"), date(F.max("signup")).alias("signup_to"), F.min("orders").alias("orders_from"),
        F.max("orders").alias("orders_to"), F.sum("people").alias("customers"),
        F.sum("revenue").cast("decimal(38,2)").alias("total_revenue")).where(F.col("customers") >= k).drop("group")


def anonymize_customers_job(spark, data_dir):
    """Current customers with their orders and revenue, in groups of at least ten."""
    profiles = current_profiles(spark, data_dir)
    totals = customer_gold(profiles, silver_of(spark, data_dir)).select("customer_id_hash", "total_orders", "total_revenue")
    dates = profiles.select(sha256_hex("customer_id").alias("customer_id_hash"), "region", "signup_date")
    return anonymous_groups(dates.join(totals, "customer_id_hash"))
