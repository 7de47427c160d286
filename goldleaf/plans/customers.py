"""Customer master: current profiles, order enrichment and regional reports.

Profiles arrive as change records.  The current table holds, per customer id
(trimmed, upper-cased), the record with the latest ``updated_at``; equal times
go to the record greatest in its text fields, nulls lowest.  Merging is an
upsert by key, so applying the same records again, or in other batches, gives
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.functions import parse
from goldleaf.functions.privacy import sha256_hex
from goldleaf.operators import stats
from goldleaf.operators.dedupe import dedupe_latest
from goldleaf.operators.enrich import enrich
from goldleaf.plans.orders import line_revenue
from goldleaf.plans.sales import silver_of
from goldleaf.sources.storage import Checked, GateFailed, Layers, new_workspace
from goldleaf.sources.tables import read_source

PROFILE_COLUMNS = ["customer_id", "customer_name", "customer_email", "customer_phone", "region",
                   "signup_date", "updated_at"]
PROFILES_BRONZE = "bronze/sales/customer_profiles"
PROFILES = "silver/sales/customer_profiles_current"
CUSTOMER_GOLD = "gold/sales/customers"


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "customer_profiles")


def latest_profiles(profiles: DataFrame, tie_break: list[str]) -> DataFrame:
    """One profile per standardized customer id: latest update, then ``tie_break``."""
    keyed = profiles.withColumn("customer_id", parse.std_key("customer_id")).select(*PROFILE_COLUMNS)
    return dedupe_latest(keyed, ["customer_id"], ["updated_at", *tie_break]).select(*PROFILE_COLUMNS)


def merge_profiles(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Upsert change records into the current profile table by key."""
    incoming = changes.select(*PROFILE_COLUMNS)
    combined = incoming if current is None else current.select(*PROFILE_COLUMNS).unionByName(incoming)
    return latest_profiles(combined, ["customer_name", "customer_email", "customer_phone", "region"])


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_profiles(None, read_profiles(spark, data_dir))


def orders_with_customers(silver: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every silver order with its customer's current name and region."""
    lookup = latest_profiles(profiles, ["customer_name", "region"]).select("customer_id", "customer_name", "region")
    return enrich(silver.drop("landed_at"), lookup, ["customer_id"], "left").select(
        "order_id", "order_date", "customer_id", "product", "quantity", "unit_price", "currency",
        "customer_name", "region")


def revenue_by_region(silver: DataFrame, profiles: DataFrame) -> DataFrame:
    """Orders, revenue and customers per current region (null region included).

    Orders are reduced to one row per customer before the lookup, so the join
    pairs one row with one row per customer however skewed the orders are.
    """
    per_customer = silver.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(line_revenue()).alias("rev"))
    lookup = latest_profiles(profiles, ["region"]).select("customer_id", "region")
    joined = enrich(per_customer, lookup, ["customer_id"], "left")
    return (joined.groupBy("region").agg(
        F.sum("n").alias("order_count"),
        F.sum("rev").cast("decimal(31,2)").alias("revenue"),
        F.count("customer_id").alias("customers"))
        .orderBy(F.col("revenue").desc()))


def top_customers_by_region(silver: DataFrame, profiles: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue customers per region, ties by customer id."""
    per_customer = (silver.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.sum(line_revenue()).alias("revenue"), F.count(F.lit(1)).alias("orders")))
    lookup = latest_profiles(profiles, ["customer_name", "region"]).select("customer_id", "region")
    joined = enrich(per_customer, lookup, ["customer_id"], "left")
    ranked = stats.top_k_per_group(joined, ["region"], [F.col("revenue").desc(), F.col("customer_id").asc()], k)
    return ranked.select("region", F.col("rank").cast("int").alias("rank"), "customer_id",
                         F.col("revenue").cast("decimal(31,2)").alias("revenue"), "orders")


DESCRIBING = ["customer_name", "customer_email", "customer_phone", "region"]


def customer_history(profiles: DataFrame, silver: DataFrame) -> DataFrame:
    """Every version of each customer's profile, when it was valid, and the orders placed under it.

    A change record begins a version if it differs from the one before in what it says
    of the customer.  Orders count by their date (midnight), those before the first
    version in that one.  They are reduced to a row per customer and day before they
    meet the versions, however many one customer has.
    """
    keyed = profiles.withColumn("customer_id", parse.std_key("customer_id")).select("customer_id", "updated_at", *DESCRIBING)
    records = dedupe_latest(keyed, ["customer_id", "updated_at"], DESCRIBING)
    own = Window.partitionBy("customer_id").orderBy("updated_at")
    said = F.struct(*DESCRIBING)
    records = records.withColumn("before", F.lag(said).over(own)).withColumn("place", F.row_number().over(own))
    versions = records.where((F.col("place") == 1) | ~said.eqNullSafe(F.col("before"))).select(
        "customer_id", F.row_number().over(own).alias("version"), *DESCRIBING, F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(own).alias("valid_to"))
    days = silver.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("orders"), F.sum(line_revenue()).alias("revenue"))
    at = F.col("order_date").cast("timestamp_ntz")
    under = ((F.col("version") == 1) | (at >= F.col("valid_from"))) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    sold = versions.select("customer_id", "version", "valid_from", "valid_to").join(days, "customer_id").where(under).groupBy(
        "customer_id", "version").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    return versions.join(sold, ["customer_id", "version"], "left").select(
        *versions.columns, F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(31,2)").alias("revenue"))


def check_profiles(store: Layers, changes: DataFrame, min_rows: int = 0) -> Checked:
    """Change records merged into the store's current profiles, after their gate."""
    current = store.read(PROFILES) if store.exists(PROFILES) else None
    return store.check(merge_profiles(current, changes), PROFILES, min_rows=min_rows,
                       rules={"not_null_customer_id": F.col("customer_id").isNotNull()})


def customer_gold(profiles: DataFrame, silver: DataFrame) -> DataFrame:
    """One row per current profile under a pseudonym, with the customer's orders and revenue."""
    totals = silver.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum(line_revenue()).alias("revenue"))
    return profiles.join(totals, "customer_id", "left").select(
        sha256_hex("customer_id").alias("customer_id_hash"), sha256_hex("customer_email").alias("email_hash"), "region",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(31,2)").alias("total_revenue"))


def refresh_customers(store: Layers, changes: DataFrame, silver: DataFrame) -> DataFrame:
    """Change records to bronze, the current profiles and the pseudonymized gold; returns gold.

    Both are checked before either is written.  Without profiles, or with a null or
    repeated gold key, the previous ones stay and ``GateFailed`` is raised.
    """
    store.append(changes, PROFILES_BRONZE)
    profiles = check_profiles(store, changes, min_rows=1)
    gold = store.check(customer_gold(profiles.rows, silver), CUSTOMER_GOLD, min_rows=1,
                       rules={"not_null_customer_id_hash": F.col("customer_id_hash").isNotNull()})
    repeated = gold.rows.groupBy("customer_id_hash").count().where("count > 1").count()
    if repeated:
        raise GateFailed(CUSTOMER_GOLD, {"unique_customer_id_hash": repeated}, {})
    store.publish(profiles)
    return store.publish(gold)


# -- jobs ------------------------------------------------------------------

def customer_profiles_current_job(spark, data_dir, store=None):
    """Merge all change records into the current profile table and publish it."""
    store = store or Layers(spark, new_workspace(spark, "profiles"))
    return store.publish(check_profiles(store, read_profiles(spark, data_dir)))


def customers_product_refresh_job(spark, data_dir, store=None):
    """Refresh the customer product from all change records and silver orders."""
    return refresh_customers(store or Layers(spark, new_workspace(spark, "customers")),
                             read_profiles(spark, data_dir), silver_of(spark, data_dir))


def customer_history_job(spark, data_dir):
    return customer_history(read_profiles(spark, data_dir), silver_of(spark, data_dir))


def orders_with_customers_job(spark, data_dir):
    return orders_with_customers(silver_of(spark, data_dir), read_profiles(spark, data_dir))


def revenue_by_region_job(spark, data_dir):
    return revenue_by_region(silver_of(spark, data_dir), read_profiles(spark, data_dir))


def top_customers_by_region_job(spark, data_dir):
    return top_customers_by_region(silver_of(spark, data_dir), read_profiles(spark, data_dir))
