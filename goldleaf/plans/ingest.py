"""Bronze ingestion and the product refresh: landing files to bronze, silver
and gold, each publish behind its gate.

The bronze table keeps every landed row, repeats included, with lineage
columns, appended and partitioned by ingestion date.  Silver and gold are
replaced whole and hold what all bronze rows give, so late and corrected rows are
absorbed on every run; a failed gate raises and leaves the tables as they were.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions.timezones import ntz_literal
from goldleaf.plans import experiments, orders, sales
from goldleaf.plans.privacy import bronze_orders
from goldleaf.sources.landing import EXPERIMENT_VERSIONS, read_landing, stamp_lineage
from goldleaf.sources.storage import GateFailed, Layers, new_workspace, remove_folder
from goldleaf.sources.tables import query_tables

ORDERS_BRONZE = "bronze/sales/orders"
EXPERIMENTS_BRONZE = "bronze/research_ops/experiments"


def ingest_orders(spark: SparkSession, landing: str, root: str, store: Layers,
                  at: dt.datetime) -> DataFrame:
    """Append every order landing row to bronze with lineage; return bronze."""
    raw = read_landing(spark, landing, root)
    bronze = stamp_lineage(raw, at).drop("source_file")
    return store.append(bronze, ORDERS_BRONZE, partition_by=("_ingestion_date",))


def ingest_experiments(spark: SparkSession, landing: str, root: str, store: Layers,
                       at: dt.datetime) -> DataFrame:
    """Append every experiment landing row (notes merged) to bronze; return bronze."""
    raw = read_landing(spark, landing, root, EXPERIMENT_VERSIONS)
    bronze = stamp_lineage(raw, at).drop("source_file")
    return store.append(bronze, EXPERIMENTS_BRONZE, partition_by=("_ingestion_date",))


def bronze_as_drops(bronze: DataFrame) -> DataFrame:
    """Bronze rows in landing shape, for the cleaning steps."""
    return bronze.withColumn("source_file", F.col("_source_file"))


@dataclass(frozen=True)
class Product:
    """A data product in three layers: where its tables are and how each is made from the one before."""

    bronze: str
    quarantine: str
    silver: str
    gold: str
    # Silver's key and date, how bronze names the key in clean form, and gold's date and headline figure.
    key: str
    day: str
    keyed: Callable[[DataFrame], DataFrame]
    figure: str
    clean: Callable[[DataFrame], DataFrame]
    # The steps of cleaning: each key's surviving copy, valid and invalid ones, and landing rows without a key.
    survivors: Callable[[DataFrame], DataFrame]
    valid: Callable[[DataFrame], DataFrame]
    invalid: Callable[[DataFrame], DataFrame]
    keyless: Callable[[DataFrame], DataFrame]
    silver_rules: Callable[[], dict]
    make_gold: Callable[[DataFrame], DataFrame]
    gold_rules: Callable[[], dict]


SALES = Product(ORDERS_BRONZE, "quarantine/sales/orders", "silver/sales/orders", sales.DAILY_REVENUE, "order_id", "order_date",
                orders.keyed_drops, "daily_revenue", orders.clean_orders, orders.order_survivors, orders.valid_orders,
                orders.invalid_orders, orders.keyless_orders, orders.silver_rules, sales.daily_revenue, sales.gold_rules)
RESEARCH = Product(EXPERIMENTS_BRONZE, "quarantine/research_ops/experiments", "silver/research_ops/experiments",
                   experiments.DAILY_METRICS, "experiment_id", "experiment_date", experiments.keyed_drops, "total_trials",
                   experiments.clean_experiments, experiments.experiment_survivors, experiments.valid_experiments,
                   experiments.invalid_experiments, experiments.keyless_experiments, experiments.silver_rules,
                   experiments.daily_experiment_metrics, experiments.gold_rules)


def refresh_product(store: Layers, bronze: DataFrame, product: Product) -> DataFrame:
    """Rebuild a product's quarantine, silver and gold from all its bronze rows; returns gold.

    Every layer is checked before the first one is written, so a failed gate
    raises and leaves all of them as they were.
    """
    rows = bronze_as_drops(bronze)
    survivors = store.check(product.survivors(rows), product.silver)
    try:
        return publish_layers(store, product, product.valid(survivors.rows),
                              product.invalid(survivors.rows).unionByName(product.keyless(rows)))
    finally:
        remove_folder(store.spark, survivors.path)


def extend_product(store: Layers, bronze: DataFrame, landed: DataFrame, since: dt.date, product: Product) -> DataFrame:
    """The same outcome for tables that reflect all of bronze but the rows just ``landed``, none of them before ``since``.

    A key's surviving copy is the one landed last.  So bronze rows landed from ``since`` on
    settle their own keys, and all other keys keep their rows in silver and quarantine.
    """
    survivors = store.check(product.survivors(bronze_as_drops(bronze).where(F.col("landed_at") >= ntz_literal(since))), product.silver)
    settled = survivors.rows.select(product.key)
    try:
        silver, rejects = (store.read(table).join(settled, product.key, "left_anti") for table in (product.silver, product.quarantine))
        return publish_layers(store, product, silver.unionByName(product.valid(survivors.rows)),
                              rejects.unionByName(product.invalid(survivors.rows)).unionByName(product.keyless(landed)))
    finally:
        remove_folder(store.spark, survivors.path)


def publish_layers(store: Layers, product: Product, silver: DataFrame, rejects: DataFrame) -> DataFrame:
    """Check silver and the gold made from it, then replace quarantine, silver and gold; returns gold."""
    checked = store.check(silver, product.silver, product.silver_rules(), min_rows=1)
    gold = store.check(product.make_gold(checked.rows), product.gold, product.gold_rules(), min_rows=1)
    store.replace(rejects, product.quarantine)
    store.publish(checked)
    return store.publish(gold)


def months_landed(landed: DataFrame) -> Iterator[tuple[dt.date, DataFrame]]:
    """Landing rows month by month, oldest first, with the first day of each."""
    month = F.trunc(F.to_date("landed_at"), "month")
    for (first,) in landed.select(month.alias("month")).where("month is not null").distinct().orderBy("month").collect():
        following = (first + dt.timedelta(days=31)).replace(day=1)
        yield first, landed.where((F.col("landed_at") >= ntz_literal(first)) & (F.col("landed_at") < ntz_literal(following)))


def refresh_by_month(store: Layers, landed: DataFrame, product: Product) -> None:
    """Load landing rows month after month into lasting tables, each month a run of its own.

    A run replaces silver and gold by what all bronze rows so far give.  A month that
    leaves no silver rows publishes neither: the previous ones stay, and the next run
    starts from all of bronze again, as the first one does.
    """
    current = False
    for store.run_date, rows in months_landed(landed):
        bronze = store.append(stamp_lineage(rows).drop("source_file"), product.bronze, partition_by=("_ingestion_date",))
        try:
            if current:
                extend_product(store, bronze, rows, store.run_date, product)
            else:
                refresh_product(store, bronze, product)
            current = True
        except GateFailed as failed:
            if set(failed.failures) != {"min_rows"}:
                raise
            current = False
    store.run_date = None


def refresh_orders(spark: SparkSession, landing: str, root: str, store: Layers,
                   at: dt.datetime) -> DataFrame:
    """CSV -> bronze -> silver -> gold for the sales product; returns published gold."""
    return refresh_product(store, ingest_orders(spark, landing, root, store, at), SALES)


def refresh_experiments(spark: SparkSession, landing: str, root: str, store: Layers,
                        at: dt.datetime) -> DataFrame:
    """CSV -> bronze -> silver -> gold for the research product; returns published gold."""
    return refresh_product(store, ingest_experiments(spark, landing, root, store, at), RESEARCH)


def layer_counts(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Row count per (domain, layer), one aggregate per table combined by union."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(domain).alias("domain"), F.lit(layer).alias("layer"), "row_count")
             for (domain, layer), df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_counts_job(spark, data_dir):
    """Rows per domain and layer when both products are refreshed from all landed rows."""
    od, ed = orders.read_drops(spark, data_dir), experiments.read_drops(spark, data_dir)
    osilver, esilver = orders.clean_orders(od), experiments.clean_experiments(ed)
    return layer_counts({
        ("sales", "bronze"): bronze_orders(od),
        ("sales", "silver"): osilver,
        ("sales", "gold"): sales.daily_revenue(osilver),
        ("research_ops", "bronze"): ed,
        ("research_ops", "silver"): esilver,
        ("research_ops", "gold"): experiments.daily_experiment_metrics(esilver),
    })


CROSS_DOMAIN = """
SELECT coalesce(order_date, experiment_date) AS activity_date, daily_revenue, total_trials, success_rate,
       avg_duration_minutes
FROM daily_revenue FULL JOIN daily_metrics ON order_date = experiment_date"""


def publish_cross_domain(store: Layers) -> DataFrame:
    """Replace the product that sets sales beside research per day, made by SQL from their published gold."""
    both = query_tables(store.spark, CROSS_DOMAIN, daily_revenue=store.read(sales.DAILY_REVENUE),
                        daily_metrics=store.read(experiments.DAILY_METRICS))
    return store.replace(both, "gold/cross_domain/daily", min_rows=1)


def cross_domain_daily_job(spark, data_dir):
    """Publish both domains' gold from all landed rows, then the product on top of them."""
    store = Layers(spark, new_workspace(spark, "cross-domain"))
    sales.publish_daily_revenue(store, sales.silver_of(spark, data_dir))
    experiments.publish_metrics(store, experiments.silver_of(spark, data_dir))
    return publish_cross_domain(store)


def product_table_history_job(spark, data_dir, store=None):
    """Publish both products month by month into the same tables; return these tables' write history."""
    store = store or Layers(spark, new_workspace(spark, "products"))
    refresh_by_month(store, orders.read_drops(spark, data_dir), SALES)
    refresh_by_month(store, experiments.read_drops(spark, data_dir), RESEARCH)
    place = F.split("table_name", "/")
    return store.history().select(
        place[1].alias("domain"), place[0].alias("layer"), "version", F.col("run_date").alias("month"), "mode",
        "rows_written", "table_rows").where(F.col("layer").isin("bronze", "silver", "gold"))
