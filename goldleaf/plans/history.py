"""Silver orders over time: revenue restatements and accuracy against the source.

A key's surviving copy changes only when a newer copy lands.  Reducing the
copies to one per key and landing time (the winner among equals) and pairing
each with the next landing time of its key gives the interval during which
that copy was the survivor.  The state of silver at any moment is then a
filter on those intervals, so revenue "as first published" for every day
comes from one pass instead of one silver rebuild per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.functions import parse
from goldleaf.operators.compare import compare_versions
from goldleaf.operators.dedupe import dedupe_latest
from goldleaf.operators.stats import top_k_per_group
from goldleaf.plans.orders import (RAW_FIELDS, clean_orders, is_valid, keyed_drops, line_revenue, read_drops,
                                    typed_orders)
from goldleaf.plans.sales import sample_by_key
from goldleaf.sources.storage import written_once
from goldleaf.sources.tables import read_source

FILE_DATE = r"(\d{4}-\d{2}-\d{2})"


def survivor_intervals(drops: DataFrame) -> DataFrame:
    """Per key, each copy that was ever the survivor, with ``landed_at`` and
    ``until`` (the next landing time of the key; null while it still survives)."""
    keyed = keyed_drops(drops).select("order_id", *RAW_FIELDS, "source_file", "landed_at")
    per_time = dedupe_latest(keyed, ["order_id", "landed_at"], ["source_file", *RAW_FIELDS])
    w = Window.partitionBy("order_id").orderBy("landed_at")
    return per_time.withColumn("until", F.lead("landed_at").over(w))


def first_publication_cutoffs(drops: DataFrame, days: DataFrame) -> DataFrame:
    """For each day d: the landing time of the first file dated after d (null if none).

    File dates come from the file names.  The window runs over one row per
    calendar day (order days and file days), not over data rows.
    """
    file_day = F.to_date(F.regexp_extract("source_file", FILE_DATE, 1))
    files = (drops.select(file_day.alias("day"), "landed_at").where(F.col("day").isNotNull())
             .groupBy("day").agg(F.min("landed_at").alias("t")))
    marks = days.select(F.col("order_date").alias("day"), F.lit(None).cast("timestamp_ntz").alias("t"),
                        F.lit(True).alias("is_order_day"))
    both = files.withColumn("is_order_day", F.lit(False)).unionByName(marks)
    key = -F.datediff(F.col("day"), F.lit("1970-01-01"))
    later = Window.orderBy(key).rangeBetween(Window.unboundedPreceding, -1)
    return (both.withColumn("cutoff", F.min("t").over(later))
            .where("is_order_day").select(F.col("day").alias("order_date"), "cutoff"))


def late_revenue_restatement(drops: DataFrame) -> DataFrame:
    """Per order date: revenue as first published, as now, and whether it changed.

    Revenue is summed per date and survivor interval first.  These sums, a few for
    each pair of landing files, are written once; all that follows reads them.
    """
    typed = typed_orders(survivor_intervals(drops), keep=("landed_at", "until"))
    sums = written_once(typed.where(is_valid(typed)).groupBy("order_date", "landed_at", "until")
                        .agg(F.sum(line_revenue()).alias("revenue")), "interval-revenue")
    cutoffs = first_publication_cutoffs(drops, sums.select("order_date").distinct())
    final = F.col("until").isNull()
    first = F.when(F.col("cutoff").isNull(), final).otherwise(
        (F.col("landed_at") <= F.col("cutoff")) & (final | (F.col("until") > F.col("cutoff"))))

    def total(counted: Column) -> Column:
        return F.sum(F.when(counted, F.col("revenue")).otherwise(0)).cast("decimal(31,2)")

    return (sums.join(cutoffs, "order_date").where(first | final).groupBy("order_date")
            .agg(total(first).alias("first_revenue"), total(final).alias("final_revenue"))
            .withColumn("restated", F.col("final_revenue") != F.col("first_revenue")))


SOURCE_COMPARED = ["order_date", "customer_id", "product", "quantity", "unit_price", "currency"]


def accuracy_vs_source(source: DataFrame, target: DataFrame, key: str, columns: list[str],
                       fraction: float) -> DataFrame:
    """Per column, the share of sampled source keys whose target value matches.

    Keys are sampled by a hash of the key (repeatable); a key missing from the
    target counts as a mismatch in every column; two nulls match.
    """
    sampled = sample_by_key(source.select(key, *columns), key, fraction)
    t = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in columns], F.lit(True).alias("_present"))
    j = sampled.join(t, key, "left")
    aggs = [F.count(F.lit(1)).alias("sampled_keys"), F.count("_present").alias("present")]
    for c in columns:
        aggs.append(F.count_if(F.coalesce(F.col("_present"), F.lit(False))
                               & F.col(c).eqNullSafe(F.col(f"_t_{c}"))).alias(f"m_{c}"))
    wide = j.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("matched")) for c in columns])
    return wide.select("sampled_keys", "present", F.inline(cells)).select(
        "column_name", "sampled_keys", F.col("present").alias("present_in_silver"), "matched",
        F.try_divide(F.col("matched").cast("double"), F.col("sampled_keys").cast("double")).alias("match_rate"))


def source_differences(silver: DataFrame, source: DataFrame) -> DataFrame:
    """Orders on which silver and the source system disagree: ``missing`` in silver, ``unknown`` to the source, or ``changed``.

    ``source`` is in silver's columns (see ``source_record``); its texts are cleaned like silver's.
    """
    cleaned = source.withColumns({"customer_id": parse.std_key("customer_id"), "currency": parse.std_key("currency"),
                                  "product": F.trim("product")})
    found = compare_versions(silver, cleaned, ["order_id"], SOURCE_COMPARED)
    name = F.when(F.col("change") == "added", "missing").when(F.col("change") == "removed", "unknown").otherwise("changed")
    return found.select("order_id", name.alias("difference"), "changed_columns")


def wilson_bound(matching: Column, n: Column, side: int, z: float = 1.96) -> Column:
    """Lower (``side`` -1) or upper (1) end of the Wilson score interval for a share."""
    share = matching / n
    half = z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))
    return (share + z * z / (2 * n) + side * half) / (1 + z * z / n)


def accuracy_by_product(silver: DataFrame, differences: DataFrame, sample: int = 1000, target: float = 0.999) -> DataFrame:
    """Share of silver orders per product that agree with the source, from a sample with error bounds.

    The sample of a product is its ``sample`` orders with the smallest SHA-256 of their
    id: the same on every run, and every task passes on no more than that many.
    """
    digests = silver.select("product", "order_id", F.sha2("order_id", 256).alias("digest"))
    sampled = top_k_per_group(digests, ["product"], [F.col("digest")], sample)
    wrong = differences.select("order_id", F.lit(True).alias("wrong"))
    judged = sampled.join(wrong, "order_id", "left").select("product", F.lit(0).alias("orders"), F.lit(1).alias("sampled"),
                                                            F.col("wrong").isNull().cast("int").alias("matching"))
    counts = digests.groupBy("product").agg(F.count(F.lit(1)).alias("orders")).select(
        "product", "orders", F.lit(0).alias("sampled"), F.lit(0).alias("matching"))
    totals = counts.unionByName(judged).groupBy("product").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("orders", "sampled", "matching")])
    share = F.col("matching") / F.col("sampled")
    whole = F.col("sampled") == F.col("orders")
    low, high = (F.when(whole, share).otherwise(wilson_bound(F.col("matching"), F.col("sampled"), side)) for side in (-1, 1))
    return totals.select("*", share.alias("accuracy"), low.alias("low"), high.alias("high"), (high < target).alias("below_target"))


def late_revenue_restatement_job(spark, data_dir):
    return late_revenue_restatement(read_drops(spark, data_dir))


def source_record(source: DataFrame) -> DataFrame:
    """Orders of the shop system in silver's columns; cancelled ones (quantity 0) are left out."""
    return source.where("quantity > 0").select(
        F.col("order_id").cast("string").alias("order_id"), "order_date", "customer_id", "product", "quantity",
        (F.col("unit_price_cents") / 100).cast("decimal(18,2)").alias("unit_price"), "currency")


def silver_accuracy_check_job(spark, data_dir, fraction=0.1):
    """Silver orders against an extract of the shop system, on a repeatable 10% key sample."""
    source = source_record(read_source(spark, data_dir, "source_orders"))
    return accuracy_vs_source(source, clean_orders(read_drops(spark, data_dir)), "order_id", SOURCE_COMPARED, fraction)


def orders_source_differences_job(spark, data_dir):
    """Every order on which silver and the extract of the shop system disagree."""
    return source_differences(clean_orders(read_drops(spark, data_dir)), source_record(read_source(spark, data_dir, "source_orders")))


def accuracy_by_product_job(spark, data_dir):
    """Accuracy of silver orders per product against the shop system, from up to 1,000 orders of each."""
    silver = written_once(clean_orders(read_drops(spark, data_dir)), "judged-orders")
    return accuracy_by_product(silver, source_differences(silver, source_record(read_source(spark, data_dir, "source_orders"))))
