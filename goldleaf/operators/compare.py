"""Differences between two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Without a key: rows only in ``new`` (added) or only in ``old`` (removed),
    as multisets, so a repeated row counts as often as it occurs."""
    return (new.exceptAll(old).withColumn("change", F.lit("added"))
            .unionByName(old.exceptAll(new).withColumn("change", F.lit("removed"))))


def compare_versions(old: DataFrame, new: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Keys added, removed or changed between ``old`` and ``new``.

    Two nulls are equal; a null and a value differ.  ``changed_columns`` names
    the differing columns in the order given; unchanged keys give no row.
    """
    o = old.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in columns], F.lit(True).alias("_in_old"))
    n = new.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_in_new"))
    j = o.join(n, keys, "full_outer")
    diff = F.array_compact(F.array(*[
        F.when(~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}")), F.lit(c)) for c in columns]))
    change = (F.when(F.col("_in_old").isNull(), "added").when(F.col("_in_new").isNull(), "removed")
              .when(F.size(diff) > 0, "changed"))
    empty = F.array().cast("array<string>")
    return (j.select(*keys, change.alias("change"),
                     F.when(change == "changed", diff).otherwise(empty).alias("changed_columns"))
            .where(F.col("change").isNotNull()))


def bucket_digests(df: DataFrame, keys: list[str], columns: list[str], buckets: int) -> DataFrame:
    """One row per bucket of keys with a digest of all its rows that their order doesn't change."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("bucket")
    # Nulls leave a hash as it is, so each column says whether it has a value.
    values = [v for c in [*keys, *columns] for v in (F.col(c), F.col(c).isNull())]
    row = F.xxhash64(*values)
    return df.select(bucket, row.alias("row"), F.xxhash64(F.lit(1), row).cast("decimal(38,0)").alias("other")).groupBy("bucket").agg(
        F.struct(F.count(F.lit(1)), F.bit_xor("row"), F.sum("other")).alias("digest"))


def differing_buckets(old: DataFrame, new: DataFrame, keys: list[str], columns: list[str], buckets: int) -> list[int]:
    """Buckets whose rows differ; at most ``buckets`` numbers."""
    both = bucket_digests(old, keys, columns, buckets).join(
        bucket_digests(new, keys, columns, buckets).withColumnRenamed("digest", "other"), "bucket", "full_outer")
    return [row["bucket"] for row in both.where(~F.col("digest").eqNullSafe(F.col("other"))).select("bucket").collect()]


def compare_by_digest(old: DataFrame, new: DataFrame, keys: list[str], columns: list[str], buckets: int = 4096) -> DataFrame:
    """``compare_versions`` for tables that mostly agree.

    Both sides are first reduced to a digest per bucket of keys, and only rows of
    buckets that differ are shuffled and joined.  Reads both sides twice.
    """
    differing = differing_buckets(old, new, keys, columns, buckets)
    inside = F.pmod(F.xxhash64(*keys), F.lit(buckets)).isin(differing)
    return compare_versions(old.where(inside), new.where(inside), keys, columns)
