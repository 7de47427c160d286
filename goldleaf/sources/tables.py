"""Source tables stored as one Parquet dataset per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def register_views(spark: SparkSession, data_dir: str, names: list[str]) -> None:
    """Expose source tables as temporary views named after them."""
    for name in names:
        read_source(spark, data_dir, name).createOrReplaceTempView(name)


def query_tables(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames exposed as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
