"""Session settings that every job in the package relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs assume: adaptive execution re-plans joins and coalesces
# shuffle partitions from measured sizes, and splits skewed join partitions.
# Streaming state (every seen event id, open counts) lives in
# RocksDB on local disk rather than in executor memory, with changelog
# checkpoints so each micro-batch uploads only what changed.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(app_name: str = "goldleaf", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
