"""The audit stream of access events: deduplication and hourly counts.

Redelivered events repeat the whole row and may arrive far apart, so the
deduplication keeps every seen ``access_id`` in the state store (no watermark:
a watermark would let a late copy through or drop a late event).  The hourly
counts aggregate the deduplicated stream in update mode; each micro-batch
upserts the windows it changed into the counts table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.sources.storage import Layers, written_once
from goldleaf.streaming.gold import state_partitioning


def audit_stream(spark: SparkSession, folder: str, schema: T.StructType,
                 files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(folder)


def dedupe_events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["access_id"])


def run_dedup(events: DataFrame, table_path: str, checkpoint: str, state_partitions: int | None = None) -> None:
    """Append each event once to the deduplicated audit table."""
    with state_partitioning(events.sparkSession, state_partitions):
        q = (dedupe_events(events).writeStream.format("parquet").outputMode("append")
             .option("path", table_path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()


def hourly_counts(events: DataFrame) -> DataFrame:
    pii = F.coalesce(F.size("pii_fields_accessed") > 0, F.lit(False))
    return (dedupe_events(events)
            .groupBy("data_product", F.window("ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("outcome") == "failed").alias("failed"),
                 F.count_if(F.col("outcome") == "denied").alias("denied"),
                 F.count_if(pii).alias("pii_events"))
            .select("data_product", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    "events", "failed", "denied", "pii_events"))


class UpsertSink:
    """foreachBatch sink replacing the rows of the keys a batch updated.

    The table is partitioned by day, taken from the column ``time``, and only days
    that the batch touches are written.  A batch holds the full counts of its keys,
    so running it again changes nothing.
    """

    def __init__(self, store: Layers, table: str, keys: list[str], time: str):
        self.store, self.table, self.keys, self.time = store, table, keys, time

    def __call__(self, updated: DataFrame, batch_id: int) -> None:
        # The batch is read several times, but its state is worked out once.
        updated = written_once(updated.withColumn("day", F.to_date(self.time)), "updated-counts")
        days = [row["day"] for row in updated.select("day").distinct().collect()]
        if not days:
            return
        new, before = updated, 0
        if self.store.exists(self.table):
            current = self.store.read(self.table).where(F.col("day").isin(days)).select(*updated.columns)
            before = current.count()
            new = current.join(updated.select(*self.keys), self.keys, "left_anti").unionByName(updated)
        self.store.publish_parts(self.store.check(new, self.table), "day", [], before)


def run_hourly_counts(events: DataFrame, store: Layers, table: str, checkpoint: str,
                      state_partitions: int | None = None) -> None:
    with state_partitioning(events.sparkSession, state_partitions):
        q = (hourly_counts(events).writeStream.outputMode("update")
             .foreachBatch(UpsertSink(store, table, ["data_product", "window_start"], "window_start"))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()
