"""Gold tables kept current while landing files stream in.

Each key's surviving copy is kept in a table of survivors.  A micro-batch sets its
rows beside that table: every copy that becomes a survivor adds to its day, and takes
back what the survivor before it had added (an invalid newer copy only takes back).
Changes carry the arrival time of the file behind them, so a batch
may hold many files and still tell how gold stood after each.  Each micro-batch
folds its changes into running sums per day, and gold is read off those: it equals
the batch computation over everything landed so far.  Re-running a batch id is
detected and skipped, so a restart never counts a batch twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.functions import parse
from goldleaf.sources.storage import is_complete, list_dirs, new_workspace, remove_folder

ORDER_RANK = ["landed", "source_file", "order_date", "customer_id", "product", "quantity", "unit_price", "currency"]
EXPERIMENT_RANK = ["landed", "source_file", "experiment_date", "trial_count", "success", "duration_minutes",
                   "researcher_id", "notes"]


def order_rows(stream: DataFrame) -> DataFrame:
    """Landing order rows keyed, validated and priced with Spark expressions."""
    k = F.trim("order_id")
    d = parse.iso_date("order_date")
    q = parse.integer("quantity")
    p = parse.price("unit_price")
    valid = F.coalesce(d.isNotNull() & (q > 0) & p.isNotNull(), F.lit(False))
    return (stream.where(parse.present(k)).select(
        k.alias("key"), F.date_format("landed_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("landed"),
        "source_file", "order_date", "customer_id", "product", "quantity", "unit_price", "currency",
        valid.alias("valid"), F.date_format(d, "yyyy-MM-dd").alias("day"),
        (q * p).alias("rev")))


def experiment_rows(stream: DataFrame) -> DataFrame:
    """Landing experiment rows keyed and validated.

    Sums are kept per day and duration (``day`` holds both): a duration that is
    taken back then leaves no rounding error in the day's mean, however large it was.
    """
    k = parse.std_key("experiment_id")
    d = parse.iso_date("experiment_date")
    t = parse.integer("trial_count")
    dur = parse.number("duration_minutes")
    valid = F.coalesce(d.isNotNull() & (t > 0) & (dur >= 0), F.lit(False))
    return (stream.where(parse.present(k)).select(
        k.alias("key"), F.date_format("landed_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("landed"),
        "source_file", "experiment_date", "trial_count", "success", "duration_minutes", "researcher_id", "notes",
        valid.alias("valid"), F.concat_ws(" ", F.date_format(d, "yyyy-MM-dd"), dur.cast("string")).alias("day"),
        t.alias("trials"), F.when(parse.flag("success"), t).otherwise(0).alias("succ")))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Settings that hold for queries started inside the block; a started query keeps them."""
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextmanager
def state_partitioning(spark: SparkSession, partitions: int | None):
    """Number of state partitions for a query started inside the block.

    A stateful query fixes its state partitioning from the shuffle setting
    when its checkpoint is created and keeps it across restarts; size it to
    the cluster (state per partition) rather than to one batch.
    """
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}):
        yield


class DayStateSink:
    """foreachBatch sink folding per-day deltas into the published gold.

    Each batch writes one folder ``b<batch>-<id>`` of running sums: for every day
    a row per arrival time that changed it, and the row it had before the batch.
    So gold can be read as it stood after any file of the batch.  A folder counts
    once its write completed and readers take the latest complete one, so a
    publish is atomic.  Spark replays at most the first batch after a restart; if
    that batch is already published it is skipped, so a batch is never counted
    twice.
    """

    def __init__(self, spark: SparkSession, root: str, measures: dict[str, str]):
        self.spark, self.root, self.measures = spark, root.rstrip("/"), measures
        self._started = False
        self._current: str | None = None
        self._written: list[str] = []

    def _complete(self) -> list[str]:
        return [d for d in list_dirs(self.spark, self.root) if is_complete(self.spark, f"{self.root}/{d}")]

    def latest(self) -> str | None:
        done = self._complete()
        return f"{self.root}/{done[-1]}" if done else None

    def __call__(self, deltas: DataFrame, batch_id: int) -> None:
        if not self._started:
            self._started = True
            self._current = self.latest()
            if any(d.startswith(f"b{batch_id:010d}-") for d in self._complete()):
                return
        sums = ["n", *self.measures]
        changes = deltas.select("day", "landed", "n", *[F.col(c).cast(t).alias(c) for c, t in self.measures.items()])
        if self._current is not None:
            changes = changes.unionByName(latest_per_day(self.spark.read.parquet(self._current)))
        rows = changes.groupBy("day", "landed").agg(*[F.sum(c).alias(c) for c in sums])
        # One row per day and file of the batch.
        so_far = Window.partitionBy("day").orderBy("landed").rowsBetween(Window.unboundedPreceding, 0)
        folder = f"{self.root}/b{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        rows.select("day", "landed", *[F.sum(c).over(so_far).alias(c) for c in sums]).write.parquet(folder)
        for old in self._written:
            remove_folder(self.spark, old)
        self._current, self._written = folder, [folder]


class SurvivorSink:
    """foreachBatch sink that settles the keys of landing rows and hands the changes per day to ``days``.

    Each batch writes the table of survivors anew, as folder ``b<batch>-<id>``, before
    gold is published.  A batch that is run again starts from the survivors before it.
    """

    def __init__(self, days: DayStateSink, rank: list[str]):
        self.days, self.rank = days, rank
        self.root = f"{days.root}_survivors"
        self._written: list[str] = []

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark = self.days.spark
        # The stream's own session plans without adaptive execution, so it only stores the rows.
        landed = new_workspace(spark, "landed")
        rows.write.parquet(landed)
        folder = f"{self.root}/b{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        before = [d for d in list_dirs(spark, self.root)
                  if d < f"b{batch_id:010d}" and is_complete(spark, f"{self.root}/{d}")]
        held = spark.read.parquet(f"{self.root}/{before[-1]}") if before else None
        settle(spark.read.schema(rows.schema).parquet(landed), held, self.rank, list(self.days.measures)).write.parquet(folder)
        self.days(day_changes(spark.read.parquet(folder), list(self.days.measures)), batch_id)
        for old in [landed, *self._written]:
            remove_folder(spark, old)
        self._written = [folder]


def settle(new: DataFrame, held: DataFrame | None, rank: list[str], measures: list[str]) -> DataFrame:
    """Copies that survive, or did so until a greater one arrived: ``until`` is when, null for the survivors.

    ``held`` is the result for the rows before.  A file's rows come in one batch, so a
    held copy never ties with a new one in arrival time and file, and needs no other ``rank``.
    """
    kept = ["key", "landed", "source_file", "valid", "day", *measures]
    copies = new.select(*kept, *[c for c in rank if c not in kept], F.lit(False).alias("held"))
    if held is not None:
        copies = copies.unionByName(held.where("until is null").select(*kept, F.lit(True).alias("held")), allowMissingColumns=True)
    newest_first = Window.partitionBy("key").orderBy(*[F.col(c).desc_nulls_last() for c in [*rank, "held"]])
    above = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    return copies.select(*kept, "held", F.lag("landed").over(newest_first).alias("until"),
                         F.max("held").over(above).alias("outdated")).where("outdated is not true").drop("outdated")


def day_changes(settled: DataFrame, measures: list[str]) -> DataFrame:
    """What settled copies add to their day as they arrive, and take back when a greater one does."""
    steps = F.array_compact(F.array(
        F.when(~F.col("held"), F.struct("landed", F.lit(1).alias("n"))),
        F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("landed"), F.lit(-1).alias("n")))))
    return settled.where("valid").select("day", *measures, F.inline(steps)).select(
        "day", "landed", "n", *[F.when(F.col("n") < 0, -F.col(c)).otherwise(F.col(c)).alias(c) for c in measures])


def latest_per_day(sums: DataFrame) -> DataFrame:
    """The last running sums of each day that still has rows."""
    rest = [c for c in sums.columns if c not in ("day", "landed")]
    last = sums.groupBy("day").agg(F.max(F.struct("landed", *rest)).alias("last"))
    return last.select("day", "last.*").where("n > 0")


def read_gold(spark: SparkSession, root: str, publish: Callable[[DataFrame], DataFrame],
              after: str | None = None) -> DataFrame:
    """Gold as of the latest complete batch under ``root``.

    ``publish`` makes gold's columns from the running sums.  ``after`` (an arrival
    time as text) gives gold as it stood after that file of the latest batch.
    """
    latest = DayStateSink(spark, root, {}).latest()
    if latest is None:
        raise FileNotFoundError(f"no gold published under {root}")
    sums = spark.read.parquet(latest)
    return publish(latest_per_day(sums if after is None else sums.where(F.col("landed") <= after)))


def publish_revenue(state: DataFrame) -> DataFrame:
    """Sales gold columns (order_date text, daily_revenue number) from the running sums."""
    return state.select(F.col("day").alias("order_date"), F.col("rev").cast("double").alias("daily_revenue"))


def publish_experiments(state: DataFrame) -> DataFrame:
    """Research gold's five contract fields from the running sums per day and duration."""
    minutes = F.substring_index("day", " ", -1).cast("double") * F.col("n")
    days = state.groupBy(F.substring_index("day", " ", 1).alias("experiment_date")).agg(
        *[F.sum(c).cast("double").alias(c) for c in ("trials", "succ", "n")], F.sum(minutes).alias("minutes"))
    return days.select(
        "experiment_date", F.col("trials").alias("total_trials"), F.col("succ").alias("successful_trials"),
        (F.col("succ") / F.col("trials")).alias("success_rate"), (F.col("minutes") / F.col("n")).alias("avg_duration_minutes"))


def run_gold_stream(rows: DataFrame, rank: list[str], measures: dict[str, str], root: str,
                    checkpoint: str, state_partitions: int | None = None) -> None:
    sink = SurvivorSink(DayStateSink(rows.sparkSession, root, measures), rank)
    with state_partitioning(rows.sparkSession, state_partitions):
        q = (rows.writeStream.outputMode("append").foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()


def daily_revenue_stream(stream: DataFrame, root: str, checkpoint: str,
                         state_partitions: int | None = None) -> None:
    """Keep sales gold under ``root`` equal to daily revenue over all landed rows."""
    run_gold_stream(order_rows(stream), ORDER_RANK, {"rev": "decimal(38,2)"}, root, checkpoint,
                    state_partitions)


def experiment_metrics_stream(stream: DataFrame, root: str, checkpoint: str,
                              state_partitions: int | None = None) -> None:
    """Keep research gold under ``root`` equal to the daily metrics over all landed rows."""
    run_gold_stream(experiment_rows(stream), EXPERIMENT_RANK,
                    {"trials": "bigint", "succ": "bigint"}, root, checkpoint,
                    state_partitions)
