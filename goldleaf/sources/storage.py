"""Layered tables as plain Parquet folders, written behind gates, with a table of runs.

Rows are computed once, into a folder of the run, and counted against their gate on
the way.  Only rows that have passed are written over the table, so a failed gate
leaves it as it was.  Every write adds a row to the run table (``_runs``), an
ordinary table that tells when each table was written and how many rows it has had.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.operators.schema import check_evolution

RUNS = "_runs"
RUNS_SCHEMA = ("table_name string, written_at timestamp_ntz, mode string, rows_written bigint, rows_removed bigint, "
               "run_date date")


class GateFailed(RuntimeError):
    """A quality gate stopped publication; ``metrics`` holds the counts."""

    def __init__(self, table: str, failures: dict[str, int], metrics: dict[str, int]):
        self.table = table
        self.failures = failures
        self.metrics = metrics
        super().__init__(f"gate for {table} failed: {failures}")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Tables written by jobs live below it, so every executor sees them.  On a
    local master with no setting, a scratch folder is created and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="goldleaf-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared root."""
    return f"{shared_root(spark)}/goldleaf/{name}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_folder(spark: SparkSession, path: str) -> None:
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def move_folder(spark: SparkSession, path: str, to: str) -> bool:
    """Give a folder its final place; False, with nothing moved, if something is there or it is on another file system."""
    (fs, source), (there, target) = _hadoop_path(spark, path), _hadoop_path(spark, to)
    if not fs.getUri().equals(there.getUri()) or there.exists(target):
        return False
    there.mkdirs(target.getParent())
    return bool(fs.rename(source, target))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty if it does not exist)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Paths of all files below ``path`` (for audits of what is stored)."""
    fs, p = _hadoop_path(spark, path)
    out = []
    if not fs.exists(p):
        return out
    it = fs.listFiles(p, True)
    while it.hasNext():
        out.append(it.next().getPath().toString())
    return out


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once: written below the shared root and read from there."""
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Checked:
    """Rows that have passed the gate of ``table``, stored for the run that publishes them."""

    table: str
    rows: DataFrame
    count: int
    path: str
    # The columns that the stored rows' folders are named by.
    parts: tuple[str, ...] = ()


@dataclass
class Layers:
    """The layered tables of one or more products under a root folder.

    One run at a time may write to a table.  ``run_date``, if set, is noted with
    every write: the date that the run is for.
    """

    spark: SparkSession
    root: str
    run_date: dt.date | None = None

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str, evolved: bool = False) -> DataFrame:
        """A table's rows.  ``evolved`` looks at all its files for columns that later appends have added."""
        return self.spark.read.option("mergeSchema", str(evolved).lower()).parquet(self.path(table))

    def partition(self, table: str) -> str | None:
        """The column that a table's folders are named by, if it has any."""
        return next((name.split("=")[0] for name in list_dirs(self.spark, self.path(table)) if "=" in name), None)

    def check(self, df: DataFrame, table: str, rules: dict[str, Column] | None = None, min_rows: int = 0,
              partition_by: tuple[str, ...] = ()) -> Checked:
        """Compute ``df`` once and hold it against the gate of ``table``; raises ``GateFailed``.

        ``rules`` maps a rule name to a condition every row must meet; a row
        fails a rule only where the condition is false (null passes, so a
        not-null rule must say ``isNotNull``).  Rows are counted while they are
        written, so the gate costs no extra pass over the data.  With ``partition_by``
        they are stored in the folders that a new table gets.
        """
        rules = rules or {}
        path = new_workspace(self.spark, "checked")
        seen = Observation(f"gate-{uuid.uuid4().hex[:12]}")
        self._together(df, partition_by).observe(seen, F.count(F.lit(1)).alias("rows"), *[
            F.count_if(~rule).alias(name) for name, rule in rules.items()]).write.partitionBy(*partition_by).parquet(path)
        counts = {name: int(n or 0) for name, n in seen.get.items()}
        failures = {name: counts[name] for name in rules if counts[name]}
        if counts["rows"] < min_rows:
            failures["min_rows"] = counts["rows"]
        if failures:
            remove_folder(self.spark, path)
            raise GateFailed(table, failures, counts)
        return Checked(table, self.spark.read.schema(df.schema).parquet(path).select(*df.columns), counts["rows"], path, partition_by)

    def _together(self, rows: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
        """Rows brought together by partition, so no task sorts rows of all of them."""
        return rows.hint("rebalance", *partition_by) if partition_by else rows

    def publish(self, checked: Checked, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write checked rows over their table, whole.  If there is none yet, the stored rows become the table as they are."""
        if checked.parts != partition_by or not move_folder(self.spark, checked.path, self.path(checked.table)):
            self._together(checked.rows, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(checked.table))
        self.log(checked.table, "Overwrite", checked.count)
        remove_folder(self.spark, checked.path)
        return self._written(checked.table, checked.rows)

    def replace(self, df: DataFrame, table: str, partition_by: tuple[str, ...] = (), rules: dict[str, Column] | None = None,
                min_rows: int = 0) -> DataFrame:
        """Check ``df`` and write it over ``table``, which it may have been read from."""
        return self.publish(self.check(df, table, rules, min_rows, () if self.exists(table) else partition_by), partition_by)

    def publish_parts(self, checked: Checked, part: str, gone: list, removed: int = 0) -> None:
        """Write checked rows over the partitions of ``part`` that they are in; all others keep their files.

        ``gone`` lists partitions that have no rows any more, and ``removed`` counts
        the rows that the written and emptied partitions held before.
        """
        self.write_parts(checked.rows, checked.table, part, gone, checked.count, removed)
        remove_folder(self.spark, checked.path)

    def write_parts(self, rows: DataFrame, table: str, part: str, gone: list, written: int, removed: int) -> None:
        """The same for rows without a gate, ``written`` in number, which may come from the partitions that they replace.

        Spark puts the new files in place of the old ones when all of them are written.
        """
        path = self.path(table)
        # Spark puts each partition in as few files as its size allows.
        self._together(rows, (part,)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)
        for value in gone:
            rows.where("false").drop(part).write.mode("overwrite").parquet(f"{path}/{part}={value}")
        self.log(table, "Overwrite partitions", written, removed)

    def append(self, df: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Add rows to a table and return all of it; the schema may only gain nullable columns."""
        fields = list(df.schema)
        if self.exists(table):
            old = self.read(table, evolved=True).schema
            check_evolution(old, df.schema)
            fields = [*old, *[f for f in df.schema if f.name not in old.fieldNames()]]
        seen = Observation(f"append-{uuid.uuid4().hex[:12]}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy(*partition_by).parquet(self.path(table))
        self.log(table, "Append", seen.get["rows"])
        return self.spark.read.schema(T.StructType(fields)).parquet(self.path(table)).select(*[f.name for f in fields])

    def _written(self, table: str, rows: DataFrame) -> DataFrame:
        """The table just written; its schema is known, also where no rows were."""
        return self.spark.read.schema(rows.schema).parquet(self.path(table)).select(*rows.columns)

    def log(self, table: str, mode: str, written: int, removed: int = 0) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
        values = zip([table, now, mode, written, removed, self.run_date], T.StructType.fromDDL(RUNS_SCHEMA))
        self.spark.range(1, numPartitions=1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in values]).write.mode(
            "append").parquet(self.path(RUNS))

    def history(self, table: str | None = None) -> DataFrame:
        """One row per write: its number in the table (``version``, from 0), the rows it wrote and the rows there after it."""
        runs = self.spark.read.schema(RUNS_SCHEMA).parquet(self.path(RUNS))
        writes = Window.partitionBy("table_name").orderBy("written_at")
        # Whole overwrites start the count anew.
        runs = (runs if table is None else runs.where(F.col("table_name") == table)).select(
            "*", (F.row_number().over(writes) - 1).cast("bigint").alias("version"),
            F.count_if(F.col("mode") == "Overwrite").over(writes).alias("_era"))
        since = Window.partitionBy("table_name", "_era").orderBy("written_at")
        return runs.withColumn("table_rows", F.sum(F.col("rows_written") - F.col("rows_removed")).over(since)).drop("_era")
