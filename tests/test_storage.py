"""Layered tables: whole and partial overwrites behind gates, and the table of runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from goldleaf.sources.storage import GateFailed, Layers, list_files


def table(spark, *values):
    return spark.createDataFrame([(v, dt.date(2025, 1, 1)) for v in values], "x string, d date")


def held(store, name="t"):
    return sorted(r.x for r in store.read(name).collect())


def test_history_counts_the_rows_of_every_write(spark, tmp_path):
    store = Layers(spark, str(tmp_path))
    store.append(table(spark, "a", "b").coalesce(1), "t", partition_by=("d",))
    store.replace(store.read("t").where("x = 'a'"), "t", partition_by=("d",))
    Layers(spark, str(tmp_path)).append(table(spark, "c").coalesce(1), "t", partition_by=("d",))
    assert held(store) == ["a", "c"]
    log = store.history("t").orderBy("version").collect()
    assert [(r.version, r.mode, r.rows_written, r.table_rows) for r in log] == [
        (0, "Append", 2, 2), (1, "Overwrite", 1, 1), (2, "Append", 1, 2)]


def test_only_written_partitions_change(spark, tmp_path):
    store = Layers(spark, str(tmp_path))
    rows = spark.createDataFrame([("a", "p"), ("b", "q"), ("c", "r")], "x string, part string")
    store.replace(rows, "t", partition_by=("part",))
    files = {f for f in list_files(spark, store.path("t")) if "part=r" in f}
    store.publish_parts(store.check(spark.createDataFrame([("new", "q")], rows.schema), "t"), "part", ["p"], 2)
    assert held(store) == ["c", "new"]
    assert files == {f for f in list_files(spark, store.path("t")) if "part=r" in f}
    assert store.history("t").orderBy("version").collect()[-1].table_rows == 2
    assert store.partition("t") == "part"


def test_empty_partitioned_result_reads_back(spark, tmp_path):
    store = Layers(spark, str(tmp_path))
    out = store.replace(table(spark, "a").where("false"), "t", partition_by=("d",))
    assert out.count() == 0 and out.columns == ["x", "d"]


def test_new_tables_take_the_checked_files_as_they_are(spark, tmp_path):
    store = Layers(spark, str(tmp_path))
    for name, parts in (("whole", ()), ("parted", ("x",))):
        checked = store.check(table(spark, "a", "b"), name, partition_by=parts)
        names = {f.removeprefix("file:").removeprefix(checked.path.removeprefix("file:")) for f in list_files(spark, checked.path)}
        out = store.publish(checked, parts)
        assert names == {f.removeprefix(f"file:{store.path(name)}") for f in list_files(spark, store.path(name))}
        assert sorted(r.x for r in out.collect()) == ["a", "b"] and out.columns == ["x", "d"]
        store.replace(store.read(name).where("x = 'b'"), name, parts)
        assert held(store, name) == ["b"]


def test_partitions_can_be_replaced_by_their_own_rows(spark, tmp_path):
    store = Layers(spark, str(tmp_path))
    store.replace(spark.createDataFrame([("a", "p"), ("b", "p"), ("c", "q")], "x string, part string"), "t", ("part",))
    store.write_parts(store.read("t").where("x = 'b'"), "t", "part", ["q"], 1, 3)
    assert held(store) == ["b"]
    assert store.history("t").orderBy("version").collect()[-1].table_rows == 1


def test_checked_rows_are_published_only_when_all_gates_hold(spark, tmp_path):
    store = Layers(spark, str(tmp_path))
    for name in ("silver", "gold"):
        store.replace(table(spark, "old"), name)
    with pytest.raises(GateFailed):
        silver = store.check(table(spark, "new"), "silver")
        gold = store.check(silver.rows, "gold", rules={"is_old": F.col("x") == "old"})
        store.publish(silver), store.publish(gold)
    assert held(store, "silver") == held(store, "gold") == ["old"]


def test_rows_of_a_partition_are_written_together(spark, tmp_path):
    """No task gets, and sorts, rows of all partitions."""
    store = Layers(spark, str(tmp_path))
    store.replace(spark.range(0, 4000, numPartitions=8).selectExpr("id", "id % 3 AS part"), "t", ("part",))
    assert len([f for f in list_files(spark, f"{tmp_path}/t") if f.endswith(".parquet")]) == 3
    assert store.read("t").count() == 4000
