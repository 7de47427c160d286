"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

SOURCE_TABLES = ["order_drops", "source_orders", "experiment_drops", "customer_profiles", "erasure_requests",
                  "product_catalog",
                 "write_log", "check_results", "maintenance_windows", "access_log", "access_grants"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, ordered: bool = False) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns)
    a = [tuple(_norm(x) for x in r) for r in spark_pdf.itertuples(index=False, name=None)]
    b = [tuple(_norm(x) for x in r) for r in duck_pdf.itertuples(index=False, name=None)]
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y) and all(_same(u, v) for u, v in zip(x, y)), f"row {i}: {x} != {y}"
