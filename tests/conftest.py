"""Shared fixtures: a local Spark session, test-data folders and a DuckDB
connection with one view per raw table."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("trip_records", "taxi_zones", "source_files", "copy_log", "run_requests", "fact_loads", "books")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tripyard-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tripyard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/shared")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def sql_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    return duck(tables_dir).execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    out = []
    for x in row:
        x = _as_comparable(x) if hasattr(x, "isoformat") else x
        out.append((x is None, type(x).__name__, str(x) if x is not None else ""))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return _as_comparable(a) == _as_comparable(b)
    return a == b


def _as_comparable(v):
    if isinstance(v, dt.datetime):
        return v if (v.hour, v.minute, v.second, v.microsecond) != (0, 0, 0, 0) else v.date()
    return v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-9, abs_=1e-6, float_cols=()):
    """Compare as multisets of rows; floats within tolerance."""
    cols = list(expected.columns)
    assert list(actual.columns) == cols, f"columns {list(actual.columns)} != {cols}"
    a = rows_of(actual, cols)
    e = rows_of(expected, cols)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    fidx = [i for i, c in enumerate(cols) if c in float_cols or expected[c].dtype.kind == "f"]
    def sort_key(r):
        return _key(tuple(x for i, x in enumerate(r) if i not in fidx) + tuple(
            round(x, 4) if isinstance(x, float) else x for i, x in enumerate(r) if i in fidx))
    a.sort(key=sort_key)
    e.sort(key=sort_key)
    for ra, re_ in zip(a, e):
        assert all(_close(x, y, rel, abs_) for x, y in zip(ra, re_)), f"{ra} != {re_}"


def check_against_sql(spark_df, tables_dir: str, sql: str, **kw):
    actual = spark_df.toPandas()
    expected = sql_frame(tables_dir, sql)
    assert_same_rows(actual, expected, **kw)
    return actual
