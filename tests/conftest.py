"""Shared fixtures: a local Spark session, the test tables, and DuckDB over them.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("stored_ticks", "change_log", "captured_tables", "table_snapshots", "group_offsets")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="tickflow-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tickflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    yield con
    con.close()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            first = s.dropna().head(1)
            if len(first) and isinstance(first.iloc[0], (bytes, bytearray, memoryview)):
                out[c] = s.map(lambda v: None if v is None else bytes(v))
            elif len(first) and hasattr(first.iloc[0], "isoformat") and not isinstance(first.iloc[0], str):
                out[c] = pd.to_datetime(s).astype("datetime64[us]") if not hasattr(first.iloc[0], "hour") else \
                    pd.to_datetime(s, utc=True).dt.tz_localize(None).astype("datetime64[us]")
    return out


def to_pandas(df) -> pd.DataFrame:
    return _normalize(df.toPandas())


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, float_tol: float = 1e-9) -> None:
    """Order-insensitive equality of two frames with the same columns."""
    actual = _normalize(actual)
    expected = _normalize(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)

    def keyed(df: pd.DataFrame) -> pd.DataFrame:
        k = df.copy()
        for c in cols:
            k[c] = k[c].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else v)
        k = k.astype(object).where(pd.notna(k), None)
        return k.sort_values(cols, key=lambda s: s.map(lambda v: (v is None, "" if v is None else str(v)))).reset_index(drop=True)

    a, e = keyed(actual), keyed(expected)
    for c in cols:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            if x is None or y is None:
                assert x is None and y is None, (c, i, x, y, a.iloc[i].to_dict(), e.iloc[i].to_dict())
            elif isinstance(x, float) or isinstance(y, float):
                assert abs(float(x) - float(y)) <= float_tol * max(1.0, abs(float(y))), (c, i, x, y)
            else:
                assert x == y, (c, i, x, y, a.iloc[i].to_dict(), e.iloc[i].to_dict())
