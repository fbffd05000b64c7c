"""Shared fixtures: a local Spark session and the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
The session runs in a non-UTC time zone on purpose, so that any job that
leaned on the session zone would show it.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("riskforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskforge-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA or (isinstance(v, pd.Timestamp) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return v.tolist()
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None, rel=1e-9, abs_=1e-9):
    """Same columns, same row count, and equal values after sorting by ``keys``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    keys = keys or list(actual.columns)
    a = actual.sort_values(keys, ignore_index=True)
    e = expected.sort_values(keys, ignore_index=True)
    for col in a.columns:
        for i, (x, y) in enumerate(zip(a[col].tolist(), e[col].tolist())):
            x, y = _norm(x), _norm(y)
            if x is None or y is None:
                assert x is None and y is None, (col, i, x, y)
            elif isinstance(x, list) and isinstance(y, list):
                assert len(x) == len(y), (col, i, x, y)
                for xe, ye in zip(x, y):
                    if isinstance(xe, float) or isinstance(ye, float):
                        assert math.isclose(float(xe), float(ye), rel_tol=rel, abs_tol=abs_), (col, i, x, y)
                    else:
                        assert xe == ye, (col, i, x, y)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (col, i, x, y)
            else:
                assert x == y, (col, i, x, y)


def spark_pandas(df) -> pd.DataFrame:
    """Collect a small result to pandas, with timestamps as UTC wall time."""
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)
