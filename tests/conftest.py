"""Shared fixtures: one local Spark session, the test tables and a DuckDB runner for the
plain-SQL statements that state what each job returns."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from flowsift.session import build_session

TABLES = ("flow_records", "capture_files", "predictions", "training_history", "run_results")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="flowsift-checkpoints-")
    session = build_session("local[4]", shuffle_partitions=4, app_name="flowsift-tests",
                            checkpoint_dir=checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


def run_sql(sql: str, directory: str):
    """Runs a statement in DuckDB over the landed tables of a folder; returns a pandas frame."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(directory, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp) and v.tzinfo is not None:
        return v.tz_convert("UTC").tz_localize(None)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    try:
        import numpy as np

        if isinstance(v, np.ndarray):
            return tuple(_norm(x) for x in v.tolist())
        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b, rel=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of_pandas(pdf, columns):
    return [tuple(_norm(r[c]) for c in columns) for _, r in pdf.iterrows()]


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def assert_same_rows(spark_df, sql: str, directory: str, rel: float = 1e-6, nan_as_null: bool = True):
    """Compares a Spark result with a DuckDB statement: same columns, same multiset of rows."""
    expected = run_sql(sql, directory)
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a = sorted(rows_of_pandas(got, cols), key=sort_key)
    b = sorted(rows_of_pandas(expected, cols), key=sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        assert all(_same(x, y, rel) for x, y in zip(ra, rb)), f"row differs:\n spark {ra}\n sql   {rb}"
