"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB checker."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from engagelens.sources.session import local_session
from engagelens.sources.tables import SCHEMAS, table_path

TABLES = list(SCHEMAS)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session(4, extra={"spark.sql.shuffle.partitions": "4"})
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="engagelens-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def root():
    return data_root()


def duck_for(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = table_path(base_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, np.generic):
        v = v.item()
        return None if isinstance(v, float) and math.isnan(v) else v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def assert_same_rows(spark_df, sql: str, base_dir: str, rel: float = 1e-7, abs_tol: float = 1e-9,
                     views: dict | None = None):
    """The Spark result and the DuckDB result hold the same multiset of rows (floats within tolerance)."""
    got_pdf = spark_df.toPandas()
    con = duck_for(base_dir)
    for name, df in (views or {}).items():
        con.register(name, df.toArrow())
    exp_pdf = con.sql(sql).df()
    assert list(got_pdf.columns) == list(exp_pdf.columns), (list(got_pdf.columns), list(exp_pdf.columns))
    got = sorted([tuple(_norm(v) for v in r) for r in got_pdf.itertuples(index=False)], key=_key)
    exp = sorted([tuple(_norm(v) for v in r) for r in exp_pdf.itertuples(index=False)], key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, (g, e)
                if a is not None:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (g, e)
            else:
                if hasattr(a, "item"):
                    a = a.item()
                if hasattr(b, "item"):
                    b = b.item()
                assert a == b, (g, e)
