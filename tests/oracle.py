"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("iso_country", "country", "city", "city_location", "temperature",
          "climate_condition", "observations", "tracked_city", "landed_response")


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (decimal.Decimal, float)):
        return float(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _rows(records):
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                            for v in r))


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same(spark_df, con, sql: str, tol: float = 1e-9, ordered: bool = False):
    """Assert equal columns and equal rows (order-insensitive unless ``ordered``)."""
    got_cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = rel.fetchall()
    assert got_cols == want_cols, (got_cols, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    if ordered:
        g, w = [tuple(_norm(v) for v in r) for r in got], [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = _rows(got), _rows(want)
    for a, b in zip(g, w):
        assert len(a) == len(b)
        assert all(_close(x, y, tol) for x, y in zip(a, b)), (a, b)
