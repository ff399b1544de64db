"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["parcel_snapshots", "recorded_sales", "area_centres", "search_space"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            out[c] = s.map(_plain)
    return out


def _plain(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    return v


def _missing(v) -> bool:
    return v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v))


def _sort_key(v):
    if _missing(v):
        return (0, "")
    if isinstance(v, (bool, np.bool_)):
        return (1, float(v))
    if isinstance(v, (int, float, np.integer, np.floating)):
        return (1, float(v))
    if isinstance(v, pd.Timestamp):
        return (3, v.value)
    return (2, str(v))


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    actual = _normalise(spark_df.toPandas())
    expected = _normalise(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)

    def rows(frame):
        recs = [tuple(r) for r in frame.itertuples(index=False, name=None)]
        return sorted(recs, key=lambda r: tuple(_sort_key(v) for v in r))

    for a, e in zip(rows(actual), rows(expected)):
        for name, x, y in zip(cols, a, e):
            x_missing, y_missing = _missing(x), _missing(y)
            if x_missing or y_missing:
                assert x_missing and y_missing, (name, a, e)
            elif isinstance(x, (float, np.floating)) or isinstance(y, (float, np.floating)):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (name, a, e)
            else:
                assert x == y or str(x) == str(y), (name, a, e)
