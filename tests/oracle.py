"""Comparing a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "packet_log", "packet_files", "packet_lines", "source_log",
    "traffic_sources", "traffic_profiles", "traffic_rules",
)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    return duck(folder).execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            if s.map(lambda v: isinstance(v, datetime.date)).any():
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
            else:
                out[c] = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key=None, rtol=1e-9, atol=1e-9):
    actual, expected = _normalize(actual), _normalize(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not len(actual):
        return
    key = list(key or [c for c in actual.columns if not pd.api.types.is_float_dtype(actual[c])])
    a = actual.sort_values(key, na_position="first", kind="mergesort").reset_index(drop=True)
    e = expected.sort_values(key, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in actual.columns:
        av, ev = a[c], e[c]
        if pd.api.types.is_float_dtype(av) or pd.api.types.is_float_dtype(ev):
            x, y = av.astype(float).to_numpy(), ev.astype(float).to_numpy()
            ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: {int((~ok).sum())} differ, e.g.\n{a[~ok].head()}\n{e[~ok].head()}"
        elif av.map(lambda v: isinstance(v, tuple) and any(isinstance(x, float) for x in v)).any():
            def close(x, y):
                if not isinstance(x, tuple) or not isinstance(y, tuple):
                    return (not isinstance(x, tuple)) and (not isinstance(y, tuple))
                return len(x) == len(y) and bool(np.isclose(np.array(x, float), np.array(y, float), rtol=rtol, atol=atol).all())
            same = pd.Series([close(x, y) for x, y in zip(av, ev)])
            assert same.all(), f"column {c}: {int((~same).sum())} differ, e.g.\n{a[~same].head()}\n{e[~same].head()}"
        else:
            same = (av.astype(object).where(av.notna(), None) == ev.astype(object).where(ev.notna(), None)) | (
                av.isna() & ev.isna()
            )
            assert same.all(), f"column {c}: {int((~same).sum())} differ, e.g.\n{a[~same].head()}\n{e[~same].head()}"


def spark_to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
