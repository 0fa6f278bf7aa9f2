"""Comparison helpers: Spark results against DuckDB statements of the same rules."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ["readings", "stations", "series_levels", "holdout_requests", "posterior_draws", "saved_draws"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        s = out[col]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[col] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[col] = s.astype("datetime64[us]")
        elif s.dtype == object:
            sample = s.dropna()
            if len(sample) and isinstance(sample.iloc[0], (dt.date, dt.datetime)):
                out[col] = pd.to_datetime(s).astype("datetime64[us]")
        if pd.api.types.is_bool_dtype(out[col]) or pd.api.types.is_integer_dtype(out[col]):
            out[col] = out[col].astype("float64")
        if str(out[col].dtype) in ("Int64", "Int32", "boolean", "Float64"):
            out[col] = out[col].astype("float64")
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-7,
                atol: float = 1e-7) -> None:
    """Same columns, same rows (as multisets), numbers equal up to tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalise(actual), _normalise(expected)
    numeric = [c for c in a.columns if pd.api.types.is_float_dtype(a[c])]
    others = [c for c in a.columns if c not in numeric]
    order = others + numeric
    a_sorted = a.assign(**{c: a[c].round(6) for c in numeric}).sort_values(order, na_position="first")
    e_sorted = e.assign(**{c: e[c].round(6) for c in numeric}).sort_values(order, na_position="first")
    a = a.loc[a_sorted.index].reset_index(drop=True)
    e = e.loc[e_sorted.index].reset_index(drop=True)
    for col in others:
        left, right = a[col], e[col]
        both_null = left.isna() & right.isna()
        bad = ~(both_null | (left == right))
        assert not bad.any(), f"{col}: {a[bad].head(3).to_dict('records')} vs {e[bad].head(3).to_dict('records')}"
    for col in numeric:
        left, right = a[col].to_numpy(float), e[col].astype(float).to_numpy()
        ok = np.isclose(left, right, rtol=rtol, atol=atol, equal_nan=True)
        ok |= np.isinf(left) & np.isinf(right) & (np.sign(left) == np.sign(right))
        assert ok.all(), f"{col}: {a[~ok].head(3).to_dict('records')} vs {e[~ok].head(3).to_dict('records')}"
