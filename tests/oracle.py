"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ["asset_ticks", "asset_history", "intraday_facts", "raw_payloads"]


def run_sql(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            vals = s.dropna()
            if len(vals) and isinstance(vals.iloc[0], decimal.Decimal):
                out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else float(v)).astype("float64")
            elif len(vals) and isinstance(vals.iloc[0], dt.date):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
            elif len(vals) and isinstance(vals.iloc[0], (list, np.ndarray)):
                out[c] = s.map(lambda v: None if v is None else tuple(v))
        if pd.api.types.is_integer_dtype(out[c]) or pd.api.types.is_bool_dtype(out[c]):
            out[c] = out[c].astype("float64")
    return out


def assert_same(spark_df: DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same columns, same multiset of rows; floats equal within tolerance."""
    got = _normalise(spark_df.toPandas())
    exp = _normalise(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    sort_cols = key or list(got.columns)
    got = got.sort_values(sort_cols, na_position="last", kind="mergesort").reset_index(drop=True)
    exp = exp.sort_values(sort_cols, na_position="last", kind="mergesort").reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], exp[c]
        if pd.api.types.is_float_dtype(a) and pd.api.types.is_float_dtype(b):
            an, bn = a.to_numpy(dtype="float64"), b.to_numpy(dtype="float64")
            ok = np.isclose(an, bn, rtol=rtol, atol=atol, equal_nan=True)
            bad = np.where(~ok)[0]
            assert not len(bad), f"column {c}: {len(bad)} rows differ, e.g. {an[bad[:3]]} vs {bn[bad[:3]]} at {bad[:3]}"
        else:
            eq = (a.astype(object).where(a.notna(), None).tolist() == b.astype(object).where(b.notna(), None).tolist())
            if not eq:
                diff = [(i, x, y) for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())) if not (x == y or (pd.isna(x) and pd.isna(y)))]
                assert not diff, f"column {c}: {len(diff)} rows differ, e.g. {diff[:3]}"
