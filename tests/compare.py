"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import os
from datetime import date

import duckdb
import numpy as np
import pandas as pd

from wardline.schema import SCHEMAS


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: float(v) if hasattr(v, "as_tuple") else pd.Timestamp(v) if type(v) is date else v)
            if len(s) and s.map(lambda v: type(v) is date).all():
                out[c] = out[c].astype("datetime64[us]")
    return out


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False, key: list[str] | None = None):
    got = _norm(spark_df.toPandas())
    exp = _norm(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        cols = key or list(got.columns)
        got = got.sort_values(cols, kind="mergesort", na_position="first").reset_index(drop=True)
        exp = exp.sort_values(cols, kind="mergesort", na_position="first").reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], exp[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            av = pd.to_numeric(a, errors="coerce").to_numpy(dtype=float)
            bv = pd.to_numeric(b, errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(av, bv, rtol=1e-9, atol=1e-9, equal_nan=True)
            assert ok.all(), (c, got[~ok].head(), exp[~ok].head())
        else:
            an = a.isna().to_numpy()
            bn = b.isna().to_numpy()
            assert (an == bn).all(), (c, got[an != bn].head(), exp[an != bn].head())
            eq = (a[~an].astype(object).to_numpy() == b[~bn].astype(object).to_numpy())
            assert eq.all(), (c, a[~an][~eq].head(), b[~bn][~eq].head())
