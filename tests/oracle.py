"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

from pricewell.sources.schemas import TABLES


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object:
            sample = s.dropna()
            if len(sample) and hasattr(sample.iloc[0], "isoformat") and not isinstance(sample.iloc[0], str):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
            elif len(sample) and isinstance(sample.iloc[0], (list, np.ndarray)):
                out[c] = s.map(lambda v: None if v is None else tuple(v))
    return out


def _sort(df: pd.DataFrame, keys) -> pd.DataFrame:
    # Keys first, then every other column, so rows that share the keys still
    # line up the same way on both sides.
    cols = list(keys or []) + [c for c in df.columns if c not in (keys or [])]
    tmp = df.copy()
    sort_cols = []
    for c in cols:
        k = f"__k_{c}"
        tmp[k] = tmp[c].map(lambda v: (1, "") if _none(v) is None else (0, str(v) if not isinstance(v, (int, float, np.integer, np.floating)) else f"{float(v):+.9e}"))
        sort_cols.append(k)
    return tmp.sort_values(sort_cols, kind="mergesort").drop(columns=sort_cols).reset_index(drop=True)


def _none(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v):
        return None
    return v


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys=None, ordered=False,
                rtol: float = 1e-6, atol: float = 1e-6) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"rows: {len(actual)} != {len(expected)}"
    a, e = _normalize(actual), _normalize(expected)
    if not ordered:
        a, e = _sort(a, keys), _sort(e, keys)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv = x.astype(float).to_numpy()
            yv = y.astype(float).to_numpy()
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rtol, atol=atol) | both_nan
            assert close.all(), f"column {c}: first mismatch at {np.where(~close)[0][:5]}: {xv[~close][:5]} vs {yv[~close][:5]}"
        else:
            xs = [_none(v) for v in x]
            ys = [_none(v) for v in y]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if not (p is None and q is None) and p != q]
            assert not bad, f"column {c}: mismatch at rows {bad[:5]}: {[xs[i] for i in bad[:3]]} vs {[ys[i] for i in bad[:3]]}"


def check(spark_df, sql: str, base_dir: str, keys=None, ordered=False, **tol) -> None:
    actual = spark_df.toPandas()
    expected = duck(base_dir).sql(sql).df()
    assert_same(actual, expected, keys=keys, ordered=ordered, **tol)
