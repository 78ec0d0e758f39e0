"""Distribution tails for test statistics, on NumPy arrays.

Used inside grouped Python stages and Pandas UDFs on small per-group
results (one row per product or family), never on raw rows. The
regularized incomplete beta and gamma functions follow the standard
continued-fraction and series expansions (Press et al., Numerical Recipes,
ch. 6).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 300

_lgamma = np.frompyfunc(math.lgamma, 1, 1)


def _lg(x: np.ndarray) -> np.ndarray:
    return _lgamma(x).astype(float)


def _betacf(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, _MAX_ITER + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if np.all(np.abs(delta - 1.0) < _EPS):
            break
    return h


def betainc(a, b, x) -> np.ndarray:
    """Regularized incomplete beta I_x(a, b), elementwise; NaN where undefined."""
    a, b, x = np.broadcast_arrays(np.asarray(a, float), np.asarray(b, float),
                                  np.asarray(x, float))
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(b) & np.isfinite(x) & (a > 0) & (b > 0)
    out[ok & (x <= 0)] = 0.0
    out[ok & (x >= 1)] = 1.0
    mid = ok & (x > 0) & (x < 1)
    if not mid.any():
        return out
    am, bm, xm = a[mid], b[mid], x[mid]
    lbt = _lg(am + bm) - _lg(am) - _lg(bm) + am * np.log(xm) + bm * np.log1p(-xm)
    bt = np.exp(lbt)
    direct = xm < (am + 1.0) / (am + bm + 2.0)
    res = np.empty_like(xm)
    if direct.any():
        res[direct] = bt[direct] * _betacf(am[direct], bm[direct], xm[direct]) / am[direct]
    flip = ~direct
    if flip.any():
        res[flip] = 1.0 - bt[flip] * _betacf(bm[flip], am[flip], 1.0 - xm[flip]) / bm[flip]
    out[mid] = res
    return out


def gammaincc(a, x) -> np.ndarray:
    """Regularized upper incomplete gamma Q(a, x), elementwise."""
    a, x = np.broadcast_arrays(np.asarray(a, float), np.asarray(x, float))
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(x) & (a > 0) & (x >= 0)
    out[ok & (x == 0)] = 1.0
    pos = ok & (x > 0)
    if not pos.any():
        return out
    ap, xp = a[pos], x[pos]
    res = np.empty_like(xp)
    series = xp < ap + 1.0
    if series.any():
        aa, xx = ap[series], xp[series]
        term = 1.0 / aa
        total = term.copy()
        n = aa.copy()
        for _ in range(_MAX_ITER * 3):
            n = n + 1.0
            term = term * xx / n
            total = total + term
            if np.all(np.abs(term) < np.abs(total) * _EPS):
                break
        p = total * np.exp(-xx + aa * np.log(xx) - _lg(aa))
        res[series] = 1.0 - p
    cf = ~series
    if cf.any():
        aa, xx = ap[cf], xp[cf]
        b = xx + 1.0 - aa
        c = np.full_like(xx, 1.0 / _TINY)
        d = 1.0 / b
        h = d.copy()
        for i in range(1, _MAX_ITER + 1):
            an = -i * (i - aa)
            b = b + 2.0
            d = an * d + b
            d = np.where(np.abs(d) < _TINY, _TINY, d)
            c = b + an / c
            c = np.where(np.abs(c) < _TINY, _TINY, c)
            d = 1.0 / d
            delta = d * c
            h = h * delta
            if np.all(np.abs(delta - 1.0) < _EPS):
                break
        res[cf] = np.exp(-xx + aa * np.log(xx) - _lg(aa)) * h
    out[pos] = res
    return out


def t_two_sided_p(t, df) -> np.ndarray:
    """Two-sided p-value of a Student t statistic."""
    t, df = np.broadcast_arrays(np.asarray(t, float), np.asarray(df, float))
    p = betainc(df / 2.0, 0.5, df / (df + t * t))
    return np.where(np.isinf(t) & (df > 0), 0.0, p)


def f_sf(f, d1, d2) -> np.ndarray:
    """Upper tail of the F distribution."""
    f, d1, d2 = np.broadcast_arrays(np.asarray(f, float), np.asarray(d1, float),
                                    np.asarray(d2, float))
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_sf(x, k) -> np.ndarray:
    """Upper tail of the chi-squared distribution with k degrees of freedom."""
    return gammaincc(np.asarray(k, float) / 2.0, np.asarray(x, float) / 2.0)


def t_quantile(q: float, df) -> np.ndarray:
    """Quantile of Student's t (q > 0.5) by bisection on the two-sided tail, elementwise.

    Sixty halvings of [0, 1e4] reach below 1e-14 in absolute terms.
    """
    df = np.asarray(df, float)
    target = 2.0 * (1.0 - q)
    lo = np.zeros_like(df)
    hi = np.full_like(df, 1e4)
    for _ in range(60):
        mid = (lo + hi) / 2.0
        p = t_two_sided_p(mid, df)
        lo = np.where(p > target, mid, lo)
        hi = np.where(p > target, hi, mid)
    return np.where(df > 0, (lo + hi) / 2.0, np.nan)


def _as_series(values: np.ndarray) -> pd.Series:
    return pd.Series(np.where(np.isfinite(values), values, np.nan))


@pandas_udf(DoubleType())
def t_p_value(t: pd.Series, df: pd.Series) -> pd.Series:
    """Column form of :func:`t_two_sided_p`, Arrow-batched."""
    return _as_series(t_two_sided_p(t.to_numpy(float, na_value=np.nan),
                                    df.to_numpy(float, na_value=np.nan)))


@pandas_udf(DoubleType())
def chi2_p_value(x: pd.Series, k: pd.Series) -> pd.Series:
    return _as_series(chi2_sf(x.to_numpy(float, na_value=np.nan),
                              k.to_numpy(float, na_value=np.nan)))


@pandas_udf(DoubleType())
def f_p_value(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _as_series(f_sf(f.to_numpy(float, na_value=np.nan), d1.to_numpy(float, na_value=np.nan),
                           d2.to_numpy(float, na_value=np.nan)))


def pearson_p(r: Column, n: Column) -> Column:
    """Two-sided p of a correlation r over n rows; 0 when |r| is 1."""
    from pyspark.sql import functions as F
    t = r * F.sqrt((n - 2) / (1 - r * r))
    return F.when(F.abs(r) >= 1, F.lit(0.0)).otherwise(t_p_value(t, (n - 2).cast("double")))
