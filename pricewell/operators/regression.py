"""Grouped ordinary least squares from moments.

Each group's rows are reduced by one Spark aggregation (partial aggregates
in every map task, one shuffle on the group key) to its row count, column
sums and cross-product sums. Only that row of O(p^2) numbers per group
reaches Python, where the centered normal equations are solved with a
rank-aware pseudo-inverse. The cost of the Python step therefore depends on
the number of groups and regressors, never on the number of input rows,
and a group may be arbitrarily large or skewed.

Columns with no variance in a group (a month never seen, a control that was
switched off) are left out of that group's fit and get null coefficients.
The rank ``k`` counts the intercept; tests use Student's t with ``n - k``
degrees of freedom.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StructField,
                               StructType)

from pricewell.functions.stats import f_sf, t_quantile, t_two_sided_p
from pricewell.session import ship_package

# Eigenvalues of the scaled cross-product matrix below this share of the
# largest are treated as zero (exact collinearity).
RANK_TOL = 1e-10

FIT_FIELDS = [
    StructField("n", LongType()),
    StructField("rank", IntegerType()),
    StructField("intercept", DoubleType()),
    StructField("coef", ArrayType(DoubleType())),
    StructField("se", ArrayType(DoubleType())),
    StructField("tstat", ArrayType(DoubleType())),
    StructField("pvalue", ArrayType(DoubleType())),
    StructField("t_crit", DoubleType()),
    StructField("ssr", DoubleType()),
    StructField("sst", DoubleType()),
]


def _pairs(p: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(p) for j in range(i, p)]


def moment_columns(xs: Sequence[str], y: str) -> list[Column]:
    """Aggregates of n, sums, cross products and the y sum of squares, packed in arrays."""
    yc = F.col(y)
    xc = [F.col(x) for x in xs]
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum(yc).alias("_sy"),
        F.sum(yc * yc).alias("_syy"),
        F.array(*[F.sum(x) for x in xc]).alias("_sx"),
        F.array(*[F.sum(x * yc) for x in xc]).alias("_sxy"),
        F.array(*[F.sum(xc[i] * xc[j]) for i, j in _pairs(len(xs))]).alias("_sxx"),
    ]


def solve_moments(n: int, sx: np.ndarray, sy: float, sxx: np.ndarray, sxy: np.ndarray,
                  syy: float) -> dict:
    """OLS with intercept from raw moments; inactive columns come back as NaN."""
    p = len(sx)
    xbar = sx / n
    ybar = sy / n
    s = sxx - n * np.outer(xbar, xbar)
    s_xy = sxy - n * xbar * ybar
    s_yy = max(syy - n * ybar * ybar, 0.0)
    diag = np.diag(s)
    raw = np.diag(sxx)
    active = np.where(diag > 1e-12 * np.maximum(raw, 1e-300))[0]
    coef = np.full(p, np.nan)
    var_diag = np.full(p, np.nan)
    rank = 1
    ssr = s_yy
    if len(active):
        d = np.sqrt(diag[active])
        c = s[np.ix_(active, active)] / np.outer(d, d)
        w, v = np.linalg.eigh(c)
        keep = w > w.max() * RANK_TOL
        cinv = (v[:, keep] / w[keep]) @ v[:, keep].T
        b = cinv @ (s_xy[active] / d) / d
        coef[active] = b
        var_diag[active] = np.diag(cinv) / (d * d)
        rank = int(keep.sum()) + 1
        ssr = max(s_yy - float(b @ s_xy[active]), 0.0)
    intercept = ybar - float(np.nansum(xbar * np.where(np.isnan(coef), 0.0, coef)))
    dof = n - rank
    sigma2 = ssr / dof if dof > 0 else np.nan
    se = np.sqrt(sigma2 * var_diag)
    with np.errstate(divide="ignore", invalid="ignore"):
        t = coef / se
    return {"n": int(n), "rank": rank, "intercept": intercept, "coef": coef, "se": se,
            "tstat": t, "dof": dof, "ssr": ssr, "sst": s_yy}


def add_inference(fits: list[dict]) -> None:
    """Two-sided p-values and the 97.5 % t quantile of many fits in one vectorized pass."""
    if not fits:
        return
    dof = np.array([float(f["dof"]) for f in fits])
    ok = dof > 0
    crit = np.full(len(fits), np.nan)
    if ok.any():
        crit[ok] = t_quantile(0.975, dof[ok])
    for f, c in zip(fits, crit):
        f["t_crit"] = c
        f["pvalue"] = (t_two_sided_p(f["tstat"], np.full(len(f["tstat"]), float(f["dof"])))
                       if f["dof"] > 0 else np.full(len(f["tstat"]), np.nan))


def _nullable(a: np.ndarray) -> list:
    return [None if not np.isfinite(v) else float(v) for v in a]


def _unpacked(r: dict, p: int) -> tuple:
    """n, sums of x and y, and cross products xx, xy and yy of one row of moments."""
    sxx = np.zeros((p, p))
    for (i, j), v in zip(_pairs(p), r["_sxx"]):
        sxx[i, j] = sxx[j, i] = 0.0 if v is None else v
    return int(r["_n"]), np.asarray(r["_sx"], float), float(r["_sy"]), sxx, np.asarray(r["_sxy"], float), float(r["_syy"])


def _solver(keys: list[str], p: int):
    def solve(batches):
        for pdf in batches:
            out = []
            records = pdf.to_dict("records")
            fits = []
            for r in records:
                fits.append(solve_moments(*_unpacked(r, p)))
            add_inference(fits)
            for r, fit in zip(records, fits):
                rec = {k: r[k] for k in keys}
                rec.update({
                    "n": fit["n"], "rank": fit["rank"],
                    "intercept": float(fit["intercept"]) if np.isfinite(fit["intercept"]) else None,
                    "coef": _nullable(fit["coef"]), "se": _nullable(fit["se"]),
                    "tstat": _nullable(fit["tstat"]), "pvalue": _nullable(fit["pvalue"]),
                    "t_crit": fit["t_crit"] if np.isfinite(fit["t_crit"]) else None,
                    "ssr": fit["ssr"], "sst": fit["sst"]})
                out.append(rec)
            yield pd.DataFrame(out, columns=keys + [f.name for f in FIT_FIELDS])

    return solve


def grouped_moments(df: DataFrame, keys: Sequence[str], xs: Sequence[str], y: str, min_rows: int = 1) -> DataFrame:
    """Counts, sums and cross products of each group's complete rows, one row per group."""
    ship_package(df.sparkSession)
    complete = df
    for c in [y, *xs]:  # one simple filter each, which Spark removes where a column is never null
        complete = complete.filter(F.col(c).isNotNull())
    return complete.groupBy(*keys).agg(*moment_columns(xs, y)).filter(F.col("_n") >= min_rows)


def nested_ols(df: DataFrame, key: str, xs: Sequence[str], models: dict[str, int], y: str, min_rows: int = 1) -> DataFrame:
    """Several least-squares fits per group from one matrix of sums.

    ``models`` names each model and how many of the first ``xs`` it uses. The
    result has ``key``, ``model``, ``n``, ``rank`` (with the intercept), ``first``
    (coefficient of the first regressor, null where the others determine
    it), ``ssr``, ``sst``, and the overall F test in ``f_statistic`` and
    ``f_pvalue``. Sums of squares that are mere rounding become 0.
    """
    p = len(xs)

    def solve(batches):
        for rows in batches:
            out = []
            for r in rows.to_dict("records"):
                n, sx, sy, sxx, sxy, syy = _unpacked(r, p)
                for name, m in models.items():
                    fit = solve_moments(n, sx[:m], sy, sxx[:m, :m], sxy[:m], syy)
                    others = solve_moments(n, sx[1:m], sy, sxx[1:m, 1:m], sxy[1:m], syy)
                    first = float(fit["coef"][0]) if fit["rank"] > others["rank"] else None
                    ssr = fit["ssr"] if fit["ssr"] > 1e-12 * fit["sst"] else 0.0
                    d1, d2 = fit["rank"] - 1, n - fit["rank"]
                    f = (fit["sst"] - ssr) / d1 / (ssr / d2) if d1 > 0 and d2 > 0 and ssr > 0 else None
                    p_value = None if f is None else float(f_sf(np.array([f]), np.array([float(d1)]), np.array([float(d2)]))[0])
                    out.append((r[key], name, n, fit["rank"], first, ssr, fit["sst"], f, p_value))
            yield pd.DataFrame(out, columns=[key, "model", "n", "rank", "first", "ssr", "sst", "f_statistic", "f_pvalue"])

    kind = df.schema[key].dataType.simpleString()
    return grouped_moments(df, [key], xs, y, min_rows).mapInPandas(
        solve, f"{key} {kind}, model string, n bigint, rank int, first double, ssr double, sst double, "
               "f_statistic double, f_pvalue double")


def partialled(s: np.ndarray, k: int) -> tuple[np.ndarray, int]:
    """Cross products of the first ``k`` variables without what the others explain, and the others' rank.

    ``s`` holds centered cross products. A variable that the others explain
    but for rounding gets exact zeros.
    """
    own, rest = s[:k, :k].copy(), np.flatnonzero(np.diag(s)[k:] > 0) + k
    if not len(rest):
        return own, 0
    d = np.sqrt(np.diag(s)[rest])
    w, v = np.linalg.eigh(s[np.ix_(rest, rest)] / np.outer(d, d))
    keep = w > w.max() * RANK_TOL
    shares = (s[:k, rest] / d) @ v[:, keep] / np.sqrt(w[keep])
    left = own - shares @ shares.T
    gone = np.diag(left) <= 1e-10 * np.diag(own)
    left[gone], left[:, gone] = 0.0, 0.0
    return left, int(keep.sum())


def two_stage_ols(df: DataFrame, key: str, price: str, instrument: str, others: Sequence[str], y: str,
                  min_rows: int = 1) -> DataFrame:
    """Two-stage least squares per group, with one instrument, from one matrix of sums.

    Estimates the effect of ``price`` on ``y`` where ``others`` are their own
    instruments, beside ordinary least squares on the same rows. Errors are
    classical, with the residuals of the actual price. ``first_stage_f`` is the
    squared t of the instrument. Groups are absent where the other regressors
    determine the price or the instrument, or the two don't correlate.
    """
    xs = [price, instrument, *others]

    def solve(batches):
        for rows in batches:
            out = []
            for r in rows.to_dict("records"):
                n, sx, sy, sxx, sxy, syy = _unpacked(r, len(xs))
                # Order: price, instrument, y, others; centered, so the intercept is gone.
                means = np.array([*sx[:2], sy, *sx[2:]]) / n
                s = np.block([[sxx[:2, :2], sxy[:2, None], sxx[:2, 2:]], [sxy[None, :2], np.array([[syy]]), sxy[None, 2:]],
                              [sxx[2:, :2], sxy[2:, None], sxx[2:, 2:]]])
                raw = np.diag(s).copy()
                s = s - n * np.outer(means, means)
                flat = np.diag(s) <= 1e-12 * raw
                s[flat], s[:, flat] = 0.0, 0.0
                (pp, pz, py), (_, zz, zy), (_, _, yy) = partialled(s, 3)[0]
                dof = n - partialled(s, 3)[1] - 2
                if not (pp > 0 and zz > 0 and pz and dof > 0):
                    continue
                ols, iv = py / pp, zy / pz
                ols_error = np.sqrt(max(yy - ols * py, 0.0) / dof / pp)
                iv_error = np.sqrt(max(yy - 2 * iv * py + iv * iv * pp, 0.0) / dof * zz) / abs(pz)
                unexplained = pp - pz * pz / zz
                out.append((r[key], n, iv, iv_error, ols, ols_error, pz * pz / zz / unexplained * dof if unexplained > 0 else None))
            yield pd.DataFrame(out, columns=[key, "n", "iv", "iv_error", "ols", "ols_error", "first_stage_f"])

    kind = df.schema[key].dataType.simpleString()
    return grouped_moments(df, [key], xs, y, min_rows).mapInPandas(
        solve, f"{key} {kind}, n bigint, iv double, iv_error double, ols double, ols_error double, first_stage_f double")


def grouped_ols(df: DataFrame, keys: Sequence[str], xs: Sequence[str], y: str,
                min_rows: int = 1) -> DataFrame:
    """One least-squares fit of ``y`` on an intercept and ``xs`` per key group.

    Rows with a null in ``y`` or any ``xs`` are left out. Groups with fewer
    than ``min_rows`` complete rows are dropped. Coefficient arrays follow
    the order of ``xs``.
    """
    keys, xs = list(keys), list(xs)
    moments = grouped_moments(df, keys, xs, y, min_rows)
    key_fields = [df.schema[k] for k in keys]
    schema = StructType([StructField(f.name, f.dataType, True) for f in key_fields] + FIT_FIELDS)
    return moments.mapInPandas(_solver(keys, len(xs)), schema)


def fitted(intercept: Column, coef: Column, xs: Sequence[str]) -> Column:
    """intercept + sum of coef[j] * x_j, with left-out (null) coefficients as 0."""
    total = intercept
    for j, x in enumerate(xs):
        total = total + F.coalesce(coef[j], F.lit(0.0)) * F.col(x)
    return total


def fit_summary(n: Column, rank: Column, ssr: Column, sst: Column) -> dict[str, Column]:
    """R-squared, adjusted R-squared, RMSE, log-likelihood, AIC and BIC of a fit."""
    dof = n - rank
    r2 = F.when(sst > 0, 1 - ssr / sst)
    loglik = -n / 2 * (F.log(F.lit(2 * np.pi)) + F.log(ssr / n) + 1)
    return {
        "r_squared": r2,
        "adj_r_squared": F.when(dof > 0, 1 - (1 - r2) * (n - 1) / dof),
        "rmse": F.when(dof > 0, F.sqrt(ssr / dof)),
        "loglik": F.when(ssr > 0, loglik),
        "aic": F.when(ssr > 0, -2 * loglik + 2 * rank),
        "bic": F.when(ssr > 0, -2 * loglik + rank * F.log(n)),
    }
