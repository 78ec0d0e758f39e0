"""Grouped regressions against direct NumPy least squares, and distribution tails
against published table values."""

import numpy as np
import pandas as pd
import pytest

from pricewell.functions.stats import chi2_sf, t_quantile, t_two_sided_p
from pricewell.operators import elasticity as el
from pricewell.operators.regression import grouped_ols, solve_moments


def _ols(x: np.ndarray, y: np.ndarray):
    """Reference fit with an intercept; returns coefficients, standard errors, SSR, rank."""
    xi = np.column_stack([np.ones(len(y)), x])
    beta, *_ = np.linalg.lstsq(xi, y, rcond=None)
    rank = np.linalg.matrix_rank(xi)
    resid = y - xi @ beta
    ssr = float(resid @ resid)
    cov = ssr / (len(y) - rank) * np.linalg.pinv(xi.T @ xi)
    return beta, np.sqrt(np.diag(cov)), ssr, rank


def test_tails_match_tables():
    assert t_two_sided_p(2.228, 10) == pytest.approx(0.05, abs=2e-4)
    assert t_two_sided_p(1.96, 1e6) == pytest.approx(0.05, abs=1e-4)
    assert chi2_sf(3.841, 1) == pytest.approx(0.05, abs=1e-4)
    assert chi2_sf(18.307, 10) == pytest.approx(0.05, abs=1e-4)
    assert t_quantile(0.975, np.array([10.0]))[0] == pytest.approx(2.228, abs=1e-3)


def test_solve_moments_matches_lstsq_with_collinear_column():
    rng = np.random.default_rng(3)
    n = 200
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n)
    x3 = 2 * x1 - x2          # exactly collinear
    x4 = np.zeros(n)          # no variance: left out
    y = 1.5 - 0.8 * x1 + 0.3 * x2 + rng.normal(scale=0.5, size=n)
    x = np.column_stack([x1, x2, x3, x4])
    fit = solve_moments(n, x.sum(0), y.sum(), x.T @ x, x.T @ y, float(y @ y))
    beta, se, ssr, rank = _ols(np.column_stack([x1, x2]), y)
    assert fit["rank"] == rank
    assert fit["ssr"] == pytest.approx(ssr, rel=1e-8)
    assert np.isnan(fit["coef"][3])
    # x1 and x2 are identified only together with x3; the fitted values are what count.
    pred = fit["intercept"] + x[:, :3] @ fit["coef"][:3]
    assert np.allclose(pred, np.column_stack([np.ones(n), x1, x2]) @ beta)


def test_grouped_ols_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(7)
    frames = []
    truth = {"a": (2.0, -1.2, 0.4), "b": (-1.0, -0.5, 0.0)}
    for g, (b0, b1, b2) in truth.items():
        n = 500
        x1, x2 = rng.normal(size=n), rng.normal(size=n)
        y = b0 + b1 * x1 + b2 * x2 + rng.normal(scale=0.1, size=n)
        frames.append(pd.DataFrame({"g": g, "x1": x1, "x2": x2, "y": y}))
    pdf = pd.concat(frames)
    # A row with a null regressor is left out of its group's fit.
    pdf = pd.concat([pdf, pd.DataFrame({"g": ["a"], "x1": [np.nan], "x2": [1.0], "y": [9.0]})])
    fits = {r["g"]: r for r in grouped_ols(spark.createDataFrame(pdf), ["g"], ["x1", "x2"], "y")
            .collect()}
    for g, (b0, b1, b2) in truth.items():
        sub = pdf[(pdf.g == g) & pdf.x1.notna()]
        beta, se, ssr, _ = _ols(sub[["x1", "x2"]].to_numpy(float), sub.y.to_numpy(float))
        r = fits[g]
        assert r["n"] == len(sub)
        assert r["intercept"] == pytest.approx(beta[0], abs=1e-9)
        assert np.allclose(r["coef"], beta[1:], atol=1e-9)
        assert np.allclose(r["se"], se[1:], rtol=1e-6)
        assert r["coef"][0] == pytest.approx(b1, abs=0.05)


def _reference_design(sub: pd.DataFrame):
    """The own-price model built row by row in pandas."""
    cols = {"ln_price": sub.ln_price.to_numpy(float)}
    for src in ("fuel_cpi", "indust_prod"):
        v = sub[src].astype(float)
        if v.notna().sum() > len(sub) * 0.5:
            f = v.fillna(v.mean())
            sd = f.std()
            cols[src] = ((f - f.mean()) / sd).to_numpy() if sd > 0 else np.zeros(len(sub))
        else:
            cols[src] = np.zeros(len(sub))
    months = sorted(sub.month.unique())
    for m in months[1:]:
        cols[f"m{m}"] = (sub.month == m).to_numpy(float)
    x = np.column_stack([c for c in cols.values() if np.ptp(c) > 0])
    return x, list(cols)


def test_every_family_has_a_row_and_a_column(spark):
    # Made-up months of seven families, one with a dot and a space in its name.
    rng = np.random.default_rng(5)
    names = [f"FAMILY_{i}" for i in range(6)] + ["NO. 7"]
    rows = [(f"2024-{m:02d}-01", region, f, float(rng.normal()), float(rng.normal()), 100.0 + m)
            for m in range(1, 13) for region in ("ASIA", "EUROPE") for f in names]
    panel = spark.createDataFrame(
        rows, "month string, sales_region string, product_family string, ln_q double, ln_p double, fuel_cpi double")
    families = el.product_families(panel)
    matrix = el.cross_elasticity(el.cross_design(panel, families), families)
    wide = el.elasticity_matrix(matrix).toPandas()
    assert sorted(wide.demand_family) == names
    long = matrix.toPandas().set_index(["demand_family", "price_family"])
    for r in wide.itertuples():
        assert list(r.price_families) == names
        assert list(r.elasticities) == pytest.approx([long.loc[(r.demand_family, p), "elasticity"] for p in names])
        assert r.own_elasticity == pytest.approx(long.loc[(r.demand_family, r.demand_family), "elasticity"])
        assert r.substitute_count + r.complement_count + r.independent_count == 6
    nothing = panel.limit(0)
    assert el.product_families(nothing) == [""]
    assert el.cross_elasticity(el.cross_design(nothing, [""]), [""]).count() == 0
