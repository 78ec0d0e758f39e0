"""Portfolio pricing: grid evaluation against NumPy and solver properties.

Baselines and matrices here are made up for the tests.
"""

import itertools

import numpy as np
import pytest

from pricewell.operators import pricing as pr
from pricewell.plans import pricing_jobs as pj

FAMS = ["A", "B", "C"]
BASE = {  # region -> family -> (P0, Q0, C)
    "R1": {"A": (100.0, 50.0, 70.0), "B": (80.0, 120.0, 50.0), "C": (60.0, 30.0, 40.0)},
    "R2": {"A": (110.0, 40.0, 105.0), "B": (90.0, 70.0, 60.0)},
}
E = np.array([[-1.8, 0.3, 0.1], [0.2, -2.5, 0.0], [0.1, 0.4, -1.2]])


def _frames(spark):
    base = spark.createDataFrame(
        [(r, f, *v) for r, fams in BASE.items() for f, v in fams.items()],
        "sales_region string, product_family string, base_price double, "
        "base_quantity double, base_cost double")
    matrix = spark.createDataFrame(
        [(FAMS[i], FAMS[j], float(E[i, j])) for i in range(3) for j in range(3)],
        "demand_family string, price_family string, elasticity double")
    return base, matrix


def _profit(prices, region, weight=1.0):
    fams = list(BASE[region])
    idx = [FAMS.index(f) for f in fams]
    e = E[np.ix_(idx, idx)]
    p0 = np.array([BASE[region][f][0] for f in fams])
    q0 = np.array([BASE[region][f][1] for f in fams])
    c = np.array([BASE[region][f][2] for f in fams])
    q = q0 * np.exp(e @ np.log(np.asarray(prices) / p0))
    return float(((prices - weight * c) * q).sum()), float((prices * q).sum()), q


def test_price_scenarios_match_numpy(spark):
    base, matrix = _frames(spark)
    out = pr.price_scenarios(base, matrix).toPandas()
    assert len(out) == 5 * 5
    for r in out.itertuples():
        fams = list(BASE[r.sales_region])
        p = np.array([r.multiplier * BASE[r.sales_region][f][0] for f in fams])
        profit, revenue, q = _profit(p, r.sales_region)
        i = fams.index(r.product_family)
        assert r.volume == pytest.approx(q[i], rel=1e-9)
        assert r.portfolio_profit == pytest.approx(profit, rel=1e-9)
        assert r.portfolio_revenue == pytest.approx(revenue, rel=1e-9)
        # Marginal profit against a central finite difference.
        h = 1e-4 * p[i]
        up, dn = p.copy(), p.copy()
        up[i] += h
        dn[i] -= h
        fd = (_profit(up, r.sales_region)[0] - _profit(dn, r.sales_region)[0]) / (2 * h)
        assert r.marginal_profit == pytest.approx(fd, rel=1e-5)


def _bounds(region, floor, limit):
    fams = list(BASE[region])
    p0 = np.array([BASE[region][f][0] for f in fams])
    c = np.array([BASE[region][f][2] for f in fams])
    lo = p0 * (1 - limit)
    if floor is not None:
        lo = np.maximum(lo, c / (1 - floor))
    return lo, p0 * (1 + limit)


def _grid_best(region, lo, hi, weight=1.0):
    best = -np.inf
    for pt in itertools.product(*[np.linspace(a, b, 5) for a, b in zip(lo, hi)]):
        best = max(best, _profit(np.array(pt), region, weight)[0])
    return best


def test_optimum_within_bounds_and_no_worse_than_grid(spark):
    base, matrix = _frames(spark)
    out = pr.optimize_portfolio_prices(base, matrix).toPandas()
    for region in BASE:
        rows = out[out.sales_region == region].set_index("product_family").loc[list(BASE[region])]
        lo, hi = _bounds(region, 0.15, 0.10)
        if (lo > hi).any():
            assert (rows.status == "INFEASIBLE").all() and rows.optimal_price.isna().all()
            continue
        p = rows.optimal_price.to_numpy(float)
        assert (p >= lo - 1e-9).all() and (p <= hi + 1e-9).all()
        value = _profit(p, region)[0]
        p0 = np.array([BASE[region][f][0] for f in BASE[region]])
        floor = max(_grid_best(region, lo, hi), _profit(np.clip(p0, lo, hi), region)[0])
        assert value >= floor - 1e-6 * abs(floor)


def test_diagonal_matrix_has_closed_form(spark):
    # With no cross effects each family is priced alone: P* = C e / (1 + e), clipped.
    base = spark.createDataFrame([("R", "A", 100.0, 10.0, 70.0), ("R", "B", 100.0, 10.0, 80.0)],
                                 "sales_region string, product_family string, base_price double, "
                                 "base_quantity double, base_cost double")
    matrix = spark.createDataFrame([("A", "A", -3.0), ("A", "B", 0.0), ("B", "A", 0.0),
                                    ("B", "B", -5.0)],
                                   "demand_family string, price_family string, elasticity double")
    out = pr.optimize_portfolio_prices(base, matrix, margin_floor=0.0, change_limit=0.5) \
        .toPandas().set_index("product_family")
    assert out.loc["A", "optimal_price"] == pytest.approx(70 * -3 / (1 - 3), rel=1e-6)
    assert out.loc["B", "optimal_price"] == pytest.approx(80 * -5 / (1 - 5), rel=1e-6)


def test_pareto_and_sensitivity_dominate_grid(spark):
    base, matrix = _frames(spark)
    par = pr.pareto_frontier(base, matrix).toPandas()
    assert len(par) == 2 * 30
    for r in par.itertuples():
        lo, hi = _bounds(r.sales_region, None, 0.10)
        value = r.weight * r.profit + (1 - r.weight) * r.revenue
        best = -np.inf
        for pt in itertools.product(*[np.linspace(a, b, 5) for a, b in zip(lo, hi)]):
            pf, rv, _ = _profit(np.array(pt), r.sales_region)
            best = max(best, r.weight * pf + (1 - r.weight) * rv)
        assert value >= best - 1e-6 * abs(best)
    sens = pr.constraint_sensitivity(base, matrix).toPandas()
    assert len(sens) == 2 * 16
    for r in sens.itertuples():
        lo, hi = _bounds(r.sales_region, r.margin_floor, r.change_limit)
        if (lo > hi).any():
            assert r.status == "INFEASIBLE" and np.isnan(r.optimal_profit)
        else:
            assert r.optimal_profit >= _grid_best(r.sales_region, lo, hi) * (1 - 1e-6)


def test_curves_and_surface_shapes(spark):
    base, matrix = _frames(spark)
    curves = pr.response_curves(base, matrix).toPandas()
    assert len(curves) == (3 + 2) * 50
    mid = curves[(curves.sales_region == "R1") & (curves.product_family == "A")]
    assert mid.factor.min() == pytest.approx(0.7) and mid.factor.max() == pytest.approx(1.3)
    surf = pr.profit_surface(base, matrix).toPandas()
    assert len(surf) == (3 + 1) * 625
    r = surf[(surf.sales_region == "R1") & (surf.family_a == "A") & (surf.family_b == "C")
             & (surf.i == 25) & (surf.j == 1)].iloc[0]
    p = np.array([1.15 * 100.0, 80.0, 0.85 * 60.0])
    assert r.portfolio_profit == pytest.approx(_profit(p, "R1")[0], rel=1e-9)


def test_real_portfolio_is_optimal_within_bounds(spark, sf_mid):
    out = pj.optimize_portfolio_prices(spark, sf_mid).toPandas()
    assert len(out) > 0
    ok = out[out.status == "OPTIMAL"]
    lo = np.maximum(0.9 * ok.current_price, 0)
    assert (ok.optimal_price >= lo - 1e-6).all()
    assert (ok.optimal_price <= 1.1 * ok.current_price + 1e-6).all()


def test_optimization_impact_adds_up(spark):
    base, matrix = _frames(spark)
    opt = pr.optimize_portfolio_prices(base, matrix)
    out = pr.optimization_impact(opt).toPandas()
    for region, g in out.groupby("sales_region"):
        fams = list(BASE[region])
        rows = g.set_index("product_family").loc[fams]
        p = rows.optimal_price.to_numpy(float)
        p0 = np.array([BASE[region][f][0] for f in fams])
        profit = _profit(p, region)[0]
        base_profit = _profit(p0, region)[0]
        assert rows.portfolio_profit_uplift_pct.iloc[0] == pytest.approx(
            100 * (profit - base_profit) / abs(base_profit), rel=1e-6)
        assert np.allclose(rows.margin_change, rows.predicted_margin - rows.baseline_margin)


def test_no_grid_point_beats_the_optimizer():
    """Random markets, half of them with very strong effects between families."""
    from itertools import product

    from pricewell.operators.pricing import GRID_LEVELS, _objective, solve_box
    rng = np.random.default_rng(11)
    for k in range(150):
        m = int(rng.integers(2, 6))
        p0, q0 = rng.uniform(500, 2000, m), rng.uniform(10, 1000, m)
        cost = p0 * rng.uniform(0.4, 1.1, m)
        e = rng.normal(0, 3.0 if k % 2 else 0.5, (m, m))
        np.fill_diagonal(e, rng.uniform(-4, 0.5, m))
        low, high = p0 * rng.uniform(0.6, 0.95, m), p0 * rng.uniform(1.0, 1.4, m)
        grid = np.log(np.linspace(low, high, GRID_LEVELS) / p0)
        points = np.array(list(product(*grid.T)))
        best = _objective(points, p0, q0, cost, e)[0].max()
        found = _objective(np.log(solve_box(p0, q0, cost, e, low, high) / p0)[None, :], p0, q0, cost, e)[0][0]
        assert found >= best - 1e-9 * abs(best)
