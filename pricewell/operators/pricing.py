"""Portfolio pricing under an elasticity matrix: scenarios, grids and optima.

A portfolio is the product families of one market (sales region) that have
both a baseline (price P0, volume Q0, cost C) and a row in the elasticity
matrix E. Demand answers prices as

    Q_i = Q0_i * exp(sum_j E_ij * ln(P_j / P0_j))

Grid work (candidate price lists, response curves, profit surfaces) is
plain Spark: candidate prices are rows, the demand response is a join on
the price item and a grouped sum. Optimization is a job over a table of
markets x scenarios: each row packs one market's few families (at most the
family list) and one scenario's settings, and ``mapInPandas`` solves the
rows in parallel. Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, StringType, StructField, StructType)

from pricewell.functions.columns import price_action
from pricewell.session import ship_package

# Defaults of the optimizer: minimum margin on price and the allowed move.
MARGIN_FLOOR = 0.15
CHANGE_LIMIT = 0.10
BIND_TOL = 0.01
GRID_LEVELS = 5

MULTIPLIERS = (0.90, 0.95, 1.00, 1.05, 1.10)
SENSITIVITY_FLOORS = (0.10, 0.15, 0.20, 0.25)
SENSITIVITY_LIMITS = (0.05, 0.10, 0.15, 0.20)
PARETO_POINTS = 30
CURVE_POINTS = 50
SURFACE_POINTS = 25


def portfolio(baseline: DataFrame, matrix: DataFrame) -> DataFrame:
    """Baseline rows of families that the matrix covers and that can be priced."""
    covered = matrix.select(F.col("demand_family").alias("product_family")).distinct()
    return (baseline.join(F.broadcast(covered), "product_family", "left_semi")
            .filter((F.col("base_price") > 0) & F.col("base_quantity").isNotNull()
                    & F.col("base_cost").isNotNull())
            .select("sales_region", "product_family", "base_price", "base_quantity", "base_cost"))


def _matrix(matrix: DataFrame) -> DataFrame:
    return matrix.select("demand_family", "price_family",
                         F.coalesce(F.col("elasticity"), F.lit(0.0)).alias("e"))


def evaluate(candidates: DataFrame, base: DataFrame, matrix: DataFrame,
             keys: Sequence[str]) -> DataFrame:
    """Volume, item profit and portfolio totals of candidate price lists.

    ``candidates`` has ``keys`` (which include ``sales_region``), the
    ``product_family`` and its candidate ``price``; families without a
    candidate row are not part of that list. One row per key and family.
    """
    keys = list(keys)
    c = candidates.join(base, ["sales_region", "product_family"])
    logs = c.select(*keys, F.col("product_family").alias("price_family"),
                    F.log(F.col("price") / F.col("base_price")).alias("_lr"))
    # The matrix has one row per family pair: a bounded, broadcast side.
    terms = (logs.join(F.broadcast(_matrix(matrix)), "price_family")
             .groupBy(*keys, "demand_family").agg(F.sum(F.col("e") * F.col("_lr")).alias("_s")))
    items = c.join(terms.withColumnRenamed("demand_family", "product_family"),
                   [*keys, "product_family"], "left")
    vol = F.col("base_quantity") * F.exp(F.coalesce(F.col("_s"), F.lit(0.0)))
    w = Window.partitionBy(*keys)
    out = (items.withColumn("volume", vol)
           .withColumn("item_profit", (F.col("price") - F.col("base_cost")) * F.col("volume"))
           .withColumn("item_revenue", F.col("price") * F.col("volume")))
    return (out.withColumn("portfolio_profit", F.sum("item_profit").over(w))
            .withColumn("portfolio_revenue", F.sum("item_revenue").over(w)))


def marginal_profit(items: DataFrame, matrix: DataFrame, keys: Sequence[str]) -> DataFrame:
    """d profit / d P_k = Q_k + sum_i (P_i - C_i) Q_i E_ik / P_k, joined onto the items."""
    keys = list(keys)
    cross = (items.select(*keys, F.col("product_family").alias("demand_family"), "item_profit")
             .join(F.broadcast(_matrix(matrix)), "demand_family")
             .groupBy(*keys, F.col("price_family").alias("product_family"))
             .agg(F.sum(F.col("item_profit") * F.col("e")).alias("_cross")))
    return (items.join(cross, [*keys, "product_family"], "left")
            .withColumn("marginal_profit",
                        F.col("volume") + F.coalesce(F.col("_cross"), F.lit(0.0)) / F.col("price")))


def price_scenarios(base: DataFrame, matrix: DataFrame,
                    multipliers: Sequence[float] = MULTIPLIERS) -> DataFrame:
    """Uniform multipliers on every family's baseline price, per market."""
    cand = base.select("sales_region", "product_family",
                       F.explode(F.array(*[F.lit(float(m)) for m in multipliers])).alias("multiplier"),
                       "base_price").withColumn("price", F.col("multiplier") * F.col("base_price"))
    keys = ["sales_region", "multiplier"]
    items = marginal_profit(evaluate(cand.drop("base_price"), base, matrix, keys), matrix, keys)
    return items.select("sales_region", "multiplier", "product_family", "price", "volume",
                        "item_profit", "portfolio_profit", "portfolio_revenue", "marginal_profit")


def _factors(lo: float, hi: float, n: int) -> Column:
    """n evenly spaced factors from lo to hi inclusive, with their 1-based index."""
    return F.arrays_zip(F.sequence(F.lit(1), F.lit(n)).alias("point"),
                        F.array(*[F.lit(lo + (hi - lo) * i / (n - 1)) for i in range(n)])
                        .alias("factor"))


def response_curves(base: DataFrame, matrix: DataFrame, lo: float = 0.7, hi: float = 1.3,
                    n: int = CURVE_POINTS) -> DataFrame:
    """One family's price moves over n points; the others stay at baseline."""
    moves = base.select("sales_region", F.col("product_family").alias("moved"),
                        F.inline(_factors(lo, hi, n)))
    # Every move is priced against the market's full family list.
    cand = (moves.join(base.select("sales_region", "product_family", "base_price"), "sales_region")
            .withColumn("price", F.when(F.col("product_family") == F.col("moved"),
                                        F.col("factor") * F.col("base_price"))
                        .otherwise(F.col("base_price")))
            .drop("base_price"))
    keys = ["sales_region", "moved", "point", "factor"]
    items = evaluate(cand, base, matrix, keys)
    own = items.filter(F.col("product_family") == F.col("moved"))
    return own.select(
        "sales_region", "product_family", F.col("point").cast("int").alias("point"), "factor",
        "price", "portfolio_profit", "portfolio_revenue", F.col("volume").alias("own_volume"),
        (100 * (F.col("price") - F.col("base_cost")) / F.col("price")).alias("own_margin_pct"))


def profit_surface(base: DataFrame, matrix: DataFrame, lo: float = 0.85, hi: float = 1.15,
                   n: int = SURFACE_POINTS) -> DataFrame:
    """Two families' prices on an n x n grid for every ordered pair a < b of a market."""
    # A market holds at most the family catalog, so its ordered family pairs
    # are built from the packed family list of the market, not by a join.
    fams = base.groupBy("sales_region").agg(F.array_sort(F.collect_list("product_family"))
                                            .alias("_f"))
    pair_list = F.filter(
        F.flatten(F.transform("_f", lambda a: F.transform(
            "_f", lambda b: F.struct(a.alias("family_a"), b.alias("family_b"))))),
        lambda p: p.getField("family_a") < p.getField("family_b"))
    pairs = fams.select("sales_region", F.inline(pair_list))
    f = _factors(lo, hi, n)
    grid = (pairs.select("sales_region", "family_a", "family_b",
                         F.inline(f).alias("i", "factor_a"))
            .select("*", F.inline(f).alias("j", "factor_b")))
    keys = ["sales_region", "family_a", "family_b", "i", "j"]
    # Only the two moved prices differ from baseline, so only they add demand terms.
    moved = grid.select(*keys, F.inline(F.array(
        F.struct(F.col("family_a").alias("product_family"), F.col("factor_a").alias("f")),
        F.struct(F.col("family_b").alias("product_family"), F.col("factor_b").alias("f")))))
    logs = moved.select(*keys, F.col("product_family").alias("price_family"),
                        F.log("f").alias("_lr"))
    terms = (logs.join(F.broadcast(_matrix(matrix)), "price_family")
             .groupBy(*keys, "demand_family").agg(F.sum(F.col("e") * F.col("_lr")).alias("_s")))
    items = (grid.select(*keys, "factor_a", "factor_b")
             .join(base, "sales_region")
             .join(terms.withColumnRenamed("demand_family", "product_family"),
                   [*keys, "product_family"], "left"))
    price = (F.when(F.col("product_family") == F.col("family_a"), F.col("factor_a"))
             .when(F.col("product_family") == F.col("family_b"), F.col("factor_b"))
             .otherwise(F.lit(1.0)) * F.col("base_price"))
    vol = F.col("base_quantity") * F.exp(F.coalesce(F.col("_s"), F.lit(0.0)))
    return (items.withColumn("_p", price).withColumn("_q", vol)
            .groupBy(*keys, "factor_a", "factor_b")
            .agg(F.sum((F.col("_p") - F.col("base_cost")) * F.col("_q")).alias("portfolio_profit"),
                 F.sum(F.col("_p") * F.col("_q")).alias("portfolio_revenue"))
            .select("sales_region", "family_a", "family_b", F.col("i").cast("int").alias("i"),
                    F.col("j").cast("int").alias("j"), "factor_a", "factor_b",
                    "portfolio_profit", "portfolio_revenue"))


# ---------------------------------------------------------------- optimizer


def _objective(x: np.ndarray, p0, q0, c, e):
    """Value and gradient (in log prices) of sum (P - c) Q for rows of x."""
    p = p0 * np.exp(x)
    q = q0 * np.exp(x @ e.T)
    val = ((p - c) * q).sum(axis=-1)
    return val, p, q


def _grad(x: np.ndarray, p0, q0, c, e) -> np.ndarray:
    p = p0 * np.exp(x)
    q = q0 * np.exp(e @ x)
    return p * q + ((p - c) * q) @ e


def _most(x_low, x_high, p0, q0, c, e) -> np.ndarray:
    """Upper bounds of the objective over boxes of log prices, one box per row.

    Each family's own price is taken at its best point in the box, and every
    other price at the end that raises the family's demand most (or, where
    it sells at a loss, least).
    """
    own = np.diag(e)
    cross = e - np.diag(own)
    with np.errstate(divide="ignore", invalid="ignore"):
        peak = np.log(own * c / (p0 * (1 + own)))
    peak = np.clip(np.where(np.isfinite(peak), peak, x_low), x_low, x_high)
    best = np.max([(p0 * np.exp(x) - c) * np.exp(own * x) for x in (x_low, x_high, peak)], axis=0)
    up, down = np.maximum(cross, 0), np.minimum(cross, 0)
    shift = np.where(best >= 0, x_high @ up.T + x_low @ down.T, x_low @ up.T + x_high @ down.T)
    return (q0 * best * np.exp(shift)).sum(axis=1)


def best_on_grid(grid: np.ndarray, value: float, p0, q0, c, e, at_once: int = 4096) -> np.ndarray | None:
    """The best combination of one level per family, if better than ``value``; None otherwise.

    Branch and bound: boxes of levels are halved, and dropped once their upper
    bound is no better than the best point so far. ``grid`` has the log prices,
    one row per level and one column per family.
    """
    m, family = grid.shape[1], np.arange(grid.shape[1])
    reach = np.abs(e).sum(axis=0) + 1
    boxes, best = [np.array([[0] * m + [len(grid) - 1] * m])], None
    while boxes:
        some = boxes.pop()
        low, high = some[:, :m], some[:, m:]
        point = grid[(low + high) // 2, family]
        values = _objective(point, p0, q0, c, e)[0]
        if values.max() > value:
            value, best = values.max(), point[values.argmax()]
        x_low, x_high = grid[low, family], grid[high, family]
        open_ = (_most(x_low, x_high, p0, q0, c, e) > value) & (low < high).any(axis=1)
        some, width = some[open_], ((x_high - x_low) * reach + (high > low) * 1e-9)[open_]
        row, split = np.arange(len(some)), width.argmax(axis=1)
        left, right = some.copy(), some.copy()
        middle = (some[row, split] + some[row, m + split]) // 2
        left[row, m + split], right[row, split] = middle, middle + 1
        halves = np.concatenate([left, right])
        boxes += [halves[i:i + at_once] for i in range(0, len(halves), at_once)]
    return best


def solve_box(p0, q0, c, e, lo, hi, levels: int = GRID_LEVELS, max_iter: int = 3000) -> np.ndarray:
    """Maximize sum (P_i - c_i) Q_i(P) within lo <= P <= hi.

    Starts from baseline prices clipped to the box and from all families at
    the same one of ``levels`` steps between their bounds. From each start it
    moves one family at a time to its best level until none gains, then runs
    projected gradient ascent in log prices with backtracking from the best
    few and from the best point of the whole grid of levels, which branch and
    bound finds. Every accepted step improves the objective, so no combination
    of levels is better than the result.
    """
    xl, xh = np.log(lo / p0), np.log(hi / p0)
    m = len(p0)
    grid = np.log(np.linspace(lo, hi, levels) / p0)
    starts = np.vstack([np.clip(np.zeros(m), xl, xh), grid])
    for start in starts:
        value, gained = _objective(start[None, :], p0, q0, c, e)[0][0], True
        while gained:
            gained = False
            for i in range(m):
                moved = np.tile(start, (levels, 1))
                moved[:, i] = grid[:, i]
                values = _objective(moved, p0, q0, c, e)[0]
                k = int(np.argmax(values))
                if values[k] > value:
                    start[:], value, gained = moved[k], values[k], True
    vals, _, _ = _objective(starts, p0, q0, c, e)
    top = best_on_grid(grid, vals.max(), p0, q0, c, e)
    if top is not None:
        starts, vals = np.vstack([starts, top]), np.append(vals, _objective(top[None, :], p0, q0, c, e)[0])
    order = np.argsort(-vals)[:3]
    best_x, best_v = starts[order[0]], vals[order[0]]
    for s in order:
        x, v = starts[s].copy(), vals[s]
        step = 1.0
        for _ in range(max_iter):
            g = _grad(x, p0, q0, c, e)
            scale = max(abs(v), 1e-12)
            improved = False
            t = step
            while t > 1e-14:
                xn = np.clip(x + t * g / scale, xl, xh)
                vn = _objective(xn[None, :], p0, q0, c, e)[0][0]
                if vn > v + 1e-4 * (g @ (xn - x)) and vn > v:
                    improved = True
                    break
                t /= 2
            if not improved:
                break
            moved = np.abs(xn - x).max()
            x, v = xn, vn
            step = min(t * 2, 1e3)
            if moved < 1e-13:
                break
        if v > best_v:
            best_x, best_v = x, v
    return p0 * np.exp(best_x)


SOLUTION_SCHEMA = StructType([
    StructField("sales_region", StringType()),
    StructField("scenario_id", StringType()),
    StructField("status", StringType()),
    StructField("families", ArrayType(StringType())),
    StructField("optimal_price", ArrayType(DoubleType())),
])


def _solve_rows(batches):
    for pdf in batches:
        out = []
        for r in pdf.to_dict("records"):
            fams = [s["product_family"] for s in r["items"]]
            p0 = np.array([s["base_price"] for s in r["items"]], float)
            q0 = np.array([s["base_quantity"] for s in r["items"]], float)
            cost = np.array([s["base_cost"] for s in r["items"]], float)
            idx = {f: i for i, f in enumerate(fams)}
            e = np.zeros((len(fams), len(fams)))
            for cell in r["matrix"]:
                i, j = idx.get(cell["demand_family"]), idx.get(cell["price_family"])
                if i is not None and j is not None and cell["e"] is not None:
                    e[i, j] = cell["e"]
            floor, limit, weight = r["margin_floor"], r["change_limit"], r["cost_weight"]
            lo = p0 * (1 - limit)
            if floor is not None and not pd.isna(floor):
                lo = np.maximum(lo, cost / (1 - floor))
            hi = p0 * (1 + limit)
            if (lo > hi).any():
                out.append({"sales_region": r["sales_region"], "scenario_id": r["scenario_id"],
                            "status": "INFEASIBLE", "families": fams, "optimal_price": None})
                continue
            best = solve_box(p0, q0, weight * cost, e, lo, hi)
            out.append({"sales_region": r["sales_region"], "scenario_id": r["scenario_id"],
                        "status": "OPTIMAL", "families": fams,
                        "optimal_price": [float(v) for v in best]})
        yield pd.DataFrame(out, columns=[f.name for f in SOLUTION_SCHEMA.fields])


def scenario_table(base: DataFrame, matrix: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Markets x scenarios, one row each, with the market's packed baseline and the matrix.

    ``scenarios`` has ``scenario_id``, ``margin_floor`` (null for none),
    ``change_limit`` and ``cost_weight`` (1 maximizes profit, 0 revenue).
    Families are packed per market (a list bounded by the family catalog);
    the matrix (one row per family pair) is attached as a scalar value.
    """
    packed = base.groupBy("sales_region").agg(F.array_sort(F.collect_list(F.struct(
        "product_family", "base_price", "base_quantity", "base_cost"))).alias("items"))
    cells = _matrix(matrix).agg(F.collect_list(F.struct("demand_family", "price_family", "e")))
    settings = scenarios.agg(F.collect_list(F.struct(
        "scenario_id", "margin_floor", "change_limit", "cost_weight")))
    return (packed.withColumn("matrix", cells.scalar())
            .select("sales_region", "items", "matrix", F.inline(settings.scalar())))


def solve_scenarios(base: DataFrame, matrix: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Optimal prices per market, scenario and family, with the scenario's status."""
    ship_package(base.sparkSession)
    table = scenario_table(base, matrix, scenarios)
    # Solves are independent and CPU-bound: spread them over the cluster's cores
    # instead of letting adaptive execution pack them into a few partitions.
    sc = base.sparkSession.sparkContext
    solved = table.repartition(max(sc.defaultParallelism, 1)).mapInPandas(
        _solve_rows, SOLUTION_SCHEMA)
    return solved.select("sales_region", "scenario_id", "status",
                         F.posexplode("families").alias("_i", "product_family"),
                         F.col("optimal_price")) \
        .select("sales_region", "scenario_id", "status", "product_family",
                F.col("optimal_price")[F.col("_i")].alias("optimal_price"))


def _scenarios(spark, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        rows, "scenario_id string, margin_floor double, change_limit double, cost_weight double")


def solution_values(solution: DataFrame, base: DataFrame, matrix: DataFrame) -> DataFrame:
    """Volumes and item profit at the optimal prices of every feasible scenario."""
    feasible = solution.filter(F.col("status") == "OPTIMAL").select(
        "sales_region", "scenario_id", "product_family", F.col("optimal_price").alias("price"))
    return evaluate(feasible, base, matrix, ["sales_region", "scenario_id"])


def optimize_portfolio_prices(base: DataFrame, matrix: DataFrame, margin_floor: float = MARGIN_FLOOR,
                              change_limit: float = CHANGE_LIMIT,
                              scenario_id: str = "base") -> DataFrame:
    """Profit-maximizing prices per market within the box bounds."""
    spark = base.sparkSession
    sol = solve_scenarios(base, matrix,
                          _scenarios(spark, [(scenario_id, margin_floor, change_limit, 1.0)]))
    vals = solution_values(sol, base, matrix).select(
        "sales_region", "product_family", F.col("volume").alias("predicted_volume"),
        F.col("item_profit").alias("predicted_margin"))
    j = (sol.join(base, ["sales_region", "product_family"])
         .join(vals, ["sales_region", "product_family"], "left"))
    p, p0 = F.col("optimal_price"), F.col("base_price")
    lo = F.greatest(p0 * (1 - change_limit), F.col("base_cost") / (1 - margin_floor))
    hi = p0 * (1 + change_limit)
    margin_price = F.col("base_cost") / (1 - margin_floor)
    change = 100 * (p / p0 - 1)
    return j.select(
        "sales_region", "product_family", p0.alias("current_price"),
        F.col("base_quantity").alias("current_volume"), p.alias("optimal_price"),
        "predicted_volume", "predicted_margin", change.alias("price_change_pct"),
        (F.abs(p - lo) <= BIND_TOL).alias("is_at_floor"),
        (F.abs(p - hi) <= BIND_TOL).alias("is_at_ceiling"),
        ((F.abs(p - margin_price) <= BIND_TOL) & (margin_price >= p0 * (1 - change_limit)))
        .alias("is_margin_binding"),
        F.when(p.isNotNull(), price_action(change)).alias("price_action"), "status")


def baseline_profit(base: DataFrame) -> DataFrame:
    return base.groupBy("sales_region").agg(
        F.sum((F.col("base_price") - F.col("base_cost")) * F.col("base_quantity"))
        .alias("baseline_profit"))


def constraint_sensitivity(base: DataFrame, matrix: DataFrame,
                           floors: Sequence[float] = SENSITIVITY_FLOORS,
                           limits: Sequence[float] = SENSITIVITY_LIMITS) -> DataFrame:
    """Optimal profit and uplift per market for every margin floor and change limit."""
    spark = base.sparkSession
    rows = [(f"m{m:.2f}_c{c:.2f}", float(m), float(c), 1.0) for m in floors for c in limits]
    scen = _scenarios(spark, rows)
    sol = solve_scenarios(base, matrix, scen)
    vals = solution_values(sol, base, matrix).groupBy("sales_region", "scenario_id").agg(
        F.first("portfolio_profit").alias("optimal_profit"))
    status = sol.groupBy("sales_region", "scenario_id").agg(F.first("status").alias("status"))
    out = (status.join(vals, ["sales_region", "scenario_id"], "left")
           .join(F.broadcast(scen), "scenario_id")
           .join(baseline_profit(base), "sales_region"))
    opt, basep = F.col("optimal_profit"), F.col("baseline_profit")
    return out.select("sales_region", "margin_floor", "change_limit", "optimal_profit",
                      "baseline_profit",
                      F.try_divide(100 * (opt - basep), F.abs(basep)).alias("uplift_pct"),
                      "status")


def pareto_frontier(base: DataFrame, matrix: DataFrame, n: int = PARETO_POINTS,
                    change_limit: float = CHANGE_LIMIT) -> DataFrame:
    """Optimal prices for n weights between profit (w = 1) and revenue (w = 0)."""
    spark = base.sparkSession
    rows = [(f"w{k:02d}", None, float(change_limit), k / (n - 1)) for k in range(n)]
    scen = _scenarios(spark, rows).withColumn(
        "weight_index", (F.substring("scenario_id", 2, 2).cast("int") + 1))
    sol = solve_scenarios(base, matrix, scen.drop("weight_index"))
    vals = solution_values(sol, base, matrix).groupBy("sales_region", "scenario_id").agg(
        F.first("portfolio_profit").alias("profit"), F.first("portfolio_revenue").alias("revenue"))
    w = F.col("cost_weight")
    return (vals.join(F.broadcast(scen), "scenario_id")
            .select("sales_region", "weight_index", w.alias("weight"), "profit", "revenue",
                    (w == 1.0).alias("is_max_profit"), (w == 0.0).alias("is_max_revenue")))


def scenario_summary(sensitivity: DataFrame) -> DataFrame:
    feasible = F.col("status") == "OPTIMAL"
    agg = sensitivity.groupBy("margin_floor", "change_limit").agg(
        F.count(F.lit(1)).alias("regions_total"),
        F.count_if(~feasible).cast("bigint").alias("regions_infeasible"),
        F.sum(F.when(feasible, F.col("optimal_profit"))).alias("total_optimal_profit"),
        F.sum(F.when(feasible, F.col("baseline_profit"))).alias("total_baseline_profit"))
    opt, basep = F.col("total_optimal_profit"), F.col("total_baseline_profit")
    return agg.select("margin_floor", "change_limit", F.lit("PROFIT").alias("objective"),
                      "regions_total", "regions_infeasible", "total_optimal_profit",
                      "total_baseline_profit",
                      F.try_divide(100 * (opt - basep), F.abs(basep)).alias("uplift_pct"))


def optimization_impact(optimal: DataFrame) -> DataFrame:
    """Change of price, volume and margin per family at the optimum, and the market's uplift.

    ``optimal`` is the result of :func:`optimize_portfolio_prices`. The
    per-market totals come from a window over the market's few families.
    """
    base_margin = (F.col("current_price") - F.col("_cost")) * F.col("current_volume")
    w = Window.partitionBy("sales_region")
    feasible = optimal.filter(F.col("status") == "OPTIMAL")
    # Cost per tonne is recovered from the predicted margin at the optimum.
    j = feasible.withColumn("_cost", F.col("optimal_price")
                            - F.col("predicted_margin") / F.col("predicted_volume"))
    out = (j.withColumn("_base_margin", base_margin)
           .withColumn("_base_rev", F.col("current_price") * F.col("current_volume"))
           .withColumn("_opt_rev", F.col("optimal_price") * F.col("predicted_volume")))
    bp, op = F.sum("_base_margin").over(w), F.sum("predicted_margin").over(w)
    br, orv = F.sum("_base_rev").over(w), F.sum("_opt_rev").over(w)
    return out.select(
        "sales_region", "product_family", "current_price", "optimal_price", "price_change_pct",
        F.try_divide(100 * (F.col("predicted_volume") - F.col("current_volume")),
                     F.col("current_volume")).alias("volume_change_pct"),
        F.col("_base_margin").alias("baseline_margin"), "predicted_margin",
        (F.col("predicted_margin") - F.col("_base_margin")).alias("margin_change"),
        F.try_divide(100 * (op - bp), F.abs(bp)).alias("portfolio_profit_uplift_pct"),
        F.try_divide(100 * (orv - br), F.abs(br)).alias("portfolio_revenue_uplift_pct"),
        binding_constraints().alias("binding_constraints"), "price_action")


def binding_constraints() -> Column:
    """Names of the bounds an optimal price sits on (within the binding tolerance)."""
    return F.array_compact(F.array(
        F.when(F.col("is_margin_binding"), F.lit("MIN_MARGIN")),
        F.when(F.col("is_at_floor") & ~F.col("is_margin_binding"), F.lit("PRICE_FLOOR")),
        F.when(F.col("is_at_ceiling"), F.lit("PRICE_CEILING"))))
