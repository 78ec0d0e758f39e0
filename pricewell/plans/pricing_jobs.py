"""Named jobs of portfolio pricing, scenario grids and cost-shock analysis.

The optimizer inputs (baseline per market and family, elasticity matrix)
are bounded by the calendar window and the family catalog. They are staged
once per job with a reliable checkpoint and then read by every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators import elasticity as el
from pricewell.operators import features as fe
from pricewell.operators import market as mk
from pricewell.operators import pricing as pr
from pricewell.operators import risk as rk
from pricewell.plans.base import margins, stage, table_path, tables
from pricewell.sources.writers import append_versioned, read_version
from pricewell.plans.cost_jobs import _guidance
from pricewell.plans.elasticity_jobs import own_result
from pricewell.plans.model_jobs import training
from pricewell.sources.tables import Tables


def inputs(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Staged portfolio baseline and elasticity matrix of the markets."""
    train = training(t)
    panel = el.monthly_family_panel(train)
    families = el.product_families(panel)
    matrix = stage(el.cross_elasticity(el.cross_design(panel, families), families))
    base = stage(pr.portfolio(fe.portfolio_baseline(train), matrix))
    return base, matrix


def evaluate_price_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    base, matrix = inputs(tables(spark, base_dir))
    return pr.price_scenarios(base, matrix)


def optimize_portfolio_prices(spark: SparkSession, base_dir: str, scenario_id: str = "base",
                              store: str | None = None) -> DataFrame:
    """Optimal prices, stored under the scenario id and run time; rerunning a
    scenario replaces that scenario only."""
    base, matrix = inputs(tables(spark, base_dir))
    path = store or table_path(spark, "optimal_pricing")
    result = pr.optimize_portfolio_prices(base, matrix, scenario_id=scenario_id)
    append_versioned(result, path, scenario_id, version_col="scenario_id", time_col="run_time")
    return read_version(spark, path, scenario_id, version_col="scenario_id").select(
        *result.columns)


def constraint_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    base, matrix = inputs(tables(spark, base_dir))
    return pr.constraint_sensitivity(base, matrix)


def scenario_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    base, matrix = inputs(tables(spark, base_dir))
    return pr.scenario_summary(pr.constraint_sensitivity(base, matrix))


def response_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    base, matrix = inputs(tables(spark, base_dir))
    return pr.response_curves(base, matrix)


def profit_surface(spark: SparkSession, base_dir: str) -> DataFrame:
    base, matrix = inputs(tables(spark, base_dir))
    return pr.profit_surface(base, matrix)


def pareto_frontier(spark: SparkSession, base_dir: str) -> DataFrame:
    base, matrix = inputs(tables(spark, base_dir))
    return pr.pareto_frontier(base, matrix)


def _own_e(t: Tables) -> DataFrame:
    return stage(el.elasticity_of(own_result(t)))


def pass_through(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return rk.pass_through(margins(t), _own_e(t))


def margin_at_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    codes = t.feedstock_mapping.select(F.col("feedstock_index_code").alias("index_code")).distinct()
    mapped = t.market_price.join(F.broadcast(codes), "index_code", "left_semi")
    spikes = rk.spike_frequency(mk.market_index(mapped), t.feedstock_mapping)
    return rk.margin_at_risk(margins(t), _own_e(t), spikes)


def price_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return rk.price_recommendations(_guidance(t), _own_e(t))


def optimization_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    base, matrix = inputs(tables(spark, base_dir))
    return pr.optimization_impact(pr.optimize_portfolio_prices(base, matrix))
