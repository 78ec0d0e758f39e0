"""Named jobs of the price elasticity models.

Own-price fits per product and the cross-price matrix between families
are estimated from the training rows and appended to versioned stores in
the shared folder (``spark.checkpoint.dir``): one partition per model
version, stamped with the estimation time, so rerunning a version replaces
that version only. The jobs return the stored rows of the version they
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators import elasticity as el
from pricewell.operators import market as mk
from pricewell.plans.base import stage, tables
from pricewell.plans.model_jobs import training
from pricewell.session import shared_dir
from pricewell.sources.tables import Tables
from pricewell.sources.writers import append_versioned, read_version

OWN_VERSION = "own_loglinear_v1"
CROSS_VERSION = "cross_loglinear_v1"


def own_store(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/models/own_elasticity"


def cross_store(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/models/elasticity_matrix"


def own_parts(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Regressor rows and fits, from the stored training rows."""
    design = el.own_design(training(t))
    # One row per product, read by the result and by the residual test.
    return design, stage(el.own_fits(design))


def own_result(t: Tables) -> DataFrame:
    return el.own_elasticity(own_parts(t)[1])


def cross_matrix(t: Tables) -> DataFrame:
    """Elasticities between all product families that the training rows hold."""
    panel = el.monthly_family_panel(training(t))
    families = el.product_families(panel)
    return el.cross_elasticity(el.cross_design(panel, families), families)


def estimate_own_elasticity(spark: SparkSession, base_dir: str, version: str = OWN_VERSION,
                            store: str | None = None) -> DataFrame:
    path = store or own_store(spark)
    append_versioned(own_result(tables(spark, base_dir)), path, version)
    return read_version(spark, path, version).select(*el.OWN_COLUMNS)


def demand_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether price alone, economic controls or the season too describe each product's demand best."""
    return el.compare_demand_models(el.own_design(training(tables(spark, base_dir))))


def instrumented_elasticity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Own-price elasticities with feedstock prices as instrument, beside the plain estimates."""
    t = tables(spark, base_dir)
    rows = training(t)
    instrument = el.feedstock_instrument(t.feedstock_mapping, mk.corrected_prices(t.market_price),
                                         rows.select(F.max("order_date")).scalar())
    return el.instrumented_elasticity(rows, instrument)


def estimate_cross_elasticity(spark: SparkSession, base_dir: str, version: str = CROSS_VERSION,
                              store: str | None = None, run_ts=None) -> DataFrame:
    path = store or cross_store(spark)
    append_versioned(cross_matrix(tables(spark, base_dir)), path, version, run_ts)
    return read_version(spark, path, version).select(*el.CROSS_COLUMNS)


def elasticity_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return el.elasticity_matrix(cross_matrix(tables(spark, base_dir)))


def breusch_pagan(spark: SparkSession, base_dir: str) -> DataFrame:
    design, fits = own_parts(tables(spark, base_dir))
    return el.breusch_pagan(design, fits)


def model_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    design, fits = own_parts(tables(spark, base_dir))
    return el.model_diagnostics(el.own_elasticity(fits), el.breusch_pagan(design, fits))


def classify_elasticity(spark: SparkSession, base_dir: str) -> DataFrame:
    return el.classify_elasticity(own_result(tables(spark, base_dir)))


def model_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return el.model_metadata(own_result(tables(spark, base_dir)))


def regional_elasticity(spark: SparkSession, base_dir: str) -> DataFrame:
    return el.regional_elasticity(training(tables(spark, base_dir)))


def top_substitutes(spark: SparkSession, base_dir: str) -> DataFrame:
    return el.top_substitutes(cross_matrix(tables(spark, base_dir)))


def latest_matrix(store: DataFrame) -> DataFrame:
    """Matrix rows of the newest stored version, by estimation time."""
    from pricewell.sources.writers import latest_version
    return latest_version(store).select("model_version", "estimation_time", "demand_family",
                                        "price_family", "elasticity")


def stored_matrix(spark: SparkSession, store: str | None = None) -> DataFrame:
    return spark.read.parquet(store or cross_store(spark))


def model_versions(spark: SparkSession, store: str | None = None) -> DataFrame:
    """One row per stored matrix version with its estimation time."""
    return (stored_matrix(spark, store).groupBy("model_version")
            .agg(F.max("estimation_time").alias("estimation_time")))
