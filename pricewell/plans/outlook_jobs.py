"""The volume outlook as stored forecasts, and how its models did."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators import market as mk
from pricewell.operators import outlook as ol
from pricewell.plans.base import clean_lines, table_path, tables
from pricewell.sources.writers import append_versioned, read_version

OUTLOOK_COLUMNS = ["product_id", "sales_region", "forecast_horizon", "period_start", "period_end", "predicted_volume_mt",
                   "lower_bound", "upper_bound", "prediction_confidence", "historical_avg_volume", "forecast_vs_history_pct",
                   "model_name", "model_mape"]


def stored_outlook(spark: SparkSession, base_dir: str, as_of: dt.date | None = None, path: str | None = None) -> DataFrame:
    """Forecast from the data until ``as_of`` and store it with its date, version and main drivers.

    A later run for the same day replaces that day's forecasts only.
    """
    t = tables(spark, base_dir)
    lines = clean_lines(t)
    first, last = lines.agg(F.min("order_date"), F.max("order_date")).first()
    as_of = as_of or last
    until = lines.where((F.col("order_date") <= F.lit(as_of)) & (F.col("order_month") <= F.lit(as_of)) & F.col("sales_region").isNotNull())
    prices = mk.corrected_prices(t.market_price.where(F.col("index_code").isin(mk.CRUDE, "IND_GDP", "IND_PMI")))
    made = ol.demand_outlook(until, prices.where(F.col("price_date") <= F.lit(as_of)), first, as_of)
    path, version = path or table_path(spark, "demand_outlook"), f"outlook-{as_of}"
    append_versioned(made.withColumn("forecast_date", F.lit(as_of)), path, version)
    return read_version(spark, path, version)


def demand_outlook(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Volume of every product and region in the coming week, month and quarter, with a 95 % band."""
    return stored_outlook(spark, base_dir, as_of).select(*OUTLOOK_COLUMNS)


def outlook_by_model(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Mean error, mean confidence and number of the outlook's forecasts per horizon and model."""
    return ol.outlook_by_model(stored_outlook(spark, base_dir, as_of))
