"""Named jobs over the market price feed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators import market as mk
from pricewell.operators.margins import weekly_demand
from pricewell.plans.base import (CLEAN_SQL, CORRECTED_PRICES_SQL, MARGINS_SQL, MARKET_INDEX_SQL,
                                  clean_lines, margins, tables, with_ctes)


def market_index_result(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the streamed market index table."""
    return mk.market_index(tables(spark, base_dir).market_price).select(*mk.MARKET_INDEX_COLUMNS)


MARKET_INDEX_RESULT_SQL = with_ctes(MARKET_INDEX_SQL) + "SELECT " + ", ".join(
    mk.MARKET_INDEX_COLUMNS) + " FROM market_index"


def market_trends(spark: SparkSession, base_dir: str, days: int = 90) -> DataFrame:
    return mk.market_trends(mk.market_index(tables(spark, base_dir).market_price), days)


MARKET_TRENDS_SQL = with_ctes(MARKET_INDEX_SQL) + """,
anchor AS (SELECT max(price_date) AS d FROM market_index),
t AS (
  SELECT index_code, price_date, price_value, price_change_pct_7d,
         CASE WHEN price_change_pct_7d > 10 THEN 'SPIKE' WHEN price_change_pct_7d > 5 THEN 'RISING'
              WHEN price_change_pct_7d < -10 THEN 'CRASH' WHEN price_change_pct_7d < -5 THEN 'FALLING'
              ELSE 'STABLE' END AS trend,
         100 * price_volatility_30d / NULLIF(price_avg_30d, 0) AS volatility_ratio
  FROM market_index, anchor
  WHERE coalesce(price_type, '') <> 'INDICATOR' AND price_date >= anchor.d - INTERVAL 90 DAY)
SELECT *, CASE WHEN volatility_ratio > 15 THEN 'HIGH' WHEN volatility_ratio > 8 THEN 'MODERATE'
               ELSE 'LOW' END AS volatility_class
FROM t
"""


def feedstock_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return mk.feedstock_alerts(mk.market_index(t.market_price), mk.watched_codes(t.feedstock_mapping))


FEEDSTOCK_ALERTS_SQL = with_ctes(MARKET_INDEX_SQL) + """,
codes AS (SELECT feedstock_index_code AS index_code FROM feedstock_mapping
          UNION SELECT 'IND_FUEL_CPI')
SELECT index_code, price_date, price_value, price_change_pct_7d,
       CASE WHEN price_change_pct_7d > 10 THEN 'SPIKE' WHEN price_change_pct_7d > 5 THEN 'RISING'
            WHEN price_change_pct_7d < -10 THEN 'CRASH' WHEN price_change_pct_7d < -5 THEN 'FALLING'
            ELSE 'STABLE' END AS trend
FROM market_index WHERE index_code IN (SELECT index_code FROM codes)
QUALIFY row_number() OVER (PARTITION BY index_code ORDER BY price_date DESC) = 1
"""


def unified_price_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return mk.unified_price_series(tables(spark, base_dir).market_price)


UNIFIED_PRICE_SERIES_SQL = """
SELECT record_id, index_code, price_date, price_value, upper(price_unit) AS price_unit, source,
       CASE WHEN starts_with(index_code, 'CRUDE_') THEN 'CRUDE'
            WHEN index_code = 'NATGAS_HUB' THEN 'GAS' ELSE 'INDEX' END AS feed_group
FROM market_price
WHERE price_type IN ('SPOT', 'CONTRACT', 'ASSESSMENT') AND index_code IS NOT NULL
"""


def select_series(spark: SparkSession, base_dir: str, code_map: Mapping[str, str] = mk.SERIES_CODES,
                  years: int = 3, as_of: dt.date | None = None) -> DataFrame:
    """Chosen price and indicator series in one table under the project's own codes."""
    return mk.select_series(tables(spark, base_dir).market_price, code_map, years,
                            None if as_of is None else F.lit(as_of))


SELECT_SERIES_SQL = """
WITH codes (source_code, series_code) AS (VALUES
  ('CRUDE_LIGHT', 'WTI_CRUDE'), ('NATGAS_HUB', 'NATURAL_GAS'),
  ('IND_INDPROD', 'Industrial_Production_Index'), ('IND_CORE_CPI', 'Consumer_Price_Index')),
newest AS (SELECT max(price_date) AS d FROM market_price)
SELECT series_code, price_date, source_code, price_value, upper(trim(price_unit)) AS unit, source
FROM market_price JOIN codes ON index_code = source_code, newest
WHERE price_date BETWEEN newest.d - INTERVAL 3 YEAR AND newest.d
QUALIFY row_number() OVER (PARTITION BY series_code, price_date
                           ORDER BY load_timestamp DESC NULLS LAST, record_id DESC NULLS LAST) = 1
"""


def monthly_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return mk.monthly_indicators(mk.corrected_prices(tables(spark, base_dir).market_price))


MONTHLY_INDICATORS_SQL = with_ctes(CORRECTED_PRICES_SQL) + """,
monthly AS (
  SELECT price_date AS month_date,
         max(price_value) FILTER (WHERE index_code = 'IND_FUEL_CPI') AS fuel_cpi,
         max(price_value) FILTER (WHERE index_code = 'IND_CORE_CPI') AS core_cpi,
         max(price_value) FILTER (WHERE index_code = 'IND_INDPROD') AS industrial_production,
         max(price_value) FILTER (WHERE index_code = 'IND_GDP') AS gdp_index,
         max(price_value) FILTER (WHERE index_code = 'IND_PMI') AS pmi
  FROM corrected GROUP BY price_date)
SELECT * FROM monthly WHERE fuel_cpi IS NOT NULL
"""


def indicator_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    return mk.indicator_yoy(mk.corrected_prices(tables(spark, base_dir).market_price))


INDICATOR_YOY_SQL = with_ctes(CORRECTED_PRICES_SQL) + """
SELECT index_code, price_date, price_value,
       round(CAST((price_value / NULLIF(lag(price_value, 12) OVER (PARTITION BY index_code ORDER BY price_date), 0) - 1) * 100 AS DECIMAL(38, 10)), 2)::DOUBLE AS yoy_pct
FROM corrected WHERE price_type = 'INDICATOR'
"""


def indicator_spreads(spark: SparkSession, base_dir: str) -> DataFrame:
    corrected = mk.corrected_prices(tables(spark, base_dir).market_price)
    return mk.indicator_spreads(mk.monthly_indicators(corrected), corrected)


INDICATOR_SPREADS_SQL = MONTHLY_INDICATORS_SQL.replace(
    "SELECT * FROM monthly WHERE fuel_cpi IS NOT NULL", """,
mi AS (SELECT * FROM monthly WHERE fuel_cpi IS NOT NULL),
crude AS (SELECT date_trunc('month', price_date)::DATE AS m, avg(price_value) AS v
          FROM corrected WHERE index_code = 'CRUDE_LIGHT' GROUP BY 1)
SELECT mi.month_date,
       100 * (fuel_cpi / NULLIF(lag(fuel_cpi) OVER (ORDER BY mi.month_date), 0) - 1) AS fuel_mom_pct,
       fuel_cpi - core_cpi AS fuel_core_spread,
       c1.v AS crude_lag_1, c2.v AS crude_lag_2, c3.v AS crude_lag_3
FROM mi
LEFT JOIN crude c1 ON c1.m = (date_trunc('month', mi.month_date) - INTERVAL 1 MONTH)::DATE
LEFT JOIN crude c2 ON c2.m = (date_trunc('month', mi.month_date) - INTERVAL 2 MONTH)::DATE
LEFT JOIN crude c3 ON c3.m = (date_trunc('month', mi.month_date) - INTERVAL 3 MONTH)::DATE
""")


def driver_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    return mk.driver_momentum(mk.market_index(tables(spark, base_dir).market_price))


DRIVER_MOMENTUM_SQL = with_ctes(MARKET_INDEX_SQL) + """
SELECT index_code, price_date AS as_of, price_value AS latest_price, price_avg_7d AS avg_7,
       price_avg_30d AS avg_30,
       CASE WHEN price_avg_7d > 1.05 * price_avg_30d THEN 'RISING'
            WHEN price_avg_7d < 0.95 * price_avg_30d THEN 'FALLING' ELSE 'STABLE' END AS momentum
FROM market_index WHERE index_code IN ('CRUDE_LIGHT', 'CRUDE_HEAVY', 'NATGAS_HUB')
QUALIFY row_number() OVER (PARTITION BY index_code ORDER BY price_date DESC) = 1
"""


def margins_with_market(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return mk.margins_with_market(margins(t), mk.market_index(t.market_price))


_SNAPSHOT_SQL = """,
mom AS (
  SELECT index_code, price_value, price_avg_7d, price_avg_30d,
         CASE WHEN price_avg_7d > 1.05 * price_avg_30d THEN 'RISING'
              WHEN price_avg_7d < 0.95 * price_avg_30d THEN 'FALLING' ELSE 'STABLE' END AS momentum
  FROM market_index WHERE index_code IN ('CRUDE_LIGHT', 'NATGAS_HUB')
  QUALIFY row_number() OVER (PARTITION BY index_code ORDER BY price_date DESC) = 1),
snap AS (
  SELECT max(price_value) FILTER (WHERE index_code = 'CRUDE_LIGHT') AS crude_price,
         max(price_value) FILTER (WHERE index_code = 'NATGAS_HUB') AS gas_price,
         max(price_avg_7d) FILTER (WHERE index_code = 'CRUDE_LIGHT') AS crude_avg_7,
         max(price_avg_30d) FILTER (WHERE index_code = 'CRUDE_LIGHT') AS crude_avg_30,
         max(momentum) FILTER (WHERE index_code = 'CRUDE_LIGHT') AS crude_momentum
  FROM mom),
enriched AS (
  SELECT m.order_id, m.order_line_id, m.product_id, m.sales_region, m.margin_pct,
         s.crude_price, s.gas_price, s.crude_avg_7, s.crude_avg_30, s.crude_momentum
  FROM margins m CROSS JOIN snap s)
"""

MARGINS_WITH_MARKET_SQL = (with_ctes(CLEAN_SQL, MARGINS_SQL, MARKET_INDEX_SQL).rstrip()
                           + _SNAPSHOT_SQL + "SELECT * FROM enriched")


def enriched_margin_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return mk.enriched_margin_summary(mk.margins_with_market(margins(t), mk.market_index(t.market_price)))


ENRICHED_MARGIN_SUMMARY_SQL = with_ctes(CLEAN_SQL, MARGINS_SQL, MARKET_INDEX_SQL).rstrip() + _SNAPSHOT_SQL + """
SELECT product_id, sales_region, round(avg(margin_pct), 2) AS avg_margin_pct, count(*) AS line_count,
       max(crude_price) AS crude_price, max(gas_price) AS gas_price, max(crude_momentum) AS crude_momentum
FROM enriched GROUP BY product_id, sales_region
ORDER BY avg_margin_pct DESC NULLS LAST, product_id NULLS LAST, sales_region NULLS LAST
LIMIT 50
"""


def demand_driver_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return mk.demand_driver_lags(weekly_demand(clean_lines(t)), mk.corrected_prices(t.market_price))


DEMAND_DRIVER_LAGS_SQL = with_ctes(CLEAN_SQL, CORRECTED_PRICES_SQL) + """,
demand AS (SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start,
                  sum(quantity_mt) AS total_demand FROM clean GROUP BY 1),
crude AS (SELECT price_date, price_value FROM corrected WHERE index_code = 'CRUDE_LIGHT'),
w AS (
  SELECT d.week_start, d.total_demand, c0.price_value AS crude_lag_0, c30.price_value AS crude_lag_30,
         c60.price_value AS crude_lag_60, c90.price_value AS crude_lag_90
  FROM demand d
  LEFT JOIN crude c0 ON c0.price_date = d.week_start
  LEFT JOIN crude c30 ON c30.price_date = d.week_start - INTERVAL 30 DAY
  LEFT JOIN crude c60 ON c60.price_date = d.week_start - INTERVAL 60 DAY
  LEFT JOIN crude c90 ON c90.price_date = d.week_start - INTERVAL 90 DAY
  WHERE c60.price_value IS NOT NULL)
SELECT *,
       (total_demand - avg(total_demand) OVER ()) / NULLIF(stddev_samp(total_demand) OVER (), 0) AS demand_z,
       (crude_lag_0 - avg(crude_lag_0) OVER ()) / NULLIF(stddev_samp(crude_lag_0) OVER (), 0) AS crude_z
FROM w
"""


def merge_price_sources(spark: SparkSession, base_dir: str, primary: str = "Feed A") -> DataFrame:
    return mk.merge_price_sources(tables(spark, base_dir).market_price, primary)


MERGE_PRICE_SOURCES_SQL = """
WITH per_source AS (
  SELECT * FROM market_price WHERE index_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY index_code, price_date, source
                             ORDER BY load_timestamp DESC NULLS LAST, record_id DESC) = 1)
SELECT index_code, price_date, price_value, price_unit, region, source AS chosen_source
FROM per_source
QUALIFY row_number() OVER (PARTITION BY index_code, price_date
                           ORDER BY coalesce(source = 'Feed A', false) DESC,
                                    load_timestamp DESC NULLS LAST, record_id DESC) = 1
"""


def recent_index_prices(spark: SparkSession, base_dir: str, pattern: str = "%crude%",
                        k: int = 7) -> DataFrame:
    return mk.recent_index_prices(mk.market_index(tables(spark, base_dir).market_price), pattern, k)


RECENT_INDEX_PRICES_SQL = with_ctes(MARKET_INDEX_SQL) + """
SELECT index_code, index_name, price_date, price_value, price_change_pct_1d, price_change_pct_7d,
       price_avg_30d
FROM market_index WHERE lower(index_name) LIKE '%crude%'
ORDER BY price_date DESC, index_code LIMIT 7
"""
