"""Named jobs on accounts: price realization, renewals, margin movement and carbon sold.

Each job takes ``(spark, base_dir)`` and returns its result DataFrame. The
``*_SQL`` constants state the same result in plain SQL over views named
after the input tables.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators import accounts as ac
from pricewell.plans.base import (CLEAN_SQL, MARGINS_SQL, clean_lines, latest_order_date, margins,
                                  tables, with_ctes)
from pricewell.plans.cost_jobs import GUIDANCE_SQL, _guidance
from pricewell.sources.tables import Tables


def _day(t: Tables, as_of: datetime.date | None) -> Column:
    """The given day, by default the latest order date."""
    return latest_order_date(t) if as_of is None else F.lit(as_of)


def customer_price_realization(spark: SparkSession, base_dir: str,
                               as_of: datetime.date | None = None, days: int = 90) -> DataFrame:
    """Accounts' realized prices against guidance, to find those priced below it."""
    t = tables(spark, base_dir)
    return ac.price_realization(clean_lines(t), t.customer_master, _guidance(t), _day(t, as_of), days)


CUSTOMER_PRICE_REALIZATION_SQL = with_ctes(GUIDANCE_SQL) + """,
sold AS (
  SELECT customer_id, product_id, sum(quantity_mt) AS volume_mt, sum(net_revenue) AS net_revenue
  FROM clean, anchor
  WHERE order_date BETWEEN anchor.d - INTERVAL 90 DAY AND anchor.d AND net_revenue IS NOT NULL
  GROUP BY ALL),
priced AS (
  SELECT s.*, c.primary_region AS region, g.floor_price, g.target_price,
         CASE WHEN s.volume_mt > 0 THEN s.net_revenue / s.volume_mt END AS realized_price
  FROM sold s
  LEFT JOIN customer_master c ON c.customer_id = s.customer_id
  LEFT JOIN guidance g ON g.product_id = s.product_id AND g.destination_region = c.primary_region)
SELECT customer_id, product_id, region, volume_mt, net_revenue, realized_price, floor_price, target_price,
       100 * (realized_price - target_price) / NULLIF(target_price, 0) AS gap_pct,
       CASE WHEN realized_price IS NULL OR target_price IS NULL THEN 'NO_GUIDANCE'
            WHEN realized_price < floor_price THEN 'BELOW_FLOOR'
            WHEN realized_price < target_price THEN 'BELOW_TARGET' ELSE 'ON_TARGET' END AS price_position,
       CASE WHEN realized_price IS NULL OR target_price IS NULL THEN NULL
            WHEN realized_price < target_price THEN volume_mt * (target_price - realized_price)
            ELSE 0 END AS shortfall
FROM priced
"""


def contract_renewals(spark: SparkSession, base_dir: str, as_of: datetime.date | None = None,
                      days: int = 180) -> DataFrame:
    """Contracts that expire soon, with their volume, margin and price position."""
    t = tables(spark, base_dir)
    return ac.contract_renewals(t.contract_term, margins(t), t.customer_master, _guidance(t),
                                _day(t, as_of), days)


CONTRACT_RENEWALS_SQL = with_ctes(GUIDANCE_SQL, MARGINS_SQL) + """,
year AS (
  SELECT customer_id, product_id, sum(quantity_mt) AS volume_mt, sum(margin) AS margin,
         sum(net_revenue) FILTER (WHERE margin IS NOT NULL) AS revenue, avg(unit_price) AS avg_price
  FROM margins, anchor WHERE order_date > anchor.d - INTERVAL 365 DAY AND order_date <= anchor.d
  GROUP BY ALL)
SELECT t.term_id, t.contract_id, t.customer_id, t.product_id, t.expiration_date,
       CAST(date_diff('day', a.d, t.expiration_date) AS INT) AS days_left,
       coalesce(y.volume_mt, 0) AS volume_mt,
       100 * coalesce(y.volume_mt, 0) / NULLIF(t.min_volume_mt, 0) AS volume_vs_min_pct,
       y.margin, CASE WHEN y.revenue > 0 THEN 100 * y.margin / y.revenue END AS margin_pct, y.avg_price,
       g.target_price, 100 * (y.avg_price - g.target_price) / NULLIF(g.target_price, 0) AS price_gap_pct
FROM contract_term t CROSS JOIN anchor a
LEFT JOIN year y ON y.customer_id = t.customer_id AND y.product_id = t.product_id
LEFT JOIN customer_master c ON c.customer_id = t.customer_id
LEFT JOIN guidance g ON g.product_id = t.product_id AND g.destination_region = c.primary_region
WHERE t.contract_status = 'ACTIVE' AND t.expiration_date BETWEEN a.d AND a.d + INTERVAL 180 DAY
"""


def price_volume_mix(spark: SparkSession, base_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    """Price, cost, volume, mix and range effects on margin against the same quarter last year."""
    t = tables(spark, base_dir)
    return ac.price_volume_mix(margins(t), _day(t, as_of))


PRICE_VOLUME_MIX_SQL = with_ctes(CLEAN_SQL, MARGINS_SQL) + """,
period AS (SELECT max(order_date) AS d, date_trunc('quarter', max(order_date)) AS s FROM clean),
dated AS (
  SELECT m.*, order_date BETWEEN s AND d AS now,
         order_date BETWEEN s - INTERVAL 1 YEAR AND d - INTERVAL 1 YEAR AS old
  FROM margins m, period WHERE margin IS NOT NULL),
sums AS (
  SELECT product_id, sales_region,
         coalesce(sum(quantity_mt) FILTER (WHERE old), 0) AS q0, coalesce(sum(quantity_mt) FILTER (WHERE now), 0) AS q1,
         coalesce(sum(net_revenue) FILTER (WHERE old), 0) AS r0, coalesce(sum(net_revenue) FILTER (WHERE now), 0) AS r1,
         coalesce(sum(margin) FILTER (WHERE old), 0) AS m0, coalesce(sum(margin) FILTER (WHERE now), 0) AS m1
  FROM dated WHERE now OR old GROUP BY ALL),
growth AS (SELECT sum(q1) / sum(q0) AS g FROM sums WHERE q0 > 0 AND q1 > 0)
SELECT product_id, sales_region, m0 AS base_margin, m1 AS current_margin,
       CASE WHEN q0 > 0 AND q1 > 0 THEN q1 * (r1 / q1 - r0 / q0) ELSE 0 END AS price_effect,
       CASE WHEN q0 > 0 AND q1 > 0 THEN -q1 * ((r1 - m1) / q1 - (r0 - m0) / q0) ELSE 0 END AS cost_effect,
       CASE WHEN q0 > 0 AND q1 > 0 THEN (g - 1) * m0 ELSE 0 END AS volume_effect,
       CASE WHEN q0 > 0 AND q1 > 0 THEN (q1 - g * q0) * m0 / q0 ELSE 0 END AS mix_effect,
       CASE WHEN q0 > 0 AND q1 > 0 THEN 0 ELSE m1 - m0 END AS range_effect
FROM sums, growth
"""


def carbon_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """The production batch and carbon footprint behind every order line."""
    t = tables(spark, base_dir)
    return ac.carbon_trace(clean_lines(t), t.production_run)


CARBON_TRACE_SQL = with_ctes(CLEAN_SQL) + """,
asked AS (SELECT DISTINCT product_id, order_date FROM clean),
batch AS (
  SELECT a.product_id, a.order_date, r.run_id, r.site_id, r.carbon_footprint_kg / r.actual_yield_mt AS kg_per_mt
  FROM asked a JOIN production_run r
    ON r.product_id = a.product_id AND CAST(r.end_time AS DATE) <= a.order_date
  WHERE r.actual_yield_mt > 0 AND r.carbon_footprint_kg IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.product_id, a.order_date
                             ORDER BY r.end_time DESC, r.run_id, r.site_id,
                                      r.carbon_footprint_kg / r.actual_yield_mt) = 1)
SELECT c.order_id, c.order_line_id, c.order_date, c.customer_id, c.product_id, c.quantity_mt,
       b.run_id, b.site_id, b.kg_per_mt, c.quantity_mt * b.kg_per_mt AS carbon_kg,
       b.product_id IS NOT NULL AS is_traced
FROM clean c LEFT JOIN batch b ON b.product_id = c.product_id AND b.order_date = c.order_date
"""
