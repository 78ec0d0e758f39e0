"""Named jobs over the deal margin mart.

Each job takes ``(spark, base_dir)``, reads the raw tables there and
returns its result DataFrame. The ``*_SQL`` constants give the same result
in plain SQL over views named after the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators import margins as m
from pricewell.operators.orders import SALES_ORDER_COLUMNS, sales_order_table, with_net_revenue
from pricewell.operators.relational import null_safe_join
from pricewell.plans.base import (CLEAN_SQL, MARGINS_SQL, clean_lines, latest_order_date, log_load,
                                  margins, publish, tables, with_ctes)
from pricewell.session import run_folder
from pricewell.sources.line_store import merge_lines, read_lines

# Step ctes of the mart.
_M = with_ctes(CLEAN_SQL, MARGINS_SQL)


def load_order_lines_result(spark: SparkSession, base_dir: str,
                            path: str | None = None) -> DataFrame:
    """Write the clean sales order table, replacing earlier output.

    The rows read and written are appended to the load log table and
    logged, so every load leaves its counts behind.
    """
    t = tables(spark, base_dir)
    stored = publish(sales_order_table(t.erp_order_line), "sales_order", path)
    log_load(spark, "sales_order", t.erp_order_line, stored)
    return stored


LOAD_ORDER_LINES_SQL = with_ctes(CLEAN_SQL) + "SELECT " + ", ".join(SALES_ORDER_COLUMNS) + " FROM clean"


def merge_order_lines(spark: SparkSession, base_dir: str, cutoff: str | None = None) -> DataFrame:
    """Merge the order lines loaded after ``cutoff`` into those loaded before, and tell what changed by month.

    The cutoff is a time; by default midnight 30 days before the last order.
    """
    raw = tables(spark, base_dir).erp_order_line
    loaded = F.col("load_timestamp")
    limit = (F.lit(cutoff) if cutoff else raw.select(F.date_sub(F.max("order_date"), 30)).scalar()).cast("timestamp_ntz")
    path = run_folder(spark, "order_lines")
    merge_lines(spark, path, raw.where(loaded.isNull() | (loaded <= limit)))
    counts = merge_lines(spark, path, raw.where(loaded > limit))
    revenue = (with_net_revenue(read_lines(spark, path)).groupBy(F.trunc("order_date", "month").alias("month_start"))
               .agg(F.sum("net_revenue").alias("net_revenue")))
    return null_safe_join(counts, revenue, ["month_start"], "left").select(
        "month_start", "lines_before", "inserted", "removed", "updated", "lines_after", "net_revenue", "is_rewritten")


def _clean_sql(name: str, lines: str) -> str:
    return CLEAN_SQL.replace("clean AS", f"{name} AS").replace("FROM erp_order_line", f"FROM {lines}")


MERGE_ORDER_LINES_SQL = with_ctes(
    """cut AS (SELECT CAST(max(order_date) - 30 AS TIMESTAMP) AS cut_time FROM erp_order_line),
old_rows AS (SELECT * FROM erp_order_line, cut WHERE load_timestamp IS NULL OR load_timestamp <= cut_time),
extract AS (SELECT DISTINCT order_id, order_line_id, true AS sent FROM erp_order_line, cut WHERE load_timestamp > cut_time)""",
    _clean_sql("old", "old_rows"), _clean_sql("new", "erp_order_line")) + """,
both_tables AS (
  SELECT date_trunc('month', o.order_date) AS old_month, date_trunc('month', n.order_date) AS new_month,
         o.order_id IS NOT NULL AS was, n.net_revenue, coalesce(e.sent, false) AS sent
  FROM new n LEFT JOIN old o USING (order_id, order_line_id) LEFT JOIN extract e USING (order_id, order_line_id)),
months AS (
  SELECT new_month AS m, 0 AS b, CASE WHEN was AND old_month = new_month THEN 0 ELSE 1 END AS i, 0 AS r,
         CASE WHEN was AND old_month = new_month AND sent THEN 1 ELSE 0 END AS u, 1 AS a, net_revenue FROM both_tables
  UNION ALL SELECT old_month, 1, 0, CASE WHEN old_month = new_month THEN 0 ELSE 1 END, 0, 0, NULL FROM both_tables WHERE was)
SELECT CAST(m AS DATE) AS month_start, CAST(sum(b) AS BIGINT) AS lines_before, CAST(sum(i) AS BIGINT) AS inserted,
       CAST(sum(r) AS BIGINT) AS removed, CAST(sum(u) AS BIGINT) AS updated, CAST(sum(a) AS BIGINT) AS lines_after,
       sum(net_revenue) AS net_revenue, sum(i) + sum(r) + sum(u) > 0 AS is_rewritten
FROM months GROUP BY m
"""


def refresh_margin_mart(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the deal margin table, replacing earlier output."""
    return publish(m.margin_mart(margins(tables(spark, base_dir))), "margin_mart", path)


REFRESH_MARGIN_MART_SQL = _M + "SELECT " + ", ".join(m.MARGIN_COLUMNS) + " FROM margins"


def asof_margin_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deal margin lines costed at the newest run finished by each order date."""
    t = tables(spark, base_dir)
    return m.margin_mart(m.margin_lines(clean_lines(t), t.customer_master, t.product_master,
                                        t.production_run, costing="asof"))


def compare_regions(spark: SparkSession, base_dir: str, family: str = "POLYOLEFINS",
                    regions: tuple[str, ...] = ("NORTH_AMERICA", "EUROPE"),
                    quarter: int = 3) -> DataFrame:
    return m.compare_regions(margins(tables(spark, base_dir)), family, regions, quarter)


COMPARE_REGIONS_SQL = _M + """
SELECT sales_region, avg(margin_pct) AS avg_margin_pct, sum(margin) AS total_margin,
       sum(quantity_mt) AS total_volume, count(*) AS line_count
FROM margins
WHERE product_family = 'POLYOLEFINS' AND sales_region IN ('NORTH_AMERICA', 'EUROPE')
  AND quarter(order_date) = 3
GROUP BY sales_region
"""


def margin_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.margin_summary(margins(tables(spark, base_dir)))


MARGIN_SUMMARY_SQL = _M + """
SELECT count(DISTINCT order_id) AS order_count, sum(quantity_mt) AS total_volume,
       sum(net_revenue) AS total_net_revenue, sum(margin) AS total_margin,
       avg(margin_pct) AS avg_margin_pct,
       count(*) FILTER (WHERE deal_status IN ('LOSS', 'UNDERPRICED')) AS problem_lines,
       sum(margin) FILTER (WHERE deal_status IN ('LOSS', 'UNDERPRICED')) AS problem_margin
FROM margins
"""


def margin_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return m.margin_by_status(margins(t), latest_order_date(t))


MARGIN_BY_STATUS_SQL = _M + """,
anchor AS (SELECT max(order_date) AS d FROM clean)
SELECT 'ALL_TIME' AS period, deal_status, count(*) AS line_count, sum(margin) AS total_margin,
       avg(margin_pct) AS avg_margin_pct
FROM margins GROUP BY deal_status
UNION ALL
SELECT 'MONTH_TO_DATE', deal_status, count(*), sum(margin), avg(margin_pct)
FROM margins, anchor
WHERE order_date >= date_trunc('month', anchor.d) AND order_date <= anchor.d
GROUP BY deal_status
"""


def price_cost_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.price_cost_spread(margins(tables(spark, base_dir)))


PRICE_COST_SPREAD_SQL = _M + """
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, avg(unit_price) AS avg_price,
       avg(feedstock_cost_per_mt) AS avg_feedstock_cost, avg(margin_pct) AS avg_margin_pct,
       avg(unit_price) - avg(feedstock_cost_per_mt) AS spread
FROM margins WHERE feedstock_cost_per_mt > 0 GROUP BY 1
"""


def margin_waterfall(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.margin_waterfall(margins(tables(spark, base_dir)))


MARGIN_WATERFALL_SQL = _M + """,
s AS (
  SELECT sum(total_revenue) AS g, sum(discount_amount) AS d, sum(rebate_amount) AS r,
         sum(freight_cost) AS f, sum(unit_cost * quantity_mt) AS c
  FROM margins
  WHERE total_revenue IS NOT NULL AND discount_amount IS NOT NULL AND rebate_amount IS NOT NULL
    AND freight_cost IS NOT NULL AND unit_cost IS NOT NULL)
SELECT 1 AS step_order, 'GROSS_REVENUE' AS step, g AS amount FROM s
UNION ALL SELECT 2, 'DISCOUNTS', -d FROM s
UNION ALL SELECT 3, 'REBATES', -r FROM s
UNION ALL SELECT 4, 'FREIGHT', -f FROM s
UNION ALL SELECT 5, 'PRODUCT_COST', -c FROM s
UNION ALL SELECT 6, 'NET_MARGIN', g - d - r - f - c FROM s
"""


def margin_by_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.margin_by_dimension(margins(tables(spark, base_dir)))


MARGIN_BY_DIMENSION_SQL = _M + """,
d AS (
  SELECT 'REGION' AS dimension, sales_region AS value, net_revenue, margin, margin_pct, quantity_mt
  FROM margins
  UNION ALL
  SELECT 'FAMILY', product_family, net_revenue, margin, margin_pct, quantity_mt FROM margins),
a AS (
  SELECT dimension, value, sum(net_revenue) AS net_revenue, sum(margin) AS total_margin,
         avg(margin_pct) AS avg_margin_pct, sum(quantity_mt) AS total_volume
  FROM d GROUP BY dimension, value)
SELECT *, CAST(row_number() OVER (PARTITION BY dimension
                                  ORDER BY total_margin DESC NULLS LAST, value NULLS FIRST) AS INT)
          AS rank_in_dimension
FROM a
"""


def margin_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.margin_by_segment(margins(tables(spark, base_dir)))


MARGIN_BY_SEGMENT_SQL = _M + """
SELECT customer_segment, count(DISTINCT order_id) AS order_count, sum(net_revenue) AS net_revenue,
       sum(margin) AS total_margin, sum(quantity_mt) AS total_volume,
       avg(margin_pct) AS avg_margin_pct
FROM margins GROUP BY customer_segment
"""


def margin_leakage(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.margin_leakage(margins(tables(spark, base_dir)))


MARGIN_LEAKAGE_SQL = _M + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, product_family, sales_region,
       customer_segment, sum(total_revenue) AS gross_revenue, sum(net_revenue) AS net_revenue,
       sum(total_cost) AS total_cost,
       100 * sum(discount_amount) / NULLIF(sum(total_revenue), 0) AS discount_pct,
       100 * sum(rebate_amount) / NULLIF(sum(total_revenue), 0) AS rebate_pct,
       100 * sum(freight_cost) / NULLIF(sum(total_revenue), 0) AS freight_pct,
       count(*) AS total_lines,
       count(*) FILTER (WHERE deal_status = 'LOSS') AS loss_lines,
       count(*) FILTER (WHERE deal_status = 'UNDERPRICED') AS underpriced_lines,
       count(*) FILTER (WHERE deal_status = 'ON_TARGET') AS on_target_lines
FROM margins GROUP BY 1, 2, 3, 4
"""


def price_history(spark: SparkSession, base_dir: str, days: int = 90) -> DataFrame:
    t = tables(spark, base_dir)
    return m.price_history(margins(t), days, latest_order_date(t))


PRICE_HISTORY_SQL = _M + """,
anchor AS (SELECT max(order_date) AS d FROM clean)
SELECT product_id, sales_region, avg(unit_price) AS avg_price, min(unit_price) AS min_price,
       max(unit_price) AS max_price, sum(quantity_mt) AS total_volume, count(*) AS line_count
FROM margins, anchor
WHERE order_date >= anchor.d - INTERVAL 90 DAY AND order_date <= anchor.d
GROUP BY product_id, sales_region
"""


def deal_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.deal_exceptions(margins(tables(spark, base_dir)))


DEAL_EXCEPTIONS_SQL = _M + """
SELECT order_id, order_line_id, customer_id, product_id, deal_status,
       CAST(CASE deal_status WHEN 'LOSS' THEN 1 WHEN 'UNDERPRICED' THEN 2 ELSE 3 END AS INT)
         AS severity_rank, margin, margin_pct
FROM margins WHERE deal_status IN ('LOSS', 'UNDERPRICED', 'BELOW_TARGET')
ORDER BY severity_rank, margin, order_id, order_line_id
"""


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.top_products(margins(tables(spark, base_dir)))


TOP_PRODUCTS_SQL = _M + """,
a AS (SELECT product_id, sum(margin) AS total_margin, avg(margin_pct) AS avg_margin_pct,
             sum(quantity_mt) AS total_volume FROM margins GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY total_margin DESC NULLS LAST, product_id) AS INT) AS rank,
       product_id, total_margin, avg_margin_pct, total_volume
FROM a QUALIFY rank <= 10
"""


def purchase_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.purchase_history(margins(tables(spark, base_dir)))


PURCHASE_HISTORY_SQL = _M + """
SELECT customer_id, product_id,
       CAST(row_number() OVER (PARTITION BY customer_id, product_id
                               ORDER BY order_date DESC, order_id DESC, order_line_id DESC) AS INT)
         AS recency_rank,
       order_id, order_line_id, order_date, quantity_mt, unit_price, margin_pct, deal_status
FROM margins QUALIFY recency_rank <= 10
"""


def daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return m.daily_sales(clean_lines(t), t.product_master)


DAILY_SALES_SQL = with_ctes(CLEAN_SQL) + """
SELECT order_date, product_id, sales_region, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, sum(quantity_mt) AS quantity,
       sum(total_revenue) AS gross_revenue, avg(unit_price) AS avg_price,
       stddev_samp(unit_price) AS price_stddev
FROM clean WHERE product_id IN (SELECT product_id FROM product_master)
GROUP BY order_date, product_id, sales_region
"""


def weekly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.weekly_demand(clean_lines(tables(spark, base_dir)))


WEEKLY_DEMAND_SQL = with_ctes(CLEAN_SQL) + """
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, product_id, sales_region,
       line_customer_segment AS customer_segment, sum(quantity_mt) AS volume_mt,
       count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
       avg(unit_price) AS avg_price, min(unit_price) AS min_price, max(unit_price) AS max_price
FROM clean GROUP BY 1, 2, 3, 4
"""
