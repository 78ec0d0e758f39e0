"""Named jobs over the demand-model training table and its profiles.

The training table has one row per order date, product and region. It is
rebuilt here from the raw tables as one lazy plan (clean lines, cost to
serve, corrected indicator prices), so every job below prunes what it does
not read. ``build_training_data`` also stores it, replacing earlier output.

The ``*_SQL`` constants state the same results in plain SQL over views
named after the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators import costing as co
from pricewell.operators import features as fe
from pricewell.operators import market as mk
from pricewell.operators.orders import clean_order_lines
from pricewell.plans.base import CLEAN_SQL, kept, publish, tables, with_ctes
from pricewell.plans.cost_jobs import COST_TO_SERVE_SQL
from pricewell.sources.tables import Tables


TRAINING_INPUTS = ("erp_order_line", "product_master", "plant_site", "feedstock_mapping",
                   "market_price", "production_run", "freight_lane")


def training(t: Tables) -> DataFrame:
    """The training rows, stored once per state of the input tables.

    The table has one row per date, product and region and feeds some
    thirty model, profiling and pricing jobs. It is kept in the shared
    folder under a fingerprint of its inputs, so every job of a run reads
    the same stored rows and the order lines are aggregated once per
    change of the inputs rather than once per job.
    """
    return kept(t, "training-v1", TRAINING_INPUTS, lambda: training_plan(t))


def training_plan(t: Tables) -> DataFrame:
    """The training rows as a lazy plan over the raw tables.

    Order lines are cleaned on the way rather than taken from the stored clean
    lines: training rows need few of their columns, and storing all of them
    would move several times as much data.
    """
    cts = co.cost_to_serve(t.product_master, t.plant_site, t.feedstock_mapping, t.market_price,
                           t.production_run, t.freight_lane)
    indicators = t.market_price.filter(F.col("index_code").isin("IND_FUEL_CPI", "IND_INDPROD"))
    return fe.training_data(clean_order_lines(t.erp_order_line), t.product_master, co.product_variable_cost(cts),
                            mk.corrected_prices(indicators))


def panel(t: Tables) -> DataFrame:
    return fe.family_panel(training(t))


def build_training_data(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the training table (replacing earlier output) and return the stored rows."""
    return publish(training(tables(spark, base_dir)), "training_data", path)


TRAINING_CTES = """
daily AS (
  SELECT order_date, product_id, sales_region, sum(quantity_mt) AS quantity,
         sum(quantity_mt * unit_price) AS revenue, avg(unit_price) AS avg_price,
         count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
  FROM clean WHERE quantity_mt > 0 AND unit_price > 0 AND sales_region IS NOT NULL
  GROUP BY order_date, product_id, sales_region),
vc AS (SELECT product_id, avg(cost_to_serve) AS variable_cost FROM cost_to_serve
       WHERE cost_to_serve IS NOT NULL GROUP BY product_id),
ind AS (
  SELECT date_trunc('month', price_date) AS m,
         arg_max(price_value, price_date) FILTER (WHERE index_code = 'IND_FUEL_CPI') AS fuel_cpi,
         arg_max(price_value, price_date) FILTER (WHERE index_code = 'IND_INDPROD') AS indust_prod
  FROM corrected WHERE index_code IN ('IND_FUEL_CPI', 'IND_INDPROD') GROUP BY 1),
training AS (
  SELECT d.order_date, d.product_id, p.product_family, d.sales_region, d.quantity, d.revenue,
         d.avg_price, d.order_count, d.customer_count,
         avg(d.avg_price) OVER (PARTITION BY d.product_id, d.sales_region ORDER BY d.order_date
                                ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS price_lag_7,
         avg(d.avg_price) OVER (PARTITION BY d.product_id, d.sales_region ORDER BY d.order_date
                                ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS price_lag_30,
         vc.variable_cost, ind.fuel_cpi, ind.indust_prod, ln(d.quantity) AS ln_quantity,
         ln(d.avg_price) AS ln_price, d.avg_price - vc.variable_cost AS margin_per_mt,
         (d.avg_price - vc.variable_cost) / NULLIF(d.avg_price, 0) AS margin_frac,
         month(d.order_date) AS month, quarter(d.order_date) AS quarter,
         quarter(d.order_date) = 4 AS is_q4, month(d.order_date) IN (12, 1, 2) AS is_winter
  FROM daily d
  LEFT JOIN product_master p ON p.product_id = d.product_id
  LEFT JOIN vc ON vc.product_id = d.product_id
  LEFT JOIN ind ON ind.m = date_trunc('month', d.order_date))
"""

PANEL_CTE = """
panel AS (
  SELECT order_date, sales_region, product_family, sum(quantity) AS quantity,
         sum(revenue) AS revenue, avg(avg_price) AS avg_price, avg(variable_cost) AS avg_cost,
         avg(fuel_cpi) AS fuel_cpi, ln(greatest(sum(quantity), 0.01)) AS ln_quantity,
         ln(greatest(avg(avg_price), 0.01)) AS ln_price
  FROM training GROUP BY order_date, sales_region, product_family)
"""

_T = with_ctes(CLEAN_SQL, COST_TO_SERVE_SQL, TRAINING_CTES)
_P = with_ctes(CLEAN_SQL, COST_TO_SERVE_SQL, TRAINING_CTES, PANEL_CTE)

BUILD_TRAINING_DATA_SQL = _T + "SELECT * FROM training"


def family_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel(tables(spark, base_dir))


FAMILY_PANEL_SQL = _P + "SELECT * FROM panel"


def portfolio_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.portfolio_baseline(training(tables(spark, base_dir)))


PORTFOLIO_BASELINE_SQL = _T + """,
anchor AS (SELECT max(order_date) AS d FROM training)
SELECT sales_region, product_family, avg(avg_price) AS base_price, avg(variable_cost) AS base_cost,
       sum(quantity) AS base_quantity, sum(revenue) AS base_revenue
FROM training, anchor
WHERE order_date >= anchor.d - INTERVAL 30 DAY AND order_date <= anchor.d
GROUP BY sales_region, product_family
"""


def dataset_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.dataset_overview(training(tables(spark, base_dir)))


_OVERVIEW_AGGS = """count(*) AS row_count, min(order_date) AS first_date, max(order_date) AS last_date,
       count(DISTINCT product_id) AS product_count, count(DISTINCT sales_region) AS region_count,
       avg(avg_price) AS avg_price, avg(margin_frac) AS avg_margin_frac"""

DATASET_OVERVIEW_SQL = _T + f"""
SELECT 'ALL' AS scope, {_OVERVIEW_AGGS} FROM training
UNION ALL
SELECT product_family, {_OVERVIEW_AGGS} FROM training WHERE product_family IS NOT NULL
GROUP BY product_family
"""


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.describe_numeric(training(tables(spark, base_dir)))


DESCRIBE_NUMERIC_SQL = _T + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
       stddev_samp({c}) AS stddev, min({c}) AS min, quantile_cont({c}, 0.25) AS q25,
       quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q75, max({c}) AS max
FROM training""" for c in fe.DESCRIBE_COLUMNS)


def family_price_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.family_price_trend(training(tables(spark, base_dir)))


FAMILY_PRICE_TREND_SQL = _T + """
SELECT order_date, product_family, avg(avg_price) AS avg_price, count(*) AS row_count
FROM training GROUP BY order_date, product_family
"""


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.correlation_matrix(training(tables(spark, base_dir)))


def _corr_sql(x: str, y: str) -> str:
    r = "1.0" if x == y else f"covar_pop({x}, {y}) / sqrt(var_pop({x}) * var_pop({y}))"
    return f"""SELECT '{x}' AS var_x, '{y}' AS var_y,
       CASE WHEN count(*) >= 2 AND var_pop({x}) > 0 AND var_pop({y}) > 0 THEN {r} END AS r,
       count(*) AS n
FROM training WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""


CORRELATION_MATRIX_SQL = _T + "\nUNION ALL\n".join(
    _corr_sql(x, y) for x in fe.CORRELATION_COLUMNS for y in fe.CORRELATION_COLUMNS)


def pearson_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.pearson_test(training(tables(spark, base_dir)))


def sample_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.sample_rows(training(tables(spark, base_dir)))


def temporal_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.temporal_split(training(tables(spark, base_dir)))


TEMPORAL_SPLIT_SQL = _T + """,
dates AS (SELECT DISTINCT order_date FROM training),
ranked AS (SELECT order_date, row_number() OVER (ORDER BY order_date) - 1 AS i FROM dates),
cut AS (SELECT max(order_date) AS s FROM ranked
        WHERE i = (SELECT floor(count(*) * 0.8) FROM dates))
SELECT t.order_date, t.product_id, t.sales_region,
       CASE WHEN t.order_date < cut.s THEN 'TRAIN' ELSE 'TEST' END AS split, cut.s AS split_date
FROM training t, cut
"""


def cross_price_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.cross_price_features(panel(tables(spark, base_dir)))


CROSS_PRICE_FEATURES_SQL = _P + """,
wide AS (
  SELECT order_date, sales_region, """ + ",\n         ".join(
    f"max({src}) FILTER (WHERE product_family = '{fam}') AS {dst}_{fam.lower()}"
    for fam in fe.FAMILIES for dst, src in (("price", "avg_price"), ("ln_price", "ln_price"))
) + """
  FROM panel GROUP BY order_date, sales_region)
SELECT p.order_date, p.sales_region, p.product_family, p.quantity, """ + ", ".join(
    f"w.{dst}_{fam.lower()}" for fam in fe.FAMILIES for dst in ("price", "ln_price")) + """
FROM panel p LEFT JOIN wide w ON w.order_date = p.order_date AND w.sales_region = p.sales_region
"""


def family_price_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.family_price_pivot(panel(tables(spark, base_dir)))


FAMILY_PRICE_PIVOT_SQL = _P + """,
pf AS (SELECT order_date, product_family, avg(avg_price) AS price, sum(quantity) AS qty
       FROM panel GROUP BY order_date, product_family)
SELECT order_date, """ + ",\n       ".join(
    f"max({v}) FILTER (WHERE product_family = '{fam}') AS {v}_{fam.lower()}"
    for fam in fe.FAMILIES for v in ("price", "qty")) + """
FROM pf GROUP BY order_date
"""


def demand_trendline(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.demand_trendline(training(tables(spark, base_dir)))


DEMAND_TRENDLINE_SQL = _T + """
SELECT product_family, regr_count(ln_quantity, ln_price) AS n,
       CASE WHEN regr_count(ln_quantity, ln_price) >= 2 AND regr_sxx(ln_quantity, ln_price) > 0
            THEN regr_slope(ln_quantity, ln_price) END AS slope,
       CASE WHEN regr_count(ln_quantity, ln_price) >= 2 AND regr_sxx(ln_quantity, ln_price) > 0
            THEN regr_intercept(ln_quantity, ln_price) END AS intercept,
       CASE WHEN regr_count(ln_quantity, ln_price) >= 2 AND regr_sxx(ln_quantity, ln_price) > 0
            THEN regr_r2(ln_quantity, ln_price) END AS r_squared
FROM training GROUP BY product_family
"""


def missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.missing_profile(tables(spark, base_dir).erp_order_line)


def _missing_sql() -> str:
    from pricewell.sources.schemas import column_names
    parts = [f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count,
       100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct FROM erp_order_line"""
             for c in column_names("erp_order_line")]
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE null_count > 0"


MISSING_PROFILE_SQL = _missing_sql()


def group_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    from pricewell.plans.base import margins
    return fe.group_distribution(margins(tables(spark, base_dir)))


def training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training rows without storing them."""
    return training(tables(spark, base_dir))
