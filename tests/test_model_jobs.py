"""Training table and profiling jobs against their SQL statements."""

import pytest

from pricewell.plans import model_jobs as mj
from tests.oracle import check

KEYS3 = ["order_date", "product_id", "sales_region"]
PANEL_KEYS = ["order_date", "sales_region", "product_family"]

CASES = [
    (mj.training_rows, mj.BUILD_TRAINING_DATA_SQL, KEYS3),
    (mj.family_panel, mj.FAMILY_PANEL_SQL, PANEL_KEYS),
    (mj.portfolio_baseline, mj.PORTFOLIO_BASELINE_SQL, ["sales_region", "product_family"]),
    (mj.dataset_overview, mj.DATASET_OVERVIEW_SQL, ["scope"]),
    (mj.describe_numeric, mj.DESCRIBE_NUMERIC_SQL, ["column_name"]),
    (mj.family_price_trend, mj.FAMILY_PRICE_TREND_SQL, ["order_date", "product_family"]),
    (mj.correlation_matrix, mj.CORRELATION_MATRIX_SQL, ["var_x", "var_y"]),
    (mj.temporal_split, mj.TEMPORAL_SPLIT_SQL, KEYS3),
    (mj.cross_price_features, mj.CROSS_PRICE_FEATURES_SQL, PANEL_KEYS),
    (mj.family_price_pivot, mj.FAMILY_PRICE_PIVOT_SQL, ["order_date"]),
    (mj.demand_trendline, mj.DEMAND_TRENDLINE_SQL, ["product_family"]),
    (mj.missing_profile, mj.MISSING_PROFILE_SQL, ["column_name"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql, keys):
    check(job(spark, sf_mid), sql, sf_mid, keys=keys, rtol=1e-6, atol=1e-6)


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql, keys):
    check(job(spark, odd_dir), sql, odd_dir, keys=keys, rtol=1e-6, atol=1e-6)
