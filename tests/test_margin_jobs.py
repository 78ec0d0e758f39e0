"""Margin mart jobs against their SQL statements."""

import pytest

from pricewell.plans import margin_jobs as mj
from tests.oracle import check

CASES = [
    (mj.load_order_lines_result, mj.LOAD_ORDER_LINES_SQL, ["order_id", "order_line_id"], False),
    (mj.merge_order_lines, mj.MERGE_ORDER_LINES_SQL, ["month_start"], False),
    (mj.refresh_margin_mart, mj.REFRESH_MARGIN_MART_SQL, ["order_id", "order_line_id"], False),
    (mj.compare_regions, mj.COMPARE_REGIONS_SQL, ["sales_region"], False),
    (mj.margin_summary, mj.MARGIN_SUMMARY_SQL, None, False),
    (mj.margin_by_status, mj.MARGIN_BY_STATUS_SQL, ["period", "deal_status"], False),
    (mj.price_cost_spread, mj.PRICE_COST_SPREAD_SQL, ["week_start"], False),
    (mj.margin_waterfall, mj.MARGIN_WATERFALL_SQL, ["step"], False),
    (mj.margin_by_dimension, mj.MARGIN_BY_DIMENSION_SQL, ["dimension", "value"], False),
    (mj.margin_by_segment, mj.MARGIN_BY_SEGMENT_SQL, ["customer_segment"], False),
    (mj.margin_leakage, mj.MARGIN_LEAKAGE_SQL, None, False),
    (mj.price_history, mj.PRICE_HISTORY_SQL, ["product_id", "sales_region"], False),
    (mj.deal_exceptions, mj.DEAL_EXCEPTIONS_SQL, None, True),
    (mj.top_products, mj.TOP_PRODUCTS_SQL, ["product_id"], False),
    (mj.purchase_history, mj.PURCHASE_HISTORY_SQL, ["customer_id", "product_id", "recency_rank"], False),
    (mj.daily_sales, mj.DAILY_SALES_SQL, ["order_date", "product_id", "sales_region"], False),
    (mj.weekly_demand, mj.WEEKLY_DEMAND_SQL, None, False),
]


@pytest.mark.parametrize("job,sql,keys,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql, keys, ordered):
    check(job(spark, sf_mid), sql, sf_mid, keys=keys, ordered=ordered)


def test_merge_matches_sql_on_odd_rows(spark, odd_dir):
    check(mj.merge_order_lines(spark, odd_dir), mj.MERGE_ORDER_LINES_SQL, odd_dir, keys=["month_start"])


def test_price_history_reads_its_months_only(spark, sf_mid):
    history = mj.price_history(spark, sf_mid)
    history.collect()
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert any("order_month" in part.split("]")[0] for part in plan.split("PartitionFilters: [")[1:])
    assert "erp_order_line" not in plan and "SortMergeJoin" not in plan
