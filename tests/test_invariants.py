"""Invariants of the order-line jobs and the shape of their physical plans."""

import pytest

from pricewell.operators.margins import margin_lines
from pricewell.plans import margin_jobs as mj
from pricewell.plans import model_jobs as md
from tests.oracle import assert_same


def test_waterfall_adds_up(spark, sf_mid):
    steps = {r.step: r.amount for r in mj.margin_waterfall(spark, sf_mid).collect()}
    parts = sum(v for k, v in steps.items() if k != "NET_MARGIN")
    assert steps["NET_MARGIN"] == pytest.approx(parts, rel=1e-9)


def test_results_do_not_depend_on_input_partitioning(spark, sf_mid):
    before = mj.margin_leakage(spark, sf_mid).toPandas()
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        # Many small input splits instead of one.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        after = mj.margin_leakage(spark, sf_mid).toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert_same(after, before, keys=["month_start", "product_family", "sales_region",
                                     "customer_segment"])


PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")
ORDER_LINE_JOBS = [mj.refresh_margin_mart, mj.load_order_lines_result, mj.margin_leakage,
                   mj.margin_by_dimension, mj.weekly_demand, mj.daily_sales, mj.purchase_history,
                   md.training_rows]


@pytest.mark.parametrize("job", ORDER_LINE_JOBS, ids=[j.__name__ for j in ORDER_LINE_JOBS])
def test_order_line_plans_stay_in_the_jvm_and_partitioned(spark, sf_small, job):
    plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan
    # A single-partition exchange may only feed a global aggregate (scalar
    # anchors such as the latest date, partially aggregated per task), never a
    # window or sort over rows.
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "Aggregate" in lines[i - 1], "\n".join(lines[max(0, i - 2):i + 2])


def test_order_line_scan_skips_free_text_columns(spark, sf_small):
    plan = mj.refresh_margin_mart(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ship_to_location" not in plan and "incoterms" not in plan


def test_published_tables_are_replaced_not_appended(spark, sf_small, tmp_path):
    path = str(tmp_path / "margin")
    first = mj.refresh_margin_mart(spark, sf_small, path=path).count()
    assert mj.refresh_margin_mart(spark, sf_small, path=path).count() == first
    sales = str(tmp_path / "sales")
    n = mj.load_order_lines_result(spark, sf_small, path=sales).count()
    assert mj.load_order_lines_result(spark, sf_small, path=sales).count() == n


def test_scenarios_replace_only_themselves(spark, sf_small, tmp_path):
    from pricewell.plans import pricing_jobs as pj
    store = str(tmp_path / "optimal")
    a = pj.optimize_portfolio_prices(spark, sf_small, scenario_id="a", store=store).count()
    pj.optimize_portfolio_prices(spark, sf_small, scenario_id="b", store=store)
    pj.optimize_portfolio_prices(spark, sf_small, scenario_id="a", store=store)
    stored = spark.read.parquet(store)
    assert stored.filter("scenario_id = 'a'").count() == a
    assert stored.select("scenario_id").distinct().count() == 2
    assert "run_time" in stored.columns
