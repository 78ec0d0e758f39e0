"""Account jobs against their SQL statements, and worked examples."""

import datetime

import pytest
from pyspark.sql import functions as F

from pricewell.operators import accounts as ac
from pricewell.operators.contracts import cumulative_contract_volume
from pricewell.plans import account_jobs as aj
from tests.oracle import check

CASES = [
    (aj.customer_price_realization, aj.CUSTOMER_PRICE_REALIZATION_SQL, ["customer_id", "product_id"]),
    (aj.contract_renewals, aj.CONTRACT_RENEWALS_SQL, ["term_id"]),
    (aj.price_volume_mix, aj.PRICE_VOLUME_MIX_SQL, ["product_id", "sales_region"]),
    (aj.carbon_trace, aj.CARBON_TRACE_SQL, ["order_id", "order_line_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql, keys):
    check(job(spark, sf_mid), sql, sf_mid, keys=keys)


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql, keys):
    check(job(spark, odd_dir), sql, odd_dir, keys=keys)


def test_effects_of_a_worked_quarter(spark):
    d = datetime.date
    rows = [("A", d(2023, 5, 1), 10.0, 1000.0, 200.0), ("A", d(2024, 5, 1), 20.0, 2400.0, 600.0),
            ("B", d(2024, 4, 2), 5.0, 500.0, 50.0), ("A", d(2024, 3, 31), 99.0, 99.0, 99.0)]
    lines = (spark.createDataFrame(rows, "product_id string, order_date date, quantity_mt double, "
                                         "net_revenue double, margin double")
             .withColumn("sales_region", F.lit(None).cast("string")))
    got = {r.product_id: r for r in ac.price_volume_mix(lines, F.lit(d(2024, 5, 31))).collect()}
    # 20 t at 120 instead of 100; 90 cost a tonne instead of 80; twice the volume of 200 margin.
    a = got["A"]
    assert (a.price_effect, a.cost_effect, a.volume_effect, a.mix_effect, a.range_effect) == (400, -200, 200, 0, 0)
    assert got["B"].range_effect == 50 and got["B"].base_margin == 0


def test_volume_counts_over_all_terms_of_a_contract(spark):
    d = datetime.date
    rows = [("o1", d(2024, 1, 5), 1, d(2024, 1, 1), 10.0), ("o2", d(2024, 2, 5), 1, d(2024, 1, 1), 20.0),
            ("o3", d(2024, 3, 5), 2, d(2024, 2, 1), 5.0), ("o4", d(2024, 3, 5), 1, d(2024, 1, 1), 1.0),
            ("o5", d(2024, 3, 6), 3, d(2024, 4, 1), 7.0)]
    lines = (spark.createDataFrame(rows, "order_id string, order_date date, term_id long, effective_date date, "
                                         "quantity_mt double")
             .select("*", F.lit(1).alias("order_line_id"), F.lit("c").alias("customer_id"),
                     F.lit("p").alias("product_id"), F.lit("k").alias("contract_id")))
    got = {r.order_id: r.cumulative_mt for r in cumulative_contract_volume(lines).collect()}
    assert got == {"o1": 10.0, "o2": 30.0, "o3": 25.0, "o4": 36.0, "o5": 0.0}
