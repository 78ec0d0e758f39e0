"""Series selection, contract terms and stock ahead of demand, on small made-up rows."""

import datetime as dt

import pytest

from pricewell.operators.contracts import active_terms
from pricewell.operators.costing import realized_pass_through
from pricewell.operators.inventory import inventory_positioning
from pricewell.operators.market import select_series
from pricewell.plans.market_jobs import select_series as series_job

DAY = dt.date(2024, 6, 3)


def weeks(n):
    return dt.timedelta(weeks=n)


def test_stock_covers_the_demand_until_the_signal_arrives(spark):
    pair = "product_id string, sales_region string, "
    correlation = spark.createDataFrame(
        [("a", "EU", 2, 5.0, True, True), ("a", "EU", 3, 9.0, True, False), ("b", "EU", 8, 5.0, True, True),
         ("c", "EU", 2, -90.0, True, True), ("d", "EU", 2, 5.0, False, True), ("a", None, 2, 5.0, True, True)],
        pair + "lag_weeks int, demand_change_pct_10 double, is_significant boolean, is_best_lag boolean")
    demand = spark.createDataFrame(
        [("a", "EU", DAY, 999.0), ("a", "EU", DAY - weeks(1), 60.0), ("a", "EU", DAY - weeks(12), 60.0),
         ("a", "EU", DAY - weeks(13), 999.0), ("c", "EU", DAY - weeks(1), 12.0)], pair + "week_start date, demand double")
    driver = spark.createDataFrame([(DAY, 60.0), (DAY - weeks(2), 50.0)], "week_start date, driver double")
    health = spark.createDataFrame([("a", "s1", 3.0), ("a", "s1", 4.0), ("a", "s2", 100.0)],
                                   "product_id string, site_id string, available_mt double")
    sites = spark.createDataFrame([("s1", "EU"), ("s1", "EU"), ("s2", "ASIA")], "site_id string, region string")
    made = {r.product_id: r for r in inventory_positioning(correlation, demand, driver, health, sites).collect()}
    assert set(made) == {"a", "b", "c"}
    # Crude rose by 20 %, so demand rises by 10 %: two weeks of 11 tonnes, less 7 in stock.
    assert made["a"][2:] == pytest.approx((2, 20.0, 10.0, 10.0, 11.0, 7.0, 15.0))
    # No price eight weeks ago: nothing can be expected.
    assert made["b"][3:] == (None, None, 0.0, None, 0.0, None)
    # A fall of more than all demand leaves none.
    assert made["c"].expected_weekly_mt == 0 and made["c"].build_mt == 0


def test_the_first_valid_of_the_best_terms_applies(spark):
    def term(name, effective, expires, status="ACTIVE", customer="c"):
        return (name, customer, "p", status, effective, expires)

    later, soon = DAY + weeks(9), DAY + weeks(1)
    terms = spark.createDataFrame(
        [term("old", dt.date(2020, 1, 1), None), term("hidden", dt.date(2021, 1, 1), soon), term("new", dt.date(2024, 1, 1), soon),
         term("middle", dt.date(2022, 1, 1), later), term("void", dt.date(2024, 2, 1), None, "EXPIRED"),
         term("undated", None, None, customer="d"), term("undated2", None, None, customer="d")],
        "term_id string, customer_id string, product_id string, contract_status string, effective_date date, expiration_date date")
    for column in ("contract_id", "contract_type", "floor_price", "ceiling_price", "fixed_price", "base_index_code", "index_adjustment",
                   "volume_tier_1_mt", "volume_tier_1_discount", "volume_tier_2_mt", "volume_tier_2_discount"):
        terms = terms.selectExpr("*", f"CAST(NULL AS STRING) AS {column}")
    lines = spark.createDataFrame(
        [(1, "c", DAY), (2, "c", soon), (3, "c", soon + weeks(1)), (4, "c", later + weeks(1)), (5, "c", None), (6, "d", DAY),
         (7, "e", DAY), (8, None, DAY)], "order_id int, customer_id string, order_date date").selectExpr("*", "'p' AS product_id")
    made = {r.order_id: (r.term_id, r.pricing_basis) for r in active_terms(lines, terms).collect()}
    names = ("new", "new", "middle", "old", "old", "undated2", None, None)
    assert made == {i: (n, "CONTRACT" if n else "SPOT") for i, n in enumerate(names, 1)}


def test_costs_that_reach_prices_a_month_later(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 9)]
    costs = [100.0, 110.0, 105.0, 130.0, 120.0, 125.0, 90.0, 95.0]
    prices = [300.0, 300.0] + [300.0 + 0.6 * (c - 100) for c in costs[1:-1]]
    lines = spark.createDataFrame([("p", m, q, v) for m, v in zip(months, prices) for q in (1.0, 3.0, 0.0)] + [("q", months[0], 1.0, 5.0)],
                                  "product_id string, order_date date, quantity_mt double, unit_price double")
    mapping = spark.createDataFrame([("p", "x", 50.0, 2.0)], "product_id string, feedstock_index_code string, "
                                                             "cost_weight_pct double, conversion_factor double")
    index = spark.createDataFrame([("x", m, c) for m, c in zip(months, costs)], "index_code string, price_date date, price_value double")
    made = {(r.product_id, r.lag_months): r for r in realized_pass_through(lines, mapping, index).collect()}
    assert len(made) == 8 and [k for k, r in made.items() if r.is_best_lag] == [("p", 1)]
    assert made["p", 1].n == 6 and made["p", 1].pass_through == pytest.approx(0.6) and made["p", 1].r == pytest.approx(1)
    assert made["q", 0][2:] == (0, None, None, False)


def test_series_of_a_shorter_span_are_a_part_of_a_longer_one(spark, sf_mid):
    def rows(**options):
        return {tuple(r) for r in series_job(spark, sf_mid, **options).collect()}

    assert rows(years=1) < rows(years=2) <= rows()
    assert {r[0] for r in rows(code_map={"CRUDE_LIGHT": "oil", "missing": "none"})} == {"oil"}


def test_the_series_loaded_last_counts_where_two_share_a_code(spark):
    at = dt.datetime(2024, 6, 3)
    prices = spark.createDataFrame(
        [("r1", "a", DAY, 1.0, " usd ", "f", at), ("r2", "b", DAY, 2.0, "USD", "f", at), ("r3", "a", DAY, 3.0, "USD", "f", None),
         ("r4", None, DAY, 4.0, "USD", "f", at), ("r5", "a", dt.date(2023, 6, 2), 5.0, "USD", "f", at)],
        "record_id string, index_code string, price_date date, price_value double, price_unit string, source string, load_timestamp timestamp")
    assert [tuple(r) for r in select_series(prices, {"a": "x", "b": "x"}, 1).collect()] == [("x", DAY, "b", 2.0, "USD", "f")]
    assert select_series(prices, {"a": "x"}, 1).first().unit == "USD"
