"""Small building blocks: slicing, defaults, views, indicator attach, JSON results,
charges, lanes and fit inference. Rows are made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewell.functions.columns import json_results
from pricewell.operators import charges as ch
from pricewell.operators.market import attach_indicators
from pricewell.operators.relational import slice_rows
from pricewell.sources.loaders import apply_defaults
from pricewell.sources.views import register_views, run_sql


def test_slice_rows(spark):
    df = spark.createDataFrame([("a", 1.0), ("ab", -1.0), ("b", None), (None, 2.0)], "k string, v double")
    assert slice_rows(df, like={"k": "a%"}).count() == 2
    assert slice_rows(df, {"k": "a%"}).count() == 0
    assert slice_rows(df, {"k": ["a", "b"]}, not_null=["v"]).count() == 1
    assert slice_rows(df, positive=["v"]).count() == 2
    assert slice_rows(df, {"k": None}).count() == 1


def test_apply_defaults_keeps_present_columns(spark):
    df = spark.createDataFrame([("x", None)], "id string, status string")
    out = apply_defaults(df, {"status": "NEW", "created_date": F.current_date()})
    row = out.collect()[0]
    assert row["status"] is None and row["created_date"] is not None


def test_views_and_parameterized_sql(spark, sf_small):
    register_views(spark, sf_small, ["product_master"])
    n = run_sql(spark, "SELECT count(*) AS n FROM product_master WHERE product_id = :p",
                {"p": "P-1001"}).collect()[0]["n"]
    assert n == 1


def test_attach_indicators_month_and_asof(spark):
    rows = spark.createDataFrame([(dt.date(2024, 1, 15),), (dt.date(2024, 2, 10),),
                                  (dt.date(2024, 3, 5),)], "order_date date")
    ind = spark.createDataFrame([("IND_X", dt.date(2024, 1, 1), 10.0),
                                 ("IND_X", dt.date(2024, 3, 1), 30.0)],
                                "index_code string, price_date date, price_value double")
    same = {r["order_date"].month: r["x"] for r in
            attach_indicators(rows, ind, {"IND_X": "x"}).collect()}
    asof = {r["order_date"].month: r["x"] for r in
            attach_indicators(rows, ind, {"IND_X": "x"}, mode="asof").collect()}
    assert same == {1: 10.0, 2: None, 3: 30.0}
    assert asof == {1: 10.0, 2: 10.0, 3: 30.0}


def test_json_results(spark):
    df = spark.createDataFrame([('{"results": [{"report_id": 3, "score": 0.5}, '
                                 '{"report_id": 7, "score": 0.25}]}',)], "response string")
    rows = df.select(F.inline(json_results("response", "report_id bigint, score double"))).collect()
    assert [(r.report_id, r.score) for r in rows] == [(3, 0.5), (7, 0.25)]


def test_order_charges_and_lanes(spark):
    rates = spark.createDataFrame([("EUROPE", 40.0), ("ASIA_PACIFIC", 80.0)],
                                  "region string, freight_base double")
    cust = spark.createDataFrame([("C1", "GOLD", "EUROPE"), ("C2", None, "ASIA_PACIFIC")],
                                 "customer_id string, customer_tier string, primary_region string")
    lines = spark.createDataFrame([("L1", "C1", 10.0, 100.0), ("L2", "C2", 20.0, 50.0)],
                                  "line_id string, customer_id string, quantity_mt double, unit_price double")
    got = {r.line_id: r for r in ch.order_charges(lines, cust, rates).collect()}
    assert got["L1"].discount_amount == pytest.approx(1000 * 0.03)
    assert got["L1"].freight_cost == pytest.approx(40 * 10 / 20)
    assert got["L2"].discount_pct == 0.0 and got["L2"].freight_cost == pytest.approx(80.0)
    sites = spark.createDataFrame([("S1", "EUROPE")], "site_id string, region string")
    lanes = {(r.destination_region, r.transport_mode): r for r in ch.lane_rates(sites, rates).collect()}
    assert len(lanes) == 6
    assert lanes[("EUROPE", "RAIL")].cost_per_mt == pytest.approx(40 * 0.7 * 0.5)
    assert lanes[("EUROPE", "RAIL")].transit_days == 3
    assert lanes[("ASIA_PACIFIC", "VESSEL")].transit_days == 21


def test_versioned_store_replaces_one_version_and_picks_newest_by_time(spark, tmp_path):
    from pricewell.sources.writers import append_versioned, latest_version, read_version
    store = str(tmp_path / "store")
    rows = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "k string, v double")
    ts = F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    # "z_old" sorts after "a_new" but was stored earlier.
    append_versioned(rows, store, "z_old", ts)
    append_versioned(rows.withColumn("v", F.col("v") * 10), store, "a_new",
                     ts + F.expr("INTERVAL 1 HOUR"))
    # Rerunning a version replaces that version only.
    append_versioned(rows.limit(1), store, "z_old", ts)
    assert read_version(spark, store, "z_old").count() == 1
    newest = latest_version(spark.read.parquet(store)).toPandas()
    assert set(newest.model_version) == {"a_new"} and sorted(newest.v) == [10.0, 20.0]
