"""The volume outlook: its periods by hand, its history in pandas, its quality on past data."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricewell.operators.outlook import periods
from pricewell.plans.outlook_jobs import demand_outlook, outlook_by_model, stored_outlook

PAIR = ["product_id", "sales_region"]


def test_periods():
    # The first day is a Wednesday, the last one a Sunday and the end of a month.
    week, month, quarter = periods(dt.date(2024, 1, 3), dt.date(2024, 6, 30))
    assert (week["period_start"], week["period_end"]) == (dt.date(2024, 7, 1), dt.date(2024, 7, 7))
    assert (week["history_start"], week["history_end"], week["history_periods"]) == (dt.date(2024, 1, 8), dt.date(2024, 6, 30), 25)
    assert (month["period_start"], month["history_start"], month["history_periods"]) == (dt.date(2024, 7, 1), dt.date(2024, 2, 1), 5)
    assert (quarter["period_end"], quarter["history_start"], quarter["history_periods"]) == (dt.date(2024, 9, 30), dt.date(2024, 4, 1), 1)
    # A Monday that starts a quarter: all coming periods start later. No whole month or quarter has passed.
    week, month, quarter = periods(dt.date(2024, 3, 20), dt.date(2024, 4, 1))
    assert (week["period_start"], month["period_start"], quarter["period_start"]) == (dt.date(2024, 4, 8), dt.date(2024, 5, 1), dt.date(2024, 7, 1))
    assert (week["history_periods"], month["history_periods"], quarter["history_periods"]) == (1, 0, 0)


def test_stored_with_drivers_and_summed_up_by_model(spark, sf_small):
    made = stored_outlook(spark, sf_small)
    assert made.where(F.size("drivers") != 3).count() == 0 and made.select("forecast_date", "model_version").distinct().count() == 1
    forecasts = made.count()
    assert outlook_by_model(spark, sf_small).agg(F.sum("forecast_count")).first()[0] == forecasts
