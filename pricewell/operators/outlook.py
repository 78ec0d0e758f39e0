"""Volume outlook for the coming week, month and quarter, with tested bands.

The forecast is made as it would have been made on earlier dates: for every
seventh day of the past, what was known then is set beside the volume of a
period as long and as far ahead as the one that is forecast now. Models are
fitted on the older of these dates and compared on the newer ones, where the
best one's errors also give each pair's band. All rows are one per product,
region and day or fewer, so they are bounded by the catalogue and the calendar.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.operators.demand import PAIR
from pricewell.operators.market import CRUDE
from pricewell.operators.regression import fitted, grouped_ols

HORIZONS = {"WEEKLY": "W-SUN", "MONTHLY": "M", "QUARTERLY": "Q"}
LINEAR, MEAN = "LINEAR_DRIVERS", "HISTORICAL_MEAN"
# What the linear model adds up: the mean so far, newer means, and the mean scaled by changes of the drivers.
FEATURES = ["mean_so_far", "last_month", "last_quarter", "crude", "industry", "economy"]
# Dates within so many days of the first order know too little.
LEAST_DAYS = 56
# Share of the past dates on which models are only compared.
COMPARED = 0.4
# Weight, in dates, of all pairs' errors in a pair's own band.
PRIOR = 10


def periods(first: dt.date, as_of: dt.date) -> list[dict]:
    """For each horizon the first whole period after ``as_of`` and the whole ones since ``first``."""
    made = []
    for name, frequency in HORIZONS.items():
        now, oldest = pd.Period(as_of, frequency), pd.Period(first, frequency)
        oldest += int(oldest.start_time.date() < first)
        newest = now - int(now.end_time.date() > as_of)
        coming = now + 1
        made.append({"forecast_horizon": name, "period_start": coming.start_time.date(), "period_end": coming.end_time.date(),
                     "history_start": oldest.start_time.date(), "history_end": newest.end_time.date(),
                     "history_periods": max((newest - oldest).n + 1, 0)})
    return made


def drivers(corrected: DataFrame, first: dt.date, as_of: dt.date) -> DataFrame:
    """Relative changes of crude, PMI and GDP as known on each day; 0 where unknown."""
    value = [F.max(F.when(F.col("index_code") == code, F.col("price_value"))).alias(name)
             for code, name in ((CRUDE, "_crude"), ("IND_PMI", "_pmi"), ("IND_GDP", "_gdp"))]
    days = corrected.sparkSession.range((as_of - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("price_date"))
    known = days.join(corrected.groupBy("price_date").agg(*value), "price_date", "left")
    w = Window.orderBy("price_date")  # one row per day
    known = known.select("price_date", *[F.last(c, ignorenulls=True).over(w).alias(c) for c in ("_crude", "_pmi", "_gdp")])

    def change(now, before):
        return F.coalesce(F.try_divide(now, before) - 1, F.lit(0.0))

    return known.select(F.datediff("price_date", F.lit(first)).alias("day"),
                        change(F.col("_crude"), F.lag("_crude", 56).over(w)).alias("crude"),
                        change(F.col("_pmi"), F.lit(50.0)).alias("industry"),
                        change(F.col("_gdp"), F.lag("_gdp", 365).over(w)).alias("economy"))


def past_dates(lines: DataFrame, corrected: DataFrame, first: dt.date, as_of: dt.date) -> DataFrame:
    """Per pair, horizon and every seventh day: what was known and, as ``target``, the volume that followed.

    ``target`` is null where the period isn't over, as on ``as_of`` itself.
    """
    last = (as_of - first).days
    sold = lines.select(*PAIR, F.datediff("order_date", F.lit(first)).alias("day"), F.col("quantity_mt").cast("double").alias("volume"))
    empty = lines.select(*PAIR).distinct().select("*", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("day"), F.lit(0.0).alias("volume"))
    daily = sold.union(empty).groupBy(*PAIR, "day").agg(F.sum("volume").alias("volume"))
    w = Window.partitionBy(*PAIR).orderBy("day")

    def total(start: int, end: int):
        return F.sum("volume").over(w.rangeBetween(start, end))

    ahead = []
    for p in periods(first, as_of):
        gap, length = (p["period_start"] - as_of).days, (p["period_end"] - p["period_start"]).days + 1
        ahead.append(F.struct(F.lit(p["forecast_horizon"]).alias("forecast_horizon"), F.lit(length).alias("length"),
                              F.when(F.col("day") + gap + length - 1 <= last, total(gap, gap + length - 1)).alias("target")))
    rows = daily.select(*PAIR, "day", total(-27, 0).alias("_28"), total(-90, 0).alias("_91"),
                        total(Window.unboundedPreceding, 0).alias("_all"), F.array(*ahead).alias("_ahead"))
    rows = (rows.where(((F.lit(last) - F.col("day")) % 7 == 0) & ((F.col("day") >= LEAST_DAYS) | (F.col("day") == last)))
            .join(drivers(corrected, first, as_of), "day").select("*", F.inline("_ahead")))
    known = F.col("day") + 1
    mean = F.col("_all") / known * F.col("length")
    return rows.select(*PAIR, "forecast_horizon", "day", "target", mean.alias("mean_so_far"),
                       (F.col("_28") / F.least(known, F.lit(28)) * F.col("length")).alias("last_month"),
                       (F.col("_91") / F.least(known, F.lit(91)) * F.col("length")).alias("last_quarter"),
                       *[(mean * F.col(c)).alias(c) for c in ("crude", "industry", "economy")])


def _with_models(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """One row per model with its ``predicted`` volume, never below zero, and the drivers' ``impacts``."""
    joined = rows.join(fits.select("forecast_horizon", "intercept", "coef"), "forecast_horizon", "left")
    impact = F.array(*[F.struct(F.round(F.coalesce(F.col("coef")[i] * F.col(c), F.lit(0.0)), 3).alias("impact_mt"), F.lit(c).alias("driver"))
                       for i, c in enumerate(FEATURES)])
    strongest = F.slice(F.array_sort(impact, lambda a, b: F.signum(F.abs(b["impact_mt"]) - F.abs(a["impact_mt"])).cast("int")), 1, 3)
    linear = fitted(F.col("intercept"), F.col("coef"), FEATURES)
    models = F.array(F.struct(F.lit(LINEAR).alias("model_name"), linear.alias("predicted"), strongest.alias("drivers")),
                     F.struct(F.lit(MEAN).alias("model_name"), F.col("mean_so_far").alias("predicted"), strongest.alias("drivers")))
    return (joined.select(*rows.columns, F.inline(models)).where("predicted IS NOT NULL")
            .withColumn("predicted", F.greatest("predicted", F.lit(0.0))))


def demand_outlook(lines: DataFrame, corrected: DataFrame, first: dt.date, as_of: dt.date) -> DataFrame:
    """Forecast every pair's volume in the first whole week, month and quarter after ``as_of``.

    ``lines`` are the clean lines from ``first`` to ``as_of``, ``corrected`` the
    index prices until then. The band holds the middle 95 % of past errors, by
    their ranks among all pairs after scaling to each pair's usual error.
    ``prediction_confidence`` is 1 where past forecasts were exact, and
    ``model_mape`` the mean error in percent of actual volumes other than 0.
    """
    rows = past_dates(lines, corrected, first, as_of).checkpoint()
    last = (as_of - first).days
    cut = int(last * (1 - COMPARED))
    until = {p["forecast_horizon"]: (p["period_end"] - as_of).days for p in periods(first, as_of)}

    def by_horizon(values: dict) -> Column:
        return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("forecast_horizon")]

    over = F.col("day") + by_horizon(until)
    # Periods of neighbouring dates overlap; where few are apart, their errors tell less.
    widened = by_horizon({h: math.sqrt(1 + n / max(last - cut - n, n)) for h, n in until.items()})
    tested = _with_models(rows.where((F.col("day") >= cut) & F.col("target").isNotNull()),
                          grouped_ols(rows.where(over < cut), ["forecast_horizon"], FEATURES, "target"))
    error = F.col("target") - F.col("predicted")
    tested = tested.withColumns({"error": error, "miss": F.try_divide(F.abs(error), F.abs("target") + F.abs("predicted"))}).checkpoint()
    models = tested.groupBy("forecast_horizon", "model_name").agg(
        F.sum(F.abs("error")).alias("_error"), F.avg(F.pow("error", F.lit(2))).alias("_squared"),
        (100 * F.avg(F.try_divide(F.abs("error"), F.abs("target")))).alias("model_mape"))
    # At most two models for each of three horizons.
    best = models.groupBy("forecast_horizon").agg(F.min_by(F.struct("model_name", "_squared", "model_mape"), "_error").alias("b")).select("forecast_horizon", "b.*")
    errors = tested.join(best.drop("model_mape"), ["forecast_horizon", "model_name"])
    usual = errors.groupBy(*PAIR, "forecast_horizon").agg(
        F.sqrt((F.sum(F.pow("error", F.lit(2))) + PRIOR * F.first("_squared")) / (F.count("*") + PRIOR)).alias("_usual"),
        F.avg(1 - F.coalesce("miss", F.lit(0.0))).alias("prediction_confidence"))
    ranks = (errors.join(usual, [*PAIR, "forecast_horizon"]).groupBy("forecast_horizon")
             .agg(F.percentile(F.try_divide("error", "_usual"), F.lit([0.025, 0.975])).alias("_ranks"))
             .select("forecast_horizon", F.transform("_ranks", lambda e: e * widened).alias("_band")))

    now = _with_models(rows.where(F.col("day") == last), grouped_ols(rows, ["forecast_horizon"], FEATURES, "target"))
    chosen = now.join(best, "forecast_horizon", "left").where(now.model_name == F.coalesce(best.model_name, F.lit(MEAN)))
    p, scale, band = F.col("predicted"), F.coalesce("_usual", F.lit(0.0)), F.col("_band")
    return (chosen.select(now["*"], "model_mape").join(usual, [*PAIR, "forecast_horizon"], "left").join(ranks, "forecast_horizon", "left")
            .join(_history(lines, first, as_of), [*PAIR, "forecast_horizon"])
            .select(*PAIR, "forecast_horizon", "period_start", "period_end", p.alias("predicted_volume_mt"),
                    F.least(p, p + F.coalesce(band[0] * scale, F.lit(0.0))).alias("lower_bound"),
                    F.greatest(p, p + F.coalesce(band[1] * scale, F.lit(0.0))).alias("upper_bound"),
                    F.coalesce("prediction_confidence", F.lit(0.0)).alias("prediction_confidence"), "historical_avg_volume",
                    F.try_divide(100 * (p - F.col("historical_avg_volume")), F.col("historical_avg_volume")).alias("forecast_vs_history_pct"),
                    "model_name", "model_mape", "drivers"))


def _history(lines: DataFrame, first: dt.date, as_of: dt.date) -> DataFrame:
    """Mean volume of each pair in the whole periods so far, and the dates of the coming one."""
    whole = [F.struct(*[F.lit(p[c]).alias(c) for c in ("forecast_horizon", "period_start", "period_end")],
                      F.when(F.col("order_date").between(F.lit(p["history_start"]), F.lit(p["history_end"])), F.col("quantity_mt"))
                      .otherwise(0.0).alias("volume"), F.lit(p["history_periods"]).alias("n")) for p in periods(first, as_of)]
    return (lines.select(*PAIR, F.inline(F.array(*whole))).groupBy(*PAIR, "forecast_horizon", "period_start", "period_end")
            .agg(F.try_divide(F.sum("volume"), F.first("n")).alias("historical_avg_volume")))


def outlook_by_model(forecasts: DataFrame) -> DataFrame:
    """Mean error and confidence of each model's forecasts, and how many there are."""
    return forecasts.groupBy("forecast_horizon", "model_name").agg(
        F.avg("model_mape").alias("mean_mape"), F.avg("prediction_confidence").alias("mean_confidence"),
        F.count("*").alias("forecast_count"))
