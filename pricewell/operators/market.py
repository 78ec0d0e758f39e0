"""Market price series: corrections, rolling statistics, indicators and drivers.

Series are long: one row per index code and date. Every window is
partitioned by the index code, so each series is an independent task and
the work spreads over as many tasks as there are series. Counts such as
"7-day" are observations (weekdays), not calendar days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import first_match, price_trend, safe_ratio
from pricewell.operators.relational import latest_per_key

INDICATOR_CODES = {
    # Monthly economic indicator series and the output column each feeds.
    "IND_FUEL_CPI": "fuel_cpi",
    "IND_CORE_CPI": "core_cpi",
    "IND_INDPROD": "industrial_production",
    "IND_GDP": "gdp_index",
    "IND_PMI": "pmi",
}
CRUDE = "CRUDE_LIGHT"
GAS = "NATGAS_HUB"
DRIVER_CODES = ("CRUDE_LIGHT", "CRUDE_HEAVY", "NATGAS_HUB")

# Series that reports use under the project's own codes.
SERIES_CODES = {
    "CRUDE_LIGHT": "WTI_CRUDE",
    "NATGAS_HUB": "NATURAL_GAS",
    "IND_INDPROD": "Industrial_Production_Index",
    "IND_CORE_CPI": "Consumer_Price_Index",
}

MARKET_INDEX_COLUMNS = [
    "index_code", "price_date", "index_name", "price_value", "price_unit", "source",
    "price_change_1d", "price_change_7d", "price_change_30d", "price_change_pct_1d",
    "price_change_pct_7d", "price_change_pct_30d", "price_avg_7d", "price_avg_30d",
    "price_volatility_30d",
]


def corrected_prices(prices: DataFrame) -> DataFrame:
    """One row per (index_code, price_date): the latest load, then the greatest record id.

    Re-sent copies and corrections collapse to the value loaded last; rows
    without a code are dropped.
    """
    return latest_per_key(prices.filter(F.col("index_code").isNotNull()),
                          ["index_code", "price_date"],
                          [F.col("load_timestamp").desc_nulls_last(), F.col("record_id").desc()])


def series_statistics(corrected: DataFrame) -> DataFrame:
    """Change and rolling statistics per series, counted in observations.

    Changes against 1, 7 and 30 observations back are 0 until that many
    exist; means cover the last 7 and 30 observations including the current
    one; volatility is the population deviation of the last 30.
    """
    w = Window.partitionBy("index_code").orderBy("price_date")
    p = F.col("price_value")
    out = corrected
    for n, tag in ((1, "1d"), (7, "7d"), (30, "30d")):
        back = F.lag(p, n).over(w)
        out = out.withColumn(f"_l{n}", back)
        change = p - F.coalesce(F.col(f"_l{n}"), p)
        pct = F.when(F.col(f"_l{n}").isNull(), F.lit(0.0)).otherwise(
            safe_ratio(100 * (p - F.col(f"_l{n}")), F.col(f"_l{n}")))
        out = out.withColumn(f"price_change_{tag}", F.round(change, 2)).withColumn(
            f"price_change_pct_{tag}", F.round(pct, 2))
    out = (out.withColumn("price_avg_7d", F.avg(p).over(w.rowsBetween(-6, 0)))
           .withColumn("price_avg_30d", F.avg(p).over(w.rowsBetween(-29, 0)))
           .withColumn("price_volatility_30d", F.stddev_pop(p).over(w.rowsBetween(-29, 0))))
    return out.drop("_l1", "_l7", "_l30")


def market_index(prices: DataFrame) -> DataFrame:
    """Corrected series with statistics; keeps ``price_type`` for filtering."""
    return series_statistics(corrected_prices(prices)).select(*MARKET_INDEX_COLUMNS, "price_type")


def market_trends(index: DataFrame, days: int = 90, as_of: Column | None = None) -> DataFrame:
    """Last ``days`` days of every commodity series with trend and volatility classes."""
    anchor = as_of if as_of is not None else index.select(F.max("price_date")).scalar()
    ratio = safe_ratio(100 * F.col("price_volatility_30d"), F.col("price_avg_30d"))
    return (index.filter((F.col("price_type") != "INDICATOR") | F.col("price_type").isNull())
            .filter(F.col("price_date") >= F.date_sub(anchor, days))
            .select("index_code", "price_date", "price_value", "price_change_pct_7d",
                    price_trend("price_change_pct_7d").alias("trend"),
                    ratio.alias("volatility_ratio"))
            .withColumn("volatility_class", first_match(
                [(F.col("volatility_ratio") > 15, "HIGH"), (F.col("volatility_ratio") > 8, "MODERATE")],
                "LOW")))


def latest_rows(index: DataFrame) -> DataFrame:
    """Newest row of every series."""
    return latest_per_key(index, ["index_code"], [F.col("price_date").desc()])


def feedstock_alerts(index: DataFrame, codes: DataFrame) -> DataFrame:
    """Latest trend row of each watched code; ``codes`` has one column ``index_code``."""
    watched = index.join(F.broadcast(codes.select("index_code").distinct()), "index_code",
                         "left_semi")
    return latest_rows(watched).select(
        "index_code", "price_date", "price_value", "price_change_pct_7d",
        price_trend("price_change_pct_7d").alias("trend"))


def watched_codes(mapping: DataFrame, extra: Sequence[str] = ("IND_FUEL_CPI",)) -> DataFrame:
    spark = mapping.sparkSession
    extra_df = spark.createDataFrame([(c,) for c in extra], "index_code string")
    return (mapping.select(F.col("feedstock_index_code").alias("index_code"))
            .unionByName(extra_df).distinct())


def unified_price_series(prices: DataFrame) -> DataFrame:
    """Crude, gas and in-house index prices stacked with unit and feed tags."""
    code = F.col("index_code")
    group = first_match([(code.startswith("CRUDE_"), "CRUDE"), (code == GAS, "GAS")], "INDEX")
    return (prices.filter(F.col("price_type").isin("SPOT", "CONTRACT", "ASSESSMENT")
                          & code.isNotNull())
            .select("record_id", "index_code", "price_date", "price_value",
                    F.upper("price_unit").alias("price_unit"), "source",
                    group.alias("feed_group")))


def select_series(prices: DataFrame, code_map: Mapping[str, str], years: int = 3,
                  as_of: Column | None = None) -> DataFrame:
    """The series named in ``code_map`` under their new codes, over the last ``years`` years.

    The span ends at ``as_of``, by default the newest price date of the table.
    Each code and date has the row loaded last; where two series share a new
    code, the one loaded last counts.
    """
    end = as_of if as_of is not None else prices.select(F.max("price_date")).scalar()
    new = F.create_map(*[F.lit(x) for pair in code_map.items() for x in pair])
    chosen = (prices.filter(F.col("index_code").isin(*code_map))
              .filter((F.col("price_date") >= F.add_months(end, -12 * years)) & (F.col("price_date") <= end))
              .withColumn("series_code", F.try_element_at(new, F.col("index_code"))))
    return latest_per_key(chosen, ["series_code", "price_date"],
                          [F.col("load_timestamp").desc_nulls_last(), F.col("record_id").desc_nulls_last()]).select(
        "series_code", "price_date", F.col("index_code").alias("source_code"), "price_value",
        F.upper(F.trim("price_unit")).alias("unit"), "source")


def monthly_indicators(corrected: DataFrame) -> DataFrame:
    """Indicators as columns, one row per date of the fuel CPI series."""
    codes = list(INDICATOR_CODES)
    wide = (corrected.filter(F.col("index_code").isin(*codes))
            .groupBy(F.col("price_date").alias("month_date"))
            .pivot("index_code", codes).agg(F.max("price_value")))
    return (wide.filter(F.col("IND_FUEL_CPI").isNotNull())
            .select("month_date", *[F.col(c).alias(name) for c, name in INDICATOR_CODES.items()]))


def indicator_yoy(corrected: DataFrame) -> DataFrame:
    """Year-on-year percent change, 12 rows back within each indicator series."""
    w = Window.partitionBy("index_code").orderBy("price_date")
    base = F.lag("price_value", 12).over(w)
    return (corrected.filter(F.col("price_type") == "INDICATOR")
            .select("index_code", "price_date", "price_value",
                    F.round(100 * (safe_ratio(F.col("price_value"), base) - 1), 2).alias("yoy_pct")))


def monthly_mean(corrected: DataFrame, code: str) -> DataFrame:
    return (corrected.filter(F.col("index_code") == code)
            .groupBy(F.trunc("price_date", "month").alias("month"))
            .agg(F.avg("price_value").alias("value")))


def indicator_spreads(monthly: DataFrame, corrected: DataFrame) -> DataFrame:
    """Fuel CPI month-on-month change, fuel minus core spread and lagged crude means.

    The window is unpartitioned but runs over one row per month, a table
    whose size is set by the calendar, not by the data volume.
    """
    w = Window.orderBy("month_date")
    crude = monthly_mean(corrected, CRUDE)
    out = monthly.select(
        "month_date",
        (100 * (safe_ratio(F.col("fuel_cpi"), F.lag("fuel_cpi").over(w)) - 1)).alias("fuel_mom_pct"),
        (F.col("fuel_cpi") - F.col("core_cpi")).alias("fuel_core_spread"))
    for k in (1, 2, 3):
        c = crude.select(F.col("month").alias(f"_m{k}"), F.col("value").alias(f"crude_lag_{k}"))
        out = out.join(F.broadcast(c), F.add_months(F.trunc("month_date", "month"), -k)
                       == F.col(f"_m{k}"), "left").drop(f"_m{k}")
    return out


def driver_momentum(index: DataFrame, codes: Sequence[str] = DRIVER_CODES) -> DataFrame:
    """7- against 30-observation mean at each driver's latest date."""
    latest = latest_rows(index.filter(F.col("index_code").isin(*codes)))
    a7, a30 = F.col("price_avg_7d"), F.col("price_avg_30d")
    return latest.select(
        "index_code", F.col("price_date").alias("as_of"),
        F.col("price_value").alias("latest_price"), a7.alias("avg_7"), a30.alias("avg_30"),
        first_match([(a7 > 1.05 * a30, "RISING"), (a7 < 0.95 * a30, "FALLING")],
                    "STABLE").alias("momentum"))


def market_snapshot(index: DataFrame) -> Column:
    """Scalar subquery: one struct of crude and gas figures, attached to rows alike.

    A scalar subquery is computed once and inlined as a value, so attaching
    it to every margin line needs no join at all.
    """
    mom = driver_momentum(index, (CRUDE, GAS))
    crude = F.col("index_code") == CRUDE
    gas = F.col("index_code") == GAS
    row = mom.agg(F.struct(
        F.max(F.when(crude, F.col("latest_price"))).alias("crude_price"),
        F.max(F.when(gas, F.col("latest_price"))).alias("gas_price"),
        F.max(F.when(crude, F.col("avg_7"))).alias("crude_avg_7"),
        F.max(F.when(crude, F.col("avg_30"))).alias("crude_avg_30"),
        F.max(F.when(crude, F.col("momentum"))).alias("crude_momentum")).alias("s"))
    return row.scalar()


def margins_with_market(margins: DataFrame, index: DataFrame) -> DataFrame:
    s = market_snapshot(index)
    return margins.select(
        "order_id", "order_line_id", "product_id", "sales_region", "margin_pct",
        *[s.getField(f).alias(f) for f in ("crude_price", "gas_price", "crude_avg_7",
                                           "crude_avg_30", "crude_momentum")])


def enriched_margin_summary(enriched: DataFrame, k: int = 50) -> DataFrame:
    agg = enriched.groupBy("product_id", "sales_region").agg(
        F.round(F.avg("margin_pct"), 2).alias("avg_margin_pct"),
        F.count(F.lit(1)).alias("line_count"),
        F.max("crude_price").alias("crude_price"),
        F.max("gas_price").alias("gas_price"),
        F.max("crude_momentum").alias("crude_momentum"))
    return agg.orderBy(F.col("avg_margin_pct").desc_nulls_last(),
                       F.col("product_id").asc_nulls_last(),
                       F.col("sales_region").asc_nulls_last()).limit(k)


def daily_asof(series: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last quote of a single
    series, carrying the latest quote on or before that day.

    The day spine comes from ``sequence`` over the series' date range, so
    the table is bounded by the calendar; the carry-forward window runs over
    that one series.
    """
    span = series.agg(F.min("price_date").alias("_lo"), F.max("price_date").alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias("price_date"))
    w = Window.orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    return (days.join(series.select("price_date", "price_value"), "price_date", "left")
            .select("price_date", F.last("price_value", ignorenulls=True).over(w)
                    .alias("price_value")))


def demand_driver_lags(weekly: DataFrame, corrected: DataFrame,
                       lags: Sequence[int] = (0, 30, 60, 90), required: int = 60,
                       mode: str = "exact") -> DataFrame:
    """Weekly total demand beside the crude price ``lag`` days earlier.

    ``mode="exact"`` takes the quote of exactly that day (weekends have
    none); ``mode="asof"`` the latest quote on or before it. The lags are
    exploded and joined to the price series once, then folded back with a
    conditional aggregate, instead of one join per lag.
    """
    demand = weekly.groupBy("week_start").agg(F.sum("volume_mt").alias("total_demand"))
    crude = corrected.filter(F.col("index_code") == CRUDE).select(
        F.col("price_date"), F.col("price_value"))
    if mode == "asof":
        crude = daily_asof(crude)
    elif mode != "exact":
        raise ValueError("mode must be 'exact' or 'asof'")
    lag_arr = F.array(*[F.lit(x) for x in lags])
    probes = demand.select("week_start", "total_demand", F.explode(lag_arr).alias("lag"))
    joined = probes.join(crude, F.date_sub(F.col("week_start"), F.col("lag")) == F.col("price_date"),
                         "left")
    wide = joined.groupBy("week_start", "total_demand").agg(
        *[F.max(F.when(F.col("lag") == x, F.col("price_value"))).alias(f"crude_lag_{x}")
          for x in lags])
    kept = wide.filter(F.col(f"crude_lag_{required}").isNotNull())
    # One row per week: a calendar-bounded table, so an unpartitioned window
    # over it stays small.
    w = Window.partitionBy()
    dz = safe_ratio(F.col("total_demand") - F.avg("total_demand").over(w),
                    F.nullif(F.stddev_samp("total_demand").over(w), F.lit(0.0)))
    cz = safe_ratio(F.col("crude_lag_0") - F.avg("crude_lag_0").over(w),
                    F.nullif(F.stddev_samp("crude_lag_0").over(w), F.lit(0.0)))
    return kept.select("week_start", "total_demand", *[f"crude_lag_{x}" for x in lags],
                       dz.alias("demand_z"), cz.alias("crude_z"))


def merge_price_sources(prices: DataFrame, primary: str = "Feed A") -> DataFrame:
    """One price per index and date: the primary feed's row if present, else the
    newest fallback row. Each source is first corrected on its own."""
    per_source = latest_per_key(
        prices.filter(F.col("index_code").isNotNull()),
        ["index_code", "price_date", "source"],
        [F.col("load_timestamp").desc_nulls_last(), F.col("record_id").desc()])
    is_primary = F.coalesce(F.col("source") == primary, F.lit(False))
    chosen = latest_per_key(per_source, ["index_code", "price_date"],
                            [is_primary.desc(), F.col("load_timestamp").desc_nulls_last(),
                             F.col("record_id").desc()])
    return chosen.select("index_code", "price_date", "price_value", "price_unit", "region",
                         F.col("source").alias("chosen_source"))


def recent_index_prices(index: DataFrame, pattern: str = "%crude%", k: int = 7) -> DataFrame:
    """Newest ``k`` rows across the series whose name matches ``pattern`` (case-insensitive)."""
    return (index.filter(F.lower(F.col("index_name")).like(pattern.lower()))
            .orderBy(F.col("price_date").desc(), F.col("index_code"))
            .limit(k)
            .select("index_code", "index_name", "price_date", "price_value",
                    "price_change_pct_1d", "price_change_pct_7d", "price_avg_30d"))


def attach_indicators(df: DataFrame, corrected: DataFrame, codes: dict[str, str],
                      date_col: str = "order_date", mode: str = "month") -> DataFrame:
    """Attach monthly indicator values to rows by calendar month.

    ``mode="month"`` takes the value of the row's own month (null when that
    month has none). ``mode="asof"`` carries the latest earlier month
    forward: the months are few (one row per month), so a month spine is
    filled with ``last(..., ignorenulls=True)`` over an ordered window and
    broadcast.
    """
    per_month = (corrected.filter(F.col("index_code").isin(*codes))
                 .groupBy(F.trunc("price_date", "month").alias("_month"))
                 .pivot("index_code", list(codes))
                 .agg(F.max_by("price_value", "price_date")))
    per_month = per_month.select("_month", *[F.col(c).alias(name) for c, name in codes.items()])
    if mode == "asof":
        months = df.select(F.trunc(date_col, "month").alias("_month")).distinct()
        spine = months.unionByName(per_month.select("_month")).distinct()
        # One row per calendar month: a calendar-bounded window.
        w = Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, 0)
        filled = spine.join(per_month, "_month", "left").select(
            "_month", *[F.last(name, ignorenulls=True).over(w).alias(name) for name in codes.values()])
        per_month = filled
    elif mode != "month":
        raise ValueError("mode must be 'month' or 'asof'")
    return (df.withColumn("_month", F.trunc(date_col, "month"))
            .join(F.broadcast(per_month), "_month", "left").drop("_month"))
