"""Training data for demand models, the family panel and profiling of both.

The training table has one row per order date, product and region, so it
grows with the calendar and the catalog, not with the order volume; the
order lines are reduced to it by one partially aggregated shuffle.
Statistics over it (quantiles, correlations, regressions) are single
aggregations that keep only moments or bounded buffers per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import calendar_features, clip_log, safe_ratio
from pricewell.functions.stats import pearson_p
from pricewell.operators.relational import dealt, different

# Product families, in the order their wide columns appear.
FAMILIES = ("POLYOLEFINS", "AROMATICS", "GLYCOLS", "SOLVENTS", "INTERMEDIATES", "SPECIALTIES")

TRAINING_COLUMNS = [
    "order_date", "product_id", "product_family", "sales_region", "quantity", "revenue",
    "avg_price", "order_count", "customer_count", "price_lag_7", "price_lag_30",
    "variable_cost", "fuel_cpi", "indust_prod", "ln_quantity", "ln_price", "margin_per_mt",
    "margin_frac", "month", "quarter", "is_q4", "is_winter",
]

DESCRIBE_COLUMNS = ("quantity", "avg_price", "revenue", "variable_cost", "margin_frac")
CORRELATION_COLUMNS = ("ln_quantity", "ln_price", "price_lag_30", "margin_frac", "fuel_cpi",
                       "indust_prod")


def monthly_indicator(corrected: DataFrame, code: str, name: str) -> DataFrame:
    """One value per calendar month of an indicator series (its latest date in the month)."""
    return (corrected.filter(F.col("index_code") == code)
            .groupBy(F.trunc("price_date", "month").alias("_month"))
            .agg(F.max_by("price_value", "price_date").alias(name)))


def training_data(clean: DataFrame, products: DataFrame, variable_cost: DataFrame,
                  corrected: DataFrame) -> DataFrame:
    """Daily demand rows per product and region with price, cost, calendar and indicators."""
    lines = clean.filter((F.col("quantity_mt") > 0) & (F.col("unit_price") > 0)
                         & F.col("sales_region").isNotNull())
    keys = ["order_date", "product_id", "sales_region"]
    daily = dealt(lines, *keys).groupBy(*keys).agg(
        F.sum("quantity_mt").alias("quantity"),
        F.sum(F.col("quantity_mt") * F.col("unit_price")).alias("revenue"),
        F.avg("unit_price").alias("avg_price"),
        different("order_id").alias("order_count"),
        different("customer_id").alias("customer_count"))
    w = Window.partitionBy("product_id", "sales_region").orderBy("order_date")
    fam = products.select("product_id", "product_family")
    # One row per product.
    vc = variable_cost.select(
        "product_id", F.col("avg_cost_to_serve").alias("variable_cost"))
    fuel = monthly_indicator(corrected, "IND_FUEL_CPI", "fuel_cpi")
    prod = monthly_indicator(corrected, "IND_INDPROD", "indust_prod").withColumnRenamed(
        "_month", "_month2")
    cal = calendar_features("order_date")
    out = (daily
           .withColumn("price_lag_7", F.avg("avg_price").over(w.rowsBetween(-7, -1)))
           .withColumn("price_lag_30", F.avg("avg_price").over(w.rowsBetween(-30, -1)))
           .join(fam, "product_id", "left")
           .join(vc, "product_id", "left")
           .withColumn("_m", F.trunc("order_date", "month"))
           .join(fuel, F.col("_m") == F.col("_month"), "left")
           .join(prod, F.col("_m") == F.col("_month2"), "left")
           .withColumn("ln_quantity", F.log("quantity"))
           .withColumn("ln_price", F.log("avg_price"))
           .withColumn("margin_per_mt", F.col("avg_price") - F.col("variable_cost"))
           .withColumn("margin_frac", safe_ratio("margin_per_mt", "avg_price"))
           .withColumn("month", cal["month"])
           .withColumn("quarter", cal["quarter"])
           .withColumn("is_q4", cal["is_q4"])
           .withColumn("is_winter", cal["is_winter"]))
    return out.select(*TRAINING_COLUMNS)


def family_panel(training: DataFrame, by_region: bool = True, floor: float = 0.01) -> DataFrame:
    """Per date, region and family: summed quantity and revenue, mean price and cost."""
    keys = ["order_date", "sales_region", "product_family"] if by_region else [
        "order_date", "product_family"]
    return (training.groupBy(*keys)
            .agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"),
                 F.avg("avg_price").alias("avg_price"), F.avg("variable_cost").alias("avg_cost"),
                 F.avg("fuel_cpi").alias("fuel_cpi"))
            .withColumn("ln_quantity", clip_log("quantity", floor))
            .withColumn("ln_price", clip_log("avg_price", floor)))


def portfolio_baseline(training: DataFrame, as_of: Column | None = None,
                       days: int = 30) -> DataFrame:
    anchor = as_of if as_of is not None else training.select(F.max("order_date")).scalar()
    return (training.filter((F.col("order_date") >= F.date_sub(anchor, days))
                            & (F.col("order_date") <= anchor))
            .groupBy("sales_region", "product_family")
            .agg(F.avg("avg_price").alias("base_price"), F.avg("variable_cost").alias("base_cost"),
                 F.sum("quantity").alias("base_quantity"), F.sum("revenue").alias("base_revenue")))


def dataset_overview(training: DataFrame) -> DataFrame:
    """Overall and per-family size and span, from one pass over the rows."""
    scopes = F.array(F.lit("ALL"), F.col("product_family"))
    tagged = training.select(F.explode(scopes).alias("scope"), "order_date", "product_id",
                             "sales_region", "avg_price", "margin_frac")
    return (tagged.filter(F.col("scope").isNotNull())
            .groupBy("scope")
            .agg(F.count(F.lit(1)).alias("row_count"), F.min("order_date").alias("first_date"),
                 F.max("order_date").alias("last_date"),
                 F.countDistinct("product_id").alias("product_count"),
                 F.countDistinct("sales_region").alias("region_count"),
                 F.avg("avg_price").alias("avg_price"),
                 F.avg("margin_frac").alias("avg_margin_frac")))


def _long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                      for c in cols])
    return df.select(F.inline(pairs))


def describe_numeric(training: DataFrame, cols: Sequence[str] = DESCRIBE_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact interpolated quartiles per column."""
    long = _long(training, cols).filter(F.col("v").isNotNull())
    agg = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"), F.min("v").alias("min"),
        F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.max("v").alias("max"))
    return agg.select("column_name", "count", "mean", "stddev", "min",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q75"), "max")


def group_distribution(margins: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Box-plot statistics of price and margin percent per family.

    Quartiles come from ``percentile_approx`` (bounded sketch per group, rank
    error at most count / accuracy); whiskers need a second pass with the
    quartiles joined back.
    """
    measures = F.array(F.struct(F.lit("PRICE").alias("measure"), F.col("unit_price").alias("v")),
                       F.struct(F.lit("MARGIN_PCT").alias("measure"),
                                F.col("margin_pct").alias("v")))
    long = (margins.select("product_family", F.inline(measures))
            .filter(F.col("v").isNotNull()))
    keys = ["product_family", "measure"]
    quart = long.groupBy(*keys).agg(
        F.count("v").alias("count"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    quart = quart.select(*keys, "count", "min", F.col("_q")[0].alias("q1"),
                         F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max")
    iqr = F.col("q3") - F.col("q1")
    bounds = quart.select(*keys, (F.col("q1") - 1.5 * iqr).alias("_lo"),
                          (F.col("q3") + 1.5 * iqr).alias("_hi"))

    def same_keys(a: str, b: str) -> Column:
        return (F.col(f"{a}.product_family").eqNullSafe(F.col(f"{b}.product_family"))
                & (F.col(f"{a}.measure") == F.col(f"{b}.measure")))

    # One row of bounds per family and measure: a catalog-bounded side.
    whisk = (long.alias("l").join(bounds.alias("b"), same_keys("l", "b"))
             .groupBy(F.col("l.product_family").alias("product_family"),
                      F.col("l.measure").alias("measure"))
             .agg(F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("lower_whisker"),
                  F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("upper_whisker")))
    return quart.alias("q").join(whisk.alias("w"), same_keys("q", "w")).select(
        *[F.col(f"q.{k}").alias(k) for k in keys], "count", "min", "q1", "median", "q3", "max",
        "lower_whisker", "upper_whisker")


def family_price_trend(training: DataFrame) -> DataFrame:
    return training.groupBy("order_date", "product_family").agg(
        F.avg("avg_price").alias("avg_price"), F.count(F.lit(1)).alias("row_count"))


def _pair_corr(x: str, y: str) -> list[Column]:
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv = F.when(both, F.col(x))
    yv = F.when(both, F.col(y))
    return [F.count_if(both).alias(f"n__{x}__{y}"),
            F.covar_pop(xv, yv).alias(f"c__{x}__{y}"),
            F.var_pop(xv).alias(f"vx__{x}__{y}"),
            F.var_pop(yv).alias(f"vy__{x}__{y}")]


def correlation_matrix(training: DataFrame,
                       cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r of every ordered pair on pairwise-complete rows, from one aggregation."""
    pairs = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i, len(cols))]
    moments = training.agg(*[m for x, y in pairs for m in _pair_corr(x, y)])
    rows = []
    for x, y in pairs:
        n = F.col(f"n__{x}__{y}").cast("bigint")
        vx, vy, c = F.col(f"vx__{x}__{y}"), F.col(f"vy__{x}__{y}"), F.col(f"c__{x}__{y}")
        r = F.when((n >= 2) & (vx > 0) & (vy > 0),
                   F.lit(1.0) if x == y else c / F.sqrt(vx * vy))
        rows.append(F.struct(F.lit(x).alias("var_x"), F.lit(y).alias("var_y"),
                             r.alias("r"), n.alias("n")))
        if x != y:
            rows.append(F.struct(F.lit(y).alias("var_x"), F.lit(x).alias("var_y"),
                                 r.alias("r"), n.alias("n")))
    return moments.select(F.inline(F.array(*rows)))


def pearson_test(training: DataFrame, x: str = "ln_price", y: str = "ln_quantity",
                 by: str = "product_id") -> DataFrame:
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv, yv = F.when(both, F.col(x)), F.when(both, F.col(y))
    m = training.groupBy(by).agg(F.count_if(both).cast("bigint").alias("n"),
                                 F.covar_pop(xv, yv).alias("_c"), F.var_pop(xv).alias("_vx"),
                                 F.var_pop(yv).alias("_vy"))
    raw = F.col("_c") / F.sqrt(F.col("_vx") * F.col("_vy"))
    clamped = F.greatest(F.least(raw, F.lit(1.0)), F.lit(-1.0))
    out = m.withColumn("r", F.when((F.col("n") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
                                   clamped))
    return out.select(by, "n", "r", F.when(F.col("r").isNotNull(),
                                           pearson_p(F.col("r"), F.col("n"))).alias("p_value"))


def sample_rows(training: DataFrame, n: int = 5000, seed: int = 17) -> DataFrame:
    """Up to n complete rows in a seeded hash order: each task keeps its n best rows
    before the final merge, so no task ever sorts the whole table."""
    cols = ["order_date", "product_id", "sales_region", "quantity", "avg_price",
            "price_lag_30", "variable_cost"]
    complete = training.select(*cols).dropna(subset=["quantity", "avg_price", "price_lag_30",
                                                     "variable_cost"])
    key = F.xxhash64(F.lit(seed), "order_date", "product_id", "sales_region")
    return complete.orderBy(key).limit(n)


def temporal_split(training: DataFrame, frac: float = 0.8) -> DataFrame:
    """TRAIN before the split date, TEST from it on.

    The split date is found over the distinct dates (one row per calendar
    day) and attached as a scalar subquery.
    """
    dates = training.select("order_date").distinct()
    w = Window.orderBy("order_date")
    ranked = dates.withColumn("_i", F.row_number().over(w) - 1)
    n = dates.select(F.count(F.lit(1))).scalar()
    # Exact decimal product, so 0.8 * n never lands just below an integer.
    cut = F.floor(n.cast("decimal(20,0)") * F.lit(frac).cast("decimal(10,6)"))
    split = ranked.filter(F.col("_i") == cut).select(
        F.max("order_date")).scalar()
    return training.select(
        "order_date", "product_id", "sales_region",
        F.when(F.col("order_date") < split, F.lit("TRAIN")).otherwise(F.lit("TEST")).alias("split"),
        split.alias("split_date"))


def _wide(panel: DataFrame, keys: Sequence[str], values: dict[str, str]) -> DataFrame:
    """Pivot the panel on family with the fixed family list (no extra pass for values)."""
    aggs = [F.first(F.col(c), ignorenulls=True).alias(a) for a, c in values.items()]
    wide = panel.groupBy(*keys).pivot("product_family", list(FAMILIES)).agg(*aggs)
    out = []
    for fam in FAMILIES:
        for a in values:
            out.append(F.col(f"{fam}_{a}").alias(f"{a}_{fam.lower()}"))
    return wide.select(*keys, *out)


def cross_price_features(panel: DataFrame) -> DataFrame:
    """Every family's price and log price on each panel row of the same date and region."""
    keys = ["order_date", "sales_region"]
    wide = _wide(panel, keys, {"price": "avg_price", "ln_price": "ln_price"})
    # Date and region are never null on panel rows, so a plain equi-join on
    # the names keeps one copy of each key.
    return (panel.select(*keys, "product_family", "quantity")
            .join(wide, keys, "left")
            .select(*keys, "product_family", "quantity",
                    *[c for c in wide.columns if c not in keys]))


def family_price_pivot(panel: DataFrame) -> DataFrame:
    per_family = panel.groupBy("order_date", "product_family").agg(
        F.avg("avg_price").alias("price"), F.sum("quantity").alias("qty"))
    return _wide(per_family, ["order_date"], {"price": "price", "qty": "qty"})


def demand_trendline(training: DataFrame, by: str = "product_family") -> DataFrame:
    y, x = F.col("ln_quantity"), F.col("ln_price")
    m = training.groupBy(by).agg(F.regr_count(y, x).alias("n"), F.regr_slope(y, x).alias("_b"),
                                 F.regr_intercept(y, x).alias("_a"), F.regr_r2(y, x).alias("_r2"),
                                 F.regr_sxx(y, x).alias("_sxx"))
    ok = (F.col("n") >= 2) & (F.col("_sxx") > 0)
    return m.select(by, F.col("n").cast("bigint").alias("n"), F.when(ok, F.col("_b")).alias("slope"),
                    F.when(ok, F.col("_a")).alias("intercept"),
                    F.when(ok, F.col("_r2")).alias("r_squared"))


def missing_profile(raw: DataFrame) -> DataFrame:
    """Null count and percent of every column that has nulls, from one aggregation."""
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("bigint").alias("null_count")) for c in raw.columns])
    return (counts.select("_rows", F.inline(pairs))
            .filter(F.col("null_count") > 0)
            .select("column_name", "null_count",
                    (100.0 * F.col("null_count") / F.col("_rows")).alias("null_pct")))
