"""Cost to serve, price guidance and quotes.

Cost to serve crosses the fixed reference tables (products, manufacturing
sites, feedstock mappings, freight lanes), so its size is bounded by those
tables and not by the order or price volume. The growing inputs (prices,
production runs, order lines) are first reduced by aggregation to one row
per index, per product and site, or per product and region, and only those
small results meet the cross product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import feedstock_trend, safe_ratio
from pricewell.operators.contracts import active_terms
from pricewell.operators.margins import latest_run_order
from pricewell.operators.relational import in_period, latest_per_key

COST_TO_SERVE_COLUMNS = [
    "product_id", "site_id", "mapping_id", "feedstock_index_code", "cost_id",
    "destination_region", "transport_mode", "feedstock_cost", "energy_per_mt",
    "conversion_per_mt", "manufacturing_cost", "freight_per_mt", "cost_to_serve",
    "floor_price", "target_price",
]

# Minimum markup of the floor price over cost to serve.
FLOOR_MARKUP = 1.05


def latest_index_prices(prices: DataFrame) -> DataFrame:
    """Corrected value of each index at its latest date, in one aggregation.

    The greatest (price_date, load_timestamp, record_id) wins: the latest
    date, then the latest load (a null load ranks lowest), then the greatest
    record id, which is the corrected value of the latest date. A hash
    aggregate with map-side partial results, so no price rows are sorted.
    """
    order = F.struct("price_date", "load_timestamp", "record_id")
    return (prices.filter(F.col("index_code").isNotNull())
            .groupBy("index_code")
            .agg(F.max_by("price_value", order).alias("price_value"),
                 F.max("price_date").alias("price_date")))


def latest_site_runs(runs: DataFrame) -> DataFrame:
    """Energy and conversion cost per tonne of the latest run of each product at each site.

    Latest is the greatest end time, running batches (null end) last, then
    the smallest run id. The top-1 filter runs partially in every map task,
    so at most one row per task and key crosses the shuffle.
    """
    y = F.col("actual_yield_mt")
    latest = latest_per_key(runs, ["product_id", "site_id"], latest_run_order())
    return latest.select(
        "product_id", "site_id",
        safe_ratio(F.col("energy_cost"), y).alias("energy_per_mt"),
        safe_ratio(F.col("labor_cost") + F.col("overhead_cost"), y).alias("conversion_per_mt"))


def blended_feedstock(mapping: DataFrame, px: DataFrame) -> DataFrame:
    """Weighted feedstock cost per product: sum of price x factor x weight / 100.

    Null when any mapped feedstock lacks a price, factor or weight, so a
    partly priced blend never passes for a cheap one.
    """
    parts = (mapping.join(px, "feedstock_index_code", "left")
             .select("product_id", (F.col("feedstock_price") * F.col("conversion_factor")
                                    * F.col("cost_weight_pct") / 100).alias("_part")))
    return parts.groupBy("product_id").agg(
        F.when(F.count_if(F.col("_part").isNull()) == 0, F.sum("_part")).alias("feedstock_cost"))


def cost_to_serve(products: DataFrame, sites: DataFrame, mapping: DataFrame,
                  prices: DataFrame, runs: DataFrame, lanes: DataFrame,
                  blend: bool = False) -> DataFrame:
    """One row per active product, active manufacturing site, feedstock mapping and lane.

    With ``blend=True`` the feedstocks of a product are combined by their
    cost weights into one feedstock cost, giving one row per product, site
    and lane (mapping id and index code null).
    """
    prod = products.filter(F.col("is_active")).select("product_id", "target_margin_pct")
    site = sites.filter((F.col("site_type") == "MANUFACTURING") & F.col("is_active")).select(
        "site_id")
    fm = mapping.select("product_id", "mapping_id", "feedstock_index_code", "conversion_factor",
                        "cost_weight_pct")
    px = latest_index_prices(prices).select(
        F.col("index_code").alias("feedstock_index_code"),
        F.col("price_value").alias("feedstock_price"))
    lane = lanes.select(F.col("origin_site_id").alias("site_id"), "cost_id",
                        "destination_region", "transport_mode",
                        F.col("cost_per_mt").alias("freight_per_mt"))
    run = latest_site_runs(runs)
    # Manufacturing sites are a handful of reference rows: they travel as one
    # packed scalar value and are unpacked on every product row.
    site_list = site.agg(F.collect_list("site_id")).scalar()
    base = prod.select("product_id", "target_margin_pct", F.explode(site_list).alias("site_id"))
    # Mappings and lanes are fixed reference tables and the latest run per
    # product and site is bounded by the catalog. The latest
    # price per series is left to adaptive execution, which broadcasts it at
    # run time when its measured size is small.
    if blend:
        feed_rows = blended_feedstock(fm, px).select(
            "product_id", F.lit(None).cast("bigint").alias("mapping_id"),
            F.lit(None).cast("string").alias("feedstock_index_code"),
            F.col("feedstock_cost").alias("_blend"))
        grid = base.join(feed_rows, "product_id", "left")
        feed = F.col("_blend")
    else:
        grid = (base.join(fm, "product_id", "left")
                .join(px, "feedstock_index_code", "left"))
        feed = F.col("feedstock_price") * F.col("conversion_factor")
    grid = (grid.join(run, ["product_id", "site_id"], "left")
            .join(lane, "site_id", "left"))
    mfg = F.col("feedstock_cost") + F.col("energy_per_mt") + F.col("conversion_per_mt")
    cts = F.col("manufacturing_cost") + F.col("freight_per_mt")
    return (grid.withColumn("feedstock_cost", feed)
            .withColumn("manufacturing_cost", mfg)
            .withColumn("cost_to_serve", cts)
            .withColumn("floor_price", F.col("cost_to_serve") * FLOOR_MARKUP)
            .withColumn("target_price",
                        F.col("cost_to_serve") * (1 + F.col("target_margin_pct") / 100))
            .select(*COST_TO_SERVE_COLUMNS))


def product_variable_cost(cts: DataFrame) -> DataFrame:
    return (cts.filter(F.col("cost_to_serve").isNotNull())
            .groupBy("product_id")
            .agg(F.avg("cost_to_serve").alias("avg_cost_to_serve"),
                 F.count(F.lit(1)).alias("row_count")))


def cheapest_routes(cts: DataFrame) -> DataFrame:
    """Per product and region, the row with the least cost to serve.

    Ties go to the smallest site, mapping and lane; one aggregate picks it.
    """
    key = F.struct("cost_to_serve", "site_id", "mapping_id", "cost_id")
    val = F.struct(*[c for c in cts.columns if c not in ("product_id", "destination_region")])
    return (cts.filter(F.col("cost_to_serve").isNotNull())
            .groupBy("product_id", "destination_region")
            .agg(F.min_by(val, key).alias("r"))
            .select("product_id", "destination_region", "r.*"))


def cost_breakdown(cts: DataFrame) -> DataFrame:
    parts = [("FEEDSTOCK", "feedstock_cost"), ("ENERGY", "energy_per_mt"),
             ("CONVERSION", "conversion_per_mt"), ("FREIGHT", "freight_per_mt"),
             ("TOTAL", "cost_to_serve")]
    rows = F.array(*[F.struct(F.lit(name).alias("component"), F.col(c).alias("amount"))
                     for name, c in parts])
    return cheapest_routes(cts).select("product_id", "destination_region", F.inline(rows))


def recommendation_text(change: Column | str) -> Column:
    """Sentence on the feedstock move: direction and size to one decimal."""
    c = F.col(change) if isinstance(change, str) else change
    size = F.abs(c).cast("decimal(18,1)").cast("string")
    return (F.when(c > 5, F.concat(F.lit("Raw materials cost "), size,
                                   F.lit("% more than a week ago: quote higher")))
            .when(c < -5, F.concat(F.lit("Raw materials cost "), size,
                                   F.lit("% less than a week ago: room to undercut")))
            .otherwise(F.lit("Raw material costs have hardly moved: keep the price")))


def product_feedstock_change(mapping: DataFrame, index: DataFrame) -> DataFrame:
    """Mean latest 7-observation percent change over each product's mapped indices."""
    latest = index.groupBy("index_code").agg(
        F.max_by("price_change_pct_7d", "price_date").alias("chg"))
    return (mapping.select("product_id", F.col("feedstock_index_code").alias("index_code"))
            .join(latest, "index_code", "left")
            .groupBy("product_id").agg(F.avg("chg").alias("feedstock_change_7d")))


def recent_prices(clean: DataFrame, as_of: Column, days: int = 30) -> DataFrame:
    return (in_period(clean, F.date_sub(as_of, days), as_of)
            .groupBy("product_id", F.col("sales_region").alias("destination_region"))
            .agg(F.avg("unit_price").alias("avg_price_30d"),
                 F.min("unit_price").alias("min_price_30d"),
                 F.max("unit_price").alias("max_price_30d"),
                 F.sum("quantity_mt").alias("volume_30d")))


def price_guidance(cts: DataFrame, clean: DataFrame, feed_change: DataFrame,
                   as_of: Column) -> DataFrame:
    """Guidance per product and destination region present in the cost table."""
    costs = cts.groupBy("product_id", "destination_region").agg(
        F.min("cost_to_serve").alias("min_cost_to_serve"),
        F.min("floor_price").alias("floor_price"),
        F.min("target_price").alias("target_price"))
    hist = recent_prices(clean, as_of)
    out = (costs.join(hist, ["product_id", "destination_region"], "left")
           .join(feed_change, "product_id", "left")
           .withColumn("feedstock_trend", feedstock_trend("feedstock_change_7d"))
           .withColumn("price_gap_pct", safe_ratio(
               100 * (F.col("avg_price_30d") - F.col("target_price")), F.col("target_price")))
           .withColumn("recommendation", recommendation_text(
               F.coalesce(F.col("feedstock_change_7d"), F.lit(0.0)))))
    return out.select("product_id", "destination_region", "min_cost_to_serve", "floor_price",
                      "target_price", "avg_price_30d", "min_price_30d", "max_price_30d",
                      "volume_30d", "feedstock_change_7d", "feedstock_trend", "price_gap_pct",
                      "recommendation")


def recommended_price(guidance: DataFrame, products: DataFrame, pattern: str = "%Polyolefins%",
                      region: str = "EUROPE", k: int = 5) -> DataFrame:
    names = products.select("product_id", "product_name")
    return (guidance.filter(F.col("destination_region") == region)
            .join(names, "product_id")
            .filter(F.col("product_name").like(pattern))
            .orderBy(F.col("target_price").asc_nulls_last(), "product_id")
            .limit(k)
            .select("product_id", "product_name", "floor_price", "target_price",
                    "avg_price_30d", "feedstock_trend"))


def price_quotes(requests: DataFrame, customers: DataFrame, guidance: DataFrame,
                 terms: DataFrame) -> DataFrame:
    """Quote every request line: guidance for the customer's region and the contract band.

    The quoted price is the 30-day average realized price, else the target
    price; the value is quantity times that price.
    """
    chosen = active_terms(requests, terms)
    region = customers.select(
        "customer_id", F.col("primary_region").alias("region"))
    # Guidance has one row per product and region: catalog-bounded.
    g = guidance.select(
        "product_id", F.col("destination_region").alias("region"), "avg_price_30d",
        "target_price")
    quoted = F.coalesce(F.col("avg_price_30d"), F.col("target_price"))
    return (chosen.join(region, "customer_id", "left")
            .join(g, ["product_id", "region"], "left")
            .select("order_id", "order_line_id", "customer_id", "product_id", "region",
                    quoted.alias("quoted_price"), F.col("floor_price").alias("contract_floor"),
                    F.col("ceiling_price").alias("contract_ceiling"),
                    (F.col("quantity_mt") * quoted).alias("quote_value")))


def _monthly_change(values: DataFrame, value: str) -> DataFrame:
    """``change`` against the calendar month before, null where either month has no value."""
    w = Window.partitionBy("product_id").orderBy("month")
    follows = F.lag("month").over(w) == F.add_months("month", -1)
    return values.withColumn("change", F.when(follows, F.col(value) - F.lag(value).over(w)))


def monthly_feedstock_cost(mapping: DataFrame, corrected: DataFrame) -> DataFrame:
    """Feedstock cost per product and month at the month's mean index prices.

    Months in which a mapped feedstock has no price are left out.
    """
    prices = (corrected.groupBy(F.col("index_code").alias("feedstock_index_code"), F.trunc("price_date", "month").alias("month"))
              .agg(F.avg("price_value").alias("_price")))
    parts = mapping.groupBy("product_id").agg(F.count("*").alias("_parts"))
    part = F.col("cost_weight_pct") / 100 * F.col("conversion_factor") * F.col("_price")
    return (mapping.join(prices, "feedstock_index_code").groupBy("product_id", "month")
            .agg(F.sum(part).alias("cost"), F.count(part).alias("_priced"))
            .join(parts, "product_id").filter(F.col("_priced") == F.col("_parts"))
            .select("product_id", "month", "cost"))


def realized_pass_through(lines: DataFrame, mapping: DataFrame, corrected: DataFrame,
                          lags: Sequence[int] = (0, 1, 2, 3)) -> DataFrame:
    """How much of past feedstock cost changes reached selling prices, and after how many months.

    For each product and lag, ``pass_through`` is the slope of monthly price
    changes on the cost changes ``lag`` months earlier: 0.6 means 60 cents of
    every dollar. The best lag has the greatest correlation.
    """
    prices = (lines.filter(F.col("quantity_mt") > 0).groupBy("product_id", F.trunc("order_date", "month").alias("month"))
              .agg((F.sum(F.col("quantity_mt") * F.col("unit_price")) / F.sum("quantity_mt")).alias("price")))
    costs = _monthly_change(monthly_feedstock_cost(mapping, corrected), "cost").select(
        "product_id", F.col("month").alias("_cost_month"), F.col("change").alias("x"))
    pairs = (_monthly_change(prices, "price")
             .select("product_id", "month", F.col("change").alias("y"), F.explode(F.array(*map(F.lit, lags))).alias("lag_months"))
             .withColumn("_cost_month", F.add_months("month", -F.col("lag_months")))
             .join(costs, ["product_id", "_cost_month"], "left"))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    sums = pairs.groupBy("product_id", "lag_months").agg(
        F.count(x).alias("n"), F.covar_pop(x, y).alias("_xy"), F.var_pop(x).alias("_xx"), F.var_pop(y).alias("_yy"),
        (F.min(x) < F.max(x)).alias("_x_varies"), (F.min(y) < F.max(y)).alias("_y_varies"))
    fits = (F.col("n") >= 3) & F.col("_x_varies")
    r = F.greatest(F.least(F.col("_xy") / F.sqrt(F.col("_xx") * F.col("_yy")), F.lit(1.0)), F.lit(-1.0))
    best = Window.partitionBy("product_id").orderBy(F.col("r").desc_nulls_last(), "lag_months")
    return (sums.withColumn("pass_through", F.when(fits, F.col("_xy") / F.col("_xx")))
            .withColumn("r", F.when(fits & F.col("_y_varies"), r))
            .select("product_id", "lag_months", "n", "pass_through", "r",
                    ((F.row_number().over(best) == 1) & F.col("r").isNotNull()).alias("is_best_lag")))
