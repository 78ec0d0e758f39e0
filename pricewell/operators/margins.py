"""Deal margin mart and the margin reports built on it.

Every order line is costed at its product's latest production run (from
any site), else at the product's standard cost. Reports aggregate the
costed lines; every mean margin percent is an unweighted mean of line
percentages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import first_match, month_start, safe_ratio, week_start
from pricewell.operators.relational import dealt, different, in_period, latest_per_key

MARGIN_COLUMNS = [
    "order_id", "order_line_id", "order_date", "customer_id", "customer_segment",
    "sales_region", "product_id", "product_family", "quantity_mt", "unit_price",
    "net_revenue", "unit_cost", "feedstock_cost_per_mt", "energy_cost_per_mt",
    "conversion_cost_per_mt", "total_cost", "margin", "margin_pct", "target_margin_pct",
    "margin_variance", "deal_status", "is_costed",
]

PROBLEM_STATUSES = ("LOSS", "UNDERPRICED")
SEVERITY = {"LOSS": 1, "UNDERPRICED": 2, "BELOW_TARGET": 3}


def latest_run_order() -> list[Column]:
    """Newest end time first, running batches (null end) last, then smallest run id."""
    return [F.col("end_time").desc_nulls_last(), F.col("run_id").asc()]


def run_cost_rates(runs: DataFrame) -> DataFrame:
    """Per-tonne cost parts of each run; null when a part is null or the yield is 0."""
    y = F.col("actual_yield_mt")
    labor_overhead = F.col("labor_cost") + F.col("overhead_cost")
    total = F.col("feedstock_cost") + F.col("energy_cost") + labor_overhead
    return runs.select(
        "run_id", "site_id", "product_id", "end_time",
        safe_ratio(total, y).alias("run_cost_per_mt"),
        safe_ratio("feedstock_cost", y).alias("feedstock_cost_per_mt"),
        safe_ratio("energy_cost", y).alias("energy_cost_per_mt"),
        safe_ratio(labor_overhead, y).alias("conversion_cost_per_mt"),
    )


def latest_product_costs(runs: DataFrame) -> DataFrame:
    """Cost rates of each product's latest run from any site."""
    return latest_per_key(run_cost_rates(runs), ["product_id"], latest_run_order()).select(
        "product_id", "run_cost_per_mt", "feedstock_cost_per_mt", "energy_cost_per_mt",
        "conversion_cost_per_mt")


def deal_status(net_revenue: Column, total_cost: Column, margin: Column,
                target: Column) -> Column:
    ratio = safe_ratio(100 * margin, net_revenue)
    return first_match([
        (net_revenue < total_cost, "LOSS"),
        (ratio < target / 2, "UNDERPRICED"),
        (ratio < target, "BELOW_TARGET"),
    ], "ON_TARGET")


def asof_product_costs(runs: DataFrame, dates: DataFrame) -> DataFrame:
    """Cost rates of each product's latest run finished on or before each date.

    An as-of join without touching the order lines: a cost calendar of one
    row per product and date is built from the finished runs (latest run of
    each product and day, then carried forward with ``last(ignorenulls)``
    over the product's days) and then met by an equality join on product
    and date. The calendar is bounded by the catalog times the calendar, so
    a product holding most of the lines never lands in one task.
    """
    rates = (run_cost_rates(runs).filter(F.col("end_time").isNotNull())
             .withColumn("order_date", F.to_date("end_time")))
    daily = latest_per_key(rates, ["product_id", "order_date"], latest_run_order())
    parts = ["run_cost_per_mt", "feedstock_cost_per_mt", "energy_cost_per_mt",
             "conversion_cost_per_mt"]
    # Every product with runs, on every date to cost (a calendar-bounded list).
    date_list = dates.select("order_date").distinct().agg(
        F.collect_list("order_date")).scalar()
    spine = (daily.select("product_id").distinct()
             .select("product_id", F.explode(date_list).alias("order_date"),
                     F.lit(0).alias("_is_run")))
    runs_on_days = daily.select("product_id", "order_date", F.lit(1).alias("_is_run"),
                                F.struct(*parts).alias("_rates"))
    stacked = spine.withColumn("_rates", F.lit(None).cast(runs_on_days.schema["_rates"].dataType)) \
        .unionByName(runs_on_days)
    # A run finished on the order date counts: runs sort before the date's probe.
    w = (Window.partitionBy("product_id").orderBy("order_date", F.col("_is_run").desc())
         .rowsBetween(Window.unboundedPreceding, 0))
    carried = stacked.withColumn("_asof", F.last("_rates", ignorenulls=True).over(w))
    return (carried.filter(F.col("_is_run") == 0)
            .select("product_id", "order_date", *[F.col("_asof").getField(c).alias(c)
                                                  for c in parts]))


def margin_lines(clean: DataFrame, customers: DataFrame, products: DataFrame,
                 runs: DataFrame, costing: str = "latest") -> DataFrame:
    """Cost each clean line: margin, margin percent and deal status.

    Keeps every line; lines without a known customer or product get nulls.
    The per-product cost table has one row per product and the customer
    side two columns, so Spark can broadcast them by their size and the
    order lines are never shuffled for these joins. Beyond the check the
    customer join falls back to a shuffle join split by adaptive skew
    handling (one account holds a tenth of the lines).

    ``costing="latest"`` costs every line at the product's newest run from
    any site, even one finished after the order; ``costing="asof"`` uses
    the newest run finished on or before the order date.
    """
    cust = customers.select("customer_id", "customer_segment")
    prod = products.select("product_id", "product_family",
                                       "standard_cost_per_mt", "target_margin_pct")
    j = clean.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    if costing == "latest":
        # One row per product. Spark would judge it by the runs and shuffle every line to its product.
        j = j.join(F.broadcast(latest_product_costs(runs)), "product_id", "left")
    elif costing == "asof":
        # One row per product and order date: catalog- and calendar-bounded.
        calendar = asof_product_costs(runs, clean.select("order_date"))
        j = j.join(calendar, ["product_id", "order_date"], "left")
    else:
        raise ValueError("costing must be 'latest' or 'asof'")
    unit_cost = F.coalesce(F.col("run_cost_per_mt"), F.col("standard_cost_per_mt"))
    total_cost = unit_cost * F.col("quantity_mt") + F.col("freight_cost")
    margin = F.col("net_revenue") - F.col("total_cost")
    margin_pct = F.when(F.col("net_revenue") > 0,
                        100 * F.col("margin") / F.col("net_revenue")).otherwise(F.lit(0.0))
    return (j.withColumn("unit_cost", unit_cost)
            .withColumn("total_cost", total_cost)
            .withColumn("margin", margin)
            .withColumn("margin_pct", margin_pct)
            .withColumn("margin_variance", F.col("margin_pct") - F.col("target_margin_pct"))
            .withColumn("deal_status", deal_status(F.col("net_revenue"), F.col("total_cost"),
                                                   F.col("margin"), F.col("target_margin_pct")))
            .withColumn("is_costed", F.col("total_cost").isNotNull()))


def margin_mart(margins: DataFrame) -> DataFrame:
    return margins.select(*MARGIN_COLUMNS)


def latest_date(df: DataFrame, col: str) -> Column:
    """Scalar subquery: the table's greatest value of ``col``."""
    return df.select(F.max(col)).scalar()


def margin_summary(margins: DataFrame) -> DataFrame:
    problem = F.col("deal_status").isin(*PROBLEM_STATUSES)
    return dealt(margins, "order_id").agg(
        F.countDistinct("order_id").alias("order_count"),
        F.sum("quantity_mt").alias("total_volume"),
        F.sum("net_revenue").alias("total_net_revenue"),
        F.sum("margin").alias("total_margin"),
        F.avg("margin_pct").alias("avg_margin_pct"),
        F.count_if(problem).cast("bigint").alias("problem_lines"),
        F.sum(F.when(problem, F.col("margin"))).alias("problem_margin"),
    )


def _status_agg(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("margin").alias("total_margin"),
        F.avg("margin_pct").alias("avg_margin_pct"))


def margin_by_status(margins: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Per deal status, over all time and month to date.

    The lines are read once: each line is tagged with the periods it falls
    in (all time, plus month to date when it does) and aggregated together.
    """
    anchor = as_of if as_of is not None else latest_date(margins, "order_date")
    in_mtd = (F.col("order_date") >= F.trunc(anchor, "month")) & (F.col("order_date") <= anchor)
    periods = F.when(in_mtd, F.array(F.lit("ALL_TIME"), F.lit("MONTH_TO_DATE"))).otherwise(
        F.array(F.lit("ALL_TIME")))
    tagged = margins.select(F.explode(periods).alias("period"), "deal_status", "margin",
                            "margin_pct")
    return _status_agg(tagged, "period", "deal_status")


def price_cost_spread(margins: DataFrame) -> DataFrame:
    return (margins.filter(F.col("feedstock_cost_per_mt") > 0)
            .groupBy(week_start("order_date").alias("week_start"))
            .agg(F.avg("unit_price").alias("avg_price"),
                 F.avg("feedstock_cost_per_mt").alias("avg_feedstock_cost"),
                 F.avg("margin_pct").alias("avg_margin_pct"))
            .withColumn("spread", F.col("avg_price") - F.col("avg_feedstock_cost")))


def margin_waterfall(margins: DataFrame) -> DataFrame:
    """Signed bridge from gross revenue to net margin over fully costed lines."""
    needed = ["total_revenue", "discount_amount", "rebate_amount", "freight_cost", "unit_cost"]
    cond = None
    for c in needed:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    sums = margins.filter(cond).agg(
        F.sum("total_revenue").alias("g"), F.sum("discount_amount").alias("d"),
        F.sum("rebate_amount").alias("r"), F.sum("freight_cost").alias("f"),
        F.sum(F.col("unit_cost") * F.col("quantity_mt")).alias("c"))
    def step(order: int, name: str, amount: Column) -> Column:
        return F.struct(F.lit(order).alias("step_order"), F.lit(name).alias("step"),
                        amount.alias("amount"))

    steps = F.array(
        step(1, "GROSS_REVENUE", F.col("g")),
        step(2, "DISCOUNTS", -F.col("d")),
        step(3, "REBATES", -F.col("r")),
        step(4, "FREIGHT", -F.col("f")),
        step(5, "PRODUCT_COST", -F.col("c")),
        step(6, "NET_MARGIN", F.col("g") - F.col("d") - F.col("r") - F.col("f") - F.col("c")),
    )
    return sums.select(F.inline(steps))


def margin_by_dimension(margins: DataFrame,
                        dims: Sequence[tuple[str, str]] = (("REGION", "sales_region"),
                                                           ("FAMILY", "product_family"))
                        ) -> DataFrame:
    """Sums and mean margin percent per value of each dimension, ranked by margin.

    All dimensions come from one pass: each line is exploded into one
    (dimension, value) row per dimension before a single aggregation.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(c).alias("value"))
                      for name, c in dims])
    exploded = margins.select(F.inline(pairs), "net_revenue", "margin", "margin_pct",
                              "quantity_mt")
    agg = exploded.groupBy("dimension", "value").agg(
        F.sum("net_revenue").alias("net_revenue"),
        F.sum("margin").alias("total_margin"),
        F.avg("margin_pct").alias("avg_margin_pct"),
        F.sum("quantity_mt").alias("total_volume"))
    w = Window.partitionBy("dimension").orderBy(F.col("total_margin").desc_nulls_last(),
                                                F.col("value").asc_nulls_first())
    return agg.withColumn("rank_in_dimension", F.row_number().over(w))


def margin_by_segment(margins: DataFrame) -> DataFrame:
    return dealt(margins, "order_id").groupBy("customer_segment").agg(
        F.countDistinct("order_id").alias("order_count"),
        F.sum("net_revenue").alias("net_revenue"),
        F.sum("margin").alias("total_margin"),
        F.sum("quantity_mt").alias("total_volume"),
        F.avg("margin_pct").alias("avg_margin_pct"))


def margin_leakage(margins: DataFrame) -> DataFrame:
    s = F.col("deal_status")
    agg = margins.groupBy(month_start("order_date").alias("month_start"), "product_family",
                          "sales_region", "customer_segment").agg(
        F.sum("total_revenue").alias("gross_revenue"),
        F.sum("net_revenue").alias("net_revenue"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("discount_amount").alias("_disc"),
        F.sum("rebate_amount").alias("_reb"),
        F.sum("freight_cost").alias("_frt"),
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(s == "LOSS").cast("bigint").alias("loss_lines"),
        F.count_if(s == "UNDERPRICED").cast("bigint").alias("underpriced_lines"),
        F.count_if(s == "ON_TARGET").cast("bigint").alias("on_target_lines"))
    g = F.col("gross_revenue")
    return agg.select(
        "month_start", "product_family", "sales_region", "customer_segment", "gross_revenue",
        "net_revenue", "total_cost",
        safe_ratio(100 * F.col("_disc"), g).alias("discount_pct"),
        safe_ratio(100 * F.col("_reb"), g).alias("rebate_pct"),
        safe_ratio(100 * F.col("_frt"), g).alias("freight_pct"),
        "total_lines", "loss_lines", "underpriced_lines", "on_target_lines")


def compare_regions(margins: DataFrame, family: str = "POLYOLEFINS",
                    regions: Sequence[str] = ("NORTH_AMERICA", "EUROPE"),
                    quarter: int = 3) -> DataFrame:
    """Mean margin percent, margin and volume per region for one family and quarter."""
    return (margins.filter((F.col("product_family") == family)
                           & F.col("sales_region").isin(*regions)
                           & (F.quarter("order_date") == quarter))
            .groupBy("sales_region")
            .agg(F.avg("margin_pct").alias("avg_margin_pct"),
                 F.sum("margin").alias("total_margin"),
                 F.sum("quantity_mt").alias("total_volume"),
                 F.count(F.lit(1)).alias("line_count")))


def price_history(margins: DataFrame, days: int = 90, as_of: Column | None = None) -> DataFrame:
    anchor = as_of if as_of is not None else latest_date(margins, "order_date")
    return (in_period(margins, F.date_sub(anchor, days), anchor)
            .groupBy("product_id", "sales_region")
            .agg(F.avg("unit_price").alias("avg_price"),
                 F.min("unit_price").alias("min_price"),
                 F.max("unit_price").alias("max_price"),
                 F.sum("quantity_mt").alias("total_volume"),
                 F.count(F.lit(1)).alias("line_count")))


def severity_rank(status: Column | str) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return first_match([(s == k, v) for k, v in SEVERITY.items()], None)


def deal_exceptions(margins: DataFrame) -> DataFrame:
    """Problem deals, most severe first. The sort is global (range-partitioned)."""
    return (margins.filter(F.col("deal_status").isin(*SEVERITY))
            .select("order_id", "order_line_id", "customer_id", "product_id", "deal_status",
                    severity_rank("deal_status").cast("int").alias("severity_rank"),
                    "margin", "margin_pct")
            .orderBy("severity_rank", F.col("margin").asc_nulls_last(), "order_id",
                     "order_line_id"))


def top_products(margins: DataFrame, k: int = 10) -> DataFrame:
    agg = margins.groupBy("product_id").agg(
        F.sum("margin").alias("total_margin"),
        F.avg("margin_pct").alias("avg_margin_pct"),
        F.sum("quantity_mt").alias("total_volume"))
    w = Window.orderBy(F.col("total_margin").desc_nulls_last(), F.col("product_id"))
    # One row per product after the aggregate; the unpartitioned window sees
    # only that small result.
    return (agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("rank", "product_id", "total_margin", "avg_margin_pct", "total_volume"))


def purchase_history(margins: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("order_date").desc(), F.col("order_id").desc(), F.col("order_line_id").desc()]
    return latest_per_key(margins, ["customer_id", "product_id"], order, n=k,
                          rank_col="recency_rank").select(
        "customer_id", "product_id", "recency_rank", "order_id", "order_line_id",
        "order_date", "quantity_mt", "unit_price", "margin_pct", "deal_status")


def daily_sales(clean: DataFrame, products: DataFrame) -> DataFrame:
    known = clean.join(products.select("product_id"), "product_id", "left_semi")
    keys = ["order_date", "product_id", "sales_region"]
    return dealt(known, *keys).groupBy(*keys).agg(
        different("order_id").alias("order_count"),
        different("customer_id").alias("customer_count"),
        F.sum("quantity_mt").alias("quantity"),
        F.sum("total_revenue").alias("gross_revenue"),
        F.avg("unit_price").alias("avg_price"),
        F.stddev_samp("unit_price").alias("price_stddev"))


def weekly_demand(clean: DataFrame) -> DataFrame:
    return (clean.withColumn("week_start", week_start("order_date"))
            .groupBy("week_start", "product_id", "sales_region",
                     F.col("line_customer_segment").alias("customer_segment"))
            .agg(F.sum("quantity_mt").alias("volume_mt"),
                 F.count(F.lit(1)).alias("line_count"),
                 F.countDistinct("customer_id").alias("customer_count"),
                 F.avg("unit_price").alias("avg_price"),
                 F.min("unit_price").alias("min_price"),
                 F.max("unit_price").alias("max_price")))
