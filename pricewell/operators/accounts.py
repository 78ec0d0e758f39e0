"""How accounts and markets are doing: realized prices, renewals, margin movement, carbon sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import first_match, safe_ratio
from pricewell.operators.relational import in_period, latest_per_key


def with_guidance(df: DataFrame, customers: DataFrame, guidance: DataFrame) -> DataFrame:
    """Add the customer's region and the floor and target price of the product there."""
    region = customers.select("customer_id", F.col("primary_region").alias("region"))
    prices = guidance.select("product_id", F.col("destination_region").alias("region"),
                             "floor_price", "target_price")
    return df.join(region, "customer_id", "left").join(prices, ["product_id", "region"], "left")


def price_realization(lines: DataFrame, customers: DataFrame, guidance: DataFrame,
                      as_of: Column, days: int = 90) -> DataFrame:
    """Realized price of every customer and product against the guidance for the customer's region.

    Covers clean lines of the ``days`` before ``as_of`` that have a net
    revenue; credit lines count. Pairs on target come back too.
    """
    sold = (in_period(lines, F.date_sub(as_of, days), as_of).where("net_revenue IS NOT NULL")
            .groupBy("customer_id", "product_id")
            .agg(F.sum("quantity_mt").alias("volume_mt"), F.sum("net_revenue").alias("net_revenue")))
    real, floor, target = F.col("realized_price"), F.col("floor_price"), F.col("target_price")
    position = first_match([(real.isNull() | target.isNull(), "NO_GUIDANCE"),
                            (real < floor, "BELOW_FLOOR"), (real < target, "BELOW_TARGET")], "ON_TARGET")
    return (with_guidance(sold, customers, guidance)
            .withColumn("realized_price", F.when(F.col("volume_mt") > 0,
                                                 safe_ratio("net_revenue", "volume_mt")))
            .withColumn("gap_pct", safe_ratio(100 * (real - target), target))
            .withColumn("price_position", position)
            .withColumn("shortfall", F.when(F.col("price_position") != "NO_GUIDANCE",
                                            F.col("volume_mt") * F.greatest(target - real, F.lit(0.0))))
            .select("customer_id", "product_id", "region", "volume_mt", "net_revenue",
                    "realized_price", "floor_price", "target_price", "gap_pct", "price_position",
                    "shortfall"))


def contract_renewals(terms: DataFrame, margins: DataFrame, customers: DataFrame,
                      guidance: DataFrame, as_of: Column, days: int = 180) -> DataFrame:
    """Active contract terms that expire within ``days``, with a year's business behind each.

    The business is that of the term's customer and product, whatever
    contract its lines name. Overlapping terms each keep a row.
    """
    costed = F.col("margin").isNotNull()
    year = (in_period(margins, F.date_sub(as_of, 364), as_of)
            .groupBy("customer_id", "product_id")
            .agg(F.sum("quantity_mt").alias("volume_mt"), F.sum("margin").alias("margin"),
                 F.sum(F.when(costed, F.col("net_revenue"))).alias("_revenue"),
                 F.avg("unit_price").alias("avg_price")))
    due = (terms.filter((F.col("contract_status") == "ACTIVE") & (F.col("expiration_date") >= as_of)
                        & (F.col("expiration_date") <= F.date_add(as_of, days)))
           .select("term_id", "contract_id", "customer_id", "product_id", "expiration_date",
                   "min_volume_mt", F.date_diff("expiration_date", as_of).alias("days_left")))
    return (with_guidance(due.join(year, ["customer_id", "product_id"], "left"), customers, guidance)
            .withColumn("volume_mt", F.coalesce("volume_mt", F.lit(0.0)))
            .withColumn("volume_vs_min_pct", safe_ratio(100 * F.col("volume_mt"), "min_volume_mt"))
            .withColumn("margin_pct", F.when(F.col("_revenue") > 0,
                                             safe_ratio(100 * F.col("margin"), "_revenue")))
            .withColumn("price_gap_pct", safe_ratio(
                100 * (F.col("avg_price") - F.col("target_price")), "target_price"))
            .select("term_id", "contract_id", "customer_id", "product_id", "expiration_date",
                    "days_left", "volume_mt", "volume_vs_min_pct", "margin", "margin_pct",
                    "avg_price", "target_price", "price_gap_pct"))


def price_volume_mix(margins: DataFrame, as_of: Column) -> DataFrame:
    """Why margin moved between the quarter so far and the same dates a year earlier.

    Products and regions sold in both periods split their change into price,
    cost, volume and mix; for the others all of it is the range effect. The
    five effects add up to the change in margin.
    """
    day, start = F.col("order_date"), F.trunc(as_of, "quarter")
    now = (day >= start) & (day <= as_of)
    before = (day >= F.add_months(start, -12)) & (day <= F.add_months(as_of, -12))

    def total(c: str, period: Column) -> Column:
        return F.coalesce(F.sum(F.when(period, F.col(c))), F.lit(0.0))

    sums = (in_period(margins, F.add_months(start, -12), as_of).filter(F.col("margin").isNotNull() & (now | before))
            .groupBy("product_id", "sales_region")
            .agg(*(total(c, period).alias(f"{name}{i}") for i, period in enumerate((before, now))
                   for name, c in (("q", "quantity_mt"), ("r", "net_revenue"), ("m", "margin")))))
    both = (F.col("q0") > 0) & (F.col("q1") > 0)
    growth = sums.filter(both).select(safe_ratio(F.sum("q1"), F.sum("q0"))).scalar()
    q0, q1, r0, r1, m0, m1 = (F.col(c) for c in ("q0", "q1", "r0", "r1", "m0", "m1"))

    def effect(e: Column, name: str) -> Column:
        return F.when(both, e).otherwise(F.lit(0.0)).alias(name)

    return (sums.withColumn("_g", growth)
            .select("product_id", "sales_region", m0.alias("base_margin"), m1.alias("current_margin"),
                    effect(r1 - q1 * safe_ratio(r0, q0), "price_effect"),
                    effect(q1 * safe_ratio(r0 - m0, q0) - (r1 - m1), "cost_effect"),
                    effect((F.col("_g") - 1) * m0, "volume_effect"),
                    effect((q1 - F.col("_g") * q0) * safe_ratio(m0, q0), "mix_effect"),
                    F.when(both, F.lit(0.0)).otherwise(m1 - m0).alias("range_effect")))


def carbon_trace(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Every order line with the newest batch of its product by the order's day and its carbon.

    Batches and order days of a product are put in one calendar, and the last
    batch is carried forward there; the lines themselves are only joined.
    """
    made = (runs.filter((F.col("actual_yield_mt") > 0) & F.col("carbon_footprint_kg").isNotNull()
                        & F.col("end_time").isNotNull())
            .select("product_id", F.to_date("end_time").alias("order_date"), "end_time", "run_id", "site_id",
                    (F.col("carbon_footprint_kg") / F.col("actual_yield_mt")).alias("kg_per_mt")))
    last = latest_per_key(made, ["product_id", "order_date"],
                          [F.col("end_time").desc(), F.col("run_id"), F.col("site_id"), F.col("kg_per_mt")])
    batch = F.struct("run_id", "site_id", "kg_per_mt")
    days = lines.select("product_id", "order_date").filter("order_date IS NOT NULL").distinct()
    calendar = (last.select("product_id", "order_date", batch.alias("_batch"), F.lit(0).alias("_asked"))
                .unionByName(days.withColumn("_asked", F.lit(1)), allowMissingColumns=True))
    w = (Window.partitionBy("product_id").orderBy("order_date", "_asked")
         .rowsBetween(Window.unboundedPreceding, 0))
    known = (calendar.withColumn("_batch", F.last("_batch", ignorenulls=True).over(w))
             .filter("_asked = 1").select("product_id", "order_date", "_batch"))
    return (lines.select("order_id", "order_line_id", "order_date", "customer_id", "product_id", "quantity_mt")
            .join(known, ["product_id", "order_date"], "left")
            .select("order_id", "order_line_id", "order_date", "customer_id", "product_id", "quantity_mt",
                    "_batch.run_id", "_batch.site_id", "_batch.kg_per_mt",
                    (F.col("quantity_mt") * F.col("_batch.kg_per_mt")).alias("carbon_kg"),
                    F.col("_batch").isNotNull().alias("is_traced")))


def traced_share(trace: DataFrame) -> DataFrame:
    """Percentage of order lines that were traced to a batch."""
    return trace.select((100 * F.avg(F.col("is_traced").cast("double"))).alias("traced_pct"))
