"""Order charges and freight lane rates from rate tables.

These rules price an order line from the customer's tier and region and
build lane rates from regional base rates; the rate tables themselves are
inputs (DataFrames), joined by broadcast since they hold one row per tier
or region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Discount percent by customer tier.
TIER_DISCOUNT_PCT = {"PLATINUM": 5.0, "GOLD": 3.0, "SILVER": 1.0, "BRONZE": 0.0}
# Transport modes: cost factor on the regional base rate and transit days.
MODES = (("TRUCK", 1.0, 3), ("RAIL", 0.7, 7), ("VESSEL", 0.5, 21))
# Freight per line is the regional base rate per this many tonnes.
FREIGHT_TONNES_PER_BASE = 20.0


def order_charges(lines: DataFrame, customers: DataFrame, region_rates: DataFrame) -> DataFrame:
    """Tier discount, freight and totals per line.

    ``region_rates`` has ``region`` and ``freight_base``. total = price x
    quantity; discount = total x tier percent / 100; freight = regional base
    x quantity / 20.
    """
    tiers = lines.sparkSession.createDataFrame(
        list(TIER_DISCOUNT_PCT.items()), "_tier string, tier_discount_pct double")
    cust = customers.select("customer_id", F.upper("customer_tier").alias("_tier"),
                            F.col("primary_region").alias("region"))
    j = (lines.join(cust, "customer_id", "left")
         .join(F.broadcast(tiers), "_tier", "left")
         .join(F.broadcast(region_rates.select("region", "freight_base")), "region", "left"))
    total = F.col("unit_price") * F.col("quantity_mt")
    pct = F.coalesce(F.col("tier_discount_pct"), F.lit(0.0))
    return j.select(
        *lines.columns, total.alias("total_amount"), pct.alias("discount_pct"),
        (total * pct / 100).alias("discount_amount"),
        (F.col("freight_base") * F.col("quantity_mt") / FREIGHT_TONNES_PER_BASE).alias("freight_cost"))


def lane_rates(sites: DataFrame, region_rates: DataFrame) -> DataFrame:
    """One lane per site, destination region and mode.

    Rate = destination base x mode factor; within the site's own region the
    rate and the transit days are halved (days rounded down). Sites and
    regions are both reference tables, so the pairs are few.
    """
    modes = F.array(*[F.struct(F.lit(m).alias("transport_mode"), F.lit(f).alias("_factor"),
                               F.lit(d).alias("_days")) for m, f, d in MODES])
    # The region rates (one row per region) travel as one packed scalar value
    # and are unpacked on every site row.
    packed = region_rates.agg(F.collect_list(F.struct(
        F.col("region").alias("destination_region"), "freight_base"))).scalar()
    pairs = sites.select("site_id", F.col("region").alias("_site_region"), F.inline(packed))
    local = F.col("_site_region") == F.col("destination_region")
    rate = F.col("freight_base") * F.col("_factor")
    return pairs.select("site_id", "destination_region", "_site_region", "freight_base",
                        F.inline(modes)).select(
        "site_id", "destination_region", "transport_mode",
        F.round(F.when(local, rate * 0.5).otherwise(rate), 2).alias("cost_per_mt"),
        F.when(local, F.floor(F.col("_days") * 0.5)).otherwise(F.col("_days"))
        .cast("bigint").alias("transit_days"))
