"""Inventory health at the latest snapshot, and the production and cost rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import first_match, month_start, safe_ratio

# Planning policy, in days of demand.
REORDER_DAYS = 14
SAFETY_DAYS = 7
EXCESS_DAYS = 60
# Weeks whose mean demand a forecast change is applied to.
BASE_WEEKS = 12
# Storage cost per tonne and day.
STORAGE_COST_PER_MT_DAY = 0.5

HEALTH_COLUMNS = [
    "snapshot_date", "storage_location", "product_id", "site_id", "quantity_mt",
    "available_mt", "days_of_supply", "reorder_point_mt", "safety_stock_mt", "inventory_value",
    "storage_exposure", "stock_status", "age_status", "quality_status",
]

# Columns that identify a posting apart from its id: a row posted twice
# under two ids agrees on all of them.
_POSTING = ["snapshot_date", "storage_location", "product_id", "site_id", "quantity_mt",
            "quantity_allocated_mt", "daily_demand_mt", "inventory_age_days", "quality_status"]


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows at the table-wide latest snapshot date, double postings collapsed.

    The date filter is a scalar subquery, so the Parquet scan can skip row
    groups of older snapshots by their date statistics.
    """
    latest = snapshots.select(F.max("snapshot_date")).scalar()
    return snapshots.filter(F.col("snapshot_date") == latest).select(*_POSTING).distinct()


def inventory_health(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    snap = latest_snapshot(snapshots)
    cost = products.select("product_id", "standard_cost_per_mt")
    demand = F.col("daily_demand_mt")
    avail = F.col("quantity_mt") - F.coalesce(F.col("quantity_allocated_mt"), F.lit(0.0))
    dos = F.col("days_of_supply")
    age = F.col("inventory_age_days")
    return (snap.join(cost, "product_id", "left")
            .withColumn("available_mt", avail)
            .withColumn("days_of_supply", F.when(demand != 0, F.col("available_mt") / demand))
            .withColumn("reorder_point_mt", REORDER_DAYS * demand)
            .withColumn("safety_stock_mt", SAFETY_DAYS * demand)
            .withColumn("inventory_value", F.col("quantity_mt") * F.col("standard_cost_per_mt"))
            .withColumn("storage_exposure", STORAGE_COST_PER_MT_DAY * F.col("available_mt") * dos)
            .withColumn("stock_status", first_match([
                (F.col("available_mt") <= F.col("safety_stock_mt"), "CRITICAL"),
                (F.col("available_mt") <= F.col("reorder_point_mt"), "LOW"),
                (dos > EXCESS_DAYS, "EXCESS")], "HEALTHY"))
            .withColumn("age_status", first_match([(age > 90, "AGED"), (age > 60, "MATURING")],
                                                  "FRESH"))
            .select(*HEALTH_COLUMNS))


def inventory_metrics(health: DataFrame) -> DataFrame:
    return health.groupBy("site_id").agg(
        F.sum("inventory_value").alias("total_inventory_value"),
        F.avg("days_of_supply").alias("avg_days_of_supply"),
        F.count_if(F.col("stock_status") == "CRITICAL").cast("bigint").alias("critical_count"),
        F.count(F.lit(1)).alias("location_count"))


def inventory_at_risk(health: DataFrame, k: int = 10) -> DataFrame:
    """The k critical or low positions with the fewest days of supply.

    ``row_number() <= k`` over a global order is planned as a partial top-k
    in every task, so only k rows per task reach the final sort.
    """
    w = Window.orderBy(F.col("days_of_supply").asc_nulls_last(), "storage_location",
                       "product_id")
    return (health.filter(F.col("stock_status").isin("CRITICAL", "LOW"))
            .withColumn("risk_rank", F.row_number().over(w))
            .filter(F.col("risk_rank") <= k)
            .select("risk_rank", "storage_location", "product_id", "site_id", "stock_status",
                    "days_of_supply", "available_mt"))


def inventory_positioning(correlation: DataFrame, demand: DataFrame, driver: DataFrame,
                          health: DataFrame, sites: DataFrame) -> DataFrame:
    """Stock to build per product and region before the demand that the driver's price signals.

    ``correlation`` tells how many weeks demand follows the driver and by how
    much; pairs whose best lag is not significant are left out. The driver's
    change over that many weeks up to the newest week of ``demand`` gives the
    change to expect, on top of the mean of the ``BASE_WEEKS`` weeks before it.
    What the region's sites have available is taken off.
    """
    pair = ["product_id", "sales_region"]
    newest = demand.select(F.max("week_start")).scalar()
    signals = (correlation.filter(F.col("is_best_lag") & F.col("is_significant") & F.col("sales_region").isNotNull())
               .select(*pair, "lag_weeks", "demand_change_pct_10", newest.alias("_now"))
               .withColumn("_then", F.date_sub("_now", 7 * F.col("lag_weeks"))))
    base = (demand.filter((F.col("week_start") < newest) & (F.col("week_start") >= F.date_sub(newest, 7 * BASE_WEEKS)))
            .groupBy(*pair).agg((F.sum("demand") / BASE_WEEKS).alias("_base")))
    regions = sites.select("site_id", F.col("region").alias("sales_region")).distinct()
    stock = health.join(regions, "site_id").groupBy(*pair).agg(F.sum("available_mt").alias("_available"))
    change, expected = F.col("expected_change_pct"), F.col("expected_weekly_mt")
    return (signals.join(driver.select(F.col("week_start").alias("_now"), F.col("driver").alias("_price")), "_now", "left")
            .join(driver.select(F.col("week_start").alias("_then"), F.col("driver").alias("_before")), "_then", "left")
            .join(base, pair, "left").join(stock, pair, "left")
            .withColumn("driver_change_pct", F.try_divide(100 * (F.col("_price") - F.col("_before")), F.col("_before")))
            .withColumn("expected_change_pct", F.col("demand_change_pct_10") / 10 * F.col("driver_change_pct"))
            .withColumn("base_weekly_mt", F.coalesce("_base", F.lit(0.0)))
            .withColumn("expected_weekly_mt", F.when(change.isNotNull(), F.greatest(
                F.col("base_weekly_mt") * (1 + change / 100), F.lit(0.0))))
            .withColumn("available_mt", F.coalesce("_available", F.lit(0.0)))
            .withColumn("build_mt", F.when(expected.isNotNull(), F.greatest(
                expected * F.col("lag_weeks") - F.col("available_mt"), F.lit(0.0))))
            .select(*pair, "lag_weeks", "driver_change_pct", "expected_change_pct", "base_weekly_mt",
                    "expected_weekly_mt", "available_mt", "build_mt"))


def run_costs(runs: DataFrame) -> DataFrame:
    variable = F.col("feedstock_cost") + F.col("energy_cost")
    fixed = F.col("labor_cost") + F.col("overhead_cost")
    return runs.select(
        "run_id", "site_id", "product_id", "end_time",
        variable.alias("variable_cost"), fixed.alias("fixed_cost"),
        safe_ratio(variable + fixed, F.col("actual_yield_mt")).alias("cost_per_mt"),
        safe_ratio(100 * F.col("actual_yield_mt"), F.col("planned_quantity_mt")).alias("yield_pct"))


def carbon_intensity(runs: DataFrame) -> DataFrame:
    return (runs.filter(F.col("carbon_footprint_kg").isNotNull() & (F.col("actual_yield_mt") > 0))
            .groupBy("site_id", "product_id", month_start("start_time").alias("month_start"))
            .agg(F.sum("carbon_footprint_kg").alias("total_carbon_kg"),
                 F.sum("actual_yield_mt").alias("total_yield_mt"),
                 F.count(F.lit(1)).alias("run_count"))
            .withColumn("kg_per_mt", safe_ratio("total_carbon_kg", "total_yield_mt"))
            .select("site_id", "product_id", "month_start", "total_carbon_kg", "total_yield_mt",
                    "kg_per_mt", "run_count"))


def plant_cost_rollup(costs: DataFrame) -> DataFrame:
    t = F.col("cost_type")
    amt = F.col("cost_amount")
    agg = costs.groupBy("plant_id", "product_id", month_start("cost_date").alias("month_start")).agg(
        F.coalesce(F.sum(F.when(t == "FIXED", amt)), F.lit(0.0)).alias("fixed_cost"),
        F.coalesce(F.sum(F.when(t == "VARIABLE", amt)), F.lit(0.0)).alias("variable_cost"),
        F.sum("production_volume_mt").alias("volume_mt"))
    return agg.select(
        "plant_id", "product_id", "month_start", "fixed_cost", "variable_cost", "volume_mt",
        safe_ratio("fixed_cost", "volume_mt").alias("fixed_per_mt"),
        safe_ratio("variable_cost", "volume_mt").alias("variable_per_mt"))


def site_capacity_utilization(runs: DataFrame, sites: DataFrame) -> DataFrame:
    """Produced tonnes per site and month (by run start) against a twelfth of yearly capacity."""
    produced = runs.groupBy("site_id", month_start("start_time").alias("month_start")).agg(
        F.count(F.lit(1)).alias("run_count"), F.sum("actual_yield_mt").alias("produced_mt"))
    # Sites are a fixed reference table.
    cap = sites.select("site_id", "capacity_mt_year", "utilization_target_pct")
    util = safe_ratio(100 * F.col("produced_mt"), F.col("capacity_mt"))
    return (produced.join(cap, "site_id", "left")
            .withColumn("capacity_mt", F.col("capacity_mt_year") / 12)
            .select("site_id", "month_start", "run_count", "produced_mt", "capacity_mt",
                    util.alias("utilization_pct"), "utilization_target_pct",
                    (util - F.col("utilization_target_pct")).alias("gap_to_target_pct")))
