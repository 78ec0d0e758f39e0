"""Contract terms on order lines: which term applies and the price it implies.

The terms of a customer and product become one row before they meet the order
lines, so every line is joined once and never multiplied by its terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.columns import first_match
from pricewell.operators.relational import numbered

LOOKUP_COLUMNS = ["order_id", "order_line_id", "term_id", "contract_id", "contract_type",
                  "floor_price", "ceiling_price", "pricing_basis"]

TERM_COLUMNS = ["term_id", "contract_id", "contract_type", "effective_date", "floor_price",
                "ceiling_price", "fixed_price", "base_index_code", "index_adjustment",
                "volume_tier_1_mt", "volume_tier_1_discount", "volume_tier_2_mt",
                "volume_tier_2_discount"]


def terms_by_deal(terms: DataFrame) -> DataFrame:
    """The ACTIVE terms of each customer and product as one array, by expiration date.

    Of the terms valid on a day, the one with the latest effective date applies,
    then the greatest term id. A term that ends no later than a better one never
    applies and is left out, so the first term of the array that is still valid
    on a day is the one that applies.
    """
    deal = ["customer_id", "product_id"]
    end = F.struct(F.col("expiration_date").isNull().alias("open"), F.col("expiration_date").alias("day"))
    better = (Window.partitionBy(*deal).orderBy(F.col("effective_date").desc_nulls_last(), F.col("term_id").desc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    useful = (terms.filter(F.col("contract_status") == "ACTIVE").withColumn("_end", end)
              .withColumn("_longest", F.max("_end").over(better))
              .filter(F.col("_longest").isNull() | (F.col("_end") > F.col("_longest"))))
    return useful.groupBy(*deal).agg(F.array_sort(F.collect_list(F.struct("_end", *TERM_COLUMNS))).alias("_terms"))


def active_terms(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Every line with its chosen ACTIVE, unexpired term (or nulls for spot pricing).

    The effective date is not checked. The latest effective date wins, then
    the greatest term id.
    """
    lines = lines.drop(*[c for c in TERM_COLUMNS if c in lines.columns])
    valid = F.filter("_terms", lambda t: t["_end"]["open"] | (t["_end"]["day"] >= F.col("order_date")))
    return (lines.join(terms_by_deal(terms), ["customer_id", "product_id"], "left")
            .withColumn("_term", F.get(valid, F.lit(0)))
            .select(*lines.columns, *[F.col(f"_term.{c}").alias(c) for c in TERM_COLUMNS])
            .withColumn("pricing_basis", F.when(F.col("term_id").isNotNull(), F.lit("CONTRACT"))
                        .otherwise(F.lit("SPOT"))))


def active_contract_lookup(lines: DataFrame, terms: DataFrame) -> DataFrame:
    return active_terms(lines, terms).select(*LOOKUP_COLUMNS)


def index_price_asof(keys: DataFrame, corrected: DataFrame) -> DataFrame:
    """Corrected index price on the latest price date on or before each key date.

    ``keys`` holds distinct (index_code, key_date) pairs. Key rows are stacked
    with the price rows of the same codes, and the last non-null price in date
    order is carried forward within each code; only the key rows are kept.
    Partitioned by index code, so each series is sorted in its own task.
    """
    k = keys.select("index_code", F.col("key_date").alias("d"),
                    F.lit(None).cast("double").alias("price"), F.lit(1).alias("is_key"))
    codes = keys.select("index_code").distinct()
    p = (corrected.join(F.broadcast(codes), "index_code", "left_semi")
         .select("index_code", F.col("price_date").alias("d"),
                 F.col("price_value").alias("price"), F.lit(0).alias("is_key")))
    w = (Window.partitionBy("index_code").orderBy("d", "is_key")
         .rowsBetween(Window.unboundedPreceding, 0))
    return (k.unionByName(p)
            .withColumn("asof_price", F.last("price", ignorenulls=True).over(w))
            .filter(F.col("is_key") == 1)
            .select("index_code", F.col("d").alias("key_date"), "asof_price"))


def cumulative_contract_volume(lines: DataFrame) -> DataFrame:
    """Running quantity of a customer and product in a contract.

    For each line it counts from the effective date of the line's own term,
    over all terms of the contract, in the order of (order_date, order_id,
    order_line_id). The sum is split in two so no single task holds all lines
    of a large contract: daily totals are summed over earlier days (one small
    row per term start and day), and the running sum within a day is a window
    over that day only.
    """
    deal = ["customer_id", "product_id", "_contract"]
    lines = lines.withColumn("_contract", F.coalesce("contract_id", F.lit("")))
    daily = lines.groupBy(*deal, "order_date").agg(F.sum("quantity_mt").alias("_day_q"))
    starts = lines.select(*deal, "effective_date").distinct()
    earlier = (Window.partitionBy(*deal, "effective_date").orderBy("order_date")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = (daily.join(starts, deal).filter(F.col("order_date") >= F.col("effective_date"))
              .select(*deal, "effective_date", "order_date",
                      F.sum("_day_q").over(earlier).alias("_prior")))
    within = Window.partitionBy(*deal, "order_date").orderBy("order_id", "order_line_id")
    today = F.when(F.col("order_date") >= F.col("effective_date"), F.col("_today"))
    return (lines.withColumn("_today", F.sum("quantity_mt").over(within))
            .join(before, [*deal, "effective_date", "order_date"], "left")
            .withColumn("cumulative_mt", F.coalesce("_prior", F.lit(0.0)) + F.coalesce(today, F.lit(0.0)))
            .drop("_contract", "_prior", "_today"))


def priced_contract_lines(lines: DataFrame, terms: DataFrame, corrected: DataFrame) -> DataFrame:
    """Contracted lines with the contract price they should have carried."""
    chosen = active_terms(lines, terms).filter(F.col("pricing_basis") == "CONTRACT")
    keys = (chosen.filter(F.col("contract_type") == "INDEX_LINKED")
            .select(F.col("base_index_code").alias("index_code"),
                    F.col("order_date").alias("key_date"))
            .filter(F.col("index_code").isNotNull()).distinct())
    asof = index_price_asof(keys, corrected).withColumnRenamed("index_code", "base_index_code") \
        .withColumnRenamed("key_date", "order_date")
    priced = chosen.join(asof, ["base_index_code", "order_date"], "left")
    base = first_match([(F.col("contract_type") == "FIXED", F.col("fixed_price")),
                        (F.col("contract_type") == "INDEX_LINKED",
                         F.col("asof_price") + F.col("index_adjustment"))], None)
    floor, ceil = F.col("floor_price"), F.col("ceiling_price")
    clamped = F.when(floor.isNotNull() & (F.col("_base") < floor), floor).otherwise(F.col("_base"))
    clamped = F.when(ceil.isNotNull() & (clamped > ceil), ceil).otherwise(clamped)
    cum = F.col("cumulative_mt")
    discount = first_match([(cum >= F.col("volume_tier_2_mt"), F.col("volume_tier_2_discount")),
                            (cum >= F.col("volume_tier_1_mt"), F.col("volume_tier_1_discount"))],
                           0.0)
    return (cumulative_contract_volume(priced.withColumn("_base", base))
            .withColumn("tier_discount_pct", discount.cast("double"))
            .withColumn("contract_price", clamped * (1 - F.col("tier_discount_pct") / 100))
            .withColumn("price_gap", F.col("unit_price") - F.col("contract_price")))


def contract_price_check(lines: DataFrame, terms: DataFrame, corrected: DataFrame) -> DataFrame:
    return priced_contract_lines(lines, terms, corrected).select(
        "order_id", "order_line_id", "term_id", "unit_price", "contract_price",
        "tier_discount_pct", "price_gap")


def contract_leakage(priced: DataFrame) -> DataFrame:
    """Revenue lost per customer and contract where lines were invoiced below contract price.

    One row per customer and contract with contracted lines, ranked by the
    lost amount (largest first; ties by customer and contract).
    """
    below = F.col("unit_price") < F.col("contract_price")
    lost = (F.col("contract_price") - F.col("unit_price")) * F.col("quantity_mt")
    agg = priced.groupBy("customer_id", "contract_id").agg(
        F.count(F.lit(1)).alias("lines_checked"),
        F.count_if(below).cast("bigint").alias("lines_below_contract"),
        F.sum("quantity_mt").alias("contracted_volume"),
        F.coalesce(F.sum(F.when(below, lost)), F.lit(0.0)).alias("leaked_revenue"))
    return numbered(agg, [F.col("leaked_revenue").desc(), "customer_id", "contract_id"], "leakage_rank")
