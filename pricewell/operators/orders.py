"""Clean sales order lines from the raw ERP extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.operators.relational import latest_per_key
from pricewell.session import shared_dir

SALES_ORDER_COLUMNS = [
    "order_id", "order_line_id", "order_date", "ship_date", "customer_id", "product_id",
    "site_id", "quantity_mt", "unit_price", "total_revenue", "discount_amount",
    "rebate_amount", "freight_cost", "net_revenue", "sales_region", "sales_channel",
    "contract_id", "order_status",
]

# Columns that order different rows of one line loaded at the same time.
TIEBREAK_COLUMNS = [
    "order_date", "ship_date", "customer_id", "product_id", "quantity_mt", "unit_price",
    "total_amount", "discount_pct", "rebate_amount", "freight_cost", "sales_region",
    "sales_channel", "customer_segment", "contract_id", "ship_from_site", "currency",
]

# Up to so many repeated lines are told apart by numbers of eight bytes that every task gets.
MOST_REPEATED = 2_000_000


def current_lines(raw: DataFrame) -> DataFrame:
    """One raw row per (order_id, order_line_id): the latest load wins.

    Exact repeated rows collapse into one. Different rows loaded at the same
    time are ordered by their business columns, so reruns pick the same row.
    The free-text columns (names, ship-to text, incoterms) take no part in
    the order, so a job that does not need them never reads them.
    """
    keys = ["order_id", "order_line_id"]
    rest = [F.col(c).desc_nulls_last() for c in TIEBREAK_COLUMNS]
    return latest_per_key(raw, keys, [F.col("load_timestamp").desc_nulls_last(), *rest])


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Sales order lines of a raw extract: each line's current row with derived columns.

    Most lines have one row, which is current. They are told from the others by
    a number made from their key, so only lines with several rows are shuffled
    and sorted. An extract that repeats too many lines to broadcast their
    numbers is compared as a whole.
    """
    shared_dir(raw.sparkSession)
    number = F.xxhash64("order_id", "order_line_id")
    repeated = raw.groupBy(number.alias("_line")).count().where("count > 1").select("_line").checkpoint()
    if repeated.count() > MOST_REPEATED:
        return with_net_revenue(current_lines(raw))
    repeated = F.broadcast(repeated)
    single = raw.join(repeated, number == F.col("_line"), "left_anti")
    several = raw.join(repeated, number == F.col("_line"), "left_semi")
    return with_net_revenue(single).unionByName(with_net_revenue(current_lines(several)))


def with_net_revenue(current: DataFrame) -> DataFrame:
    """Current raw lines as sales order lines, with discount and net revenue.

    Besides the sales order columns this keeps ``line_customer_segment`` and
    ``currency`` from the raw line for the demand history and for callers
    that need them; :data:`SALES_ORDER_COLUMNS` lists the table's own columns.
    """
    total = F.col("total_amount")
    discount = total * F.col("discount_pct") / 100
    return current.select(
        "order_id", "order_line_id", "order_date", "ship_date", "customer_id", "product_id",
        F.col("ship_from_site").alias("site_id"), "quantity_mt", "unit_price",
        total.alias("total_revenue"), discount.alias("discount_amount"), "rebate_amount",
        "freight_cost", (total - discount - F.col("rebate_amount")).alias("net_revenue"),
        F.upper(F.trim(F.col("sales_region"))).alias("sales_region"), "sales_channel",
        "contract_id", F.lit("COMPLETED").alias("order_status"),
        F.col("customer_segment").alias("line_customer_segment"), "currency",
    )


def sales_order_table(raw: DataFrame) -> DataFrame:
    return clean_order_lines(raw).select(*SALES_ORDER_COLUMNS)
