"""Validated loads of the reference tables and the row-count audit.

A reference row is rejected when its key is null or repeated (every copy of
a repeated key is rejected) or when a column its schema declares not-null
is null. Accepted rows are written unchanged per table, replacing earlier
output; rejects go to one quarantine table, partitioned by table, with the
reason and the row as JSON. Counts come from the written outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.functions.columns import first_match
from pricewell.sources import schemas
from pricewell.sources.tables import read_table

REFERENCE_TABLES = ("product_master", "customer_master", "plant_site", "feedstock_mapping",
                    "freight_lane", "contract_term")
AUDIT_TABLES = ("product_master", "customer_master", "plant_site", "feedstock_mapping",
                "freight_lane", "contract_term", "erp_order_line", "production_run",
                "market_price", "inventory_snapshot", "market_report", "plant_cost")

QUARANTINE_SCHEMA = "reject_reason string, row_json string, table_name string"


def apply_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Fill columns a load did not supply with their defaults (literals or Columns).

    Columns already present keep their values; ``F.current_date()`` and
    ``F.localtimestamp()`` serve as created-date and load-time defaults.
    """
    from pyspark.sql import Column
    missing = {k: (v if isinstance(v, Column) else F.lit(v)) for k, v in defaults.items()
               if k not in df.columns}
    return df.withColumns(missing) if missing else df


def tag_rejects(df: DataFrame, table: str) -> DataFrame:
    """Adds ``reject_reason`` (null for accepted rows).

    Repeated keys are found with a grouped count (partial aggregation, so a
    hot key costs one row per task) and marked through a join on the key.
    """
    key = schemas.key_column(table)
    dups = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
            .filter(F.col("_copies") > 1).select(key, F.lit(True).alias("_dup")))
    # Repeated keys are normally few: adaptive execution broadcasts them at
    # run time, and otherwise splits a key that holds many copies.
    tagged = df.join(dups, key, "left")
    rules = [(F.col(key).isNull(), "NULL_KEY"), (F.col("_dup").isNotNull(), "DUPLICATE_KEY")]
    rules += [(F.col(c).isNull(), f"NULL_{c.upper()}") for c in schemas.REQUIRED.get(table, [])]
    reason = first_match(rules, None)
    return tagged.withColumn("reject_reason", reason.cast("string")).select(
        *df.columns, "reject_reason")


def load_reference_tables(spark: SparkSession, base_dir: str, out_dir: str,
                          tables: Sequence[str] = REFERENCE_TABLES) -> DataFrame:
    """Validate and write each table; return rows read, accepted and rejected per table."""
    quarantine = f"{out_dir}/quarantine"
    for t in tables:
        # Accepted and rejected rows are written from the same tagging plan;
        # reference tables are small next to the facts, so reading one twice
        # costs less than staging a tagged copy.
        rows = tag_rejects(read_table(spark, base_dir, t), t)
        (rows.filter(F.col("reject_reason").isNull()).drop("reject_reason")
         .write.mode("overwrite").parquet(f"{out_dir}/accepted/{t}"))
        data_cols = [c for c in rows.columns if c != "reject_reason"]
        (rows.filter(F.col("reject_reason").isNotNull())
         .select("reject_reason", F.to_json(F.struct(*data_cols)).alias("row_json"))
         # A folder per table is replaced also where nothing is rejected now.
         .write.mode("overwrite").parquet(f"{quarantine}/table_name={t}"))
    counts = None
    for t in tables:
        accepted = spark.read.parquet(f"{out_dir}/accepted/{t}").select(
            F.lit(t).alias("table_name"), F.lit(1).alias("_ok"))
        rejected = (spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)
                    .filter(F.col("table_name") == t)
                    .select("table_name", F.lit(0).alias("_ok")))
        part = accepted.unionByName(rejected)
        counts = part if counts is None else counts.unionByName(part)
    names = spark.createDataFrame([(t,) for t in tables], "table_name string")
    agg = counts.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows_read"), F.sum("_ok").cast("bigint").alias("rows_accepted"))
    return (names.join(agg, "table_name", "left")
            .select("table_name", F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
                    F.coalesce("rows_accepted", F.lit(0)).cast("bigint").alias("rows_accepted"))
            .withColumn("rows_rejected", F.col("rows_read") - F.col("rows_accepted")))


def row_count_audit(spark: SparkSession, base_dir: str,
                    tables: Sequence[str] = AUDIT_TABLES) -> DataFrame:
    """Rows per table as stored, repeated rows included, in one result.

    Each count is an aggregate directly over its own scan with an empty
    read schema, so no column data is decoded.
    """
    parts = [read_table(spark, base_dir, t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), F.col("row_count").cast("bigint"))
             for t in tables]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.withColumn("has_data", F.col("row_count") > 0)


def _reference_sql(table: str) -> str:
    key = schemas.key_column(table)
    checks = [f"{key} IS NOT NULL", f"count(*) OVER (PARTITION BY {key}) = 1"]
    checks += [f"{c} IS NOT NULL" for c in schemas.REQUIRED.get(table, [])]
    return f"""SELECT '{table}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE ok) AS rows_accepted, count(*) FILTER (WHERE NOT ok) AS rows_rejected
FROM (SELECT {' AND '.join(checks)} AS ok FROM {table})"""


LOAD_REFERENCE_TABLES_SQL = "\nUNION ALL\n".join(_reference_sql(t) for t in REFERENCE_TABLES)

ROW_COUNT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) > 0 AS has_data FROM {t}"
    for t in AUDIT_TABLES)
