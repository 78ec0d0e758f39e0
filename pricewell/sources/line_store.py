"""Order lines kept by month, into which later extracts are merged.

The store has the current raw row of every order line, one folder per month
and merge. A merge writes only the months that its extract changes, into new
folders, and then a new list of the folders that make up the table. Readers
that started before go on with the old ones. One merge may run at a time.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators.orders import current_lines
from pricewell.session import shared_dir
from pricewell.sources.schemas import DDL

KEYS = ["order_id", "order_line_id"]
COUNTS = ["lines_before", "inserted", "removed", "updated"]


def _folders(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Number of the newest merge and the folder of every month after it."""
    merges = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/merges")
    if not merges.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(merges):
        return 0, {}
    lists = spark.read.schema("order_month date, folder string, merge int").parquet(f"{path}/merges")
    newest = lists.where(F.col("merge") == lists.select(F.max("merge")).scalar()).collect()
    return newest[0].merge, {r.order_month: r.folder for r in newest if r.folder}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The stored lines with their ``order_month``; a filter on it reads only those months."""
    schema = f"{DDL['erp_order_line']}, order_month date"
    folders = _folders(spark, path)[1]
    if not folders:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(f"{schema}, written string").option("basePath", f"{path}/lines")
            .parquet(*folders.values()).drop("written"))


def _of_months(lines: DataFrame, months: list) -> DataFrame:
    month = F.col("order_month")
    return lines.where(month.isin([m for m in months if m]) | (month.isNull() if None in months else F.lit(False)))


def merge_lines(spark: SparkSession, path: str, extract: DataFrame) -> DataFrame:
    """Bring an extract of raw order lines into the store at ``path``, which may be new.

    Of a line's stored and new rows the latest load wins, as in a full load, so
    merging an extract again changes nothing. Returns one row per month that held
    lines before or after: ``month_start``, ``lines_before``, ``inserted`` (lines
    that are new there), ``removed`` (lines that moved to another month),
    ``updated`` (other lines of the extract), ``lines_after``, ``is_rewritten``.
    """
    shared_dir(spark)
    number, folders = _folders(spark, path)
    before = read_lines(spark, path)
    keys = extract.select(*KEYS).distinct()
    # Where the extract's lines are now; only these months' other columns are read.
    old = before.select(*KEYS, F.col("order_month").alias("old"), F.lit(True).alias("known")).join(keys, KEYS, "left_semi").checkpoint()
    stored = _of_months(before, [r.old for r in old.select("old").distinct().collect()]).join(keys, KEYS, "left_semi")
    merged = (current_lines(stored.drop("order_month").unionByName(extract.select(*stored.drop("order_month").columns)))
              .withColumn("order_month", F.trunc("order_date", "month")).checkpoint())

    known, stays = F.col("known").isNotNull(), F.col("old").eqNullSafe(F.col("order_month"))
    added = merged.join(old, KEYS, "left").groupBy(F.col("order_month").alias("month_start")).agg(
        F.lit(0).alias("lines_before"), F.count_if(~(known & stays)).alias("inserted"), F.lit(0).alias("removed"),
        F.count_if(known & stays).alias("updated"))
    gone = old.join(merged.select(*KEYS, "order_month"), KEYS).where(~stays).groupBy("old").agg(
        F.lit(0).alias("lines_before"), F.lit(0).alias("inserted"), F.count("*").alias("removed"), F.lit(0).alias("updated"))
    sizes = before.groupBy("order_month").agg(F.count("*").alias("lines_before"), *[F.lit(0).alias(c) for c in COUNTS[1:]])
    counts = (sizes.union(added).union(gone).toDF("month_start", *COUNTS).groupBy("month_start")
              .agg(*[F.sum(c).alias(c) for c in COUNTS])
              .withColumn("lines_after", F.expr("lines_before + inserted - removed"))
              .withColumn("is_rewritten", F.expr("inserted + removed + updated > 0")).checkpoint())

    # One row per month.
    changed = {r.month_start: r.lines_after for r in counts.where("is_rewritten").collect()}
    if changed:
        out = f"{path}/lines/written={uuid4().hex[:12]}"
        (_of_months(before, list(changed)).join(keys, KEYS, "left_anti").unionByName(merged)
         .hint("rebalance", "order_month").write.partitionBy("order_month").parquet(out))
        folders |= {m: f"{out}/order_month={m or '__HIVE_DEFAULT_PARTITION__'}" if lines else None for m, lines in changed.items()}
        (spark.createDataFrame(list(folders.items()), "order_month date, folder string").coalesce(1)
         .write.parquet(f"{path}/merges/merge={number + 1}"))
    return counts
