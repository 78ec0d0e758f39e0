"""Incremental refresh of the market index and the report search index.

Both jobs read their raw table as a Structured Streaming file source with
an explicit schema and process every micro-batch in ``foreachBatch``:

* Output goes to one folder per batch id (``batch_id=N``) written in
  overwrite mode, so a batch that is replayed after a failure replaces its
  own output and never adds rows twice. The checkpoint records which
  batches are done, so a restarted query resumes where it stopped.
* Run once (``availableNow``) from a scheduler, or with ``interval`` as a
  long-running query: "1 hour" keeps the search index within the hour,
  "15 minutes" the market index and costs within the feed target.
* The current table is read as the newest batch per key: for the market
  index the key is the series (a batch rewrites every series it touches),
  for the search index the report id.

A late or corrected price changes the statistics of the next 30
observations of its series, so the market job recomputes every touched
series from all raw rows kept so far rather than applying a watermark,
which would drop corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators import market as mk
from pricewell.operators import search as se
from pricewell.operators.relational import latest_per_key
from pricewell.sources import schemas


def _stream(spark: SparkSession, source_dir: str, table: str, pattern: str | None,
            max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schemas.schema(table))
    reader = reader.option("pathGlobFilter", pattern or f"{table}*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source_dir)


def _run(stream: DataFrame, handler, checkpoint: str, interval: str | None = None):
    """Process what is available and stop, or, with ``interval`` (such as
    "15 minutes"), keep running on that schedule and return the query."""
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if interval:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None


def newest_batch_rows(stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the greatest batch id per key (one aggregate, then a semi join)."""
    newest = stored.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return stored.join(newest, [*keys, "batch_id"], "left_semi")


# ------------------------------------------------------------------ prices


def ingest_market_feed(spark: SparkSession, source_dir: str, out_dir: str,
                       pattern: str | None = None, max_files: int | None = None,
                       reference_dir: str | None = None, interval: str | None = None):
    """Bring the market index under ``out_dir`` up to date with the price feed.

    With ``reference_dir`` (the folder of the product, site, mapping, run
    and lane tables) every batch also rewrites the cost-to-serve table from
    the refreshed index, so costs follow the feed within one batch.
    """
    raw_dir, index_dir = f"{out_dir}/raw", f"{out_dir}/index"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("index_code").isNotNull())
        if rows.isEmpty():
            return
        # Raw rows are kept per batch and series, so the history of the touched
        # series is read by partition pruning instead of scanning every series.
        (rows.write.mode("overwrite").partitionBy("index_code")
         .parquet(f"{raw_dir}/batch_id={batch_id}"))
        kept = spark.read.parquet(raw_dir).filter(F.col("batch_id") <= batch_id)
        series = kept.join(rows.select("index_code").distinct(), "index_code", "left_semi")
        series = series.drop("batch_id")
        index = mk.series_statistics(mk.corrected_prices(series)).select(*mk.MARKET_INDEX_COLUMNS)
        index.write.mode("overwrite").parquet(f"{index_dir}/batch_id={batch_id}")
        if reference_dir:
            current = read_market_index(spark, out_dir, upto=batch_id)
            cost_to_serve_from_index(spark, reference_dir, current).write.mode("overwrite") \
                .parquet(f"{out_dir}/cost_to_serve/batch_id={batch_id}")

    return _run(_stream(spark, source_dir, "market_price", pattern, max_files), handle,
                f"{out_dir}/_checkpoint", interval)


def read_market_index(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """The current market index: every series as of the last batch that touched it."""
    stored = spark.read.parquet(f"{out_dir}/index")
    if upto is not None:
        stored = stored.filter(F.col("batch_id") <= upto)
    return newest_batch_rows(stored, ["index_code"]).select(*mk.MARKET_INDEX_COLUMNS)


def cost_to_serve_from_index(spark: SparkSession, reference_dir: str, index: DataFrame) -> DataFrame:
    """Cost to serve priced at the latest value of each (already corrected) series."""
    from pricewell.operators.costing import cost_to_serve
    from pricewell.sources.tables import read_table
    prices = index.select("index_code", "price_date", "price_value",
                          F.lit(None).cast("timestamp_ntz").alias("load_timestamp"),
                          F.lit(0).cast("bigint").alias("record_id"))
    def r(name: str) -> DataFrame:
        return read_table(spark, reference_dir, name)

    return cost_to_serve(r("product_master"), r("plant_site"), r("feedstock_mapping"), prices,
                         r("production_run"), r("freight_lane"))


def read_cost_to_serve(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cost-to-serve table written by the newest batch."""
    stored = spark.read.parquet(f"{out_dir}/cost_to_serve")
    newest = stored.agg(F.max("batch_id")).scalar()
    return stored.filter(F.col("batch_id") == newest).drop("batch_id")


# ----------------------------------------------------------------- reports


def refresh_search_index(spark: SparkSession, source_dir: str, out_dir: str,
                         pattern: str | None = None, max_files: int | None = None,
                         interval: str | None = None):
    """Bring the chunk table and term postings under ``out_dir`` up to date."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A report sent twice in one batch keeps its latest load.
        latest = latest_per_key(batch, ["report_id"],
                                [F.col("load_timestamp").desc_nulls_last(),
                                 F.col("report_date").desc_nulls_last()])
        chunks_dir = f"{out_dir}/chunks/batch_id={batch_id}"
        se.report_chunks(latest).write.mode("overwrite").parquet(chunks_dir)
        chunks = spark.read.parquet(chunks_dir)
        se.postings(chunks).write.mode("overwrite").parquet(
            f"{out_dir}/postings/batch_id={batch_id}")

    return _run(_stream(spark, source_dir, "market_report", pattern, max_files), handle,
                f"{out_dir}/_checkpoint", interval)


def read_chunks(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current chunk table: each report as of its newest batch."""
    stored = spark.read.parquet(f"{out_dir}/chunks")
    return newest_batch_rows(stored, ["report_id"]).select(*se.CHUNK_COLUMNS)


def read_postings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Postings of the current chunks only (older copies of a report are skipped)."""
    stored = spark.read.parquet(f"{out_dir}/chunks").select("report_id", "batch_id")
    current = newest_batch_rows(stored, ["report_id"])
    return (spark.read.parquet(f"{out_dir}/postings")
            .join(current, ["report_id", "batch_id"], "left_semi")
            .select("report_id", "term", "tf"))
