"""Named jobs that run the incremental refreshes once over the input folder.

Each run uses a new folder under the shared folder for its output and
checkpoint, processes everything available (``availableNow``) and returns
the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators import search as se
from pricewell.session import run_folder
from pricewell.sources.tables import stream_path
from pricewell.streaming import refresh as rf


def ingest_market_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_folder(spark, "market_index")
    rf.ingest_market_feed(spark, stream_path(base_dir, "market_price"), out, pattern="*",
                          reference_dir=base_dir)
    return rf.read_market_index(spark, out)


def refresh_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_folder(spark, "search_index")
    rf.refresh_search_index(spark, stream_path(base_dir, "market_report"), out, pattern="*")
    return rf.read_chunks(spark, out)


def search_indexed_reports(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Keyword search over the streamed index, using its stored postings."""
    out = run_folder(spark, "search_index")
    rf.refresh_search_index(spark, stream_path(base_dir, "market_report"), out, pattern="*")
    chunks = rf.read_chunks(spark, out)
    index = se.search_index(chunks, rf.read_postings(spark, out))
    return (se.search(index, chunks, se.chemical_requests(chunks), k)
            .select(F.col("request").alias("query"), "rank", "report_id", "score", "snippet"))
