"""Incremental refreshes: resume after a stop and equal the batch result."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pricewell.plans import stream_jobs
from pricewell.operators import search as se
from pricewell.sources.tables import read_table
from pricewell.streaming import refresh as rf
from tests.oracle import assert_same


def _split(src: str, dest: str, table: str, order: str, parts=(0.6, 0.9)) -> list[str]:
    """Cut a table into three files by ``order``; returns their paths (not yet in ``dest``)."""
    tbl = pq.read_table(src)
    tbl = tbl.take(pc.sort_indices(tbl, sort_keys=[(order, "ascending")]))
    cuts = [0, *[int(tbl.num_rows * p) for p in parts], tbl.num_rows]
    paths = []
    for i in range(3):
        path = os.path.join(dest, f"{table}_part{i}.parquet")
        pq.write_table(tbl.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        paths.append(path)
    return paths


def test_search_index_replaces_republished_report(spark, sf_mid, tmp_path):
    source, out = tmp_path / "source", tmp_path / "out"
    source.mkdir()
    reports = pq.read_table(os.path.join(sf_mid, "market_report.parquet"))
    pq.write_table(reports, source / "market_report_a.parquet")
    rf.refresh_search_index(spark, str(source), str(out))
    # The same report id arrives again with new text (made up for the test).
    again = reports.slice(0, 1)
    i = again.schema.get_field_index("report_content")
    again = again.set_column(i, "report_content",
                             pa.array(["Revised outlook: ethylene margins recovered."]))
    j = again.schema.get_field_index("load_timestamp")
    again = again.set_column(j, again.schema.field(j),
                             pa.array([pd.Timestamp("2030-01-01")], type=again.schema.field(j).type))
    pq.write_table(again, source / "market_report_b.parquet")
    rf.refresh_search_index(spark, str(source), str(out))
    chunks = rf.read_chunks(spark, str(out)).toPandas()
    assert len(chunks) == reports.num_rows
    rid = int(again.column("report_id")[0].as_py())
    assert chunks.set_index("report_id").loc[rid, "chunk_text"].endswith("margins recovered.")
    post = rf.read_postings(spark, str(out)).toPandas()
    assert "recovered" in set(post[post.report_id == rid].term)
    expected = se.postings(spark.createDataFrame(chunks)).toPandas()
    assert_same(post, expected, keys=["report_id", "term"])


def test_search_index_runs_as_a_scheduled_query(spark, sf_mid, tmp_path):
    source, out = tmp_path / "source", tmp_path / "out"
    source.mkdir()
    pq.write_table(pq.read_table(os.path.join(sf_mid, "market_report.parquet")),
                   source / "market_report_a.parquet")
    query = rf.refresh_search_index(spark, str(source), str(out), interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert rf.read_chunks(spark, str(out)).count() == pq.read_metadata(
        source / "market_report_a.parquet").num_rows


def _in_parts(src: str, dest, tables: list[str]) -> str:
    """A copy of the tables in which some are folders of two files."""
    for name in os.listdir(src):
        if name.removesuffix(".parquet") not in tables:
            os.symlink(os.path.join(src, name), dest / name)
            continue
        rows = pq.read_table(os.path.join(src, name))
        (dest / name).mkdir()
        pq.write_table(rows.slice(0, 50), dest / name / "part-0.parquet")
        pq.write_table(rows.slice(50), dest / name / "part-1.parquet")
    return str(dest)


def test_market_feed_reads_a_table_of_several_files(spark, sf_mid, tmp_path):
    made = stream_jobs.ingest_market_feed(spark, _in_parts(sf_mid, tmp_path, ["market_price"]))
    expected = stream_jobs.ingest_market_feed(spark, sf_mid)
    assert_same(made.toPandas(), expected.toPandas(), keys=["index_code", "price_date"])


def test_search_index_reads_a_table_of_several_files(spark, sf_mid, tmp_path):
    made = stream_jobs.refresh_search_index(spark, _in_parts(sf_mid, tmp_path, ["market_report"]))
    expected = stream_jobs.refresh_search_index(spark, sf_mid)
    assert_same(made.toPandas(), expected.toPandas(), keys=["report_id"])
