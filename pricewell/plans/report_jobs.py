"""Named jobs over market reports and stored vectors: listings, coverage and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.operators import search as se
from pricewell.operators import vectors as ve
from pricewell.plans.base import kept, tables
from pricewell.sources.tables import Tables


def report_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the streamed search chunk table."""
    return se.report_chunks(tables(spark, base_dir).market_report)


REPORT_CHUNKS_CTE = """
chunks AS (
  SELECT report_id, 1 AS chunk_index,
         concat_ws(chr(10), report_title, 'Source: ' || report_source,
                   'Date: ' || CAST(report_date AS VARCHAR), 'Region: ' || region,
                   'Chemical: ' || chemical_name, 'Summary: ' || report_summary,
                   report_content) AS chunk_text,
         trim(chemical_name) AS chemical_name, region, report_date, report_type, report_source
  FROM market_report)
"""

REPORT_CHUNKS_SQL = "WITH " + REPORT_CHUNKS_CTE.strip() + "\nSELECT * FROM chunks"


def search_index(t: Tables) -> DataFrame:
    """The search index of all reports, which every search reads."""
    def build() -> DataFrame:
        chunks = se.report_chunks(t.market_report)
        return se.search_index(chunks, se.postings(chunks))
    return kept(t, "report-index-v1", ["market_report"], build)


def search_reports(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Each distinct chemical searched by name within its own reports; top k per query."""
    t = tables(spark, base_dir)
    chunks = se.report_chunks(t.market_report)
    return (se.search(search_index(t), chunks, se.chemical_requests(chunks), k)
            .select(F.col("request").alias("query"), "rank", "report_id", "score", "snippet"))


SEARCH_REPORTS_SQL = "WITH " + REPORT_CHUNKS_CTE.strip() + r""",
tok AS (SELECT report_id, unnest(regexp_extract_all(lower(chunk_text), '[\p{L}\p{N}]+')) AS term
        FROM chunks),
post AS (SELECT report_id, term, count(*) AS tf FROM tok GROUP BY report_id, term),
lens AS (SELECT report_id, len(regexp_extract_all(lower(chunk_text), '[\p{L}\p{N}]+')) AS dl
         FROM chunks),
stats AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM lens),
dfreq AS (SELECT term, count(*) AS df FROM post GROUP BY term),
q AS (SELECT DISTINCT upper(trim(chemical_name)) AS query FROM chunks
      WHERE chemical_name IS NOT NULL),
qt AS (SELECT DISTINCT query, unnest(regexp_extract_all(lower(query), '[\p{L}\p{N}]+')) AS term
       FROM q),
scored AS (
  SELECT qt.query, p.report_id,
         sum(ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * p.tf * (1.2 + 1)
             / (p.tf + 1.2 * (1 - 0.75 + 0.75 * l.dl / s.avgdl))) AS score
  FROM qt JOIN post p ON p.term = qt.term JOIN dfreq d ON d.term = qt.term
  JOIN chunks c ON c.report_id = p.report_id JOIN lens l ON l.report_id = p.report_id
  CROSS JOIN stats s
  WHERE upper(c.chemical_name) = qt.query
  GROUP BY qt.query, p.report_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, report_id) AS rank
  FROM scored WHERE score > 0)
SELECT r.query, CAST(r.rank AS INTEGER) AS rank, r.report_id, r.score,
       CASE WHEN length(c.chunk_text) > 500 THEN substr(c.chunk_text, 1, 500) || '...'
            ELSE c.chunk_text END AS snippet
FROM ranked r JOIN chunks c ON c.report_id = r.report_id
WHERE r.rank <= 10
"""


def supply_briefing(spark: SparkSession, base_dir: str, text: str = "supply constraints", k: int = 10) -> DataFrame:
    """What reports say about supply constraints, for each chemical and region month by month."""
    t = tables(spark, base_dir)
    chunks = se.report_chunks(t.market_report)
    return (se.search(search_index(t), chunks, se.monthly_requests(chunks, text), k)
            .select("request.*", "rank", "report_id", "report_date", "score", "snippet"))


SUPPLY_BRIEFING_SQL = "WITH " + REPORT_CHUNKS_CTE.strip() + r""",
tok AS (SELECT report_id, unnest(regexp_extract_all(lower(chunk_text), '[\p{L}\p{N}]+')) AS term FROM chunks),
post AS (SELECT report_id, term, count(*) AS tf FROM tok GROUP BY report_id, term),
lens AS (SELECT c.report_id, coalesce(sum(p.tf), 0) AS dl FROM chunks c LEFT JOIN post p USING (report_id) GROUP BY c.report_id),
stats AS (SELECT count(*) AS n, avg(dl) AS mean_length FROM lens),
dfreq AS (SELECT term, count(*) AS df FROM post GROUP BY term),
scored AS (
  SELECT upper(trim(c.chemical_name)) AS chemical, upper(trim(c.region)) AS region,
         CAST(date_trunc('month', c.report_date) AS DATE) AS month_start, c.report_id, c.report_date, c.chunk_text,
         sum(ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * p.tf * 2.2
             / (p.tf + 1.2 * (0.25 + 0.75 * l.dl / s.mean_length))) AS score
  FROM chunks c JOIN post p USING (report_id) JOIN lens l USING (report_id) JOIN dfreq d USING (term) CROSS JOIN stats s
  WHERE p.term IN ('supply', 'constraints') AND c.chemical_name IS NOT NULL AND c.region IS NOT NULL
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY chemical, region, month_start ORDER BY score DESC, report_id) AS rank
  FROM scored WHERE score > 0)
SELECT chemical, region, month_start, CAST(rank AS INTEGER) AS rank, report_id, report_date, score,
       CASE WHEN length(chunk_text) > 500 THEN substr(chunk_text, 1, 500) || '...' ELSE chunk_text END AS snippet
FROM ranked WHERE rank <= 10
"""


def vector_search(spark: SparkSession, base_dir: str, n_queries: int = 20,
                  k: int = 10) -> DataFrame:
    """The first stored vectors (by id) search all others."""
    vectors = tables(spark, base_dir).embeddings
    return ve.vector_search(vectors, ve.first_vectors(vectors, n_queries), k)


VECTOR_SEARCH_SQL = """
WITH v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings),
q AS (SELECT vec_id AS query_id, e FROM v ORDER BY vec_id LIMIT 20),
s AS (
  SELECT q.query_id, v.vec_id,
         list_dot_product(q.e, v.e)
           / (sqrt(list_dot_product(q.e, q.e)) * sqrt(list_dot_product(v.e, v.e))) AS cosine
  FROM q CROSS JOIN v
  WHERE v.vec_id <> q.query_id AND list_dot_product(v.e, v.e) > 0
    AND list_dot_product(q.e, q.e) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC, vec_id) AS rank
      FROM s)
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, cosine FROM r WHERE rank <= 10
"""


def filtered_vector_search(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k nearest neighbours of every stored vector among those that carry its label."""
    return (ve.nearest_neighbours(tables(spark, base_dir).embeddings, within="label", k=k)
            .select("query_id", "rank", "vec_id", "label", "cosine"))


FILTERED_VECTOR_SEARCH_SQL = """
WITH v AS (
  SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
  WHERE label IS NOT NULL AND len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NOT NULL AND isfinite(x))) = len(embedding)),
n AS (SELECT *, sqrt(list_dot_product(e, e)) AS norm FROM v WHERE list_dot_product(e, e) > 0),
s AS (
  SELECT q.vec_id AS query_id, o.vec_id, q.label, list_dot_product(q.e, o.e) / (q.norm * o.norm) AS cosine
  FROM n q JOIN n o ON o.label = q.label AND len(o.e) = len(q.e) AND o.vec_id <> q.vec_id),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC, vec_id) AS rank FROM s)
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, label, cosine FROM r WHERE rank <= 10
"""


def recent_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return se.recent_reports(tables(spark, base_dir).market_report)


RECENT_REPORTS_SQL = """
SELECT report_id, report_date, report_title, chemical_name, region,
       CASE WHEN length(report_summary) > 200 THEN substr(report_summary, 1, 200) || '...'
            ELSE report_summary END AS snippet
FROM market_report ORDER BY report_date DESC, report_id DESC LIMIT 10
"""


def report_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return se.report_coverage(tables(spark, base_dir).market_report)


REPORT_COVERAGE_SQL = """
WITH r AS (SELECT upper(trim(chemical_name)) AS chemical, region, report_source FROM market_report)
SELECT 'TOTAL' AS kind, CAST(NULL AS VARCHAR) AS chemical, CAST(NULL AS VARCHAR) AS region,
       count(*) AS report_count, count(DISTINCT chemical) AS distinct_chemicals,
       count(DISTINCT region) AS distinct_regions, count(DISTINCT report_source) AS distinct_sources
FROM r
UNION ALL
SELECT * FROM (
  SELECT 'PAIR', chemical, region, count(*), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT),
         CAST(NULL AS BIGINT)
  FROM r WHERE chemical IS NOT NULL AND region IS NOT NULL
  GROUP BY chemical, region ORDER BY count(*) DESC, chemical, region LIMIT 20)
"""


def pick_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return se.pick_lists(t.product_master, t.customer_master, t.market_report)


PICK_LISTS_SQL = """
WITH l AS (
  SELECT DISTINCT list_name, value FROM (
    SELECT 'PRODUCTS' AS list_name, product_id AS value FROM product_master WHERE is_active
    UNION ALL SELECT 'CUSTOMERS', customer_id FROM customer_master WHERE is_active
    UNION ALL SELECT 'CHEMICALS', upper(trim(chemical_name)) FROM market_report
    UNION ALL SELECT 'REGIONS', region FROM market_report)
  WHERE value IS NOT NULL)
SELECT list_name, value,
       CAST(row_number() OVER (PARTITION BY list_name ORDER BY value) AS INTEGER) AS sort_order
FROM l
"""
