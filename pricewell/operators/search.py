"""Search over market reports: chunk table, term postings and filtered BM25.

Each report becomes one searchable chunk. From a postings table of (report,
term, term frequency) comes the search index: what each term adds to its
report's BM25 score (Robertson and Zaragoza, 2009) among all reports, beside
the attributes that requests filter by. Any number of requests is answered by
joins with the index on their terms and filters, so a request reads only
entries that it accepts, while its scores still count all reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.functions.columns import snippet
from pricewell.operators.relational import latest_per_key, numbered

CHUNK_COLUMNS = ["report_id", "chunk_index", "chunk_text", "chemical_name", "region",
                 "report_date", "report_type", "report_source"]
# Terms are lower-cased runs of letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"
K1 = 1.2
B = 0.75
# Up to so many different terms are looked up by value, which skips parts of a stored index.
LISTED_TERMS = 1_000


def chunk_text() -> Column:
    """Title, labelled attribute lines, summary and body, joined by newlines; null parts skipped."""
    def labelled(label: str, c: Column) -> Column:
        return F.concat(F.lit(f"{label}: "), c)  # null when the value is null

    return F.concat_ws(
        "\n", F.col("report_title"), labelled("Source", F.col("report_source")),
        labelled("Date", F.col("report_date").cast("string")),
        labelled("Region", F.col("region")), labelled("Chemical", F.col("chemical_name")),
        labelled("Summary", F.col("report_summary")), F.col("report_content"))


def report_chunks(reports: DataFrame) -> DataFrame:
    """One chunk per report with its filter attributes."""
    return reports.select(
        "report_id", F.lit(1).alias("chunk_index"), chunk_text().alias("chunk_text"),
        F.trim(F.col("chemical_name")).alias("chemical_name"), "region", "report_date",
        "report_type", "report_source")


def terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def postings(chunks: DataFrame) -> DataFrame:
    """(report_id, term, tf) for every term of every chunk."""
    return (chunks.select("report_id", F.explode(terms(F.col("chunk_text"))).alias("term"))
            .groupBy("report_id", "term").agg(F.count(F.lit(1)).alias("tf")))


def attribute(c: Column | str) -> Column:
    """An attribute as filters compare it: without outer spaces, in capitals."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def search_index(chunks: DataFrame, post: DataFrame, k1: float = K1, b: float = B) -> DataFrame:
    """What each term adds to its report's score, with the report's filter attributes.

    The number of reports, their mean length and the reports per term count
    all of ``chunks``. Rows are sorted by term, so a stored index is read only
    where the wanted terms are.
    """
    # Lengths come from the postings, so texts are tokenized once; a chunk without terms has length 0.
    lengths = post.groupBy("report_id").agg(F.sum("tf").alias("dl"))
    n_docs = chunks.select(F.count("*")).scalar()
    mean_length = lengths.select(F.sum("dl")).scalar() / n_docs
    frequency = post.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log(1 + (n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    tf = F.col("tf")
    return (post.join(lengths, "report_id").join(frequency, "term")
            .join(chunks.select("report_id", attribute("chemical_name").alias("chemical"),
                                attribute("region").alias("region"), "report_date"), "report_id")
            .select("term", "report_id", (idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * F.col("dl") / mean_length))).alias("impact"),
                    "chemical", "region", "report_date", F.trunc("report_date", "month").alias("month"))
            .repartitionByRange("term", "report_id").sortWithinPartitions("term", "report_id"))


def search(index: DataFrame, chunks: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """The k best chunks per request by BM25, among those that its filters accept.

    ``requests`` has ``request`` (any value that tells them apart), ``text``, and
    the filters ``chemical``, ``region``, ``from_date`` and ``to_date``
    (inclusive); null accepts all. The result has ``request``, ``rank``,
    ``report_id``, ``report_date``, ``score`` and ``snippet``.
    """
    months = F.sequence(F.trunc("from_date", "month"), F.trunc("to_date", "month"), F.expr("interval 1 month"))
    asked = requests.select(
        "request", F.explode(F.array_distinct(terms(F.col("text")))).alias("term"), attribute("chemical").alias("chemical"),
        attribute("region").alias("region"), "from_date", "to_date",
        F.when(F.col("from_date") <= F.col("to_date"), months).alias("month"))
    wanted = [r.term for r in asked.select("term").distinct().limit(LISTED_TERMS + 1).collect()]
    if len(wanted) <= LISTED_TERMS:
        index = index.where(F.col("term").isin(wanted))
    # Requests that use the same filters are joined together, on the terms and those filters.
    filters = ["chemical", "region", "month"]
    hits = []
    for used in asked.select(*[F.col(c).isNotNull().alias(c) for c in filters]).distinct().collect():
        same = asked.where(reduce(Column.__and__, [F.col(c).isNotNull() == used[c] for c in filters]))
        if used.month:
            same = same.withColumn("month", F.explode("month"))
        keys = ["term", *[c for c in filters if used[c]]]
        hits.append(index.join(same.select("request", *keys, "from_date", "to_date"), keys)
                    .where("coalesce(report_date >= from_date, from_date IS NULL) AND coalesce(report_date <= to_date, to_date IS NULL)")
                    .select("request", "report_id", "impact"))
    if not hits:
        hits = [index.join(asked.select("request", "term"), "term").select("request", "report_id", "impact")]
    scored = (reduce(DataFrame.union, hits).groupBy("request", "report_id").agg(F.sum("impact").alias("score"))
              .where("score > 0"))
    top = latest_per_key(scored, ["request"], [F.col("score").desc(), F.col("report_id").asc()], n=k, rank_col="rank")
    # Texts take far more memory than their compressed files suggest, so they are never broadcast.
    texts = chunks.select("report_id", "report_date", snippet("chunk_text", 500).alias("snippet")).hint("merge")
    return (top.join(texts, "report_id")
            .select("request", F.col("rank").cast("int").alias("rank"), "report_id", "report_date", "score", "snippet"))


def any_of(requests: DataFrame) -> DataFrame:
    """Add the filters that ``requests`` doesn't have, accepting all."""
    kinds = {"chemical": "string", "region": "string", "from_date": "date", "to_date": "date"}
    return requests.select("*", *[F.lit(None).cast(t).alias(c) for c, t in kinds.items() if c not in requests.columns])


def chemical_requests(chunks: DataFrame) -> DataFrame:
    """One request per distinct chemical: its name, looked for in its own reports."""
    name = attribute("chemical_name")
    return any_of(chunks.where("chemical_name IS NOT NULL").select(name.alias("request")).distinct()
                  .select("request", F.col("request").alias("text"), F.col("request").alias("chemical")))


def monthly_requests(chunks: DataFrame, text: str) -> DataFrame:
    """One request per chemical, region and month that have reports, all for ``text``."""
    month = F.trunc("report_date", "month").alias("month_start")
    topics = (chunks.select(attribute("chemical_name").alias("chemical"), attribute("region").alias("region"), month)
              .dropna().distinct())
    return topics.select(F.struct(*topics.columns).alias("request"), F.lit(text).alias("text"), "chemical", "region",
                         F.col("month_start").alias("from_date"), F.last_day("month_start").alias("to_date"))


def recent_reports(reports: DataFrame, k: int = 10, chars: int = 200) -> DataFrame:
    return (reports.orderBy(F.col("report_date").desc(), F.col("report_id").desc()).limit(k)
            .select("report_id", "report_date", "report_title", "chemical_name", "region",
                    snippet("report_summary", chars).alias("snippet")))


def report_coverage(reports: DataFrame, k: int = 20) -> DataFrame:
    """One TOTAL row and the k most covered (chemical, region) pairs."""
    chem = F.upper(F.trim(F.col("chemical_name")))
    r = reports.select(chem.alias("chemical"), "region", "report_source")
    total = r.agg(F.count(F.lit(1)).alias("report_count"),
                  F.countDistinct("chemical").alias("distinct_chemicals"),
                  F.countDistinct("region").alias("distinct_regions"),
                  F.countDistinct("report_source").alias("distinct_sources")).select(
        F.lit("TOTAL").alias("kind"), F.lit(None).cast("string").alias("chemical"),
        F.lit(None).cast("string").alias("region"), "report_count", "distinct_chemicals",
        "distinct_regions", "distinct_sources")
    pairs = (r.filter(F.col("chemical").isNotNull() & F.col("region").isNotNull())
             .groupBy("chemical", "region").agg(F.count(F.lit(1)).alias("report_count"))
             .orderBy(F.col("report_count").desc(), "chemical", "region").limit(k)
             .select(F.lit("PAIR").alias("kind"), "chemical", "region", "report_count",
                     *[F.lit(None).cast("bigint").alias(c) for c in
                       ("distinct_chemicals", "distinct_regions", "distinct_sources")]))
    return total.unionByName(pairs)


def pick_lists(products: DataFrame, customers: DataFrame, reports: DataFrame) -> DataFrame:
    """Sorted distinct values of four lists with their 1-based position in each list.

    The customer list grows with the customer table, so positions don't come
    from a window over a whole list.
    """
    lists = [products.where("is_active").select(F.lit("PRODUCTS"), "product_id"),
             customers.where("is_active").select(F.lit("CUSTOMERS"), "customer_id"),
             reports.select(F.lit("CHEMICALS"), attribute("chemical_name")),
             reports.select(F.lit("REGIONS"), "region")]
    values = reduce(DataFrame.union, lists).toDF("list_name", "value").where("value IS NOT NULL").distinct()
    return numbered(values, ["value"], "sort_order", within=["list_name"])


def chunk_columns(df: DataFrame, cols: Sequence[str] = CHUNK_COLUMNS) -> DataFrame:
    return df.select(*cols)
