"""Corpus jobs over a folder of tables: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.exact_dedup import exact_duplicates
from pricewell.llm.line_dedup import remove_repeated_lines
from pricewell.llm.line_rules import line_rules
from pricewell.llm.merkle import check_rows, record_digest
from pricewell.llm.near_dedup import near_duplicates
from pricewell.llm.packing import pack, token_pieces
from pricewell.llm.pieces import decode_pieces, encode_pieces
from pricewell.llm.quality import quality_score, train_quality
from pricewell.llm.ranked_search import search
from pricewell.llm.secrets import labelled_strings, secret_spans, span_text, train_markov
from pricewell.llm.toxicity import toxicity_score, train_toxicity


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree to 80 %."""
    return near_duplicates(table(spark, base_dir, "documents"), shingle_words=2, percent=80)


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with identical texts; the newest id of each stays."""
    return exact_duplicates(table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack(token_pieces(table(spark, base_dir, "documents"), capacity=2048), capacity=2048)


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's sentencepiece ids and of the text they decode to."""
    decoded = decode_pieces(encode_pieces(table(spark, base_dir, "documents")))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


# One document in five is held out of training.
HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)"
LEAST_SCORE = 0.3


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs = table(spark, base_dir, "documents")
    model = train_quality(docs, table(spark, base_dir, "labels").where(f"NOT {HELD_OUT}"))
    return (docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), quality_score(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int")))


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of all secrets in every document."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = secret_spans(docs, train_markov(labelled_strings(docs))).drop("text")
    base = F.filter("secrets", lambda s: s["kind"] < 3)

    def count(kind: int):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))


def host_line_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word and line measures of every document and whether the rules keep it."""
    return line_rules(table(spark, base_dir, "documents"))


def unrepeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier one has."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "lines_removed", "text")


# One document in three is held out of training.
TOXICITY_HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 3 = 1, false)"
TOXIC_SCORE = 0.7


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fold."""
    docs = table(spark, base_dir, "documents")
    model = train_toxicity(docs, table(spark, base_dir, "labels").where(f"NOT {TOXICITY_HELD_OUT}"))
    return (docs.select("doc_id", F.expr(TOXICITY_HELD_OUT).alias("held_out"), toxicity_score(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def manifest_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of all documents, and whether a copy in which a third lost its capitals still matches it."""
    copied = F.when(F.expr("crc32(CAST(doc_id AS STRING)) % 3 = 0"),
                    F.translate("text", CAPITALS, CAPITALS.lower())).otherwise(F.col("text"))
    fields = ("doc_id", "source", "lang", "n_chars")
    return (check_rows(table(spark, base_dir, "documents")
                       .select(F.col("doc_id").alias("row_id"), F.col("lang").alias("group"),
                               record_digest(*fields, "text").alias("leaf"), record_digest(*fields, copied).alias("claimed")))
            .withColumnRenamed("row_id", "doc_id"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find leaked test passages."""
    return search(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"), k=50)
