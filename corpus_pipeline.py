"""Make training sequences from raw documents, stage by stage.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last one returns packed sequences.
``run`` writes every stage's result to the shared folder and goes on from
there, so a stage that fails can be run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.exact_dedup import drop_exact_duplicates
from pricewell.llm.jobs import LEAST_SCORE, table
from pricewell.llm.near_dedup import near_duplicates
from pricewell.llm.packing import pack, token_pieces
from pricewell.llm.quality import quality_score, train_quality
from pricewell.llm.secrets import labelled_strings, redacted, secret_spans, train_markov
from pricewell.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labels, rejects."""
    model = train_quality(docs, table(spark, base_dir, "labels"))
    return docs.where(quality_score(model)(F.col("text").cast("string")) >= LEAST_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group with identical texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Documents are told apart by doc_id and text, so of different texts with the
    same doc_id, or without one, only the near copies go.
    """
    key = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    dropped = near_duplicates(docs.select(key.alias("doc_id"), "text")).where("NOT kept").select(F.col("doc_id").alias("_key"))
    return docs.join(dropped, key == F.col("_key"), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and count the characters anew."""
    spans = "_secret_spans"
    found = secret_spans(docs, train_markov(labelled_strings(docs)), into=spans)
    made = found.withColumn("text", redacted(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        made = made.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text").cast("long"))
                               .otherwise(F.col("n_chars")))
    return made.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    return pack(token_pieces(docs))


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    folder = run_folder(spark, "corpus")
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
