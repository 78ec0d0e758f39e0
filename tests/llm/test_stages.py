"""The stages of the corpus pipeline, each on odd rows, and secrets in bulk. All texts are made up for the test."""

import hashlib
import random
import time

import numpy as np
import pytest

import corpus_pipeline as cp
from pricewell.llm.secrets import CODES, redacted, secret_spans
from pyspark.sql import functions as F

KEY = "AKIA" + "Q7" * 10  # made up, no real key


def words(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    near = words(1).split(" ")
    near[-1] = "edited"
    rows = [(1, words(1)), (2, " ".join(near)), (2, words(2)), (3, words(3)), (3, words(3)), (4, f"key {KEY} end"),
            (5, None), (6, ""), (None, words(4)), (7, words(5, 20_000)), (8, words(3))]
    return spark.createDataFrame([(i, t, len(t or ""), "x", 0) for i, t in rows],
                                 "doc_id long, text string, n_chars long, kept string, row int").repartition(3)


def ids(frame):
    return sorted((r.doc_id or 0, (r.text or "")[:12]) for r in frame.collect())


def test_exact_copies_go(spark, docs):
    made = cp.drop_copies(spark, docs, "")
    assert made.columns == docs.columns
    # One of the two empty texts stays, and one of the three equal ones.
    assert [i for i, _ in ids(made)] == [0, 1, 2, 2, 4, 6, 7, 8]


def test_near_copies_go_but_not_other_texts_with_their_id(spark, docs):
    made = cp.drop_near_copies(spark, docs, "")
    assert made.columns == docs.columns
    left = [(r.doc_id, r.text) for r in made.collect()]
    rest = {(r.doc_id, r.text) for r in docs.collect()} - set(left)
    # One of two near copies went, and document 3 or its copy 8; rows that repeat stay together.
    assert len(rest) == 2 and {i for i, _ in rest} & {1, 2} and {i for i, _ in rest} & {3, 8}
    assert {(2, words(2)), (None, words(4)), (5, None), (6, "")} <= set(left)


def test_secrets_are_replaced(spark, docs):
    made = cp.redact_secrets(spark, docs, "")
    assert made.columns == docs.columns and made.count() == docs.count()
    row = made.where("doc_id = 4").first()
    assert row.text == "key [SECRET] end" and row.n_chars == len(row.text)
    assert ids(made.where("doc_id <> 4")) == ids(docs.where("doc_id <> 4"))


def test_all_documents_are_packed(spark, docs):
    made = cp.pack_sequences(spark, docs, "")
    assert made.where("piece = 0").count() == docs.count()


@pytest.mark.parametrize("stage", [f for _, f in cp.STAGES[1:]])
def test_empty_tables(spark, docs, stage):
    assert stage(spark, docs.where("false"), "").count() == 0


def test_many_secrets_in_one_text(spark):
    """Spans and redaction of thousands of hashes equal plain slicing, in proportionate time."""
    def text(n):
        return "é".join(f" {hashlib.sha256(str(i).encode()).hexdigest()} plain{i} " for i in range(n))

    model = np.ones(CODES * CODES)  # takes every long identifier for random
    seconds = []
    for n in (300, 4000, 20_000):
        frame = spark.createDataFrame([(1, text(n))], "doc_id long, text string")
        start = time.monotonic()
        row = secret_spans(frame, model).select("secrets", redacted(F.col("text"), F.col("secrets")).alias("out")).first()
        seconds.append(time.monotonic() - start)
        assert len(row.secrets) == n and all(text(n)[s.start:s.end].isalnum() and s.end - s.start == 64 for s in row.secrets[-300:])
        assert row.out == "é".join(f" [SECRET] plain{i} " for i in range(n))
    assert seconds[2] < 12 * max(seconds[1], 1), seconds
