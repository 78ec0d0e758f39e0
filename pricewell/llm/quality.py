"""Quality classifier: logistic regression on hashed word n-grams.

Words are runs of letters, of digits or of other signs, in their own case;
every word and every pair of neighbouring words is hashed to a weight. A word
that follows itself is the same pair whatever the word. A text's score is the sparse dot product of its n-gram shares with the weights.
The weights are trained by follow-the-regularised-leader updates (FTRL),
whose L1 term keeps n-grams that don't help at zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.arrow_text import BYTES, KIND, U64, blocks, counts_to_rows, mix, runs, span_hashes, step, utf8
from pricewell.llm.stages import python_ready

BITS = 18
# Learning rate, its offset, and the L1 and L2 terms of the updates.
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.05, 0.01
PASSES = 3
# N-gram shares are small; this brings them to the size of the intercept's 1.
SCALE = 300.0

TWICE = step(2)

def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of each text's words and word pairs, and how many there are up to each text."""
    starts, ends, first = runs(data, offsets, KIND)
    one = span_hashes(data, starts, ends, BYTES)
    two = np.where(one[:-1] == one[1:], TWICE, mix(one[:-1] + mix(one[1:] + step(1))))
    row = counts_to_rows(first)
    same = row[1:] == row[:-1]
    # A text's pairs follow its words.
    n = np.diff(first)
    pairs = np.maximum(n - 1, 0)
    total = np.concatenate([[0], np.cumsum(n + pairs)])
    out = np.empty(total[-1], np.int32)
    at = np.arange(len(one)) - first[row]
    out[total[row] + at] = (one >> U64(64 - BITS)).astype(np.int32)
    row, at = row[:-1][same], at[:-1][same]
    out[total[row] + n[row] + at] = (two[same] >> U64(64 - BITS)).astype(np.int32)
    return out, total


def features(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct weight numbers of a text and their values; the last is the intercept's."""
    i, count = np.unique(grams, return_counts=True)
    return np.append(i, 1 << BITS).astype(np.int32), np.append(shares(count, len(grams)), 1.0).astype(np.float32)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], passes: int = PASSES) -> tuple[np.ndarray, float]:
    """Weights and intercept by FTRL over (numbers, values, label 0 or 1), example by example."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weight(i):
        return np.where(np.abs(z[i]) <= L1, 0.0,
                        (np.sign(z[i]) * L1 - z[i]) / ((BETA + np.sqrt(n[i])) / ALPHA + L2))

    for _ in range(passes):
        for i, x, label in examples:
            w = weight(i)
            g = (1 / (1 + np.exp(-(w @ x))) - label) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
            n[i] += g * g
    w = weight(np.arange((1 << BITS) + 1))
    return w[:-1].astype(np.float32), float(w[-1])


def shares(count, total):
    """Values of n-grams that occur ``count`` times among ``total``."""
    return SCALE * count / np.maximum(total, 1)


def scores(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray, intercept: float) -> np.ndarray:
    """Probability of label 1 for each text."""
    grams, total = ngrams(data, offsets)
    summed = np.concatenate([[0.0], np.cumsum(weights[grams], dtype=np.float64)])[total]
    return 1 / (1 + np.exp(-(shares(np.diff(summed), np.diff(total)) + intercept)))


def train_quality(docs: DataFrame, labels: DataFrame, most: int = 8000) -> tuple[np.ndarray, float]:
    """Fit the classifier on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``most`` labelled documents are used, those whose ids hash lowest,
    so the fit takes one task and its few megabytes whatever the corpus.
    Null labels and texts are left out. Without any example all scores are 0.5.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "quality").limit(most))
    examples = (docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
                .join(F.broadcast(chosen), "doc_id").select(F.xxhash64("doc_id").alias("at"), "quality", "text")
                .repartition(1).sortWithinPartitions("at", "quality", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = []
        for batch in batches:
            data, offsets = utf8(batch.column(2))
            labels_of = batch.column(1).to_pylist()
            for i, j in blocks(offsets):
                grams, total = ngrams(data, offsets[i:j + 1])
                made += [(*features(grams[total[k]:total[k + 1]]), labels_of[i + k]) for k in range(j - i)]
        weights, intercept = train(made)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()]), pa.array([intercept])], ["w", "b"])

    found = python_ready(examples).mapInArrow(run, "w binary, b double").collect()
    if not found:
        return np.zeros(1 << BITS, np.float32), 0.0
    return np.frombuffer(bytes(found[0].w), np.float32), found[0].b


def quality_score(model: tuple[np.ndarray, float]):
    """A column function: the probability that a text is of quality 1, from 0 to 1.

    Whole texts are scored; a null text scores as an empty one.
    """
    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        data, offsets = utf8(text)
        return pa.array(np.concatenate([np.zeros(0)] + [scores(data, offsets[i:j + 1], *model)
                                                        for i, j in blocks(offsets)]))
    return score
