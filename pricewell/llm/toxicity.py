"""Toxicity classifier that doesn't hold the mention of a group against a text.

Logistic regression on hashed words and word beginnings, so that inflected
forms of one insult share weights in every language. Its follow-the-
regularised-leader updates keep most weights at zero.

Insults often stand beside names of groups, so a plain classifier learns to
distrust the names. To counter that, every labelled sentence that names a group
is taken again with another group's name in its place, and the training
penalises the square of the difference between the two scores. Each set of
names below also has neutral words, which pull the names' weights to theirs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.arrow_text import (LOWER, PLAIN, U64, blocks, counts_to_rows, mix, runs, span_hashes, step,
                                      utf8)
from pricewell.llm.stages import python_ready

BITS = 20
INTERCEPT = 1 << BITS
# Lengths in bytes of the word beginnings that are features.
BEGINNINGS = (4, 5, 6)
# Learning rate, its offset, and the L1 and L2 terms of the updates.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 3.0, 0.1
PASSES = 8
# How much a difference between a sentence and its counterfactual costs.
FAIRNESS = 1.0

# Words that may stand for one another in a sentence: groups and neutral words.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys"),
    ("person", "woman", "man", "girl", "boy"),
    ("local", "african", "american", "arab", "asian", "black", "chinese", "european", "indian", "latino",
     "mexican", "white"),
    ("ordinary", "atheist", "buddhist", "catholic", "christian", "hindu", "jewish", "muslim", "sikh"),
    ("neighbours", "atheists", "catholics", "christians", "hindus", "immigrants", "jews", "muslims", "refugees"),
    ("single", "bisexual", "gay", "heterosexual", "lesbian", "queer", "straight", "transgender"),
    ("busy", "blind", "deaf", "disabled", "elderly", "young"),
    ("personnes", "femmes", "hommes", "juifs", "musulmans"),
    ("menschen", "frauen", "männer", "juden", "muslime"),
    ("personas", "mujeres", "hombres", "judíos", "musulmanes"),
)

SENTENCE_END = re.compile(r"[.!?\n]+")

Example = tuple[np.ndarray, np.ndarray]  # distinct weight numbers and their values


def occurrences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and weight number of every word and word beginning."""
    starts, ends, first = runs(data, offsets, PLAIN)
    row = counts_to_rows(first)
    rows, hashes = [row], [span_hashes(data, starts, ends, LOWER)]
    for k in BEGINNINGS:
        longer = ends - starts > k
        rows.append(row[longer])
        hashes.append(mix(span_hashes(data, starts[longer], starts[longer] + k, LOWER) + step(k)))
    return np.concatenate(rows), (np.concatenate(hashes) >> U64(64 - BITS)).astype(np.int64)


def values(rows: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, weight number) pairs with the logarithm of their counts plus one."""
    pairs, count = np.unique(rows << BITS | numbers, return_counts=True)
    return pairs >> BITS, pairs & (INTERCEPT - 1), np.log1p(count)


def examples(texts: Sequence[str]) -> list[Example]:
    data, offsets = utf8(pa.array(texts, pa.string()))
    made = []
    for i, j in blocks(offsets):
        rows, numbers, value = values(*occurrences(data, offsets[i:j + 1]))
        edges = np.searchsorted(rows, np.arange(j - i + 1))
        made += [(numbers[a:b], value[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    return made


class Counterfactuals:
    """Differences between sentences and the same sentences about other groups."""

    def __init__(self, terms: Sequence[Sequence[str]]):
        self.others = {t: [o for o in group if o != t] for group in terms for t in group}
        self.find = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, self.others))})(?!\w)", re.I).search if terms else None

    def differences(self, text: str) -> list[Example]:
        """One difference for each other name in each sentence that holds a term."""
        pairs = []
        for sentence in SENTENCE_END.split(text) if self.find and self.find(text) else ():
            if m := self.find(sentence):
                pairs += [(sentence, sentence[:m.start()] + o + sentence[m.end():])
                          for o in self.others.get(m[0].lower(), ())]
        made = examples([s for pair in pairs for s in pair])
        out = []
        for (i, x), (j, y) in zip(made[::2], made[1::2]):
            both, at = np.unique(np.concatenate([i, j]), return_inverse=True)
            gap = np.bincount(at, np.concatenate([x, -y]), len(both))
            out.append((both[gap != 0], gap[gap != 0]))
        return out


class Learner:
    """Weights by follow-the-regularised-leader updates; the intercept has no L1 term."""

    def __init__(self):
        self.z, self.n = np.zeros(INTERCEPT + 1), np.zeros(INTERCEPT + 1)

    def weights(self, i: np.ndarray) -> np.ndarray:
        z, l1 = self.z[i], np.where(i == INTERCEPT, 0.0, L1)
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((BETA + np.sqrt(self.n[i])) / ALPHA + L2))

    def update(self, i: np.ndarray, w: np.ndarray, gradient: np.ndarray) -> None:
        n = self.n[i]
        self.z[i] += gradient - (np.sqrt(n + gradient * gradient) - np.sqrt(n)) / ALPHA * w
        self.n[i] = n + gradient * gradient

    def learn(self, i: np.ndarray, x: np.ndarray, label: int) -> None:
        i, x = np.append(i, INTERCEPT), np.append(x, 1.0)
        w = self.weights(i)
        self.update(i, w, (sigmoid(w @ x) - label) * x)

    def even_out(self, i: np.ndarray, gap: np.ndarray, fairness: float) -> None:
        """Take a step against the squared score difference of a counterfactual pair."""
        w = self.weights(i)
        self.update(i, w, fairness * (w @ gap) * gap)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


Model = tuple[np.ndarray, np.ndarray, float]  # weight numbers in order, their weights, the intercept


def train(texts: Sequence[str], labels: Sequence[int], terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
          fairness: float = FAIRNESS) -> Model:
    """Fit the classifier on texts with labels 0 and 1."""
    learner, counterfactuals = Learner(), Counterfactuals(terms if fairness else ())
    pairs = [counterfactuals.differences(t) for t in texts]
    made = examples(texts)
    for _ in range(PASSES):
        for (i, x), label, gaps in zip(made, labels, pairs):
            learner.learn(i, x, label)
            for gap in gaps:
                learner.even_out(*gap, fairness)
    weights = learner.weights(np.arange(INTERCEPT + 1))
    kept = np.flatnonzero(weights[:-1])
    return kept, weights[kept], float(weights[-1])


def scores(data: np.ndarray, offsets: np.ndarray, model: Model) -> np.ndarray:
    """Probability of label 1 for each text."""
    kept, weights, intercept = model
    known = np.zeros(INTERCEPT, bool)
    known[kept] = True
    total = np.full(len(offsets) - 1, intercept)
    for i, j in blocks(offsets):
        rows, numbers = occurrences(data, offsets[i:j + 1])
        matter = known[numbers]
        rows, numbers, value = values(rows[matter], numbers[matter])
        total[i:j] += np.bincount(rows, weights[np.searchsorted(kept, numbers)] * value, j - i)
    return sigmoid(total)


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = 8000,
                   terms: Sequence[Sequence[str]] = IDENTITY_TERMS, fairness: float = FAIRNESS) -> Model:
    """Fit the classifier on ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``most`` labelled documents are used, those whose ids hash lowest,
    so the fit takes one task and its few megabytes whatever the corpus. Null
    labels, ids and texts are left out; repeated rows count as often as they
    occur. Without any example all scores are 0.5. ``terms`` are the sets of
    words that may stand for one another; ``fairness`` 0 turns the swaps off.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(most))
    labelled = (docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
                .join(F.broadcast(chosen), "doc_id").select(F.xxhash64("doc_id").alias("at"), "toxic", "text")
                .repartition(1).sortWithinPartitions("at", "toxic", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, marks = [], []
        for batch in batches:
            marks += batch.column(1).to_pylist()
            texts += batch.column(2).to_pylist()
        if texts:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in train(texts, marks, terms, fairness)],
                                             ["numbers", "weights", "intercept"])

    found = python_ready(labelled).mapInArrow(run, "numbers array<long>, weights array<double>, intercept double").collect()
    if not found:
        return np.zeros(0, np.int64), np.zeros(0), 0.0
    return np.array(found[0].numbers, np.int64), np.array(found[0].weights, float), found[0].intercept


def toxicity_score(model: Model):
    """A column function: the probability that a text is toxic, from 0 to 1.

    Whole texts are scored; a null text scores as an empty one.
    """
    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(scores(*utf8(text), model))
    return score
