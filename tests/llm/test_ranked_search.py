"""Ranked search against scores computed for every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pricewell.llm import ranked_search
from pricewell.llm.ranked_search import ImpactLists, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def every_score(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in counts]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    df = Counter(t for _, c in counts for t in c)
    made = []
    for item, text in items:
        found = []
        for (i, c), length in zip(counts, lengths):
            norm = 50 + 50 * length * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                found.append((-score, i is not None, i or 0, i))
        made += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(found)[:k], 1)]
    return made


@pytest.fixture(scope="module")
def docs():
    """Made-up texts with frequent and rare words, ties, repeated rows, a null id, blanks and a long text."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    made = [(i, " ".join(rng.choices(words, [1 / (k + 1) for k in range(60)], k=rng.randint(1, 80)))) for i in range(300)]
    made += [(1000 + i, "same words in ten texts") for i in range(10)]
    return made + [(2000, None), (2001, ""), (2002, "..., "), (2003, "W1 É1 é1 x-ray"), (2004, "w2 " * 50_000), made[5], (None, "w7 w9")]


ITEMS = [(1, "w1 w2, W3 w40 w59"), (2, "same texts"), (3, "x_RAY é1"), (4, None), (5, "unknown"), (6, "w0 w0 w0"), (None, "w7")]


@pytest.mark.parametrize("at_once, part", [(2_000, 1 << 16), (3, 20)])
def test_equals_scoring_every_document(spark, docs, monkeypatch, at_once, part):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    # Extra columns with names that the operator uses itself.
    texts = spark.createDataFrame([(*d, 1, "t") for d in docs], "doc_id long, text string, length int, term string").repartition(3)
    items = spark.createDataFrame([(*i, 2) for i in ITEMS], "item_id long, text string, rank int")
    found = [tuple(r) for r in search(texts, items, k=7).collect()]
    assert sorted(found, key=str) == sorted(every_score(docs, ITEMS, 7), key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert search(none, items).count() == 0
    assert search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def test_search_stops_before_the_end_of_the_lists():
    n = 50_000
    impact = np.tile(np.arange(n, 0, -1), 2)
    lists = ImpactLists(np.repeat([0, 1], n), np.tile(np.arange(n), 2), impact, 2, n)
    lists.impact = impact.copy()
    lists.impact[lists.first[:2, None] + np.arange(1000, n)] = 10**9  # a search that read so far would return these
    found, scores = lists.best(np.array([0, 1]), 10)
    assert sorted(found) == list(range(10)) and min(scores) == 2 * (n - 9)
