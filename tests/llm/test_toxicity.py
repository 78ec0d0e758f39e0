"""The toxicity classifier on made-up labelled sentences."""

import random

import numpy as np
import pyarrow as pa

from pricewell.llm.arrow_text import utf8
from pricewell.llm.toxicity import Counterfactuals, examples, scores, toxicity_score, train, train_toxicity

TERMS = (("people", "zorns", "quells"),)  # made-up groups
INSULTS = ("grumblefool", "mudbrain", "slimewit")


def sentence(rng, *extra):
    words = [f"word{rng.randrange(300)}" for _ in range(12)] + list(extra)
    rng.shuffle(words)
    return " ".join(words)


def labelled(rng, n=600):
    """Insults make a text toxic; in these samples they mostly stand beside one group's name."""
    made = []
    for i in range(n):
        if i % 3 == 0:
            made.append((sentence(rng, rng.choice(INSULTS), *(["zorns"] if rng.random() < 0.9 else [])), 1))
        else:
            made.append((sentence(rng, *(["quells"] if rng.random() < 0.3 else ["people"] if rng.random() < 0.3 else [])), 0))
    return made


def score(texts, model):
    return scores(*utf8(pa.array(texts, pa.string())), model)


def test_neutral_mentions_are_not_held_against_a_text():
    texts, labels = zip(*labelled(random.Random(1)))
    rng = random.Random(2)
    neutral = [sentence(rng, "zorns") for _ in range(200)]
    insulting = [sentence(rng, rng.choice(INSULTS), g) for g in ("zorns", "quells", "people") for _ in range(50)]
    plain, fair = train(texts, labels, TERMS, fairness=0), train(texts, labels, TERMS)
    assert np.mean(score(neutral, plain) >= 0.5) > 0.5  # the bias is there to be removed
    assert np.mean(score(neutral, fair) >= 0.5) < 0.05
    assert np.mean(score(insulting, fair) >= 0.5) > 0.95


def test_counterfactuals_differ_in_the_name_alone():
    made = Counterfactuals(TERMS)
    assert made.differences("Nothing here. Nor here!") == []
    gaps = made.differences("We met zorns there. No group. People came.")
    assert len(gaps) == 4
    known = {int(i) for t in ("zorns", "quells", "people") for i in examples([t])[0][0]}
    assert {int(i) for gap in gaps for i in gap[0]} <= known


def test_inflected_insults_are_known_by_their_beginning():
    rng = random.Random(4)
    data = [(sentence(rng, "mudbra" + rng.choice(["in", "ins", "inly", "iner"])), 1) if i % 4 == 0 else (sentence(rng), 0) for i in range(400)]
    model = train(*zip(*data))
    assert score([sentence(rng, "mudbrainest")], model)[0] > 0.7


def test_fit_and_score_odd_rows(spark):
    rng = random.Random(5)
    rows = [(i, t, y) for i, (t, y) in enumerate(labelled(rng, 300))]
    docs = spark.createDataFrame([(i, t, 9) for i, t, _ in rows] + [(None, "x", 1), (900, None, 1), (901, "", 1), (902, "mudbrain " * 200_000, 1), rows[0][:2] + (9,)],
                                 "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (900, 1), (901, None), (5000, 1), (0, 1)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels, terms=TERMS)
    found = {r.doc_id: r.s for r in docs.select("doc_id", toxicity_score(model)("text").alias("s")).collect()}
    assert found[900] == found[901] < 0.5 < found[902] and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[i] >= 0.5) == y for i, _, y in rows]) > 0.95
    nothing = train_toxicity(docs, labels.limit(0))
    assert {r.s for r in docs.select(toxicity_score(nothing)("text").alias("s")).collect()} == {0.5}
    assert docs.limit(0).select(toxicity_score(model)("text")).count() == 0
