"""Vector search against all pairs, with odd vectors, ties and many blocks."""

import numpy as np
import pytest

from pricewell.operators import vectors as ve


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    made = [(i, rng.normal(size=8).tolist(), [3, 3, 3, 5, None][i % 5]) for i in range(200)]
    made += [(200 + i, [1.0] * 8, 3) for i in range(30)]  # equal vectors tie
    made += [(300, [1.0, 2.0], 3), (301, [2.0, 1.0], 3), (302, [5.0, 5.0], 5), (303, None, 3), (304, [], 3), (305, [0.0] * 8, 3),
             (306, [None] + [1.0] * 7, 3), (307, [float("nan")] * 8, 3), (308, [float("inf")] * 8, 3)]
    return made


def by_hand(queries, rows, k, same_label):
    usable = [(i, np.array(v, float), g) for i, v, g in rows
              if v and None not in v and np.isfinite(v).all() and np.any(v)]
    made = []
    for i, v, g in usable:
        if i in queries and (g is not None or not same_label):
            found = sorted((-round(float(v @ w / np.linalg.norm(v) / np.linalg.norm(w)), 9), j) for j, w, h in usable
                           if j != i and len(w) == len(v) and (g == h or not same_label))
            made += [(i, rank, j, -c) for rank, (c, j) in enumerate(found[:k], 1)]
    return sorted(made)


def found(df):
    return sorted((r.query_id, r.rank, r.vec_id, round(r.cosine, 9)) for r in df.collect())


@pytest.mark.parametrize("block", [4096, 16])
def test_every_vector_finds_its_neighbours(spark, rows, block):
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, rank string").repartition(3)
    stored = [(r.vec_id, r.embedding, r.label) for r in df.collect()]
    assert found(ve.nearest_neighbours(df, "label", k=4, block=block)) == by_hand({r[0] for r in rows}, stored, 4, True)
    assert ve.nearest_neighbours(df.limit(0), "label").count() == 0


@pytest.mark.parametrize("block", [4096, 3])
def test_queries_beyond_one_block(spark, rows, monkeypatch, block):
    monkeypatch.setattr(ve, "BLOCK", block)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    queries = df.selectExpr("vec_id AS query_id", "embedding").where("query_id % 29 = 0 OR query_id >= 300")
    wanted = {r.query_id for r in queries.collect()}
    assert found(ve.vector_search(df, queries, k=4)) == by_hand(wanted, rows, 4, False)
    assert ve.vector_search(df, queries.limit(0)).count() == 0
