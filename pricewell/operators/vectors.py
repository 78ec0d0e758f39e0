"""Cosine search over stored vectors, for a few queries or for every vector.

A vector is usable if it has elements, all of them finite, and isn't zero.
Only vectors of equal length are compared. Scores are found by multiplying
blocks of vectors; those that may be among the best are then computed again
one by one, so that equal vectors score the same wherever they are stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.operators.relational import latest_per_key
from pricewell.session import ship_package

# Vectors of one block, and queries that are sent to every task at once.
BLOCK = 4096
# Scores that are in memory at once.
SCORES = 1 << 22
# More than what rounding changes in a cosine.
ROUNDING = 1e-12

HITS = "query_id bigint, vec_id bigint, cosine double"


def usable(vectors: DataFrame) -> DataFrame:
    """Leave out vectors that can't be compared, and take the others in double precision."""
    return vectors.where("size(embedding) > 0 AND exists(embedding, x -> x <> 0) AND "
                         "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
                         ).withColumn("embedding", F.col("embedding").cast("array<double>"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query id, vector id and cosine of each query's k best matches, ties by id; never its own id."""
    query_norms, norms = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    units = (vectors / norms[:, None]).T
    step = max(SCORES // len(ids), 1)
    for start in range(0, len(query_ids), step):
        some = slice(start, start + step)
        cosine = (queries[some] / query_norms[some, None]) @ units
        cosine[query_ids[some, None] == ids] = -np.inf
        least = np.partition(cosine, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(cosine), -2.0)
        row, at = np.nonzero(cosine >= np.maximum(least, -2.0)[:, None] - ROUNDING)
        exact = np.empty(len(row))
        for i in range(0, len(row), BLOCK):
            r, a = row[i:i + BLOCK] + start, at[i:i + BLOCK]
            exact[i:i + BLOCK] = np.einsum("ij,ij->i", queries[r], vectors[a]) / (query_norms[r] * norms[a])
        order = np.lexsort((ids[at], -exact, row))
        row, at, exact = row[order], at[order], exact[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        yield query_ids[row[kept] + start], ids[at[kept]], exact[kept]


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    top = latest_per_key(hits, ["query_id"], [F.col("cosine").desc(), F.col("vec_id").asc()], n=k, rank_col="rank")
    return top.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "cosine",
                      *hits.columns[3:])


def vector_search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query vector, the k stored vectors of greatest cosine (ties by vec_id).

    ``vectors`` has ``vec_id`` and ``embedding``, ``queries`` has ``query_id``
    and ``embedding``. Queries go to the stored vectors, one block of them after
    another, so this suits few queries; ``nearest_neighbours`` suits many. A
    query never matches its own id.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    stored = usable(vectors.select("vec_id", "embedding"))

    def scan(by_length: dict[int, tuple[np.ndarray, np.ndarray]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                length = pc.list_value_length(batch.column(1))
                for n, (query_ids, wanted) in by_length.items():
                    same = batch.filter(pc.equal(length, n))
                    if same.num_rows:
                        for hit in best_matches(query_ids, wanted, same.column(0).to_numpy(), matrix(same.column(1)), k):
                            yield pa.RecordBatch.from_arrays([pa.array(x) for x in hit], ["query_id", "vec_id", "cosine"])
        return run

    found = []
    for block in batched(usable(queries.select("query_id", "embedding")).toLocalIterator(), BLOCK):
        by_length = {n: [r for r in block if len(r.embedding) == n] for n in {len(r.embedding) for r in block}}
        found.append(stored.mapInArrow(scan({n: (np.array([r.query_id for r in rows]), np.array([r.embedding for r in rows]))
                                             for n, rows in by_length.items()}), HITS))
    return _ranked(reduce(DataFrame.union, found) if found else spark.createDataFrame([], HITS), k)


def nearest_neighbours(vectors: DataFrame, within: str, k: int = 10, block: int = BLOCK) -> DataFrame:
    """For every stored vector, the k most similar others with the same value of ``within``.

    ``vectors`` has ``vec_id``, ``embedding`` and the column ``within``, by
    which it is filtered before ranking; rows without a value there take no
    part. Each value's vectors are dealt into blocks of about ``block``
    rows; a task compares one block with one other, and the k best of each
    comparison are merged. So a value that most vectors share is spread over
    many tasks, each of bounded size.
    """
    ship_package(vectors.sparkSession)
    keys = [within, "_length"]
    stored = (usable(vectors.select("vec_id", "embedding", within).where(F.col(within).isNotNull()))
              .withColumn("_length", F.size("embedding")))
    blocks = stored.groupBy(*keys).agg(F.ceil(F.count("*") / block).alias("_blocks"))
    dealt = stored.join(blocks, keys).withColumn("_own", F.pmod(F.xxhash64("vec_id"), "_blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    asking = dealt.select("vec_id", "embedding", *keys, F.col("_own").alias("_asking"), every.alias("_asked"), F.lit(True).alias("_asks"))
    asked = dealt.select("vec_id", "embedding", *keys, every.alias("_asking"), F.col("_own").alias("_asked"), F.lit(False).alias("_asks"))
    kind = stored.select(within).schema[0].dataType

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        queries, others = rows.filter(rows["_asks"]), rows.filter(pc.invert(rows["_asks"]))
        hits = list(best_matches(queries["vec_id"].to_numpy(), matrix(queries["embedding"]), others["vec_id"].to_numpy(),
                                 matrix(others["embedding"]), k)) if len(queries) and len(others) else []
        columns = [pa.array(np.concatenate(x)) for x in zip(*hits)] or [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())]
        return pa.table([*columns, pa.repeat(key[0], len(columns[0]))], ["query_id", "vec_id", "cosine", within])

    hits = (asking.union(asked).groupBy(*keys, "_asking", "_asked")
            .applyInArrow(compare, f"{HITS}, `{within}` {kind.simpleString()}"))
    return _ranked(hits, k)


def first_vectors(vectors: DataFrame, n: int = 20) -> DataFrame:
    """The n stored vectors with the smallest ids, as queries."""
    return (vectors.orderBy("vec_id").limit(n)
            .select(F.col("vec_id").alias("query_id"), "embedding"))
