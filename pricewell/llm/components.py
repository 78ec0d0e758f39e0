"""Connected components of a link table by union-find and star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.stages import python_ready, stored


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of one partition: each node with its smallest."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    for i in range(0, len(nodes), 50_000):
        some = nodes[i:i + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(some, pa.int64()), pa.array([root(x) for x in some], pa.int64())], ["u", "v"])


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two long columns, the ends of a link. The result has
    ``node`` and ``component``, one row per node with a link to another.

    Each task first reduces its links to a forest by union-find. Then, in
    turn, every node hands its larger neighbours and its smaller neighbours
    to the smallest one, until nothing changes. Minima are summed up before
    they are shuffled, and the joins can be split where a node has very many
    links.
    """
    def forest(df: DataFrame) -> DataFrame:
        return python_ready(df).mapInArrow(_forest, "u long, v long")

    ends = links.toDF("u", "v").where("u <> v")
    edges, before = stored(forest(ends)), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").where("u <> v").distinct())
        edges = stored(small)
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
