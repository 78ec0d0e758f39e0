"""Ranked keyword search with the best position algorithm.

Every part of the corpus has, for each term of the queries, an impact list:
the documents that hold the term, those with the highest share of a score
first. A query reads the lists of its terms from the top, side by side, and
looks up each document it meets in the other lists, which gives its whole score
and its positions there. All documents down to a list's first unseen position
are known, so no other document can score more than the impacts at those
positions together. When that sum is strictly below the k-th best score, the
search of this part is over, and no document with an equal score is lost.

A term's weight and a document's length count against the whole corpus. The
best documents of all parts are merged by Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.llm.arrow_text import LOWER, PLAIN, blocks, counts_to_rows, runs, span_hashes, utf8
from pricewell.llm.stages import python_ready, stored
from pricewell.operators.relational import numbered

# Queries that are answered together; more are taken in further rounds.
QUERIES_AT_ONCE = 2_000
# Documents whose impact lists are in memory together.
PART = 1 << 16
# Positions that a search reads from each list at first; every next step reads twice as many.
FIRST_READ = 64


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all terms, and each text's first one (one entry more than texts).

    Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z
    count as a-z.
    """
    data, offsets = utf8(column)
    hashes, first = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for i, j in blocks(offsets):
        starts, ends, at = runs(data, offsets[i:j + 1], PLAIN)
        hashes.append(span_hashes(data, starts, ends, LOWER))
        first.append(at[1:] + first[-1][-1])
    return np.concatenate(hashes), np.concatenate(first)


def count_terms(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """One row per document: ``doc_id``, its number of terms and the counts of ``wanted`` ones.

    ``wanted`` are sorted hashes; ``term`` holds places there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, first = terms(batch.column(1))
            at = np.searchsorted(wanted, hashes)
            found = np.flatnonzero(wanted[np.minimum(at, len(wanted) - 1)] == hashes)
            pairs, tf = np.unique(counts_to_rows(first)[found] << 32 | at[found], return_counts=True)
            edges = pa.array(np.searchsorted(pairs >> 32, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(first)),
                 pa.ListArray.from_arrays(edges, pa.array(pairs & 0xFFFFFFFF, pa.int32())),
                 pa.ListArray.from_arrays(edges, pa.array(tf, pa.int32()))], ["doc_id", "length", "term", "tf"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return python_ready(texts).mapInArrow(run, "doc_id long, length long, term array<int>, tf array<int>")


class ImpactLists:
    """The impact lists of some documents, which are known by their number here.

    ``term``, ``doc`` and ``impact`` have one entry per document and term.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((doc, -impact, term))
        self.first = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.doc, self.impact = doc[order], impact[order]
        # For direct access: each list once more by document, with its places above.
        self.place = np.lexsort((self.doc, term[order]))
        self.by_doc = self.doc[self.place]
        self.seen = np.zeros(n_docs, bool)

    def best(self, query: np.ndarray, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents with the k highest scores above 0, and all equal to the last; and their scores.

        Documents that score less than ``floor`` may be left out.
        """
        lists = [(a, b) for a, b in zip(self.first[query], self.first[query + 1]) if a < b]
        known = [np.zeros(b - a + 1, bool) for a, b in lists]  # the last entry stays unseen
        best_position = [0] * len(lists)
        docs, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        low, high, kth = 0, FIRST_READ, floor
        while lists:
            met = np.concatenate([self.doc[a + low:min(a + high, b)] for a, b in lists])
            new = np.unique(met[~self.seen[met]])
            self.seen[new] = True
            total = np.zeros(len(new), np.int64)
            bound = 0
            for n, (a, b) in enumerate(lists):
                at = a + np.searchsorted(self.by_doc[a:b], new)
                has = np.flatnonzero(self.by_doc[np.minimum(at, b - 1)] == new)
                place = self.place[at[has]]
                total[has] += self.impact[place]
                known[n][place - a] = True
                best_position[n] += int(np.argmin(known[n][best_position[n]:]))
                if best_position[n] < b - a:
                    bound += int(self.impact[a + best_position[n]])
            docs.append(new)
            scores.append(total)
            every = np.concatenate(scores)
            if len(every) >= k:
                kth = max(floor, int(np.partition(every, -k)[-k]))
            if bound < kth or not bound:
                break
            low, high = high, high + 2 * (high - low)
        docs, scores = np.concatenate(docs), np.concatenate(scores)
        self.seen[docs] = False
        good = scores >= max(kth, 1)
        return docs[good], scores[good]


def _search_parts(queries: list[np.ndarray], weights: np.ndarray, documents: int, total: int, k: int):
    """Search each task's documents, part by part; ``queries`` hold places of terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64))] * len(queries)

        def search(part: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(part)
            doc = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["term"]).to_numpy())
            term, tf = (pc.list_flatten(rows[c]).to_numpy().astype(np.int64) for c in ("term", "tf"))
            norm = 100 - 50 + 50 * rows["length"].to_numpy() * documents // total
            impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * norm[doc]))
            lists = ImpactLists(term, doc, impact, len(weights), len(rows))
            missing = np.asarray(rows["doc_id"].is_null())
            ids = rows["doc_id"].fill_null(0).to_numpy()
            for q, query in enumerate(queries):
                old_ids, old_missing, old_scores = best[q]
                found, scores = lists.best(query, k, int(old_scores[-1]) if len(old_scores) == k else 0)
                merged = [np.concatenate(x) for x in ((old_ids, ids[found]), (old_missing, missing[found]), (old_scores, scores))]
                top = np.lexsort((merged[0], ~merged[1], -merged[2]))[:k]
                best[q] = tuple(x[top] for x in merged)

        part, rows = [], 0
        for batch in batches:
            part.append(batch)
            rows += batch.num_rows
            if rows >= PART:
                search(part)
                part, rows = [], 0
        if rows:
            search(part)
        for q, (ids, missing, scores) in enumerate(best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), q, np.int32)), pa.array(ids, mask=missing),
                                                  pa.array(scores)], ["query", "doc_id", "score"])
    return run


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. A document scores for each distinct term of the item that it holds:
    more for rare terms, for more occurrences and for short documents. Equal
    scores are ranked by ascending ``doc_id``, null first. Only scores above 0
    count, so items without terms have no rows. Repeated documents are
    ranked each; the texts of rows with one ``item_id`` make up one item. Terms are
    told apart by 64-bit hashes. Items are answered in blocks of bounded size,
    documents never leave their tasks.
    """
    spark = docs.sparkSession
    grouped = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list(F.col("text").cast("string"))), " ").alias("text"))
    ordered = stored(numbered(grouped, [F.col("item_id").asc_nulls_first()], "at", kind="long"))
    made = None
    for start in range(0, ordered.count(), QUERIES_AT_ONCE):
        block = ordered.where(F.col("at").between(start + 1, start + QUERIES_AT_ONCE)).orderBy("at").collect()
        hashes, first = terms(pa.array([r.text for r in block], pa.string()))
        wanted = np.unique(hashes)
        if not len(wanted):
            continue
        queries = [np.unique(np.searchsorted(wanted, hashes[a:b])) for a, b in zip(first[:-1], first[1:])]
        counted = stored(count_terms(docs, wanted))
        documents, total = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
        if not total:
            continue
        weights = np.zeros(len(wanted), np.int64)
        for term, df in counted.select(F.explode("term").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        found = counted.mapInArrow(_search_parts(queries, weights, documents, total, k), "query int, doc_id long, score long")
        by_score = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_first())
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked = (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).join(names, "query")
                  .select("item_id", "rank", "doc_id", "score"))
        made = ranked if made is None else made.union(ranked)
    return made if made is not None else items.limit(0).select(
        "item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
