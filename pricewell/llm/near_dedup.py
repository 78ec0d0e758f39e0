"""Near-duplicate documents by SuperMinHash signatures, banding and verification.

Words are lower-cased (A-Z) runs of non-space characters; a document is the
set of its distinct shingles of ``shingle_words`` consecutive words, or its whole
word sequence where it has fewer. Two documents are linked where the Jaccard
similarity of their sets reaches ``percent`` / 100.

1. Every text becomes a SuperMinHash signature. Documents with equal sets
   are one from here on.
2. The signature's bands name buckets. In each bucket all members are
   compared with one of them, the one that shares most buckets, first by a
   few bits of their signatures, then on their full sets.
3. Union-find groups the links. Members of buckets that still hold several
   groups may be linked past that one. Two sets this similar share
   one of their rarest shingles, so those members are matched on these
   shingles, which finds every link between their groups without comparing
   all pairs of a large bucket.

At the default of 40 bands of 6 values, a pair of exactly 0.8 shares no
bucket once in 190,000 cases; more similar pairs far more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.llm.arrow_text import (GOLDEN, LOWER, U64, blocks, counts_to_rows, mix, span_hashes,
                                      step, utf8, words)
from pricewell.llm.components import components
from pricewell.llm.stages import python_ready, stored

BANDS, ROWS = 40, 6
SLOTS = BANDS * ROWS
# Shingles are told rare from frequent by counts over this many leading bits.
RARITY_BITS = 18
# Ranks of a signature whose permutations are traced, not written out.
TRACED = 10
# Signature bits in which two documents may differ and still be compared in
# full: seven standard deviations above what a pair at 0.8 is expected to.
MOST_BITS = 56
EMPTY = U64(0xFFFFFFFFFFFFFFFF)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, text by text in ascending order,
    and for each text the index of its first one (one entry more than texts)."""
    starts, ends, first = words(data, offsets)
    hashes = span_hashes(data, starts, ends, LOWER)
    n = np.diff(first)
    total = np.zeros(len(hashes), U64)
    for k in range(size):  # the sum over the window; windows are cut at the text's end
        part = hashes[k:] if k else hashes
        total[:len(part)] += mix(part + step(k + 1)) * U64(2 * k + 3)
    row = counts_to_rows(first)
    at = np.arange(len(hashes)) - first[row]
    whole = at <= n[row] - size
    short = np.flatnonzero((n > 0) & (n < size))
    for i in short:
        s = hashes[first[i]:first[i + 1]]
        k = np.arange(1, len(s) + 1, dtype=U64)
        total[first[i]] = np.sum(mix(s + k * GOLDEN) * (U64(2) * k + U64(1)), dtype=U64)
        whole[first[i]] = True
    total, row = mix(total[whole]), row[whole]
    bounds = np.searchsorted(row, np.arange(len(offsets)))
    for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        total[i:j].sort()
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (row[1:] != row[:-1])
    return total[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def signatures(elements: np.ndarray, first: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signature of each set, one row of ``slots`` values per set.

    Every element draws a random permutation of the slots and, for its j-th
    slot, a value of rank j; a slot keeps its least value. Rank by rank, a set
    is done once all its slots hold a value of the ranks so far, since later
    ranks cannot be less. Sets much larger than ``slots`` need one rank only.
    """
    n_sets = len(first) - 1
    out = np.full(n_sets * slots, EMPTY, U64)
    row = counts_to_rows(first)
    # A permutation is drawn by swaps: rank j takes the slot at place pick[j] >= j
    # and leaves the one from place j there. For the first ranks, which end most
    # sets, swaps are traced back; after that each permutation is written out.
    picks: list[np.ndarray] = []
    places = None
    for rank in range(slots):
        if not len(elements):
            break
        draw = mix(elements + step(rank + 1))
        pick = rank + (((draw & U64(0xFFFFFFFF)) * U64(slots - rank)) >> U64(32)).astype(np.int64)
        each = np.arange(len(elements))
        if rank == TRACED:
            places = np.tile(np.arange(slots, dtype=np.int16), (len(elements), 1))
            for past, place in enumerate(picks):
                kept = places[:, past].copy()
                places[:, past] = places[each, place]
                places[each, place] = kept
        if places is None:
            slot = pick
            for past in range(rank - 1, -1, -1):
                slot = np.where(picks[past] == slot, past, slot)
        else:
            slot = places[each, pick].astype(np.int64)
            places[each, pick] = places[:, rank]
        np.minimum.at(out, row * slots + slot, (U64(rank) << U64(32)) | (draw >> U64(32)))
        stay = (out.reshape(n_sets, slots).max(axis=1) >= U64(rank + 1) << U64(32))[row]
        if places is None:
            picks = [x[stay] for x in (*picks, pick)]
        elif not stay.all():
            places = places[stay]
        elements, row = elements[stay], row[stay]
    return out.reshape(n_sets, slots)


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for i, j in blocks(offsets, 1 << 18):
                sets, first = shingles(data, offsets[i:j + 1], size)
                n = np.diff(first)
                total = np.concatenate([[U64(0)], np.cumsum(mix(sets ^ GOLDEN), dtype=U64)])
                other = np.concatenate([[U64(0)], np.cumsum(mix(sets + GOLDEN), dtype=U64)])
                sig = signatures(sets, first)
                keys = np.zeros((j - i, BANDS), U64)
                for r in range(ROWS):
                    keys = mix(keys * GOLDEN + sig[:, r::ROWS] + U64(r))
                keys = mix(keys + np.arange(1, BANDS + 1, dtype=U64) * GOLDEN)
                bits = np.zeros((j - i, 256), np.uint8)
                bits[:, :SLOTS] = sig & U64(1)
                bits = np.packbits(bits, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(n, pa.int64()),
                     pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)),
                     pa.array((other[first[1:]] - other[first[:-1]]).view(np.int64)),
                     pa.ListArray.from_arrays(np.arange(0, (j - i + 1) * BANDS, BANDS, dtype=np.int32),
                                              keys.ravel().view(np.int64)),
                     *(pa.array(np.ascontiguousarray(bits[:, k])) for k in range(4))],
                    ["doc_id", "n_shingles", "f0", "f1", "bands", "s0", "s1", "s2", "s3"])
    return run


def _confirm(size: int, percent: int):
    """Keep the pairs whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = utf8(batch.column(2)), utf8(batch.column(3))
            keep = np.zeros(batch.num_rows, bool)
            for k in range(batch.num_rows):
                a, _ = shingles(left[0], left[1][k:k + 2], size)
                b, _ = shingles(right[0], right[1][k:k + 2], size)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep[k] = common and 100 * common >= percent * (len(a) + len(b) - common)
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(keep)) for i in (0, 1)], ["a", "b"])
    return run


def _frequencies(size: int):
    """How many sets hold a shingle, summed up over shingles with the same leading bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for i, j in blocks(offsets):
                sets, _ = shingles(data, offsets[i:j + 1], size)
                total += np.bincount((sets >> U64(64 - RARITY_BITS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])
    return run


def _rarest(size: int, percent: int, frequency: np.ndarray):
    """The rarest shingles of each set: one of them is in every set similar enough.

    With the shingles of all sets in one order, two sets with ``o`` shingles in
    common share one among the first ``n - o + 1`` of each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(2))
            for i, j in blocks(offsets):
                sets, first = shingles(data, offsets[i:j + 1], size)
                n = np.diff(first)
                take = n - (percent * n + 99) // 100 + 1
                tokens = []
                for k in range(j - i):
                    own = sets[first[k]:first[k + 1]]
                    order = np.lexsort((own, frequency[(own >> U64(64 - RARITY_BITS)).astype(np.int64)]))
                    tokens.append(own[order[:take[k]]])
                row = np.repeat(np.arange(j - i), take)
                rank = np.concatenate([np.arange(1, t + 1) for t in take])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i).take(pa.array(row)),
                     batch.column(1).slice(i, j - i).take(pa.array(row)),
                     pa.array(np.concatenate(tokens).view(np.int64)), pa.array(n[row]), pa.array(rank)],
                    ["id", "component", "token", "n", "rank"])
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are near copies of one another.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (set size),
    ``component_id`` (smallest doc_id reachable over links, itself included)
    and ``kept`` (the document is that smallest one).

    A null or blank text has no shingles and is linked with nothing. Rows
    without a doc_id come back with a null component and are kept. Repeated
    rows are one document. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(python_ready(texts).mapInArrow(
        _sign(shingle_words), "doc_id long, n_shingles long, f0 long, f1 long, bands array<long>, "
                      "s0 long, s1 long, s2 long, s3 long"))
    # One document for each set; the sets' own data are the same for all its copies.
    sets = stored(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("f0", "f1", "n_shingles")
                  .agg(F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("bands", "s0", "s1", "s2", "s3"))))
    bits = sets.select("id", "s0", "s1", "s2", "s3")
    member = sets.select("id", F.explode("bands").alias("bucket"))
    crowded = member.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(member.join(crowded, "bucket"))
    # The original of a group shares more buckets than its copies do.
    fame = shared.groupBy("id").agg(F.sum("members").alias("fame"))
    centre = (shared.join(fame, "id").groupBy("bucket")
              .agg(F.max(F.struct("fame", (-F.col("id")).alias("less"))).alias("most"))
              .select("bucket", (-F.col("most.less")).alias("centre")))

    def texts_of(ids: DataFrame) -> DataFrame:
        """One text for each id, with the other columns of ``ids``."""
        return stored(texts.withColumnRenamed("doc_id", "id").join(ids, "id")
                      .groupBy(*ids.columns).agg(F.min("text").alias("text")))

    def similar_bits(pairs: DataFrame) -> DataFrame:
        x, y = bits.alias("x"), bits.alias("y")
        differing = sum((F.bit_count(F.col(f"x.s{k}").bitwiseXOR(F.col(f"y.s{k}"))) for k in range(4)), F.lit(0))
        return stored(pairs.join(x, F.col("a") == F.col("x.id")).join(y, F.col("b") == F.col("y.id"))
                      .where(differing <= MOST_BITS).select("a", "b"))

    def confirmed(pairs: DataFrame, some: DataFrame) -> DataFrame:
        """Links among candidate pairs, by the texts' full sets."""
        some = some.select("id", "text")
        both = (pairs.join(some.toDF("a", "text_a"), "a").join(some.toDF("b", "text_b"), "b")
                .select("a", "b", "text_a", "text_b"))
        return stored(python_ready(both).mapInArrow(_confirm(shingle_words, percent), "a long, b long"))

    stars = similar_bits(shared.join(centre, "bucket").where("id <> centre")
                         .select(F.least("centre", "id").alias("a"), F.greatest("centre", "id").alias("b")).distinct())
    links = confirmed(stars, texts_of(stars.select(F.explode(F.array("a", "b")).alias("id")).distinct()))
    group = stored(components(links))

    # Buckets of three or more that hold several groups.
    crowd = shared.where("members > 2").select("bucket", "id").join(
        group.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = (crowd.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x < y").select("bucket"))
    rest = texts_of(crowd.join(mixed, "bucket", "left_semi").select("id", "component").distinct())
    if not rest.isEmpty():
        counted = (python_ready(rest.select("text")).mapInArrow(_frequencies(shingle_words), "slot long, n long")
                   .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
        frequency = np.zeros(1 << RARITY_BITS, np.int64)
        frequency[counted["slot"].to_numpy()] = counted["n"].to_numpy()
        tokens = stored(rest.select("id", "component", "text").mapInArrow(
            _rarest(shingle_words, percent, frequency), "id long, component long, token long, n long, rank long"))
        # Where all sets with a token are of one group there is nothing to find.
        main = (tokens.groupBy("token").agg(F.min("component").alias("main"), F.max("component").alias("other"))
                .where("main < other").drop("other"))
        placed = stored(tokens.join(main, "token").withColumn("apart", F.col("component") != F.col("main")))

        def least_common(total: Column) -> Column:
            """Shingles that two sets of ``total`` shingles together must have in common."""
            return F.ceil(percent * total / (100 + percent) - 1e-9)

        # The smaller set of a pair has one in common with the other among even fewer of
        # its rarest shingles. Those of a template that many texts share are not among them.
        fewer = placed.where(F.col("rank") <= F.col("n") - least_common(2 * F.col("n")) + 1)
        common = least_common(F.col("x.n") + F.col("y.n"))

        def met(small: DataFrame, large: DataFrame) -> DataFrame:
            return (small.alias("x").join(large.alias("y"), (F.col("x.token") == F.col("y.token"))
                                          & (F.struct("x.n", "x.id") < F.struct("y.n", "y.id"))
                                          & (F.col("x.component") != F.col("y.component"))
                                          & (F.col("x.rank") <= F.col("x.n") - common + 1)
                                          & (F.col("y.rank") <= F.col("y.n") - common + 1))
                    .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")))

        across = met(fewer.where("apart"), placed).union(met(fewer.where("NOT apart"), placed.where("apart"))).distinct()
        more = confirmed(similar_bits(across), rest)
        if not more.isEmpty():
            group = stored(components(links.union(more)))

    by_set = sets.join(group.withColumnRenamed("node", "id"), "id", "left").select(
        "f0", "f1", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "f0", "f1").join(by_set, ["f0", "f1", "n_shingles"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
