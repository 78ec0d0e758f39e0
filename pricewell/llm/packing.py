"""Pack documents into token sequences of one length by hierarchical best fit.

Pieces are dealt to the tasks by a hash, so that every task has the mix of
lengths of the whole corpus however the documents are stored. Every task
packs its own pieces by best fit, largest first. Sequences that
are nearly full are done. The others go on as items: a few tasks' leftovers
meet in one task, which packs them by best fit again, and so on up a tree
until one task has the last ones. Only pieces' lengths and places move, never
their tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.stages import python_ready, stored
from pricewell.llm.token_ids import text_groups, tokenizer_file, word_bpe

# A sequence with fewer free places than this is not packed further.
NEARLY_FULL = 8
# So many tasks' leftovers meet in one task.
FAN_IN = 8

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECE + ", sequence_id long, offset long, used long, open boolean"


def token_pieces(docs: DataFrame, capacity: int = 2048, vocabulary: str = "word_bpe_49k.json",
                 folder: str | None = None) -> DataFrame:
    """Tokenize whole texts, end each with id 0, and cut them at ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids before it
    in the document), ``length`` and ``ids_crc32`` (of its ids as little-endian
    32-bit numbers). A null text counts as empty: one piece with id 0 alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_bpe(tokenizer_file(vocabulary, folder))
        for batch in batches:
            for i, texts in text_groups(batch.column(1)):
                row, piece, length, crc = [], [], [], []
                for k, ids in enumerate(words.ids(texts)):
                    ids += bytes(4)
                    for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        row.append(i + k)
                        piece.append(n)
                        length.append(len(part) // 4)
                        crc.append(zlib.crc32(part))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()),
                     pa.array(np.array(piece, np.int64) * capacity), pa.array(length, pa.int64()),
                     pa.array(crc, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return python_ready(texts).mapInArrow(run, PIECE)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items into bins, largest first, each into the fullest bin that takes it.

    Returns each item's bin and offset there, and what every bin holds.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free places
    free = 0  # bit r is set where a bin has r free places
    used: list[int] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fits = free >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            b = room[left].pop()
            if not room[left]:
                free ^= 1 << left
        else:
            b, left = len(used), capacity
            used.append(0)
        bins[item], offsets[item] = b, used[b]
        used[b] += size
        left -= size
        if left:
            room[left].append(b)
            free |= 1 << left
    return bins, offsets, np.array(used, np.int64)


def _round(capacity: int, level: int, tasks: int):
    """Pack one task's sequences; at level 0 every piece is a sequence of its own.

    Best fit leaves at most one sequence half full or emptier in each of the first
    ``tasks`` tasks, and any two that still combine include one of those. So only
    the emptiest ``tasks`` sequences and one more need to go on: others could
    take nothing that these can't.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        if level:
            old, first, item = np.unique(table["sequence_id"].to_numpy(), return_index=True, return_inverse=True)
            sizes, inner = table["used"].to_numpy()[first], table["offset"].to_numpy()
        else:
            sizes = table["length"].to_numpy()
            item, inner = np.arange(len(sizes)), 0
        bins, offsets, used = best_fit(sizes, capacity)
        going = np.flatnonzero(capacity - used >= NEARLY_FULL)
        going = going[np.argsort(used[going], kind="stable")[:tasks + 1]]
        is_open = np.zeros(len(used), bool)
        is_open[going] = True
        own = bins[item]
        number = (level << 56) + (TaskContext.get().partitionId() << 32)
        out = pa.Table.from_arrays(
            [*(table[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")), pa.array(own + number),
             pa.array(inner + offsets[item]), pa.array(used[own]), pa.array(is_open[own])],
            [c.split()[0] for c in PLACED.split(", ")])
        yield from out.to_batches(max_chunksize=50_000)
    return run


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place pieces of at most ``capacity`` tokens into few sequences of that length.

    ``pieces`` has the columns of ``token_pieces``. The result adds
    ``sequence_id`` and ``offset``; a sequence's pieces follow one another
    without gaps from offset 0. Every piece comes back once, repeated ones and
    those with a null doc_id too. An empty table gives an empty result.
    """
    # The checksum deals out pieces without a doc_id; the order makes equal runs pack alike.
    key = ("doc_id", "piece", "ids_crc32")
    first = max(pieces.rdd.getNumPartitions(), 1)
    placed = stored(pieces.repartition(first, *key).sortWithinPartitions(*key).mapInArrow(_round(capacity, 0, first), PLACED))
    tasks, level, done = placed.rdd.getNumPartitions(), 0, []
    while tasks > 1:
        done.append(placed.where("NOT open"))
        tasks, level = -(-tasks // FAN_IN), level + 1
        placed = stored(placed.where("open").coalesce(tasks).mapInArrow(_round(capacity, level, first), PLACED))
    return reduce(DataFrame.union, [*done, placed]).drop("used", "open")
