"""Remove passages that an earlier place has: three lines or more, long lines, short texts.

Every three consecutive lines make a window. So does every line of over 50
words, which is a passage by itself, and the whole of a text that has only one
or two lines. A window that occurs again, in the same or another document, is
removed wherever it isn't the first; the lines that such windows cover
together go at once. Every line that goes is still there at an earlier place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.arrow_text import U64, blocks, counts_to_rows, lines, mix, span_hashes, step, utf8, words
from pricewell.llm.stages import python_ready, stored

WINDOW = 3
# A line of more words is a window of its own.
LONG_LINE = 50


def _filled(data: np.ndarray, offsets: np.ndarray):
    """Lines with a word: starts, ends, words, and for each text the index of its first one."""
    starts, ends, first = lines(data, offsets)
    begun = words(data, offsets)[0]
    count = np.searchsorted(begun, ends) - np.searchsorted(begun, starts)
    filled = count > 0
    return starts[filled], ends[filled], count[filled], np.concatenate([[0], np.cumsum(filled)])[first]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column(2))
        for i, j in blocks(offsets):
            starts, ends, count, first = _filled(data, offsets[i:j + 1])
            one = span_hashes(data, starts, ends)
            row, in_text = counts_to_rows(first), np.diff(first)
            places = [(size, first[:-1][in_text == size]) for size in range(1, WINDOW)]
            places.append((1, np.flatnonzero((count > LONG_LINE) & (in_text[row] > 1))))
            places.append((WINDOW, np.flatnonzero(row[:max(len(one) - WINDOW + 1, 0)] == row[WINDOW - 1:])))
            for size, at in places:
                keys = []
                for seed in (1, 2):  # two hashes of 64 bits
                    key = np.full(len(at), step(seed), U64)
                    for k in range(size):
                        key = mix(key + mix(one[at + k] + step(seed)))
                    keys.append(pa.array(key.view(np.int64)))
                of = pa.array(row[at] + i)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(of), batch.column(1).take(of), *keys, pa.array(at - first[row[at]]),
                     pa.array(np.full(len(at), size, np.int8))], ["doc_id", "version", "a", "b", "at", "size"])


def _without(text: pa.Array, gone: pa.Array) -> pa.Array:
    """Texts without the lines whose numbers, among lines with a word, are in ``gone``."""
    out = []
    for whole, numbers in zip(text.to_pylist(), gone.to_pylist()):
        if numbers:
            numbers, n, left = set(numbers), -1, []
            for line in whole.split("\n"):
                n += (has_word := bool(line.strip(" \t\n\r\v\f")))
                if not (has_word and n in numbers):
                    left.append(line)
            whole = "\n".join(left)
        out.append(whole)
    return pa.array(out, pa.string())


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Take lines out of ``text`` that stand in a window another place has first.

    Places are in order of ``doc_id`` and then of lines. Lines are compared
    whole; lines without a word are passed over and stay. Where a window
    overlaps its own first occurrence, the lines of that one stay. A text of
    one or two lines is compared with other whole texts; of a copy, only the
    lines without a word are left.

    All columns and rows of ``docs`` come back, with ``lines_removed`` added
    (replacing a column of that name). Null and empty texts stay as they
    are. Rows that repeat a doc_id and its text are one document. A null
    doc_id comes first.
    """
    keyed = docs.withColumn("_version", F.xxhash64(F.col("text").cast("string")))
    places = stored(python_ready(keyed.where("text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("_version").alias("version"),
        F.col("text").cast("string").alias("text"))).mapInArrow(
        _windows, "doc_id long, version long, a long, b long, at long, size byte"))
    place = F.struct("doc_id", "version", "at")
    first = (places.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first <> last").drop("last"))
    again = (places.join(first, ["a", "b"]).where(place != F.col("first"))
             .withColumn("own", F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                         & (F.col("version") == F.col("first.version")))
             .select("doc_id", "version", F.explode(F.sequence(
                 F.when(F.col("own"), F.least(F.greatest("at", F.col("first.at") + F.col("size")), F.col("at") + F.col("size") - 1))
                 .otherwise(F.col("at")), F.col("at") + F.col("size") - 1)).alias("line")))
    gone = again.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_of")).agg(
        F.collect_set("line").alias("_gone"))
    cut = F.arrow_udf(_without, "string")
    return (python_ready(keyed).join(gone, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_version") == F.col("_of")), "left")
            .withColumn("text", cut(F.col("text").cast("string"), F.coalesce("_gone", F.array().cast("array<bigint>"))))
            .withColumn("lines_removed", F.coalesce(F.size("_gone"), F.lit(0)))
            .select(*(c for c in docs.columns if c != "lines_removed"), "lines_removed"))
