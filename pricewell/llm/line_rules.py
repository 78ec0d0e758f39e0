"""Quality rules on words and lines, with lines that a host repeats taken out.

A line that very many documents of one host share is part of its pages, not
of a document: a menu, a notice, a footer. Such lines are counted over all
documents of the host and taken out; a document that has little else is
rejected, like one that is too short or repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.arrow_text import (GOLDEN, LOWER, SPACE, U64, blocks, counts_to_rows, lines, mix, span_hashes,
                                      step, utf8, words)
from pricewell.llm.stages import python_ready, stored

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _within(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text's range."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets - offsets[0]])


def repeated_words(hashes: np.ndarray) -> int:
    """Words of one text in windows of three that occur twice or more."""
    if len(hashes) < 4:
        return 0
    windows = mix(mix(mix(hashes[:-2]) + hashes[1:-1]) + hashes[2:])
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    if not equal.any():
        return 0
    covered = np.zeros(len(hashes), bool)
    again = np.concatenate([order[1:][equal], order[:-1][equal]])
    for k in range(3):
        covered[again + k] = True
    return int(covered.sum())


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column(2))
        for i, j in blocks(offsets):
            own, n = offsets[i:j + 1], j - i
            part = data[own[0]:own[-1]]
            starts, ends, first = words(data, own)
            exact = span_hashes(data, starts, ends)
            line_start, line_end, line_first = lines(data, own)
            in_line = np.searchsorted(starts, np.append(line_start, own[-1]))  # words before each line
            n_words = np.diff(in_line)
            # The same line earlier in the text.
            row = counts_to_rows(line_first)
            raw = mix(span_hashes(data, line_start, line_end) + row.astype(U64) * GOLDEN)
            filled = np.flatnonzero(n_words)
            fresh = np.zeros(len(row), bool)
            fresh[filled[np.unique(raw[filled], return_index=True)[1]]] = True
            repeats = np.bincount(row[(n_words > 0) & ~fresh], minlength=n)
            # Lines by their lower-cased words, each once with its words in this text.
            line_of = counts_to_rows(in_line)
            at = (np.arange(len(starts)) - in_line[line_of] + 1).astype(U64)
            total = np.concatenate([[U64(0)], np.cumsum(mix(span_hashes(data, starts, ends, LOWER) + at * GOLDEN),
                                                        dtype=U64)])
            line = mix(total[in_line[1:]] - total[in_line[:-1]] + step(3))
            _, k, group = np.unique(mix(line[filled] + row[filled].astype(U64) * GOLDEN),
                                    return_index=True, return_inverse=True)
            weight = np.bincount(group, n_words[filled], minlength=len(k)).astype(np.int64)
            order = np.argsort(row[filled[k]], kind="stable")
            distinct, weight = filled[k[order]], weight[order]
            cut = np.searchsorted(row[distinct], np.arange(n + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(i, n), batch.column(1).slice(i, n), pa.array(np.diff(first)),
                 pa.array(_within(~SPACE[part] & ((part & 0xC0) != 0x80), own)), pa.array(_within(SYMBOLS[part], own)),
                 pa.array(repeats), pa.array([repeated_words(exact[first[d]:first[d + 1]]) for d in range(n)], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(cut), pa.array(line[distinct].view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(cut), pa.array(weight))],
                ["doc_id", "host", *MEASURES, "line", "words"])


def line_rules(docs: DataFrame, host: str = "source", least_words: int = 50, most_repeated: int = 50,
               least_documents: int = 10, most_share: float = 0.1, least_left: float = 0.3,
               most_documents: int = 1000) -> DataFrame:
    """Measure all documents and decide which are kept.

    ``docs`` needs ``doc_id``, ``text`` and the column named by ``host``.
    ``base_failed`` marks documents of fewer than ``least_words`` words or with
    over ``most_repeated`` percent of their words in repeated windows of three.
    Lines, compared by their lower-cased words, that over ``least_documents``
    documents and over ``most_share`` of all documents of the host hold are
    taken out, and so are those that over ``most_documents`` documents of the
    host with different lines hold, however large the host is. ``kept`` is false for failed documents and for those with less
    than ``least_left`` of their words left.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``
    (code points in words), ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``kept``, ``n_host_words`` (taken out). A null text has no
    words; documents without a host count as one host; repeated rows each count.
    """
    measured = stored(python_ready(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.col("text").cast("string").alias("text"))).mapInArrow(
        _measure, f"doc_id long, host string, {', '.join(f'{m} long' for m in MEASURES)}, "
                  "line array<long>, words array<long>").withColumn("row", F.monotonically_increasing_id()))
    held = measured.select("row", "host", F.explode(F.arrays_zip("line", "words")).alias("l")).select("row", "host", "l.*")
    sizes = measured.groupBy("host").agg(F.count("*").alias("documents"))
    # Copies of a text count by number for the share, but as one document for the absolute limit.
    texts = measured.groupBy("host", F.sort_array("line").alias("lines")).agg(F.count("*").alias("copies"))
    common = (texts.select("host", "copies", F.explode("lines").alias("line")).groupBy("host", "line")
              .agg(F.sum("copies").alias("n"), F.count("*").alias("different")).where(F.col("n") > least_documents)
              .join(sizes, "host")
              .where((F.col("n") > most_share * F.col("documents")) | (F.col("different") > most_documents))
              .select("host", "line"))
    out = held.join(common, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("n_host_words"))
    return (measured.drop("line", "words", "host").join(out, "row", "left").drop("row")
            .withColumn("n_host_words", F.coalesce("n_host_words", F.lit(0)))
            .withColumn("base_failed", (F.col("n_words") < least_words)
                        | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed")
                        & (F.col("n_words") - F.col("n_host_words") >= least_left * F.col("n_words")))
            .select("doc_id", *MEASURES, "base_failed", "kept", "n_host_words"))
