"""Exact duplicates by content-defined chunk recipes.

Every text is cut where a hash of the last eight bytes says so, so equal
passages give equal chunks wherever they stand. A text is then the ordered
list of its chunks' identifiers, its recipe, and texts are compared by
recipe. Only digests and recipes are shuffled, never the texts, however long
they are.

Identifiers are the first bytes of the chunks' SHA-256 digests. Before they
are used they are verified against the whole digests of all distinct chunks:
where two different chunks share an identifier, longer ones are taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.llm.arrow_text import GOLDEN, U64, utf8
from pricewell.llm.stages import python_ready, stored

# A cut comes every 4 KiB on average, no chunk but a text's last is shorter
# than 1 KiB, and none is longer than 32 KiB.
MEAN_BITS, LEAST, MOST = 12, 1 << 10, 1 << 15
STRETCH = 1 << 20
# Tasks over which the copies of one text are spread.
SHARES = 64


def cuts(data: np.ndarray) -> list[int]:
    """Ends of the chunks of one text; an empty text has none."""
    marks = []
    for start in range(0, len(data), STRETCH):
        lead = min(start, 7)
        x = data[start - lead:start + STRETCH].astype(U64)
        for width in (1, 2, 4):  # the last 2, 4 and then 8 bytes as one number
            if len(x) > width:
                x = (x[:-width] << U64(8 * width)) | x[width:]
        marks.append(np.flatnonzero((x * GOLDEN) >> U64(64 - MEAN_BITS) == 0) + len(data[start - lead:start + STRETCH]) - len(x) + start - lead + 1)
    ends, last = [], 0
    for mark in (int(m) for part in marks for m in part):
        while mark - last > MOST:
            last += MOST
            ends.append(last)
        if mark - last >= LEAST:
            last = mark
            ends.append(last)
    while len(data) - last > MOST:
        last += MOST
        ends.append(last)
    return ends + [len(data)] if last < len(data) else ends


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        whole, recipes = [], []
        for i in range(batch.num_rows):
            text = data[offsets[i]:offsets[i + 1]]
            start, digests = 0, []
            for end in cuts(text):
                digests.append(hashlib.sha256(text[start:end]).digest())
                start = end
            recipes.append(digests)
            whole.append(digests[0].hex() if len(digests) == 1 else hashlib.sha256(text).hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(whole, pa.string()),
                                          pa.array(recipes, pa.list_(pa.binary()))],
                                         ["doc_id", "text_sha256", "chunks"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents with identical texts and keep one of each group.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's
    largest doc_id), ``group_size`` (rows), ``kept`` (true for one row of each
    group) and ``text_sha256`` (lowercase hex of the text in UTF-8).

    A null text counts as empty, and empty texts form one group. Where rows
    repeat a doc_id and its text, one of them is kept. A null doc_id is
    smaller than any other. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    made = stored(python_ready(texts)
                  .mapInArrow(_recipes, "doc_id long, text_sha256 string, chunks array<binary>")
                  .withColumn("row", F.monotonically_increasing_id()))
    chunks = made.select(F.explode("chunks").alias("chunk"))
    for width in (8, 16, 32):
        clash = (chunks.groupBy(F.substring("chunk", 1, width).alias("id"))
                 .agg(F.min("chunk").alias("a"), F.max("chunk").alias("b")).where("a <> b"))
        if width == 32 or clash.isEmpty():
            break
    recipe = made.select("doc_id", "text_sha256", "row", F.pmod(F.xxhash64("row"), F.lit(SHARES)).alias("share"),
                         F.transform("chunks", lambda c: F.substring(c, 1, width)).alias("recipe"))
    # The copies of a text are spread over up to SHARES tasks, each of which gets the group's row.
    group = (recipe.groupBy("recipe", "share").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("copies"))
             .groupBy("recipe").agg(F.max("keep").alias("keep"), F.sum("copies").alias("group_size"),
                                    F.collect_list("share").alias("shares"))
             .select("recipe", "keep", "group_size", F.explode("shares").alias("share")))
    return (recipe.join(group, ["recipe", "share"])
            .select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``exact_duplicates`` keeps."""
    def key(digest: Column) -> Column:
        return F.concat_ws(":", F.col("doc_id").cast("string"), digest)

    kept = exact_duplicates(docs).where("kept").select(key(F.col("text_sha256")).alias("_kept"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Rows that repeat a doc_id and its text share a key; one of them stays.
    return (docs.withColumn("_kept", key(F.sha2(text, 256))).join(kept, "_kept", "left_semi")
            .dropDuplicates(["_kept"]).drop("_kept"))
