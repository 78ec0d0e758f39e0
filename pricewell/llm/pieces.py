"""Encode texts with a sentencepiece model and decode them again."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.stages import python_ready
from pricewell.llm.token_ids import id_lists, marked_words, piece_model, text_groups, tokenizer_file


def encode_pieces(docs: DataFrame, model: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """Ids of every text, ended by the model's end id: ``doc_id`` and ``ids``.

    The ids are those the sentencepiece library gives for the whole text.
    Pieces never go on over a space, so each distinct word, marked by the
    spaces before it, is segmented once and its ids are put back by position.
    ``model`` is a file in ``folder``, which defaults to TOKENIZER_DIR.

    A null text counts as empty and has the end id alone. There is one result
    row for each row, also for repeated ones or a null doc_id; other columns
    are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_file(model, folder)
        words, end = marked_words(path), piece_model(path).eos_id().to_bytes(4, "little")
        for batch in batches:
            for i, texts in text_groups(batch.column(1)):
                spaced = [" " + x.replace("▁", " ") if x else "" for x in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, len(texts)), id_lists([x + end for x in words.ids(spaced)])],
                    ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return python_ready(texts).mapInArrow(run, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """Add the decoded text of ``ids`` to ``doc_id`` and ``ids``; null ids are empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = piece_model(tokenizer_file(model, folder)).decode
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                some = batch.slice(i, 500)
                texts = [decode(ids) if ids else "" for ids in some.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
