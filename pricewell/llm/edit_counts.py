"""Token counts that follow edits without encoding whole texts again.

A text is cut after white space into leaves of some hundred characters. Tokens
never go on over white space, so leaves are counted alone. A segment tree over
a text's leaves sums up characters and tokens. An edit finds its leaves from
the top of the tree; only these, and the next one where an edit takes the
white space at a leaf's end, are encoded again, and the sums above them are
brought up to date.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.stages import python_ready
from pricewell.llm.token_ids import AFTER_SPACE, text_groups, tokenizer_file, word_bpe

LEAF = 512
TREE = "chars array<int>, tokens array<int>"


def leaves(text: str) -> list[str]:
    """The text in parts of at least ``LEAF`` characters that end after white space."""
    out, start = [], 0
    while len(text) - start > LEAF and (m := AFTER_SPACE.search(text, start + LEAF)):
        out.append(text[start:m.end()])
        start = m.end()
    return out + [text[start:]]


def tree(values: list[int]) -> list[int]:
    """Sums over a full binary tree: node k has children 2k and 2k + 1, the root is 1."""
    size = 1 << max(len(values) - 1, 0).bit_length()
    nodes = [0] * size + values + [0] * (size - len(values))
    for k in range(size - 1, 0, -1):
        nodes[k] = nodes[2 * k] + nodes[2 * k + 1]
    return nodes


def put(nodes: list[int], leaf: int, value: int) -> None:
    k = len(nodes) // 2 + leaf
    change = value - nodes[k]
    while k:
        nodes[k] += change
        k //= 2


def find(nodes: list[int], at: int) -> tuple[int, int]:
    """The leaf that holds character ``at``, and the characters before the leaf."""
    k, before, size = 1, 0, len(nodes) // 2
    while k < size:
        k *= 2
        if at >= before + nodes[k]:
            before += nodes[k]
            k += 1
    return k - size, before


def edit(text: str, chars: list[int], tokens: list[int], start: int, length: int, new: str, count) -> tuple[str, int]:
    """Apply one edit to a text and its two trees; returns the text and the characters encoded."""
    start = min(max(start, 0), len(text))
    length = min(max(length, 0), len(text) - start)
    size = len(chars) // 2
    if not text:
        first, before, last = 0, 0, 0
    else:
        first, before = find(chars, min(start, len(text) - 1))
        last, _ = find(chars, min(start + length, len(text) - 1))  # the character after it, for context
        if start == before and first:  # the part before may go on into the new text
            first, before = find(chars, start - 1)
    end = before + sum(chars[size + first:size + last + 1])
    part = text[before:start] + new + text[start + length:end]
    put(chars, first, len(part))
    put(tokens, first, count(part))
    for k in range(first + 1, last + 1):
        put(chars, k, 0)
        put(tokens, k, 0)
    return text[:start] + new + text[start + length:], len(part)


def count_tokens(docs: DataFrame, vocabulary: str = "word_bpe_49k.json", folder: str | None = None) -> DataFrame:
    """Count each text's tokens and keep the trees: ``doc_id``, ``chars``, ``tokens``.

    The first sum of ``tokens`` (its second entry) is the text's count. A null
    text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_bpe(tokenizer_file(vocabulary, folder))
        for batch in batches:
            for i, texts in text_groups(batch.column(1)):
                parts = [leaves(x) for x in texts]
                counts = iter([len(ids) // 4 for ids in words.ids([p for own in parts for p in own])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, len(texts)),
                     pa.array([tree([len(p) for p in own]) for own in parts], pa.list_(pa.int32())),
                     pa.array([tree([next(counts) for _ in own]) for own in parts], pa.list_(pa.int32()))],
                    ["doc_id", "chars", "tokens"])

    return python_ready(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                        ).mapInArrow(run, f"doc_id long, {TREE}")


def recount_edited(docs: DataFrame, counts: DataFrame, edits: DataFrame, vocabulary: str = "word_bpe_49k.json",
                   folder: str | None = None) -> DataFrame:
    """Apply edits to texts and bring their counts up to date.

    ``counts`` comes from ``count_tokens`` for ``docs``. ``edits`` has ``doc_id``,
    ``step`` (their order), ``start`` and ``length`` in characters of the text as
    the earlier edits left it, and ``new`` (the text put there). Places beyond the
    text's end mean its end; null places count as 0, null ``new`` as empty.

    Returns, for each edited document, ``doc_id``, ``n_before``, ``n_tokens``,
    ``n_encoded`` (characters encoded again), ``text`` and the new trees. A doc_id
    must be unique in ``docs`` and ``counts``; edits without a document, or
    without a doc_id, have no effect.
    """
    steps = edits.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(
        "step", F.coalesce(F.col("start").cast("int"), F.lit(0)).alias("start"),
        F.coalesce(F.col("length").cast("int"), F.lit(0)).alias("length"),
        F.coalesce("new", F.lit("")).alias("new")))).alias("steps"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_bpe(tokenizer_file(vocabulary, folder))

        def count(part: str) -> int:
            return len(words.ids([part])[0]) // 4

        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                out = []
                for row in batch.slice(i, 500).to_pylist():
                    text, chars, tokens = row["text"] or "", row["chars"], row["tokens"]
                    before, encoded = tokens[1], 0
                    for e in row["steps"]:
                        text, n = edit(text, chars, tokens, e["start"], e["length"], e["new"], count)
                        encoded += n
                    out.append((row["doc_id"], before, tokens[1], encoded, text, chars, tokens))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), *[pa.list_(pa.int32())] * 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                    ["doc_id", "n_before", "n_tokens", "n_encoded", "text", "chars", "tokens"])

    joined = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(counts.join(steps, "doc_id"), "doc_id")
    return python_ready(joined).mapInArrow(
        run, f"doc_id long, n_before long, n_tokens long, n_encoded long, text string, {TREE}")
