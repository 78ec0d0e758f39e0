"""Find secrets in texts: known forms, and strings too random to be words.

Passwords and tokens that are assigned, access keys and long hexadecimal
strings have patterns. Other keys are told from ordinary identifiers by two
character Markov models, one of random strings and one of identifiers, each
giving the chance of a character after the one before it. A string is a
secret where the log of the ratio of its likelihoods is high enough. All of
this is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
IDENTIFIER = r"[A-Za-z0-9+/_=-]{16,}"
KINDS = ("assign", "access", "hex", "random")

# Characters are numbered from "+" to "z"; "@", which no identifier holds,
# stands for the start of a string.
FIRST, CODES = ord("+"), ord("z") - ord("+") + 1
START = ord("@") - FIRST
# A string is random where that is e^12 times as likely as an identifier.
LEAST_RATIO = 12.0

# Matches of a text that are placed together.
BLOCK = 256

SPANS = "array<struct<start:int,end:int>>"


def _codes(token: Column) -> Column:
    return F.transform(F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.ascii(c) - FIRST)


def labelled_strings(docs: DataFrame, strings: int = 5000) -> DataFrame:
    """Strings to train on: ``token`` and ``is_random``.

    Ordinary identifiers are the words of at least eight characters in all
    texts, each text once however many copies it has, less what has the form
    of a secret, the same words joined as names in code are, and single
    characters repeated as in rulers. Random strings are SHA-256 digests of the
    numbers up to ``strings``, in base 64 and in hexadecimal.
    """
    texts = docs.select(F.col("text").cast("string").alias("text")).where("text IS NOT NULL").distinct()
    plain = texts.select(F.regexp_replace(F.regexp_replace("text", ASSIGN, " "), f"{ACCESS}|{HEX}", " ").alias("text"))
    names = F.regexp_replace(F.initcap("text"), " ", "")
    words = plain.select(F.explode(F.flatten(F.array(*(
        F.regexp_extract_all(c, F.lit("[A-Za-z0-9+/_=-]{8,}"), F.lit(0)) for c in (F.col("text"), names))))).alias("token"))
    ruler = docs.sparkSession.range(strings).select(
        F.repeat(F.char(FIRST + F.col("id") % CODES), 32).alias("token"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    made = docs.sparkSession.range(strings).select(
        F.explode(F.array(F.regexp_replace(F.base64(F.unhex(digest)), "=", ""), digest)).alias("token"))
    return words.union(ruler).withColumn("is_random", F.lit(False)).union(made.withColumn("is_random", F.lit(True)))


def train_markov(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratios of random strings to identifiers for each pair of characters.

    Pairs are counted by Spark; at most two counts for each pair come back.
    Every pair counts half a time more than it was seen.
    """
    # Pairs from the first place on and from the second: "@abc" has "@a", "bc" and "ab".
    pairs = samples.where("token IS NOT NULL").select("is_random", F.explode(F.concat(*(
        F.regexp_extract_all(c, F.lit("(?s).."), F.lit(0)) for c in (F.concat(F.lit("@"), "token"), F.col("token"))))).alias("pair"))
    places = pairs.groupBy("is_random", "pair").count().select(
        "is_random", "count", (F.ascii("pair") - FIRST).alias("a"), (F.ascii(F.substring("pair", 2, 1)) - FIRST).alias("b"))
    counts = np.full((2, CODES, CODES), 0.5)
    for row in places.where(f"a BETWEEN 0 AND {CODES - 1} AND b BETWEEN 0 AND {CODES - 1}").collect():
        counts[int(row.is_random), row.a, row.b] += row["count"]
    chance = np.log(counts / counts.sum(axis=2, keepdims=True))
    return (chance[1] - chance[0]).ravel()


def _with(value: Column, make: Callable[[Column], Column]) -> Column:
    """``make(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), make), 1)


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items, so that work on a long one grows in proportion."""
    firsts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
    return F.transform(firsts, lambda first: F.slice(items, first, BLOCK))


def _found(text: Column, pattern: str, group: int, is_secret) -> Column:
    """Spans of a pattern's matches whose ``group`` passes, in code points.

    A match starts after all text between matches, and all matches, before it.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if group:
        sized = F.zip_with(matches, F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                           lambda m, v: F.struct(F.length(m).alias("n"), is_secret(v).alias("ok")))
    else:
        sized = F.transform(matches, lambda m: F.struct(F.length(m).alias("n"), is_secret(m).alias("ok")))
    placed = F.zip_with(F.split(text, pattern, -1), sized, lambda gap, m: F.struct(
        F.length(gap).alias("gap"), m["n"].alias("n"), m["ok"].alias("ok")))

    def step(acc: Column, m: Column) -> Column:
        start = acc["at"] + m["gap"]
        end = start + F.coalesce(m["n"], F.lit(0))
        return F.struct(end.alias("at"), F.when(m["ok"], F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end")))).otherwise(acc["spans"]).alias("spans"))

    def spans(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda acc, b: F.array_append(acc, F.element_at(acc, -1) + b["at"]))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), lambda b, at: F.transform(
            b["spans"], lambda s: F.struct((s["start"] + at).alias("start"), (s["end"] + at).alias("end")))))

    # Places count from the start of their block, then from where the blocks before it end.
    none = F.array().cast(SPANS)
    found = _with(placed, lambda items: _with(F.transform(_blocks(items), lambda block: F.aggregate(
        block, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)), spans))
    return F.when(text.rlike(pattern), found).otherwise(none)


def _apart(spans: Column, others: Column) -> Column:
    """The spans that touch none of the others; each block is compared with those in its reach."""
    blocks = _blocks(spans)
    near = F.transform(blocks, lambda block: F.filter(others, lambda o: (
        (o["start"] < F.element_at(block, -1)["end"]) & (F.element_at(block, 1)["start"] < o["end"]))))
    return F.flatten(F.zip_with(blocks, near, lambda block, some: F.filter(
        block, lambda s: ~F.exists(some, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))))


def secret_spans(docs: DataFrame, model: np.ndarray, into: str = "secrets") -> DataFrame:
    """Add the column ``into``: all secrets of a text as (start, kind number, end), by start and kind.

    Places are code points from 0, the end exclusive; kinds are numbered as in
    ``KINDS``. Random strings that touch a span of another kind are left to it.
    A null or empty text has none. Other columns stay, but one named ``into``
    is replaced.
    """
    ratios = F.lit(model)
    column = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def random(token: Column) -> Column:
        last = F.aggregate(
            _codes(token), F.struct(F.lit(START).alias("a"), F.lit(0.0).alias("sum")),
            lambda acc, b: F.struct(b.alias("a"), (acc["sum"] + F.get(ratios, acc["a"] * CODES + b)).alias("sum")),
            lambda acc: acc["sum"])
        return last >= LEAST_RATIO

    def any_length(token: Column) -> Column:
        return F.lit(True)

    made = (docs.withColumn("_secrets_assign", _found(column, ASSIGN, 2, lambda value: F.length(value) >= 6))
            .withColumn("_secrets_access", _found(column, ACCESS, 0, any_length))
            .withColumn("_secrets_hex", _found(column, HEX, 0, any_length))
            .withColumn("_secrets_random", _found(column, IDENTIFIER, 0, random)))
    base = F.concat("_secrets_assign", "_secrets_access", "_secrets_hex")
    apart = _with(base, lambda others: _apart(F.col("_secrets_random"), others))

    def of_kind(spans: Column, kind: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"),
                                                     s["end"].alias("end")))

    kinds = [of_kind(c, k) for k, c in enumerate((F.col("_secrets_assign"), F.col("_secrets_access"), F.col("_secrets_hex"), apart))]
    return made.withColumn(into, F.array_sort(F.concat(*kinds))).drop(
        "_secrets_assign", "_secrets_access", "_secrets_hex", "_secrets_random")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``.

    Spans come in order of their starts. The text is taken apart block by block,
    so no span makes the whole text be read again.
    """
    def in_piece(acc: Column, s: Column, piece: Column, origin: Column) -> Column:
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(s["start"] >= acc["at"], F.concat(
            acc["out"], F.array(F.substring(piece, acc["at"] - origin + 1, s["start"] - acc["at"]), F.lit(mark))))
            .otherwise(acc["out"]).alias("out"))

    def block_step(acc: Column, block: Column) -> Column:
        piece = F.substring(text, acc["at"] + 1, F.greatest(F.element_at(block, -1)["start"] - acc["at"], F.lit(0)))
        return F.element_at(F.transform(F.array(piece), lambda p: F.aggregate(
            block, F.struct(acc["at"].alias("at"), none.alias("out")), lambda a, s: in_piece(a, s, p, acc["at"]),
            lambda a: F.struct(a["at"].alias("at"), F.array_append(acc["out"], F.array_join(a["out"], "")).alias("out")))), 1)

    none = F.array().cast("array<string>")
    whole = F.aggregate(_blocks(spans), F.struct(F.lit(0).alias("at"), none.alias("out")), block_step, lambda acc: F.concat(
        F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
