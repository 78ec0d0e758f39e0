"""Find the licence of every file from its text, and pass it down the folders.

Files are compared with known licences by the cosine of TF-IDF vectors in
three ways: every line with short notices, every run of words with the
standard headers and short licence texts, wherever lines break, and the whole
file with the long licence texts. How rare a word is comes from all lines of
all files. A file without a licence of its own takes that of the nearest
folder above it that has a licence file.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files as package_files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.arrow_text import LOWER, PLAIN, U64, blocks, counts_to_rows, lines, runs, span_hashes, utf8
from pricewell.llm.stages import python_ready, stored

NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "BSD-3-Clause": "Licensed under the 3-clause BSD License",
    "BSD-2-Clause": "Licensed under the 2-clause BSD License",
    "GPL-3.0": "Licensed under the GNU General Public License, version 3",
    "GPL-2.0": "Licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "LGPL-2.1": "Licensed under the GNU Lesser General Public License, version 2.1",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
}
GNU = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public "
       "License as published by the Free Software Foundation, either version {}, or (at your option) any later version.")
CC = "Creative Commons Attribution{} 4.0 International {}License"
# Standard headers of source files, and the titles of Creative Commons licences.
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may '
                "not use this file except in compliance with the License. You may obtain a copy of the License at "
                "http://www.mozilla.org/MPL/"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("GPL-1.0", GNU.format("program", "", "1")),
    ("GPL-2.0", GNU.format("program", "", "2 of the License")),
    ("GPL-3.0", GNU.format("program", "", "3 of the License")),
    ("LGPL-2.0", GNU.format("library", "Library ", "2 of the License")),
    ("LGPL-2.1", GNU.format("library", "Lesser ", "2.1 of the License")),
    ("LGPL-3.0", GNU.format("library", "Lesser ", "3 of the License")),
    ("AGPL-3.0", GNU.format("program", "Affero ", "3 of the License")),
    *((f"CC-BY{short}-4.0", CC.format(terms, public)) for public in ("", "Public ") for short, terms in (
        ("", ""), ("-NC", "-NonCommercial"), ("-SA", "-ShareAlike"), ("-ND", "-NoDerivatives"),
        ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", "-NonCommercial-NoDerivatives"))),
]
# Texts of so many words at most are looked for anywhere in a file, longer ones are compared with all of it.
PASSAGE_WORDS = 400
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"

# Words are counted by so many leading bits of their hashes: a table of 2 MB.
WORD_BITS = 18


def known_texts() -> list[tuple[str, str]]:
    """Licence names with standard headers and full texts, those of this package's ``licence_texts``."""
    folder = package_files("pricewell.llm") / "licence_texts"
    return HEADERS + sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir()
                            if f.name.endswith(".txt"))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and numbers of all words, and for each text the index of its first word."""
    starts, ends, first = runs(data, offsets, PLAIN)
    return starts, (span_hashes(data, starts, ends, LOWER) >> U64(64 - WORD_BITS)).astype(np.int64), first


def _terms(of: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of each line or text: its number, word number and count."""
    key, count = np.unique((of << WORD_BITS) | word, return_counts=True)
    return key >> WORD_BITS, key & ((1 << WORD_BITS) - 1), count


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = np.zeros(1 << WORD_BITS, np.int64), 0
    for batch in batches:
        data, offsets = utf8(batch.column(0))
        for i, j in blocks(offsets):
            line_start, _, first = lines(data, offsets[i:j + 1])
            starts, word, _ = _words(data, offsets[i:j + 1])
            total += np.bincount(_terms(np.searchsorted(line_start, starts, "right") - 1, word)[1], minlength=len(total))
            n += int(first[-1])
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total[used], n))], ["word", "n"])


def _damped(count: np.ndarray) -> np.ndarray:
    """Word counts for long texts, where common words would outweigh all others."""
    return 1 + np.log(count)


class _Templates:
    """Vectors of length 1 of some licence texts, over the words that they hold."""

    def __init__(self, texts: list[tuple[str, str]], rarity: np.ndarray, weigh=lambda count: count):
        self.names, self.weigh = [name for name, _ in texts], weigh
        _, words, first = _words(*utf8(pa.array([text for _, text in texts], pa.string())))
        self.sizes = np.diff(first)
        of, word, count = _terms(counts_to_rows(first), words)
        self.known, place = np.unique(word, return_inverse=True)
        self.vectors = np.zeros((len(texts), len(self.known) + 1))  # the last place is for all other words
        self.vectors[of, place] = weigh(count) * rarity[word]
        self.vectors /= np.maximum(np.sqrt((self.vectors ** 2).sum(axis=1)), 1e-9)[:, None]

    def places(self, word: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.known, word)
        at[np.append(self.known, -1)[at] != word] = len(self.known)
        return at

    def cosines(self, of: np.ndarray, word: np.ndarray, count: np.ndarray, n: int, rarity: np.ndarray) -> np.ndarray:
        """Cosine of each of ``n`` lines or texts, given by their distinct words, with each template."""
        weight, at = self.weigh(count) * rarity[word], self.places(word)
        length = np.maximum(np.sqrt(np.bincount(of, weight ** 2, minlength=n)), 1e-9)
        hit = at < len(self.known)
        of, weight, at = of[hit], weight[hit], at[hit]
        out = np.zeros((n, len(self.names)))
        for k, vector in enumerate(self.vectors):
            out[:, k] = np.bincount(of, weight * vector[at], minlength=n) / length
        return out

    def best_runs(self, word: np.ndarray, first: np.ndarray, rarity: np.ndarray, least: float) -> np.ndarray:
        """Highest cosine of each template with a run of as many words in each text, or 0 where below ``least``.

        Runs end with their text, but have half of the template's words at
        least. A run's vector is no shorter than if its words were all
        distinct; only texts that could pass with that length are measured.
        """
        n, out = len(word), np.zeros((len(first) - 1, len(self.names)))
        weight, at, row, start = rarity[word], self.places(word), counts_to_rows(first), np.arange(len(word))
        squares = np.concatenate([[0], np.cumsum(weight ** 2)])
        for k, (vector, size) in enumerate(zip(self.vectors, self.sizes.tolist())):
            stop = np.minimum(start + size, first[row + 1])
            dots = np.concatenate([[0], np.cumsum(weight * vector[at])])
            could = (dots[stop] - dots[:n] >= (least - 1e-6) * np.sqrt(squares[stop] - squares[:n])) & (2 * (stop - start) >= size)
            for t in np.unique(row[could]).tolist():
                own = slice(first[t], first[t + 1])
                dot = np.concatenate([[0], np.cumsum(weight[own] * vector[at[own]])])
                begin = np.arange(len(dot) - max(-(-size // 2), 1))
                length = np.sqrt(_run_squares(word[own], weight[own] ** 2, size)[begin])
                out[t, k] = ((dot[np.minimum(begin + size, len(dot) - 1)] - dot[begin]) / length).max()
        return np.where(out >= least, out, 0)


def _run_squares(word: np.ndarray, square: np.ndarray, size: int) -> np.ndarray:
    """Squared length of the vector of the ``size`` words from each place on.

    A word that a run holds c times adds c^2 squares: one for each place and
    two for each pair of places. Every place or pair is added to all runs with it.
    """
    n, order = len(word), np.argsort(word, kind="stable")
    change = np.zeros(n + 1)
    for back in range(min(size, n)):
        early, late = order[:n - back], order[back:]
        near = (word[early] == word[late]) & (late - early < size)
        if not near.any():
            break
        early, late = early[near], late[near]
        added = square[late] * (2 if back else 1)
        change += np.bincount(np.maximum(late - size + 1, 0), added, n + 1) - np.bincount(early + 1, added, n + 1)
    return np.cumsum(change[:-1])


def _compare(rarity: np.ndarray, notices: dict[str, str], texts: list[tuple[str, str]], least: float):
    short = [len(_words(*utf8(pa.array([text])))[1]) <= PASSAGE_WORDS for _, text in texts]
    by_line = _Templates([(name, text.replace("\n", " ")) for name, text in notices.items()], rarity)
    by_run = _Templates([t for t, s in zip(texts, short) if s], rarity)
    by_file = _Templates([t for t, s in zip(texts, short) if not s], rarity, _damped)
    names = np.array(by_line.names + by_run.names + by_file.names, object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for i, j in blocks(offsets):
                line_start, _, line_first = lines(data, offsets[i:j + 1])
                starts, word, first = _words(data, offsets[i:j + 1])
                of_line = _terms(np.searchsorted(line_start, starts, "right") - 1, word)
                cosine = np.concatenate([
                    np.maximum.reduceat(by_line.cosines(*of_line, line_first[-1], rarity), line_first[:-1], axis=0),
                    by_run.best_runs(word, first, rarity, least),
                    by_file.cosines(*_terms(counts_to_rows(first), word), j - i, rarity)], axis=1)
                best = cosine.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(names[best], pa.string()),
                     pa.array(cosine[np.arange(j - i), best])], ["path", "licence", "score"])
    return run


def scan_licences(files: DataFrame, notices: dict[str, str] | None = None, least_score: float = 0.7,
                  texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """The licence of every file, its own or its folder's.

    ``files`` has ``path`` (parts joined by "/") and ``text``; other columns are
    ignored. ``notices`` gives a short notice for each licence name, ``texts``
    names with headers and licence texts (``known_texts`` if not given). Of
    several licences in one file the best match counts.

    Returns one row per distinct path: ``path``, ``licence`` (null where there
    is none), ``score`` (cosine with the text found) and ``inherited_from`` (the
    folder, "" for the top one, or null for a file's own licence). Of several
    rows with one path the best score counts, ties going to the greater licence
    name. Rows without a path are left out. Null and empty texts have no licence.
    """
    read = python_ready(files.where("path IS NOT NULL").select(
        F.col("path").cast("string").alias("path"), F.col("text").cast("string").alias("text")))
    counted = read.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    word, n = counted["word"].to_numpy(), counted["n"].to_numpy().astype(float)
    total = n[word < 0].sum()
    rarity = np.full(1 << WORD_BITS, np.log1p(total) + 1)
    rarity[word[word >= 0]] = np.log((1 + total) / (1 + n[word >= 0])) + 1
    best = F.max(F.struct("score", "licence")).alias("best")
    compare = _compare(rarity, notices or NOTICES, known_texts() if texts is None else texts, least_score)
    found = stored(read.mapInArrow(compare, "path string, licence string, score double")
                   .groupBy("path").agg(best).select("path", "best.*"))
    own, none = found.where(F.col("score") >= least_score), found.where(F.col("score") < least_score)

    def folder(path):
        return F.regexp_replace(path, "/?[^/]*$", "")

    folders = (own.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE))
               .groupBy(folder(F.col("path")).alias("folder")).agg(best).select("folder", "best.*"))
    parts = F.split(folder(F.col("path")), "/")
    above = none.select("path", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)),
                                                      lambda k: F.array_join(F.slice(parts, 1, k), "/"))).alias("folder"))
    nearest = (above.join(folders, "folder").groupBy("path")
               .agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "licence", "score")).alias("up")))
    passed = none.select("path").join(nearest, "path", "left").select(
        "path", "up.licence", "up.score", F.col("up.folder").alias("inherited_from"))
    return own.select("path", "licence", "score", F.lit(None).cast("string").alias("inherited_from")).union(passed)
