"""Whole texts as NumPy arrays: words, hashes and blocks of an Arrow column.

The operators of this package read texts batch by batch in ``mapInArrow``.
Here a string column becomes its UTF-8 bytes and offsets, without copies,
and words and their 64-bit hashes are found for many texts at once. Words
are runs of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

U64 = np.uint64
GOLDEN = U64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# Spans are hashed in stretches of this many bytes; longer words one by one.
STRETCH = 1 << 18
LONG_WORD = 1 << 12


def step(k: int) -> np.uint64:
    """The k-th multiple of an odd constant, modulo 2^64: a seed for ``mix``."""
    return U64(k * int(GOLDEN) & 0xFFFFFFFFFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTES = mix(np.arange(1, 257, dtype=U64) * GOLDEN)
LOWER = BYTES.copy()
LOWER[65:91] = BYTES[97:123]
BASE = 0xD1342543DE82EF95
POWERS = np.concatenate([[U64(1)], np.cumprod(np.full(STRETCH + LONG_WORD, BASE, U64))])
INVERSES = np.concatenate([[U64(1)], np.cumprod(np.full(STRETCH, pow(BASE, -1, 1 << 64), U64))])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets (one more than rows) of a string column; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def blocks(offsets: np.ndarray, limit: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold ``limit`` bytes at most, or one longer text."""
    start, n = 0, len(offsets) - 1
    while start < n:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), n)
        yield start, stop
        start = stop


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word.

    The third array has one entry more than there are texts.
    """
    lo, hi = int(offsets[0]), int(offsets[-1])
    inside = np.zeros(hi - lo + 2, bool)
    inside[1:-1] = ~SPACE[data[lo:hi]]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1] - lo
    cuts = cuts[(cuts > 0) & (cuts < hi - lo)]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # a text ends and the next begins inside a run
    starts[joined] = True
    ends[joined] = True
    first = np.flatnonzero(starts) + lo
    return first, np.flatnonzero(ends) + lo, np.searchsorted(first, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                table: np.ndarray = BYTES) -> np.ndarray:
    """64-bit hash of the bytes of each span; spans are sorted and don't overlap.

    ``table`` gives every byte its value; ``LOWER`` takes A-Z for a-z.
    """
    out = np.empty(len(starts), U64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(starts, base + STRETCH, "left"))
        s, e = starts[i:j] - base, ends[i:j] - base
        e = np.where(e - s > LONG_WORD, s, e)
        x = table[data[base:base + e.max(initial=0)]]
        x *= POWERS[:len(x)]
        total = np.concatenate([[U64(0)], np.cumsum(x, dtype=U64)])
        out[i:j] = (total[e] - total[s]) * INVERSES[s]
        i = j
    for k in np.flatnonzero(ends - starts > LONG_WORD):
        word = data[starts[k]:ends[k]].tobytes()
        out[k] = xxhash.xxh3_64_intdigest(word.lower() if table is LOWER else word)
    return mix(out + (ends - starts).astype(U64) * GOLDEN)


def counts_to_rows(first: np.ndarray) -> np.ndarray:
    """Row number of each element, from the index of every row's first element."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, cut at line feeds, and for each text the index of its first line.

    Every text has one line at least, which may be empty.
    """
    lo, hi = int(offsets[0]), int(offsets[-1])
    feeds = np.flatnonzero(data[lo:hi] == 10) + lo
    before = np.searchsorted(feeds, offsets)
    n = len(offsets) - 1
    first = before + np.arange(n + 1)
    starts, ends = np.empty(len(feeds) + n, np.int64), np.empty(len(feeds) + n, np.int64)
    own = np.ones(len(starts), bool)
    own[first[:-1]] = False
    starts[first[:-1]], starts[own] = offsets[:-1], feeds + 1
    own[:] = True
    own[first[1:] - 1] = False
    ends[first[1:] - 1], ends[own] = offsets[1:], feeds
    return starts, ends, first


# 0 space, 1 letters (and every byte of a character beyond ASCII), 2 digits, 3 signs.
KIND = np.full(256, 3, np.uint8)
KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
KIND[48:58] = 2
KIND[SPACE] = 0
# Letters and digits alone; everything else parts them.
PLAIN = np.where(KIND % 3 > 0, 1, 0).astype(np.uint8)


def runs(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``words``, for runs of bytes of one kind; kind 0 parts them."""
    lo, hi = int(offsets[0]), int(offsets[-1])
    kind = kinds[data[lo:hi]]
    change = np.ones(hi - lo + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets - lo] = True
    edges = np.flatnonzero(change)
    inside = kind[edges[:-1]] > 0
    starts = edges[:-1][inside] + lo
    return starts, edges[1:][inside] + lo, np.searchsorted(starts, offsets)
