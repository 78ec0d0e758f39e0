"""Token ids of whole texts, with every distinct word encoded once.

Both tokenizers used here split a text into words before they look for
tokens, so a text's ids are its words' ids one after another. A worker keeps
the ids of the words it has seen, up to a number of words, and looks them up
by position; only new words go to the tokenizer.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

# Words whose ids a worker keeps. More words are encoded again where they occur.
KEPT_WORDS = 500_000
# Texts are split into words in stretches of about so many characters.
STRETCH = 1 << 20

MARKED = re.compile(" +[^ ]*")
AFTER_WORD = re.compile("[^ ](?= )")
AFTER_SPACE = re.compile(r"[ \t\n\r\v\f]")
# Separator characters that Python takes for white space and the tokenizer doesn't.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# Characters outside Latin and Cyrillic, and one that changes when normalised again.
UNCOMMON = "[^!-\u012f\u0131-\u036f\u0400-\u052f]"
# Stands between the ids of two words; no vocabulary has it.
BETWEEN = 0xFFFFFFFF
# Characters that stand for single bytes in byte-level vocabularies: the printable ones of
# Latin-1 for themselves, and those from 256 on for the others in order. Space stays here.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = dict(zip([b for b in range(256) if b not in PRINTABLE], range(256, 512)))
del BYTE_CHARACTERS[32]
UNSPACED = re.compile(f"(?:\\S|[{SEPARATORS}])+")


def unspaced(text: str) -> list[str]:
    """Runs of characters between white space, as Unicode defines it."""
    return UNSPACED.findall(text) if any(c in text for c in SEPARATORS) else text.split()


class WordTable:
    """Ids of words as little-endian 32-bit numbers, each word encoded once."""

    def __init__(self, split: Callable[[str], list[str]], cut: re.Pattern,
                 encode: Callable[[list[str]], list[bytes]]):
        self.split, self.cut, self.encode = split, cut, encode
        self.known: dict[str, bytes] = {}

    def _stretches(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > STRETCH and (m := self.cut.search(text, start + STRETCH)):
            yield text[start:m.end()]
            start = m.end()
        yield text[start:]

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, for texts that are split together."""
        out = [b""] * len(texts)
        parts, at, size = [], [], 0

        def add() -> None:
            for i, ids in zip(at, self.look_up(parts)):
                out[i] += ids

        for i, text in enumerate(texts):
            for part in self._stretches(text):
                parts.append(self.split(part))
                at.append(i)
                size += len(part)
                if size > STRETCH:
                    add()
                    parts, at, size = [], [], 0
        add()
        return out

    def look_up(self, parts: list[list[str]]) -> list[bytes]:
        """The ids of each list of words."""
        known = self.known
        new = list(set().union(*parts).difference(known))
        known.update(zip(new, self.encode(new)))
        out = [b"".join(map(known.__getitem__, words)) for words in parts]
        for word in new[:max(len(known) - KEPT_WORDS, 0)]:
            del known[word]
        return out


def id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def tokenizer_file(name: str, folder: str | None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR of the worker."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordTable:
    """Words of a lower-case BPE vocabulary that drops white space, for the ``tokenizers`` library.

    The vocabulary's own pattern cuts a new word into runs of letters, digits
    and signs, which are looked up in a second table. Only new runs go to the
    tokenizer, many at a time; tokens that end a run tell their ids apart.
    Words with a special token or rarer scripts are encoded whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    cut = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "| ").findall
    suffix = settings["model"]["end_of_word_suffix"]
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
    special = [re.escape(t["content"]) for t in settings["added_tokens"]]
    whole = re.compile("|".join([*special, UNCOMMON])).search

    def encode_whole(words: list[str]) -> list[bytes]:
        return [id_bytes(e.ids) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    # Runs are normalised, cut and written as bytes already, so only the merges are left to do.
    merges = Tokenizer.from_str(json.dumps(settings | {"normalizer": None, "pre_tokenizer": None}))

    def encode_runs(runs: list[str]) -> list[bytes]:
        out = []
        as_bytes = " ".join(runs).encode().decode("latin-1").translate(BYTE_CHARACTERS).split(" ")
        for i in range(0, len(runs), 1000):
            some = as_bytes[i:i + 1000]
            ids = np.array(merges.encode_batch_fast([some], is_pretokenized=True, add_special_tokens=False)[0].ids, "<u4")
            stops = (4 * np.flatnonzero(ends[ids]) + 4).tolist()
            data = ids.tobytes()
            out += ([data[a:b] for a, b in zip([0, *stops], stops)] if len(stops) == len(some)
                    else encode_whole(runs[i:i + 1000]))
        return out

    runs = WordTable(cut, AFTER_SPACE, encode_runs)
    runs.known[" "] = id_bytes([BETWEEN])

    def encode(words: list[str]) -> list[bytes]:
        odd = [w for w in words if whole(w)] if whole("!".join(words)) else []
        made = dict(zip(odd, encode_whole(odd)))
        plain = [w for w in words if w not in made] if odd else words
        if plain:
            text = unicodedata.normalize("NFC", " ".join(plain)).lower()
            data = runs.look_up([cut(text)])[0]
            gaps = (4 * np.flatnonzero(np.frombuffer(data, "<u4") == BETWEEN)).tolist()
            made.update((w, data[a + 4:b]) for w, a, b in zip(plain, [-4, *gaps], [*gaps, len(data)]))
        return [made[w] for w in words]

    return WordTable(unspaced, AFTER_SPACE, encode)


@lru_cache(maxsize=2)
def piece_model(path: str):
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=2)
def marked_words(path: str) -> WordTable:
    """Words with the space before them, for a ``sentencepiece`` model.

    Raises ValueError where the model has a piece that goes on over a word's
    end, since its words cannot be encoded one by one.
    """
    model = piece_model(path)
    crossing = [p for p in map(model.id_to_piece, range(model.vocab_size())) if "\u2581" in p.lstrip("\u2581")]
    if crossing:
        raise ValueError(f"pieces cross words: {crossing[:3]}")
    last = len(model.encode("a"))

    def encode(words: list[str]) -> list[bytes]:
        # The model puts one space before a text itself, but not before an empty one.
        made = model.encode([w[1:] for w in words], num_threads=1)
        return [id_bytes(model.encode("a ")[last:] if w == " " else ids) for w, ids in zip(words, made)]

    return WordTable(MARKED.findall, AFTER_WORD, encode)


def id_lists(ids: list[bytes]) -> pa.ListArray:
    """Ids of many texts as one Arrow column of lists."""
    offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def text_groups(column: pa.Array, rows: int = 200) -> Iterator[tuple[int, list[str]]]:
    """A batch's texts, some rows at a time, with the first row's number; null is empty."""
    for i in range(0, len(column), rows):
        yield i, [x or "" for x in column.slice(i, rows).to_pylist()]
