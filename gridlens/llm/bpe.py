"""Exact byte-pair encoding by dynamic programming over text prefixes.

Replaying merges one by one is not needed to find the encoding of a word.  The
encoding of every prefix ends in exactly one token: the token that ends there,
starts where another prefix ends, and can stand beside that prefix's own last
token (their seam is never merged).  An automaton over the vocabulary yields
the tokens that end at each byte, the last token of each prefix is stored, and
following these tokens back from the end gives the ids.

Encodings equal those of the tokenizer that the vocabulary file belongs to:
byte-level BPE, texts split by the pattern below, special tokens recognised
inside texts, none added.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gridlens.llm.remembered import Remembered
from gridlens.llm.words import blocks

#: Texts are split into these pieces; no token spans two of them.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for ASCII texts, where the standard library's patterns are faster.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)

#: New pieces that a task remembers before it forgets the unused ones before them.
REMEMBERED = 300_000


def pieces_of(text: str) -> list[str]:
    """The pieces of a text, in order; joined they are the text."""
    return (ASCII_PIECES if text.isascii() else PIECES).findall(text)


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character: itself, or one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of a byte-level BPE vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        model, splitter = data["model"], data.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or data.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        letters = _byte_of_letter()
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in model["vocab"].items()}
        self.special = {x["content"]: x["id"] for x in data.get("added_tokens", [])}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.born = dict.fromkeys(model["vocab"].values(), -1)  # the merge that makes a token; bytes come first
        self.merge_of: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            token, pair = model["vocab"][left + right], (model["vocab"][left], model["vocab"][right])
            if token in self.halves:
                raise ValueError(f"{path} makes token {token} by two merges")
            self.halves[token], self.born[token], self.merge_of[pair] = pair, rank, rank
        self.fits = lru_cache(1 << 18)(self._fits)
        self.usable: set[int] = set()
        for token in sorted(self.born, key=self.born.get):
            pair = self.halves.get(token)
            if not pair or (self.usable.issuperset(pair) and self._fits(*pair, self.born[token])):
                self.usable.add(token)

    def _fits(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether merging leaves `left` and `right` side by side.

        Go back in time from the finished tokens.  Whenever the two parts that
        touch the seam could have merged before the next merge beside it, they
        would have.  Of equal merges the left one comes first.
        """
        born, merge_of = self.born, self.merge_of
        while True:
            if merge_of.get((left, right), until) < until:
                return False
            if born[left] > born[right]:
                until = born[left]
                left = self.halves[left][1]
            elif born[right] >= 0:
                until = born[right] + 1
                right = self.halves[right][0]
            else:
                return True


class Encoder(Remembered):
    """Maps pieces of text to their ids as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__(REMEMBERED)
        self.vocabulary = vocabulary
        self.tokens = ahocorasick.Automaton()
        for token in vocabulary.usable:
            text = vocabulary.bytes_of[token]
            self.tokens.add_word(text.decode("latin-1"), (token, len(text)))
        self.tokens.make_automaton()
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")") if vocabulary.special else None

    def ids(self, piece: str) -> list[int]:
        """Token ids of one piece."""
        text = piece.encode().decode("latin-1")  # one character for each byte
        last, fits, done = [(-1, 0)] * (len(text) + 1), self.vocabulary.fits, -1
        for end, found in self.tokens.iter(text):
            if end == done:  # this prefix has its token
                continue
            before = end + 1 - found[1]
            if not before or fits(last[before][0], found[0]):
                last[end + 1], done = found, end
        ids, end = [], len(text)
        while end:
            token, length = last[end]
            ids.append(token)
            end -= length
        return ids[::-1]

    def compute(self, piece: str) -> bytes:
        """The packed ids of one piece."""
        return np.array(self.ids(piece), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text."""
        parts = self.specials.split(text) if self.specials else [text]
        special = self.vocabulary.special
        return b"".join(
            np.array([special[part]], dtype="<u4").tobytes() if k % 2 else b"".join(map(self.__getitem__, pieces_of(part)))
            for k, part in enumerate(parts)
        )

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(1)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, built once in each Python process."""
    return Encoder(Vocabulary(path))


def encode_documents(docs: DataFrame, vocabulary: str, decoded: bool = False) -> DataFrame:
    """Add `ids`, the packed token ids of each whole text, and with `decoded` the text that they decode to.

    `vocabulary` is a file that every executor can open.  Rows stay in their
    partitions, and texts are encoded some megabytes at a time.  A null or
    empty text has no ids and decodes to an empty text.  Other columns are
    kept; columns named `ids` or `decoded` are replaced.
    """
    added = [T.StructField("ids", T.BinaryType())] + [T.StructField("decoded", T.StringType())] * decoded
    kept = [f for f in docs.schema if f.name not in {a.name for a in added}]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(vocabulary)
        for block in blocks(batches):
            ids = [codec.encode(text or "") for text in block.column("text").to_pylist()]
            columns = [block.column(f.name) for f in kept] + [pa.array(ids, pa.binary())]
            if decoded:
                columns.append(pa.array(map(codec.decode, ids), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in kept + added])

    return docs.select([f.name for f in kept]).mapInArrow(encode, T.StructType(kept + added))
