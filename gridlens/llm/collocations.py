"""Collocations: phrases whose words stand together far more often than their parts suggest.

Counts are kept as sorted streams of phrases, one row each.  A phrase and what is
counted for its first words, its last words and the longer phrases around it are
neighbours in prefix or suffix order, so sort-merge joins walk two streams in
lockstep and no task ever holds a table of counts.

A phrase is at most as frequent as its parts.  So phrases are counted by length, and of the
longer ones only those whose two shorter parts may be frequent; a bitmap of
bounded size says which may.  It lets some rare ones pass and stops none that counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridlens.llm.membership import bitmap, may_hold
from gridlens.llm.stored import stored
from gridlens.llm.words import blocks, split_words

#: Phrases end at these characters, words also at a space or tab.
PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[[*b".,;:!?\n\v\f\r"]] = True
WORD_ENDS = PIECE_ENDS.copy()
WORD_ENDS[[*b" \t"]] = True

#: Text that a task counts at once, in bytes.
BLOCK = 1 << 20

UNKNOWN = "und"


class _Block:
    """The words of a block of texts, with a hash and a number for each (language, word)."""

    def __init__(self, block: pa.RecordBatch) -> None:
        words = split_words(block.column("text"), WORD_ENDS)
        self.words = words.array().dictionary_encode()
        langs = pc.fill_null(block.column("lang"), UNKNOWN).dictionary_encode()
        self.langs = langs.dictionary
        self.lang = np.repeat(langs.indices.to_numpy(), words.per_text).astype(np.int64)
        seeds = np.array([xxh64_intdigest(x.encode()) for x in self.langs.to_pylist()], dtype="u8")
        hashes = np.fromiter((xxh64_intdigest(w.encode()) for w in self.words.dictionary.to_pylist()), "u8", len(self.words.dictionary))
        own = self.words.indices.to_numpy().astype(np.int64)
        self.number = self.lang * len(hashes) + own
        self.numbers = len(seeds) * len(hashes)
        self.hash = hashes[own] ^ seeds[self.lang] if len(own) else np.zeros(0, "u8")
        #: Words of one piece of text have the same number here.
        self.piece = np.cumsum(PIECE_ENDS[words.data])[words.stops - 1]

    def phrases(self, size: int) -> np.ndarray:
        """Where phrases of `size` words start."""
        last = max(0, len(self.piece) - size + 1)
        return np.flatnonzero(self.piece[:last] == self.piece[size - 1 :][:last])

    def hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        """A hash of each phrase and its language."""
        h = np.zeros(len(starts), "u8")
        for k in range(size):
            h = (h ^ self.hash[starts + k]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        return h

    def counts(self, starts: np.ndarray, size: int) -> pa.RecordBatch:
        """Different phrases with their number of occurrences."""
        keys, kinds = self.number[starts], self.numbers
        for k in range(1, size):
            if kinds * self.numbers >= 1 << 63:
                keys = np.unique(keys, return_inverse=True)[1]
                kinds = len(keys)
            keys = keys * self.numbers + self.number[starts + k]
            kinds *= self.numbers
        _, first, n = np.unique(keys, return_index=True, return_counts=True)
        at = starts[first]
        words = [self.words.dictionary.take(self.words.indices.take(pa.array(at + k))) for k in range(size)]
        phrase = pc.binary_join_element_wise(*words, " ") if size > 1 else words[0]
        return pa.RecordBatch.from_arrays([self.langs.take(pa.array(self.lang[at])), phrase, pa.array(n)], names=["lang", "phrase", "n"])


def _count(texts: DataFrame, size: int, frequent: np.ndarray | None) -> DataFrame:
    """(lang, phrase, n) of all phrases of `size` words whose shorter parts are in the bitmap."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, limit=BLOCK):
            block = _Block(rows)
            starts = block.phrases(size)
            if frequent is not None and len(starts):
                parts = block.phrases(size - 1)
                may = np.zeros(len(block.number), dtype=bool)
                may[parts] = may_hold(frequent, block.hashes(parts, size - 1))
                starts = starts[may[starts] & may[starts + 1]]
            yield block.counts(starts, size)

    found = texts.mapInArrow(count, "lang string, phrase string, n bigint")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _may_be(phrases: DataFrame, size: int) -> np.ndarray:
    """A bitmap of the hashes of phrases."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, limit=BLOCK):
            block = _Block(rows)
            yield pa.RecordBatch.from_arrays([pa.array(block.hashes(block.phrases(size), size).view("i8"))], names=["key"])

    return bitmap(phrases.select("lang", F.col("phrase").alias("text")).mapInArrow(hashed, "key bigint"), phrases.count())


def _part(phrase: Column, first: Column | int, n: Column | int) -> Column:
    """`n` words of a phrase, from the `first` on."""
    return F.array_join(F.slice(F.split(phrase, " "), F.lit(first), F.lit(n)), " ")


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> tuple[DataFrame, DataFrame]:
    """Counts (lang, phrase, size, n) of phrases that occur `least` times, and the words of each lang (lang, total).

    Every occurrence in `docs` (text, lang) counts.  Phrases have up to `longest` words and do not cross
    line ends or the characters . , ; : ! ?
    """
    texts = docs.select("text", F.col("lang").cast("string").alias("lang"))
    words = stored(_count(texts, 1, None), "phrase_counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    levels = [words.where(F.col("n") >= least)]
    for size in range(2, longest + 1):
        frequent = _may_be(levels[-1], size - 1)
        levels.append(stored(_count(texts, size, frequent).where(F.col("n") >= least), "phrase_counts"))
    sized = [level.select("lang", "phrase", F.lit(size).alias("size"), "n") for size, level in enumerate(levels, 1)]
    return reduce(DataFrame.unionByName, sized), totals


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, share: int = 50) -> DataFrame:
    """The `top` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase of 2 to `longest` words that occurs `a` times, `least` at least, is cut in two; its parts occur
    `l` and `r` times and its score is a * a * 1,000,000 / (l * r), rounded down, at the cut where it is lowest
    (the first of equals).  A phrase is left out when a longer one around it has at least `share` per
    cent of its occurrences.  `n` counts all words of the language.  Ties go to the more frequent phrase,
    then to the first in byte order.

    A-Z are lower-cased.  A null or empty text has no words; a null lang is "und".  Repeated rows count
    each time; other columns are ignored.  Counts may have 15 digits.
    """
    grams, totals = phrase_counts(docs, longest, least)
    phrases = stored(grams.where("size > 1"), "phrases")

    # Prefix order brings each phrase to the counts of its first words, suffix order to those of its last.
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": _part(F.col("phrase"), 1, F.col("k")), "last": _part(F.col("phrase"), F.col("k") + 1, F.col("size"))})
    by_prefix = grams.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")).hint("merge")
    by_suffix = grams.select("lang", F.col("phrase").alias("last"), F.col("n").alias("r")).hint("merge")
    both = cuts.join(by_prefix, ["lang", "first"]).join(by_suffix, ["lang", "last"])
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r"))
    scored = both.withColumns({"above": F.lit(1_000_000).cast("decimal(7,0)") * a * a, "below": l * r}).withColumn("score", F.expr("above div below"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")

    # The same orders bring each phrase to the longer ones that start or end with it.
    inner = F.explode(F.array(_part(F.col("phrase"), 1, F.col("size") - 1), _part(F.col("phrase"), 2, F.col("size"))))
    around = phrases.where("size > 2").select("lang", "size", F.col("n").alias("longer"), inner.alias("phrase"))
    for size in range(longest - 1, 2, -1):  # what surrounds a phrase also surrounds its parts
        more = around.where(F.size(F.split("phrase", " ")) == size)
        around = around.unionByName(more.select("lang", "size", "longer", F.explode(F.array(_part(F.col("phrase"), 1, size - 1), _part(F.col("phrase"), 2, size))).alias("phrase")))
    extensions = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = lowest.join(extensions.hint("merge"), ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = own.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= top)
    return best.join(totals.withColumnRenamed("total", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
