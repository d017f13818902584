"""Quality rules for documents, run as a short-circuit cascade.

A document stays if no rule rejects it, so the order of the rules changes
nothing but the cost.  `ordered` times each rule on a sample and counts what it
rejects there; rules that reject most for their cost come first, and a document
that one rule rejects is not tested by later, dearer rules.

Toxic texts are known by terms learned from labelled documents in any language;
their share of a text's words counts, so that a long text may quote a few.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.expressions import let, unused

SYMBOLS = "[#*$%&|<>]"

#: A document's word position takes so many low bits of a sort key, the window's hash the rest.
POSITION_BITS = 28


def words(text: Column) -> Column:
    """Words of a text: runs of characters other than spaces and \\t \\n \\v \\f \\r; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), "")


def word_chars(w: Column) -> Column:
    """Code points in the words."""
    return F.length(F.array_join(w, "")).cast("bigint")


def n_symbols(text: Column) -> Column:
    """Characters that text made by machines or markup has many of."""
    return F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("bigint")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint"))


def n_repeat_words(w: Column) -> Column:
    """Words in windows of three that occur at least twice in the text, the first occurrence included.

    Windows are sorted by hash to find the few that may be repeated; these are
    then compared word by word.
    """
    low = (1 << POSITION_BITS) - 1

    def keys(w: Column) -> Column:
        last = F.greatest(F.size(w) - 2, F.lit(0))
        return F.transform(
            F.slice(w, F.lit(1), last),
            lambda a, i: F.xxhash64(a, F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("bigint")),
        )

    def same_hash(sorted_keys: Column) -> Column:
        def like(x: Column, other: Column) -> Column:
            return F.coalesce(F.shiftright(x.bitwiseXOR(other), POSITION_BITS) == 0, F.lit(False))

        return F.filter(sorted_keys, lambda x, k: like(x, F.get(sorted_keys, k - 1)) | like(x, F.get(sorted_keys, k + 1)))

    def windows(w: Column, found: Column) -> Column:
        def window(x: Column) -> Column:
            at = x.bitwiseAND(F.lit(low)).cast("int")
            return F.struct(F.struct(F.get(w, at), F.get(w, at + 1), F.get(w, at + 2)).alias("words"), at.alias("at"))

        return F.array_sort(F.transform(found, window))

    def repeated(x: Column) -> Column:
        def like(a: Column, b: Column) -> Column:
            return F.coalesce(a["words"] == b["words"], F.lit(False))

        return F.filter(x, lambda a, k: like(a, F.get(x, k - 1)) | like(a, F.get(x, k + 1)))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda a, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - a, F.lit(3))).cast("bigint"))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    def count(w: Column) -> Column:
        found = let(F.sort_array(keys(w)), same_hash)
        again = let(windows(w, found), repeated)
        return let(F.sort_array(again["at"]), covered)

    return let(w, count)


def _plain_words(text: Column) -> Column:
    """Runs of letters in lower case, and empty strings."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}]+")


def toxic_terms(docs: DataFrame, labels: DataFrame, texts: int = 20_000, least: int = 3, ratio: int = 20, most: int = 2000) -> list[str]:
    """Words that set toxic texts apart, learned from `docs` (doc_id, text) and `labels` (doc_id, toxic 0 or 1).

    A term is in at least `least` different toxic texts, and in a share of them
    that is `ratio` times its share of the others.  Learning takes about `texts`
    labelled rows of each kind, drawn by doc_id, and keeps the `most` terms found
    in most toxic texts.  Without toxic rows there are no terms.  Rows with a null
    doc_id, label or text teach nothing; equal texts count once.
    """
    rows = {r.toxic: r["count"] for r in labels.where("toxic in (0, 1) and doc_id is not null").groupBy("toxic").count().collect()}
    if not rows.get(1):
        return []
    share = F.when(F.col("toxic") == 1, texts / rows[1]).when(F.col("toxic") == 0, texts / rows.get(0, 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), 1 << 20) < share * (1 << 20)).select("doc_id", "toxic").distinct()
    known = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
    words = F.array_remove(F.array_distinct(_plain_words(F.col("text"))), "")
    # The empty word stands for the text itself, so its counts are the numbers of texts.
    by_text = known.groupBy(F.xxhash64("text", F.octet_length("text")), "toxic").agg(F.first("text").alias("text"))
    counts = by_text.select("toxic", F.explode(F.concat(F.array(F.lit("")), words)).alias("word")).groupBy("word")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).where(F.col("toxic") >= least).cache()
    total = counts.where("word = ''").first()
    found = []
    if total:
        telling = F.col("toxic") * max(1, total.clean) >= ratio * (F.col("clean") + 1) * total.toxic
        found = counts.where(telling & (F.col("word") != "")).orderBy(F.desc("toxic"), "word").limit(most).collect()
    counts.unpersist()
    return [r.word for r in found]


def n_toxic(text: Column, terms: list[str]) -> Column:
    """Words of a text that are among the terms."""
    if not terms:
        return F.lit(0).cast("bigint")

    def count(plain: Column) -> Column:
        found = F.array_intersect(plain, F.split(F.lit(" ".join(terms)), " "))
        return let(found, lambda few: F.size(F.filter(plain, lambda w: F.array_contains(few, w))).cast("bigint"))

    return let(_plain_words(text), count)


Feature = Callable[[Column, Column], Column]


def features(terms: list[str]) -> dict[str, Feature]:
    """Each feature of a document, from its text and its words; `terms` are toxic ones."""
    return {
        "n_words": lambda text, w: F.size(w).cast("bigint"),
        "word_chars": lambda text, w: word_chars(w),
        "n_symbols": lambda text, w: n_symbols(text),
        "n_dup_lines": lambda text, w: n_dup_lines(text),
        "n_repeat_words": lambda text, w: n_repeat_words(w),
        "n_toxic": lambda text, w: n_toxic(text, terms),
    }


@dataclass(frozen=True)
class Rule:
    """Rejects documents whose `features` fulfil a condition."""

    name: str
    features: tuple[str, ...]
    rejects: Callable[..., Column]


BASE_RULES = (
    Rule("too short", ("n_words",), lambda n: n < 50),
    Rule("repeats itself", ("n_words", "n_repeat_words"), lambda n, repeated: 100 * repeated > 50 * n),
)

RULES = (
    *BASE_RULES,
    Rule("odd word length", ("n_words", "word_chars"), lambda n, chars: (chars < 2 * n) | (chars > 14 * n)),
    Rule("symbols", ("n_words", "n_symbols"), lambda n, symbols: 10 * symbols > n),
    Rule("repeated lines", ("n_words", "n_dup_lines"), lambda n, lines: (lines > 5) & (20 * lines > n)),
    Rule("toxic", ("n_words", "n_toxic"), lambda n, toxic: (toxic >= 2) & (100 * toxic >= n)),
)


def with_features(docs: DataFrame, terms: list[str]) -> DataFrame:
    """`docs` with every feature of each whole text; columns of these names are replaced."""
    w = unused("words", docs)
    split = docs.withColumn(w, words(F.col("text")))
    return split.withColumns({name: of(F.col("text"), F.col(w)) for name, of in features(terms).items()}).drop(w)


def rejected(rules: Iterable[Rule], terms: list[str]) -> Column:
    """Whether a rule rejects a document, straight from its text; rules after the first that does are not tested."""
    text, known = F.col("text"), features(terms)
    return let(words(text), lambda w: reduce(or_, (rule.rejects(*(known[name](text, w) for name in rule.features)) for rule in rules)))


def ordered(docs: DataFrame, terms: list[str], rules: tuple[Rule, ...] = RULES, share: float = 0.05, most: int = 2000) -> list[Rule]:
    """The rules by documents rejected per second, measured on a sample of at most `most` documents."""
    sample = docs.select("text").sample(share, seed=1).limit(most).cache()
    sample.count()
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        gain[rule] = sample.where(rejected([rule], terms)).count() / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=gain.get, reverse=True)


def passes(rules: Iterable[Rule]) -> Column:
    """Whether a document with features passes all rules, tested in their order until one rejects it."""
    return ~reduce(or_, (rule.rejects(*map(F.col, rule.features)) for rule in rules))


def keep_good(docs: DataFrame, terms: list[str], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that no rule rejects, unchanged; a null text is too short.  `terms` are toxic ones."""
    return docs.where(~rejected(ordered(docs, terms, rules), terms))
