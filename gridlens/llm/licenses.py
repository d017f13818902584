"""Licence texts and notices in documents, by word-bigram similarity to templates.

Texts are compared as lower-case words, so line breaks, comment signs and
punctuation do not matter, and a notice is found anywhere: in a sentence, in a
file's header or as the whole text.  A template is compared with stretches of a
document that are as long as itself; the Dice coefficient of their word bigrams says how
alike they are.  It cannot reach the threshold unless enough of the template's
bigrams occur in the document, which rules out nearly every template at once.
"""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.expressions import let
from gridlens.llm.license_templates import TEMPLATES


def _bigrams(text: Column) -> Column:
    words = F.split(F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")), " ")
    return let(words, lambda w: F.transform(F.slice(w, F.lit(2), F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: F.concat_ws(" ", F.get(w, i), x)))


def _strings(values: list[str]) -> Column:
    """A constant array of strings without line breaks."""
    return F.split(F.lit("\n".join(values)), "\n")


def _common(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b))


def _rank(x: Column) -> Column:
    """Greater for the stretch that counts among overlapping ones."""
    return F.struct(x["common"], x["dice"], -x["first"], -x["template"])


def _stretches(pairs: Column, hits: Column, t: Column, threshold: float) -> Column:
    """Stretches of a text like template `t`, without those that overlap a better one."""
    own = F.filter(hits, lambda h: F.array_contains(t["bigrams"], h["pair"]))

    def compared(own: Column) -> Column:
        enough = F.filter(
            F.transform(own, lambda h, k: F.struct(h["at"].alias("at"), F.get(own, k + t["fewest"] - 1)["at"].alias("upto"))),
            lambda h: F.coalesce(h["upto"] < h["at"] + t["length"], F.lit(False)),
        )

        def scored(h: Column) -> Column:
            return let(
                F.array_distinct(F.slice(pairs, h["at"] + 1, t["length"])),
                lambda stretch: let(
                    _common(stretch, t["bigrams"]),
                    lambda common: F.struct(
                        h["at"].alias("first"),
                        F.least(t["length"], F.size(pairs) - h["at"]).alias("length"),
                        common.alias("common"),
                        (2 * common / (F.size(stretch) + F.size(t["bigrams"]))).alias("dice"),
                        t["template"].alias("template"),
                        t["license"].alias("license"),
                    ),
                ),
            )

        return F.filter(F.transform(enough, scored), lambda x: x["dice"] >= threshold)

    def best(found: Column) -> Column:
        def near(k: Column) -> Column:
            return F.slice(found, F.greatest(k + 1 - t["length"], F.lit(1)), 2 * t["length"] + 1)

        return F.filter(found, lambda x, k: ~F.exists(near(k), lambda y: (F.abs(x["first"] - y["first"]) <= t["length"]) & (_rank(y) > _rank(x))))

    return let(let(own, compared), best)


def license_notices(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """(doc_id, first_word, n_words, license, dice) of every stretch of `docs` (doc_id, text) that is like a template.

    A stretch has as many words as the template, or fewer at the end of a text,
    and begins with two words that stand together in the template.  Words are runs
    of a-z and 0-9, counted from 0.  Of overlapping stretches the one with most
    bigrams in common counts, then the most similar, the first, and the first
    template by name.  Templates have two words at least.  A null or empty text has
    no notices; repeated rows are each reported; other columns are ignored.
    """
    known, every = [], set()
    for name, text in ((name, text) for name, texts in sorted(templates.items()) for text in texts):
        words = re.findall("[a-z0-9]+", text.lower())
        bigrams = [" ".join(pair) for pair in zip(words, words[1:])]
        distinct = list(dict.fromkeys(bigrams))
        every.update(distinct)
        # 2 * common / (common + template) >= threshold at best, so fewer in common cannot do.
        fewest = ceil(threshold / (2 - threshold) * len(distinct) - 1e-9)
        numbers = [F.lit(n).alias(c) for c, n in (("template", len(known)), ("length", len(bigrams)), ("fewest", fewest))]
        known.append(F.struct(F.lit(name).alias("license"), _strings(distinct).alias("bigrams"), *numbers))

    def notices(pairs: Column) -> Column:
        def of(seen: Column) -> Column:
            likely = F.filter(F.array(*known), lambda t: (F.size(seen) >= t["fewest"]) & (_common(seen, t["bigrams"]) >= t["fewest"]))
            hits = F.filter(F.transform(pairs, lambda p, i: F.struct(i.alias("at"), p.alias("pair"))), lambda h: F.array_contains(seen, h["pair"]))
            found = let(likely, lambda some: F.when(F.size(some) > 0, let(hits, lambda h: F.flatten(F.transform(some, lambda t: _stretches(pairs, h, t, threshold))))))
            return let(found, lambda x: F.filter(x, lambda a: ~F.exists(x, lambda b: _overlap(a, b) & (_rank(b) > _rank(a)))))

        return let(F.array_intersect(pairs, _strings(sorted(every))), of)

    found = docs.where("text is not null").select("doc_id", F.explode(let(_bigrams(F.col("text")), notices)).alias("x"))
    return found.select("doc_id", F.col("x.first").alias("first_word"), (F.col("x.length") + 1).alias("n_words"), "x.license", "x.dice")


def _overlap(a: Column, b: Column) -> Column:
    return (a["first"] <= b["first"] + b["length"]) & (b["first"] <= a["first"] + a["length"])
