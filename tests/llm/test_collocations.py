"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

from gridlens.llm import collocations
from tests.llm.plain import ODD_TEXTS, lowered


def plain(rows, least=10, top=2000):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            f.update((lang, *w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    out = []
    for (lang, *w), a in f.items():
        if len(w) > 1 and a >= least:
            cuts = []
            for k in range(1, len(w)):
                l, r = f[(lang, *w[:k])], f[(lang, *w[k:])]
                cuts.append((1000000 * a * a // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            longer = [x for (o, *v), x in f.items() if o == lang and len(w) == 2 and len(v) == 3 and x >= least and w in (v[:2], v[1:])]
            if all(100 * x < 50 * a for x in longer):
                out.append((lang, -score, -a, " ".join(w).encode(), l, r))
    ranks, rows = Counter(), []
    for lang, score, a, phrase, l, r in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            rows.append((lang, ranks[lang], phrase.decode(), -a, l, r, n[lang], -score))
    return rows


def test_equals_a_plain_count(spark):
    choose = random.Random(5)
    words = ["New", "york", "city", "a", "b", "é", "全角", "c", "the"]
    texts = [(t, "en") for _, t in ODD_TEXTS]
    for i in range(300):
        text = "".join(choose.choice(words) + choose.choice([" ", " ", " ", "\t", ", ", "\n", "  "]) for _ in range(choose.randrange(40)))
        texts.append((text + "new york city " * (i % 3), choose.choice(["en", "de", None, "und"])))
    docs = spark.createDataFrame([(i, *t, 1) for i, t in enumerate(texts)], "doc_id int, text string, lang string, n int").repartition(5)
    for top in (2000, 7):
        found = collocations.collocations(docs, top=top).collect()
        assert sorted(tuple(r) for r in found) == sorted(plain(texts, top=top))
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_long_vocabularies_do_not_overflow(spark):
    text = " ".join(f"w{i}" for i in range(3_000_000)) + " x y z" * 12
    docs = spark.createDataFrame([(text, "en")], "text string, lang string")
    assert {r.phrase: r.a for r in collocations.collocations(docs).collect()} == {"x y z": 12, "y z x": 11, "z x y": 11}
