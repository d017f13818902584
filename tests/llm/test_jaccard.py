"""Links by shingle similarity against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from gridlens.llm import jaccard
from tests.llm.plain import ODD_TEXTS, WORD, lowered


def shingles(text, size=4):
    w = WORD.findall(lowered(text))
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def plain(rows, percent=85):
    """n_shingles and the smallest doc_id of each row's component."""
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for k in range(i):
            b = sets[k]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[root(i)] = root(k)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[root(i)] = min(least.get(root(i), doc), doc)
    return [(doc, len(s), least.get(root(i))) for i, ((doc, _), s) in enumerate(zip(rows, sets))]


def near_copies(choose, words, copies):
    base = [choose.choice(["alpha", "beta", "gamma"]) + str(choose.randrange(500)) for _ in range(words)]
    for _ in range(copies):
        text = list(base)
        for _ in range(choose.randrange(1 + words // 60 + 1)):
            text[choose.randrange(words)] = f"new{choose.randrange(9)}"
        yield " ".join(text[choose.randrange(3) :])


def key(row):
    return tuple((x is None, x or 0) for x in row)


def test_equals_a_comparison_of_all_pairs(spark, monkeypatch):
    choose = random.Random(11)
    texts = [t for words in (4, 9, 10, 13, 20, 27, 40, 80, 150, 400) for _ in range(4) for t in near_copies(choose, words, 9)]
    texts += list(near_copies(choose, 120, 80))
    rows = ODD_TEXTS + [(1000 - i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 3) for r in rows], "doc_id int, text string, key int").repartition(4)
    expected = sorted(plain(rows), key=key)
    assert len({r[2] for r in expected}) < len(rows) / 2
    assert sorted(map(tuple, jaccard.similar_documents(docs).collect()), key=key) == expected
    monkeypatch.setattr(jaccard, "TOGETHER", 2000)  # families are dealt to several tasks
    assert sorted(map(tuple, jaccard.similar_documents(docs).collect()), key=key) == expected
    assert jaccard.similar_documents(docs.limit(0)).count() == 0


def test_linked_sets_have_an_equal_part():
    import pyarrow as pa

    choose = random.Random(2)
    for words in range(4, 60):
        texts = list(near_copies(choose, words, 12))
        sets = jaccard.Sets(pa.array(texts), 4)
        hashes, keys = jaccard._equal_parts(sets, 85)
        parts = {k: set(hashes[keys == k].tolist()) for k in np.unique(keys)}
        exact = [shingles(t) for t in texts]
        for i in range(12):
            for k in range(i):
                if 100 * len(exact[i] & exact[k]) >= 85 * len(exact[i] | exact[k]):
                    assert parts[sets.key[i]] & parts[sets.key[k]]


def test_a_family_that_only_a_common_passage_connects_is_split(spark):
    # 200 sets share 80 of 100 tokens; two others are near copies that have the same 80 tokens.
    common = list(range(80))
    sets = {k: common + list(range(1000 * k, 1000 * k + 20)) for k in range(1, 201)}
    sets |= {500: common + list(range(500_000, 500_020)), 501: common + list(range(500_001, 500_021))}
    rows = [(7, k, bytearray(np.array(x, dtype="<i8").tobytes())) for k, x in sets.items()]
    members = spark.createDataFrame(rows, "family long, key long, tokens binary")
    assert {(r.key, r.family) for r in jaccard._split_by_rare_tokens(members, 85).collect()} == {(500, 500), (501, 500)}
