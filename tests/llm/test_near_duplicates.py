"""SimHash fingerprints, links and components against plain versions."""

from __future__ import annotations

import numpy as np
import pytest

from gridlens.llm import simhash
from gridlens.llm.components import connected_components
from tests.llm import plain


def rows(spark, texts):
    return spark.createDataFrame([(*r, "x") for r in texts], "doc_id long, text string, print string")


def test_fingerprints_and_components(spark):
    texts = plain.ODD_TEXTS
    got = simhash.near_duplicates(rows(spark, texts)).collect()
    prints = [plain.simhash(t) for _, t in texts]
    group = plain.components(prints)
    least = {g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None) for g in group}
    expected = sorted((str(i), p, str(least[g])) for (i, _), p, g in zip(texts, prints, group))
    assert sorted((str(r.doc_id), r.print % 2**64, str(r.component_id)) for r in got) == expected


@pytest.mark.parametrize(("part", "small"), [(20_000, 16), (8, 2)])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, part, small):
    monkeypatch.setattr(simhash, "PART", part)
    monkeypatch.setattr(simhash, "SMALL", small)
    rng = np.random.default_rng(3)
    prints = set()
    for center in rng.integers(0, 2**63, 12):
        value = int(center)
        for _ in range(40):
            value ^= sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 7), replace=False))
            prints.add(value)
    prints = sorted(prints)
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print long")
    found = {r.node % 2**64: r.component for r in connected_components(simhash.links(table)).collect()}
    group = plain.components(prints)
    pairs = {(int(g), found.get(p, p)) for p, g in zip(prints, group)}
    assert len(pairs) == len(set(group)) == len({b for _, b in pairs})


def test_long_chain_is_one_component(spark):
    links = spark.range(200).selectExpr("id as a", "id + 1 as b")
    got = connected_components(links).collect()
    assert len(got) == 201
    assert {r.component for r in got} == {0}
    assert connected_components(links.limit(0)).collect() == []


def test_one_document_of_each_group_stays(spark):
    docs = rows(spark, plain.ODD_TEXTS)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    group = plain.components([plain.simhash(t) for _, t in plain.ODD_TEXTS])
    of = {(i, t): g for (i, t), g in zip(plain.ODD_TEXTS, group)}
    left = [of[r.doc_id, r.text] for r in kept.collect()]
    assert sorted(left) == sorted(set(group))
    assert simhash.keep_one(docs.limit(0)).count() == 0
