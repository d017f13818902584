"""Quality features and balanced shards against plain versions."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridlens.llm import quality, sharding
from tests.llm import plain


def test_features_equal_plain_ones(spark):
    rng = random.Random(5)
    texts = plain.ODD_TEXTS + [(i, "".join(rng.choices(["a ", "b ", "c\n", "d|", "\t", "é "], k=rng.randint(0, 60)))) for i in range(100, 300)]
    docs = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, n_words string")
    got = quality.with_features(docs, []).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain.quality(r.text)


def test_cascade_keeps_the_same_documents_in_any_order(spark):
    good = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80))
    docs = spark.createDataFrame(
        [(i, t, "x") for i, t in [*plain.ODD_TEXTS, (20, good), (21, good + " you Grobnik, you växl"), (22, good + " # $" * 30)]],
        "doc_id long, text string, n_words string",
    )
    for rules in (quality.RULES, quality.RULES[::-1]):
        kept = quality.keep_good(docs, ["grobnik", "växl"], rules)
        assert kept.columns == docs.columns
        assert [(r.doc_id, r.n_words) for r in kept.collect()] == [(20, "x")]
    assert len(quality.ordered(docs, [])) == len(quality.RULES)
    assert quality.keep_good(docs.limit(0), []).count() == 0


def test_toxic_terms_are_learned_from_labels(spark):
    """The terms are made up for the test."""
    rng = random.Random(3)
    common = [f"{a}{b}" for a in ("ba", "ko", "mi", "tu") for b in ("la", "ne", "ri", "so", "vu")]
    rows, labels = [], []
    for i in range(400):
        text = rng.choices(common, k=80)
        if i % 10 == 0:
            text[5:7] = rng.sample(["grobnik", "växl", "dürp"], 2)
        rows.append((i, " ".join(text).title() + "."))
        labels.append((i, int(i % 10 == 0)))
    copies = [(1000 + i, "one clean text with wrong labels") for i in range(30)]
    docs = spark.createDataFrame(rows + copies + plain.ODD_TEXTS, "doc_id long, text string")
    known = spark.createDataFrame([*labels[:200], *((i, 1) for i, _ in copies), (3, 1), (None, 1), (1, None), (99999, 1)], "doc_id long, toxic int")
    terms = quality.toxic_terms(docs, known)
    assert sorted(terms) == ["dürp", "grobnik", "växl"]
    held_out = quality.with_features(docs.where("doc_id between 200 and 399"), terms).collect()
    assert all((r.n_toxic >= 2) == (r.doc_id % 10 == 0) for r in held_out)
    assert quality.toxic_terms(docs, known.limit(0)) == quality.toxic_terms(docs.limit(0), known) == []


def test_linked_documents_gather_when_most_are_linked(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "concat('text ', if(id < 5400, id % 2700, id)) as text")
    got = sharding.shard(docs, 8)
    sizes = [r["count"] for r in got.groupBy("shard").count().collect()]
    assert sizes == [750] * 8
    assert got.groupBy("text_crc32").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_are_even_gapless_and_keep_copies_together(spark, shards):
    rows = [(i, f"text {i % 60 if i < 120 else i}") for i in range(400)] + [(1000 + i, "hot") for i in range(230)] + plain.ODD_TEXTS
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, shard int").repartition(5)
    got = sharding.shard(docs, shards).collect()
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in got) == sorted(
        (str(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows
    )
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(shards))
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for s in range(shards):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sizes[s]))
    # The odd rows share some ids with the pairs, so pairs are told by their text.
    pairs = [{r.shard for r in got if r.text_crc32 == zlib.crc32(f"text {i}".encode())} for i in range(60)]
    assert all(len(p) == 1 for p in pairs)


def test_fewer_documents_than_shards(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a")], "doc_id long, text string")
    assert sorted(r.shard for r in sharding.shard(docs).collect()) == [0, 1]
    assert sharding.shard(docs.limit(0)).collect() == []
