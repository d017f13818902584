"""Language identification and the class-based language model on small invented corpora."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm import class_lm, language_id
from tests.llm import plain

SYLLABLES = {"aa": ["the", "ing", "wh", "ly", "and"], "bb": ["eau", "oi", "çé", "le", "ment"]}


def invented(lang, n, seed):
    """Made-up words of a made-up language."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, invented(lang, 5 + i % 40, i), lang) for i in range(120) for lang in ("aa", "bb")]
    return spark.createDataFrame(rows, "doc_id int, text string, lang string")


def test_languages_of_unseen_texts(spark, corpus):
    model = language_id.train(corpus, per_language=50, centroids=3)
    assert set(model.languages) == {"aa", "bb"}
    texts = [(invented(lang, 12, 1000 + i), lang) for i in range(40) for lang in ("aa", "bb")]
    odd = [(None, "und"), ("", "und"), ("12 34 -- 🙂", "und")]
    table = spark.createDataFrame(texts + odd, "text string, lang string").withColumn("found", language_id.identify(F.col("text"), model))
    got = table.collect()
    assert sum(r.found.lang == r.lang for r in got) >= 0.95 * len(got)
    assert all(r.found.lang == "und" and r.found.score == 0 for r in got if r.lang == "und")
    assert all(0 <= r.found.score <= 1 for r in got)


def test_a_text_has_the_same_language_alone_and_among_others(spark, corpus):
    model = language_id.train(corpus)
    texts = [t for _, t in plain.ODD_TEXTS] + ["a", "ß", "x y"]
    together = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    got = [r.f for r in together.select(language_id.identify(F.col("text"), model).alias("f")).collect()]
    alone = [
        spark.createDataFrame([(t,)], "text string").select(language_id.identify(F.col("text"), model).alias("f")).first().f for t in texts
    ]
    assert [(a.lang, round(a.score, 5)) for a in got] == [(b.lang, round(b.score, 5)) for b in alone]


def test_no_labelled_text_leaves_every_text_undetermined(spark, corpus):
    assert language_id.train(corpus.withColumn("lang", F.lit(None).cast("string"))) is None
    assert corpus.select(language_id.identify(F.col("text"), None)["lang"].alias("l")).distinct().collect()[0].l == "und"


def test_base_scores_and_held_out_perplexity(spark, corpus, monkeypatch):
    # Few words are listed for the tasks, so that most counts come from the join.
    monkeypatch.setattr(class_lm, "LISTED", 30)
    monkeypatch.setattr(class_lm, "FREQUENT", 20)
    model = class_lm.train(corpus.where("doc_id % 5 != 0"))
    scored = class_lm.score(corpus.withColumn("score", F.lit("x")), model)
    rows = {(r.doc_id, r.lang): r for r in scored.collect()}
    texts = {(r.doc_id, r.lang): [*plain.WORD.findall(plain.lowered(r.text)), ""] for r in corpus.collect()}
    counts = Counter(w for (i, _), words in texts.items() if i % 5 for w in words)
    total = sum(counts.values())
    assert model.tokens == total
    for key, words in texts.items():
        r = rows[key]
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in counts for w in words))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
    held_out = [r for (i, _), r in rows.items() if i % 5 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_probabilities_of_the_next_token_sum_to_one(corpus):
    model = class_lm.train(corpus)
    assert (10**model.log_next).sum(axis=1) == pytest.approx(1)
    in_class = np.bincount(model.own, weights=10**model.log_own)
    assert in_class[in_class > 0] == pytest.approx(1)


def test_words_join_the_class_that_fits_around_them():
    # Classes 0 and 1 take turns; a word between members of class 1 belongs to class 0.
    table = np.array([[1.0, 99.0], [99.0, 1.0]])
    assert class_lm._rejoin(np.array([[0, 5, 0, 5], [7, 0, 7, 0], [0, 1, 1, 40]]), table).tolist() == [0, 1, 0]


def _class_pairs(pairs, own, classes):
    table = np.zeros((classes, classes))
    np.add.at(table, (own[:, None], own[None, :]), pairs)
    return table


def test_a_word_is_exchanged_into_the_class_that_makes_all_pairs_most_likely():
    rng = np.random.default_rng(5)
    pairs, own = rng.poisson(3, (12, 12)).astype(float), np.arange(12) % 3
    of_class = np.eye(3)[own]
    table = _class_pairs(pairs, own, 3)
    for node in range(12):
        tried = [class_lm._likelihood(_class_pairs(pairs, np.where(np.arange(12) == node, c, own), 3)) for c in range(3)]
        around = np.concatenate([pairs[:, node] @ of_class, pairs[node] @ of_class, [pairs[node, node]]])
        assert class_lm._rejoin(around[None], table, own[[node]]).tolist() == [int(np.argmax(tried))]


def test_words_beyond_the_most_frequent_are_exchanged_too(spark, monkeypatch):
    # Made-up words of one ending: the first of each text and the second never take each other's place.
    monkeypatch.setattr(class_lm, "FREQUENT", 20)
    corpus = spark.createDataFrame([(f"n{i % 30}ing v{i * 7 % 31}ing",) for i in range(600)], "text string")
    texts = corpus.toArrow()["text"].combine_chunks()

    def likelihood(model):
        keys, text = class_lm._tokens(texts)
        own = model.own[class_lm._nodes(keys, model.frequent)]
        pairs = np.zeros((class_lm.CLASSES, class_lm.CLASSES))
        np.add.at(pairs, (np.roll(own, 1), own), 1)
        return class_lm._likelihood(pairs)

    exchanged = likelihood(class_lm.train(corpus))
    monkeypatch.setattr(class_lm, "ROUNDS", 0)
    assert exchanged > likelihood(class_lm.train(corpus))


def test_odd_texts_and_no_training_text(spark, corpus):
    odd = spark.createDataFrame(plain.ODD_TEXTS, "doc_id long, text string")
    for training in (corpus, corpus.limit(0)):
        got = class_lm.score(odd, class_lm.train(training)).collect()
        assert len(got) == len(plain.ODD_TEXTS)
        assert all(math.isfinite(r.score) and r.score <= 1e-9 for r in got)
    assert class_lm.score(odd.limit(0), class_lm.train(odd)).count() == 0
