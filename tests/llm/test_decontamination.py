"""Benchmark decontamination against a plain window-by-window search."""

from __future__ import annotations

import glob
import re

import pyarrow.parquet as pq

from gridlens.llm import decontamination as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, size):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(item)
    rows = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for i in range(len(w)):
            for n in {len(x) for x in windows}:
                owners = windows.get(tuple(w[i : i + n])) if i + n <= len(w) else None
                if owners:
                    hit.update(range(i, i + n))
                    found |= owners
        rows.append((doc, len(w), len(hit), sorted(str(x) for x in found if x is not None), bool(hit)))
    return sorted(rows, key=str)


def run(spark, folder, docs, items, **how):
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    found = D.search(D.build_index(docs, f"{folder}/index"), items, **how)
    return D.summarise(found)


DOCS = [
    (1, "the quick Brown fox jumps over the lazy dog and runs off again, the quick brown fox jumps"),
    (2, "nothing to see"),
    (3, None),
    (4, ""),
    (4, "one two"),
    (None, "Élan vital one TWO three one two three one two three four"),
    (6, "a a a a a a a a a a a a"),
    (6, "a a a a a a a a a a a a"),
    (7, "?!, 12a--12a " * 40 + "the quick brown fox"),
]
ITEMS = [
    (10, "quick brown fox jumps over"),
    (2, "One two three"),
    (2, "One two three"),
    (3, "two"),
    (4, "a a a a a a"),
    (5, None),
    (6, "..."),
    (None, "lazy dog"),
]


def test_matches_equal_a_plain_search(spark, folder):
    for size in (2, 4, 10):
        got = run(spark, f"{folder}/{size}", DOCS, ITEMS, window=size)
        rows = sorted([(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()], key=str)
        assert rows == by_hand(DOCS, ITEMS, size)


def test_items_in_several_blocks_give_the_same(spark, folder):
    one = run(spark, f"{folder}/a", DOCS, ITEMS, window=4).collect()
    many = run(spark, f"{folder}/b", DOCS, ITEMS, window=4, items_at_once=2).collect()
    assert sorted(one, key=str) == sorted(many, key=str)


def test_proximity_finds_changed_passages(spark, folder):
    docs = [(1, "alpha beta very gamma delta epsilon"), (2, "alpha gamma zeta"), (3, "alpha beta gamma delta epsilon")]
    got = run(spark, folder, docs, [(9, "alpha beta gamma delta epsilon")], window=5, slack=2)
    assert {r.doc_id: (r["items"], r.near_items) for r in got.collect()} == {1: ([], ["9"]), 2: ([], []), 3: (["9"], [])}


def test_no_items_or_documents(spark, folder):
    assert not any(r.contaminated for r in run(spark, f"{folder}/a", DOCS, []).collect())
    assert run(spark, f"{folder}/b", [], ITEMS).collect() == []


def test_contaminated_documents_are_removed(spark, folder):
    docs = spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, text string, items string")
    found = D.search(D.build_index(docs, f"{folder}/index"), spark.createDataFrame(ITEMS, "item_id long, text string"))
    left = D.remove_contaminated(docs, found)
    assert left.columns == docs.columns
    assert {r.text for r in left.collect()} == {d[1] for d in DOCS if not by_hand([d], ITEMS, 10)[0][4]}


def test_blocks_of_the_index_are_read_one_by_one(spark, folder):
    held = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(held)
    spark.conf.set(held, "2")  # so that a few documents make several blocks
    try:
        D.build_index(spark.createDataFrame(DOCS, "doc_id long, text string").coalesce(1), f"{folder}/index")
    finally:
        spark.conf.set(held, before)
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{folder}/index/*.parquet")]
    groups = [m.row_group(k).num_rows for m in files for k in range(m.num_row_groups)]
    assert groups == [1] * -(-len(DOCS) // 2)
