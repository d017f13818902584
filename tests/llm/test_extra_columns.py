"""Operators that return whole documents keep extra columns, whatever their names."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridlens.llm import class_lm, decontamination, lines, quality, simhash
from tests.llm import plain

EXTRA = ["_lines", "_key", "_id", "_text", "_row", "_words", "_known", "_hit_id", "_hit_text"]


def test_extra_columns_come_back_unchanged(spark, folder):
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(plain.ODD_TEXTS)], "doc_id long, text string")
    docs = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in EXTRA})
    items = spark.createDataFrame([(1, plain.LINE)], "item_id long, text string")
    matches = decontamination.search(decontamination.build_index(docs, f"{folder}/index"), items)
    results = {
        "lines": lines.drop_recurring_lines(docs),
        "copies": simhash.keep_one(docs),
        "scores": class_lm.score(docs, class_lm.train(docs)),
        "quality": quality.with_features(docs, ["word"]),
        "leaks": decontamination.remove_contaminated(docs, matches),
    }
    for name, found in results.items():
        rows = found.collect()
        assert rows, name
        assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in EXTRA), name
    assert len(results["scores"].columns) == len(docs.columns) + 4
