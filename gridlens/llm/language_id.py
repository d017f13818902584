"""Language identification by the nearest of several centroids per language.

A text is a vector of letter trigrams, weighted by TF-IDF and normalised.  The
labelled sample of each language is clustered, so that a language with
different kinds of text has a centroid for each.  A text gets the language of
the centroid with the greatest cosine.  Texts farther from all centroids than
nearly every training text are marked as not `near`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.stored import stored
from gridlens.llm.words import NOT_ALPHANUMERIC, blocks, split_words

#: Trigrams are hashed into so many features.
FEATURES = 4096
UNDETERMINED = "und"

NOT_LETTERS = NOT_ALPHANUMERIC.copy()
NOT_LETTERS[ord("0") : ord("9") + 1] = True


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed letter trigrams, a row for each text; words are lower-cased and padded with a space."""
    words = split_words(texts, NOT_LETTERS)
    data = np.concatenate([[32], words.joined]).astype(np.uint32)
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) if len(data) > 2 else np.zeros(0, np.uint32)
    features = (codes * np.uint32(2654435761)) >> np.uint32(20)
    ends = np.concatenate([[0], words.ends + 1])[np.cumsum(words.per_text)]
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[: len(features)]
    inside = np.ones(len(features), dtype=bool)
    inside[ends[(ends > 0) & (ends <= len(features))] - 1] = False  # these would reach into the next text
    return np.bincount(text[inside] * FEATURES + features[inside], minlength=len(texts) * FEATURES).reshape(-1, FEATURES)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Unit centroids with their languages, feature weights, and the least cosine of a `near` text."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: float

    def vectors(self, texts: pa.Array) -> np.ndarray:
        return _unit((np.log1p(trigram_counts(texts)) * self.weights).astype(np.float32))


def _cluster(rows: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centroids by cosine k-means, started from spread-out rows, and each row's cosine to its own."""
    centroids = _unit(rows.mean(axis=0, keepdims=True))
    while len(centroids) < min(k, len(rows)):
        centroids = np.concatenate([centroids, rows[[np.argmin((rows @ centroids.T).max(axis=1))]]])
    for _ in range(rounds):
        own = np.argmax(rows @ centroids.T, axis=1)
        centroids = _unit(np.stack([rows[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centroids)]))
    return centroids, (rows @ centroids.T).max(axis=1)


def train(labelled: DataFrame, per_language: int = 1000, centroids: int = 4) -> LanguageModel | None:
    """Fit a model to `labelled` (text, lang), using about `per_language` texts of each language at most.

    The sample is drawn by a hash of the text.  Each language is clustered in
    its own task; only centroids and feature weights reach the driver.  Rows
    without a language or a text are ignored; None when none are left.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    counts = rows.groupBy("lang").count().select("lang", F.least(F.lit(1.0), per_language / F.col("count")).alias("share"))
    drawn = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    sample = stored(rows.join(F.broadcast(counts), "lang").where(drawn).select("lang", "text"), "language_sample")

    def document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(FEATURES), 0
        for block in blocks(batches):
            seen += (trigram_counts(block.column("text")) > 0).sum(axis=0)
            n += block.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([*range(FEATURES), -1], pa.int32()), pa.array([*seen, n], pa.float64())], names=["feature", "n"])

    found = {r.feature: r.n for r in sample.mapInArrow(document_frequency, "feature int, n double").groupBy("feature").agg(F.sum("n").alias("n")).collect()}
    if not found.get(-1):
        return None
    weights = np.log((1 + found[-1]) / (1 + np.array([found[i] for i in range(FEATURES)]))) + 1
    model = LanguageModel([], np.zeros((0, FEATURES)), weights, 0.0)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        texts = pa.RecordBatch.from_arrays([pa.array(group["text"], pa.string())], names=["text"])
        vectors = np.concatenate([model.vectors(block.column("text")) for block in blocks([texts])])
        fitted, cosines = _cluster(vectors, centroids)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(fitted.astype(float)), "least": np.quantile(cosines, 0.01)})

    fitted = sample.groupBy("lang").applyInPandas(fit, "lang string, centroid array<double>, least double").orderBy("lang").collect()
    least = min(r.least for r in fitted)
    return LanguageModel([r.lang for r in fitted], np.array([r.centroid for r in fitted], dtype=np.float32), weights, float(least))


def identify(text: Column, model: LanguageModel | None) -> Column:
    """A struct (lang, score, near) for each whole text.

    `score` is the cosine to the nearest centroid, from 0 to 1.  A null text,
    or one without a letter, is `und` with score 0, as is any text without a model.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("near"))
    if model is None:
        return nothing

    @F.arrow_udf("lang string, score double, near boolean")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array(model.languages, dtype=object)
        for texts in batches:
            cosines, best = [np.zeros(0)], [np.zeros(0, dtype=np.int64)]
            for block in blocks([pa.RecordBatch.from_arrays([texts], names=["text"])]):
                like = model.vectors(block.column("text")) @ model.centroids.T
                best.append(like.argmax(axis=1))
                cosines.append(like.max(axis=1).clip(0, 1))
            score = np.concatenate(cosines).astype(float)
            yield pa.StructArray.from_arrays(
                [pa.array(names[np.concatenate(best)], pa.string()), pa.array(score), pa.array(score >= model.least)],
                names=["lang", "score", "near"],
            )

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), nearest(text)).otherwise(nothing)
