"""Benchmark decontamination with a distributed positional inverted index.

`build_index` stores the corpus's token postings: each row of the index covers
a block of documents and holds its terms, and for every term the ascending
positions at which it occurs.  `search` takes windows of consecutive words from
benchmark items.  In each block it starts from the postings of a window's
rarest word, shifts them by the word's offset in the window, and intersects
them with the shifted postings of the next rarest word, and so on.  What is
left are exact phrase matches; with a tolerance, each word may stand a few
places off (words inserted, left out or swapped), which gives proximity matches.

Documents stay in the task that read them, so no corpus data is shuffled and
a passage that a third of the corpus shares costs no more than others.

Defined results: a null or wordless text has no words and no matches; repeated
rows are each reported; an item without words is never found; an item without
an id marks the words that it hits but is not listed; repeated item ids count
once; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.expressions import keeps_columns
from gridlens.llm.words import NOT_ALPHANUMERIC, blocks, split_words

#: Free positions between documents, so that no match spans two of them.
GAP = 32

#: An index row has the postings of some megabytes of text.  Readers decode a row group of such
#: rows at once, so each row is a group of its own, however many blocks a task writes.
ONE_BLOCK_A_GROUP = {"parquet.block.row.count.limit": "1"}

INDEX_SCHEMA = (
    "doc_ids array<bigint>, text_hashes array<bigint>, doc_words array<int>, "
    "terms array<string>, counts array<int>, positions array<int>"
)
MATCH_SCHEMA = (
    "block bigint, row int, doc_id bigint, text_hash bigint, n_words bigint, "
    "phrases array<struct<first: int, last: int, item_id: string>>, near_items array<string>"
)


def _one(values) -> pa.ListArray:
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _doc_starts(doc_words: np.ndarray) -> np.ndarray:
    return np.cumsum(doc_words + GAP) - doc_words


def _index_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = split_words(block.column("text"), NOT_ALPHANUMERIC)
        coded = words.array().dictionary_encode()
        codes = coded.indices.to_numpy()
        within = np.arange(len(codes)) - np.repeat(np.cumsum(words.per_text) - words.per_text, words.per_text)
        positions = within + np.repeat(_doc_starts(words.per_text), words.per_text)
        by_term = np.argsort(codes, kind="stable")
        yield pa.RecordBatch.from_arrays(
            [
                _one(block.column("doc_id")),
                _one(block.column("text_hash")),
                _one(words.per_text.astype(np.int32)),
                _one(coded.dictionary),
                _one(np.bincount(codes, minlength=len(coded.dictionary)).astype(np.int32)),
                _one(positions[by_term].astype(np.int32)),
            ],
            names=["doc_ids", "text_hashes", "doc_words", "terms", "counts", "positions"],
        )


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the positional index of `docs` (doc_id, text) to `path` and return it."""
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    rows.mapInArrow(_index_block, INDEX_SCHEMA).write.options(compression="zstd", **ONE_BLOCK_A_GROUP).parquet(path)
    return docs.sparkSession.read.parquet(path)


@dataclass
class Windows:
    """Distinct windows of benchmark words: codes into `terms`, -1 past the end of a short one."""

    terms: pa.Array
    codes: np.ndarray
    lengths: np.ndarray
    items: pa.Array
    item_of: np.ndarray
    item_from: np.ndarray


def windows_of(ids: list[str | None], texts: list[str | None], size: int) -> Windows:
    """The windows of `size` consecutive words of each item; a shorter item is one window."""
    words = split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
    coded = words.array().dictionary_encode()
    codes = coded.indices.to_numpy()
    owners: dict[tuple[int, ...], set[int]] = {}
    first = 0
    for item, n in enumerate(words.per_text.tolist()):
        own = codes[first : first + n].tolist()
        for i in range(max(1, n - size + 1) if n else 0):
            owners.setdefault(tuple(own[i : i + size]), set()).add(item)
        first += n
    matrix = np.full((len(owners), size), -1, dtype=np.int64)
    for row, window in enumerate(owners):
        matrix[row, : len(window)] = window
    return Windows(
        coded.dictionary,
        matrix,
        (matrix >= 0).sum(axis=1),
        pa.array(ids, pa.string()),
        np.array([x for own in owners.values() for x in sorted(own)], dtype=np.int64),
        np.cumsum([0, *map(len, owners.values())]),
    )


def _repeat_ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)


def _intersect(w: Windows, terms: pa.Array, counts: np.ndarray, positions: np.ndarray, slack: int):
    """Windows found in one block: window number, position of its first word, whether exact."""
    local = pc.fill_null(pc.index_in(w.terms, value_set=terms), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    used = w.codes >= 0
    codes = np.where(used, local[w.codes], -1)
    possible = np.flatnonzero(((codes >= 0) == used).all(axis=1))
    codes = codes[possible]
    offsets = np.argsort(np.where(codes >= 0, counts[codes], np.iinfo(np.int64).max), axis=1, kind="stable")
    codes = np.take_along_axis(codes, offsets, axis=1)
    width = np.int64(positions.max(initial=0)) + 2 * GAP
    keys = np.repeat(np.arange(len(counts)), counts) * width + positions  # ascending: by term, then position
    lists = np.cumsum(counts) - counts
    n = counts[codes[:, 0]] if len(codes) else np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(codes)), n)
    start = positions[_repeat_ranges(lists[codes[:, 0]], n)] - offsets[row, 0] if len(row) else np.zeros(0, np.int64)
    exact = np.ones(len(row), dtype=bool)
    for k in range(1, codes.shape[1]):
        if not len(row):
            break
        code = codes[row, k]
        wanted = code * width + start + offsets[row, k]
        at = np.minimum(np.searchsorted(keys, wanted - slack), len(keys) - 1)
        near = (keys[at] >= wanted - slack) & (keys[at] <= wanted + slack)
        if slack:
            exact &= (code < 0) | (keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted)
        left = (code < 0) | near
        row, start, exact = row[left], start[left], exact[left]
    return possible[row], start, exact


def _search_block(w: Windows, segment: dict, slack: int) -> tuple[pa.Array, pa.Array]:
    doc_words, counts = (segment[k].to_numpy().astype(np.int64) for k in ("doc_words", "counts"))
    positions = segment["positions"].to_numpy().astype(np.int64)
    window, start, exact = _intersect(w, segment["terms"], counts, positions, slack)
    n_items = np.diff(w.item_from)[window]
    item = w.item_of[_repeat_ranges(w.item_from[window], n_items)] if len(window) else np.zeros(0, np.int64)
    start, exact, length = (np.repeat(x, n_items) for x in (start, exact, w.lengths[window]))
    starts = _doc_starts(doc_words)
    doc = np.searchsorted(starts, start + GAP // 2, side="right") - 1
    first = start - starts[doc] if len(doc) else start

    order = np.lexsort((first[exact], item[exact], doc[exact]))
    d, i, a, n = (x[exact][order] for x in (doc, item, first, length))
    new = np.ones(len(d), dtype=bool)
    new[1:] = (d[1:] != d[:-1]) | (i[1:] != i[:-1]) | (a[1:] > a[:-1] + n[:-1])
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(d))[: len(heads)] - 1
    spans = pa.StructArray.from_arrays(
        [
            pa.array(a[heads].astype(np.int32)),
            pa.array((a[tails] + n[tails] - 1).astype(np.int32)),
            w.items.take(pa.array(i[heads])),
        ],
        names=["first", "last", "item_id"],
    )
    phrases = pa.ListArray.from_arrays(pa.array(np.searchsorted(d[heads], np.arange(len(doc_words) + 1)).astype(np.int32)), spans)

    near = np.unique(doc[~exact] * len(w.items) + item[~exact])
    ends = np.searchsorted(near, np.arange(len(doc_words) + 1) * len(w.items)).astype(np.int32)
    near_items = pa.ListArray.from_arrays(pa.array(ends), w.items.take(pa.array(near % max(1, len(w.items)))))
    return phrases, near_items


def _searcher(windows, slack: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                segment = {name: batch.column(name).slice(r, 1).flatten() for name in batch.schema.names if name != "block"}
                n = len(segment["doc_ids"])
                phrases, near = _search_block(windows.value, segment, slack)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, batch.column("block")[r].as_py(), dtype=np.int64)),
                        pa.array(np.arange(n, dtype=np.int32)),
                        segment["doc_ids"],
                        segment["text_hashes"],
                        segment["doc_words"].cast(pa.int64()),
                        phrases,
                        near,
                    ],
                    names=["block", "row", "doc_id", "text_hash", "n_words", "phrases", "near_items"],
                )

    return search


def search(index: DataFrame, items: DataFrame, window: int = 10, slack: int = 0, items_at_once: int = 20_000) -> DataFrame:
    """Matches of benchmark `items` (item_id, text) in every indexed document.

    One row per document: doc_id, text_hash, n_words, `phrases` (word spans
    covered by an item's windows, first and last word counted from 0) and
    `near_items` (items with a window of which no word is more than `slack`
    places off; only with `slack` > 0, at most 15).  The items are the query
    set: they are sent to the tasks `items_at_once` at a time, each block of
    them searching the whole index.
    """
    if not 0 <= slack < GAP // 2:
        raise ValueError(f"slack must be from 0 to {GAP // 2 - 1}")
    spark: SparkSession = index.sparkSession
    index = index.withColumn("block", F.monotonically_increasing_id())
    parts, ids, texts = [], [], []

    def add_part() -> None:
        found = spark.sparkContext.broadcast(windows_of(ids, texts, window))
        parts.append(index.mapInArrow(_searcher(found, slack), MATCH_SCHEMA))
        ids.clear()
        texts.clear()

    for item in items.select(F.col("item_id").cast("string"), "text").distinct().toLocalIterator():
        ids.append(item[0])
        texts.append(item[1])
        if len(ids) == items_at_once:
            add_part()
    if ids or not parts:
        add_part()
    if len(parts) == 1:
        return parts[0].drop("block", "row")
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return (
        every.groupBy("block", "row", "doc_id", "text_hash", "n_words")
        .agg(F.flatten(F.collect_list("phrases")).alias("phrases"), F.flatten(F.collect_list("near_items")).alias("near_items"))
        .drop("block", "row")
    )


def summarise(matches: DataFrame) -> DataFrame:
    """Per document: words, words inside a phrase match, the items found, and whether there are any."""
    covered = F.aggregate(
        F.array_sort("phrases"),
        F.struct(F.lit(0).alias("upto"), F.lit(0).cast("bigint").alias("n")),
        lambda done, span: F.struct(
            F.greatest(done["upto"], span["last"] + 1).alias("upto"),
            (done["n"] + F.greatest(F.lit(0), span["last"] + 1 - F.greatest(done["upto"], span["first"]))).alias("n"),
        ),
        lambda done: done["n"],
    )
    items = F.array_sort(F.array_distinct(F.filter(F.col("phrases")["item_id"], lambda x: x.isNotNull())))
    near = F.array_except(F.filter("near_items", lambda x: x.isNotNull()), items)
    found = F.size("phrases") > 0
    none = F.array().cast("array<string>")
    return matches.select(
        "doc_id",
        "n_words",
        F.when(found, covered).otherwise(F.lit(0).cast("bigint")).alias("n_hit"),
        F.when(found, items).otherwise(none).alias("items"),
        F.when(F.size("near_items") > 0, near).otherwise(none).alias("near_items"),
        found.alias("contaminated"),
        "text_hash",
    )


@keeps_columns
def remove_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs, with their columns unchanged."""
    hit = (
        matches.where(F.size("phrases") > 0)
        .select(F.col("doc_id").alias("_hit_id"), F.col("text_hash").alias("_hit_text"))
        .distinct()
    )
    same = F.col("_hit_id").eqNullSafe(docs["doc_id"]) & (F.col("_hit_text") == F.xxhash64(docs["text"]))
    return docs.join(hit, same, "left_anti")
