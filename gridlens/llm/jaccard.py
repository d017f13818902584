"""Documents linked by the Jaccard similarity of their word shingles, through a token-group matrix.

Documents are partitioned into groups of similar ones.  The matrix says which
tokens, here hashed shingles, occur anywhere in a group.  The tokens that a query
shares with that union bound what it shares with any member, so only groups that
reach the threshold are opened and their members compared exactly.

The first partition is one that no link crosses.  Two sets with a similarity of
`percent` differ in few tokens.  If tokens are dealt by hash to more parts than
that, one part at least is equal in both.  So documents that have no equal part, directly or
through others, need no comparison.  Within such a family, documents are put
into groups by their smallest tokens, which similar ones mostly share.

Equal sets count once.  In a family only as many links are kept as connect its
members.  Common passages can lead to a family with very many tokens.  It is first split by
rare tokens: if the tokens of two linked sets are put in order of how many members have them,
the sets have one in common among the first that may differ and one more.  What is then
still as large is dealt to several tasks, each comparing two parts of it.  Tokens have 64 bits, so in fewer than one of 10^12 comparisons do
different shingles of two documents count as the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from gridlens.llm.components import connected_components
from gridlens.llm.membership import bitmap, may_hold
from gridlens.llm.stored import stored
from gridlens.llm.words import SPACES, blocks, split_words

#: Tokens of a family that one task compares at once.
TOGETHER = 6_000_000
#: Documents in a group of the matrix.
GROUP = 16
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ x >> np.uint64(29)) * _ODD


class Sets:
    """The distinct tokens of each text of a block, sorted within it."""

    def __init__(self, texts: pa.Array, size: int) -> None:
        words = split_words(texts, SPACES)
        coded = words.array().dictionary_encode()
        hashes = np.fromiter((xxh64_intdigest(w.encode()) for w in coded.dictionary.to_pylist()), "u8", len(coded.dictionary))
        hashes = np.append(hashes[coded.indices.to_numpy()], np.zeros(size, "u8"))
        n = words.per_text
        shingles = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
        text = np.repeat(np.arange(len(n)), shingles)
        first = np.arange(len(text)) + np.repeat(np.cumsum(n) - n - (np.cumsum(shingles) - shingles), shingles)
        tokens = np.zeros(len(text), "u8")
        for k in range(size):
            inside = n[text] > k  # shorter texts are one shingle of all their words
            tokens = np.where(inside, _mixed(tokens ^ hashes[first + k]), tokens)
        order = np.lexsort((tokens, text))
        tokens, text = tokens[order], text[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (text[1:] != text[:-1])
        self.tokens, self.text = tokens[new], text[new]
        self.n = np.bincount(self.text, minlength=len(n))
        self.first = np.cumsum(self.n) - self.n
        #: A hash of each whole set, zero for an empty one.
        self.key = np.zeros(len(n), "u8")
        some = self.n > 0
        if some.any():
            self.key[some] = _mixed(np.add.reduceat(_mixed(self.tokens), self.first[some]) + self.n[some].astype("u8")) | np.uint64(1)

    def pick(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of some texts in a row, and which text each one belongs to."""
        text = np.repeat(np.arange(len(at)), self.n[at])
        start = np.repeat(self.first[at] - (np.cumsum(self.n[at]) - self.n[at]), self.n[at])
        return self.tokens[start + np.arange(len(text))], text


def _sizes(largest: int, percent: int) -> list[int]:
    """First set size of each class; linked sets are of one class or of two in a row."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, -(-starts[-1] * 100 // percent)))
    return starts


def _equal_parts(sets: Sets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of parts of each different set, and the set's key; linked sets have one in common."""
    _, at = np.unique(sets.key, return_index=True)
    at = at[sets.n[at] > 0]
    if not len(at):
        return np.zeros(0, "u8"), np.zeros(0, "u8")
    tokens, text = sets.pick(at)
    starts = np.array(_sizes(int(sets.n.max()), percent))
    own = np.searchsorted(starts, sets.n[at], side="right") - 1
    found = []
    for label in (own, np.maximum(own - 1, 0)):  # the class of the smaller set of a pair
        differ = (starts[label + 1] - 1) * (100 - percent) // percent if len(starts) > 1 else np.zeros(len(at), dtype=int)
        parts = np.where(differ > 0, differ + 5 + differ // 6, 1).astype("u8")
        part = (tokens >> np.uint64(32)) * parts[text] >> np.uint64(32)
        new = np.ones(len(text), dtype=bool)
        new[1:] = (part[1:] != part[:-1]) | (text[1:] != text[:-1])
        begin = np.flatnonzero(new)
        hashed = np.add.reduceat(_mixed(tokens), begin) ^ (label[text[begin]].astype("u8") << np.uint64(32) | part[begin])
        found.append((_mixed(hashed), text[begin]))
        # Sets whose tokens fill too few parts might differ in all of them, and share one more hash.
        few = np.flatnonzero(np.bincount(text[begin], minlength=len(at)) <= differ)
        found.append((_mixed(label[few].astype("u8") + np.uint64(1 << 50)), few))
    hashes, text = (np.concatenate(x) for x in zip(*found))
    return hashes, sets.key[at][text]


def _first_of_run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect the first key of each part with its other keys; rows come sorted by part."""
    last = np.zeros((1, 2), dtype=np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.concatenate([last, np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)])
        new = np.ones(len(rows), dtype=bool)
        new[1:] = rows[1:, 0] != rows[:-1, 0]
        head = rows[np.flatnonzero(new)[np.cumsum(new) - 1], 1]
        last = np.array([[rows[-1, 0], head[-1]]])
        pairs = np.stack([head, rows[:, 1]], axis=1)[head != rows[:, 1]]
        pairs = np.unique(pairs, axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


class TokenGroups:
    """Members of a family in groups, with the matrix of their tokens."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.n = np.array([len(x) for x in sets])
        self.first = np.cumsum(self.n) - self.n
        distinct, self.tokens = np.unique(np.concatenate(sets), return_inverse=True)
        lowest = np.argsort(np.array([x.min() for x in sets]), kind="stable")
        self.group = np.empty(len(sets), dtype=np.int64)
        self.group[lowest] = np.arange(len(sets)) // GROUP
        self.groups = int(self.group.max()) + 1
        cells = np.unique(self.tokens * self.groups + np.repeat(self.group, self.n))
        self.cells = cells % self.groups
        self.row = np.searchsorted(cells, np.arange(len(distinct) + 1) * self.groups)
        self.is_in = np.zeros(len(distinct), dtype=np.int64)

    def _ranges(self, first: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())

    def linked(self, query: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Which of `others` are similar enough to the query."""
        own = self.tokens[self.first[query] : self.first[query] + self.n[query]]
        shared = np.bincount(self.cells[self._ranges(self.row[own], self.row[own + 1] - self.row[own])], minlength=self.groups)
        others = others[100 * shared[self.group[others]] >= percent * len(own)]
        if not len(others):
            return others
        self.is_in[own] = 1
        n = self.n[others]
        same = np.add.reduceat(self.is_in[self.tokens[self._ranges(self.first[others], n)]], np.cumsum(n) - n)
        self.is_in[own] = 0
        return others[100 * same >= percent * (len(own) + n - same)]


def _connect(keys: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the members of a family as all their links would."""
    if len(sets) == 2:
        same = len(np.intersect1d(*sets, assume_unique=True))
        return [(keys[:1], keys[1:])] if 100 * same >= percent * (len(sets[0]) + len(sets[1]) - same) else []
    matrix, left, found = TokenGroups(sets), np.arange(len(sets)), []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            query = reached.pop()
            near = matrix.linked(query, left, percent)
            if len(near):
                found.append((np.full(len(near), keys[query]), keys[near]))
                reached += near.tolist()
                left = np.setdiff1d(left, near, assume_unique=True)
    return found


def _compare(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within families; rows (family, part, key, tokens) come sorted by family and part."""

    def links(rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        keys = np.array([k for k, _ in rows], dtype=np.int64)
        found = [(keys[:0], keys[:0]), *(_connect(keys, [x for _, x in rows], percent) if len(rows) > 1 else [])]
        a, b = (np.concatenate(x) for x in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    of, held = None, []
    for batch in batches:
        packed = batch.column("tokens").to_pylist()
        for family, part, key, tokens in zip(*(batch.column(c).to_pylist() for c in ("family", "part", "key")), packed):
            if (family, part) != of:
                if len(held) > 1:
                    yield links(held)
                of, held = (family, part), []
            held.append((key, np.frombuffer(tokens, "<u8")))
    if len(held) > 1:
        yield links(held)


def _in_blocks(docs: DataFrame, size: int, schema: T.StructType | str, rows) -> DataFrame:
    """Rows that a function makes of the sets of each block of texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit=2 << 20):
            columns = rows(Sets(block.column("text"), size), block)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(work, schema)


def _one_by_one(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each token of each member of a family, with the number of the member's tokens."""
    for batch in batches:
        for block in blocks([batch], "tokens", limit=4 << 20):
            sets = [np.frombuffer(x, "<i8") for x in block.column("tokens").to_pylist()]
            n = np.array([len(x) for x in sets])
            family, key = (np.repeat(block.column(c).to_numpy(), n) for c in ("family", "key"))
            columns = {"family": family, "token": np.concatenate(sets), "key": key, "size": np.repeat(n, n)}
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], names=list(columns))


def _split_by_rare_tokens(members: DataFrame, percent: int) -> DataFrame:
    """(key, family) with smaller families, which no link crosses; members without a rare token in common with others are left out."""
    tokens = members.select("family", "key", "tokens").mapInArrow(_one_by_one, "family bigint, token bigint, key bigint, size bigint")
    holders = F.count("*").over(Window.partitionBy("family", "token"))
    recurring = tokens.withColumn("holders", holders).where("holders > 1")
    own = Window.partitionBy("key")
    # Tokens that no other member has come first, and are not among these rows.
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("holders", "token"))
    rare = recurring.withColumn("place", place).where(F.col("place") <= F.floor(F.col("size") * (100 - percent) / 100) + 1)
    dealt = rare.select(F.xxhash64("family", "token").alias("part"), "key").repartition("part").sortWithinPartitions("part")
    return connected_components(dealt.mapInArrow(_first_of_run, "a bigint, b bigint")).toDF("key", "family")


def similar_documents(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of `docs` (doc_id, text).

    A set has the distinct shingles of `size` words, with A-Z lower-cased; of a shorter text it is all
    words as one shingle.  Two rows link when their sets share `percent` per cent of their union or more.
    `component_id` is the smallest doc_id that links lead to, the row's own included.  A null doc_id is never
    the smallest.  Null and wordless texts have empty sets and link with nothing.  Repeated rows are each
    returned; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("n_shingles bigint, key bigint")])
    sets = stored(
        _in_blocks(docs, size, schema, lambda s, rows: {"doc_id": rows.column("doc_id"), "n_shingles": pa.array(s.n), "key": pa.array(s.key.view("i8"))}),
        "shingle_sets",
    )

    def parts(s: Sets, rows: pa.RecordBatch) -> dict[str, pa.Array]:
        hashes, keys = _equal_parts(s, percent)
        return {"part": pa.array(hashes.view("i8")), "key": pa.array(keys.view("i8"))}

    dealt = _in_blocks(docs, size, "part bigint, key bigint", parts).repartition("part").sortWithinPartitions("part")
    families = stored(connected_components(dealt.mapInArrow(_first_of_run, "a bigint, b bigint")).toDF("key", "family"), "families")

    marks = bitmap(families.select("key"), families.count())

    def tokens(s: Sets, rows: pa.RecordBatch) -> dict[str, pa.Array]:
        keys, at = np.unique(s.key, return_index=True)
        at = at[may_hold(marks, keys) & (s.n[at] > 0)]
        data, _ = s.pick(at)
        offsets = np.append(0, np.cumsum(s.n[at]) * 8).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return {"key": pa.array(s.key[at].view("i8")), "tokens": packed}

    members = _in_blocks(docs, size, "key bigint, tokens binary", tokens).join(families, "key").dropDuplicates(["key"])
    members = stored(members, "family_tokens")
    n_tokens = F.sum(F.octet_length("tokens")) / 8
    large = members.groupBy("family").agg(n_tokens.alias("n")).where(F.col("n") > TOGETHER).select("family")
    if not large.isEmpty():
        crowded = members.join(large, "family", "left_semi")
        apart = crowded.drop("family").join(_split_by_rare_tokens(crowded, percent), "key")
        members = stored(members.join(large, "family", "left_anti").unionByName(apart), "family_tokens")
    whole = members.groupBy("family").agg(F.ceil(n_tokens / (TOGETHER // 2)).cast("int").alias("of"))
    of = F.when(F.col("of") > 2, F.col("of")).otherwise(1)
    own = F.pmod(F.xxhash64("key"), of).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), of - 1), lambda x: F.least(x, own) * of + F.greatest(x, own))
    together = members.join(whole, "family").select("family", F.explode(pairs).alias("part"), "key", "tokens")
    together = together.repartition("family", "part").sortWithinPartitions("family", "part")
    links = connected_components(together.mapInArrow(lambda batches: _compare(batches, percent), "a bigint, b bigint"))

    ids = sets.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("least"), F.count("*").alias("rows"))
    joined = ids.join(links.toDF("key", "component"), "key", "left")
    groups = joined.groupBy(F.coalesce("component", "key").alias("component")).agg(F.min("least").alias("component_id"), F.sum("rows").alias("members"))
    named = joined.withColumn("component", F.coalesce("component", "key")).join(groups.where("members > 1"), "component").select("key", "component_id")
    found = sets.join(named, "key", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
