"""Near-duplicate documents by SimHash fingerprints and one-wildcard segment signatures.

Two fingerprints link when at most `distance` of their 64 bits differ.  Cut into
`distance // 2 + 1` segments, two such fingerprints have a segment that differs
in one bit at most.  Each segment is therefore indexed once for each of its
bits with that bit masked out, linked fingerprints share one of these
signatures, and fingerprints that meet under a signature are compared bit by bit.

Equal fingerprints are compared once.  Under a signature only as many links are
kept as are needed to connect its members, so a large group of near copies
gives a few links for each member, not all pairs.  A signature with very many
members is dealt to several tasks, each comparing two parts of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridlens.llm.components import connected_components
from gridlens.llm.expressions import keeps_columns
from gridlens.llm.stored import stored
from gridlens.llm.words import SPACES, blocks, split_words

SEED = 42
#: Members of a signature that one task compares at once.
PART = 20_000
#: Up to so many members are compared pair by pair, for many signatures at once.
SMALL = 16


def _fingerprints(texts: pa.Array, size: int) -> np.ndarray:
    words = split_words(texts, SPACES)
    n = words.per_text
    shingles = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    first = np.repeat(np.cumsum(n) - n - (np.cumsum(shingles) - shingles), shingles) + np.arange(shingles.sum())
    last = first + np.repeat(np.minimum(n, size) - 1, shingles)
    joined = words.joined.tobytes()
    hashes = np.fromiter(
        (xxh64_intdigest(joined[a:b], SEED) for a, b in zip(words.starts[first].tolist(), words.ends[last].tolist())),
        dtype="<u8",
        count=len(first),
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    out = np.zeros(len(n), dtype="<u8")
    some = np.flatnonzero(shingles)
    if len(some):
        ones = np.add.reduceat(bits, (np.cumsum(shingles) - shingles)[some], axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * ones > shingles[some, None], axis=1, bitorder="little").view("<u8").ravel()
    return out.view("<i8")


def fingerprint(text: Column, size: int = 4) -> Column:
    """SimHash of a whole text over shingles of `size` words, as a signed 64-bit integer.

    A text of fewer words is one shingle; a null or wordless text gives 0.
    """

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = blocks([pa.RecordBatch.from_arrays([texts], names=["text"])])
            yield pa.array(np.concatenate([np.zeros(0, "<i8"), *(_fingerprints(p.column("text"), size) for p in parts)]))

    return simhash(text)


def _segments(distance: int) -> list[tuple[int, int]]:
    """First bit and mask of each segment."""
    cuts = np.linspace(0, 64, distance // 2 + 2).astype(int).tolist()
    return [(a, (1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _signatures(prints: DataFrame, distance: int) -> DataFrame:
    """A row (bit, rest, print) for each bit: the print's segment of that bit, without the bit."""
    variants = [
        F.struct(F.lit(bit).alias("bit"), F.col("print").bitwiseAND(F.lit(_signed(mask & ~(1 << bit)))).alias("rest"))
        for first, mask in _segments(distance)
        for bit in range(first, first + mask.bit_count())
    ]
    return prints.select(F.explode(F.array(*variants)).alias("s"), "print").select("s.*", "print")


def _crowded(prints: DataFrame, distance: int) -> DataFrame:
    """Signatures that may have over PART members, with the parts to deal them in.

    Members of a signature have one of two values in its segment, so counting
    values is enough: a few rows for each print, aggregated map-side.
    """
    masks = F.array(*[F.lit(_signed(mask)) for _, mask in _segments(distance)])
    counts = (
        prints.select(F.explode(masks).alias("mask"), "print")
        .groupBy("mask", F.col("print").bitwiseAND(F.col("mask")).alias("value"))
        .count()
        .where(F.col("count") > PART // 2)
    )
    bits = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda b: F.getbit("mask", b) == 1)
    return (
        counts.select(F.explode(bits).alias("bit"), "value", "count")
        .groupBy("bit", F.expr("value & ~shiftleft(1L, bit)").alias("rest"))
        .agg((1 + F.ceil(F.sum("count") / (PART // 2))).cast("int").alias("parts"))
    )


def _connect(prints: np.ndarray, distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect the members of one signature as all their links would."""
    left, right = [], []
    while len(prints) > 1:
        reached, prints = prints[:1], prints[1:]
        while len(reached) and len(prints):
            near = np.bitwise_count(prints ^ reached[0]) <= distance
            if near.any():
                left.append(np.full(near.sum(), reached[0]))
                right.append(prints[near])
                reached, prints = np.concatenate([reached, prints[near]]), prints[~near]
            reached = reached[1:]
    return left, right


def _link_runs(batches: Iterable[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links among sorted signature rows; a signature may continue in the next batch."""

    def links(rows: np.ndarray) -> pa.RecordBatch:
        key, prints = rows[:, :-1], rows[:, -1].view("u8")
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (key[1:] != key[:-1]).any(axis=1)
        run = np.cumsum(new)
        starts = np.flatnonzero(new)
        sizes = np.diff(starts, append=len(rows))
        left, right = [], []
        small = np.repeat(sizes <= SMALL, sizes)
        for step in range(1, SMALL):
            a = np.flatnonzero(small[:-step] & (run[step:] == run[:-step]))
            if not len(a):
                break
            a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= distance]
            left.append(prints[a])
            right.append(prints[a + step])
        for i in np.flatnonzero(sizes > SMALL):
            some = _connect(prints[starts[i] : starts[i] + sizes[i]], distance)
            left += some[0]
            right += some[1]
        pairs = np.unique(np.stack([np.concatenate([np.zeros(0, "u8"), *x]).view("i8") for x in (left, right)], axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    held: list[np.ndarray] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([c.to_numpy().astype("i8") for c in batch.columns], axis=1)
        if (rows[-1, :-1] == (held[0] if held else rows)[0, :-1]).all():
            held.append(rows)
            continue
        rows = np.concatenate([*held, rows])
        last = len(rows) - np.argmin((rows[::-1, :-1] == rows[-1, :-1]).all(axis=1))
        held = [rows[last:]]
        yield links(rows[:last])
    if held:
        yield links(np.concatenate(held))


def links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """(a, b) fingerprints at most `distance` bits apart that connect all such pairs of `prints` (print, distinct)."""
    crowded = stored(_crowded(prints, distance), "crowded_signatures")
    rows = _signatures(prints, distance)
    if crowded.take(1):
        part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
        other = F.sequence(F.lit(0), F.col("parts") - 1)
        dealt = F.transform(other, lambda x: F.least(x, part) * F.col("parts") + F.greatest(x, part))
        rows = rows.join(crowded, ["bit", "rest"], "left").select(
            "bit", "rest", F.explode(F.when(F.col("parts").isNotNull(), dealt).otherwise(F.array(F.lit(0)))).alias("part"), "print"
        )
    keys = [c for c in rows.columns if c != "print"]
    together = rows.repartition(*keys).sortWithinPartitions(*keys)
    return together.mapInArrow(lambda batches: _link_runs(batches, distance), "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, size: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, text_hash, print, group, component_id) of every row of `docs` (doc_id, text).

    `group` names the row's connected component of fingerprints, `component_id`
    is the smallest doc_id in it.  Repeated rows are each returned.  A null or
    wordless text has fingerprint 0 and links like any other.  A null doc_id is
    never the smallest; a component of nothing else has a null id.
    """
    marked = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), size).alias("print")), "fingerprints")
    prints = stored(marked.groupBy("print").agg(F.min("doc_id").alias("least_id")), "distinct_fingerprints")
    found = connected_components(links(prints.select("print"), distance))
    linked = prints.join(found.withColumnRenamed("node", "print"), "print", "left").withColumn("group", F.coalesce("component", "print"))
    least = linked.groupBy("group").agg(F.min("least_id").alias("component_id"))
    groups = linked.join(least, "group").select("print", "group", "component_id")
    return marked.join(groups, "print").select("doc_id", "text_hash", "print", "group", "component_id")


@keeps_columns
def keep_one(docs: DataFrame, size: int = 4, distance: int = 4) -> DataFrame:
    """`docs` with one document of each group of near duplicates, that of the smallest doc_id."""
    groups = stored(near_duplicates(docs, size, distance), "near_duplicates")
    best = groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("best"))
    is_best = F.col("best.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("best.text_hash") == F.col("text_hash"))
    row = (F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text"))
    same = F.col("_id").eqNullSafe(docs["doc_id"]) & (F.col("_text") == F.xxhash64(docs["text"]))
    kept = docs.join(groups.join(best, "group").where(~is_best).select(*row).distinct(), same, "left_anti")
    repeated = stored(groups.groupBy("doc_id", "text_hash").count().where("count > 1").select(*row), "repeated_rows")
    if not repeated.take(1):
        return kept
    once = kept.join(repeated, same, "left_semi").withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"])
    return kept.join(repeated, same, "left_anti").unionByName(once.drop("_text"))
