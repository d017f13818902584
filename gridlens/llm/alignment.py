"""How the tokens of two tokenizers correspond, learned from where they overlap in a corpus.

Each text is encoded by a byte-level vocabulary (A) and a piece model (B).  Places
where tokens of both end cut the text into groups, and an A and a B token that share
bytes are linked.  How reliable a link is shows in the number of documents that have it.

An inverted index keeps, for each linked pair of ids, a bitmap of the documents that
have it, and planes for documents that have it more than once: plane k holds one bit of the
number of further links.  Bitmaps are compressed by containers of documents, as short
sorted lists or as bits.  Containers never share a document, so the union over a corpus counts
as many documents as its parts together.  The postings then carry each pair's count
back to the containers, where it is added up for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.llm import bpe
from gridlens.llm.stored import stored
from gridlens.llm.words import blocks

#: A container has at most so many documents, and is closed when it has so many postings.
CONTAINER = 1 << 16
POSTINGS = 1_000_000
#: Text that is aligned at once, in bytes.
BLOCK = 1 << 20
#: So many documents or more are stored as bits, fewer as two bytes each.
DENSE = CONTAINER // 16
#: Longer texts are cut into pieces before they are encoded.
LONG_TEXT = 100_000
#: Token ids are below this.
IDS = 1 << 17


class Pair:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, byte_vocabulary: str, piece_model: str) -> None:
        vocabulary = bpe.Vocabulary(byte_vocabulary)
        order = sorted(vocabulary.born, key=lambda i: (vocabulary.born[i], i))
        if order != sorted(order):
            raise ValueError(f"{byte_vocabulary} does not number its tokens in the order of its merges")
        ranks = {vocabulary.bytes_of[i]: i for i in order}
        self.path = byte_vocabulary
        self.a = tiktoken.Encoding("a", pat_str=bpe.PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = vocabulary.bytes_of
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = {i: bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)}
        self.a_length, self.b_length = (np.array([len(x[i]) if i in x else 0 for i in range(max(x) + 1)]) for x in (self.a_bytes, self.b_bytes))

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids by A of each text after a space, and by B; none for texts that the tokens do not spell exactly."""
        ids_a, ids_b = [], []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            spaced = " " + text
            if len(text) > LONG_TEXT:
                codec = bpe.encoder(self.path)
                a = np.frombuffer(b"".join(map(codec.__getitem__, bpe.pieces_of(spaced))), "<u4").tolist()
            else:
                a = self.a.encode_ordinary(spaced) if text else []
            whole = spaced.encode()
            same = text and all(b"".join(map(x.__getitem__, ids)) == whole for x, ids in ((self.a_bytes, a), (self.b_bytes, b)))
            ids_a.append(a if same else [])
            ids_b.append(b if same else [])
        return ids_a, ids_b


@lru_cache(1)
def tokenizers(byte_vocabulary: str, piece_model: str) -> Pair:
    """The two tokenizers, loaded once in each Python process."""
    return Pair(byte_vocabulary, piece_model)


def _written(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The decimal ids, each followed by its character of `ends`, and where each one stops."""
    digits = np.ones(len(ids), dtype=np.int64)
    for power in range(1, 7):
        digits += ids >= 10**power
    stops = np.cumsum(digits + 1)
    out = np.empty(stops[-1] if len(stops) else 0, dtype=np.uint8)
    out[stops - 1] = ends
    left, at = ids.copy(), stops - 2
    more = np.arange(len(ids))
    while len(more):
        out[at[more]] = 48 + left[more] % 10
        left[more] //= 10
        at[more] -= 1
        more = more[left[more] > 0]
    return out, stops


class Alignment:
    """Groups and links of a block of texts."""

    def __init__(self, pair: Pair, texts: list[str]) -> None:
        ids = pair.encode(texts)
        self.a, self.b = (np.fromiter((i for x in side for i in x), np.int64, sum(map(len, side))) for side in ids)
        self.n_a, self.n_b = (np.array([len(x) for x in side], dtype=np.int64) for side in ids)
        # Tokens by the byte at which they end, over all texts in a row.
        ends_a, ends_b = np.cumsum(pair.a_length[self.a]) - 1, np.cumsum(pair.b_length[self.b]) - 1
        size = int(ends_a[-1]) + 1 if len(ends_a) else 0
        at_a, at_b = np.zeros(size, dtype=bool), np.zeros(size, dtype=bool)
        at_a[ends_a] = at_b[ends_b] = True
        both = at_a & at_b
        text_ends = np.append(-1, ends_a)[np.cumsum(self.n_a)]  # the last byte so far; texts without tokens add none

        cut = np.flatnonzero(both)
        upto = np.searchsorted(cut, text_ends, side="right")
        self.n_groups = np.diff(upto, prepend=0)
        # A and B tokens overlap between any two neighbouring ends.
        seen_a, seen_b = np.cumsum(at_a), np.cumsum(at_b)
        link = np.flatnonzero(at_a | at_b)
        self.link_a = self.a[seen_a[link] - at_a[link]]
        self.link_b = self.b[seen_b[link] - at_b[link]]
        self.n_links = np.diff(np.searchsorted(link, text_ends, side="right"), prepend=0)

        # Written order: the A tokens of a group, then its B tokens.
        group_a, group_b = np.searchsorted(cut, ends_a), np.searchsorted(cut, ends_b)
        place_a = np.arange(len(self.a)) + np.append(0, seen_b[cut])[group_a]
        place_b = np.arange(len(self.b)) + seen_a[cut][group_b]
        ids_out, marks = np.empty(len(self.a) + len(self.b), dtype=np.int64), np.full(len(self.a) + len(self.b), ord(","), dtype=np.uint8)
        ids_out[place_a], ids_out[place_b] = self.a, self.b
        marks[place_a[both[ends_a]]], marks[place_b[both[ends_b]]] = ord("|"), ord(";")
        data, stops = _written(ids_out, marks)
        text, stops = data.tobytes(), np.append(0, stops)[np.cumsum(self.n_a + self.n_b)].tolist()
        self.groups = [text[a : max(a, b - 1)].decode() for a, b in zip([0, *stops], stops)]


def _bitmaps(keys: np.ndarray, container: int, plane: int) -> Iterator[dict[str, pa.Array]]:
    """A bitmap for each pair in the sorted `keys` of pair and document: short lists first, then bits."""
    pair, docs = keys >> 16, (keys & (CONTAINER - 1)).astype("<u2")
    starts = np.flatnonzero(np.diff(pair, prepend=-1))
    sizes = np.diff(starts, append=len(keys))
    few = sizes < DENSE
    offsets = np.append(0, np.cumsum(sizes[few]) * 2).astype(np.int32)
    lists = pa.Array.from_buffers(pa.binary(), int(few.sum()), [None, pa.py_buffer(offsets), pa.py_buffer(docs[np.repeat(few, sizes)])])
    bits = np.zeros((int((~few).sum()), CONTAINER), dtype=bool)
    for row, at, n in zip(bits, starts[~few], sizes[~few]):
        row[docs[at : at + n]] = True
    packed = pa.array([x.tobytes() for x in np.packbits(bits, axis=1, bitorder="little")], pa.binary())
    for which, bitmaps in ((few, lists), (~few, packed)):
        same = {"container": np.full(len(bitmaps), container), "plane": np.full(len(bitmaps), plane, np.int32)}
        yield {"pair": pa.array(pair[starts[which]]), "docs": bitmaps} | {k: pa.array(v) for k, v in same.items()}


def _postings(held: list[tuple[np.ndarray, np.ndarray]], container: int) -> Iterator[dict[str, pa.Array]]:
    """All bitmaps of a container; plane 0 has every document of a pair, the others its further links in binary."""
    keys, times = (np.concatenate(x) for x in zip(*held))
    order = np.argsort(keys)
    keys, more, plane = keys[order], times[order] - 1, 0
    yield from _bitmaps(keys, container, plane)
    while more.any():
        keys, more, plane = keys[more > 0], more[more > 0], plane + 1
        yield from _bitmaps(keys[more & 1 > 0], container, plane)
        more = more >> 1


def _popcount(docs: Column) -> Column:
    """Documents in a compressed bitmap."""
    return F.when(F.octet_length(docs) == CONTAINER // 8, F.bitmap_count(docs)).otherwise(F.octet_length(docs) / 2).cast("bigint")


def _members(docs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The documents of many compressed bitmaps, and the number of the bitmap that each is from."""
    length = pc.binary_length(docs).to_numpy()
    dense = length == CONTAINER // 8
    lists = docs.filter(pa.array(~dense))
    few = np.frombuffer(b"".join(lists.to_pylist()), "<u2")
    where, many = [np.repeat(np.flatnonzero(~dense), length[~dense] // 2)], [few]
    for i in np.flatnonzero(dense):
        many.append(np.flatnonzero(np.unpackbits(np.frombuffer(docs[i].as_py(), "u1"), bitorder="little")))
        where.append(np.full(len(many[-1]), i))
    return np.concatenate(many).astype(np.int64), np.concatenate(where)


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of link counts, and of links that are their A token's most common ones, for the documents of each container.

    Rows come sorted by container, pair and plane; each pair's bitmaps follow a row with its count.
    """
    sums: dict[int, np.ndarray] = {}
    last = np.zeros((2, 1), dtype=np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        scored = batch.column("plane").to_numpy() < 0
        scores = np.stack([pc.fill_null(batch.column(c).cast(pa.int64()), 0).to_numpy() for c in ("count", "best")])
        count, best = np.concatenate([last, scores[:, scored]], axis=1)[:, np.cumsum(scored)]
        last = np.array([[count[-1]], [best[-1]]])
        batch, count, best = batch.filter(pa.array(~scored)), count[~scored], best[~scored]
        containers, own = np.unique(batch.column("container").to_numpy(), return_inverse=True)
        doc, row = _members(batch.column("docs"))
        at, size = own[row] * CONTAINER + doc, len(containers) * CONTAINER
        links = np.left_shift(1, np.maximum(batch.column("plane").to_numpy().astype(np.int64) - 1, 0))
        for k, value in enumerate((links * count, links * best)):
            added = np.bincount(at, weights=value[row], minlength=size).astype(np.int64).reshape(-1, CONTAINER)
            for container, more in zip(containers.tolist(), added):
                sums.setdefault(container, np.zeros((2, CONTAINER), dtype=np.int64))[k] += more
    for container, (count_sum, n_best) in sums.items():
        doc = np.flatnonzero(count_sum)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(doc), container)), pa.array(doc.astype(np.int32)), pa.array(count_sum[doc]), pa.array(n_best[doc])],
            names=["container", "doc", "count_sum", "n_best"],
        )


def _index(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """A row for each document with its groups, and one for each bitmap; `pair` is null in the former."""
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "container bigint, doc int, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pair bigint, plane int, docs binary"
    )])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizers(byte_vocabulary, piece_model)
        container, n, held = TaskContext.get().partitionId() << 32, 0, []
        kinds: pa.Schema | None = None

        def rows(columns: dict[str, pa.Array]) -> pa.RecordBatch:
            size = len(columns["container"])
            return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(size, f.type) for f in kinds], schema=kinds)

        for block in blocks(batches, limit=BLOCK):
            kinds = kinds or pa.schema([block.schema.field("doc_id"), *((k, t) for k, t in (
                ("container", pa.int64()), ("doc", pa.int32()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                ("n_links", pa.int64()), ("groups", pa.string()), ("pair", pa.int64()), ("plane", pa.int32()), ("docs", pa.binary()),
            ))])
            if n + block.num_rows > CONTAINER or sum(len(k) for k, _ in held) > POSTINGS:
                yield from map(rows, _postings(held, container))
                container, n, held = container + 1, 0, []
            found = Alignment(pair, [x or "" for x in block.column("text").to_pylist()])
            doc = np.arange(n, n + block.num_rows)
            n += block.num_rows
            keys, times = np.unique((found.link_a * IDS + found.link_b) << 16 | np.repeat(doc, found.n_links), return_counts=True)
            held.append((keys, times.astype(np.int32)))
            counts = {k: pa.array(getattr(found, k)) for k in ("n_a", "n_b", "n_groups", "n_links", "groups")}
            yield rows({"doc_id": block.column("doc_id"), "container": pa.array(np.full(len(doc), container)), "doc": pa.array(doc)} | counts)
        if held:
            yield from map(rows, _postings(held, container))

    return docs.mapInArrow(index, schema)


def align(docs: DataFrame, byte_vocabulary: str, piece_model: str, groups: Callable[[Column], Column] = lambda x: x) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every row of `docs` (doc_id, text).

    `n_a` and `n_b` count tokens of the byte-level vocabulary and of the piece model, `n_links` the pairs of
    them that share bytes.  A pair of ids counts once for each document that has it linked: `count_sum` adds
    these counts over a text's links, and `n_best` are links whose count is the highest of their A id, ties
    included.  `groups` reads `a1,a2|b1;a3|b2,b3`, with the ids of both between places where both have a token end.
    A function given as `groups` says what to keep of that text, such as a digest.

    Special tokens' names inside texts are plain text.  A null or empty text, and one that the pieces do
    not spell exactly, has no tokens: zeros and an empty `groups`.  Repeated rows are counted and returned
    each; other columns are ignored.  Both files must be open to every executor.
    """
    index = stored(_index(docs.select("doc_id", "text"), byte_vocabulary, piece_model).withColumn("groups", groups(F.col("groups"))), "alignment")
    postings = index.where("pair is not null").select("pair", "container", "plane", "docs")
    counts = postings.where("plane = 0").groupBy("pair").agg(F.sum(_popcount(F.col("docs"))).alias("count"))
    counts = stored(counts.withColumn("a", F.expr(f"pair div {IDS}")), "pair_counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    scores = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    # Only the counts travel by pair; each container's bitmaps wait for theirs.
    returned = postings.where("plane = 0").select("pair", "container").join(scores, "pair").withColumn("plane", F.lit(-1))
    together = postings.unionByName(returned, allowMissingColumns=True).repartition("container").sortWithinPartitions("container", "pair", "plane")
    sums = together.mapInArrow(_add_up, "container bigint, doc int, count_sum bigint, n_best bigint")
    rows = index.where("pair is null").drop("pair", "plane", "docs").join(sums, ["container", "doc"], "left")
    return rows.fillna(0, ["count_sum", "n_best"]).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
