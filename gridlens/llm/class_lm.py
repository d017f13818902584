"""A class-based bigram language model trained and applied on Spark.

Every clustered word is a node of its own; the rarest words share a node with words
of the same ending.  Exchange clustering moves nodes between classes while that
raises the likelihood of the corpus's bigrams.  It starts with the most frequent
words, whose bigrams fit in one table.  All nodes are then exchanged in rounds: Spark counts the
classes on both sides of each node, and tasks move their nodes one after another, each to the
class that raises the likelihood most.  Rounds go on while the likelihood of the whole corpus rises.
A token's probability is that of its class after the previous token's class, times that of its
node in the class, times that of the word in its node.  Absolute discounting leaves each node of
the rarest words some probability for words that training has not seen, taken as one event.

Counts cover every training text.  What grows with the corpus, the counts of
the rarest words, stays in a stored table and meets the texts in a join.  What tasks and
the driver hold is bounded: at most `CLUSTERED` words can make up one part in
`CLUSTERED` of all tokens each, and as many `LISTED` words one in `LISTED`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from gridlens.llm.expressions import keeps_columns
from gridlens.llm.stored import stored
from gridlens.llm.words import SPACES, blocks, split_words

FREQUENT = 1000
CLUSTERED = 500_000
LISTED = 1_000_000
ENDINGS = 512
CLASSES = 32
DISCOUNT = 0.5
#: Most rounds in which all nodes are exchanged.
ROUNDS = 3
#: About so many nodes are exchanged one after another, groups of them side by side.  A node's number
#: decides on its group, so that classes do not depend on how Spark deals out the rows.
GROUP = 4096
#: Weight of a class's overall share in its probability after another class.
PRIOR = 100.0

#: The token after the last word of each text.
END = 0


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A key for every token, END after each text, and the text that it belongs to.

    A word's key is a hash of the word with its ending's number in the lowest bits.
    """
    words = split_words(texts, SPACES)
    coded = words.array().dictionary_encode()
    distinct = [w.encode() for w in coded.dictionary.to_pylist()]
    keys = np.fromiter((xxh64_intdigest(w) & -ENDINGS | xxh64_intdigest(w[-3:]) % ENDINGS for w in distinct), "<u8", len(distinct)).view("<i8")
    n = words.per_text
    text = np.repeat(np.arange(len(n)), n + 1)
    tokens = np.full(len(text), END, dtype=np.int64)
    is_word = np.ones(len(text), dtype=bool)
    is_word[np.cumsum(n + 1) - 1] = False
    tokens[is_word] = keys[coded.indices.to_numpy()]
    return tokens, text


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, limit=16 << 20):
        words, n = np.unique(_tokens(block.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])


def _nodes(tokens: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Frequent words by their place in the sorted list, others by their ending after it."""
    at = np.minimum(np.searchsorted(frequent, tokens), max(0, len(frequent) - 1))
    known = frequent[at] == tokens if len(frequent) else np.zeros(len(tokens), dtype=bool)
    return np.where(known, at, len(frequent) + (tokens & (ENDINGS - 1)))


def _before(nodes: np.ndarray, text: np.ndarray, end: int) -> np.ndarray:
    """The node before each token; a text starts after an END."""
    before = np.roll(nodes, 1)
    before[np.flatnonzero(np.diff(text, prepend=-1))] = end
    return before


def _gain(x: np.ndarray, more: np.ndarray | float) -> np.ndarray:
    """Growth of x log x."""
    y = x + more
    return y * np.log(np.maximum(y, 1)) - x * np.log(np.maximum(x, 1))


def _likelihood(table: np.ndarray) -> float:
    """The part of the bigrams' log likelihood that depends on the classes, given the counts of class pairs."""
    return sum(_gain(np.zeros_like(n), n).sum() * sign for n, sign in ((table, 1), (table.sum(axis=0), -1), (table.sum(axis=1), -1)))


def _move(table: np.ndarray, old: int | None, before: np.ndarray, after: np.ndarray, self_pair: float) -> int:
    """Take a node out of its class, if it has one, and add it to the class that raises the likelihood most.

    `before` and `after` count the classes on both sides of the node, without the node itself, and
    `self_pair` how often it follows itself.  `table` counts class pairs and is kept up to date.
    """
    if old is not None:
        table[old] -= after
        table[:, old] -= before
        table[old, old] -= self_pair
    out, into = after.sum() + self_pair, before.sum() + self_pair
    diagonal = np.diag(table)
    value = (
        _gain(table, after).sum(axis=1)
        + _gain(table, before[:, None]).sum(axis=0)
        - _gain(diagonal, after)
        - _gain(diagonal, before)
        + _gain(diagonal, after + before + self_pair)
        - _gain(table.sum(axis=1) + before, out)  # all other tokens of a class, also those beside the node
        - _gain(table.sum(axis=0) + after, into)
    )
    new = int(np.argmax(value)) if old is None or value.max() > value[old] + 1e-9 else old
    table[new] += after
    table[:, new] += before
    table[new, new] += self_pair
    return new


def exchange(bigrams: np.ndarray, classes: int = CLASSES, rounds: int = 8) -> np.ndarray:
    """The class of each node: move nodes one by one to the class that raises the bigrams' likelihood most."""
    nodes = len(bigrams)
    own = np.empty(nodes, dtype=np.int64)
    own[np.argsort(-bigrams.sum(axis=0), kind="stable")] = np.arange(nodes) % classes
    member = np.eye(classes)[own]
    table = member.T @ bigrams @ member
    for _ in range(rounds):
        moved = 0
        for node in range(nodes):
            self_pair = bigrams[node, node]
            after, before = bigrams[node] @ member, bigrams[:, node] @ member
            old = own[node]
            after[old] -= self_pair
            before[old] -= self_pair
            new = _move(table, old, before, after, self_pair)
            own[node], moved = new, moved + (new != old)
            member[node] = 0
            member[node, new] = 1
        if not moved:
            break
    return own


def _rejoin(contexts: np.ndarray, table: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
    """The new class of each node, exchanged one after another by the classes around them.

    A row of `contexts` counts the classes before a node, those after it and, if there is one
    more column, how often it follows itself.  Nodes without classes of their `own` only join one.
    """
    classes = len(table)
    table = table.astype(float)
    found = np.empty(len(contexts), dtype=np.int64)
    for i, around in enumerate(contexts.astype(float)):
        before, after, self_pair = around[:classes], around[classes : 2 * classes], around[2 * classes :].sum()
        old = None if own is None else own[i]
        if old is not None:
            before[old] -= self_pair
            after[old] -= self_pair
        found[i] = _move(table, old, before, after, self_pair)
    return found


def _is_listed(tokens: int, most: int | None = None) -> Column:
    """Whether a word is among those that tasks hold: at most LISTED words, or `most`, are."""
    return (F.col("n") >= tokens / (most or LISTED)) & (F.col("n") > 1)


def _coder(frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns texts into the numbers of their tokens' nodes, four bytes each."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            keys, text = _tokens(block.column("text"))
            ends = (4 * np.searchsorted(text, np.arange(block.num_rows + 1))).astype(np.int32)
            data = _nodes(keys, frequent).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.Array.from_buffers(pa.binary(), block.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(data)])], names=["nodes"]
            )

    return code


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The node before each token and its own; as every text closes with an END, so does what comes before a text."""
    for block in blocks(batches, "nodes"):
        nodes = np.frombuffer(b"".join(block.column("nodes").to_pylist()), dtype=np.int32).astype(np.int64)
        yield np.roll(nodes, 1), nodes


def _pair_counter(group: np.ndarray, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(size * size, dtype=np.int64)
        for before, nodes in _neighbours(batches):
            np.add.at(n, group[before] * size + group[nodes], 1)
        some = np.flatnonzero(n)
        for start in range(0, len(some), 1 << 17):
            part = some[start : start + (1 << 17)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(n[part])], names=["pair", "n"])

    return count


def _class_table(pairs: np.ndarray) -> np.ndarray:
    """Counts of class pairs with a place for every class, also for the last ones if they are empty."""
    return np.pad(pairs, (0, CLASSES - len(pairs)))


def _exchange_round(coded: DataFrame, own: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class of every node after one exchange of all, given their classes and the counts of class pairs."""
    around = [f"c{i}" for i in range(2 * CLASSES + 1)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((len(own), len(around)), dtype=np.int32)  # only the pages in use take memory
        for before, nodes in _neighbours(batches):
            np.add.at(n.reshape(-1), nodes * len(around) + own[before], 1)
            np.add.at(n.reshape(-1), before * len(around) + CLASSES + own[nodes], 1)
            np.add.at(n[:, -1], nodes[before == nodes], 1)
        some = np.flatnonzero(n.any(axis=1))
        for start in range(0, len(some), 1 << 12):
            part = some[start : start + (1 << 12)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *map(pa.array, n[part].T.copy())], names=["node", *around])

    def move(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        node = group["node"].to_numpy()
        contexts = np.column_stack([group[c].to_numpy() for c in around])
        return pa.table({"node": node, "class": _rejoin(contexts, table, own[node]).astype(np.int32)})

    counts = coded.mapInArrow(count, ", ".join(["node int", *(f"{c} int" for c in around)]))
    whole = counts.groupBy("node").agg(*(F.sum(c).alias(c) for c in around))
    groups = 1 + len(own) // GROUP
    grouped = whole.withColumn("group", F.col("node") % groups).repartition(groups, "group")
    found = grouped.groupBy("group").applyInArrow(move, "node int, class int").toArrow()
    moved = own.copy()
    moved[found["node"].to_numpy()] = found["class"].to_numpy()
    return moved


@dataclass
class ClassModel:
    """Bounded tables of the model, and the stored counts of all words."""

    counts: DataFrame
    tokens: int
    types: int
    frequent: np.ndarray
    listed: np.ndarray
    listed_n: np.ndarray
    log_next: np.ndarray  # [class before, class]
    own: np.ndarray  # class of each node: the frequent words, then the endings
    log_own: np.ndarray  # log10 of each node in its class
    log_node: np.ndarray  # log10 tokens of each ending's rarer words
    log_unseen: np.ndarray  # log10 of what discounting leaves for unseen words of each ending


def train(texts: DataFrame) -> ClassModel:
    """Fit the model to every row of `texts` (text); a null text is an empty one."""
    texts = texts.select("text")
    counts = stored(texts.mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(_is_listed(tokens)).orderBy("word").toArrow()
    listed, listed_n = top["word"].to_numpy(), top["n"].to_numpy()
    core = np.union1d(listed[listed_n >= tokens / FREQUENT], [END]).astype(np.int64)
    clustered = listed_n >= tokens / CLUSTERED
    frequent = np.union1d(listed[clustered], [END]).astype(np.int64)

    # Texts are split and their words looked up once; all further counts read the nodes' numbers.
    coded = stored(texts.mapInArrow(_coder(frequent), "nodes binary"), "coded_texts")

    def count_pairs(group: np.ndarray) -> np.ndarray:
        """How often each group of nodes follows each, given the group of every node."""
        size = int(group.max()) + 1
        pairs = coded.mapInArrow(_pair_counter(group, size), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
        table = np.zeros(size * size)
        table[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
        return table.reshape(size, size)

    # The most frequent words and the endings of all others find their first classes.
    in_core = np.concatenate([_nodes(frequent, core), len(core) + np.arange(ENDINGS)])
    own = exchange(count_pairs(in_core))[in_core]

    # All nodes are then exchanged, as long as that makes the corpus more likely.
    pairs = _class_table(count_pairs(own))
    for _ in range(ROUNDS):
        moved = _exchange_round(coded, own, pairs)
        after = _class_table(count_pairs(moved))
        if _likelihood(after) <= _likelihood(pairs):
            break
        own, pairs = moved, after

    rarer = counts.where(~_is_listed(tokens, min(CLUSTERED, LISTED)) & (F.col("word") != END)).groupBy(F.col("word").bitwiseAND(ENDINGS - 1).alias("ending"))
    totals, distinct = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for r in rarer.agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        totals[r.ending], distinct[r.ending] = r.n, r.types
    node_n = np.concatenate([np.zeros(len(frequent)), totals]) + 0.5  # every node stays possible
    node_n[np.searchsorted(frequent, listed[clustered])] += listed_n[clustered]
    class_n = np.bincount(own, weights=node_n, minlength=CLASSES)
    share = class_n / class_n.sum()
    follows = (pairs + PRIOR * share) / (pairs.sum(axis=1, keepdims=True) + PRIOR)
    return ClassModel(
        counts,
        tokens,
        types,
        frequent,
        listed,
        listed_n,
        np.log10(np.maximum(follows, 1e-300)),
        own,
        np.log10(node_n / class_n[own]),
        np.log10(np.maximum(totals, DISCOUNT)),
        np.log10(DISCOUNT * np.maximum(distinct, 1)),
    )


def _score_block(block: pa.RecordBatch, m: dict) -> list[pa.Array]:
    """Tokens, known tokens and both scores of each text as far as listed words go, and its other words."""
    keys, text = _tokens(block.column("text"))
    own = _nodes(keys, m["frequent"])
    place = np.searchsorted(m["listed"], keys)
    listed = np.append(m["listed"], -1)[place] == keys
    n = np.append(m["listed_n"], 0)[place]
    scores = m["log_next"][m["own"][_before(own, text, m["end"])], m["own"][own]] + m["log_own"][own]
    rarer = own >= len(m["frequent"])
    scores = scores - np.where(rarer, m["log_node"][keys & (ENDINGS - 1)], 0)
    scores += np.where(rarer & listed, np.log10(np.maximum(n - DISCOUNT, DISCOUNT)), 0)
    base = np.where(listed, np.log10(n + 1), 0) - m["log_all"]

    others = np.flatnonzero(~listed)
    others = others[np.lexsort((keys[others], text[others]))]
    word, of = keys[others], text[others]
    new = np.ones(len(others), dtype=bool)
    new[1:] = (word[1:] != word[:-1]) | (of[1:] != of[:-1])
    first = np.flatnonzero(new)
    times = np.diff(first, append=len(others)).astype(np.int32)
    words = pa.StructArray.from_arrays([pa.array(word[first]), pa.array(times)], names=["word", "times"])
    offsets = np.searchsorted(of[first], np.arange(block.num_rows + 1)).astype(np.int32)
    sums = [np.bincount(text, weights=x, minlength=block.num_rows) for x in (np.ones(len(text)), listed, base, scores)]
    return [pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64)), *map(pa.array, sums[2:]), pa.ListArray.from_arrays(pa.array(offsets), words)]


@keeps_columns
def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Every row of `docs` with n_tokens, n_known, base_score and score (log10 probabilities) for its text.

    `n_known` counts tokens seen in training, `base_score` is that of single
    words with one added to each count.  A null text is an empty one, of one
    token.  Columns of these names are replaced, others kept.
    """
    added = "n_tokens bigint, n_known bigint, base_score double, score double, _words array<struct<word: bigint, times: int>>"
    added_fields = T.StructType.fromDDL(added).fields
    rows = docs.drop(*(f.name for f in added_fields)).withColumn("_row", F.monotonically_increasing_id())
    bounded = {k: v for k, v in vars(model).items() if k != "counts"}
    bounded |= {"end": int(np.searchsorted(model.frequent, END)), "log_all": np.log10(model.tokens + model.types + 1)}
    shared = docs.sparkSession.sparkContext.broadcast(bounded)

    def in_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [*block.columns, *_score_block(block, shared.value)], names=[*block.schema.names, *(f.name for f in added_fields)]
            )

    marked = stored(rows.mapInArrow(in_tasks, T.StructType(rows.schema.fields + added_fields)), "partly_scored")
    words = marked.select("_row", F.explode("_words").alias("w")).select("_row", "w.word", "w.times")
    unlisted = model.counts.where(~_is_listed(model.tokens))
    unseen = F.get(F.array(*map(F.lit, model.log_unseen.tolist())), F.col("word").bitwiseAND(F.lit(ENDINGS - 1)).cast("int"))
    seen = F.col("n").isNotNull()
    sums = (
        words.join(unlisted, "word", "left")
        .groupBy("_row")
        .agg(
            F.sum(F.when(seen, F.col("times")).otherwise(0)).alias("_known"),
            F.sum(F.when(seen, F.col("times") * F.log10(F.col("n") + 1)).otherwise(0.0)).alias("_base"),
            F.sum(
                F.when(F.col("word") == END, 0.0).otherwise(F.col("times") * F.when(seen, F.log10(F.col("n") - DISCOUNT)).otherwise(unseen))
            ).alias("_score"),
        )
    )
    whole = marked.drop("_words").join(sums, "_row", "left")
    more = {"n_known": "_known", "base_score": "_base", "score": "_score"}
    return whole.withColumns({c: F.col(c) + F.coalesce(F.col(m), F.lit(0)) for c, m in more.items()}).drop("_row", *more.values())
