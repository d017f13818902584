"""Balanced shards of a corpus that keep linked documents together.

Documents of equal text are linked.  Balanced label propagation starts from an
even random placement.  In each round every group that is not whole counts its
members by shard and wants to gather in the most frequent one that has room for
it, or else in any other with room.  A shard admits about as many as it has room
for; groups that it refuses choose again in the next round, and so do some of
those in a shard that got too many.  At last shards above their size hand
documents, unlinked ones first, to those below.

Shard sizes differ by one row at most.  A group too large for a shard is split
into parts first, so that a text that a third of the corpus shares fills a few shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.stored import stored

#: Rows that are numbered together in one task.
NUMBERED_TOGETHER = 100_000


def _pick(values: list, at: Column, kind: str) -> Column:
    """The value for a shard number."""
    return F.get(F.array(*[F.lit(v).cast(kind) for v in values]), at)


def _start(docs: DataFrame, shards: int) -> tuple[DataFrame, int]:
    """Narrow rows with an even placement and the part of a linked group (`cluster`, null for others)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text, F.octet_length(text)).alias("link"),
            F.monotonically_increasing_id().alias("dealt"),
        ),
        "shard_rows",
    )
    total = rows.count()
    half = max(1, total // shards // 2)
    linked = rows.groupBy("link").count().where("count > 1")
    part = F.pmod(F.xxhash64("dealt"), F.ceil(F.col("count") / half))
    placed = rows.join(linked, "link", "left").select(
        "doc_id",
        "size",
        "text_crc32",
        "dealt",
        F.when(F.col("count").isNotNull(), F.xxhash64("link", part)).alias("cluster"),
        F.pmod(F.xxhash64(F.col("dealt") + 1), shards).cast("int").alias("shard"),
    )
    return stored(placed, "shard_labels"), total


def _propagate(placed: DataFrame, shards: int, quota: int, turn: int) -> DataFrame | None:
    """One round of label propagation; None when every linked group is whole and no shard has too many."""

    def drawn(*keys: Column | str) -> Column:
        """A number in [0, 1) that differs from round to round."""
        return F.pmod(F.xxhash64("cluster", F.lit(turn), *keys), 1 << 20) / (1 << 20)

    votes = placed.where("cluster is not null").groupBy("cluster", "shard").count()
    seats = F.collect_list(F.struct("count", drawn("shard").alias("draw"), "shard"))
    groups = stored(votes.groupBy("cluster").agg(F.sum("count").alias("members"), seats.alias("seats")), "shard_groups")
    whole = F.size("seats") == 1
    room, settled = [quota] * shards, [1] * shards
    for r in groups.where(whole).groupBy(F.col("seats")[0]["shard"].alias("shard")).agg(F.sum("members").alias("members")).collect():
        room[r.shard] -= r.members
        settled[r.shard] = r.members
    # Of a shard that got too many as many leave, large groups most likely: one of them may be the whole excess.
    at = F.col("seats")[0]["shard"]
    excess = -_pick(room, at, "bigint")
    leaves = (excess > 0) & (drawn(F.lit("leave")) < (excess + F.col("members")) / _pick(settled, at, "bigint"))
    torn = groups.where(~whole | leaves)
    fitting = F.filter(F.array(*[F.struct(F.lit(s).alias("shard"), F.lit(r).cast("bigint").alias("room")) for s, r in enumerate(room)]), lambda x: x["room"] >= F.col("members"))
    best = F.array_max(F.filter("seats", lambda x: _pick(room, x["shard"], "bigint") >= F.col("members")))["shard"]
    other = F.get(fitting, F.floor(drawn(F.lit("other")) * F.size(fitting)).cast("int"))["shard"]
    wanted = torn.select("cluster", "members", F.coalesce(best, other).alias("wanted")).where("wanted is not null")
    claims = {r.wanted: r.members for r in wanted.groupBy("wanted").agg(F.sum("members").alias("members")).collect()}
    if not claims:
        return None
    admitted = [min(1.0, room[s] / claims[s]) if s in claims else 0.0 for s in range(shards)]
    moves = wanted.where(drawn(F.lit("admit")) < _pick(admitted, F.col("wanted"), "double")).select("cluster", "wanted")
    return stored(
        placed.join(moves, "cluster", "left").select(
            "doc_id", "size", "text_crc32", "dealt", "cluster", F.coalesce("wanted", "shard").alias("shard")
        ),
        "shard_labels",
    )


def _number(placed: DataFrame, total: int) -> DataFrame:
    """A gapless `slot` from 0 in each shard, linked documents first, numbered in parts of bounded size."""
    parts = max(32, total // NUMBERED_TOGETHER)
    rows = placed.withColumn("part", F.col("cluster").isNull().cast("int") * parts + F.pmod("dealt", F.lit(parts)).cast("int"))
    counts = rows.groupBy("shard", "part").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("dealt"))
    return rows.withColumn("within", within).join(counts.select("shard", "part", before.alias("before")), ["shard", "part"]).withColumn(
        "slot", F.col("before") + F.col("within") - 1
    )


def shard(docs: DataFrame, shards: int = 8, rounds: int = 8) -> DataFrame:
    """Place each row of `docs` (doc_id, text): (doc_id, size, text_crc32, shard, slot).

    `size` is the text's bytes in UTF-8 plus one, `slot` counts from 0 in each
    shard without gaps.  A null text counts as an empty one.  Repeated rows are
    placed one by one.  Other columns are ignored.
    """
    placed, total = _start(docs, shards)
    quota = total // shards
    for turn in range(rounds):
        moved = _propagate(placed, shards, quota, turn)
        if moved is None:
            break
        placed = moved
    sizes = [0] * shards
    for r in placed.groupBy("shard").count().collect():
        sizes[r.shard] = r["count"]
    goal = [total // shards + (s < total % shards) for s in range(shards)]
    # Rows past a shard's goal are numbered through and fill the free slots in order.
    over, gaps = [], []
    spilled = filled = 0
    for s in range(shards):
        over.append(spilled - goal[s])
        spilled += max(0, sizes[s] - goal[s])
        if sizes[s] < goal[s]:
            gaps.append(F.struct(F.lit(filled).alias("first"), F.lit(filled + goal[s] - sizes[s]).alias("end"), F.lit(s).alias("shard"), F.lit(sizes[s]).alias("slot")))
            filled += goal[s] - sizes[s]
    numbered = _number(placed, total)
    if gaps:
        spare = F.when(F.col("slot") >= _pick(goal, F.col("shard"), "bigint"), F.col("slot") + _pick(over, F.col("shard"), "bigint"))
        gap = F.get(F.filter(F.array(*gaps), lambda g: (g["first"] <= F.col("spare")) & (F.col("spare") < g["end"])), 0)
        numbered = numbered.withColumn("spare", spare).withColumn("gap", F.when(F.col("spare").isNotNull(), gap))
        to = F.coalesce(F.col("gap.shard"), F.col("shard"))
        slot = F.coalesce(F.col("gap.slot") + F.col("spare") - F.col("gap.first"), F.col("slot"))
        numbered = numbered.select("doc_id", "size", "text_crc32", to.cast("int").alias("shard"), slot.cast("bigint").alias("slot"))
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot")
