"""Lines and passages that recur across documents, found with a log-template tree.

A line is read as a template, as log lines are.  Numbers are variable fields.  A
tree of fixed depth sorts lines by their number of words and their leading
words.  A leaf can have several templates: lines that are equal but for one or
two short stretches of words share one, however few they are and whatever else
the leaf holds, and so do lines that have most of the words on which the leaf's
lines agree.  Any other line is a template of its own.

A passage is one line or several consecutive ones.  It recurs when different texts
have the same templates in the same order, and either many texts have it or it takes
many words in them together.  Recurring passages stay in the first document and are
dropped from the others.  The first one's words speak for all: where another document has
different ones in a line's variable places, these are lost.  Lines without a letter
are layout or data: they stay, and do not part the lines around them.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.expressions import keeps_columns, let
from gridlens.llm.stored import stored

#: Leading words by which the tree branches, below the number of words.
DEPTH = 3
#: Lines of one template have so many of all positions in common.
AGREE = 0.7
#: Stretches into which the words after the leading ones are cut; any two may vary.
STRETCHES = 7
#: Size of the broadcast bitmap that sorts out most lines before any are moved, in words of 64 bits.
BITMAP = 1 << 16


def _text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("a"), F.crc32(text.cast("binary")).alias("b"))


def _split(text: Column) -> Column:
    return F.split(text, "\n")


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, at, nth, line, n, leaf) of each line with a letter, the `nth` of these.

    `n` is the line's number of words.  Few lines need their words, so none is cut into them here.
    """
    every = F.transform(_split(F.col("text")), lambda line, at: F.struct(at.alias("at"), line.alias("line")))
    # The key is made before lines are parted, once a text.  They are parted within the call of
    # `posexplode`, since Spark would work a column out again to test whether it is empty.
    texts = docs.select("doc_id", _text_key(F.col("text")).alias("text_key"), "text")
    lines = texts.select("doc_id", "text_key", F.posexplode(F.filter(every, lambda x: x["line"].rlike(r"\p{L}"))).alias("nth", "x"))
    lines = lines.select("doc_id", "text_key", "x.at", "nth", "x.line")
    n = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    return lines.withColumn("n", n).withColumn("leaf", F.xxhash64("n", _words(_plain(F.substring_index("line", " ", DEPTH)))))


def _plain(line: Column) -> Column:
    """A line in which every number reads 0."""
    return F.regexp_replace(line, "[0-9]+", "0")


def _words(line: Column) -> Column:
    return F.split(line, " ")


def _masked(words: Column) -> Column:
    """Keys of a line's words without one or two of its stretches; lines that share a key agree in all other positions."""
    free = F.size(words) - DEPTH
    parts = F.least(F.lit(STRETCHES), free)

    def joined(x: Column) -> Column:
        return F.aggregate(x, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseXOR(b))

    def first(stretch: Column) -> Column:
        return F.ceil(stretch * free / parts).cast("int") + DEPTH + 1

    def stretches(x: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(STRETCHES - 1)),
            lambda s: let(F.slice(x, first(s), first(s + 1) - first(s)), lambda own: F.struct(F.size(own).alias("n"), joined(own).alias("hash"))),
        )

    def keys(x: Column) -> Column:
        def key(pair: Column) -> Column:
            a, b = F.get(x["parts"], pair["a"]), F.get(x["parts"], pair["b"])
            one = pair["a"] == pair["b"]
            n = a["n"] + F.when(one, 0).otherwise(b["n"])
            rest = x["all"].bitwiseXOR(a["hash"]).bitwiseXOR(F.when(one, F.lit(0).cast("bigint")).otherwise(b["hash"]))
            return F.when((a["n"] > 0) & (b["n"] > 0) & (n <= (1 - AGREE) * F.size(words)), F.xxhash64(pair, F.size(words), rest))

        pairs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in combinations_with_replacement(range(STRETCHES), 2)])
        return F.array_compact(F.transform(pairs, key))

    return let(let(F.transform(words, lambda w, i: F.xxhash64(w, i)), lambda x: F.struct(stretches(x).alias("parts"), joined(x).alias("all"))), keys)


def _perhaps_in(lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """`lines` without most of those whose leaf is not one of `leaves`; the bitmap's size does not grow with the leaves."""
    bits = leaves.groupBy(F.pmod("leaf", F.lit(BITMAP)).alias("id")).agg(F.bit_or(F.expr("shiftleft(1L, cast(leaf >> 58 & 63 as int))")).alias("bits"))
    every = lines.sparkSession.range(BITMAP).join(bits, "id", "left").select(F.struct("id", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits")).alias("x"))
    bitmap = every.agg(F.array_sort(F.collect_list("x"))["bits"].alias("bitmap"))
    found = F.getbit(F.get("bitmap", F.pmod("leaf", F.lit(BITMAP)).cast("int")), F.expr("cast(leaf >> 58 & 63 as int)")) == 1
    return lines.join(F.broadcast(bitmap), found, "left_semi")


def _general(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """(own, general): the template of each line that shares one with different lines.

    Of several, a line takes the one that most lines have.  Only lines in leaves
    with different lines are moved.
    """
    many = lines.where(F.col("n") > DEPTH).groupBy("leaf").agg(F.min("own").alias("a"), F.max("own").alias("b")).where("a != b").select("leaf")
    many = stored(many, "line_leaves")
    found = _perhaps_in(_lines(docs).select("leaf", "line"), many).withColumn("line", _plain(F.col("line"))).join(many, "leaf", "left_semi")
    found = found.groupBy(F.xxhash64("line").alias("own")).agg(F.first("leaf").alias("leaf"), F.first("line").alias("line"))
    words = stored(found.select("own", "leaf", _words(F.col("line")).alias("words")), "leaf_lines")

    # Words are counted by their hashes, which need no sorting.
    each = words.select("leaf", F.posexplode(F.transform("words", lambda w: F.xxhash64(w))).alias("place", "word")).groupBy("leaf", "place", "word").count()
    most = each.groupBy("leaf", "place").agg(F.max("count").alias("most"), F.max_by("word", "count").alias("word"), F.sum("count").alias("n"))
    constant = F.when(F.col("most") >= AGREE * F.col("n"), F.col("word"))
    template = most.groupBy("leaf").agg(F.array_sort(F.collect_list(F.struct("place", constant.alias("word")))).alias("t"))
    steady = F.size(F.filter("t", lambda x: x["word"].isNotNull())) >= AGREE * F.size("t")
    shared = F.aggregate(F.zip_with("words", "t", lambda a, b: F.when(F.xxhash64(a) == b["word"], 1).otherwise(0)), F.lit(0), lambda n, x: n + x)
    of_leaf = words.join(template.where(steady), "leaf").where(shared >= AGREE * F.size("words")).select("own", F.col("leaf").alias("key"))

    keys = stored(words.select("own", F.explode(_masked(F.col("words"))).alias("key")).union(of_leaf), "line_keys")
    common = keys.groupBy("key").agg(F.count("*").alias("lines")).where("lines > 1")
    return keys.join(common, "key").groupBy("own").agg(F.max(F.struct("lines", "key"))["key"].alias("general"))


def _passages(lines: DataFrame, longest: int) -> DataFrame:
    """(text_key, doc_id, ats, n, passage) of runs of consecutive `lines`.

    From each line runs grow until they have `longest` words even without that
    line, so that every line of a longer passage is in a run of so many words.
    """

    def runs(x: Column) -> Column:
        def grown(found: Column, line: Column) -> Column:
            last = F.element_at(found, -1)
            longer = F.struct(
                F.concat(last["ats"], F.array(line["at"])).alias("ats"),
                (last["n"] + line["n"]).alias("n"),
                F.xxhash64(last["passage"], line["template"]).alias("passage"),
                line["nth"].alias("nth"),
            )
            short = F.least(last["n"], last["n"] + line["n"] - F.get(found, 0)["n"]) < longest
            return F.when(short & (line["nth"] == last["nth"] + 1), F.concat(found, F.array(longer))).otherwise(found)

        def start(line: Column, i: Column) -> Column:
            own = F.struct(F.array(line["at"]).alias("ats"), line["n"].alias("n"), F.xxhash64(line["template"]).alias("passage"), line["nth"].alias("nth"))
            return F.aggregate(F.slice(x, i + 2, F.lit(longest)), F.array(own), grown)

        return F.flatten(F.transform(x, start))

    texts = lines.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("nth", "at", "n", "template"))).alias("x"))
    return texts.select("text_key", "doc_id", F.explode(let(F.col("x"), runs)).alias("run")).select("text_key", "doc_id", "run.ats", "run.n", "run.passage")


def recurring_lines(docs: DataFrame, min_texts: int = 10, min_total: int = 100) -> DataFrame:
    """(text_key, lines): the lines, counted from 0, that each text of `docs` (doc_id, text) should lose.

    A passage recurs when `min_texts` different texts have it, or when two or
    more have it and they spend `min_total` words on it together.
    """
    docs = docs.where("text is not null").select("doc_id", "text")
    own = _lines(docs).withColumn("own", F.xxhash64(_plain(F.col("line"))))
    first = F.min(F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1))).alias("doc_id")
    lines = stored(own.groupBy("text_key", "at", "nth", "n", "leaf", "own").agg(first), "lines")
    general = stored(_general(docs, lines), "general_lines")
    lines = lines.join(general, "own", "left").withColumn("template", F.coalesce("general", "own")).drop("leaf", "own", "general")

    # The least and the greatest text differ where several texts have a template.
    several = lines.groupBy("template").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b")).where("a != b").select("template")
    passages = stored(_passages(lines.join(several, "template", "left_semi"), -(-min_total // 2)), "passages")
    by_text = passages.groupBy("passage", "text_key").agg(F.max("n").alias("n"), F.min("doc_id").alias("doc_id"))
    recurring = (
        by_text.groupBy("passage")
        .agg(F.count("*").alias("texts"), F.sum("n").alias("total"), F.min(F.struct("doc_id", "text_key")).alias("first"))
        .where((F.col("texts") >= min_texts) | (F.col("texts") > 1) & (F.col("total") >= min_total))
        .select("passage", F.col("first.text_key").alias("first"))
    )
    dropped = passages.join(recurring, "passage").where("text_key != first")
    return dropped.groupBy("text_key").agg(F.array_distinct(F.flatten(F.collect_set("ats"))).alias("lines"))


@keeps_columns
def drop_recurring_lines(docs: DataFrame, min_texts: int = 10, min_total: int = 100) -> DataFrame:
    """`docs` without recurring lines, and the number of them as `n_dropped`.

    Every row and other column is kept; texts may become empty.  A null text
    stays null.  Of repeated rows and exact copies each keeps or loses the same lines.
    """
    lost = stored(recurring_lines(docs, min_texts, min_total), "recurring_lines").withColumnRenamed("lines", "_lines")
    rows = docs.drop("n_dropped").withColumn("_key", _text_key(F.col("text")))
    joined = rows.join(lost.withColumnRenamed("text_key", "_key"), "_key", "left")
    left = F.array_join(F.filter(_split(F.col("text")), lambda line, at: ~F.array_contains("_lines", at)), "\n")
    return joined.select(
        *[F.when(F.col("_lines").isNull(), F.col("text")).otherwise(left).alias("text") if c == "text" else F.col(c) for c in rows.columns if c != "_key"],
        F.coalesce(F.size("_lines"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )
