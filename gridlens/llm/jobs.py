"""Corpus queries: each applies one operator to whole tables of a folder and returns its digest."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import alignment, bpe, class_lm, collocations, decontamination, jaccard, language_id, licenses, lines, quality, sharding, simhash, token_counts
from gridlens.session import job_folder
from gridlens.sources.files import read_table

#: Tokenizer files below the folder that TOKENIZER_DIR names.
TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def piece_model_path() -> str:
    """The piece model in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the words and benchmark items that ten-word windows have in common."""
    index = decontamination.build_index(read_table(spark, tables, "documents"), f"{job_folder(spark, 'word_index')}/index")
    found = decontamination.search(index, read_table(spark, tables, "benchmark"), window=10, slack=2)
    return decontamination.summarise(found).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, digests of its token ids and of the text that they decode to."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return bpe.encode_documents(docs, tokenizer_path(), decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables: str, limit: int = 1024) -> DataFrame:
    """Per document, its bytes and tokens, and whether it has more than `limit` tokens."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.token_count(F.col("text"), tokenizer_path()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the smallest doc_id among its near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, tables, "documents"), size=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def similar_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, its number of four-word shingles and the smallest doc_id among documents that share 85 % of them."""
    return jaccard.similar_documents(read_table(spark, tables, "documents"), size=4, percent=85)


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in eight shards of equal row counts that keep equal texts together."""
    return sharding.shard(read_table(spark, tables, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, its quality features and whether every rule keeps it."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    terms = quality.toxic_terms(docs, read_table(spark, tables, "labels"))
    rules = quality.ordered(docs, terms)
    base = quality.passes(list(quality.BASE_RULES))
    features = quality.with_features(docs, terms).drop("text")
    return features.withColumn("base_failed", ~base).withColumn("kept", quality.passes(rules))


def _fold(folds: int) -> Column:
    """A document's fold, by its id's checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, log10 probabilities by a class-based model and by single words; one fold of seven is held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    model = class_lm.train(docs.where(_fold(7) != 2))
    return class_lm.score(docs, model).select(
        "doc_id",
        F.coalesce(_fold(7) == 2, F.lit(False)).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the language of its text; one fold of four is held out from training."""
    docs = read_table(spark, tables, "documents")
    model = language_id.train(docs.where(_fold(4) != 2))
    found = docs.select("doc_id", language_id.identify(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id",
        F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.near",
    )


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Every licence notice in the documents, with its licence and similarity."""
    return licenses.license_notices(read_table(spark, tables, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without lines that recur across documents, and how many it lost."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return lines.drop_recurring_lines(docs)


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how its byte-level tokens and its pieces correspond, and how common their links are."""

    def digest(groups: Column) -> Column:
        return F.when(groups != "", F.sha2(groups, 256)).otherwise(groups)

    docs = read_table(spark, tables, "documents")
    return alignment.align(docs, tokenizer_path(), piece_model_path(), digest).withColumnRenamed("groups", "groups_sha256")


def frequent_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.collocations(read_table(spark, tables, "documents"), longest=3, least=10, top=2000, share=50)
