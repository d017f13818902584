"""Prepares a text corpus for training: quality, repeated lines, near duplicates, benchmark leaks, tokens.

Each stage takes the documents that the one before kept and writes its result
to the cluster's shared folder, where the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import bpe, decontamination, lines, quality, simhash
from gridlens.llm.jobs import tokenizer_path
from gridlens.llm.stored import stored
from gridlens.session import job_folder
from gridlens.sources.files import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that no quality rule rejects; toxic terms are learned from the labelled ones."""
    return quality.keep_good(docs, quality.toxic_terms(docs, read_table(spark, tables, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    left = lines.drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs, size=4, distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that have no ten consecutive words of a benchmark item."""
    index = decontamination.build_index(docs, f"{job_folder(spark, 'word_index')}/index")
    return decontamination.remove_contaminated(docs, decontamination.search(index, read_table(spark, tables, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with their packed token ids."""
    return bpe.encode_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply every stage to the documents of a tables folder."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
