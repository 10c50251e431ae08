"""From raw documents to a clean, encoded training corpus.

Each stage takes the documents that the one before kept, as written to
storage, and returns those it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, byte_repeats, decontamination, language, near_duplicates
from tessera.llm.texts import table, tokenizer_file
from tessera.operators.storage import new_location


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; the rest goes."""
    return language.with_known_language(docs)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def no_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long strings that an earlier one has."""
    return _recounted(byte_repeats.without_repeated_bytes(docs))


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; largely copied documents go."""
    return _recounted(decontamination.remove_contamination(docs, table(spark, sf_dir, "benchmark")))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids and the text that these decode to."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer)


STAGES = [
    ("language", known_language),
    ("near-duplicates", no_near_duplicates),
    ("repeated-text", no_repeated_text),
    ("decontamination", no_benchmark_text),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs, folder = table(spark, sf_dir, "documents"), new_location(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
