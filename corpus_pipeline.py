"""Prepares a corpus of documents for training in five stages.

Each stage takes (spark, documents so far, input folder) and works on all that the stage before it
kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, pieces, quality, simhash, suffix_dedup
from tessera.llm.common import read_documents, store


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier, learned from ``labels``, scores below 0.7."""
    scored = quality.scored_documents(docs, read_documents(spark, sf_dir, "labels"))
    return scored.where("score >= 0.7").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints of three-word shingles are linked at two
    or fewer differing bits."""
    return simhash.one_of_each_group(docs, shingle_words=3, max_bits=2)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out all byte strings of 100 or more that occurred earlier."""
    cut = suffix_dedup.remove_repeated_bytes(docs, length=100)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of ``benchmark``, also one with other values."""
    return decontamination.without_benchmarks(docs, read_documents(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turns each text into token ids."""
    return pieces.encode(docs, pieces.model_path())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads the stored result of the one before."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
