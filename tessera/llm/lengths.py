"""How long documents are, for planning batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read_documents

#: Percent of the documents that each reported length covers.
SHARES = (50, 90, 99)


def word_quantiles(docs: DataFrame) -> DataFrame:
    """Per ``lang`` and ``source``: ``documents``, ``words``, and the least word counts that 50, 90 and 99
    percent of the documents do not exceed, exactly, and the largest.

    Words are parted by any Unicode white space. Null and blank texts have none. Null is a language or
    source of its own, and repeated rows count each. An empty table gives an empty result.
    """
    # Where a word begins: a character after white space or at the start. The others are taken out.
    begins = F.length(F.regexp_replace(F.regexp_replace("text", r"(?U)\S+", "x"), r"(?U)\s+", ""))
    counts = docs.select("lang", "source", F.coalesce(begins, F.lit(0)).cast("bigint").alias("n")).groupBy("lang", "source", "n").agg(F.count("*").alias("docs"))
    group = Window.partitionBy("lang", "source")
    covered = counts.select("*", F.sum("docs").over(group.orderBy("n")).alias("upto"), F.sum("docs").over(group).alias("all"))
    least = lambda share: F.min(F.when(100 * F.col("upto") >= share * F.col("all"), F.col("n"))).alias(f"p{share}_words")
    return covered.groupBy("lang", "source").agg(
        F.sum("docs").alias("documents"), F.sum(F.col("n") * F.col("docs")).alias("words"), *map(least, SHARES), F.max("n").alias("max_words"))


def documents_by_length_and_language(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of words per document for each language and source of ``documents``."""
    return word_quantiles(read_documents(spark, folder))
