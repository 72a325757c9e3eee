"""Removal of word passages that an earlier document already has.

A count-min sketch, merged from one sketch per partition, overestimates how often each window of
words occurs. A second pass over the texts groups exactly the windows estimated to be repeated, so
unique text is never shuffled and no repeat is lost.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import free_name, read_documents, without
from tessera.llm.windows import Windows, without_later_occurrences


def _words(text: bytes) -> np.ndarray:
    # bytes.split() cuts at the six ASCII white-space bytes and nothing else.
    return np.array(list(map(xxhash.xxh3_64_intdigest, text.split())), dtype=np.uint64)


def _kept(text: bytes, spans: np.ndarray) -> tuple[int, bytes]:
    words = text.split()
    cuts = [0, *spans.ravel().tolist(), len(words)]
    return len(words), b" ".join(chain.from_iterable(words[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))


def cut_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", out: str = "cut") -> DataFrame:
    """Find every word covered by a window of ``length`` consecutive words that also occurs in a
    document with a smaller id. Words are what ASCII white space separates, unchanged. Windows are
    judged on the input, and repeats within one document stay.

    Adds the column ``out``, a struct of ``total`` (words of the text), ``kept`` (the words left,
    joined by one space, as UTF-8) and ``spans`` (removed runs of words); a column of that name is
    replaced. A null text has no words. A missing id comes before all others; rows that share an id
    are never compared with each other. An empty table gives an empty result.
    """
    windows = Windows(length, _words, lambda tokens: tokens, "uint64")
    return without_later_occurrences(without(docs, [out]), windows, ["doc"], _kept, id_col, text_col, out)


def remove_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated passages taken out of the texts that have any; other texts keep
    their white space."""
    out = free_name(docs, "cut")
    kept = F.when(F.size(f"{out}.spans") > 0, F.decode(F.col(f"{out}.kept"), "UTF-8")).otherwise(F.col(text_col))
    return cut_repeated_passages(docs, length, id_col, text_col, out).withColumn(text_col, kept).drop(out)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its words, the words removed as repeats of 50-word windows,
    and the SHA-256 of what is left."""
    removed = F.aggregate("cut.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cut_repeated_passages(read_documents(spark, folder)).select(
        "doc_id",
        F.col("cut.total").alias("n_words"),
        removed.alias("n_removed"),
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )
