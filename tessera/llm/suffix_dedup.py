"""Removal of long byte strings that already occurred earlier in the corpus.

A repeated string of ``length`` bytes or more is one on which two suffixes agree from their start. The
suffixes are not sorted: that would shuffle a row for every byte of the corpus, in several passes. They
are compared by hash instead, as :mod:`tessera.llm.substring_dedup` does with words:

* neighbouring suffixes share the smallest gram of their first ``length`` bytes. A table of fixed size
  counts these grams, and runs of suffixes whose gram occurs once are left out;
* whole runs are compared next, so a thousand copies of a text are settled as one row for each;
* only where different runs share a gram are the single suffixes compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import free_name, read_documents, without
from tessera.llm.windows import Windows, without_later_occurrences

_CODES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def _kept(text: bytes, spans: np.ndarray) -> tuple[int, bytes]:
    cuts = [0, *spans.ravel().tolist(), len(text)]
    return len(text), b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))


def _kept_characters(text: bytes, spans: np.ndarray) -> tuple[int, bytes]:
    """As :func:`_kept`, without characters that lost some of their bytes."""
    total, left = _kept(text, spans)
    return total, left.decode("utf-8", "ignore").encode() if len(spans) else left


def cut_repeated_bytes(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text", out: str = "cut", whole_characters: bool = False) -> DataFrame:
    """Find every byte covered by a ``length``-byte string that also starts earlier: in a document
    with a smaller id, or in the same one further ahead. Strings never cross documents and are
    judged on the input; the earlier and the later string may overlap.

    Adds the column ``out``, a struct of ``total`` (bytes of the text), ``kept`` (the bytes left) and
    ``spans`` (maximal removed runs); a column of that name is replaced. With ``whole_characters``,
    ``kept`` also lacks characters that lost some of their bytes. A null text counts as
    empty. A missing id comes before all others. Rows that agree in id and text are one document
    read twice and get equal results; rows with one id and different texts are ordered by a hash of
    the text. An empty table gives an empty result.
    """
    windows = Windows(length, _bytes, lambda tokens: _CODES[tokens], "uint8")
    return without_later_occurrences(without(docs, [out]), windows, ["doc", "rev", "start"], _kept_characters if whole_characters else _kept, id_col, text_col, out)


def remove_repeated_bytes(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated strings taken out of ``text_col``; null texts stay null. A
    character that loses some of its bytes is dropped."""
    out = free_name(docs, "cut")
    kept = F.when(F.col(text_col).isNotNull(), F.col(f"{out}.kept").cast("string"))
    return cut_repeated_bytes(docs, length, id_col, text_col, out, whole_characters=True).withColumn(text_col, kept).drop(out)


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its bytes, the bytes and runs removed as repeats of 100 bytes
    or more, and the SHA-256 of what is left."""
    return cut_repeated_bytes(read_documents(spark, folder)).select(
        "doc_id",
        F.col("cut.total").alias("n_bytes"),
        (F.col("cut.total") - F.length("cut.kept")).alias("n_removed"),
        F.size("cut.spans").cast("bigint").alias("n_spans"),
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )
