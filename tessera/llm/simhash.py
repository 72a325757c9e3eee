"""Near-duplicate groups by SimHash fingerprints.

Fingerprints that link differ in few of 64 bits. They are found by a table of distances to reference
fingerprints: if two fingerprints are close, their distances to any reference are close too, so a
pair whose distances differ by more than the limit for some reference is discarded unseen. The
references of a fingerprint are itself and its 64 neighbours at one bit. Two fingerprints at two
bits or fewer always have one of them in common, and all others have none, so the table has 65 rows
for each distinct fingerprint whatever the data, no reference has more than 65 fingerprints, and
each survivor is verified against one other fingerprint of its reference.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import free_name, read_documents, store
from tessera.llm.components import components

#: Shingles hashed at once.
CHUNK = 1 << 14


def _shingles(words: list[bytes], size: int) -> Iterator[bytes]:
    if len(words) < size:
        return iter([b" ".join(words)] if words else [])
    return map(b" ".join, zip(*(islice(words, i, None) for i in range(size)), strict=False))


def simhash(text: bytes, size: int) -> int:
    """Signed 64-bit fingerprint: a bit is set if it is in over half of the shingles' hashes."""
    shingles = _shingles(text.lower().split(), size)  # bytes: only A-Z and ASCII white space count
    total, ones = 0, np.zeros(64, np.int64)
    while len(hashes := np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, CHUNK), repeat(42)), np.uint64)):
        total += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py() or b"", shingle_words) for t in texts], pa.int64())

    return prints(text.cast("binary"))


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``node``, ``to``) between distinct fingerprints in the column ``print`` that connect
    all that differ in ``max_bits`` or fewer bits."""
    if max_bits not in (0, 1, 2):
        raise ValueError("fingerprints can be linked at 0, 1 or 2 differing bits")
    one_bit = [F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)]
    table = prints.select("print", F.explode(F.array(F.lit(0).cast("bigint"), *one_bit)).alias("bit")).select(
        "print", F.expr("print ^ bit").alias("reference"), (F.col("bit") != 0).alias("distance"))
    nearest = Window.partitionBy("reference").orderBy("distance", "print")
    pairs = table.select(F.col("print").alias("node"), F.first("print").over(nearest).alias("to"))
    return pairs.where("node != to").where(F.bit_count(F.expr("node ^ to")) <= max_bits)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of ``docs`` with ``fingerprint`` (16 hex digits), ``component_id`` (the smallest id
    that links of ``max_bits`` or fewer bits lead to) and ``component`` (the group's own key).

    Texts of fewer words than a shingle count as one shingle. Null, empty and blank texts have the
    fingerprint zero and are linked like any other. Repeated rows are in one group. Missing ids are
    never the smallest; a group of such rows alone has no ``component_id``. An empty table gives an
    empty result.
    """
    rows = store(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("print")), "fingerprints")
    prints = rows.groupBy("print").agg(F.min("id").alias("least_id"))
    stars = components(linked_fingerprints(prints, max_bits))
    rooted = prints.join(stars, prints["print"] == stars["node"], "left").select("print", "least_id", F.coalesce("to", "print").alias("root"))
    roots = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = rooted.join(roots, "root").select("print", "root", "component_id")
    digits = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return rows.join(groups, "print").select(
        F.col("id").alias(id_col), digits("print").alias("fingerprint"), "component_id", digits("root").alias("component"))


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits, id_col, text_col)
    group = free_name(docs, "component")
    chosen = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_id"), F.col("component").alias(group)).distinct()
    kept = docs.join(chosen, docs[id_col].eqNullSafe(chosen["_id"]))
    if docs.agg(F.count_distinct(id_col) < F.count("*")).first()[0]:
        kept = kept.dropDuplicates([group])
    return kept.select(*[docs[f"`{c}`"] for c in docs.columns])


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``: three-word shingles,
    linked at two or fewer differing bits."""
    return near_duplicate_groups(read_documents(spark, folder)).drop("component")
