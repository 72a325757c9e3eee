"""Helpers shared by the text operators: row identity, stored intermediates, table reading."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_run_dir

#: Stands for a missing document id, so that such rows still have a place in the order.
NO_ID = -(2**63)


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later jobs read the files instead of computing the rows again, also after executors are lost.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 300) -> Iterator[None]:
    """Jobs run within get ``rows`` texts at a time in their Python workers, as a batch of whole
    texts is held several times over on its way there."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def give_back_memory() -> None:
    """Hand freed memory back to the system. A Python worker would keep it while it waits for its next
    task, next to the workers that are busy."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError):  # only the GNU C library has it
        ctypes.CDLL(None).malloc_trim(0)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer name if ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def id_key(column: str) -> Column:
    """The id as a bigint, missing ids before all others."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(NO_ID))


def text_key(column: str) -> Column:
    """Tells apart rows that share an id but not their text."""
    return F.xxhash64(F.col(column))


def without(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` without the columns that an operator is about to add."""
    drop = {c.lower() for c in columns}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in drop])
