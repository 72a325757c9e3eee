"""Shared loading for the query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import new_run_dir
from tessera.sources.tables import read_table, table_path


def load(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return read_table(spark, sf_dir, name)


def input_state(spark: SparkSession, sf_dir: str, *names: str) -> tuple:
    """Paths, sizes and change times of the files of these tables. A stored table is only read
    again while this is what it was built from."""
    files = []
    for name in names:
        listed = spark.read.format("binaryFile").load(table_path(sf_dir, name)).select("path", "length", "modificationTime")
        files += [tuple(r) for r in listed.collect()]
    return sf_dir, *sorted(files)


def materialize(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the work folder and read it back, so a result that is both
    written in a text layout and returned is computed only once."""
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
