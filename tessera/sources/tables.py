"""Parquet table reader with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` against its declared schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))
