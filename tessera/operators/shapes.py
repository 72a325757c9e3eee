"""Sketch tables exported as text: shapes and their per-sketch stats, related by key_id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import text_boolean, text_integer


def join_shapes(shapes: DataFrame, shape_stats: DataFrame) -> DataFrame:
    """Left join on key_id: word and country from shapes, recognition and strokes from stats."""
    stats = shape_stats.select("key_id", "recognized", "Total_Strokes")
    return shapes.select("key_id", "word", "countrycode").join(stats, "key_id", "left")


def mean_strokes(shape_stats: DataFrame, word: str) -> DataFrame:
    """Mean readable stroke count of recognized and unrecognized sketches of ``word``."""
    typed = shape_stats.filter(F.col("word") == F.lit(word)).select(
        text_boolean("recognized").alias("recognized"),
        text_integer("Total_Strokes").alias("strokes"),
    )
    return (
        typed.filter(F.col("recognized").isNotNull())
        .groupBy("recognized")
        .agg(F.avg("strokes").alias("mean_strokes"))
        .orderBy(F.col("recognized").desc())
    )


def short_unrecognized_by_country(
    shapes: DataFrame, shape_stats: DataFrame, word: str, k: int
) -> DataFrame:
    """After the key join: unrecognized sketches of ``word`` with fewer than ``k`` strokes, per country."""
    joined = join_shapes(shapes.filter(F.col("word") == F.lit(word)), shape_stats)
    return (
        joined.filter(
            (text_boolean("recognized") == F.lit(False))
            & (text_integer("Total_Strokes") < F.lit(int(k)))
        )
        .groupBy("countrycode")
        .agg(F.count(F.lit(1)).alias("drawings"))
        .orderBy(F.col("countrycode").asc_nulls_first())
    )
