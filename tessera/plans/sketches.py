"""Sketch queries over the ``drawings``, ``shapes`` and ``shape_stats`` tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators import drawing_shapes as ds
from tessera.operators import shapes as sh
from tessera.operators import sketches as sk
from tessera.plans.common import input_state, load, materialize
from tessera.session import new_run_dir
from tessera.sources.text import (
    mean_lines,
    pair_count_lines,
    write_country_counts,
    write_lines,
)

WORD = "cat"
_STORED: dict[tuple, DrawingLoad] = {}
log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DrawingLoad:
    """Where a load of raw lines was written, and how many lines went where."""

    path: str
    schema: StructType
    loaded: int
    set_aside: int

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)

    def drawings(self, spark: SparkSession) -> DataFrame:
        return sk.loaded_drawings(self.rows(spark))

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return sk.quarantined_lines(self.rows(spark))


def write_drawings(lines: DataFrame, path: str) -> DrawingLoad:
    """Parse raw lines (of a table or of :func:`~tessera.sources.text.read_lines`) and write them to ``path``: typed records in one partition,
    bad lines with their reasons in the other.

    Rows of one word lie together, so a query for a word skips most of the table; a very frequent
    word is split over several files.
    """
    rows = sk.sorted_out(lines)
    rows.hint("rebalance", "word").sortWithinPartitions("set_aside", "word").write.partitionBy("set_aside").parquet(path)
    written = lines.sparkSession.read.schema(rows.schema).parquet(path)
    loaded, aside = written.agg(F.count_if(~F.col("set_aside")), F.count_if("set_aside")).first()
    return DrawingLoad(path, rows.schema, loaded, aside)


def load_drawings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all raw lines and return the typed records. What was set aside and the number of lines are
    in the :class:`DrawingLoad` of :func:`write_drawings`, and the numbers also in the log."""
    done = _stored_load(spark, sf_dir)
    log.warning("drawings in %s: %d lines loaded, %d set aside", done.path, done.loaded, done.set_aside)
    return done.drawings(spark)


def _stored_load(spark: SparkSession, sf_dir: str) -> DrawingLoad:
    key = input_state(spark, sf_dir, "drawings")
    if key not in _STORED:
        _STORED[key] = write_drawings(load(spark, sf_dir, "drawings"), new_run_dir(spark, "drawings"))
    return _STORED[key]


def parsed_drawings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All lines of the stored load; the sketch queries read it instead of parsing the JSON text again."""
    return _stored_load(spark, sf_dir).rows(spark)


FAR_START_K = 100.0
SHORT_STROKES_K = 3


def drawing_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sk.drawing_validation(load(spark, sf_dir, "drawings"))


def sketch_recognition_counts(spark: SparkSession, sf_dir: str, word: str = WORD) -> DataFrame:
    """The two counts; also written as two text lines."""
    counts = materialize(spark, sk.recognition_counts(parsed_drawings(spark, sf_dir), word), "recognition-counts")
    path = new_run_dir(spark, "recognition-counts-lines")
    write_lines(pair_count_lines(counts), path)
    return counts


def sketch_far_start_by_country(
    spark: SparkSession, sf_dir: str, word: str = WORD, k: float = FAR_START_K
) -> DataFrame:
    """Counts per country; also written as country,count lines sorted by country."""
    counts = materialize(
        spark, sk.far_start_by_country(parsed_drawings(spark, sf_dir), word, k), "far-start"
    ).orderBy("countrycode")
    write_country_counts(counts, new_run_dir(spark, "far-start-lines"))
    return counts


def drawing_weekend_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sk.weekend_flags(parsed_drawings(spark, sf_dir))


def drawing_start_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sk.start_distances(parsed_drawings(spark, sf_dir))


def word_country_recognition_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sk.word_country_recognition(parsed_drawings(spark, sf_dir))


def drawing_stroke_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sk.stroke_quantiles(parsed_drawings(spark, sf_dir))


def sketch_stroke_length_by_word(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sk.stroke_lengths(parsed_drawings(spark, sf_dir))


def similar_drawings(spark: SparkSession, sf_dir: str) -> DataFrame:
    shapes = ds.shapes(sk.whole_drawings(parsed_drawings(spark, sf_dir)))
    return ds.similar_drawings(materialize(spark, shapes, "drawing-shapes"))


def drawing_key_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sk.key_duplicates(parsed_drawings(spark, sf_dir))


def approx_distinct_keys_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sk.approx_distinct_keys(parsed_drawings(spark, sf_dir))


def sketch_mean_strokes(spark: SparkSession, sf_dir: str, word: str = WORD) -> DataFrame:
    """Means per group; also written recognized first, each to five decimal places."""
    means = materialize(spark, sh.mean_strokes(load(spark, sf_dir, "shape_stats"), word), "mean-strokes")
    write_lines(mean_lines(means), new_run_dir(spark, "mean-strokes-lines"))
    return means.orderBy(F.col("recognized").desc())


def shapes_stats_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sh.join_shapes(load(spark, sf_dir, "shapes"), load(spark, sf_dir, "shape_stats"))


def sketch_short_unrecognized_by_country(
    spark: SparkSession, sf_dir: str, word: str = WORD, k: int = SHORT_STROKES_K
) -> DataFrame:
    """Counts per country; also written as sorted country,count lines, or 0 when empty."""
    counts = materialize(
        spark,
        sh.short_unrecognized_by_country(
            load(spark, sf_dir, "shapes"), load(spark, sf_dir, "shape_stats"), word, k
        ),
        "short-unrecognized",
    ).orderBy(F.col("countrycode").asc_nulls_first())
    write_country_counts(counts, new_run_dir(spark, "short-unrecognized-lines"), empty_as_zero=True)
    return counts
