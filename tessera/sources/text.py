"""Text and JSON layouts: rank vectors, per-country counts, adjacency lines, request files and
JSON responses. Writers never gather output in one task; ordered outputs keep the range
partitioning of the sort, so part files read in order."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from tessera.sources.schemas import RANKS


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files (newline-delimited JSON sketches, tab-separated links) as one ``line``
    column, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None, infer: bool = False
) -> DataFrame:
    """Header CSV: every column as text by default, inferred types with ``infer``, or a
    declared ``schema`` (columns are then matched by name, as exports may reorder them)."""
    reader = spark.read.option("header", "true")
    if schema is None:
        return reader.option("inferSchema", str(infer).lower()).csv(path)
    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    raw = reader.option("inferSchema", "false").csv(path)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields.fields])


def write_lines(lines: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a one-column string DataFrame as text lines."""
    lines.write.mode("errorifexists").text(path, compression=compression)


def rank_lines(ranks: DataFrame) -> DataFrame:
    """``node,rank`` with five decimals."""
    return ranks.select(F.format_string("%s,%.5f", "node", "rank").alias("value"))


def write_ranks(ranks: DataFrame, path: str, ordered: bool = False, compression: str | None = None) -> None:
    src = ranks.orderBy("node") if ordered else ranks
    write_lines(rank_lines(src), path, compression)


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Read ``node,rank`` lines: the rank follows the last comma, all before it is the node."""
    lines = spark.read.option("lineSep", "\n").text(path)
    cut = F.length("value") - F.locate(",", F.reverse("value"))
    parts = {"node": F.substring("value", F.lit(1), cut), "rank": F.substring_index("value", ",", -1)}
    return lines.select(*[parts[f.name].cast(f.dataType).alias(f.name) for f in RANKS.fields])


def adjacency_lines(adjacency: DataFrame) -> DataFrame:
    """``src<TAB>['a', 'b']`` lines."""
    quoted = F.transform("dsts", lambda d: F.concat(F.lit("'"), d, F.lit("'")))
    listed = F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
    return adjacency.select(F.concat_ws("\t", "src", listed).alias("value"))


def country_count_lines(counts: DataFrame, count_col: str = "drawings") -> DataFrame:
    """``country,count`` lines in the frame's order."""
    return counts.select(
        F.concat_ws(",", F.coalesce(F.col("countrycode"), F.lit("")), F.col(count_col).cast("string")).alias("value")
    )


def write_country_counts(counts: DataFrame, path: str, empty_as_zero: bool = False) -> None:
    """Write sorted ``country,count`` lines; with ``empty_as_zero`` an empty result is one ``0``."""
    lines = country_count_lines(counts)
    if empty_as_zero and counts.isEmpty():
        lines = counts.sparkSession.range(1).select(F.lit("0").alias("value"))
    write_lines(lines, path)


def pair_count_lines(counts: DataFrame) -> DataFrame:
    """The two counts of a one-row frame as two lines, first column first."""
    a, b = counts.columns[:2]
    return counts.select(
        F.explode(F.array(F.col(a).cast("string"), F.col(b).cast("string"))).alias("value")
    )


def mean_lines(means: DataFrame) -> DataFrame:
    """Means to five decimals, recognized group first."""
    return means.orderBy(F.col("recognized").desc()).select(
        F.format_string("%.5f", "mean_strokes").alias("value")
    )


def read_request_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per request file below ``path``, also in its subfolders: request_id (the path below
    ``path``) and body (the whole text)."""
    folder = re.sub(r"^\w+:/+", "/", path.rstrip("/")) + "/"
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.substring(file, F.locate(folder, file) + len(folder), F.length(file))
    return spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True).select(
        below.alias("request_id"), F.col("value").alias("body")
    )


def write_responses(responses: DataFrame, path: str) -> None:
    """One JSON object per response, keeping null fields."""
    responses.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
