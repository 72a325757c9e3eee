"""Tables that jobs add to part by part, where a part written again replaces its earlier rows.

Each write of a part goes to a partition of its own, and readers take the newest write of every part.
So a job that runs again after a failure counts once, and nothing has to be deleted or locked.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

#: The part of rows that name none.
NO_PART = "none"


def write_parts(rows: DataFrame, table: str, part: Column | str | int) -> None:
    """Write ``rows`` to ``table``; ``part`` is one part for all rows, or a column that names each row's."""
    named = part if isinstance(part, Column) else F.lit(part)
    dated = rows.withColumns({"part": F.coalesce(named.cast("string"), F.lit(NO_PART)), "written": F.lit(time.time_ns())})
    dated.write.mode("append").partitionBy("part", "written").parquet(table)


def read_parts(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The newest write of every part; ``part`` stays as a column."""
    whole = StructType([*schema.fields]).add("part", StringType()).add("written", LongType())
    rows = spark.read.schema(whole).parquet(table)
    newest = rows.groupBy("part").agg(F.max("written").alias("written"))
    return rows.join(newest, ["part", "written"], "left_semi").drop("written")
