"""Daily merges into a stored fact table: each run adds what arrived on one day (UTC) or several.

A day's headers and partial counts become parts named by the day, so a day that runs again replaces
itself. Then all facts of the match dates that the run touched are computed from the full counts and
replace those of these dates. Events whose header has not arrived stay among the counts until it does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.football import events as ev
from tessera.sources.schemas import FACT_COLUMNS, MATCHES, PLAYER_MATCH
from tessera.streaming.feed import counted_facts
from tessera.streaming.parts import NO_PART, read_parts, write_parts


def _arrived() -> Column:
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), "received_at"))


def arrival_days(matches: DataFrame, match_events: DataFrame) -> list[dt.date]:
    """The days on which anything arrived."""
    days = matches.select(_arrived().alias("day")).union(match_events.select(_arrived().alias("day"))).distinct()
    return sorted(r.day for r in days.collect())


def merge_days(spark: SparkSession, table: str, matches: DataFrame, match_events: DataFrame, days: Iterable[dt.date]) -> None:
    """Merge the rows received on ``days`` into the fact table at ``table``: one day, or all that were
    missed."""
    new, happened = (df.withColumn("day", _arrived()).where(F.col("day").isin(*days)) for df in (matches, match_events))
    write_parts(new.drop("day"), f"{table}/headers", _arrived())
    counts = ev.event_counters(happened, "day")
    write_parts(counts, f"{table}/counts", F.col("day"))
    # A date is written as a whole, so all its matches are computed again.
    date = F.coalesce(ev.match_date().cast("string"), F.lit(NO_PART)).alias("date")
    dated = read_parts(spark, f"{table}/headers", MATCHES).select(F.col("wyId").alias("matchId"), date).distinct()
    touched = new.select(F.col("wyId").alias("matchId")).union(happened.select("matchId")).distinct()
    dates = dated.join(touched, "matchId", "left_semi").select("date").distinct()
    facts = counted_facts(spark, table, dated.join(dates, "date", "left_semi").select("matchId"))
    write_parts(facts, f"{table}/facts", F.col("match_date"))


def read_merged_facts(spark: SparkSession, table: str) -> DataFrame:
    """The fact table after all merges so far."""
    return read_parts(spark, f"{table}/facts", PLAYER_MATCH).select(*FACT_COLUMNS)
