"""The match feed as a stream: the fact table, pair chemistry and the league table, kept current.

Headers and events are read as one stream. Each micro-batch adds its headers and its partial event
counts per match and player to tables that readers combine, so late events and late headers need no
watermark. With chemistry, the matches that a batch touched are rated again from their full counts,
and readers take each match's newest version. Spark checkpoints the progress, and a batch that is
replayed replaces its own rows, so a restart leaves the result unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StringType, StructType

from tessera.operators.football import chemistry as ch
from tessera.operators.football import events as ev
from tessera.operators.football import metrics as mt
from tessera.sources.schemas import MATCH_EVENTS, MATCHES, TABLES
from tessera.sources.tables import table_path
from tessera.streaming.parts import read_parts, write_parts

TRIGGER = "5 seconds"

COUNTS = StructType().add("matchId", LongType()).add("playerId", LongType())
for _name in ev.COUNTER_NAMES:
    COUNTS.add(_name, LongType())
DELTAS = (StructType().add("match_date", DateType()).add("label", StringType()).add("player_1", LongType())
          .add("player_2", LongType()).add("same_team", BooleanType()).add("delta", DoubleType()))
LEAGUE = StructType().add("teamId", LongType()).add("name", StringType())
for _name in ("played", "won", "drawn", "lost", "goals_for", "goals_against", "points"):
    LEAGUE.add(_name, LongType())


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet table ``name`` of ``folder`` as a stream: its file or files now, and what is added
    later, in the order in which they were written."""
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A pattern, as Spark streams a single file only by one.
    return reader.parquet(table_path(folder, f"{{{name}}}"))


def add_counts(headers: DataFrame, events: DataFrame, state: str, part: str | int) -> None:
    """Add the headers and the events' partial counts of one batch or day."""
    write_parts(headers, f"{state}/headers", part)
    write_parts(ev.event_counters(events), f"{state}/counts", part)


def counted_facts(spark: SparkSession, state: str, matches: DataFrame | None = None) -> DataFrame:
    """The fact table of all that was added, or of ``matches`` (column ``matchId``) only."""
    headers, counts = read_parts(spark, f"{state}/headers", MATCHES), read_parts(spark, f"{state}/counts", COUNTS)
    if matches is not None:
        headers = headers.join(matches.withColumnRenamed("matchId", "wyId"), "wyId", "left_semi")
        counts = counts.join(matches, "matchId", "left_semi")
    total = counts.groupBy("matchId", "playerId").agg(*[F.sum(c).alias(c) for c in ev.COUNTER_NAMES])
    return ev.facts_from_counters(ev.lineups(headers.select(*MATCHES.names)), total)


def start_feed(
    headers: DataFrame, events: DataFrame, state: str, checkpoint: str, players: DataFrame | None = None, trigger: str = TRIGGER
) -> StreamingQuery:
    """Follow both streams; with ``players``, also keep the chemistry changes of every match."""
    kinds = {"header": MATCHES, "event": MATCH_EVENTS}
    both = [df.select(*[(F.struct(*kind.names) if k == own else F.lit(None).cast(kind)).alias(k) for k, kind in kinds.items()])
            for own, df in (("header", headers), ("event", events))]

    def add(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        new, happened = (batch.where(f"{k} is not null").select(f"{k}.*") for k in kinds)
        add_counts(new, happened, state, number)
        if players is not None:
            touched = new.select(F.col("wyId").alias("matchId")).union(happened.select("matchId")).distinct()
            changes = ch.rating_changes(counted_facts(spark, state, touched), mt.initial_profiles(players))
            write_parts(ch.chemistry_deltas(changes), f"{state}/deltas", number)

    return both[0].unionByName(both[1]).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start()


def streamed_chemistry(spark: SparkSession, state: str, prior: DataFrame) -> DataFrame:
    """Pair chemistry from each match's newest changes."""
    deltas = read_parts(spark, f"{state}/deltas", DELTAS).withColumn("part", F.col("part").cast("bigint"))
    newest = deltas.groupBy("match_date", "label").agg(F.max("part").alias("part"))
    return ch.pair_chemistry(deltas.join(newest, ["match_date", "label", "part"], "left_semi"), prior)


def start_league_table(headers: DataFrame, teams: DataFrame, state: str, checkpoint: str, trigger: str = TRIGGER) -> StreamingQuery:
    """Keep the league table current. Spark's state holds the ids of all matches seen, so a header
    counts once however late it comes again, and the sums of each team. Each batch writes the whole
    table, one row for each team."""
    table = ev.league_table(headers, teams)
    return table.writeStream.outputMode("complete").foreachBatch(
        lambda rows, number: write_parts(rows, f"{state}/league", number)
    ).option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start()


def streamed_league_table(spark: SparkSession, state: str) -> DataFrame:
    """The league table as of the newest batch."""
    rows = read_parts(spark, f"{state}/league", LEAGUE).withColumn("part", F.col("part").cast("bigint"))
    return rows.join(rows.agg(F.max("part").alias("part")), "part", "left_semi").select(*LEAGUE.names)
