"""What happened in a match, second by second: spells of possession, and goals by who was on the pitch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.football import events as ev

INTERRUPTION = 5
#: Minutes in one bucket of the time join. The last bucket has no end.
BUCKET, LAST_BUCKET = 15, 7


def scored() -> Column:
    """A goal from a shot or straight from a free kick."""
    counted = ev.counter_expressions()
    return counted["shot_goals"] | counted["freekick_goals"]


def first_arrivals(match_events: DataFrame, *columns: str | Column) -> DataFrame:
    """One row for each event id, as it first arrived."""
    return match_events.groupBy("id").agg(F.min_by(F.struct(*columns), F.col("received_at")).alias("e")).select("id", "e.*")


def possession_chains(match_events: DataFrame) -> DataFrame:
    """Runs of one team's events within a match period, without duels, and how each run ended.

    A run ends after a goal and before an interruption. Events are ordered by when they happened, so
    late arrivals find their place.
    """
    events = first_arrivals(match_events, "matchId", "matchPeriod", "eventSec", "teamId", "eventId", scored().alias("goal"))
    order = Window.partitionBy("matchId", "matchPeriod").orderBy("eventSec", "id")
    stopped = F.col("eventId") == INTERRUPTION
    before = F.lag(F.struct("teamId", "goal", stopped.alias("stopped"))).over(order)
    placed = events.where(F.col("eventId") != ev.DUEL).select(
        "*", before.alias("before"), F.lead(stopped).over(order).alias("next_stopped"))
    begins = ~stopped & (F.col("before").isNull() | F.expr("before.stopped or before.goal or before.teamId != teamId"))
    numbered = placed.withColumn("chain", F.count_if(begins).over(order)).where(~stopped)
    ended = (F.when(F.col("goal"), "goal").when(F.col("eventId") == ev.SHOT, "shot").when(F.col("next_stopped"), "stoppage")
             .when(F.col("next_stopped").isNull(), "period_end").otherwise("lost"))
    return numbered.groupBy("matchId", "matchPeriod", "chain").agg(
        F.min("teamId").alias("team_Id"), F.count("*").alias("events"), F.count_if(F.col("eventId") == ev.PASS).alias("passes"),
        F.min("eventSec").alias("start_sec"), F.max("eventSec").alias("end_sec"),
        F.max_by(ended, F.struct("eventSec", "id")).alias("ended_by"))


def goals(match_events: DataFrame) -> DataFrame:
    """Goals and own goals of regular time with their minute; ``team_Id`` is the team of who kicked."""
    own = F.col("eventId") == ev.OWN_GOAL
    # A corrected event may have begun or ceased to be a goal, so all arrivals of such ids are compared.
    ids = match_events.where(scored() | own).select("id").distinct()
    first = first_arrivals(match_events.join(ids, "id", "left_semi"), "matchId", "matchPeriod", "eventSec", "teamId", own.alias("own"), (scored() | own).alias("goal"))
    minute = F.floor(F.col("eventSec") / 60)
    minute = F.when(F.col("matchPeriod") == "1H", F.least(minute, F.lit(44))).when(F.col("matchPeriod") == "2H", minute + 45)
    return first.where("goal").select("matchId", F.col("teamId").alias("scorer_team"), "own", minute.alias("minute")).where("minute is not null")


def on_pitch_goal_difference(matches: DataFrame, match_events: DataFrame) -> DataFrame:
    """Per player and team: matches, minutes, and the goals for and against while on the pitch.

    Players and goals meet by match and quarter of an hour, then by the exact minute.
    """
    played = ev.appearances(matches).where("player_Id is not null").select(
        "matchId", "player_Id", "team_Id", "minutes_played", "entered", "left")
    bucket = lambda minute: F.least(F.floor(minute / BUCKET), F.lit(LAST_BUCKET)).cast("int")
    last = F.coalesce(bucket(F.col("left")), F.lit(LAST_BUCKET))
    present = played.where("left is null or left > entered").withColumn("bucket", F.explode(F.sequence(bucket(F.col("entered")), last)))
    seen = present.join(goals(match_events).withColumn("bucket", bucket(F.col("minute"))), ["matchId", "bucket"])
    seen = seen.where("minute >= entered and (left is null or minute < left)")
    favour = (F.col("scorer_team") == F.col("team_Id")) != F.col("own")
    counted = seen.groupBy("player_Id", "team_Id").agg(F.count_if(favour).alias("goals_for"), F.count_if(~favour).alias("goals_against"))
    total = played.groupBy("player_Id", "team_Id").agg(F.count_distinct("matchId").alias("matches"), F.sum("minutes_played").alias("minutes_played"))
    zero = F.lit(0).cast("bigint")
    scores = {c: F.coalesce(F.col(c), zero) for c in ("goals_for", "goals_against")}
    return total.join(counted, ["player_Id", "team_Id"], "left").select(
        "player_Id", "team_Id", "matches", "minutes_played", *[v.alias(k) for k, v in scores.items()],
        (scores["goals_for"] - scores["goals_against"]).alias("goal_difference"))
