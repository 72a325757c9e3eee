"""Forecasts of past matches from what was known before their day.

Nothing is joined by a range of dates. Each player and each pair has one row for each day on which they
played, which carries their rating or chemistry as of the days before; a match takes it by equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.football import events as ev
from tessera.operators.football.metrics import match_ratings

INITIAL_RATING = INITIAL_CHEMISTRY = 0.5


def _before(*keys: str) -> Window:
    """The earlier days of one player or pair."""
    return Window.partitionBy(*keys).orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)


def ratings_before(facts: DataFrame) -> DataFrame:
    """Per player and day: the rating of their latest match on an earlier day (``rating``), null on
    their first day. Of two matches on one day, the one with the greater label is the later."""
    days = match_ratings(facts).where("match_date is not null").groupBy("player_Id", "match_date").agg(
        F.max_by("rating", "label").alias("_last"))
    return days.select("player_Id", "match_date", F.last("_last").over(_before("player_Id")).alias("rating"))


def chemistry_gained_before(deltas: DataFrame) -> DataFrame:
    """Per pair and day: the sum of the pair's chemistry changes on earlier days (``gained``)."""
    days = deltas.where("match_date is not null").groupBy("player_1", "player_2", "match_date").agg(F.sum("delta").alias("_sum"))
    return days.select("player_1", "player_2", "match_date", F.sum("_sum").over(_before("player_1", "player_2")).alias("gained"))


def two_sided_matches(matches: DataFrame) -> DataFrame:
    """Matches with exactly one home and one away team, and their outcome."""
    entries = F.map_values("teamsData")
    sides = ev.unique_headers(matches).select(
        F.col("wyId").alias("matchId"), ev.match_date().alias("match_date"),
        *[F.filter(entries, lambda e: e["side"] == side).alias(side) for side in ("home", "away")],
    ).where((F.size("home") == 1) & (F.size("away") == 1))
    home, away = F.col("home")[0], F.col("away")[0]
    return sides.select(
        "matchId", "match_date", home["teamId"].alias("home_team_Id"), away["teamId"].alias("away_team_Id"),
        F.when(home["score"] > away["score"], "home").when(home["score"] < away["score"], "away")
        .when(home["score"] == away["score"], "draw").alias("outcome"))


def side_strengths(lineups: DataFrame, ratings: DataFrame, gained: DataFrame, prior: DataFrame) -> DataFrame:
    """Strength of each team in each match: for every starter the chemistry with the others / 10 times
    the starter's rating, summed and divided by 11."""
    starters = lineups.select("matchId", "match_date", "team_Id", "player_Id")
    others = starters.select("matchId", "team_Id", F.col("player_Id").alias("other"))
    pairs = starters.join(others, ["matchId", "team_Id"]).where("player_Id != other")
    known = prior.select(F.col("player_1").alias("player_Id"), F.col("player_2").alias("other"), "chemistry")
    low, high = F.least("player_Id", "other").alias("player_1"), F.greatest("player_Id", "other").alias("player_2")
    chemistry: Column = F.coalesce("chemistry", F.lit(INITIAL_CHEMISTRY)) + F.coalesce("gained", F.lit(0.0))
    linked = pairs.join(known, ["player_Id", "other"], "left").select("*", low, high).join(
        gained, ["player_1", "player_2", "match_date"], "left"
    ).groupBy("matchId", "team_Id", "match_date", "player_Id").agg(F.sum(chemistry).alias("chemistry"))
    rated = linked.join(ratings, ["player_Id", "match_date"], "left")
    return rated.groupBy("matchId", "team_Id").agg(
        (F.sum(F.col("chemistry") / 10 * F.coalesce("rating", F.lit(INITIAL_RATING))) / 11).alias("strength"))


def forecasts(matches: DataFrame, facts: DataFrame, deltas: DataFrame, prior: DataFrame) -> DataFrame:
    """The home side's winning chance of each match in percent, and the outcome."""
    strengths = side_strengths(ev.lineups(matches), ratings_before(facts), chemistry_gained_before(deltas), prior)
    out = two_sided_matches(matches)
    for side in ("home", "away"):
        own = strengths.select("matchId", F.col("team_Id").alias(f"{side}_team_Id"), F.col("strength").alias(side))
        out = out.join(own, ["matchId", f"{side}_team_Id"], "left")
    chance = 50 + 50 * (F.coalesce("home", F.lit(0.0)) - F.coalesce("away", F.lit(0.0)))
    return out.select("matchId", "match_date", "home_team_Id", "away_team_Id", chance.alias("home_chance"), "outcome")


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """One row: matches with a winner and a favourite, and how many of them the favourite won."""
    favourite = F.when(F.col("home_chance") > 50, "home").when(F.col("home_chance") < 50, "away")
    decided = forecasts.where(F.col("outcome").isin("home", "away") & favourite.isNotNull())
    return decided.agg(F.count("*").alias("decided"), F.count_if(favourite == F.col("outcome")).alias("favourite_won"))
