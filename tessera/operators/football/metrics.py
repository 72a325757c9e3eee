"""Player metrics from the fact table, per match or over a career.

A career value is a ratio of sums, never a mean of per-match ratios. Every ratio is null when
its denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import ratio
from tessera.sources.schemas import FACT_COUNTERS, PLAYERS

KEY = ["match_date", "label", "player_Id"]


def _c(name: str) -> Column:
    return F.col(name)


def pass_accuracy_expr(s=_c) -> Column:
    return ratio(
        s("accurate_normal_pass") + F.lit(2) * s("accurate_key_pass"),
        s("normal_pass") + F.lit(2) * s("key_pass"),
    )


def duel_effectiveness_expr(s=_c) -> Column:
    return ratio(
        s("duels_won") + F.lit(0.5) * s("duels_neutral"),
        s("duels_won") + s("duels_neutral") + s("duels_lost"),
    )


def free_kick_effectiveness_expr(s=_c) -> Column:
    return ratio(
        s("no_of_effective_freekicks") + s("no_of_penalties_scored"), s("total_no_of_freekicks")
    )


def shots_on_target_expr(s=_c) -> Column:
    return s("shot_on_target_and_goal") + s("shot_on_target_and_not_goal")


def shot_effectiveness_expr(s=_c) -> Column:
    return ratio(
        s("shot_on_target_and_goal") + F.lit(0.5) * s("shot_on_target_and_not_goal"),
        s("total_shots"),
    )


def _summed(name: str) -> Column:
    return F.sum(name)


def match_metric(facts: DataFrame, name: str, expr: Column) -> DataFrame:
    return facts.select(*KEY, expr.alias(name))


def career_metric(facts: DataFrame, name: str, expr_of) -> DataFrame:
    """A career ratio: the metric's expression evaluated on per-player sums."""
    return facts.groupBy("player_Id").agg(expr_of(_summed).alias(name))


def career_totals(facts: DataFrame) -> DataFrame:
    """Per player: number of fact rows and the sum of every counter and of minutes played."""
    cols = FACT_COUNTERS + ["minutes_played"]
    return facts.groupBy("player_Id").agg(
        F.count(F.lit(1)).alias("matches"), *[F.sum(c).cast("bigint").alias(c) for c in cols]
    )


def contribution_expr() -> Column:
    p = F.coalesce(pass_accuracy_expr(), F.lit(0.0))
    d = F.coalesce(duel_effectiveness_expr(), F.lit(0.0))
    f = F.coalesce(free_kick_effectiveness_expr(), F.lit(0.0))
    s = shots_on_target_expr()
    base = (p + d + f + s) / F.lit(4.0)
    factor = F.when(F.col("is_substituted") != 0, F.lit(1.05)).otherwise(
        F.col("minutes_played") / F.lit(90.0)
    )
    return F.when(F.col("minutes_played") == 0, F.lit(0.0)).otherwise(base * factor)


def match_ratings(facts: DataFrame) -> DataFrame:
    """Contribution, performance and rating of each fact row; nothing is clamped."""
    with_c = facts.withColumn("contribution", contribution_expr())
    perf = (
        F.col("contribution")
        - F.lit(0.005) * F.col("no_of_fouls")
        - F.lit(0.05) * F.col("no_of_own_goals")
    )
    return with_c.withColumn("performance", perf).withColumn(
        "rating", (F.col("performance") + F.lit(0.5)) / F.lit(2.0)
    )


def season_of(date: Column) -> Column:
    """Season named by its starting year; a season runs from 1 July to 30 June."""
    return (F.year(date) - F.when(F.month(date) < 7, 1).otherwise(0)).cast("int")


def season_ratings(facts: DataFrame) -> DataFrame:
    rated = match_ratings(facts)
    return rated.groupBy("player_Id", season_of(F.col("match_date")).alias("season")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("rating").alias("mean_rating"),
        F.sum("no_of_goals").cast("bigint").alias("goals"),
    )


# Profile columns with their starting values and types.
PROFILE_DEFAULTS = {
    "no_of_fouls": (0, "bigint"),
    "no_of_goals": (0, "bigint"),
    "no_of_own_goals": (0, "bigint"),
    "pass_accuracy": (0.0, "double"),
    "shots_on_target": (0, "bigint"),
    "no_of_matches_played": (0, "bigint"),
    "rating": (0.5, "double"),
}


def _default(name: str) -> Column:
    value, kind = PROFILE_DEFAULTS[name]
    return F.lit(value).cast(kind)
PLAYER_COLUMNS = [f.name for f in PLAYERS.fields]
PROFILE_COLUMNS = PLAYER_COLUMNS + list(PROFILE_DEFAULTS)


def initial_profiles(players: DataFrame) -> DataFrame:
    """Players with zero totals and the neutral rating 0.5."""
    return players.select(
        *PLAYER_COLUMNS, *[_default(k).alias(k) for k in PROFILE_DEFAULTS]
    )


def profile_stats(facts: DataFrame) -> DataFrame:
    """Per player: career sums, career pass accuracy, shots on target, matches with minutes,
    and the rating of the latest match (ties on a date go to the greatest label)."""
    rated = match_ratings(facts)
    return rated.groupBy(F.col("player_Id").alias("Id")).agg(
        F.sum("no_of_fouls").cast("bigint").alias("no_of_fouls"),
        F.sum("no_of_goals").cast("bigint").alias("no_of_goals"),
        F.sum("no_of_own_goals").cast("bigint").alias("no_of_own_goals"),
        pass_accuracy_expr(_summed).alias("pass_accuracy"),
        F.sum(shots_on_target_expr()).cast("bigint").alias("shots_on_target"),
        F.count_if(F.col("minutes_played") > 0).alias("no_of_matches_played"),
        F.max_by("rating", F.struct("match_date", "label")).alias("rating"),
        F.lit(True).alias("_seen"),
    )


def refresh_profiles(players: DataFrame, facts: DataFrame) -> DataFrame:
    """Fill each player's profile from the facts; players without facts keep the defaults."""
    stats = profile_stats(facts)
    joined = players.join(stats, "Id", "left")
    seen = F.col("_seen").isNotNull()
    return joined.select(
        *PLAYER_COLUMNS,
        *[F.when(seen, F.col(k)).otherwise(_default(k)).alias(k) for k in PROFILE_DEFAULTS],
    )


def rating_form(facts: DataFrame, matches: int = 5) -> DataFrame:
    """Each fact row with the player's mean rating over their last ``matches`` matches up to and
    including it (ordered by date, then label), and how many matches that mean covers.

    The window is partitioned by player, so its size is one career, never a share of the feed.
    """
    w = (
        Window.partitionBy("player_Id")
        .orderBy("match_date", "label")
        .rowsBetween(-(matches - 1), Window.currentRow)
    )
    return match_ratings(facts).select(
        *KEY, "rating",
        F.avg("rating").over(w).alias("form_rating"),
        F.count(F.lit(1)).over(w).alias("form_matches"),
    )


def top_scorers(facts: DataFrame, players: DataFrame, top: int = 10) -> DataFrame:
    """Per season, the ``top`` players by goals (ties by player id), numbered from 1.

    The row-number filter is planned as a group limit applied before the shuffle, so each task
    sends at most ``top`` rows per season.
    """
    goals = facts.groupBy("player_Id", season_of(F.col("match_date")).alias("season")).agg(
        F.sum("no_of_goals").cast("bigint").alias("goals"), F.count(F.lit(1)).alias("matches")
    )
    w = Window.partitionBy("season").orderBy(F.col("goals").desc(), F.col("player_Id"))
    ranked = goals.withColumn("position", F.row_number().over(w).cast("int")).filter(
        F.col("position") <= top
    )
    names = players.select(F.col("Id").alias("player_Id"), F.col("name"))
    return ranked.join(names, "player_Id", "left").select(
        "season", "position", "player_Id", "name", "goals", "matches"
    )
