"""Rating changes, starter pairs and pair chemistry.

Pairs are formed by an equi-join of a match's starters on the match key; a lineup holds eleven
players a side, so each match yields at most 231 pairs however large the feed grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.football.metrics import match_ratings, season_of

INITIAL_CHEMISTRY = 0.5


def rating_changes(facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Match rating minus the player's profile rating, for fact rows of known players."""
    rated = match_ratings(facts).select("match_date", "label", "player_Id", "team_Id", "rating")
    prof = profiles.select(F.col("Id").alias("player_Id"), F.col("rating").alias("_profile"))
    return rated.join(prof, "player_Id").select(
        "match_date", "label", "player_Id", "team_Id",
        (F.col("rating") - F.col("_profile")).alias("change"),
    )


def _pairs(rows: DataFrame, extra: list[str]) -> DataFrame:
    a = rows.select(
        "match_date", "label", F.col("player_Id").alias("player_1"),
        F.col("team_Id").alias("team_1"), *[F.col(c).alias(f"{c}_1") for c in extra],
    )
    b = rows.select(
        "match_date", "label", F.col("player_Id").alias("player_2"),
        F.col("team_Id").alias("team_2"), *[F.col(c).alias(f"{c}_2") for c in extra],
    )
    return a.join(b, ["match_date", "label"]).filter(F.col("player_1") < F.col("player_2"))


def player_pairs(facts: DataFrame) -> DataFrame:
    """Every unordered pair of starters in a match, flagged as teammates or opponents."""
    return _pairs(facts, []).select(
        "match_date", "label", "player_1", "player_2",
        (F.col("team_1") == F.col("team_2")).alias("same_team"),
    )


def _deltas(changes: DataFrame) -> DataFrame:
    """Chemistry change of each starter pair: size = |(c1 + c2) / 2|; positive for teammates
    whose changes share a sign and for opponents whose changes differ, negative otherwise."""
    p = _pairs(changes, ["change"])
    c1, c2 = F.col("change_1"), F.col("change_2")
    same_team = F.col("team_1") == F.col("team_2")
    size = F.abs((c1 + c2) / F.lit(2.0))
    agree = (c1 * c2) >= 0
    return p.select(
        "match_date", "label", "player_1", "player_2", "team_1", same_team.alias("same_team"),
        F.when(agree == same_team, size).otherwise(-size).alias("delta"),
    )


def chemistry_deltas(changes: DataFrame) -> DataFrame:
    """Chemistry change of each starter pair in each match."""
    return _deltas(changes).drop("team_1")


def team_chemistry_by_season(changes: DataFrame, initial: float = INITIAL_CHEMISTRY) -> DataFrame:
    """Per team and season, its teammate pairs and their mean chemistry: ``initial`` plus what each
    pair gained in that season's matches for the team."""
    pairs = _deltas(changes).where("same_team").groupBy(
        F.col("team_1").alias("team_Id"), season_of(F.col("match_date")).alias("season"), "player_1", "player_2"
    ).agg((F.sum("delta") + initial).alias("chemistry"))
    return pairs.groupBy("team_Id", "season").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("chemistry").alias("mean_chemistry")
    )


def pair_chemistry(
    deltas: DataFrame, prior: DataFrame, initial: float = INITIAL_CHEMISTRY
) -> DataFrame:
    """Prior value (``initial`` when absent) plus all deltas of the pair, in both directions."""
    summed = deltas.groupBy("player_1", "player_2").agg(F.sum("delta").alias("_d"))
    mirrored = summed.select(
        F.inline(
            F.array(
                F.struct(F.col("player_1"), F.col("player_2"), F.col("_d")),
                F.struct(
                    F.col("player_2").alias("player_1"), F.col("player_1").alias("player_2"), F.col("_d")
                ),
            )
        )
    )
    p = prior.filter(F.col("player_1") != F.col("player_2")).select(
        "player_1", "player_2", F.col("chemistry").alias("_prior")
    )
    return mirrored.join(p, ["player_1", "player_2"], "full").select(
        "player_1",
        "player_2",
        (F.coalesce("_prior", F.lit(initial)) + F.coalesce("_d", F.lit(0.0))).alias("chemistry"),
    )


def best_pairs_per_team(facts: DataFrame, chemistry: DataFrame, top: int = 5) -> DataFrame:
    """Each team's ``top`` teammate pairs by chemistry (ties by player ids), numbered from 1.

    The row-number filter is planned as a per-partition group limit before the shuffle.
    """
    pairs = _pairs(facts, []).filter(F.col("team_1") == F.col("team_2"))
    cands = pairs.groupBy(F.col("team_1").alias("team_Id"), "player_1", "player_2").agg(
        F.count(F.lit(1)).alias("matches_together")
    )
    withc = cands.join(chemistry, ["player_1", "player_2"], "left")
    w = Window.partitionBy("team_Id").orderBy(
        F.col("chemistry").desc_nulls_last(), F.col("player_1"), F.col("player_2")
    )
    return (
        withc.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= top)
        .select("team_Id", "position", "player_1", "player_2", "chemistry", "matches_together")
    )
