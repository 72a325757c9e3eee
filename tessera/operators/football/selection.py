"""The eleven players of a team that are strongest together."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.football.chemistry import INITIAL_CHEMISTRY

#: Least players of each role in an eleven. There is never a second goalkeeper.
LEAST = {"GK": 1, "DF": 3, "MD": 2, "FW": 1}
SIZE = 11
#: A change must gain more than this, so that rounding does not keep the search going.
LEAST_GAIN = 1e-10


def _first_eleven(roles: np.ndarray, ratings: np.ndarray) -> list[int] | None:
    """The best rated players of each role, then the best of all others but goalkeepers."""
    order = np.argsort(-ratings, kind="stable")
    chosen = [int(i) for role, n in LEAST.items() for i in order[roles[order] == role][:n]]
    others = [int(i) for i in order if roles[i] != "GK" and i not in chosen]
    eleven = chosen + others[: SIZE - sum(LEAST.values())]
    return eleven if len(chosen) == sum(LEAST.values()) and len(eleven) == SIZE else None


def strongest_eleven(roles: np.ndarray, ratings: np.ndarray, chemistry: np.ndarray) -> tuple[list[int], float] | None:
    """Places of eleven players, and their strength, that no exchange of one or two improves.

    ``chemistry[p, q]`` is that of player p with q. None where no eleven has all roles.
    """
    eleven = _first_eleven(roles, ratings)
    if eleven is None:
        return None
    one_way = chemistry * ratings[:, None] / (SIZE * (SIZE - 1))
    np.fill_diagonal(one_way, 0)
    both = one_way + one_way.T  # what each pair adds to the strength
    strength = both[np.ix_(eleven, eleven)].sum() / 2
    while True:
        best = strength + LEAST_GAIN, None
        for kept in map(list, combinations(eleven, SIZE - 2)):
            # All pairs that may join the nine; those with one of the two who left are single exchanges.
            free = np.setdiff1d(np.arange(len(roles)), kept)
            joined = both[np.ix_(free, kept)].sum(1)
            value = both[np.ix_(kept, kept)].sum() / 2 + joined[:, None] + joined + both[np.ix_(free, free)]
            np.fill_diagonal(value, -np.inf)
            for role, least in LEAST.items():
                has = (roles[free] == role).astype(int)
                players = (roles[kept] == role).sum() + has[:, None] + has
                value[(players != least) if role == "GK" else (players < least)] = -np.inf
            if value.max() > best[0]:
                i, j = np.unravel_index(value.argmax(), value.shape)
                best = value[i, j], [*kept, int(free[i]), int(free[j])]
        if best[1] is None:
            return eleven, float(strength)
        strength, eleven = best


def strongest_lineups(lineups: DataFrame, players: DataFrame, profiles: DataFrame, chemistry: DataFrame, teams: DataFrame) -> DataFrame:
    """Per team with enough players of each role, an eleven of those who ever started for it.

    A team's candidates and the chemistry among them are brought together; they grow with the squad,
    not with the matches played.
    """
    roles = players.select(F.col("Id").alias("player_Id"), "role").dropDuplicates(["player_Id"])
    squad = lineups.select("team_Id", "player_Id").distinct().join(roles, "player_Id").join(profiles.select(F.col("Id").alias("player_Id"), "rating"), "player_Id")
    mates = squad.select("team_Id", F.col("player_Id").alias("player_2"))
    known = squad.select("team_Id", F.col("player_Id").alias("player_1")).join(chemistry, "player_1").join(mates, ["team_Id", "player_2"])
    known = known.groupBy("team_Id", F.col("player_1").alias("player_Id")).agg(F.collect_list("player_2").alias("mates"), F.collect_list("chemistry").alias("values"))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("player_Id", ignore_index=True)
        place = {p: i for i, p in enumerate(rows.player_Id)}
        values = np.full((len(rows), len(rows)), INITIAL_CHEMISTRY)
        for i, (with_whom, value) in enumerate(zip(rows["mates"], rows["values"], strict=True)):
            if with_whom is not None:
                values[i, [place[m] for m in with_whom]] = value
        best = strongest_eleven(rows.role.to_numpy(), rows.rating.to_numpy(float), values)
        found = [] if best is None else [(rows.team_Id[0], sorted(rows.player_Id[best[0]]), best[1])]
        return pd.DataFrame(found, columns=["team_Id", "players", "strength"])

    chosen = squad.join(known, ["team_Id", "player_Id"], "left").groupBy("team_Id").applyInPandas(
        choose, "team_Id bigint, players array<bigint>, strength double")
    names = teams.select(F.col("Id").alias("team_Id"), "name")
    return chosen.join(names, "team_Id", "left").select("team_Id", "name", "players", "strength")
