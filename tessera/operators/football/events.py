"""Match headers and events: lineups, tagged event counters and the per-player fact table.

All counters come from one grouped aggregation of the event scan, keyed (matchId, playerId).
Partial aggregation runs before the shuffle, so a hot key such as player 0 (no player) leaves
each map task as a single row; only then is the small result joined to the lineups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import has_tag
from tessera.sources.schemas import FACT_COLUMNS

PASS, DUEL, FREE_KICK, SHOT, FOUL, OWN_GOAL = 8, 1, 3, 10, 2, 102
PENALTY = 35  # subEventId of a free kick
ACCURATE, NOT_ACCURATE, KEY_PASS, GOAL = 1801, 1802, 302, 101
RED_CARD, YELLOW_CARD = 1701, 1702
DUEL_LOST, DUEL_NEUTRAL, DUEL_WON = 701, 702, 703
COUNTED_EVENTS = (PASS, DUEL, FREE_KICK, SHOT, FOUL, OWN_GOAL)
# Counters aggregated per (matchId, playerId), in the order of counter_expressions().
COUNTER_NAMES = [
    "normal_pass", "accurate_normal_pass", "key_pass", "accurate_key_pass", "duels_lost",
    "duels_neutral", "duels_won", "no_of_effective_freekicks", "total_no_of_freekicks",
    "freekick_goals", "shot_on_target_and_goal", "shot_on_target_and_not_goal", "total_shots",
    "shot_goals", "no_of_fouls", "no_of_own_goals",
]


def unique_headers(matches: DataFrame) -> DataFrame:
    """Headers delivered more than once (identical copies) count once."""
    return matches.dropDuplicates(["wyId"])


def match_date(dateutc: Column | str = "dateutc") -> Column:
    """The calendar date in the first ten characters, with no zone conversion."""
    c = F.col(dateutc) if isinstance(dateutc, str) else dateutc
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def lineups(matches: DataFrame) -> DataFrame:
    """One row per starting player of each match, with the match attributes."""
    teams = unique_headers(matches).select(
        F.col("wyId").alias("matchId"),
        match_date().alias("match_date"),
        "label",
        "venue",
        "gameweek",
        "duration",
        F.explode("teamsData").alias("_key", "_team"),
    )
    return teams.select(
        "matchId",
        "match_date",
        "label",
        F.col("_team.teamId").alias("team_Id"),
        F.explode("_team.formation.lineup.playerId").alias("player_Id"),
        "venue",
        "gameweek",
        "duration",
    )


def appearances(matches: DataFrame) -> DataFrame:
    """The lineup rows plus everyone who came on, with ``minutes_played``, ``is_substituted`` and the
    minutes in which they ``entered`` and ``left`` (null if they stayed to the end).

    Starters enter at minute 0, others at their first substitution; whoever is not replaced stays
    to minute 90. Substitutions without a minute are ignored. A team's players are worked out
    within its own header, so nothing is shuffled beyond the removal of repeated headers.
    """
    teams = unique_headers(matches).select(
        F.col("wyId").alias("matchId"), match_date().alias("match_date"), "label", "venue", "gameweek",
        "duration", F.explode("teamsData").alias("_key", "_team"),
    )
    none = F.array().cast("array<bigint>")
    made = teams.select(
        "*",
        F.coalesce(F.col("_team.formation.lineup.playerId"), none).alias("_starters"),
        F.filter("_team.formation.substitutions", lambda s: s["minute"].isNotNull()).alias("_subs"),
    )
    came_on = F.filter(F.coalesce(F.col("_subs.playerIn"), none), lambda p: p.isNotNull())
    substitutes = F.array_distinct(F.filter(came_on, lambda p: ~F.coalesce(F.array_contains("_starters", p), F.lit(False))))
    players = made.select("*", F.explode(F.concat("_starters", substitutes)).alias("player_Id"))

    def first_minute(side: str) -> Column:
        return F.array_min(F.transform(F.filter("_subs", lambda s: s[side] == F.col("player_Id")), lambda s: s["minute"]))

    timed = players.select("*", first_minute("playerIn").alias("_in"), first_minute("playerOut").alias("_out"))
    started = F.coalesce(F.array_contains("_starters", F.col("player_Id")), F.lit(True))
    entered = F.when(started, F.lit(0)).otherwise(F.col("_in"))
    return timed.select(
        "matchId", "match_date", "label", F.col("_team.teamId").alias("team_Id"), "player_Id", "venue", "gameweek",
        "duration", F.greatest(F.coalesce("_out", F.lit(90)) - entered, F.lit(0)).cast("bigint").alias("minutes_played"),
        (F.col("_in").isNotNull() | F.col("_out").isNotNull()).cast("bigint").alias("is_substituted"),
        entered.alias("entered"), F.col("_out").alias("left"),
    )


def starter_events(match_events: DataFrame, lineup_rows: DataFrame) -> DataFrame:
    """Events whose (matchId, playerId) is a starter of that match; repeats kept."""
    starters = lineup_rows.select("matchId", F.col("player_Id").alias("playerId"))
    return match_events.join(starters, ["matchId", "playerId"], "left_semi").select(
        "id", "matchId", "playerId", "teamId", "eventId", "tags", "received_at"
    )


def _tag(t: int) -> Column:
    return has_tag("tags", t)


def _is(event_id: int) -> Column:
    return F.col("eventId") == F.lit(event_id)


def counter_expressions() -> dict[str, Column]:
    """Every event counter as a boolean condition on one event row (first fitting rule wins)."""
    p, d, fk, sh = _is(PASS), _is(DUEL), _is(FREE_KICK), _is(SHOT)
    acc, nacc, key, goal = _tag(ACCURATE), _tag(NOT_ACCURATE), _tag(KEY_PASS), _tag(GOAL)
    lost, neutral, won = _tag(DUEL_LOST), _tag(DUEL_NEUTRAL), _tag(DUEL_WON)
    return {
        "normal_pass": p & ~key,
        "accurate_normal_pass": p & ~key & acc,
        "key_pass": p & key,
        "accurate_key_pass": p & key & acc,
        "duels_lost": d & lost,
        "duels_neutral": d & ~lost & neutral,
        "duels_won": d & ~lost & ~neutral & won,
        "no_of_effective_freekicks": fk & (acc | (~nacc & goal)),
        "total_no_of_freekicks": fk & (acc | nacc | goal),
        "freekick_goals": fk & ~acc & ~nacc & goal,
        "shot_on_target_and_goal": sh & acc & goal,
        "shot_on_target_and_not_goal": sh & acc & ~goal,
        "total_shots": sh & (acc | nacc),
        "shot_goals": sh & acc & goal,
        "no_of_fouls": _is(FOUL),
        "no_of_own_goals": _is(OWN_GOAL),
    }


_FAMILIES = {
    PASS: ["normal_pass", "accurate_normal_pass", "key_pass", "accurate_key_pass"],
    DUEL: ["duels_lost", "duels_neutral", "duels_won"],
    FREE_KICK: ["no_of_effective_freekicks", "total_no_of_freekicks", "freekick_goals"],
    SHOT: ["shot_on_target_and_goal", "shot_on_target_and_not_goal", "total_shots", "shot_goals"],
    FOUL: ["no_of_fouls"],
    OWN_GOAL: ["no_of_own_goals"],
}


def event_type_counts(match_events: DataFrame, event_id: int) -> DataFrame:
    """Counters of one event family per (matchId, playerId) with at least one such event."""
    exprs = counter_expressions()
    return (
        match_events.filter(_is(event_id))
        .groupBy("matchId", "playerId")
        .agg(*[F.count_if(exprs[c]).alias(c) for c in _FAMILIES[event_id]])
    )


def event_counters(match_events: DataFrame, *keys: str) -> DataFrame:
    """All counters per (matchId, playerId) and ``keys`` in a single pass over the counted event types."""
    exprs = counter_expressions()
    return (
        match_events.filter(F.col("eventId").isin(*COUNTED_EVENTS))
        .groupBy("matchId", "playerId", *keys)
        .agg(*[F.count_if(e).alias(c) for c, e in exprs.items()])
    )


#: Columns of the fact table that hold a fixed value unless the rows or counters bring their own.
_FIXED = {"no_of_penalties_scored": 0, "minutes_played": 90, "is_substituted": 0, "yellow_card": 0, "red_card": 0}


def facts_from_counters(lineup_rows: DataFrame, counters: DataFrame) -> DataFrame:
    """The fact table: one row per lineup row, counters of that match and player (0 if none)."""
    c = counters.withColumnRenamed("playerId", "player_Id")
    joined = lineup_rows.join(c, ["matchId", "player_Id"], "left")
    zero = F.lit(0).cast("bigint")
    cols = {n: F.coalesce(F.col(n), zero) for n in COUNTER_NAMES}
    cols["no_of_goals"] = cols["freekick_goals"] + cols["shot_goals"]
    for n, value in _FIXED.items():
        cols[n] = F.coalesce(F.col(n), zero) if n in joined.columns else F.lit(value).cast("bigint")
    return joined.select(
        *[cols[n].alias(n) if n in cols else F.col(n) for n in FACT_COLUMNS]
    )


def player_match_stats(matches: DataFrame, match_events: DataFrame) -> DataFrame:
    """Per-player, per-match fact table keyed (match_date, label, player_Id)."""
    return facts_from_counters(lineups(matches), event_counters(match_events))


def full_match_stats(matches: DataFrame, match_events: DataFrame) -> DataFrame:
    """The fact table for everyone who played, substitutes included, with minutes, cards and
    penalties from the feed. Cards come with events of any type, so all events are read."""
    yellow, red = _tag(YELLOW_CARD), _tag(RED_CARD)
    scored = _is(FREE_KICK) & (F.col("subEventId") == PENALTY) & _tag(GOAL)
    counters = match_events.where(F.col("eventId").isin(*COUNTED_EVENTS) | yellow | red).groupBy("matchId", "playerId").agg(
        *[F.count_if(e).alias(c) for c, e in counter_expressions().items()],
        F.count_if(scored).alias("no_of_penalties_scored"),
        F.max(yellow.cast("bigint")).alias("yellow_card"),
        F.max(red.cast("bigint")).alias("red_card"),
    )
    return facts_from_counters(appearances(matches), counters)


def connected_passes(match_events: DataFrame) -> DataFrame:
    """One edge (``src``, ``dst``: player ids as text) for each accurate pass whose next event in
    the match period is a teammate's. An event delivered again counts once, at its first arrival;
    player 0 stands for nobody."""
    passed = (_is(PASS) & _tag(ACCURATE)).alias("passed")
    first = F.min_by(F.struct("matchId", "matchPeriod", "eventSec", "teamId", "playerId", passed), F.col("received_at"))
    events = match_events.groupBy("id").agg(first.alias("e")).select("id", "e.*")
    in_order = Window.partitionBy("matchId", "matchPeriod").orderBy("eventSec", "id")
    followed = events.withColumn("next", F.lead(F.struct("teamId", "playerId")).over(in_order))
    return followed.where(
        "passed and next.teamId = teamId and next.playerId != playerId and playerId != 0 and next.playerId != 0"
    ).select(F.col("playerId").cast("string").alias("src"), F.col("next.playerId").cast("string").alias("dst"))


def match_results(matches: DataFrame) -> DataFrame:
    """Split 'Home - Away, h - a' into teams, integer scores and the winner (null on a draw)."""
    m = unique_headers(matches).select(match_date().alias("match_date"), "label").distinct()
    teams_part = F.regexp_extract("label", r"^([^,]*),", 1)
    score_part = F.regexp_extract("label", r"^[^,]*,(.*)$", 1)
    home = F.trim(F.regexp_extract(teams_part, r"^([^-]*)-", 1))
    away = F.trim(F.regexp_extract(teams_part, r"^[^-]*-(.*)$", 1))
    hg = F.trim(F.regexp_extract(score_part, r"^([^-]*)-", 1)).try_cast("bigint")
    ag = F.trim(F.regexp_extract(score_part, r"^[^-]*-(.*)$", 1)).try_cast("bigint")
    out = m.select("match_date", "label", home.alias("home_team"), away.alias("away_team"),
                   hg.alias("home_goals"), ag.alias("away_goals"))
    winner = (
        F.when(F.col("home_goals") > F.col("away_goals"), F.col("home_team"))
        .when(F.col("home_goals") < F.col("away_goals"), F.col("away_team"))
    )
    return out.withColumn("winner", winner)


def league_table(matches: DataFrame, teams: DataFrame, by_season: bool = False) -> DataFrame:
    """Played, won, drawn, lost, goals for and against and points per team over all headers,
    or per (season, team) with ``by_season`` (a season runs from 1 July to 30 June)."""
    d = match_date()
    season = (F.year(d) - F.when(F.month(d) < 7, 1).otherwise(0)).cast("int")
    entries = unique_headers(matches).select(
        season.alias("season"), F.map_values("teamsData").alias("e")
    )
    a, b = F.col("e")[0], F.col("e")[1]
    sides = entries.select(
        "season",
        F.inline(
            F.array(
                F.struct(a["teamId"].alias("teamId"), a["score"].alias("gf"), b["score"].alias("ga")),
                F.struct(b["teamId"].alias("teamId"), b["score"].alias("gf"), a["score"].alias("ga")),
            )
        )
    )
    keys = ["season", "teamId"] if by_season else ["teamId"]
    table = sides.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("gf") > F.col("ga")).alias("won"),
        F.count_if(F.col("gf") == F.col("ga")).alias("drawn"),
        F.count_if(F.col("gf") < F.col("ga")).alias("lost"),
        F.coalesce(F.sum("gf"), F.lit(0)).cast("bigint").alias("goals_for"),
        F.coalesce(F.sum("ga"), F.lit(0)).cast("bigint").alias("goals_against"),
    )
    names = teams.select(F.col("Id").alias("teamId"), "name")
    return table.join(names, "teamId", "left").select(
        *keys, "name", "played", "won", "drawn", "lost", "goals_for", "goals_against",
        (F.col("won") * 3 + F.col("drawn")).alias("points"),
    )


def orphan_events(matches: DataFrame, match_events: DataFrame) -> DataFrame:
    """Per match id without any header: event rows and first/last arrival.

    Events are aggregated per match before the anti join, so only one row per match id is
    compared against the headers.
    """
    per_match = match_events.groupBy("matchId").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    ids = matches.select(F.col("wyId").alias("matchId"))
    return per_match.join(ids, "matchId", "left_anti")


def duplicate_event_ids(match_events: DataFrame) -> DataFrame:
    """Event ids found on two or more rows, with copies and distinct arrival times."""
    return (
        match_events.groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("received_at").alias("arrivals"))
        .filter(F.col("copies") >= 2)
    )


def select_match(player_match: DataFrame, date, label: str, player_id: int | None = None) -> DataFrame:
    """Fact rows of one match, identified by date and label, or of one player in it."""
    out = player_match.filter(
        (F.col("match_date") == F.lit(date).cast("date")) & (F.col("label") == F.lit(label))
    )
    if player_id is not None:
        out = out.filter(F.col("player_Id") == F.lit(player_id))
    return out
