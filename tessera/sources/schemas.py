"""Declared schemas of the raw inputs, so no reader infers types from the data.

Each input table is read against one of these, which also lets Catalyst prune every column a
query does not use before the Parquet scan.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINE = StructType([StructField("line", StringType())])

SHAPES = StructType(
    [
        StructField("key_id", StringType()),
        StructField("word", StringType()),
        StructField("countrycode", StringType()),
        StructField("timestamp", StringType()),
    ]
)

SHAPE_STATS = StructType(
    [
        StructField("key_id", StringType()),
        StructField("word", StringType()),
        StructField("recognized", StringType()),
        StructField("Total_Strokes", StringType()),
    ]
)

TEAMS = StructType([StructField("name", StringType()), StructField("Id", LongType())])

PLAYERS = StructType(
    [
        StructField("name", StringType()),
        StructField("birthArea", StringType()),
        StructField("birthDate", DateType()),
        StructField("foot", StringType()),
        StructField("role", StringType()),
        StructField("height", IntegerType()),
        StructField("passportArea", StringType()),
        StructField("weight", IntegerType()),
        StructField("Id", LongType()),
    ]
)

_PLAYER_REF = StructType([StructField("playerId", LongType())])

TEAM_ENTRY = StructType(
    [
        StructField("teamId", LongType()),
        StructField("side", StringType()),
        StructField("score", LongType()),
        StructField(
            "formation",
            StructType(
                [
                    StructField("lineup", ArrayType(_PLAYER_REF)),
                    StructField("bench", ArrayType(_PLAYER_REF)),
                    StructField(
                        "substitutions",
                        ArrayType(
                            StructType(
                                [
                                    StructField("playerIn", LongType()),
                                    StructField("playerOut", LongType()),
                                    StructField("minute", LongType()),
                                ]
                            )
                        ),
                    ),
                ]
            ),
        ),
    ]
)

MATCHES = StructType(
    [
        StructField("wyId", LongType()),
        StructField("dateutc", StringType()),
        StructField("label", StringType()),
        StructField("gameweek", LongType()),
        StructField("venue", StringType()),
        StructField("duration", StringType()),
        StructField("teamsData", MapType(StringType(), TEAM_ENTRY)),
        StructField("received_at", TimestampType()),
    ]
)

TAG = StructType([StructField("id", IntegerType())])

MATCH_EVENTS = StructType(
    [
        StructField("id", LongType()),
        StructField("matchId", LongType()),
        StructField("teamId", LongType()),
        StructField("playerId", LongType()),
        StructField("eventId", IntegerType()),
        StructField("eventName", StringType()),
        StructField("subEventId", IntegerType()),
        StructField("matchPeriod", StringType()),
        StructField("eventSec", DoubleType()),
        StructField(
            "positions",
            ArrayType(StructType([StructField("y", LongType()), StructField("x", LongType())])),
        ),
        StructField("tags", ArrayType(TAG)),
        StructField("received_at", TimestampType()),
    ]
)

PRIOR_CHEMISTRY = StructType(
    [
        StructField("player_1", LongType()),
        StructField("player_2", LongType()),
        StructField("chemistry", DoubleType()),
    ]
)

REQUESTS = StructType([StructField("request_id", StringType()), StructField("body", StringType())])

RANKS = StructType([StructField("node", StringType()), StructField("rank", DoubleType())])

# The per-player, per-match fact table, in stored column order.
FACT_COUNTERS = [
    "normal_pass",
    "accurate_normal_pass",
    "key_pass",
    "accurate_key_pass",
    "duels_lost",
    "duels_neutral",
    "duels_won",
    "no_of_effective_freekicks",
    "no_of_penalties_scored",
    "total_no_of_freekicks",
    "shot_on_target_and_goal",
    "shot_on_target_and_not_goal",
    "total_shots",
    "no_of_fouls",
    "no_of_own_goals",
    "no_of_goals",
]
FACT_APPEARANCE = ["minutes_played", "is_substituted", "yellow_card", "red_card"]
FACT_COLUMNS = (
    ["match_date", "label", "player_Id", "team_Id"]
    + FACT_COUNTERS
    + FACT_APPEARANCE
    + ["venue", "gameweek", "duration"]
)

PLAYER_MATCH = StructType(
    [
        StructField("match_date", DateType()),
        StructField("label", StringType()),
        StructField("player_Id", LongType()),
        StructField("team_Id", LongType()),
    ]
    + [StructField(c, LongType()) for c in FACT_COUNTERS + FACT_APPEARANCE]
    + [
        StructField("venue", StringType()),
        StructField("gameweek", LongType()),
        StructField("duration", StringType()),
    ]
)

TABLES = {
    "drawings": LINE,
    "link_lines": LINE,
    "shapes": SHAPES,
    "shape_stats": SHAPE_STATS,
    "teams": TEAMS,
    "players": PLAYERS,
    "matches": MATCHES,
    "match_events": MATCH_EVENTS,
    "prior_chemistry": PRIOR_CHEMISTRY,
    "requests": REQUESTS,
}

