"""Football queries over ``matches``, ``match_events``, ``players``, ``teams`` and
``prior_chemistry``.

The fact table, the refreshed profiles and pair chemistry are stored tables: each is built once
for the input files at hand by the job that owns it, written under the session's work folder, and read back
by every report that needs it.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import links as lk
from tessera.operators import rank_iteration as ri
from tessera.operators.football import chemistry as ch
from tessera.operators.football import events as ev
from tessera.operators.football import forecasts as fc
from tessera.operators.football import metrics as mt
from tessera.operators.football import models as md
from tessera.operators.football import possession as ps
from tessera.operators.football import selection as sl
from tessera.operators.football import shots as st
from tessera.plans.common import input_state, load, materialize
from tessera.session import new_run_dir
from tessera.sources.schemas import FACT_COLUMNS, PLAYER_MATCH
from tessera.streaming import daily_merge as dm
from tessera.streaming import feed

log = logging.getLogger(__name__)
MODEL_DATE = dt.date(2019, 6, 1)

_STORED: dict[tuple[str, tuple], str] = {}
#: Input tables behind each stored table.
_INPUTS = {
    "facts": ("matches", "match_events"),
    "profiles": ("matches", "match_events", "players"),
    "chemistry": ("matches", "match_events", "players", "prior_chemistry"),
}


def _key(spark: SparkSession, sf_dir: str, table: str) -> tuple[str, tuple]:
    return table, input_state(spark, sf_dir, *_INPUTS[table])


def write_facts(facts: DataFrame, path: str) -> None:
    """Write the fact table partitioned by match_date; the rebalance hint lets adaptive
    execution split a crowded day over several files instead of one task."""
    facts.hint("rebalance", "match_date").write.partitionBy("match_date").parquet(path)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PLAYER_MATCH).parquet(path).select(*FACT_COLUMNS)


def build_player_match_stats(spark: SparkSession, sf_dir: str) -> str:
    """Build and write the fact table from headers and events; returns its location."""
    key = _key(spark, sf_dir, "facts")
    facts = ev.player_match_stats(load(spark, sf_dir, "matches"), load(spark, sf_dir, "match_events"))
    path = new_run_dir(spark, "player-match-stats")
    write_facts(facts, path)
    _STORED[key] = path
    return path


def facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored fact table for ``sf_dir``, built on first use."""
    path = _STORED.get(_key(spark, sf_dir, "facts")) or build_player_match_stats(spark, sf_dir)
    return read_facts(spark, path)


def match_lineups(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.lineups(load(spark, sf_dir, "matches"))


def starter_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.starter_events(load(spark, sf_dir, "match_events"), match_lineups(spark, sf_dir))


def _counts(spark: SparkSession, sf_dir: str, event_id: int) -> DataFrame:
    return ev.event_type_counts(load(spark, sf_dir, "match_events"), event_id)


def pass_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _counts(spark, sf_dir, ev.PASS)


def duel_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _counts(spark, sf_dir, ev.DUEL)


def free_kick_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _counts(spark, sf_dir, ev.FREE_KICK)


def shot_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _counts(spark, sf_dir, ev.SHOT)


def foul_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _counts(spark, sf_dir, ev.FOUL)


def own_goal_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _counts(spark, sf_dir, ev.OWN_GOAL)


def player_match_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the fact table afresh, write it partitioned by match_date and read it back."""
    return read_facts(spark, build_player_match_stats(spark, sf_dir))


def one_match_stats(
    spark: SparkSession, sf_dir: str, date: dt.date | None = None, label: str | None = None, player_id: int | None = None
) -> DataFrame:
    """Facts of the match with this date and label, or of one player in it. Without a date and
    label it is the match with the greatest id."""
    if date is None or label is None:
        newest = load(spark, sf_dir, "matches").select(
            F.max_by(F.struct(ev.match_date().alias("date"), "label"), F.col("wyId")).alias("m")).select("m.*").first()
        date, label = newest.date, newest.label
    return ev.select_match(facts(spark, sf_dir), date, label, player_id)


def full_match_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the fact table of everyone who played, write it by match_date and read it back."""
    path = new_run_dir(spark, "full-match-stats")
    write_facts(ev.full_match_stats(load(spark, sf_dir, "matches"), load(spark, sf_dir, "match_events")), path)
    return read_facts(spark, path)


def playmaker_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank players by the passes that reach them, each weighed by the rank of who played it."""
    passes = materialize(spark, ev.connected_passes(load(spark, sf_dir, "match_events")), "connected-passes")
    ranks = ri.pagerank(spark, passes, new_run_dir(spark, "playmaker-ranks")).ranks
    return ranks.join(lk.node_degrees(passes), "node").select(
        F.col("node").cast("bigint").alias("player_Id"), "rank",
        F.col("out_degree").alias("passes_made"), F.col("in_degree").alias("passes_received"),
    )


def incremental_player_match_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all arrival days into a new stored fact table and read it back: the later half first, then
    the days that were missed, then the last day once more, which changes nothing."""
    matches, events = load(spark, sf_dir, "matches"), load(spark, sf_dir, "match_events")
    store = new_run_dir(spark, "daily-facts")
    days = dm.arrival_days(matches, events)
    for run in (days[len(days) // 2 :], days[: len(days) // 2], days[-1:]):
        dm.merge_days(spark, store, matches, events, run)
    return dm.read_merged_facts(spark, store)


def _follow(query: StreamingQuery) -> None:
    """Let a stream take in all that has arrived, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _followed_feed(spark: SparkSession, sf_dir: str, players: DataFrame | None = None) -> str:
    state = new_run_dir(spark, "feed")
    headers, events = (feed.stream_table(spark, sf_dir, name) for name in ("matches", "match_events"))
    _follow(feed.start_feed(headers, events, state, f"{state}/checkpoint", players))
    return state


def stream_player_match_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fact table as a stream of headers and events keeps it, once all have arrived."""
    return feed.counted_facts(spark, _followed_feed(spark, sf_dir))


def stream_chemistry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair chemistry as the stream keeps it, once all headers and events have arrived."""
    state = _followed_feed(spark, sf_dir, load(spark, sf_dir, "players"))
    return feed.streamed_chemistry(spark, state, load(spark, sf_dir, "prior_chemistry"))


def stream_league_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The league table as a stream of headers keeps it, once all have arrived."""
    state = new_run_dir(spark, "league")
    _follow(feed.start_league_table(feed.stream_table(spark, sf_dir, "matches"), load(spark, sf_dir, "teams"), state, f"{state}/checkpoint"))
    return feed.streamed_league_table(spark, state)


def match_forecast_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast every match from the days before it, and log how often the favourite won."""
    told = materialize(spark, fc.forecasts(
        load(spark, sf_dir, "matches"), facts(spark, sf_dir), chemistry_deltas(spark, sf_dir), load(spark, sf_dir, "prior_chemistry")), "forecasts")
    log.warning("the favourite won %d of %d decided matches", *reversed(fc.forecast_accuracy(told).first()))
    return told


def possession_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ps.possession_chains(load(spark, sf_dir, "match_events"))


def on_pitch_goal_difference(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ps.on_pitch_goal_difference(load(spark, sf_dir, "matches"), load(spark, sf_dir, "match_events"))


def expected_goals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return st.expected_goals(materialize(spark, st.shots(load(spark, sf_dir, "match_events")), "shots"))


def career_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mt.career_totals(facts(spark, sf_dir))


def match_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.match_results(load(spark, sf_dir, "matches"))


def league_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.league_table(load(spark, sf_dir, "matches"), load(spark, sf_dir, "teams"))


def season_league_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.league_table(load(spark, sf_dir, "matches"), load(spark, sf_dir, "teams"), by_season=True)


def orphan_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.orphan_events(load(spark, sf_dir, "matches"), load(spark, sf_dir, "match_events"))


def duplicate_event_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ev.duplicate_event_ids(load(spark, sf_dir, "match_events"))


def match_pass_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mt.match_metric(facts(spark, sf_dir), "pass_accuracy", mt.pass_accuracy_expr())


def career_pass_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mt.career_metric(facts(spark, sf_dir), "pass_accuracy", mt.pass_accuracy_expr)


def match_duel_effectiveness(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mt.match_metric(facts(spark, sf_dir), "duel_effectiveness", mt.duel_effectiveness_expr())


def career_duel_effectiveness(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mt.career_metric(facts(spark, sf_dir), "duel_effectiveness", mt.duel_effectiveness_expr)


def match_free_kick_effectiveness(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mt.match_metric(
        facts(spark, sf_dir), "free_kick_effectiveness", mt.free_kick_effectiveness_expr()
    )


def career_free_kick_effectiveness(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mt.career_metric(
        facts(spark, sf_dir), "free_kick_effectiveness", mt.free_kick_effectiveness_expr
    )


def match_shots_on_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mt.match_metric(facts(spark, sf_dir), "shots_on_target", mt.shots_on_target_expr())


def career_shot_effectiveness(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mt.career_metric(facts(spark, sf_dir), "shot_effectiveness", mt.shot_effectiveness_expr)


def player_match_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mt.match_ratings(facts(spark, sf_dir)).select(
        *mt.KEY, "contribution", "performance", "rating"
    )


def player_season_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mt.season_ratings(facts(spark, sf_dir))


def player_rating_form(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mt.rating_form(facts(spark, sf_dir))


def season_top_scorers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mt.top_scorers(facts(spark, sf_dir), load(spark, sf_dir, "players"))


def initial_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mt.initial_profiles(load(spark, sf_dir, "players"))


def build_player_profiles(spark: SparkSession, sf_dir: str) -> str:
    key = _key(spark, sf_dir, "profiles")
    profiles = mt.refresh_profiles(load(spark, sf_dir, "players"), facts(spark, sf_dir))
    path = new_run_dir(spark, "player-profiles")
    profiles.write.parquet(path)
    _STORED[key] = path
    return path


def profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    path = _STORED.get(_key(spark, sf_dir, "profiles")) or build_player_profiles(spark, sf_dir)
    return spark.read.parquet(path).select(*mt.PROFILE_COLUMNS)


def player_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the profiles from the facts, write the table and read it back."""
    return spark.read.parquet(build_player_profiles(spark, sf_dir)).select(*mt.PROFILE_COLUMNS)


def rating_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Changes against the fixed snapshot of initial profiles (rating 0.5 for everyone)."""
    snapshot = mt.initial_profiles(load(spark, sf_dir, "players"))
    return ch.rating_changes(facts(spark, sf_dir), snapshot)


def player_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ch.player_pairs(facts(spark, sf_dir))


def chemistry_deltas(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ch.chemistry_deltas(rating_changes(spark, sf_dir))


def build_player_chemistry(spark: SparkSession, sf_dir: str) -> str:
    key = _key(spark, sf_dir, "chemistry")
    chem = ch.pair_chemistry(chemistry_deltas(spark, sf_dir), load(spark, sf_dir, "prior_chemistry"))
    path = new_run_dir(spark, "player-chemistry")
    chem.write.parquet(path)
    _STORED[key] = path
    return path


def chemistry(spark: SparkSession, sf_dir: str) -> DataFrame:
    path = _STORED.get(_key(spark, sf_dir, "chemistry")) or build_player_chemistry(spark, sf_dir)
    return spark.read.parquet(path)


def player_chemistry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute chemistry in both directions, write the table and read it back."""
    return spark.read.parquet(build_player_chemistry(spark, sf_dir))


def team_chemistry_by_season(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ch.team_chemistry_by_season(rating_changes(spark, sf_dir))


def best_pairs_per_team(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ch.best_pairs_per_team(facts(spark, sf_dir), chemistry(spark, sf_dir))


def strongest_lineups(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sl.strongest_lineups(
        match_lineups(spark, sf_dir), load(spark, sf_dir, "players"), profiles(spark, sf_dir),
        chemistry(spark, sf_dir), load(spark, sf_dir, "teams"),
    )


def age_features(spark: SparkSession, sf_dir: str, on: dt.date = MODEL_DATE) -> DataFrame:
    return md.age_features(load(spark, sf_dir, "players"), on)


def age_model(spark: SparkSession, sf_dir: str, on: dt.date = MODEL_DATE) -> md.AgeModel:
    return md.fit_age_model(profiles(spark, sf_dir), on)


def age_rating_model(spark: SparkSession, sf_dir: str, on: dt.date = MODEL_DATE) -> DataFrame:
    m = age_model(spark, sf_dir, on)
    return spark.createDataFrame(
        [(m.intercept, m.coef_age, m.coef_age_sq, m.rows)],
        "intercept double, coef_age double, coef_age_sq double, rows bigint",
    )


def predicted_ratings(spark: SparkSession, sf_dir: str, on: dt.date = MODEL_DATE) -> DataFrame:
    m = age_model(spark, sf_dir, on)
    return m.predict(age_features(spark, sf_dir, on))


def player_rating_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    return md.cluster_ratings(profiles(spark, sf_dir))


def cluster_mean_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return md.cluster_means(player_rating_clusters(spark, sf_dir))


def effective_ratings(spark: SparkSession, sf_dir: str, on: dt.date = MODEL_DATE) -> DataFrame:
    clustered = player_rating_clusters(spark, sf_dir)
    return md.effective_ratings(
        profiles(spark, sf_dir),
        md.cluster_means(clustered),
        clustered,
        predicted_ratings(spark, sf_dir, on),
    )
