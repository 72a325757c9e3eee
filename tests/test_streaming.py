"""The feed streams and the daily merges end exactly where the batch tables are."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators.football import chemistry as ch
from tessera.operators.football import events as ev
from tessera.operators.football import metrics as mt
from tessera.plans import football
from tessera.plans.common import load
from tessera.streaming import daily_merge as dm
from tessera.streaming import feed
from tests.compare import diff, spark_rows


def same(a, b):
    extra, missing = diff(spark_rows(a), spark_rows(b))
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def small(spark, folder):
    return load(spark, folder, "matches"), load(spark, folder, "match_events")


def test_feed_equals_batch_across_a_restart_with_late_headers(spark, folder, small, scratch):
    matches, events = small
    players, prior = load(spark, folder, "players"), load(spark, folder, "prior_chemistry")
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    half = F.col("id") % 2 == 0
    matches.limit(0).write.parquet(f"{landing}/matches.parquet")
    for i, (headers, happened) in enumerate(((matches.limit(0), events.where(half)), (matches, events.where(~half)))):
        headers.write.mode("append").parquet(f"{landing}/matches.parquet")
        happened.repartition(3).write.mode("append").parquet(f"{landing}/match_events.parquet")
        streams = [feed.stream_table(spark, landing, name, files_per_batch=2) for name in ("matches", "match_events")]
        football._follow(feed.start_feed(*streams, state, f"{scratch}/ckpt", players, trigger="0 seconds"))
    facts = ev.player_match_stats(matches, events)
    same(feed.counted_facts(spark, state), facts)
    changes = ch.rating_changes(facts, mt.initial_profiles(players))
    same(feed.streamed_chemistry(spark, state, prior), ch.pair_chemistry(ch.chemistry_deltas(changes), prior))
    # The same batch twice, as after a failure before Spark recorded it.
    for _ in range(2):
        feed.add_counts(matches, events, f"{scratch}/twice", 0)
    same(feed.counted_facts(spark, f"{scratch}/twice"), facts)


def test_league_table_counts_a_header_once(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    matches, teams = load(spark, folder, "matches"), load(spark, folder, "teams")
    landing = f"{scratch}/landing"
    for part in (matches.limit(5), matches, matches.where("wyId % 2 = 0")):  # headers come again in later batches
        part.repartition(2).write.mode("append").parquet(f"{landing}/matches.parquet")
        headers = feed.stream_table(spark, landing, "matches", files_per_batch=1)
        football._follow(feed.start_league_table(headers, teams, f"{scratch}/state", f"{scratch}/ckpt", trigger="0 seconds"))
    same(feed.streamed_league_table(spark, f"{scratch}/state"), ev.league_table(matches, teams))


def test_queries_read_the_tables_as_streams(spark, folder):
    for streamed, batch in ((football.stream_league_table, football.league_table),
                            (football.stream_player_match_stats, football.player_match_stats),
                            (football.stream_chemistry, football.player_chemistry)):
        same(streamed(spark, folder), batch(spark, folder))


def test_daily_merges_in_any_order_and_again(spark, small, scratch):
    matches, events = small
    days = dm.arrival_days(matches, events)
    for run in (days[-1:], days[1:-1], days[:1], days[:2]):
        dm.merge_days(spark, scratch, matches, events, run)
    same(dm.read_merged_facts(spark, scratch), ev.player_match_stats(matches, events))


def test_events_wait_for_their_header(spark, small, scratch):
    matches, events = small
    days = dm.arrival_days(matches, events)
    dm.merge_days(spark, scratch, matches.limit(0), events, days)
    assert dm.read_merged_facts(spark, scratch).count() == 0
    dm.merge_days(spark, scratch, matches, events, days)
    same(dm.read_merged_facts(spark, scratch), ev.player_match_stats(matches, events))
