"""Physical plans: no Python UDFs, no Cartesian products, pruned scans and pushed filters."""

import os

import pytest

from tessera.plans import football, links, requests, sketches

# Queries whose plan is built without running jobs first.
LAZY = {
    "match_lineups": football.match_lineups, "starter_events": football.starter_events,
    "pass_counts": football.pass_counts, "duel_counts": football.duel_counts,
    "shot_counts": football.shot_counts, "career_totals": football.career_totals,
    "league_table": football.league_table, "orphan_events": football.orphan_events,
    "duplicate_event_ids": football.duplicate_event_ids, "player_pairs": football.player_pairs,
    "chemistry_deltas": football.chemistry_deltas, "best_pairs_per_team": football.best_pairs_per_team,
    "player_season_ratings": football.player_season_ratings,
    "link_edges_parsed": links.link_edges_parsed, "node_degrees": links.node_degrees,
    "pagerank_step": links.pagerank_step, "rank_contributions": links.rank_contributions,
    "approx_node_count": links.approx_node_count,
    "parse_requests": requests.parse_requests, "squad_validation": requests.squad_validation,
    "match_facts_with_names": requests.match_facts_with_names,
    "drawing_validation": sketches.drawing_validation,
    "sketch_far_start_by_country": sketches.sketch_far_start_by_country,
    "word_country_recognition_rates": sketches.word_country_recognition_rates,
    "drawing_stroke_quantiles": sketches.drawing_stroke_quantiles,
    "sketch_short_unrecognized_by_country": sketches.sketch_short_unrecognized_by_country,
}


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(LAZY))
def test_plan_has_no_python_or_cartesian_step(spark, data_root, name):
    plan = physical(LAZY[name](spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, name


def test_event_scan_is_pruned_and_filtered(spark, data_root):
    plan = physical(football.pass_counts(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(eventId), EqualTo(eventId,8)]" in scan
    assert "ReadSchema: struct<matchId:bigint,playerId:bigint,eventId:int,tags:array<struct<id:int>>>" in scan


def test_counters_scan_events_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    from tessera.operators.football import events as ev
    from tessera.plans.common import load
    plan = physical(ev.player_match_stats(load(spark, folder, "matches"), load(spark, folder, "match_events")))
    assert plan.count("match_events.parquet") == 1


def test_stored_tables_follow_their_input(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for name in ("players", "match_events", "prior_chemistry"):
        os.symlink(os.path.join(source, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    matches = spark.read.parquet(os.path.join(source, "matches.parquet"))
    matches.orderBy("wyId").limit(1).write.parquet(str(tmp_path / "matches.parquet"))
    few = football.career_totals(spark, str(tmp_path)).count()
    matches.write.mode("append").parquet(str(tmp_path / "matches.parquet"))
    assert football.career_totals(spark, str(tmp_path)).count() > few
    assert football.player_profiles(spark, str(tmp_path)).where("no_of_matches_played > 0").count() > few
