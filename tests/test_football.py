"""Football facts, metrics, ratings and chemistry on small made-up feeds."""

import datetime as dt

import pytest
from pyspark.sql import Row

from tessera.operators.football import chemistry as ch
from tessera.operators.football import events as ev
from tessera.operators.football import metrics as mt
from tessera.sources.schemas import FACT_COLUMNS, MATCH_EVENTS, MATCHES, PLAYER_MATCH


# Match headers and events below are made up for the test.
def header(spark, wy, label, home, away, lineup_home, lineup_away, date="2018-03-10 15:00:00"):
    def team(tid, side, score, lu):
        return {
            "teamId": tid, "side": side, "score": score,
            "formation": {"lineup": [{"playerId": p} for p in lu], "bench": [], "substitutions": []},
        }

    hs, as_ = [int(x) for x in label.split(",")[1].split("-")]
    return (wy, date, label, 1, "Park", "Regular",
            {str(home): team(home, "home", hs, lineup_home), str(away): team(away, "away", as_, lineup_away)},
            dt.datetime(2018, 3, 10, 15))


def event(i, match, player, event_id, tags):
    return (i, match, 1, player, event_id, "e", 0, "1H", 1.0, [],
            None if tags is None else [{"id": t} for t in tags], dt.datetime(2018, 3, 10, 15, 30))


@pytest.fixture(scope="module")
def feed(spark):
    matches = spark.createDataFrame(
        [header(spark, 1, "Home - Away, 10 - 2", 100, 200, [11, 12], [21, 22])] * 2,  # repeated header
        MATCHES,
    )
    evs = [
        event(1, 1, 11, 8, [1801]), event(2, 1, 11, 8, [302, 1801]), event(3, 1, 11, 8, [302]),
        event(4, 1, 11, 8, None),
        event(5, 1, 11, 1, [701, 703]), event(6, 1, 11, 1, [702]), event(7, 1, 11, 1, [703]),
        event(8, 1, 11, 1, []),
        event(9, 1, 12, 3, [1801, 101]), event(10, 1, 12, 3, [1802, 101]), event(11, 1, 12, 3, [101]),
        event(12, 1, 12, 10, [1801, 101]), event(13, 1, 12, 10, [1801]), event(14, 1, 12, 10, [1802]),
        event(15, 1, 12, 10, [101]),
        event(16, 1, 21, 2, [1702]), event(17, 1, 21, 102, None), event(17, 1, 21, 102, None),
        event(18, 1, 0, 8, [1801]), event(19, 1, 99, 8, [1801]), event(20, 7, 11, 8, [1801]),
    ]
    events = spark.createDataFrame(evs, MATCH_EVENTS)
    return matches, events


def test_lineups_count_repeated_header_once(feed):
    matches, _ = feed
    rows = ev.lineups(matches).collect()
    assert sorted(r["player_Id"] for r in rows) == [11, 12, 21, 22]
    assert {r["match_date"] for r in rows} == {dt.date(2018, 3, 10)}


def test_tag_rules_in_fact_table(feed):
    matches, events = feed
    facts = {r["player_Id"]: r.asDict() for r in ev.player_match_stats(matches, events).collect()}
    p11, p12, p21, p22 = facts[11], facts[12], facts[21], facts[22]
    assert (p11["normal_pass"], p11["accurate_normal_pass"], p11["key_pass"], p11["accurate_key_pass"]) == (2, 1, 2, 1)
    assert (p11["duels_lost"], p11["duels_neutral"], p11["duels_won"]) == (1, 1, 1)
    assert (p12["no_of_effective_freekicks"], p12["total_no_of_freekicks"]) == (2, 3)
    assert (p12["shot_on_target_and_goal"], p12["shot_on_target_and_not_goal"], p12["total_shots"]) == (1, 1, 3)
    assert p12["no_of_goals"] == 2  # one free-kick goal (101 alone) and one shot goal
    assert (p21["no_of_fouls"], p21["no_of_own_goals"]) == (1, 2)
    assert all(v == 0 for k, v in p22.items() if k in ev.COUNTER_NAMES)
    assert p22["minutes_played"] == 90 and p22["is_substituted"] == 0


def test_starter_events_drop_player_zero_substitutes_and_orphans(feed):
    matches, events = feed
    ids = [r["id"] for r in ev.starter_events(events, ev.lineups(matches)).collect()]
    assert 18 not in ids and 19 not in ids and 20 not in ids
    assert ids.count(17) == 2


def test_results_league_orphans_duplicates(spark, feed):
    matches, events = feed
    res = ev.match_results(matches).first()
    assert (res["home_team"], res["away_team"], res["home_goals"], res["away_goals"], res["winner"]) == (
        "Home", "Away", 10, 2, "Home")
    teams = spark.createDataFrame([("Home FC", 100)], "name string, Id bigint")
    table = {r["teamId"]: r for r in ev.league_table(matches, teams).collect()}
    assert table[100]["points"] == 3 and table[200]["name"] is None and table[200]["lost"] == 1
    assert [r["matchId"] for r in ev.orphan_events(matches, events).collect()] == [7]
    assert [tuple(r) for r in ev.duplicate_event_ids(events).collect()] == [(17, 2, 1)]


def fact_row(**kw):
    base = {c: 0 for c in FACT_COLUMNS}
    base.update(match_date=dt.date(2018, 1, 1), label="A - B, 1 - 0", player_Id=1, team_Id=1,
                minutes_played=90, venue="v", gameweek=1, duration="Regular")
    base.update(kw)
    return tuple(base[c] for c in FACT_COLUMNS)


COUNTER_ORDER = [
    "normal_pass", "accurate_normal_pass", "key_pass", "accurate_key_pass", "duels_lost",
    "duels_neutral", "duels_won", "no_of_effective_freekicks", "no_of_penalties_scored",
    "total_no_of_freekicks", "shot_on_target_and_goal", "shot_on_target_and_not_goal", "total_shots",
]


def test_worked_rating(spark):
    values = [158, 148, 34, 3, 29, 35, 22, 1, 0, 6, 0, 6, 11]
    facts = spark.createDataFrame([fact_row(**dict(zip(COUNTER_ORDER, values)))], PLAYER_MATCH)
    r = mt.match_ratings(facts).first()
    assert r["contribution"] == pytest.approx(1.826846, abs=1e-6)
    assert r["rating"] == pytest.approx(1.163423, abs=1e-6)


def test_substitution_bonus_minutes_and_penalties(spark):
    facts = spark.createDataFrame(
        [
            fact_row(player_Id=1, is_substituted=1, minutes_played=30, normal_pass=2, accurate_normal_pass=2),
            fact_row(player_Id=2, minutes_played=45, normal_pass=2, accurate_normal_pass=2),
            fact_row(player_Id=3, minutes_played=0, no_of_fouls=2, no_of_own_goals=1),
        ],
        PLAYER_MATCH,
    )
    r = {x["player_Id"]: x for x in mt.match_ratings(facts).collect()}
    assert r[1]["contribution"] == pytest.approx(0.25 * 1.05)
    assert r[2]["contribution"] == pytest.approx(0.25 * 0.5)
    assert r[3]["performance"] == pytest.approx(-0.06)


@pytest.mark.parametrize(
    "c1,c2,mate,opp",
    [(0.2, 0.1, 0.65, 0.35), (-0.2, -0.1, 0.65, 0.35), (0.2, -0.1, 0.45, 0.55), (0.0, 0.2, 0.6, 0.4),
     (0.2, -0.2, 0.5, 0.5)],
)
def test_chemistry_after_one_match(spark, c1, c2, mate, opp):
    key = (dt.date(2018, 1, 1), "A - B, 1 - 0")
    changes = spark.createDataFrame(
        [(*key, 1, 10, c1), (*key, 2, 10, c2), (*key, 3, 20, c1), (*key, 4, 20, c2)],
        "match_date date, label string, player_Id bigint, team_Id bigint, change double",
    )
    # pairs (1,2) and (3,4) are teammates with changes c1, c2; (1,4) opponents with c1, c2
    prior = changes.sparkSession.createDataFrame([], "player_1 bigint, player_2 bigint, chemistry double")
    chem = {(r["player_1"], r["player_2"]): r["chemistry"] for r in
            ch.pair_chemistry(ch.chemistry_deltas(changes), prior).collect()}
    assert chem[(1, 2)] == pytest.approx(mate) and chem[(2, 1)] == pytest.approx(mate)
    assert chem[(1, 4)] == pytest.approx(opp) and chem[(4, 1)] == pytest.approx(opp)


def test_chemistry_keeps_prior_for_pairs_that_never_played(spark):
    deltas = spark.createDataFrame([], "match_date date, label string, player_1 bigint, player_2 bigint, same_team boolean, delta double")
    prior = spark.createDataFrame([(5, 6, 0.7), (6, 5, 0.7)], "player_1 bigint, player_2 bigint, chemistry double")
    assert sorted(tuple(r) for r in ch.pair_chemistry(deltas, prior).collect()) == [(5, 6, 0.7), (6, 5, 0.7)]


def test_profiles_take_latest_rating_and_defaults(spark):
    players = spark.createDataFrame(
        [Row(name="A", birthArea=None, birthDate=None, foot=None, role="GK", height=0, passportArea=None, weight=None, Id=1),
         Row(name="B", birthArea=None, birthDate=None, foot=None, role="DF", height=0, passportArea=None, weight=None, Id=2)],
        "name string, birthArea string, birthDate date, foot string, role string, height int, passportArea string, weight int, Id bigint",
    )
    facts = spark.createDataFrame(
        [fact_row(match_date=dt.date(2018, 1, 1), no_of_fouls=1),
         fact_row(match_date=dt.date(2018, 2, 1), label="A", no_of_fouls=2, minutes_played=0),
         fact_row(match_date=dt.date(2018, 2, 1), label="B", no_of_goals=1)],
        PLAYER_MATCH,
    )
    prof = {r["Id"]: r for r in mt.refresh_profiles(players, facts).collect()}
    rated = {r["label"]: r["rating"] for r in mt.match_ratings(facts).collect() if r["match_date"] == dt.date(2018, 2, 1)}
    assert prof[1]["rating"] == pytest.approx(rated["B"])
    assert (prof[1]["no_of_fouls"], prof[1]["no_of_matches_played"], prof[1]["pass_accuracy"]) == (3, 2, None)
    assert (prof[2]["rating"], prof[2]["pass_accuracy"], prof[2]["no_of_matches_played"]) == (0.5, 0.0, 0)


def test_seasons_split_on_first_of_july(spark):
    facts = spark.createDataFrame(
        [fact_row(match_date=dt.date(2018, 6, 30)), fact_row(match_date=dt.date(2018, 7, 1), label="x")],
        PLAYER_MATCH,
    )
    assert sorted(r["season"] for r in mt.season_ratings(facts).collect()) == [2017, 2018]


def test_best_pairs_order_and_limit(spark):
    rows = [fact_row(player_Id=p, team_Id=1) for p in range(1, 6)]
    facts = spark.createDataFrame(rows, PLAYER_MATCH)
    chem = spark.createDataFrame(
        [(a, b, 0.5 + (a * 10 + b) / 1000) for a in range(1, 6) for b in range(1, 6) if a != b],
        "player_1 bigint, player_2 bigint, chemistry double",
    )
    got = [(r["position"], r["player_1"], r["player_2"]) for r in
           ch.best_pairs_per_team(facts, chem).orderBy("position").collect()]
    assert got == [(1, 4, 5), (2, 3, 5), (3, 3, 4), (4, 2, 5), (5, 2, 4)]


def test_select_match_and_append(spark, feed):
    matches, events = feed
    facts = ev.player_match_stats(matches, events)
    one = ev.select_match(facts, "2018-03-10", "Home - Away, 10 - 2", 12).collect()
    assert [r["player_Id"] for r in one] == [12]
    assert ev.select_match(facts, "2018-03-11", "Home - Away, 10 - 2").count() == 0


def test_substitutes_have_minutes_cards_and_penalties(spark):
    # A header and events made up for the test: 12 is replaced by 13 at 67, 14 comes on without a minute.
    head = list(header(spark, 1, "Home - Away, 1 - 0", 100, 200, [11, 12], [21]))
    subs = [{"playerIn": 13, "playerOut": 12, "minute": 67}, {"playerIn": 14, "playerOut": 11, "minute": None}]
    head[6]["100"]["formation"]["substitutions"] = subs
    penalty, card = list(event(1, 1, 13, 3, [101, 1801])), event(2, 1, 12, 7, [1702])
    penalty[6] = 35
    rows = ev.full_match_stats(spark.createDataFrame([tuple(head)], MATCHES), spark.createDataFrame([tuple(penalty), card], MATCH_EVENTS))
    got = {r.player_Id: (r.minutes_played, r.is_substituted, r.yellow_card, r.red_card, r.no_of_penalties_scored) for r in rows.collect()}
    assert got == {11: (90, 0, 0, 0, 0), 12: (67, 1, 1, 0, 0), 13: (23, 1, 0, 0, 1), 21: (90, 0, 0, 0, 0)}


def test_connected_passes_need_a_teammate_next(spark):
    def at(second, i, player, team, tags=(1801,), event_id=8):
        e = list(event(i, 1, player, event_id, list(tags)))
        e[2], e[8] = team, float(second)
        return tuple(e)

    # Made-up events: 1 -> 2 -> 3, lost to 9; an inaccurate pass, then one to nobody.
    feed = [at(1, 1, 1, 10), at(2, 2, 2, 10), at(2, 2, 2, 10), at(3, 3, 3, 10), at(4, 4, 9, 20, [1802]), at(5, 5, 8, 20), at(6, 6, 0, 20)]
    passes = ev.connected_passes(spark.createDataFrame(feed, MATCH_EVENTS))
    assert sorted((r.src, r.dst) for r in passes.collect()) == [("1", "2"), ("2", "3")]


def test_team_chemistry_weighs_pairs_alike(spark):
    def match(day, *changes):
        return [(dt.date(2018, 1, day), "m", p, 10, c) for p, c in changes]

    rows = match(1, (1, 0.15), (2, 0.15)) + match(2, (1, 0.2), (2, -0.1)) + match(3, (3, 0.1), (4, 0.1))
    changes = spark.createDataFrame(rows, "match_date date, label string, player_Id bigint, team_Id bigint, change double")
    got = ch.team_chemistry_by_season(changes).first()
    assert (got.team_Id, got.season, got.pairs) == (10, 2017, 2) and got.mean_chemistry == pytest.approx(0.6)
