"""Forecasts, possession and on-pitch goals equal plain-Python replays of the same matches."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators.football import events as ev
from tessera.operators.football import forecasts as fc
from tessera.operators.football import possession as ps
from tessera.plans import football
from tessera.plans.common import load


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def headers(spark, folder):
    return list({r.wyId: r for r in load(spark, folder, "matches").collect()}.values())


def first_events(spark, folder):
    first = {}
    for r in load(spark, folder, "match_events").collect():
        if r.id not in first or r.received_at < first[r.id].received_at:
            first[r.id] = r
    return list(first.values())


def tags_of(event):
    return {t.id for t in event.tags or [] if t is not None}


def is_goal(event):
    tags = tags_of(event)
    return (event.eventId == 10 and {1801, 101} <= tags) or (event.eventId == 3 and 101 in tags and not tags & {1801, 1802})


def test_forecasts_equal_a_replay_by_day(spark, folder):
    lineups = defaultdict(list)
    for r in football.match_lineups(spark, folder).collect():
        lineups[r.matchId, r.team_Id].append(r.player_Id)
    rated, gained = defaultdict(list), defaultdict(list)
    for r in football.player_match_ratings(spark, folder).collect():
        rated[r.player_Id].append((r.match_date, r.label, r.rating))
    for r in football.chemistry_deltas(spark, folder).collect():
        gained[r.player_1, r.player_2].append((r.match_date, r.delta))
    prior = {(r.player_1, r.player_2): r.chemistry for r in load(spark, folder, "prior_chemistry").collect()}
    dates = {r.matchId: r.match_date for r in football.match_lineups(spark, folder).collect()}

    def strength(match, team):
        total, day = 0, dates[match]
        for p in lineups[match, team]:
            before = [x for x in rated[p] if x[0] < day]
            rating = max(before)[2] if before else 0.5
            chemistry = sum(prior.get((p, o), 0.5) + sum(d for when, d in gained[min(p, o), max(p, o)] if when < day)
                            for o in lineups[match, team] if o != p)
            total += chemistry / 10 * rating
        return total / 11

    want = {}
    for h in headers(spark, folder):
        sides = [[e for e in h.teamsData.values() if e.side == s] for s in ("home", "away")]
        if [len(s) for s in sides] == [1, 1]:
            (home,), (away,) = sides
            outcome = None if None in (home.score, away.score) else ["draw", "home", "away"][(home.score > away.score) - (home.score < away.score)]
            want[h.wyId] = (home.teamId, away.teamId, pytest.approx(50 + 50 * (strength(h.wyId, home.teamId) - strength(h.wyId, away.teamId))), outcome)
    got = football.match_forecast_backtest(spark, folder)
    assert {r.matchId: tuple(r)[2:] for r in got.collect()} == want
    decided = [(c, o) for _, _, c, o in want.values() if o in ("home", "away") and c != 50]
    assert tuple(fc.forecast_accuracy(got).first()) == (len(decided), sum((c.expected > 50) == (o == "home") for c, o in decided))


def test_later_matches_change_no_forecast(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    matches, facts = load(spark, folder, "matches"), football.facts(spark, folder)
    deltas, prior = football.chemistry_deltas(spark, folder), load(spark, folder, "prior_chemistry")
    days = sorted({r.match_date for r in facts.select("match_date").distinct().collect()})
    cut = days[len(days) // 2]
    early = lambda df: df.where(F.col("match_date") <= F.lit(cut))
    told = fc.forecasts(matches.where(ev.match_date() <= F.lit(cut)), early(facts), early(deltas), prior)
    whole = {r.matchId: r.home_chance for r in early(football.match_forecast_backtest(spark, folder)).collect()}
    assert {r.matchId: r.home_chance for r in told.collect()} == pytest.approx(whole) and len(whole) > 2


def test_possession_chains_equal_a_replay(spark, folder):
    periods = defaultdict(list)
    for e in first_events(spark, folder):
        if e.eventId != 1:
            periods[e.matchId, e.matchPeriod].append(e)
    want = []
    for key, events in periods.items():
        events.sort(key=lambda e: (e.eventSec, e.id))
        chains, current = [], []
        for i, e in enumerate(events):
            following = events[i + 1] if i + 1 < len(events) else None
            if e.eventId == 5:
                continue
            current.append(e)
            if is_goal(e) or following is None or following.eventId == 5 or following.teamId != e.teamId:
                end = ("goal" if is_goal(e) else "shot" if e.eventId == 10 else "period_end" if following is None
                       else "stoppage" if following.eventId == 5 else "lost")
                chains.append((e.teamId, len(current), sum(x.eventId == 8 for x in current), current[0].eventSec, e.eventSec, end))
                current = []
        want += [(*key, i, *c) for i, c in enumerate(chains, 1)]
    assert sorted(tuple(r) for r in football.possession_chains(spark, folder).collect()) == sorted(want)


def test_on_pitch_goals_equal_a_replay(spark, folder):
    goals = defaultdict(list)
    for e in first_events(spark, folder):
        if is_goal(e) or e.eventId == 102:
            minute = int(e.eventSec // 60)
            minute = {"1H": min(minute, 44), "2H": minute + 45}.get(e.matchPeriod)
            if minute is not None:
                goals[e.matchId].append((minute, e.teamId, e.eventId == 102))
    want = defaultdict(lambda: [set(), 0, 0, 0])
    for h in headers(spark, folder):
        for team in h.teamsData.values():
            starters = [p.playerId for p in team.formation.lineup or [] if p.playerId is not None]
            subs = [s for s in team.formation.substitutions or [] if s is not None and s.minute is not None]
            came = {s.playerIn for s in subs if s.playerIn is not None}
            for p in {*starters, *came}:
                entered = 0 if p in starters else min(s.minute for s in subs if s.playerIn == p)
                left = min((s.minute for s in subs if s.playerOut == p), default=None)
                row = want[p, team.teamId]
                row[0].add(h.wyId)
                row[1] += max((90 if left is None else left) - entered, 0)
                for minute, scorer, own in goals[h.wyId]:
                    if entered <= minute and (left is None or minute < left):
                        row[2 if (scorer == team.teamId) != own else 3] += 1
    got = {(r.player_Id, r.team_Id): tuple(r)[2:] for r in football.on_pitch_goal_difference(spark, folder).collect()}
    assert got == {k: (len(m), n, f, a, f - a) for k, (m, n, f, a) in want.items()}


def test_players_and_goals_do_not_meet_by_match_alone(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    joined = ps.on_pitch_goal_difference(load(spark, folder, "matches"), load(spark, folder, "match_events"))
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert any("Join Inner" in line and "bucket" in line and "minute" in line for line in plan.splitlines())
