"""Expected goals against a direct minimisation, and elevens against every exchange of two players."""

import os
from itertools import combinations

import numpy as np
import pytest

from tessera.operators.football import selection, shots
from tessera.plans import football
from tessera.plans.common import load


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_expected_goals_minimise_the_stated_loss(spark, data_root, name):
    folder = os.path.join(data_root, name)
    first = {}
    for r in load(spark, folder, "match_events").collect():
        if r.id not in first or r.received_at < first[r.id].received_at:
            first[r.id] = r
    players, rows, goals = [], [], []
    for r in first.values():
        if r.eventId == 10 and r.positions and r.positions[0] and None not in (r.positions[0].x, r.positions[0].y):
            x, y = 1.05 * (100 - r.positions[0].x), 0.68 * (r.positions[0].y - 50)
            to = [np.array([-x, post - y]) for post in (-3.66, 3.66)]
            size = np.linalg.norm(to[0]) * np.linalg.norm(to[1])
            rows.append([1, np.hypot(x, y) / 10, np.arccos(np.clip(to[0] @ to[1] / size, -1, 1))])
            goals.append({1801, 101} <= {t.id for t in r.tags or [] if t})
            players.append(r.playerId)
    x, y, w = np.array(rows), np.array(goals, float), np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag([0, 1, 1]), x.T @ (p - y) + [0, w[1], w[2]])
    p = 1 / (1 + np.exp(-x @ w))
    want = {k: sum(v for v, q in zip(p, players, strict=True) if q == k) for k in set(players)}
    got = football.expected_goals(spark, folder).collect()
    assert {r.player_Id: r.expected_goals for r in got} == pytest.approx(want, abs=1e-5)
    assert sum(r.shots for r in got) == len(y) and sum(r.goals for r in got) == y.sum()


def test_only_misses_or_no_shots(spark):
    rows = spark.createDataFrame([(1, 1.0, 0.5, False), (1, 2.0, 0.1, False)], "player_Id long, distance double, angle double, goal boolean")
    assert [tuple(r) for r in shots.expected_goals(rows).collect()] == [(1, 2, 0, 0.0)]
    assert [r.chance for r in shots.with_chances(rows.selectExpr("player_Id", "distance", "angle", "true as goal")).collect()] == [1, 1]
    assert shots.expected_goals(rows.limit(0)).count() == 0


def strength(eleven, ratings, chemistry):
    return sum(sum(chemistry[p, q] for q in eleven if q != p) / 10 * ratings[p] for p in eleven) / 11


def is_valid(roles):
    count = list(roles).count
    return count("GK") == 1 and count("DF") >= 3 and count("MD") >= 2 and count("FW") >= 1


def assert_no_better_exchange(eleven, value, roles, ratings, chemistry):
    assert len(set(eleven)) == 11 and is_valid(roles[eleven])
    assert value == pytest.approx(strength(eleven, ratings, chemistry), abs=1e-9)
    for kept in combinations(eleven, 9):
        for new in combinations(set(range(len(roles))) - set(kept), 2):
            if is_valid(roles[[*kept, *new]]):
                assert strength([*kept, *new], ratings, chemistry) <= value + 1e-9


def test_no_exchange_of_two_makes_an_eleven_stronger():
    rng = np.random.default_rng(3)
    roles = np.array(["GK", "GK", "DF", "DF", "DF", "DF", "MD", "MD", "MD", "FW", "FW", "FW", "XX", "MD"])
    for _ in range(3):
        ratings, chemistry = rng.random(14), rng.random((14, 14))
        assert_no_better_exchange(*selection.strongest_eleven(roles, ratings, chemistry), roles, ratings, chemistry)
    assert selection.strongest_eleven(roles[2:], ratings[2:], chemistry[2:, 2:]) is None
    assert selection.strongest_eleven(roles[1:11], ratings[1:11], chemistry[1:11, 1:11]) is None


def test_lineups_of_all_teams(spark, data_root):
    folder = os.path.join(data_root, "odd")
    role = {r.Id: r.role for r in load(spark, folder, "players").collect()}
    rating = {r.Id: r.rating for r in football.profiles(spark, folder).collect()}
    chemistry = {(r.player_1, r.player_2): r.chemistry for r in football.chemistry(spark, folder).collect()}
    squads = {}
    for r in football.match_lineups(spark, folder).collect():
        if r.player_Id in role:
            squads.setdefault(r.team_Id, set()).add(r.player_Id)
    got = {r.team_Id: r for r in football.strongest_lineups(spark, folder).collect()}
    assert got and set(got) <= set(squads)
    for team, r in got.items():
        assert r.players == sorted(set(r.players)) and len(r.players) == 11 and set(r.players) <= squads[team]
        assert is_valid([role[p] for p in r.players])
        pairs = {(p, q): chemistry.get((p, q), 0.5) for p in r.players for q in r.players}
        assert r.strength == pytest.approx(strength(r.players, rating, pairs), abs=1e-9)
