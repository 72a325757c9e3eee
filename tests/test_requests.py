"""Request files: parsing, routing, squads, chances and one answer per request."""

import json
import os

import pytest

from tessera.operators.football import requests as rq
from tessera.plans import requests as plans

# Made-up request bodies for the test.
SQUAD_ROLES = ["GK", "DF", "DF", "DF", "DF", "MD", "MD", "MD", "MD", "FW", "FW"]


def squad(prefix, name):
    body = {"name": name}
    body.update({f"player{i + 1}": f"{prefix}{i + 1}" for i in range(11)})
    return body


def pred_body(t1, t2, date="2019-05-01"):
    text = json.dumps({"req_type": 1, "date": date, "team1": t1, "team2": t2}, indent=1)
    return text.replace('"\n }', '",\n }')  # trailing commas, as request files carry them


BODIES = {
    "pred": pred_body(squad("A", "Team A"), squad("B", "Team B")),
    "player": '{\n "req_type": 2,\n "name": "A  1",\n}',
    "match": '{"date": "2018-03-10", "label": "Home - Away, 1 - 0"}',
    "three": '{"req_type": 3}',
    "text_type": '{"req_type": "1"}',
    "float_type": '{"req_type": 1.0}',
    "truncated": '{"req_type": 2, "name": "A',
    "empty": "",
    "array": "[1, 2]",
    "comma_in_string": '{"req_type": 2, "name": "x, }"}',
}


@pytest.fixture(scope="module")
def routed(spark):
    rows = [(k, v) for k, v in BODIES.items()] + [("pred", BODIES["pred"])]
    return rq.route_requests(rq.parse_requests(spark.createDataFrame(rows, "request_id string, body string")))


def test_routing_kinds(routed):
    kinds = {r["request_id"]: r["kind"] for r in routed.collect()}
    assert kinds == {
        "pred": "prediction", "player": "player", "match": "match", "three": "unsupported",
        "text_type": "unsupported", "float_type": "unsupported", "truncated": "malformed",
        "empty": "malformed", "array": "malformed", "comma_in_string": "player",
    }


def test_parsed_fields_keep_text_exactly(routed):
    r = {x["request_id"]: x for x in routed.collect()}
    assert r["pred"]["team1"]["player3"] == "A3" and r["pred"]["team1"]["name"] == "Team A"
    assert r["player"]["name"] == "A  1"
    assert r["comma_in_string"]["name"] == "x, }"
    assert r["truncated"]["req_type"] is None and r["truncated"]["parsed"] is False


@pytest.fixture(scope="module")
def players(spark):
    rows = []
    for prefix, base in (("A", 100), ("B", 200)):
        for i, role in enumerate(SQUAD_ROLES):
            rows.append((f"{prefix}{i + 1}", role, base + i))
    rows.append(("A1", "FW", 999))  # a namesake with a higher id
    return spark.createDataFrame(rows, "name string, role string, Id bigint")


def test_squads_and_namesakes(routed, players):
    v = {(r["request_id"], r["side"]): r for r in rq.squad_validation(routed, players).collect()}
    assert v[("pred", 1)]["valid"] and v[("pred", 1)]["gk"] == 1 and v[("pred", 1)]["df"] == 4
    names = {r["name"]: r for r in rq.resolve_player_names(routed, players).collect()}
    assert names["A1"]["namesakes"] == 2 and names["A1"]["Id"] == 100 and names["A1"]["role"] == "GK"
    assert names["A  1"]["Id"] is None and names["A  1"]["namesakes"] == 0


def test_win_chances_worked_example(spark, routed, players):
    eff = spark.createDataFrame(
        [(100 + i, "2019-05-01", 0.8) for i in range(11)] + [(200 + i, "2019-05-01", 0.5) for i in range(11)],
        "Id bigint, date string, effective_rating double",
    )
    chem = spark.createDataFrame([], "player_1 bigint, player_2 bigint, chemistry double")
    strength = rq.team_strength(routed, players, chem, eff)
    s = {r["side"]: r["strength"] for r in strength.collect()}
    assert s[1] == pytest.approx(0.4) and s[2] == pytest.approx(0.25)
    out = rq.win_chances(routed, players, strength).first()
    assert (out["status"], out["team1_winning_chance"], out["team2_winning_chance"]) == ("ok", 57, 43)


def test_invalid_squad_still_gets_chances(spark, players):
    t1 = squad("A", "Team A")
    t1["player1"] = "A2"  # no goalkeeper
    routed = rq.route_requests(rq.parse_requests(
        spark.createDataFrame([("p", pred_body(t1, squad("B", "Team B")))], "request_id string, body string")))
    eff = spark.createDataFrame([(100 + i, "2019-05-01", 0.8) for i in range(11)] + [(200 + i, "2019-05-01", 0.8) for i in range(11)],
                                "Id bigint, date string, effective_rating double")
    chem = spark.createDataFrame([], "player_1 bigint, player_2 bigint, chemistry double")
    out = rq.win_chances(routed, players, rq.team_strength(routed, players, chem, eff)).first()
    assert out["status"] == "invalid_squad"
    assert out["team1_winning_chance"] + out["team2_winning_chance"] == 100
    assert out["team1_winning_chance"] < 50


def test_every_request_gets_one_answer(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    ans = plans.answer_requests(spark, folder).collect()
    raw = spark.read.parquet(os.path.join(folder, "requests.parquet")).select("request_id").distinct().count()
    assert len(ans) == raw == len({r["request_id"] for r in ans})
    assert all(r["status"] is not None for r in ans)
    assert {r["status"] for r in ans} <= {"ok", "not_found", "invalid_squad", "malformed", "unsupported"}


def test_chances_sum_to_hundred(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    for r in plans.win_prediction_responses(spark, folder).collect():
        if r["status"] != "not_found":
            assert r["team1_winning_chance"] + r["team2_winning_chance"] == 100


def test_match_reports_lists_are_sorted_and_never_null(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    for r in plans.match_report_responses(spark, folder).collect():
        if r["status"] == "ok":
            for c in ("goals", "own_goals", "yellow_cards", "red_cards"):
                assert r[c] is not None
            assert r["goals"] == sorted(r["goals"], key=lambda g: (g["name"] or "", g["team"] or "", g["number_of_goals"]))


def test_strength_and_chances_against_python(spark, data_root):
    """Team strength and chances recomputed in plain Python from the same inputs."""
    import math

    from tessera.plans import football

    folder = os.path.join(data_root, "sf0.01")
    routed = plans.routed(spark, folder)
    preds = [r for r in routed.collect() if r["kind"] == "prediction"]
    players = spark.read.parquet(os.path.join(folder, "players.parquet")).collect()
    by_name = {}
    for p in sorted(players, key=lambda p: p["Id"]):
        by_name.setdefault(p["name"], p)
    chem = {(r["player_1"], r["player_2"]): r["chemistry"] for r in football.chemistry(spark, folder).collect()}
    eff = {(r["Id"], r["date"]): r["effective_rating"] for r in
           plans.ratings_at_request_dates(spark, folder, routed).collect()}
    got = {r["request_id"]: r for r in plans.win_prediction_responses(spark, folder).collect()}
    for req in preds:
        sides = []
        for team in (req["team1"], req["team2"]):
            members = [(k, v) for k, v in (team or {}).items() if k != "name"]
            sides.append(members)
        resolved = [[(k, by_name.get(v)) for k, v in m] for m in sides]
        if any(p is None for m in resolved for _, p in m):
            assert got[req["request_id"]]["status"] == "not_found"
            continue
        strengths, valid = [], []
        for m in resolved:
            roles = [p["role"] for _, p in m]
            ok = roles.count("GK") == 1 and roles.count("DF") >= 3 and roles.count("MD") >= 2 and roles.count("FW") >= 1
            total = 0.0
            for k, p in m:
                c = sum(chem.get((p["Id"], q["Id"]), 0.5) for k2, q in m if k2 != k)
                total += c / 10 * (eff.get((p["Id"], req["date"])) or 0.0)
            strengths.append(total / 11 if ok else 0.0)
            valid.append(ok)
        chance = math.trunc(round(50 + 50 * (strengths[0] - strengths[1]), 9))
        out = got[req["request_id"]]
        assert out["status"] == ("ok" if all(valid) else "invalid_squad")
        assert abs(out["team1_winning_chance"] - chance) <= 0 and out["team2_winning_chance"] == 100 - chance


def test_request_files_are_read_whole(spark, scratch):
    from tessera.sources.text import read_request_files

    for name, body in (("a.json", BODIES["pred"]), ("b.json", BODIES["player"])):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(body)
    got = {r["request_id"]: r["body"] for r in read_request_files(spark, scratch).collect()}
    assert got == {"a.json": BODIES["pred"], "b.json": BODIES["player"]}
    os.makedirs(os.path.join(scratch, "late +1"))
    with open(os.path.join(scratch, "late +1", "a.json"), "w") as f:
        f.write("{}")
    assert {r["request_id"] for r in read_request_files(spark, scratch).collect()} == {"a.json", "b.json", "late +1/a.json"}
    os.remove(os.path.join(scratch, "late +1", "a.json"))
    kinds = {r["request_id"]: r["kind"] for r in
             rq.route_requests(rq.parse_requests(read_request_files(spark, scratch))).collect()}
    assert kinds == {"a.json": "prediction", "b.json": "player"}


def test_a_very_long_text_is_parsed_like_others(spark):
    body = '{"req_type": 2, "name": "' + "x\\\\" * 100_000 + '",}'
    rows = spark.createDataFrame([("long", body), ("short", '{"req_type": 2, "name": "a",}')], "request_id string, body string")
    assert {r.request_id: r.kind for r in rq.route_requests(rq.parse_requests(rows)).collect()} == {"long": "player", "short": "player"}


def test_written_answers_hold_the_results(spark, data_root):
    from tessera.plans.requests import answer
    from tessera.sources.tables import read_table

    folder = os.path.join(data_root, "sf0.001")
    rows = answer(spark, folder, read_table(spark, folder, "requests")).collect()
    result = {"prediction": "prediction", "player": "player_report", "match": "match_report"}
    for r in rows:
        given = [c for c in result.values() if r[c] is not None]
        assert given == ([result[r.kind]] if r.status == "ok" else [])


def test_complete_results_agree_with_the_single_answers(spark, data_root, scratch):
    from tessera.operators.football import events as ev
    from tessera.plans import requests as plans
    from tessera.plans.common import load
    from tessera.sources.text import read_request_files

    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root, name)
        rows = {r.request_id: r.asDict(recursive=True) for r in plans.request_results(spark, folder).collect()}
        status = {r.request_id: (r.kind, r.status) for r in plans.answer_requests(spark, folder).collect()}
        assert {k: (r["kind"], r["status"]) for k, r in rows.items()} == status
        asked = {r.request_id: r for r in plans.routed(spark, folder).collect()}
        names = {r.Id: r.name for r in load(spark, folder, "players").collect()}
        cards = {"yellow": {}, "red": {}}
        for r in ev.full_match_stats(load(spark, folder, "matches"), load(spark, folder, "match_events")).collect():
            for c in cards:
                if r[f"{c}_card"] and r.player_Id in names:
                    cards[c].setdefault((str(r.match_date), r.label), []).append(names[r.player_Id])
        own = {"prediction": plans.win_prediction_responses, "player": plans.player_report_responses, "match": plans.match_report_responses}
        single = {r.request_id: r.asDict(recursive=True) for job in own.values() for r in job(spark, folder).collect()}
        for key, row in rows.items():
            given = {k: v for k, v in row.items() if v is not None and k not in ("request_id", "kind", "status")}
            if row["status"] not in ("ok", "invalid_squad"):
                assert given == {}
                continue
            want = {k: v for k, v in single[key].items() if v is not None and k not in ("request_id", "status")}
            if row["kind"] == "player":
                want = {f"player_{k}" if k in ("fouls", "goals", "own_goals") else k: v for k, v in want.items()}
            if row["kind"] == "match":
                for c in cards:
                    want[f"{c}_cards"] = sorted(cards[c].get((asked[key].date, asked[key].label), []))
            assert given == want
    for i, row in enumerate(load(spark, folder, "requests").dropDuplicates(["request_id"]).collect()):
        os.makedirs(f"{scratch}/{i % 3}", exist_ok=True)
        with open(f"{scratch}/{i % 3}/{i}.json", "w") as f:
            f.write(row.body)
    files = plans.results(spark, folder, read_request_files(spark, scratch))
    assert sorted((r.kind, r.status) for r in files.collect()) == sorted(status.values())


def test_requests_are_answered_without_any_players(spark, data_root, scratch):
    import shutil

    from tessera.plans import football
    from tessera.plans import requests as plans

    folder = os.path.join(data_root, "sf0.001")
    for name in ("teams", "matches", "match_events", "prior_chemistry", "requests"):
        shutil.copyfile(f"{folder}/{name}.parquet", f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{folder}/players.parquet").limit(0).write.parquet(f"{scratch}/players.parquet")
    assert plans.request_results(spark, scratch).count() == plans.request_routing(spark, scratch).count() > 0
    assert football.player_rating_clusters(spark, scratch).count() == football.effective_ratings(spark, scratch).count() == 0
