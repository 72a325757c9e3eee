"""Request parsing against Python's json module on generated bodies with trailing commas.

Every body here is generated for the test.
"""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators.football import requests as rq


def without_trailing_commas(text: str) -> str:
    """Drop commas followed only by white space and a closing brace or bracket, outside strings."""
    out, i, in_str = [], 0, False
    while i < len(text):
        c = text[i]
        if in_str:
            out.append(c)
            if c == "\\":
                out.append(text[i + 1])
                i += 1
            elif c == '"':
                in_str = False
        elif c == '"':
            in_str = True
            out.append(c)
        elif c == ",":
            j = i + 1
            while j < len(text) and text[j] in " \t\r\n":
                j += 1
            if j >= len(text) or text[j] not in "}]":
                out.append(c)
        else:
            out.append(c)
        i += 1
    return "".join(out)


names = st.text(alphabet='ab ,}]"\\é', max_size=6)
team = st.dictionaries(st.sampled_from(["name", "player1", "player2"]), st.one_of(names, st.integers(0, 9)), max_size=3)
body_dicts = st.fixed_dictionaries(
    {},
    optional={
        "req_type": st.one_of(st.integers(0, 3), st.just(1.5), st.just("1"), st.none()),
        "name": st.one_of(names, st.integers(0, 5)),
        "date": st.sampled_from(["2019-05-01", "x"]),
        "team1": team,
    },
)


def render(d: dict, trailing: bool) -> str:
    text = json.dumps(d, indent=1, ensure_ascii=False)
    return text.replace("\n}", ",\n}") if trailing and d else text


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(body_dicts, st.booleans()), min_size=5, max_size=20))
def test_parsing_matches_python(spark, items):
    bodies = [render(d, t) for d, t in items] + ['{"a": 1', "", "[1,]"]
    df = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "request_id string, body string")
    got = {r["request_id"]: r for r in rq.parse_requests(df).collect()}
    for i, b in enumerate(bodies):
        r = got[str(i)]
        try:
            obj = json.loads(without_trailing_commas(b))
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            assert r["parsed"] is False, b
            continue
        assert r["parsed"] is True, b
        rt = obj.get("req_type")
        assert r["req_type"] == (rt if type(rt) is int else None), b
        name = obj.get("name")
        assert r["name"] == (name if isinstance(name, str) else None), b
        t = obj.get("team1")
        want = {k: (v if isinstance(v, str) else None) for k, v in t.items()} if isinstance(t, dict) else None
        assert r["team1"] == want, b
