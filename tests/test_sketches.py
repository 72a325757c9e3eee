"""Sketch records: each validity rule, weekend flags, start distances and the table queries."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tessera.operators import shapes as sh
from tessera.operators import sketches as sk
from tessera.plans import sketches as plans
from tessera.sources.text import read_lines

# Made-up sketch records for the test; 2017-03-04 is a Saturday.
BASE = {
    "word": "cat", "countrycode": "US", "timestamp": "2017-03-04 10:00:00 UTC",
    "recognized": True, "key_id": "0000000000000001", "drawing": [[[3, 9], [4, 9]]],
}


def rec(**changes):
    r = dict(BASE)
    r.update(changes)
    return json.dumps(r, ensure_ascii=False)


VALID_LINES = [
    rec(),
    rec(recognized=False, drawing=[[[6], [8]]]),
    rec(recognized=False, drawing=[[[6], [8]]], timestamp="2017-03-06 10:00:00 UTC", countrycode="DE"),
    rec(recognized=1),
    rec(drawing=[[[], []]]),
    rec(word="café au lait"),
    rec(word=""),
    rec(recognized=0.0, timestamp="2017-02-30 10:00:00"),
    rec(timestamp="junk"),
]
INVALID_LINES = [
    rec(word="cat1"),
    rec(countrycode="us"),
    rec(recognized="true"),
    rec(key_id="000000000000001"),
    rec(drawing=[]),
    rec(drawing=[[[1, 2], [1]]]),
    rec(drawing=[[[1], [1], [1]]]),
    rec(drawing=[[[1.0], [1]]]),
    rec(drawing=[[[None], [1]]]),
    rec(recognized=2),
    rec(word=None),
    rec(word=5),
    '{"word":"cat","countrycode":"US","recognized":true,"key_id":0000000000000001,"drawing":[[[1],[1]]]}',
    rec()[:40],
    rec() + rec(),
    "",
    json.dumps({k: v for k, v in BASE.items() if k != "key_id"}),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(x,) for x in VALID_LINES + INVALID_LINES], "line string")


def test_each_rule_rejects_its_own_line(lines):
    got = {r["line"]: r["valid"] for r in sk.drawing_validation(lines).collect()}
    assert all(got[x] for x in VALID_LINES)
    assert not any(got[x] for x in INVALID_LINES)


def test_recognition_counts(lines):
    row = sk.recognition_counts(lines, "cat").first()
    # recognized: base, recognized=1, empty stroke, bad date; weekend unrecognized: row 2 only
    assert (row["recognized_count"], row["weekend_unrecognized_count"]) == (4, 1)


def test_recognition_counts_without_matches_is_one_zero_row(lines):
    assert sk.recognition_counts(lines, "dog").collect()[0][:] == (0, 0)


def test_far_start_by_country(lines):
    got = [tuple(r) for r in sk.far_start_by_country(lines, "cat", 5.0).collect()]
    assert got == [("DE", 1), ("US", 1)]


def test_weekend_flags_and_bad_dates(lines):
    rows = sk.weekend_flags(lines).collect()
    flags = {(r["countrycode"], str(r["day"])): r["is_weekend"] for r in rows}
    assert flags[("US", "2017-03-04")] is True
    assert flags[("DE", "2017-03-06")] is False
    assert any(r["day"] is None and r["is_weekend"] is None for r in rows)


def test_start_distance_null_for_empty_first_stroke(lines):
    rows = sk.start_distances(lines).collect()
    assert any(r["start_distance"] is None and r["start_x"] is None for r in rows)
    assert any(r["start_distance"] == 5.0 for r in rows)


def test_stroke_quantiles_and_duplicates(lines):
    q = {r["word"]: r for r in sk.stroke_quantiles(lines).collect()}
    assert q["cat"]["median_strokes"] == 1 and q["cat"]["drawings"] == 7
    dups = {r["key_id"]: (r["lines"], r["distinct_lines"]) for r in sk.key_duplicates(lines).collect()}
    assert dups["0000000000000001"] == (len(VALID_LINES), len(VALID_LINES))


@pytest.fixture(scope="module")
def tables(spark):
    shapes = spark.createDataFrame(
        [(f"{i:016d}", "cat", c, "t") for i, c in zip(range(1, 6), ["US", "US", "DE", "DE", "FR"])]
        + [("0000000000000009", "cat", None, "t")],
        "key_id string, word string, countrycode string, timestamp string",
    )
    stats = spark.createDataFrame(
        [
            ("0000000000000001", "cat", "True", "3"),
            ("0000000000000002", "cat", " false ", "2"),
            ("0000000000000003", "cat", "FALSE", "4"),
            ("0000000000000004", "cat", "false", "1"),
            ("0000000000000009", "cat", "false", "1"),
            ("0000000000000008", "cat", "junk", "NA"),
        ],
        "key_id string, word string, recognized string, Total_Strokes string",
    )
    return shapes, stats


def test_mean_strokes(tables):
    _, stats = tables
    got = [(r["recognized"], round(r["mean_strokes"], 5)) for r in sh.mean_strokes(stats, "cat").collect()]
    assert got == [(True, 3.0), (False, 2.0)]


def test_short_unrecognized_by_country(tables):
    shapes, stats = tables
    got = [tuple(r) for r in sh.short_unrecognized_by_country(shapes, stats, "cat", 4).collect()]
    assert got == [(None, 1), ("DE", 1), ("US", 1)]
    assert sh.short_unrecognized_by_country(shapes, stats, "cat", 1).count() == 0


def test_join_keeps_shapes_without_stats(tables):
    shapes, stats = tables
    rows = sh.join_shapes(shapes, stats).collect()
    assert len(rows) == 6
    assert [r for r in rows if r["key_id"] == "0000000000000005"][0]["recognized"] is None


def test_text_layouts(spark, lines, tables, scratch):
    from tessera.sources.text import (
        mean_lines, pair_count_lines, read_lines, write_country_counts, write_lines,
    )
    shapes, stats = tables
    write_lines(pair_count_lines(sk.recognition_counts(lines, "cat")), f"{scratch}/a")
    assert [r["line"] for r in read_lines(spark, f"{scratch}/a").collect()] == ["4", "1"]
    write_country_counts(sh.short_unrecognized_by_country(shapes, stats, "cat", 1), f"{scratch}/b", empty_as_zero=True)
    assert [r["line"] for r in read_lines(spark, f"{scratch}/b").collect()] == ["0"]
    write_country_counts(sk.far_start_by_country(lines, "cat", 5.0), f"{scratch}/c")
    assert sorted(r["line"] for r in read_lines(spark, f"{scratch}/c").collect()) == ["DE,1", "US,1"]
    assert [r["value"] for r in mean_lines(sh.mean_strokes(stats, "cat")).collect()] == ["3.00000", "2.00000"]


def test_csv_reader_keeps_text_and_casts_by_name(spark, scratch):
    from tessera.sources.text import read_csv_table
    with open(f"{scratch}/s.csv", "w") as f:
        f.write("Total_Strokes,key_id,recognized\n3,0001,True\nNA,0002,junk\n")
    as_text = read_csv_table(spark, f"{scratch}/s.csv").collect()
    assert as_text[0]["key_id"] == "0001"
    typed = read_csv_table(spark, f"{scratch}/s.csv", "key_id string, Total_Strokes bigint").collect()
    assert [tuple(r) for r in typed] == [("0001", 3), ("0002", None)]


def test_approximate_queries_against_exact_counts(spark, data_root):
    import os
    from collections import defaultdict

    from tessera.plans import sketches as plans

    folder = os.path.join(data_root, "sf0.01")
    valid = sk.valid_drawings(plans.parsed_drawings(spark, folder)).select(
        "word", "countrycode", "key_id", F.size("drawing").alias("n")
    ).collect()
    keys, strokes = defaultdict(set), defaultdict(list)
    for r in valid:
        keys[r["countrycode"]].add(r["key_id"])
        strokes[r["word"]].append(r["n"])
    est = {r["countrycode"]: r["distinct_keys"] for r in plans.approx_distinct_keys_by_country(spark, folder).collect()}
    assert set(est) == set(keys)
    assert all(abs(est[c] - len(k)) <= 0.05 * len(k) for c, k in keys.items())
    for r in plans.drawing_stroke_quantiles(spark, folder).collect():
        xs = strokes[r["word"]]
        assert r["drawings"] == len(xs)
        for q, f in ((r["median_strokes"], 0.5), (r["p90_strokes"], 0.9)):
            assert q in xs
            assert sum(x < q for x in xs) / len(xs) <= f + 0.01
            assert sum(x <= q for x in xs) / len(xs) >= f - 0.01


def test_whole_numbers_of_any_size_are_valid(spark):
    wide, wider = 99999999999999999999, int("9" * 45)
    lines = [rec(drawing=[[[1, wide], [3, 4]]]), rec(drawing=[[[wider], [-3]]]), rec(drawing=[[[1, wide], [3]]]),
             rec(drawing=[[[1, 2.0], [3, 4]]]), rec(drawing=[[[wide, "2"], [3, 4]]]), rec(drawing=[[[1e50], [3]]])]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r.line: r.valid for r in sk.drawing_validation(df).collect()} == dict(zip(lines, [True, True, False, False, False, False]))
    assert sk.recognition_counts(df, "cat").first().recognized_count == 2
    assert [r.start_x for r in sk.start_distances(df).orderBy("start_y").collect()] == [None, 1]


def plain_load(line):
    """The record of a line in plain Python, or None where a rule is broken."""
    try:
        r = json.loads(line)
        number = not isinstance(r["recognized"], str) and r["recognized"] in (0, 1)
        shaped = len(r["drawing"]) > 0 and all(
            len(s) == 2 and len(s[0]) == len(s[1]) and all(type(v) is int for axis in s for v in axis) for s in r["drawing"])
        ok = (shaped and number and all(c.isalpha() or c.isspace() for c in r["word"])
              and len(r["countrycode"]) == 2 and all("A" <= c <= "Z" for c in r["countrycode"])
              and len(r["key_id"]) == 16 and all(c in "0123456789" for c in r["key_id"])
              and all(abs(v) < 2**63 for s in r["drawing"] for axis in s for v in axis))
    except (ValueError, KeyError, TypeError):
        return None
    if not ok:
        return None
    try:
        day = dt.date.fromisoformat(r["timestamp"][:10])
    except (KeyError, TypeError, ValueError):
        day = None
    return (r["key_id"], r["word"], r["countrycode"], bool(r["recognized"]), day, r["drawing"])


def test_loaded_and_set_aside_lines_add_up(spark, data_root, scratch):
    table = [r.line for r in spark.read.parquet(f"{data_root}/sf0.01/drawings.parquet").collect()]
    lines = [*table, rec(drawing=[[[2**63], [0]]]), rec(timestamp=5), rec(timestamp="2017-02-30"), "", "[]", rec(word="1", countrycode="us")]
    with open(f"{scratch}/lines.ndjson", "w") as f:
        f.write("\n".join(lines) + "\n")
    for name, source in (("table", spark.createDataFrame([(x,) for x in lines], "line string")), ("files", read_lines(spark, f"{scratch}/lines.ndjson"))):
        done = plans.write_drawings(source, f"{scratch}/{name}")
        drawings = [tuple(r) for r in done.drawings(spark).collect()]
        aside = {r.line: r.reasons for r in done.quarantine(spark).collect()}
        assert (done.loaded, done.set_aside) == (len(drawings), done.quarantine(spark).count())
        assert sorted(map(str, drawings)) == sorted(str(x) for x in map(plain_load, lines) if x)
        assert set(aside) == {x for x in lines if plain_load(x) is None} and done.loaded + done.set_aside == len(lines)
        assert aside[rec(drawing=[[[2**63], [0]]])] == ["coordinate beyond 64 bits"]
        assert aside[rec(word="1", countrycode="us")] == ["word", "countrycode"] and "not one JSON object" in aside[""]
    nothing = plans.write_drawings(source.limit(0), f"{scratch}/nothing")
    assert nothing.drawings(spark).count() == 0 and (nothing.loaded, nothing.set_aside) == (0, 0)
