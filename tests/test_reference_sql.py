"""Every query with reference SQL returns the same rows as DuckDB on the same tables."""

import os

import pytest

from tessera.plans import (
    football,
    football_sql,
    links,
    links_sql,
    requests,
    requests_sql,
    sketches,
    sketches_sql,
)
from tests.compare import diff, duck, duck_rows, spark_rows

PLANS = {
    **{n: getattr(football, n) for n in football_sql.QUERIES if hasattr(football, n)},
    **{n: getattr(links, n) for n in links_sql.QUERIES},
    **{n: getattr(sketches, n) for n in sketches_sql.QUERIES},
    "match_facts_with_names": requests.match_facts_with_names,
    **{n: getattr(requests, n) for n in requests_sql.QUERIES},
}
SQL = {**football_sql.QUERIES, **links_sql.QUERIES, **sketches_sql.QUERIES, **requests_sql.QUERIES}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


# Checked against the batch table in test_streaming, where it runs on the smallest tables.
SLOW = {"incremental_player_match_stats", "stream_player_match_stats", "stream_chemistry", "stream_league_table"}


@pytest.mark.parametrize("name", sorted(set(SQL) - SLOW))
def test_query_matches_reference_sql(spark, folder, name):
    con = duck(folder)
    got = spark_rows(PLANS[name](spark, folder), 5)
    want = duck_rows(con, SQL[name], 5)
    extra, missing = diff(got, want)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])


@pytest.mark.parametrize(
    "name", ["link_adjacency", "sketch_far_start_by_country", "sketch_short_unrecognized_by_country"]
)
def test_ordered_outputs_follow_reference_order(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    got = spark_rows(PLANS[name](spark, folder), 5)
    want = duck_rows(duck(folder), SQL[name], 5)
    assert got == want
