"""The command-line runner lists the queries and runs one."""

import os

from tessera.__main__ import available, main


def test_lists_queries_not_helpers():
    names = set(available())
    assert {"player_match_stats", "pagerank_converged", "answer_requests", "drawing_validation"} <= names
    assert not names & {"facts", "load", "materialize", "edges", "routed"}


def test_runs_a_query(spark, data_root, scratch):
    out = os.path.join(scratch, "results")
    assert main(["run", "league_table", os.path.join(data_root, "sf0.001"), out, "--format", "json"]) == 0
    assert spark.read.json(out).count() > 0
