"""Link graph: parsing, degrees, rank rounds on worked graphs, convergence, resume, top-k."""

import os

import numpy as np
import pytest

from tessera.operators import link_blocks as lb
from tessera.operators import links as lk
from tessera.operators import rank_iteration as ri
from tessera.plans import links as plans
from tessera.session import new_run_dir
from tessera.sources.text import adjacency_lines, rank_lines, read_ranks, write_ranks

# Small made-up graphs.
SAMPLE = ["1\t2", "1\t3", "1\t4", "2\t3", "2\t4", "3\t1", "4\t1", "4\t3"]
# Parallel edge, self-loop, a sink (10) and a node without inlinks (3).
AWKWARD = ["1\t2", "1\t2", "1\t10", "2\t2", "2\t10", "3\t1"]


def edges_of(spark, lines):
    return lk.parse_links(spark.createDataFrame([(x,) for x in lines], "line string"))


def ranks_dict(df):
    return {r["node"]: round(r["rank"], 5) for r in df.collect()}


def test_parsing_rules(spark):
    raw = ["  7\t8 \r", "", "solo", "# note\twith tab", "a\tb c\textra", "\t\t", "x\ty"]
    got = [tuple(r) for r in edges_of(spark, raw).collect()]
    assert got == [("7", "8"), ("# note", "with tab"), ("a", "b c"), ("x", "y")]


def test_adjacency_sorted_as_text(spark):
    adj = {r["src"]: r["dsts"] for r in lk.adjacency(edges_of(spark, AWKWARD)).collect()}
    assert adj["1"] == ["10", "2", "2"]
    assert "10" not in adj
    line = adjacency_lines(lk.adjacency(edges_of(spark, AWKWARD))).first()["value"]
    assert line == "1\t['10', '2', '2']"


def test_one_round_on_awkward_graph(spark):
    e = edges_of(spark, AWKWARD)
    step = lk.rank_step(lk.edge_shares(e), lk.destination_nodes(e), lk.initial_ranks(e))
    assert ranks_dict(step) == {"1": 1.0, "10": 0.85833, "2": 1.14167, "3": 0.15}


def test_degrees_and_dangling(spark):
    e = edges_of(spark, AWKWARD)
    deg = {r["node"]: tuple(r)[1:] for r in lk.node_degrees(e).collect()}
    assert deg["2"] == (2, 3, 2, 2)
    assert deg["10"] == (0, 2, 0, 2)
    assert [tuple(r) for r in lk.dangling_nodes(e).collect()] == [("10", 2)]
    assert [r["node"] for r in lk.nodes_without_inlinks(e).collect()] == ["3"]
    contrib = {(r["src"], r["dst"]): (r["edges"], r["contribution"]) for r in
               lk.rank_contributions(e, lk.initial_ranks(e)).collect()}
    assert contrib[("1", "2")] == (2, pytest.approx(2 / 3))


def test_fixed_rounds_on_sample_graph(spark):
    e = edges_of(spark, SAMPLE)
    got = ranks_dict(ri.fixed_rounds(spark, e, new_run_dir(spark, "t-fixed"), 3))
    want = {"1": 1.40092, "2": 0.60493, "3": 1.15389, "4": 0.84027}
    assert all(abs(got[k] - v) <= 3e-5 for k, v in want.items())


@pytest.mark.parametrize("tol,rounds", [(0.9, 1), (0.05, 5), (0.0001, 13)])
def test_converges_where_expected(spark, tol, rounds):
    run = ri.pagerank(spark, edges_of(spark, SAMPLE), new_run_dir(spark, "t-conv"), tol=tol)
    assert run.converged and run.rounds == rounds


def brute_force_pagerank(edges, tol=0.9, max_iter=100):
    """Plain Python rank rounds, for comparison."""
    out = {}
    for s, d in edges:
        out.setdefault(s, []).append(d)
    ranks = {s: 1.0 for s in out}
    nodes = set(ranks) | {d for _, d in edges}
    for _ in range(max_iter):
        acc = {}
        for s, ds in out.items():
            for d in ds:
                acc[d] = acc.get(d, 0.0) + ranks[s] / len(ds)
        import math
        new = {n: math.floor((0.15 + 0.85 * acc.get(n, 0.0)) * 1e5 + 0.500001) / 1e5 for n in nodes}
        done = all(abs(ranks.get(n, 1.0) - new[n]) < tol for n in nodes)
        ranks = new
        if done:
            break
    return ranks


def test_converged_equals_brute_force_on_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    e = plans.edges(spark, folder)
    pairs = [(r["src"], r["dst"]) for r in e.collect()]
    want = brute_force_pagerank(pairs)
    got = ranks_dict(plans.pagerank_converged(spark, folder))
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) <= 1e-4


def test_resumed_run_ends_as_uninterrupted(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    full = ranks_dict(plans.pagerank_converged(spark, folder))
    resumed = ranks_dict(plans.pagerank_resumed(spark, folder))
    assert full == resumed


def test_saved_vector_round_trip(spark):
    df = spark.createDataFrame([("a", 1.14167), ("b,", 0.15), ('"q', 1.0), ("", 2.0), (" x\r", 3.0)], "node string, rank double")
    path = new_run_dir(spark, "t-save")
    write_ranks(df, path)
    assert ranks_dict(read_ranks(spark, path)) == {"a": 1.14167, "b,": 0.15, '"q': 1.0, "": 2.0, " x\r": 3.0}


def test_saved_rounds_take_less_room_than_their_lines(spark):
    links = edges_of(spark, [f"{i}\t{i * i % 3000}" for i in range(3000)])
    run = ri.pagerank(spark, links, new_run_dir(spark, "t-room"), stop_after=1)
    files = spark.read.format("binaryFile").load(run.path).agg({"length": "sum"}).first()[0]
    plain = rank_lines(read_ranks(spark, run.path)).selectExpr("sum(octet_length(value) + 1)").first()[0]
    assert 0 < files < 0.7 * plain


def test_top_ranked_is_prefix_of_sorted_ranks(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    ranks = sorted(ranks_dict(plans.pagerank_converged(spark, folder)).items(), key=lambda kv: (-kv[1], kv[0]))
    top = [(r["node"], round(r["rank"], 5), r["position"]) for r in
           plans.top_ranked_nodes(spark, folder).orderBy("position").collect()]
    assert top == [(n, r, i + 1) for i, (n, r) in enumerate(ranks[:100])]


def test_approx_node_count_within_two_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    e = plans.edges(spark, folder)
    exact_nodes = e.select("src").union(e.select("dst")).distinct().count()
    row = plans.approx_node_count(spark, folder).first()
    assert row["edges"] == e.count()
    assert abs(row["nodes"] - exact_nodes) <= 0.02 * exact_nodes


def test_salted_hubs_give_the_same_ranks(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    e = plans.edges(spark, folder)
    plain = ri.pagerank(spark, e, new_run_dir(spark, "t-plain"), graph=None)
    graph = ri.prepare_graph(spark, e, new_run_dir(spark, "t-salted"), slot_edges=3)
    assert graph.hot.count() > 0
    salted = ri.pagerank(spark, e, new_run_dir(spark, "t-salted-run"), graph=graph)
    assert ranks_dict(plain.ranks) == ranks_dict(salted.ranks)
    assert plain.rounds == salted.rounds


def test_resume_after_convergence_returns_the_final_vector(spark):
    e = edges_of(spark, SAMPLE)
    first_dir = new_run_dir(spark, "t-stop")
    stopped = ri.pagerank(spark, e, first_dir, tol=0.9, stop_after=3)
    assert stopped.converged and stopped.rounds == 1
    resumed = ri.resume(spark, e, first_dir, new_run_dir(spark, "t-resume"))
    assert resumed.rounds == 1 and ranks_dict(resumed.ranks) == ranks_dict(stopped.ranks)


def test_unfinished_round_is_not_resumed_from(spark, data_root):
    e = plans.edges(spark, os.path.join(data_root, "sf0.001"))
    saved = new_run_dir(spark, "t-killed")
    ri.pagerank(spark, e, saved, stop_after=3)
    write_ranks(read_ranks(spark, ri.round_path(saved, 3)).limit(5), ri.round_path(saved, 4))
    assert ri.newest_round(spark, saved) == 3


def test_nodes_with_any_text_are_ranked(spark):
    nodes = ["a,b", '"q', "", "x y", "plain", "a"]
    e = spark.createDataFrame([(a, b) for a in nodes for b in nodes if a < b] + [("x y", "a,b")], "src string, dst string")
    got = ranks_dict(ri.pagerank(spark, e, new_run_dir(spark, "t-any")).ranks)
    want = brute_force_pagerank([(r.src, r.dst) for r in e.collect()])
    assert set(got) == set(want) and max(abs(got[k] - want[k]) for k in want) <= 1e-4


def test_changes_are_counted_for_each_round(spark):
    run = ri.pagerank(spark, edges_of(spark, SAMPLE), new_run_dir(spark, "t-changes"), tol=0.05)
    assert [c[0] for c in run.changes] == [1, 2, 3, 4, 5]
    assert {c[1] for c in run.changes} == {run.ranks.count()}
    assert all(c[2] > 0 for c in run.changes[:-1]) and run.changes[-1][2] == 0


def test_a_rank_goes_once_to_each_block(spark, monkeypatch):
    """However many links start at a node, each block asks for its rank once, and links are not sent again."""
    monkeypatch.setattr(lb, "FEW_LINKS", 100)
    star = [("hub", str(i)) for i in range(900)] * 2 + [(str(i), "hub") for i in range(900)] + [("hub", "hub")]
    graph = ri.prepare_graph(spark, spark.createDataFrame(star, "src string, dst string"), new_run_dir(spark, "t-star"), slot_edges=300)
    assert [tuple(r) for r in graph.hot.collect()] == [("hub", 4)]
    hub = graph.blocks.names.where("node = 'hub'").first()
    asked = [np.frombuffer(r.places, "u4") for r in graph.blocks.asked.where(f"block = {hub.block}").collect()]
    blocks = graph.blocks.names.select("block").distinct().count()
    assert len(asked) == blocks > 1 and all((places == hub.place).sum() == 1 for places in asked)
    # The links into the hub are added up in several places.
    assert graph.spread.links.count() > 1
    graph.close()
