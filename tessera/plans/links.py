"""Link-graph queries over the raw ``link_lines`` table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import link_structure as ls
from tessera.operators import links as lk
from tessera.operators import rank_iteration as ri
from tessera.plans.common import load, materialize
from tessera.session import new_run_dir
from tessera.sources.text import adjacency_lines, write_lines, write_ranks

FIXED_ROUNDS = 3
log = logging.getLogger(__name__)
RESUME_AFTER = 3


def edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lk.parse_links(load(spark, sf_dir, "link_lines"))


def link_edges_parsed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return edges(spark, sf_dir)


def link_adjacency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Adjacency lists; also writes the ``src<TAB>list`` lines and the initial rank vector."""
    e = edges(spark, sf_dir)
    run_dir = new_run_dir(spark, "adjacency")
    adj = materialize(spark, lk.adjacency(e), "adjacency-table").orderBy("src")
    write_lines(adjacency_lines(adj), f"{run_dir}/adjacency")
    ranks = adj.select(F.col("src").alias("node"), F.lit(1.0).alias("rank"))
    write_ranks(ranks, f"{run_dir}/initial-ranks", ordered=True)
    return adj


def initial_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lk.initial_ranks(edges(spark, sf_dir))


def rank_contributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    e = edges(spark, sf_dir)
    return lk.rank_contributions(e, lk.initial_ranks(e))


def nodes_without_inlinks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lk.nodes_without_inlinks(edges(spark, sf_dir))


def dangling_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lk.dangling_nodes(edges(spark, sf_dir))


def node_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lk.node_degrees(edges(spark, sf_dir))


def pagerank_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    e = edges(spark, sf_dir)
    return lk.rank_step(lk.edge_shares(e), lk.destination_nodes(e), lk.initial_ranks(e))


def pagerank_fixed_rounds(spark: SparkSession, sf_dir: str, rounds: int = FIXED_ROUNDS) -> DataFrame:
    return ri.fixed_rounds(spark, edges(spark, sf_dir), new_run_dir(spark, "rank-fixed"), rounds)


def rank_convergence_check(spark: SparkSession, sf_dir: str, tol: float = lk.DEFAULT_TOL) -> DataFrame:
    e = edges(spark, sf_dir)
    first = lk.rank_step(lk.edge_shares(e), lk.destination_nodes(e), lk.initial_ranks(e))
    return lk.rank_convergence(lk.initial_ranks(e), first, tol)


def converged_run(spark: SparkSession, sf_dir: str) -> ri.RankRun:
    """Iterate to convergence, report the rounds run, and write the final node,rank lines
    ordered by node."""
    run_dir = new_run_dir(spark, "rank")
    run = ri.pagerank(spark, edges(spark, sf_dir), run_dir)
    log.info("rank iteration in %s: %d rounds, converged=%s", run_dir, run.rounds, run.converged)
    write_ranks(run.ranks, f"{run_dir}/final", ordered=True)
    return run


def pagerank_converged(spark: SparkSession, sf_dir: str) -> DataFrame:
    return converged_run(spark, sf_dir).ranks


def pagerank_changes_by_round(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per round of the converged run, its nodes and how many still moved by the tolerance; the
    counts were taken while each round was written."""
    return spark.createDataFrame(converged_run(spark, sf_dir).changes, "round int, nodes bigint, moved bigint")


def top_ranked_nodes(spark: SparkSession, sf_dir: str, n: int = 100) -> DataFrame:
    return lk.top_ranked(converged_run(spark, sf_dir).ranks, n)


def approx_node_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lk.approx_node_count(edges(spark, sf_dir))


def pagerank_resumed(spark: SparkSession, sf_dir: str, stop_after: int = RESUME_AFTER) -> DataFrame:
    """A run stopped after ``stop_after`` rounds, then resumed by a new run from its saved
    vector; the result equals an uninterrupted run. Both use the graph that the first one wrote."""
    e = edges(spark, sf_dir)
    first_dir = new_run_dir(spark, "rank-interrupted")
    graph = ri.prepare_graph(spark, e, first_dir)
    try:
        ri.pagerank(spark, e, first_dir, stop_after=stop_after, graph=graph)
        return ri.resume(spark, e, first_dir, new_run_dir(spark, "rank-resumed"), graph=graph).ranks
    finally:
        graph.close()


def stored_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The parsed links, written once for jobs that read them again and again."""
    return materialize(spark, edges(spark, sf_dir), "parsed-links")


def link_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ls.link_reach(stored_edges(spark, sf_dir))


def link_triangles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ls.link_triangles(stored_edges(spark, sf_dir))


def link_cores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ls.link_cores(stored_edges(spark, sf_dir))


def link_cycle_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ls.link_cycle_groups(stored_edges(spark, sf_dir))
