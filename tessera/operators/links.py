"""Crawled link graph: parsing, adjacency, degrees and damped rank rounds.

The graph stays as edge rows throughout, so a hub with millions of links is spread over many
tasks instead of becoming one huge array. Parallel edges are pre-aggregated into one weighted
row per (src, dst) before any rank round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import round5, trimmed

DAMPING = 0.85
BASE_RANK = 0.15
DEFAULT_TOL = 0.9
DEFAULT_MAX_ITER = 100


def parse_links(lines: DataFrame) -> DataFrame:
    """Raw ``line`` text to (src, dst): strip white space, split on tabs only, keep the first two
    fields and skip lines with fewer than two. Repeated lines stay repeated."""
    parts = F.split(trimmed("line"), "\t")
    return (
        lines.select(parts.alias("_p"))
        .filter(F.size("_p") >= 2)
        .select(F.col("_p")[0].alias("src"), F.col("_p")[1].alias("dst"))
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """Each source's destinations, one per edge row, sorted as text; ordered by source."""
    return (
        edges.groupBy("src")
        .agg(F.sort_array(F.collect_list("dst")).alias("dsts"))
        .orderBy("src")
    )


def initial_ranks(edges: DataFrame) -> DataFrame:
    """Rank 1.0 for every node with an outgoing edge."""
    return edges.select(F.col("src").alias("node")).distinct().withColumn("rank", F.lit(1.0))


def edge_pairs(edges: DataFrame) -> DataFrame:
    """One row per distinct (src, dst) with the number of edge rows between them."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("edges"))


def edge_shares(edges: DataFrame) -> DataFrame:
    """(src, dst, edges, share): share = edges / out_degree(src), the fraction of src's rank
    sent to dst. The out-degree is aggregated, not windowed, so a hub is not one task."""
    pairs = edge_pairs(edges)
    degree = pairs.groupBy("src").agg(F.sum("edges").alias("_out"))
    return pairs.join(degree, "src").select(
        "src", "dst", "edges", (F.col("edges") / F.col("_out")).alias("share")
    )


def rank_contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Rank each source sends along each distinct link: edges * rank(src) / out_degree(src)."""
    r = ranks.select(F.col("node").alias("src"), "rank")
    return edge_shares(edges).join(r, "src").select(
        "src", "dst", "edges", (F.col("rank") * F.col("share")).alias("contribution")
    )


def nodes_without_inlinks(edges: DataFrame) -> DataFrame:
    """Sources that no edge points to (a self-loop counts as an inlink)."""
    srcs = edges.select(F.col("src").alias("node")).distinct()
    dsts = edges.select(F.col("dst").alias("node"))
    return srcs.join(dsts, "node", "left_anti")


def dangling_nodes(edges: DataFrame) -> DataFrame:
    """Nodes that receive links but have none of their own, with their inlink counts."""
    inl = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("inlinks"))
    srcs = edges.select(F.col("src").alias("node"))
    return inl.join(srcs, "node", "left_anti")


def node_degrees(edges: DataFrame) -> DataFrame:
    """In- and out-degree of every node, as edge rows and as distinct neighbours."""
    pairs = edge_pairs(edges)
    out = pairs.groupBy(F.col("src").alias("node")).agg(
        F.sum("edges").alias("out_degree"), F.count(F.lit(1)).alias("distinct_out")
    )
    inc = pairs.groupBy(F.col("dst").alias("node")).agg(
        F.sum("edges").alias("in_degree"), F.count(F.lit(1)).alias("distinct_in")
    )
    zero = F.lit(0).cast("bigint")
    return out.join(inc, "node", "full").select(
        "node",
        F.coalesce("out_degree", zero).alias("out_degree"),
        F.coalesce("in_degree", zero).alias("in_degree"),
        F.coalesce("distinct_out", zero).alias("distinct_out"),
        F.coalesce("distinct_in", zero).alias("distinct_in"),
    )


def destination_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("node")).distinct()


def received_rank(shares: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per destination, the sum of rank(src) * share over its inlinks."""
    joined = shares.join(ranks.select(F.col("node").alias("src"), F.col("rank")), "src")
    return joined.groupBy(F.col("dst").alias("node")).agg(
        F.sum(F.col("rank") * F.col("share")).alias("_s")
    )


def rank_step(
    shares: DataFrame, dst_nodes: DataFrame, ranks: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """One damped round: the new vector (node, rank).

    Every destination or ranked node gets round5((1 - damping) + damping * S), where S sums
    rank(src) * share over its inlinks. There is no division by the node count and the rank of
    sinks is not passed on. ``shares`` comes from :func:`edge_shares`, ``dst_nodes`` from
    :func:`destination_nodes`.
    """
    universe = dst_nodes.join(ranks.select("node"), "node", "full")
    return universe.join(received_rank(shares, ranks), "node", "left").select(
        "node",
        round5(F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("_s", F.lit(0.0))).alias("rank"),
    )


def rank_convergence(old: DataFrame, new: DataFrame, tol: float = DEFAULT_TOL) -> DataFrame:
    """One row: nodes in ``new``, nodes whose change from ``old`` is below ``tol`` (a node
    missing from ``old`` counts as 1.0), and whether all settled."""
    o = old.select("node", F.col("rank").alias("_old"))
    joined = new.join(o, "node", "left")
    change = F.abs(F.coalesce("_old", F.lit(1.0)) - F.col("rank"))
    return joined.agg(
        F.count(F.lit(1)).alias("nodes"), F.count_if(change < F.lit(tol)).alias("settled")
    ).withColumn("converged", F.col("nodes") == F.col("settled"))


def top_ranked(ranks: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest ranks (ties by node as text), numbered 1, 2, ... in that order."""
    from pyspark.sql import Window

    top = ranks.orderBy(F.col("rank").desc(), F.col("node").asc()).limit(n)
    w = Window.orderBy(F.col("rank").desc(), F.col("node").asc())
    return top.select("node", "rank", F.row_number().over(w).cast("int").alias("position"))


def approx_node_count(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: exact edge rows and a HyperLogLog++ estimate of distinct nodes, in one scan."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    return ends.agg(
        (F.count(F.lit(1)) / 2).cast("bigint").alias("edges"),
        F.approx_count_distinct("node", rsd).alias("nodes"),
    )
