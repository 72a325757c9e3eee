"""Damped rank iteration to convergence, with each round saved as ``node,rank`` lines.

The graph is parsed once and kept in blocks of nodes, each with the links into its nodes. In a round,
every block sends the others just the ranks that they need, as packed whole numbers (ranks have five
decimals), and adds up what its own nodes receive. Only these numbers are shuffled, never links or names.
Each round's vector is written (its lines with gzip) and read back, which cuts the lineage (a lost executor
recomputes one round, not the whole history) and lets a stopped run resume from the newest saved round.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators import link_blocks as lb
from tessera.operators.links import DAMPING, DEFAULT_MAX_ITER, DEFAULT_TOL, edge_pairs
from tessera.session import new_run_dir
from tessera.sources.text import read_ranks, write_ranks

#: Links into one node that are added up in one place; a node with more has several.
SLOT_LINKS = 1_000_000
#: A rank of 1.0 as a whole number. A node without a rank yet has 0.
ONE = 100_000
LINKS = "block int, to int, nodes binary, node binary, source binary, edges binary, degrees binary"


@dataclass
class RankRun:
    ranks: DataFrame
    rounds: int
    converged: bool
    path: str
    #: Of each round run here: its number, the nodes ranked and those that moved by the tolerance.
    changes: list[tuple[int, int, int]] = field(default_factory=list)


def round_path(run_dir: str, r: int) -> str:
    return f"{run_dir}/round-{r:04d}"


class Graph(NamedTuple):
    blocks: lb.Blocks  # names also tell each node's out_degree; links are those into a block's nodes
    hot: DataFrame  # (node, slots) for nodes whose links are spread over slots
    spread: lb.Blocks | None  # the links of these nodes, by the block that adds them up

    def close(self) -> None:
        for blocks in (self.blocks, self.spread):
            if blocks is not None:
                blocks.close()
        self.blocks.names.unpersist()


def _links_into(key: tuple, table: pa.Table) -> pa.Table:
    """One row with the links that a block adds up, and one for each block that it needs ranks from."""
    block = key[0].as_py()
    dst, src, edges, degree = (table[c].to_numpy() for c in ("dst_id", "src_id", "edges", "out_degree"))
    order = np.lexsort((src, dst))
    nodes, node = np.unique(dst[order], return_inverse=True)
    ids, first, source = np.unique(src[order], return_index=True, return_inverse=True)
    none = dict.fromkeys(("node", "source", "edges", "degrees"))
    rows = [{"block": block, "to": None, "nodes": nodes.tobytes(), "node": node.astype("u4").tobytes(), "source": source.astype("u4").tobytes(),
             "edges": lb.pack(edges[order]), "degrees": lb.pack(degree[order][first])}]
    senders, starts = np.unique(ids >> 32, return_index=True)
    for sender, part in zip(senders.tolist(), np.split(ids, starts[1:])):
        rows.append({"block": sender, "to": block, "nodes": (part & lb.PLACE).astype("u4").tobytes(), **none})
    return pa.Table.from_pylist(rows, pa.schema([("block", pa.int32()), ("to", pa.int32()), *[(c, pa.binary()) for c in ("nodes", *none)]]))


def prepare_graph(
    spark: SparkSession, edges: DataFrame, run_dir: str, slot_edges: int = SLOT_LINKS
) -> Graph:
    """Parse the links once, write them below ``run_dir`` in blocks of destinations, and return these.

    A node has one slot for each ``slot_edges`` sources that link to it, rounded up. The links of a node
    with several slots are spread over as many blocks, which each send its own block one sum, so
    no task has all links of a hub.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run_dir}/graph-{name}")
        return spark.read.schema(df.schema).parquet(f"{run_dir}/graph-{name}")

    pairs = stored(edge_pairs(edges), "links")
    count = lb.block_count(spark, pairs.count())
    none = F.lit(0).cast("bigint")
    ends = F.array(F.struct(F.col("src").alias("node"), F.col("edges").alias("out"), none.alias("sources")),
                   F.struct(F.col("dst").alias("node"), none.alias("out"), F.lit(1).cast("bigint").alias("sources")))
    nodes = pairs.select(F.inline(ends)).groupBy("node").agg(F.sum("out").alias("out_degree"), F.sum("sources").alias("sources"))
    names = stored(lb.with_places(nodes.withColumn("slots", F.ceil(F.col("sources") / slot_edges).cast("int")), count), "nodes")
    hot = names.where("slots > 1").select("node", "slots")
    linked = pairs.join(names.select(F.col("node").alias("dst"), F.col("id").alias("dst_id"), "slots"), "dst").drop("dst")
    linked = linked.join(names.select(F.col("node").alias("src"), F.col("id").alias("src_id"), "out_degree"), "src").drop("src")
    # Blocks from ``count`` on add up the links of nodes with several slots.
    slot = F.pmod(F.xxhash64("dst_id", F.pmod(F.xxhash64("src_id"), F.col("slots"))), F.lit(count)) + count
    block = F.when(F.col("slots") > 1, slot).otherwise(F.shiftright("dst_id", 32)).cast("int")
    written = stored(linked.select(block.alias("block"), "dst_id", "src_id", "edges", "out_degree").groupBy("block").applyInArrow(_links_into, LINKS), "blocks")

    kept = lb.by_block(names.select("node", "block", "place", "out_degree"), count)

    def part(chosen: str) -> lb.Blocks:
        links, asked = written.where("to is null").drop("to"), written.where("to is not null")
        return lb.Blocks(count, kept, lb.by_block(links.where(f"block {chosen}"), count),
                         lb.by_block(asked.where(f"to {chosen}").select("block", "to", F.col("nodes").alias("places")), count))

    return Graph(part(f"< {count}"), hot, None if hot.isEmpty() else part(f">= {count}"))


def _vector(graph: Graph, ranks: DataFrame | None) -> DataFrame:
    """The ranks of each block's nodes as packed numbers; by default 1.0 for every node with a link of its own."""
    names = graph.blocks.names
    if ranks is None:
        numbers = names.withColumn("number", F.when(F.col("out_degree") > 0, ONE).otherwise(0).cast("bigint"))
    else:
        rank = F.coalesce(F.round(F.col("rank") * ONE), F.lit(0)).cast("bigint")
        numbers = names.join(ranks.select("node", "rank"), "node", "left").withColumn("number", rank)

    def packed(key: tuple, table: pa.Table) -> pa.Table:
        place = table["place"].to_numpy()
        own = np.zeros(place.max() + 1, "i8")
        own[place] = table["number"].to_numpy()
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "numbers": pa.array([lb.pack(own)], pa.binary()), "changed": pa.array([0], pa.int64())})

    return numbers.select("block", "place", "number").groupBy("block").applyInArrow(packed, lb.STATE)


def _received(links: pa.Table, numbers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that ``links`` lead to and the rank that each receives; ``numbers`` are the ranks of the sources."""
    if not links.num_rows:
        return np.empty(0, "i8"), np.empty(0)
    nodes, node, source = (np.frombuffer(links[c][0].as_py(), kind) for c, kind in (("nodes", "i8"), ("node", "u4"), ("source", "u4")))
    edges, degrees = (lb.unpack(links[c][0].as_py()) for c in ("edges", "degrees"))
    ranks = np.concatenate([lb.unpack(data) for data in numbers]) / ONE
    return nodes, np.bincount(node, ranks[source] * (edges / degrees[source]), len(nodes))


def _slot_sums(links: pa.Table, sent: pa.Table) -> pa.Table:
    """What nodes with several slots receive in one block, for the blocks that these nodes are in."""
    senders = sorted(zip(sent["sender"].to_pylist(), sent["numbers"].to_pylist()))
    nodes, sums = _received(links, [data for sender, data in senders if sender >= 0])
    blocks, starts = np.unique(nodes >> 32, return_index=True)
    places, parts = (np.split(x, starts[1:]) if len(starts) else [] for x in (nodes & lb.PLACE, sums))
    return pa.table({"block": pa.array(blocks, pa.int32()), "sender": pa.array([-2] * len(blocks), pa.int32()),
                     "numbers": pa.array([x.tobytes() for x in parts], pa.binary()), "places": pa.array([x.tobytes() for x in places], pa.binary())})


def _next_vector(graph: Graph, vector: DataFrame, path: str, tol: float) -> tuple[DataFrame, int, int]:
    """One damped round. Every node gets round5((1 - damping) + damping * S), where S sums rank(src) * edges /
    out_degree(src) over the links into it. Also tells the number of nodes and of those that moved by at
    least ``tol`` (a node without a previous rank counts as 1.0)."""
    def run(links: pa.Table, sent: pa.Table) -> pa.Table:
        rows = sorted(zip(*(sent[c].to_pylist() for c in ("sender", "numbers", "places"))), key=lambda row: row[0])
        own = next(lb.unpack(data) for sender, data, _ in rows if sender == -1)
        sums = np.zeros(len(own))
        nodes, received = _received(links, [data for sender, data, _ in rows if sender >= 0])
        sums[nodes & lb.PLACE] = received
        for sender, data, places in rows:
            if sender == -2:
                sums[np.frombuffer(places, "i8")] += np.frombuffer(data)
        new = np.floor(((1.0 - DAMPING) + DAMPING * sums) * 100000.0 + 0.500001).astype("i8")
        moved = np.abs(np.where(own, own, ONE) / ONE - new / ONE) >= tol
        return pa.table({"block": pa.array([sent["block"][0].as_py()], pa.int32()), "numbers": pa.array([lb.pack(new)], pa.binary()),
                         "changed": pa.array([int(moved.sum())], pa.int64()), "nodes": pa.array([len(new)], pa.int64())})

    sent = lb.sent(graph.blocks.asked, vector).withColumn("places", F.lit(None).cast("binary"))
    if graph.spread is not None:
        to_slots = lb.sent(graph.spread.asked, vector).where("sender >= 0")
        sent = sent.union(graph.spread.links.groupBy("block").cogroup(to_slots.groupBy("block")).applyInArrow(
            _slot_sums, "block int, sender int, numbers binary, places binary"))
    after = graph.blocks.links.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(run, f"{lb.STATE}, nodes bigint")
    seen = Observation("rank-round")
    after.observe(seen, F.sum("nodes").alias("nodes"), F.sum("changed").alias("moved")).write.parquet(path)
    return vector.sparkSession.read.schema(lb.STATE).parquet(path), int(seen.get["nodes"] or 0), int(seen.get["moved"] or 0)


def _write_vector(graph: Graph, vector: DataFrame, path: str) -> None:
    named = lb.named_numbers(graph.blocks, vector, "number").where("number > 0")
    write_ranks(named.select("node", (F.col("number") / ONE).alias("rank")), path, compression="gzip")


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    run_dir: str,
    tol: float = DEFAULT_TOL,
    max_iter: int = DEFAULT_MAX_ITER,
    ranks: DataFrame | None = None,
    start_round: int = 0,
    stop_after: int | None = None,
    graph: Graph | None = None,
) -> RankRun:
    """Run damped rounds from ``ranks`` (default: 1.0 per source) until every node changes by
    less than ``tol``, at least one round and at most ``max_iter`` counted from the first round
    overall. ``start_round`` is the number of the round ``ranks`` holds when resuming;
    ``stop_after`` ends this run early after that round, as an interrupted job would."""
    g = graph if graph is not None else prepare_graph(spark, edges, run_dir)
    try:
        return _iterate(spark, run_dir, g, tol, max_iter, ranks, start_round, stop_after)
    finally:
        if graph is None:
            g.close()


def _iterate(spark, run_dir, g: Graph, tol, max_iter, ranks, start_round, stop_after) -> RankRun:
    vector, r, converged, changes = _vector(g, ranks), start_round, False, []
    if ranks is None:
        _write_vector(g, vector, round_path(run_dir, 0))
    numbers = new_run_dir(spark, "rank-numbers")
    while r < max_iter:
        r += 1
        vector, nodes, moved = _next_vector(g, vector, round_path(numbers, r), tol)
        _write_vector(g, vector, round_path(run_dir, r))
        changes.append((r, nodes, moved))
        converged = moved == 0
        if converged or (stop_after is not None and r >= stop_after):
            break
    if changes or ranks is None:
        ranks = read_ranks(spark, round_path(run_dir, r))
    return RankRun(ranks, r, converged, round_path(run_dir, r), changes)


def fixed_rounds(
    spark: SparkSession, edges: DataFrame, run_dir: str, rounds: int
) -> DataFrame:
    """Exactly ``rounds`` damped rounds from the initial vector, each rounded before the next."""
    # Every change reaches a tolerance of 0, so no round is the last one before its time.
    return pagerank(spark, edges, run_dir, tol=0.0, max_iter=rounds).ranks


def newest_round(spark: SparkSession, run_dir: str) -> int:
    """The last round whose vector is complete. A stopped run needs to leave nothing else behind:
    all rounds after the first rank the same nodes, so an unfinished last one has fewer rows."""
    sizes: list[int] = []
    while True:
        try:
            sizes.append(read_ranks(spark, round_path(run_dir, len(sizes))).count())
        except AnalysisException:  # no such folder
            break
    if not sizes:
        raise FileNotFoundError(f"no saved round in {run_dir}")
    complete = [r for r in range(2, len(sizes)) if sizes[r] == sizes[1]]
    return max(complete, default=0)


def resume(
    spark: SparkSession,
    edges: DataFrame,
    saved_dir: str,
    run_dir: str,
    tol: float = DEFAULT_TOL,
    max_iter: int = DEFAULT_MAX_ITER,
    graph: Graph | None = None,
) -> RankRun:
    """Continue a stopped run from the newest complete round in ``saved_dir``; a run that had
    already converged (or used up ``max_iter``) returns its saved vector unchanged."""
    rounds = newest_round(spark, saved_dir)
    saved = read_ranks(spark, round_path(saved_dir, rounds))
    if rounds:
        before = read_ranks(spark, round_path(saved_dir, rounds - 1)).withColumnRenamed("rank", "previous")
        moved = F.abs(F.coalesce("previous", F.lit(1.0)) - F.col("rank")) >= tol
        converged = saved.join(before, "node", "left").where(moved).isEmpty()
        if converged or rounds >= max_iter:
            return RankRun(saved, rounds, converged, round_path(saved_dir, rounds))
    return pagerank(spark, edges, run_dir, tol, max_iter, ranks=saved, start_round=rounds, graph=graph)
