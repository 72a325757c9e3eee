"""Numbers sent along links, round after round, over a graph kept in blocks of nodes.

Each node has a place in a block, and each block keeps the links of its nodes. In a round, a block sends
every other block the numbers of just those nodes that are linked there, as one packed array: no names
travel, and a number goes once to a block however many links need it. Only these arrays are
shuffled. All links of one node lie in its block, at about 20 bytes a link while they are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.common import materialize

#: Links of a block, more or less. Small graphs have smaller blocks, for all cores to have some.
MOST_LINKS, FEW_LINKS = 4_000_000, 20_000
PLACE = 2**32 - 1
STATE = "block int, numbers binary, changed bigint"


class Links(NamedTuple):
    """The links of one block, ordered by ``node``."""

    node: np.ndarray  # place of the node in its block
    source: np.ndarray  # which of the received numbers is its neighbour's
    ahead: np.ndarray  # true: from the node to the neighbour


class Blocks(NamedTuple):
    count: int
    names: DataFrame  # (node, id, block, place), id = block * 2**32 + place
    links: DataFrame  # (block, node, source, ahead, ids), kept by block
    asked: DataFrame  # (block, to, places), kept by block: what other blocks need from it

    def close(self) -> None:
        self.links.unpersist()
        self.asked.unpersist()


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0, in as few bytes each as the largest needs. The lowest bytes of all numbers come first,
    then the next ones and so on: the high ones are much alike, and take little room side by side."""
    kind = np.min_scalar_type(int(numbers.max())) if len(numbers) else np.dtype("u1")
    by_byte = numbers.astype(kind).view("u1").reshape(-1, kind.itemsize).T
    return bytes([kind.itemsize]) + zlib.compress(by_byte.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    by_byte = np.frombuffer(zlib.decompress(memoryview(data)[1:]), "u1").reshape(data[0], -1)
    return np.frombuffer(by_byte.T.tobytes(), f"u{data[0]}").astype("i8")


def _array(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(table[column][0].as_py(), kind)


def _block_links(key: tuple, table: pa.Table) -> pa.Table:
    """One row with the links of a block, and one for each block that it needs numbers from."""
    node, other, ahead = (table[c].to_numpy() for c in ("node", "other", "ahead"))
    order = np.lexsort((ahead, other, node))
    node, other, ahead = node[order], other[order], ahead[order]
    first = np.ones(len(node), bool)
    first[1:] = (node[1:] != node[:-1]) | (other[1:] != other[:-1]) | (ahead[1:] != ahead[:-1])
    ids, source = np.unique(other[first], return_inverse=True)
    block = key[0].as_py()
    rows = [{"block": block, "to": None, "node": (node[first] & PLACE).astype("u4").tobytes(), "source": source.astype("u4").tobytes(),
             "ahead": ahead[first].astype("u1").tobytes(), "ids": ids.tobytes()}]
    blocks, starts = np.unique(ids >> 32, return_index=True)
    for b, part in zip(blocks.tolist(), np.split(ids, starts[1:])):
        rows.append({"block": b, "to": block, "node": (part & PLACE).astype("u4").tobytes(), "source": None, "ahead": None, "ids": None})
    return pa.Table.from_pylist(rows, pa.schema([("block", pa.int32()), ("to", pa.int32()), *[(c, pa.binary()) for c in ("node", "source", "ahead", "ids")]]))


def block_count(spark: SparkSession, links: int) -> int:
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(parts, links // FEW_LINKS), 2 * links // MOST_LINKS)


def with_places(nodes: DataFrame, blocks: int) -> DataFrame:
    """Give each ``node`` its block, its place there and its id."""
    block = F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")
    place = F.row_number().over(Window.partitionBy("block").orderBy("node")) - 1
    return nodes.withColumn("block", block).withColumn("place", place).withColumn(
        "id", F.shiftleft(F.col("block").cast("bigint"), 32) + F.col("place"))


def by_block(df: DataFrame, blocks: int) -> DataFrame:
    """Keep ``df`` by block, so that no round moves it again."""
    return df.repartition(blocks, "block").sortWithinPartitions("block").persist(StorageLevel.MEMORY_AND_DISK)


def in_blocks(edges: DataFrame) -> Blocks:
    """Put a graph of links ``src``, ``dst`` in blocks. Each link is kept at both ends; repeated links count
    once, links from a node to itself not at all."""
    spark = edges.sparkSession
    blocks = block_count(spark, edges.count())
    names = materialize(spark, with_places(edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), blocks), "node-places")
    links = edges.where("src != dst")
    for end in ("src", "dst"):
        links = links.join(names.select(F.col("node").alias(end), F.col("id").alias(f"{end}_id")), end).drop(end)
    ends = F.array(F.struct(F.col("src_id").alias("node"), F.col("dst_id").alias("other"), F.lit(True).alias("ahead")),
                   F.struct(F.col("dst_id").alias("node"), F.col("src_id").alias("other"), F.lit(False).alias("ahead")))
    both = links.select(F.inline(ends)).withColumn("block", F.shiftright("node", 32).cast("int"))
    written = materialize(spark, both.groupBy("block").applyInArrow(
        _block_links, "block int, to int, node binary, source binary, ahead binary, ids binary"), "link-blocks")
    return Blocks(blocks, names, by_block(written.where("to is null").drop("to"), blocks),
                  by_block(written.where("to is not null").select("block", "to", F.col("node").alias("places")), blocks))


def first_state(blocks: Blocks, numbers: Callable[[int, int], np.ndarray]) -> DataFrame:
    """A state made from each block's number and its count of nodes."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [pack(numbers(block, n)) for block, n in zip(batch["block"].to_pylist(), batch["n"].to_pylist())]
            yield pa.record_batch({"block": batch["block"], "numbers": packed, "changed": pa.array([0] * len(packed), pa.int64())})

    return blocks.names.groupBy("block").agg(F.count("*").alias("n")).mapInArrow(fill, STATE)


def both_states(one: DataFrame, other: DataFrame, merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """A state made from each node's numbers in two others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [pack(merge(unpack(a.as_py()), unpack(b.as_py()))) for a, b in zip(batch["numbers"], batch["others"])]
            yield pa.record_batch({"block": batch["block"], "numbers": packed, "changed": pa.array([0] * len(packed), pa.int64())})

    pairs = one.select("block", "numbers").join(other.select("block", F.col("numbers").alias("others")), "block")
    return materialize(one.sparkSession, pairs.mapInArrow(run, STATE), "node-numbers")


def _send(asked: pa.Table, state: pa.Table) -> pa.Table:
    own = state["numbers"][0].as_py()
    numbers, block = unpack(own), state["block"][0].as_py()
    to, packed = [block], [own]
    for target, places in zip(asked["to"].to_pylist(), asked["places"]):
        to.append(target)
        packed.append(pack(numbers[np.frombuffer(places.as_py(), "u4")]))
    return pa.table({"block": pa.array(to, pa.int32()), "sender": pa.array([-1] + [block] * (len(to) - 1), pa.int32()), "numbers": pa.array(packed, pa.binary())})


def _received(links: pa.Table, sent: pa.Table) -> tuple[np.ndarray, np.ndarray, Links]:
    """The numbers of a block's own nodes, those of their neighbours, and the links."""
    own, *others = sorted(zip(sent["sender"].to_pylist(), sent["numbers"].to_pylist()))
    near = np.concatenate([np.empty(0, "i8"), *[unpack(data) for _, data in others]])
    if not links.num_rows:
        return unpack(own[1]), near, Links(np.empty(0, "u4"), np.empty(0, "u4"), np.empty(0, bool))
    return unpack(own[1]), near, Links(_array(links, "node", "u4"), _array(links, "source", "u4"), _array(links, "ahead", "?"))


def sent(asked: DataFrame, state: DataFrame) -> DataFrame:
    """What each block gets: its own numbers (``sender`` -1) and those that it asked other blocks for."""
    return asked.groupBy("block").cogroup(state.groupBy("block")).applyInArrow(_send, "block int, sender int, numbers binary")


def next_state(blocks: Blocks, state: DataFrame, step: Callable[[np.ndarray, np.ndarray, Links], np.ndarray]) -> tuple[DataFrame, int]:
    """One round: ``step`` gets a block's numbers, its neighbours' and its links, and returns its new numbers.
    Also tells how many numbers changed."""
    def run(links: pa.Table, sent: pa.Table) -> pa.Table:
        own, near, ends = _received(links, sent)
        new = step(own, near, ends)
        return pa.table({"block": pa.array([sent["block"][0].as_py()], pa.int32()), "numbers": pa.array([pack(new)], pa.binary()),
                         "changed": pa.array([int((new != own).sum())], pa.int64())})

    after = blocks.links.groupBy("block").cogroup(sent(blocks.asked, state).groupBy("block")).applyInArrow(run, STATE)
    after = materialize(state.sparkSession, after, "node-numbers")
    return after, after.agg(F.sum("changed")).first()[0] or 0


def chosen_links(blocks: Blocks, state: DataFrame, choose: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """The links (``src``, ``dst``, as ids) for which ``choose`` is true of the numbers at both ends."""
    def run(links: pa.Table, sent: pa.Table) -> pa.Table:
        own, near, ends = _received(links, sent)
        kept = ends.ahead & choose(own[ends.node], near[ends.source])
        ids = _array(links, "ids", "i8") if links.num_rows else np.empty(0, "i8")
        block = sent["block"][0].as_py() << 32
        return pa.table({"src": ends.node[kept].astype("i8") + block, "dst": ids[ends.source[kept]]})

    return blocks.links.groupBy("block").cogroup(sent(blocks.asked, state).groupBy("block")).applyInArrow(run, "src bigint, dst bigint")


def named_numbers(blocks: Blocks, state: DataFrame, column: str) -> DataFrame:
    """Every node with its number."""
    def run(names: pa.Table, state: pa.Table) -> pa.Table:
        return pa.table({"node": names["node"], column: unpack(state["numbers"][0].as_py())[names["place"].to_numpy()]})

    return blocks.names.groupBy("block").cogroup(state.groupBy("block")).applyInArrow(run, f"node string, {column} bigint")
