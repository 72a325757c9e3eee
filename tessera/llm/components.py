"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import store


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``links`` has two bigint columns ``node`` and ``to``. Returns one row for each node that is
    not the smallest of its component: ``node`` and ``to``, now the smallest one.

    Each round links every node's larger neighbours to its smallest one, then its smaller
    neighbours. Long chains so shrink to stars in few rounds. A node with very many links is grouped
    before it is shuffled, and the joins have one row for each node on one side.
    """
    down = F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to")
    links = store(links.where("node != to").select(*down).distinct(), "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        larger = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = store(smaller.union(least).distinct(), "links")
    return links
