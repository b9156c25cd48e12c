"""Connected components of a graph of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.session import stored


def connected_components(links: DataFrame, store: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for every node
    with a link. ``links`` has ``a`` and ``b``, two different numbers; ``store``
    keeps each step's links.

    Two steps take turns until nothing changes, after a few rounds even for
    long chains. First, the larger neighbours of each node are linked to its
    smallest neighbour, then the smaller ones. Every step only needs the
    smallest neighbour of each node, a minimum that partial aggregation
    finds however many neighbours there are.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = store(_link_smaller(_link_larger(links)), "components")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(smallest, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("root").alias("b"))).distinct()
