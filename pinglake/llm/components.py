"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pinglake.llm.tables import written
from pinglake.operators import components


def connected_components(links: DataFrame) -> DataFrame:
    """:func:`pinglake.operators.components.connected_components`, with steps that are deleted with those of the search."""
    return components.connected_components(links, written)


def joined_components(known_components: DataFrame, links: DataFrame) -> DataFrame:
    """``known_components`` after further ``links`` between any nodes. Only whole
    components are connected anew, so the work grows with the new links."""
    known = lambda side: known_components.select(F.col("node").alias(side), F.col("component").alias(f"component_{side}"))
    between = (links.join(known("a"), "a", "left").join(known("b"), "b", "left")
               .select(F.coalesce("component_a", "a").alias("a"), F.coalesce("component_b", "b").alias("b")).where("a <> b"))
    merged = connected_components(between)
    moved = known_components.join(merged.toDF("component", "root"), "component", "left").select(
        "node", F.coalesce("root", "component").alias("component"))
    return written(moved.unionByName(merged.join(known_components, "node", "left_anti")), "components")
