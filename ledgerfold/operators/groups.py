"""Groups of linked rows: connected components of a graph, without gathering it anywhere."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_smallest(links: DataFrame, *, larger: bool) -> DataFrame:
    """Hang neighbours of every node on the smallest node among them and itself.

    With ``larger``, the neighbours above the node move; otherwise the node and those below.
    """
    if larger:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    # The join keeps many neighbours of one node apart: Spark can split them.
    joined = both.join(smallest, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            smallest.select("a", F.col("root").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b); a component is its smallest node.

    Repeats two steps until nothing changes: all larger neighbours of a node move to its
    smallest one, then all smaller ones do. The links end as stars around the components'
    smallest nodes. Nodes without links are not returned. ``store`` writes a table to shared
    storage and reads it back, which cuts the lineage between the steps.
    """
    nodes = store(links.where("a <> b").select("a", "b").distinct())
    before = None
    while True:
        nodes = store(_towards_smallest(_towards_smallest(nodes, larger=True), larger=False))
        now = nodes.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = nodes.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
