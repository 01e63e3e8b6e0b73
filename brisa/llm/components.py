"""Connected components of an edge list, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.llm.store import saved


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of an undirected edge list; the
    component is its smallest node.

    Each round links every neighbour of a node to the smallest of them, first
    for the larger neighbours and then for the smaller ones.  Only sums reach
    the driver, and each round is written to the shared work folder.  Nodes
    without an edge, and self-loops, are not returned; an empty edge list gives
    an empty table.
    """
    links = saved(
        edges.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        links = saved(_star(_star(links, larger=True), larger=False), "links")
        now = links.agg(
            F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("u", "v") % 1_000_003)
        ).first()
        if now == state:
            break
        state = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct()
    )


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to its smallest one."""
    if larger:
        links = links.union(links.select("v", "u"))
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    moved = links.join(smallest, "u")
    if larger:
        moved = moved.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            smallest.select("u", F.col("m").alias("v"))
        )
    return moved.filter(F.col("u") != F.col("v")).distinct()
