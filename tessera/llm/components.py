"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import fresh_key, saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (src bigint, dst bigint)``.

    ``component`` is the smallest node that can be reached.  Rounds of large
    and small stars point every node at a smaller neighbour until each
    component is one star around its smallest node; the number of rounds grows
    with the logarithm of the largest component.  Every round is saved in the
    checkpoint folder, and only two numbers for each round come to the driver.
    Edges with a null end and loops are ignored; an edge table without rows
    gives a table without rows.
    """
    edges = saved(edges.filter("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
                edges.select("dst", "dst").distinct())
        state = found
        edges = saved(_small_star(_large_star(edges)))


def _lowest(edges: DataFrame) -> DataFrame:
    return fresh_key(edges.groupBy("src").agg(F.min("dst").alias("low")), "src")


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = edges.union(edges.select("dst", "src"))
    return both.join(_lowest(both), "src").filter("dst > src").select(
        F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point every smaller neighbour of a node, and the node, at the smallest one."""
    low = _lowest(edges)
    return edges.join(low, "src").filter("dst <> low").select(
        F.col("dst").alias("src"), F.col("low").alias("dst")).union(low.select("src", "low")).distinct()
