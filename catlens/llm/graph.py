"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catlens.sources.storage import materialize

#: Edges in a partition, and the fewest partitions. Rounds over a few edges would otherwise write as many files as one over all texts.
EDGES, FEWEST = 100_000, 8


def _star(edges: DataFrame, large: bool, partitions: int) -> DataFrame:
    """Point neighbours at the smallest node around each node.

    The large star moves the neighbours above a node, the small star the node
    and its neighbours below. Either keeps the components as they are.
    """
    if large:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    if large:
        moved = edges.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.toDF("a", "b"))
    return moved.where("a != b").distinct().coalesce(partitions)


def components(edges: DataFrame) -> DataFrame:
    """Each node of the edges (a, b) with the smallest node of its component: (node, component).

    Every step halves the depth at least; it ends when no edge changes. Loops
    (a, a) and repeated edges change nothing; nodes without a neighbour are left out.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before, partitions = now, FEWEST + now[0] // EDGES
        edges = materialize(_star(_star(edges.coalesce(partitions), True, partitions), False, partitions))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct())
