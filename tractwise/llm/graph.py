"""Connected components of very large edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.tables import saved


def _pointed(edges: DataFrame, upward: bool) -> DataFrame:
    """Point the neighbours of every node at the least node among them.

    Upward, only greater neighbours move; otherwise a node moves with its lesser ones.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    if upward:
        moved = edges.join(least, "u").where("v > u").select(F.col("v").alias("a"), F.least("u", "least").alias("b"))
    else:
        moved = edges.join(least, "u").select(F.col("v").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges ``a``, ``b``; a component is its least node.

    Alternates two steps that each shorten paths until all nodes point at the
    least one, in a number of rounds that grows with the logarithm of the size.
    Neighbour lists are never gathered, and every round is written, so a lost
    executor repeats one round at most.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    before = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        up = _pointed(both, upward=True)
        down = up.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        edges = saved(_pointed(down, upward=False), "edges")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
