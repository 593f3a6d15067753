"""Connected components of an edge table, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.slots import join_summary
from tickforge.llm.tables import written


def _relabel(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One star step: link the neighbours of every node to its smallest neighbour.

    ``both_ways`` looks at all neighbours and moves the larger ones; otherwise only
    the smaller ones count and the node itself moves with them.
    """
    near = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    if both_ways:
        near = near.union(near.select(F.col("v").alias("u"), F.col("u").alias("v")))
    joined = join_summary(near, "u", ["v"], {"least": F.min("v")}, "true").withColumn("low", F.least("u", "least"))
    if both_ways:
        moved = joined.where("v > u").select(F.col("v").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("u", "v")).alias("a"), F.col("low").alias("b"))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its smallest node.

    Alternates steps over all and over smaller neighbours until every node hangs
    directly on the smallest node of its component. The edges of a node with very many
    neighbours are aggregated and joined in many tasks. Null ends and loops are ignored.
    """
    edges = written(edges.select("a", "b").where("a <> b").distinct())
    seen = None
    if edges.isEmpty():
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    while True:
        edges = written(_relabel(_relabel(edges, True), False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
