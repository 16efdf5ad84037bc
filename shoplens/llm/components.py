"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplens.llm.text import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point every node's neighbours (all larger ones, or all smaller ones) at its smallest neighbour."""
    near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = near.join(least, "a")
    if larger:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select("b", "least").unionByName(least.select(F.col("a").alias("b"), "least")).select(
            F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node with an edge: (a, b) -> (node, component).

    Each pass is written to the shared folder. It ends when a pass changes
    nothing, after about log(longest path) passes. Self loops, repeated edges and
    rows with nulls are ignored.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        edges = stored(_star(_star(edges, larger=True), larger=False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    own = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(own)
