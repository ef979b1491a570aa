"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embertide.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with.

    ``edges`` has long columns ``a`` and ``b``; nodes without an edge are not
    returned. Each step hangs every node on the smallest neighbour, first
    among larger and then among smaller ones, until all edges of a component
    meet in its smallest node. That takes about as many steps as the logarithm
    of the number of nodes. Every step is written out, so none is repeated
    when an executor is lost.
    """
    spark = edges.sparkSession

    def step(pairs: DataFrame, larger: bool) -> DataFrame:
        near = pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v")
        if larger:
            near = near.unionByName(near.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root"))
        moved = near.join(least, "u")
        if larger:
            moved = moved.where("v > u")
        hung = moved.select(F.col("v").alias("a"), F.col("root").alias("b"))
        own = least.where("u > root").select(F.col("u").alias("a"), F.col("root").alias("b"))
        return (hung if larger else hung.unionByName(own)).where("a != b").distinct()

    def mark(pairs: DataFrame):
        return pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    current = materialize(edges.select("a", "b").where("a != b").distinct(), spark, "component-edges")
    before = None
    while (now := mark(current)) != before:
        before = now
        current = materialize(step(step(current, True), False), spark, "component-edges")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
