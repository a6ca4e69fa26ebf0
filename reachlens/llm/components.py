"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.sources.tables import saved


def _towards_minimum(edges: DataFrame, minimum: DataFrame) -> DataFrame:
    """Links every neighbour of a node to the smallest node around it."""
    return edges.join(minimum, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node but the roots.

    ``edges`` has ``a`` and ``b`` of one orderable type. Each step links the
    larger neighbours of every node, then the smaller ones, to the smallest, until
    only stars remain; the number of steps grows with the logarithm of the
    longest path. Steps are aggregates and joins on single edges, so a node with
    any number of neighbours needs no task of its own.
    """
    edges = edges.where(F.col("a") != F.col("b"))
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = saved(edges, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        edges = saved(_towards_minimum(both.where(F.col("b") > F.col("a")), around).distinct(), "components")
        below = edges.groupBy("a").agg(F.min("b").alias("least"))
        smaller = _towards_minimum(edges, below)
        edges = smaller.unionByName(below.withColumnRenamed("least", "b")).distinct()
