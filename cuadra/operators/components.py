"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it can reach.

    Returns (node, component) for the nodes that have an edge to another node.
    Each pass re-hangs neighbours onto the smallest node nearby, first those
    above a node, then those below it, until all hang directly on the smallest
    node of their component; the number of passes grows with the logarithm of
    the graph's size. All steps are grouped minima and joins, so a node with
    very many edges is combined before the shuffle and split by adaptive
    joins. Edge rows never leave the executors.
    """
    edges = checkpoint(_distinct_downward(edges.select("a", "b")))
    before = None
    while (state := _state(edges)) != before:
        before = state
        edges = checkpoint(_hang_lower(_hang_upper(edges)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _distinct_downward(edges: DataFrame) -> DataFrame:
    """Edges without loops or repeats, from the larger node to the smaller."""
    return (edges.filter("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _hang_upper(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return _distinct_downward(both.filter("b > a").join(lowest, "a")
                              .select(F.col("b").alias("a"), F.col("low").alias("b")))


def _hang_lower(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _distinct_downward(moved.unionByName(lowest.withColumnRenamed("low", "b")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
