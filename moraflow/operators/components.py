"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moraflow.config import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node its links lead to, for each
    node of ``links`` (columns ``src`` and ``dst``, of one ordered type).

    Each step points every node at the smallest node near it, first from the
    larger side of its links and then from the smaller, until all links are
    stars around their component's smallest node.  The steps needed grow with
    the logarithm of the longest chain.  A node with very many links is only
    ever aggregated, never collected, and each step is a written table, so a
    lost executor costs no earlier step."""
    edges = links.where("src <> dst").select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct()
    edges = materialize(edges, "links")
    while True:
        spread = _to_smallest(edges, larger_side=True)
        joined = materialize(_to_smallest(spread, larger_side=False), "links")
        if _same(edges, joined):
            return joined.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                joined.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        edges = joined


def _to_smallest(edges: DataFrame, larger_side: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest among them and itself:
    its larger neighbours, or else itself and its smaller ones."""
    near = edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if larger_side:
        near = near.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
    smallest = near.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low"))
    found = near.join(smallest, "node")
    moved = found.where("near > node" if larger_side else "near <> low").select(F.col("near").alias("a"), F.col("low").alias("b"))
    if not larger_side:
        moved = moved.unionByName(smallest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _same(x: DataFrame, y: DataFrame) -> bool:
    """Whether two tables of distinct links are equal, by count and two sums of
    row hashes."""
    mark = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))]
    return x.agg(*mark).first() == y.agg(*mark).first()
