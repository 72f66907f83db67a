"""Connected components of a graph of integer ids, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestwise.llm.storage import written


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Join every node's larger (or else smaller) neighbours to the smallest
    id around that node."""
    near = _both_ways(edges) if larger else edges.select(F.greatest("a", "b").alias("a"),
                                                          F.least("a", "b").alias("b"))
    lowest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    linked = near.join(lowest, "a")
    if larger:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b), where component is
    the smallest id that links reach.  Each round rewires the graph towards
    stars around those smallest ids; the rounds needed grow with the logarithm
    of the longest chain."""
    edges = edges.where("a <> b").select("a", "b").distinct()
    before = None
    while True:
        edges = written(_star(_star(edges, True), False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")) \
        .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component"))
                     .distinct())
