"""Connected components of a graph that is given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import spread_join, written


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the component's smallest node, for edges ``a, b`` of longs.

    Large-star and small-star steps take turns: each links a node's neighbours
    to the smallest of them, which shortens paths exponentially.  Edges are
    never gathered; they are written to the shared folder after each turn.
    Nodes without an edge to another node are left out.
    """
    edges = written(
        edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = written(_star(_star(both, larger=True), larger=False))
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` (only larger or smaller ones) to the smallest."""
    low = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    linked = spread_join(edges, low, "a")
    if larger:
        out = linked.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = linked.select(
            F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e")
        ).select(F.col("e.a").alias("a"), F.col("e.low").alias("b"))
    return out.filter("a != b").distinct()


def _state(edges: DataFrame) -> tuple[int, int]:
    """Number of edges and a digest of their set."""
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
    return row["n"], row["x"]
