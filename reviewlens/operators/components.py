"""Connected components of an edge table with text keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.joins import is_small, lookup_join
from reviewlens.sources.storage import stored


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least key of its component, for every key in edges ``a``, ``b``.

    Every node takes the least root among its neighbours' and its own, and then
    the root of that root, so roots travel ever farther.  Only one row per edge
    and node is kept, and the least root is found before the shuffle in part.
    """
    edges = edges.select("a", "b")
    edges = stored(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    least = F.least(F.min("a"), F.min("b")).alias("root")
    roots = stored(edges.groupBy("a").agg(least).withColumnRenamed("a", "node"))
    small = is_small(roots)
    while True:
        near = lookup_join(edges, roots.withColumnRenamed("node", "b"), "b", small=small)
        near = near.groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = stored(
            roots.join(near, "node").select(
                "node", F.col("root").alias("old"), F.least("root", "near").alias("root")
            )
        )
        farther = lower.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = stored(
            lookup_join(lower, farther, "root", small=small).select(
                "node", "old", F.col("next").alias("root")
            )
        )
        roots = moved.select("node", "root")
        if moved.filter("old != root").isEmpty():
            return roots
