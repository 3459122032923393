"""Reviewers who give the same stars to the same businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.components import connected
from reviewlens.operators.joins import semi_join
from reviewlens.plans.integrity import dedupe_reviews
from reviewlens.sources.storage import stored

VERDICT = ["business_id", "rating"]


def dense_core(edges: DataFrame, p: int, q: int) -> DataFrame:
    """The largest part of ``edges`` in which every ``user_id`` has ``p`` and every verdict ``q``.

    Edges of keys with too few are taken away, which can leave others with too
    few, until none is.  Repeated edges count once.
    """
    def with_enough(edges: DataFrame, key: list[str], least: int) -> DataFrame:
        counts = edges.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
        return semi_join(edges, stored(counts.select(*key)), key, distinct_keys=False)

    # Repeated edges only raise a count, so a verdict with too few of them can go before they are merged.
    edges = stored(with_enough(stored(edges), VERDICT, q).distinct())
    left = edges.count()
    while left:
        edges = stored(with_enough(edges, ["user_id"], p))
        edges = stored(with_enough(edges, VERDICT, q))
        before, left = left, edges.count()
        if left == before:
            break
    return edges


def reviewers_acting_together(reviews: DataFrame, p: int = 8, q: int = 5) -> DataFrame:
    """Reviewers who share at least ``p`` verdicts that at least ``q`` of them gave, and those verdicts.

    A verdict is a business with a rating, from current reviews.  The rows are
    the largest set of reviewers and verdicts that supports itself in this way.
    ``group_id`` is the least reviewer that common verdicts lead to.
    """
    core = dense_core(dedupe_reviews(reviews).select("user_id", *VERDICT), p, q)
    # One link per reviewer and verdict, to the least reviewer who gave it, connects all who did.
    least = core.groupBy(*VERDICT).agg(F.min("user_id").alias("b"))
    groups = connected(core.join(least, VERDICT).select(F.col("user_id").alias("a"), "b"))
    return core.join(groups.withColumnRenamed("node", "user_id"), "user_id").select(
        "user_id", "business_id", "rating", F.col("root").alias("group_id")
    )
