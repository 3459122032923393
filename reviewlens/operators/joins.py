"""Joins: size-checked broadcast semi and anti joins, and the shuffle join.

A broadcast ships a whole table to every executor, so it is only safe for a
side whose size is known to be small.  ``broadcast_if_small`` measures the
side first (row count and bytes, in one aggregation) and falls back to a
shuffle join beyond the limits.
In the shuffle case a hot key on the fact side is split by adaptive
execution's skew-join handling, provided the key side reaches the join
straight from a shuffle (see ``semi_join``'s ``distinct_keys``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default limits for a broadcast side: ten million rows and 256 MiB of key
# and value text.  Both are checked on the actual data before broadcasting.
DEFAULT_MAX_BROADCAST_ROWS = 10_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 << 20


def measure(df: DataFrame) -> tuple[int, int]:
    """Row count and an upper estimate of the data bytes of a DataFrame."""
    size_terms = [
        F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + F.lit(8)
        for c in df.columns
    ]
    row_bytes = size_terms[0]
    for term in size_terms[1:]:
        row_bytes = row_bytes + term
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def is_small(df: DataFrame) -> bool:
    """Whether a table of this size may be broadcast by default."""
    rows, size = measure(df)
    return rows <= DEFAULT_MAX_BROADCAST_ROWS and size <= DEFAULT_MAX_BROADCAST_BYTES


def broadcast_if_small(
    df: DataFrame,
    *,
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Mark ``df`` for broadcast when it is proven small, else return it as is.

    The measurement computes ``df`` once more and keeps nothing: cached rows
    would be matched by plan and returned for a later read of the same folder,
    even after new files arrived.
    """
    rows, size = measure(df)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def _key_side(
    keys: DataFrame, cols: list[str], distinct_keys: bool, max_rows: int, max_bytes: int
) -> DataFrame:
    """The measured key side: broadcast when small, else joined by a shuffle."""
    side = keys.select(*cols)
    if distinct_keys:
        side = side.distinct()
    return broadcast_if_small(side, max_rows=max_rows, max_bytes=max_bytes)


def semi_join(
    fact: DataFrame,
    keys: DataFrame,
    on: str | Sequence[str],
    *,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    distinct_keys: bool = True,
) -> DataFrame:
    """Rows of ``fact`` whose key occurs in ``keys``; repeated keys never multiply rows.

    With ``distinct_keys`` the keys are de-duplicated (a partially aggregated
    shuffle) before they are measured, which pays off when ``keys`` is a large
    table with many repeats.  A semi join is correct either way.  Leave it
    off when the fact side may hold a hot key and the keys are nearly unique:
    if the keys are too large to broadcast, both inputs then reach the join
    straight from a shuffle, which is what lets adaptive execution split the
    hot key over several tasks (a de-duplicated side keeps the partitioning
    of its aggregation and hides the join from that rule).
    """
    cols = [on] if isinstance(on, str) else list(on)
    side = _key_side(keys, cols, distinct_keys, max_broadcast_rows, max_broadcast_bytes)
    return fact.join(side, cols, "left_semi")


def anti_join(
    fact: DataFrame,
    keys: DataFrame,
    on: str | Sequence[str],
    *,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    distinct_keys: bool = True,
) -> DataFrame:
    """Rows of ``fact`` whose key occurs nowhere in ``keys`` (exact match).

    ``distinct_keys`` works as in ``semi_join``.
    """
    cols = [on] if isinstance(on, str) else list(on)
    side = _key_side(keys, cols, distinct_keys, max_broadcast_rows, max_broadcast_bytes)
    return fact.join(side, cols, "left_anti")


def lookup_join(
    fact: DataFrame,
    side: DataFrame,
    on: str,
    *,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    small: bool | None = None,
) -> DataFrame:
    """Every row of ``fact`` with the columns that ``side`` has for its text or long key, or nulls.

    ``side`` has one row per key.  It is broadcast when measured small; pass
    ``small`` where a table of the same keys was measured before.  Beyond
    that both inputs are shuffled by the reversed (or negated) key: that partitioning
    serves this join alone, so adaptive execution can split a hot key even if
    an input was just aggregated by it.
    """
    if small is None:
        rows, size = measure(side)
        small = rows <= max_broadcast_rows and size <= max_broadcast_bytes
    if small:
        return fact.join(F.broadcast(side), on, "left")
    turned = F.reverse(on) if dict(side.dtypes)[on] == "string" else F.bitwise_not(on)
    keyed = side.withColumn("_reversed", turned).drop(on).hint("merge")
    return fact.withColumn("_reversed", turned).join(keyed, "_reversed", "left").drop("_reversed")


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join that lets neither side be broadcast: both sides are
    partitioned by the key and merged, so neither needs to fit in memory."""
    return left.join(right.hint("merge"), on, how)
