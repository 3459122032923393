"""Sorting, top-k and ranking.

* ``top_k`` keeps the first k rows of a total order.  Spark plans it as a
  per-task top-k followed by a merge of k rows per task, never a full sort.
* ``top_k_per_group`` uses a ``row_number`` filter, which Spark turns into a
  group limit applied in every map task before the shuffle, so a category
  holding a third of all businesses ships only k rows per task.
* ``rank_all`` numbers every row of a global order.  A window without a
  partition would pull all rows into one task; instead the rows are range
  partitioned and sorted, each row gets its position inside its partition,
  and a table with one row per partition supplies the partition's start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.sources.storage import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def top_k(df: DataFrame, order: Sequence[Column], k: int, *, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (fewer if there are fewer), numbered from 1.

    This is a row limit: ``order`` should be a total order (end it with a
    unique key) for the result to be fully determined.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    order: Sequence[Column],
    k: int,
    *,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered 1..k within the group."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def rank_all(df: DataFrame, order: Sequence[Column], *, rank_name: str = "rank") -> DataFrame:
    """Every row with its 1-based position in the global ``order``.

    The sorted rows are checkpointed to the session's checkpoint folder, so
    the per-partition counts and the numbering read the same partitioning
    even if an executor is lost and a stage is recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = df.columns
    numbered = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True)
    part = F.shiftright("_rid", _POSITION_BITS)
    pos = F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = numbered.groupBy(part.alias("_part")).agg((F.max(pos) + 1).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    # One row per partition of the sort: bounded by the shuffle partition count.
    ranked = numbered.join(F.broadcast(starts), part == F.col("_part"))
    return ranked.select(*cols, (F.col("_start") + pos + F.lit(1)).alias(rank_name))
