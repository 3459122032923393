"""Grouped aggregations.

All of these are algebraic (sum, count, max over a struct), so Spark runs a
partial aggregation in every map task before the shuffle.  A key that holds
a third of all rows is reduced to one row per task before it is exchanged,
which is what keeps hot businesses and hot users from overloading a reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.numbers import mean_float32


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def mean_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    value: str,
    *,
    mean_name: str = "avg_rating",
    count_name: str | None = "n_reviews",
) -> DataFrame:
    """Per key, the mean of ``value`` rounded to a 32-bit float, and the row count.

    The mean is unweighted and has no minimum count; every row counts, so a
    repeated row counts twice.  Keys without rows are absent.
    """
    aggs = [mean_float32(value).alias(mean_name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*_names(key)).agg(*aggs)


def sum_count_by_key(df: DataFrame, key: str | Sequence[str], value: str) -> DataFrame:
    """Per key, ``value_sum`` (64-bit) and ``value_count``: the mergeable parts of a mean."""
    return df.groupBy(*_names(key)).agg(
        F.sum(F.col(value).cast("double")).alias("value_sum"),
        F.count(F.lit(1)).alias("value_count"),
    )


def mean_from_parts(sum_col: str = "value_sum", count_col: str = "value_count"):
    """The 32-bit mean of pre-aggregated parts; null for a zero count."""
    return F.when(
        F.col(count_col) > 0, (F.col(sum_col) / F.col(count_col)).cast("float")
    )


def one_row_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    values: Sequence[str],
    *,
    count_name: str | None = None,
    variants_name: str | None = None,
) -> DataFrame:
    """Collapse each key's rows to one, taking all ``values`` from a single row.

    The row kept is the one whose ``values`` tuple is greatest, comparing
    left to right by code point with null lowest, so the choice never
    depends on file or partition order.  Optionally counts the key's rows
    and its distinct value tuples.
    """
    keys = _names(key)
    chosen = F.max(F.struct(*values)).alias("_chosen")
    aggs = [chosen]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    if variants_name:
        aggs.append(F.count_distinct(F.struct(*values)).alias(variants_name))
    out = df.groupBy(*keys).agg(*aggs)
    extra = [c for c in (count_name, variants_name) if c]
    return out.select(*keys, *[F.col(f"_chosen.{v}").alias(v) for v in values], *extra)


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    *,
    count_name: str | None = None,
) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple (such as file, offset).

    Implemented as a max over a struct that leads with the order columns, a
    partial aggregation that needs no sort and no window over the key.
    """
    keys = _names(key)
    aggs = [F.max(F.struct(*order, *values)).alias("_latest")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(*keys).agg(*aggs)
    picked = [F.col(f"_latest.{c}").alias(c) for c in [*values, *order]]
    return out.select(*keys, *picked, *([count_name] if count_name else []))


def having_count(
    df: DataFrame, key: str | Sequence[str], threshold: int, *, count_name: str = "n_rows"
) -> DataFrame:
    """Keys with more than ``threshold`` rows, with their row count."""
    return (
        df.groupBy(*_names(key))
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > F.lit(threshold))
    )
