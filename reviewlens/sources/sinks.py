"""Text and table outputs.

Text outputs are unquoted lines, one record per line, written through
``write_atomically``: the target folder must not exist, and it appears only
once the whole write has finished.  Null values are written as empty text so
that fields never shift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.numbers import float32_text
from reviewlens.sources.storage import write_atomically


def _text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def write_lines(
    df: DataFrame,
    value: Column,
    target: str,
    *,
    ordered_by: list | None = None,
    single_file: bool = False,
) -> str:
    """Write one line per row.

    Without ``ordered_by`` every task writes its own file in parallel.  With
    it the rows are range partitioned and sorted, so the part files hold
    consecutive ranges in file-name order and the writers still run in
    parallel.  ``single_file`` merges the sorted ranges into one file, for
    small results such as a top-k list.
    """
    if ordered_by is None:
        out = df.select(value.alias("value"))
    else:
        out = df.orderBy(*ordered_by)
        if single_file:
            out = out.coalesce(1)
        out = out.select(value.alias("value"))
    return write_atomically(out, target, fmt="text")


def write_keys(
    df: DataFrame,
    key: str,
    target: str,
    *,
    ordered_by: list | None = None,
    single_file: bool = False,
) -> str:
    """One key per line."""
    return write_lines(df, _text(key), target, ordered_by=ordered_by, single_file=single_file)


def write_key_value(
    df: DataFrame,
    key: str,
    value: Column | str,
    target: str,
    *,
    ordered_by: list | None = None,
    single_file: bool = False,
) -> str:
    """``key<TAB>value`` lines."""
    line = F.concat(_text(key), F.lit("\t"), _text(value))
    return write_lines(df, line, target, ordered_by=ordered_by, single_file=single_file)


def write_ratings_file(ratings: DataFrame, target: str) -> str:
    """``business_id<TAB>rating`` lines, the rating as the JVM prints a 32-bit float."""
    return write_key_value(ratings, "business_id", float32_text("avg_rating"), target)


def write_details(details: DataFrame, target: str, *, single_file: bool = False) -> str:
    """``business_id<TAB>full_address categories rating`` lines, by business_id."""
    value = F.concat_ws(
        " ", _text("full_address"), _text("categories"), _text(float32_text("avg_rating"))
    )
    return write_key_value(
        details, "business_id", value, target, ordered_by=["business_id"], single_file=single_file
    )


def write_table(df: DataFrame, target: str, *, partition_by: list[str] | None = None) -> str:
    """A Parquet table in a new folder, optionally partitioned."""
    return write_atomically(df, target, fmt="parquet", partition_by=partition_by)


def write_keyed_table(df: DataFrame, key: list[str], target: str) -> str:
    """A Parquet table clustered by ``key`` in a new folder.

    Rows are range partitioned and sorted by the key, so every file holds a
    disjoint, sorted key range and Parquet's min/max statistics let a lookup
    or a key-range filter skip the other files.  The range bounds come from
    a sample, so a hot key still spreads over files by the rest of the sort.
    """
    clustered = df.repartitionByRange(*key).sortWithinPartitions(*key)
    return write_atomically(clustered, target, fmt="parquet")
