"""Set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_tagged(rows: DataFrame, other: DataFrame) -> DataFrame:
    """``UNION ALL`` of two differently shaped inputs into one record type.

    Columns are matched by name; a column missing on one side is null there,
    so the null pattern of a row tells which input it came from.  Duplicates
    are kept.
    """
    return rows.unionByName(other, allowMissingColumns=True)
