"""Row filters and projections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reviewlens.functions.text import contains_text


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose ``column`` contains ``text`` anywhere, case-sensitively.

    On Parquet input the test is pushed into the scan as a string-contains
    filter.
    """
    return df.filter(contains_text(column, text))


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The named columns, duplicates kept."""
    return df.select(*columns)
