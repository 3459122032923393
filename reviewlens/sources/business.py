"""Business records: ``business_id^full_address^categories``.

A line is valid when it is not blank, is not the header and has at least two
``^``-separated fields after trailing empty fields are dropped.  Fields are
kept exactly as written: an empty address stays ``''``, a missing categories
field is null, quotes and extra fields are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import field, is_blank, split_delimited

BUSINESS_HEADER = "business_id^full_address^categories"
BUSINESS_COLUMNS = ["business_id", "full_address", "categories"]


def classify_business_lines(lines: DataFrame) -> DataFrame:
    """Line table plus ``fields`` (the split record) and ``reason`` (null when valid).

    Reasons, first that applies: ``blank``, ``header``, ``too_few_fields``.
    """
    fields = split_delimited("line")
    reason = (
        F.when(is_blank("line"), F.lit("blank"))
        .when(F.col("line") == F.lit(BUSINESS_HEADER), F.lit("header"))
        .when(F.size(fields) < 2, F.lit("too_few_fields"))
    )
    return lines.select("file", "offset", "line", fields.alias("fields"), reason.alias("reason"))


def validate_business_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: one row per invalid line with file, offset, line and reason."""
    return (
        classify_business_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select("file", "offset", "line", "reason")
    )


def business_columns() -> list:
    """The typed columns of a business record, taken from its ``fields``."""
    fields = F.col("fields")
    return [field(fields, i + 1).alias(name) for i, name in enumerate(BUSINESS_COLUMNS)]


def typed_business(classified: DataFrame) -> DataFrame:
    """Valid rows of a classified business table as typed columns."""
    return classified.filter(F.col("reason").isNull()).select(
        "file", "offset", *business_columns()
    )


def scan_business(lines: DataFrame) -> DataFrame:
    """One typed row per valid business line, repeated lines included."""
    return typed_business(classify_business_lines(lines))
