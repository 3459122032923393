"""Saved ratings files: ``business_id``, white space, rating.

Such a file is written by the average-rating job and read back by the
ranking job.  Trailing white space is removed and the line is split on runs
of white space (tabs and spaces alike).  A line is valid when it has at
least two fields and the second is a finite decimal number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.numbers import is_decimal_number, parse_float32
from reviewlens.functions.text import field, is_blank, split_whitespace


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Line table plus ``fields`` and ``reason``: ``blank``, ``too_few_fields`` or ``bad_rating``."""
    fields = split_whitespace("line")
    reason = (
        F.when(is_blank("line"), F.lit("blank"))
        .when(F.size(fields) < 2, F.lit("too_few_fields"))
        .when(~is_decimal_number(field(fields, 2)), F.lit("bad_rating"))
    )
    return lines.select("file", "offset", "line", fields.alias("fields"), reason.alias("reason"))


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """The quarantine of a ratings file: file, offset, line and reason."""
    return (
        classify_rating_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select("file", "offset", "line", "reason")
    )


def rating_columns() -> list:
    """The typed columns of a ratings line, taken from its ``fields``."""
    fields = F.col("fields")
    return [
        field(fields, 1).alias("business_id"),
        parse_float32(field(fields, 2)).alias("avg_rating"),
    ]


def scan_ratings(lines: DataFrame) -> DataFrame:
    """One row per valid line: file, offset, business_id and avg_rating (32-bit float)."""
    return (
        classify_rating_lines(lines)
        .filter(F.col("reason").isNull())
        .select("file", "offset", *rating_columns())
    )
