"""Review records: ``review_id^user_id^business_id^stars``.

A line is valid when it is not blank, is not the header, has at least four
``^``-separated fields after trailing empty fields are dropped, and its
fourth field, stripped of surrounding white space, is a finite decimal
number.  The range of stars is not checked.  IDs are kept exactly as written,
so a business_id with a trailing space is another id.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.numbers import DECIMAL_NUMBER, is_decimal_number
from reviewlens.functions.text import (
    WHITESPACE,
    field,
    is_blank,
    split_delimited,
    strip_whitespace,
)

REVIEW_HEADER = "review_id^user_id^business_id^stars"
REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "rating"]

# A valid line as one pattern: three fields, then a number that white space
# may surround, then the end or further fields.  The header's stars are no number.
VALID_LINE = (
    rf"^(?:[^\^]*+\^){{3}}{WHITESPACE}*+{DECIMAL_NUMBER.strip('^$')}{WHITESPACE}*+(?:\^|\z)"
)


def classify_review_lines(lines: DataFrame) -> DataFrame:
    """Line table plus ``fields`` and ``reason`` (null when valid).

    Reasons, first that applies: ``blank``, ``header``, ``too_few_fields``
    (which covers an empty stars field) and ``bad_stars``.
    """
    fields = split_delimited("line")
    reason = (
        F.when(is_blank("line"), F.lit("blank"))
        .when(F.col("line") == F.lit(REVIEW_HEADER), F.lit("header"))
        .when(F.size(fields) < 4, F.lit("too_few_fields"))
        .when(~is_decimal_number(field(fields, 4)), F.lit("bad_stars"))
    )
    return lines.select("file", "offset", "line", fields.alias("fields"), reason.alias("reason"))


def validate_review_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: one row per invalid line with file, offset, line and reason."""
    return (
        classify_review_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select("file", "offset", "line", "reason")
    )


def review_columns() -> list:
    """The typed columns of a review record, taken from its ``fields``.

    ``stars`` is the text as written; ``rating`` is that text read as a
    32-bit float; ``stars_value`` is the same number in 64-bit precision, the
    input of every mean so that only the final result is rounded.
    """
    fields = F.col("fields")
    stars = field(fields, 4)
    # Valid rows already passed the number check, so the text is cast directly.
    number = strip_whitespace(stars)
    return [
        field(fields, 1).alias("review_id"),
        field(fields, 2).alias("user_id"),
        field(fields, 3).alias("business_id"),
        stars.alias("stars"),
        number.try_cast("float").alias("rating"),
        number.try_cast("double").alias("stars_value"),
    ]


def scan_reviews(lines: DataFrame) -> DataFrame:
    """One typed row per valid review line, repeated lines included.

    Keeps the lines that ``classify_review_lines`` gives no reason, but decides
    by one pattern, so that a line is split once and never beyond its stars.
    """
    fields = F.split("line", re.escape("^"), 5)
    return (
        lines.filter(F.col("line").rlike(VALID_LINE))
        .select("file", "offset", fields.alias("fields"))
        .select("file", "offset", *review_columns())
    )
