"""User records: ``user_id^name^url``.

A line is valid when it is not blank, is not the header and has at least two
``^``-separated fields after trailing empty fields are dropped.  Fields are
kept exactly as written: an empty name before a URL stays ``''``, a missing
URL is null, quotes and extra fields are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import field, is_blank, split_delimited

USER_HEADER = "user_id^name^url"
USER_COLUMNS = ["user_id", "name", "url"]


def classify_user_lines(lines: DataFrame) -> DataFrame:
    """Line table plus ``fields`` (the split record) and ``reason`` (null when valid).

    Reasons, first that applies: ``blank``, ``header``, ``too_few_fields``.
    """
    fields = split_delimited("line")
    reason = (
        F.when(is_blank("line"), F.lit("blank"))
        .when(F.col("line") == F.lit(USER_HEADER), F.lit("header"))
        .when(F.size(fields) < 2, F.lit("too_few_fields"))
    )
    return lines.select("file", "offset", "line", fields.alias("fields"), reason.alias("reason"))


def validate_user_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: one row per invalid line with file, offset, line and reason."""
    return (
        classify_user_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select("file", "offset", "line", "reason")
    )


def user_columns() -> list:
    """The typed columns of a user record, taken from its ``fields``."""
    fields = F.col("fields")
    return [field(fields, i + 1).alias(name) for i, name in enumerate(USER_COLUMNS)]


def scan_users(lines: DataFrame) -> DataFrame:
    """One typed row per valid user line, repeated lines included."""
    return (
        classify_user_lines(lines)
        .filter(F.col("reason").isNull())
        .select("file", "offset", *user_columns())
    )
