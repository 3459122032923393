"""Parsing of the bracketed category list of a business line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.text import _col, strip_whitespace


def category_names(c: Column | str) -> Column:
    """``[A, B, ...]`` as an array of distinct, stripped, non-empty names.

    One leading ``[`` and one trailing ``]`` are removed if present, the rest
    is split on commas and each name is stripped of surrounding white space.
    Case and accents are kept.  ``[]`` gives an empty array and null gives null.
    """
    inner = F.regexp_replace(F.regexp_replace(_col(c), r"^\[", ""), r"\]$", "")
    names = F.transform(
        F.split(inner, ",", -1),
        strip_whitespace,
    )
    return F.array_distinct(F.filter(names, lambda x: x != F.lit("")))
