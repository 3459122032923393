"""Number parsing and rendering for star and rating text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.text import _col, strip_whitespace

# A finite decimal number written with ASCII digits: an optional sign,
# digits with an optional fraction, or a bare fraction (4, 4.0, 4.5, -1, .5).
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def is_decimal_number(c: Column | str) -> Column:
    """True when the text, stripped of surrounding white space, is a decimal number.

    Null text is not a number.  The range is not checked, so 0, 9 and -1
    pass; NaN, null, ``4,5``, ``-`` and words do not.
    """
    return F.coalesce(strip_whitespace(c).rlike(DECIMAL_NUMBER), F.lit(False))


def parse_float32(c: Column | str) -> Column:
    """The stripped text read as the nearest 32-bit float; null when not a number."""
    stripped = strip_whitespace(c)
    return F.when(stripped.rlike(DECIMAL_NUMBER), stripped.try_cast("float"))


def parse_double(c: Column | str) -> Column:
    """The stripped text read as a 64-bit float, for exact sums of star values."""
    stripped = strip_whitespace(c)
    return F.when(stripped.rlike(DECIMAL_NUMBER), stripped.try_cast("double"))


def mean_float32(c: Column | str) -> Column:
    """Aggregate: the arithmetic mean of the values, rounded to a 32-bit float.

    The sum runs in 64-bit floating point, which is exact for star values
    (whole and half numbers) far beyond any realistic review count, so the
    only rounding is the final one to 32 bits.
    """
    return F.avg(_col(c).cast("double")).cast("float")


def float32_text(c: Column | str) -> Column:
    """Render a 32-bit float as the JVM writes it, such as 5.0 or 4.3333335."""
    return _col(c).cast("float").cast("string")
