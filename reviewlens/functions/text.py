"""Column expressions for positional text records.

The business, review and ratings files carry no quoting or escaping: a record
is a line and its fields are found by splitting on a delimiter.  These
helpers build those splits as JVM-side column expressions so that parsing
stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character, as Python's str.isspace() sees it: ASCII
# white space, the information separators U+001C..U+001F, NEL and every
# Unicode space separator (category Z).  Written for Java regular expressions.
WHITESPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x85\p{Z}]"

# The same characters listed out, for the trim functions: tab, line feed,
# vertical tab, form feed, carriage return, U+001C..U+001F, space, NEL,
# no-break space, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F
# and U+3000.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def is_blank(c: Column | str) -> Column:
    """True for an empty line, a line of white space only, or a null line.

    A line whose first character is not white space is decided without
    looking further, so the full trim runs only on the rare lines that start
    with white space.
    """
    c = _col(c)
    first = F.substring(c, 1, 1)
    return (
        F.when(c.isNull() | (F.octet_length(c) == 0), F.lit(True))
        .when(F.instr(F.lit(WHITESPACE_CHARS), first) == 0, F.lit(False))
        .otherwise(strip_whitespace(c) == F.lit(""))
    )


def split_delimited(c: Column | str, delimiter: str = "^") -> Column:
    """Split on a literal delimiter and drop trailing empty fields.

    This is the field list a Java ``String.split`` gives for the line, so
    ``a^b^`` has two fields and ``a^^c`` three.  The empty line keeps one
    empty field.
    """
    c = _col(c)
    # Right-trimming walks the whole value, so it runs only when needed.
    trimmed = F.when(F.endswith(c, F.lit(delimiter)), F.rtrim(c, F.lit(delimiter))).otherwise(c)
    return F.split(trimmed, re.escape(delimiter), -1)


def split_whitespace(c: Column | str) -> Column:
    """Drop trailing white space, then split on runs of white space."""
    trimmed = F.regexp_replace(_col(c), f"{WHITESPACE}+$", "")
    return F.split(trimmed, f"{WHITESPACE}+", -1)


def field(fields: Column, position: int) -> Column:
    """Field at a 1-based position, or null when the record is shorter."""
    return F.get(fields, position - 1)


def contains_text(c: Column | str, text: str) -> Column:
    """Exact, case-sensitive substring test; code points compare as they are."""
    return _col(c).contains(text)


def delivery_date(file: Column | str) -> Column:
    """The first ``YYYY-MM-DD`` in the name of a delivered file, as text, or null."""
    date = F.regexp_extract(_col(file), "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    return F.when(date != F.lit(""), date)
