"""Scalar column expressions: splitting, white space, numbers and categories."""

from reviewlens.functions.categories import category_names
from reviewlens.functions.numbers import (
    DECIMAL_NUMBER,
    float32_text,
    is_decimal_number,
    mean_float32,
    parse_double,
    parse_float32,
)
from reviewlens.functions.text import (
    WHITESPACE,
    contains_text,
    delivery_date,
    field,
    is_blank,
    split_delimited,
    split_whitespace,
    strip_whitespace,
)

__all__ = [
    "DECIMAL_NUMBER",
    "WHITESPACE",
    "category_names",
    "contains_text",
    "delivery_date",
    "field",
    "float32_text",
    "is_blank",
    "is_decimal_number",
    "mean_float32",
    "parse_double",
    "parse_float32",
    "split_delimited",
    "split_whitespace",
    "strip_whitespace",
]
