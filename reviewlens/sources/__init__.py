"""Sources and sinks: line tables, record parsers with quarantine, text outputs."""

from reviewlens.sources.business import (
    BUSINESS_HEADER,
    classify_business_lines,
    scan_business,
    validate_business_lines,
)
from reviewlens.sources.lines import (
    LINE_SCHEMA,
    lines_with_offsets,
    read_line_table,
    read_text_lines,
)
from reviewlens.sources.ratings import classify_rating_lines, scan_ratings, validate_rating_lines
from reviewlens.sources.reviews import (
    REVIEW_HEADER,
    classify_review_lines,
    scan_reviews,
    validate_review_lines,
)
from reviewlens.sources.tables import SourceTables
from reviewlens.sources.users import classify_user_lines, scan_users, validate_user_lines

__all__ = [
    "BUSINESS_HEADER",
    "LINE_SCHEMA",
    "REVIEW_HEADER",
    "SourceTables",
    "classify_business_lines",
    "classify_rating_lines",
    "classify_review_lines",
    "classify_user_lines",
    "lines_with_offsets",
    "read_line_table",
    "read_text_lines",
    "scan_business",
    "scan_ratings",
    "scan_reviews",
    "scan_users",
    "validate_business_lines",
    "validate_rating_lines",
    "validate_review_lines",
    "validate_user_lines",
]
