"""Random lines: the Spark parsers agree with a direct Python reading of the rules.

Lines are generated from an alphabet of delimiters, every kind of white
space, digits, signs, dots and letters; they are made up for the test.
"""

from __future__ import annotations

import re

from conftest import line_table
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlens.sources import validate_business_lines, validate_review_lines
from reviewlens.sources.business import scan_business
from reviewlens.sources.reviews import scan_reviews

ALPHABET = "^^^ \t\xa0　\x1c45.-+abéx"
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
REVIEW_HEADER = "review_id^user_id^business_id^stars"
BUSINESS_HEADER = "business_id^full_address^categories"

lines_strategy = st.lists(
    st.one_of(
        st.text(alphabet=ALPHABET, max_size=24),
        st.builds(
            lambda a, b, c, d: "^".join([a, b, c, d]),
            *[st.text(alphabet=ALPHABET, max_size=6) for _ in range(4)],
        ),
        st.sampled_from([REVIEW_HEADER, BUSINESS_HEADER, "", " ", "r^u^b^ 4.5 ", "r^u^b^4^"]),
    ),
    min_size=1,
    max_size=120,
)


def fields_of(line: str) -> list[str]:
    return line.rstrip("^").split("^")


def review_reason(line: str) -> str | None:
    if line.strip() == "":
        return "blank"
    if line == REVIEW_HEADER:
        return "header"
    f = fields_of(line)
    if len(f) < 4:
        return "too_few_fields"
    if not DECIMAL.fullmatch(f[3].strip()):
        return "bad_stars"
    return None


def business_reason(line: str) -> str | None:
    if line.strip() == "":
        return "blank"
    if line == BUSINESS_HEADER:
        return "header"
    if len(fields_of(line)) < 2:
        return "too_few_fields"
    return None


@settings(max_examples=6, deadline=None)
@given(lines_strategy)
def test_review_lines_follow_the_rules(spark, lines):
    table = line_table(spark, {"r.txt": lines})
    by_offset = dict(zip([r.offset for r in table.collect()], lines))
    bad = {r.offset: r.reason for r in validate_review_lines(table).collect()}
    expected_bad = {o: review_reason(line) for o, line in by_offset.items() if review_reason(line)}
    assert bad == expected_bad
    good = {r.offset: (r.review_id, r.user_id, r.business_id, r.stars, r.rating) for r in scan_reviews(table).collect()}
    expected_good = {}
    for o, line in by_offset.items():
        if review_reason(line) is None:
            f = fields_of(line)
            expected_good[o] = (f[0], f[1], f[2], f[3], float(f[3].strip()))
    assert good.keys() == expected_good.keys()
    for o, row in good.items():
        assert row[:4] == expected_good[o][:4]
        assert abs(row[4] - expected_good[o][4]) <= 1e-6 * max(1.0, abs(expected_good[o][4]))


@settings(max_examples=6, deadline=None)
@given(lines_strategy)
def test_business_lines_follow_the_rules(spark, lines):
    table = line_table(spark, {"b.txt": lines})
    by_offset = dict(zip([r.offset for r in table.collect()], lines))
    bad = {r.offset: r.reason for r in validate_business_lines(table).collect()}
    assert bad == {o: business_reason(line) for o, line in by_offset.items() if business_reason(line)}
    good = {r.offset: (r.business_id, r.full_address, r.categories) for r in scan_business(table).collect()}
    expected = {}
    for o, line in by_offset.items():
        if business_reason(line) is None:
            f = fields_of(line)
            expected[o] = (f[0], f[1], f[2] if len(f) > 2 else None)
    assert good == expected
