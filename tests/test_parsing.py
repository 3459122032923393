"""Line validation and typed parsing on odd, hand-made lines.

All lines here are made up for the test.
"""

from __future__ import annotations

import numpy as np
from conftest import line_table
from pyspark.sql import functions as F

from reviewlens.functions import category_names, float32_text, split_delimited, split_whitespace
from reviewlens.sources import (
    scan_business,
    scan_ratings,
    scan_reviews,
    validate_business_lines,
    validate_rating_lines,
    validate_review_lines,
)


def test_split_delimited_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame(
        [("a^b^",), ("a^^c",), ("",), ("^^^",), ("a",), ("a^b^c^d^e",)], "line string"
    )
    got = [r.f for r in df.select(split_delimited("line").alias("f")).collect()]
    assert got == [["a", "b"], ["a", "", "c"], [""], [""], ["a"], ["a", "b", "c", "d", "e"]]


def test_split_whitespace_mixes_tabs_and_spaces(spark):
    df = spark.createDataFrame([("id\t4.5",), ("id  \t 3.0 \t",), ("id",)], "line string")
    got = [r.f for r in df.select(split_whitespace("line").alias("f")).collect()]
    assert got == [["id", "4.5"], ["id", "3.0"], ["id"]]


def test_business_quarantine_reasons(spark):
    lines = line_table(
        spark,
        {
            "b.txt": [
                "business_id^full_address^categories",
                "",
                "   ",
                "lone_id",
                "id^",
                "id1^^[Food]",
                "id2^Palo Alto",
                "id3^Palo Alto^",
                'id4^"Quoted St^[]^extra',
            ]
        },
    )
    bad = {r.line: r.reason for r in validate_business_lines(lines).collect()}
    assert bad == {
        "business_id^full_address^categories": "header",
        "": "blank",
        "   ": "blank",
        "lone_id": "too_few_fields",
        "id^": "too_few_fields",
    }
    good = {r.business_id: (r.full_address, r.categories) for r in scan_business(lines).collect()}
    assert good == {
        "id1": ("", "[Food]"),
        "id2": ("Palo Alto", None),
        "id3": ("Palo Alto", None),
        "id4": ('"Quoted St', "[]"),
    }


def test_review_quarantine_reasons(spark):
    lines = line_table(
        spark,
        {
            "r.txt": [
                "review_id^user_id^business_id^stars",
                "\t",
                "r1^u1^b1",
                "r2^u1^b1^",
                "r3^u1^b1^abc",
                "r4^u1^b1^4 stars",
                "r5^u1^b1^n/a",
                "r6^u1^b1^*****",
                "r7^u1^b1^ 5",
                "r8^u1^b1^4\t",
                "r9^u1^b1^4.5",
                "r10^u1^b1^9",
                "r11^u1^b1^-1",
                "r12^u1^b1 ^3^useful=3",
            ]
        },
    )
    bad = {r.line: r.reason for r in validate_review_lines(lines).collect()}
    assert bad == {
        "review_id^user_id^business_id^stars": "header",
        "\t": "blank",
        "r1^u1^b1": "too_few_fields",
        "r2^u1^b1^": "too_few_fields",
        "r3^u1^b1^abc": "bad_stars",
        "r4^u1^b1^4 stars": "bad_stars",
        "r5^u1^b1^n/a": "bad_stars",
        "r6^u1^b1^*****": "bad_stars",
    }
    good = {r.review_id: (r.business_id, r.stars, r.rating) for r in scan_reviews(lines).collect()}
    assert good == {
        "r7": ("b1", " 5", 5.0),
        "r8": ("b1", "4\t", 4.0),
        "r9": ("b1", "4.5", 4.5),
        "r10": ("b1", "9", 9.0),
        "r11": ("b1", "-1", -1.0),
        "r12": ("b1 ", "3", 3.0),
    }


def test_every_line_is_valid_or_quarantined(spark):
    lines = line_table(spark, {"r.txt": ["", "x", "a^b^c^4", "a^b^c^x", "a^b^c^4^z"]})
    valid = {(r.file, r.offset) for r in scan_reviews(lines).collect()}
    bad = {(r.file, r.offset) for r in validate_review_lines(lines).collect()}
    assert valid.isdisjoint(bad)
    assert valid | bad == {(r.file, r.offset) for r in lines.collect()}


def test_ratings_file_lines(spark):
    lines = line_table(
        spark,
        {
            "ratings/part-0": [
                "b1\t4.3333335",
                "b2   5.0  ",
                "b3 \t 3.5",
                "b4\tNaN",
                "b5\tnull",
                "b6\t",
                "b7\t4,5",
                "b8\t-",
                "",
                "b9",
            ]
        },
    )
    good = {r.business_id: r.avg_rating for r in scan_ratings(lines).collect()}
    assert set(good) == {"b1", "b2", "b3"}
    assert good["b1"] == float(np.float32("4.3333335"))
    reasons = {r.line: r.reason for r in validate_rating_lines(lines).collect()}
    assert reasons["b4\tNaN"] == "bad_rating"
    assert reasons["b6\t"] == "too_few_fields"
    assert reasons[""] == "blank"


def test_category_names(spark):
    df = spark.createDataFrame(
        [("[Food, Cafes,  Food]",), ("[]",), (None,), ("[Cafés, Cafes, ]",), ("Bars",)],
        "categories string",
    )
    got = [r.c for r in df.select(category_names("categories").alias("c")).collect()]
    assert got == [["Food", "Cafes"], [], None, ["Cafés", "Cafes"], ["Bars"]]


def test_float32_text_matches_the_ratings_file_format(spark):
    df = spark.createDataFrame([(13.0 / 3,), (5.0,), (3.5,)], "x double")
    got = [r.t for r in df.select(float32_text(F.col("x")).alias("t")).collect()]
    assert got == ["4.3333335", "5.0", "3.5"]


def test_float32_text_is_the_shortest_text_for_star_means(spark):
    values = sorted({float(np.float32(n / d)) for d in range(1, 61) for n in range(d, 5 * d + 1)})
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.select("v", float32_text(F.col("v")).alias("t")).collect()

    def shortest(v: float) -> str:
        text = np.format_float_positional(np.float32(v), unique=True)
        return text + "0" if text.endswith(".") else text

    assert [r.t for r in got] == [shortest(r.v) for r in got]
