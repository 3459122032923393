"""The four place and rating reports on a small hand-made fixture.

The business and review lines below are invented for this test; the
expected results are worked out by hand from the rules of each report.
"""

from __future__ import annotations

import pytest
from conftest import line_table

from reviewlens.plans import details, places, ratings
from reviewlens.plans.reports import (
    ReportSettings,
    run_reports,
    write_avg_rating,
    write_top_rated_businesses,
    write_top_rated_details,
)
from reviewlens.sources.tables import SourceTables

BUSINESS_LINES = [
    "b01^1 Oak St Palo Alto, CA^[Cafes, Food]",
    "b02^2 Elm St Stanford, CA^[Books]",
    "b02^2 Elm St Stanford, CA^[Books]",
    "b03^3 Stanford Ave Palo Alto, CA^[Bars]",
    "b04^4 Bay Rd East Palo Alto, CA^[Auto]",
    "b05^5 Oak St palo alto, CA^[Spas]",
    'b06^"Six Main St Austin, TX^[]',
    "b07^7 Main St Austin, TX^[Food]^extra",
    "b08^8 Rue Émile Montréal, QC^[Cafés]",
    "b09^9 Main St Austin, TX^[Gyms]",
    "b10^10 Main St Austin, TX^[Food]",
    "b11^11 Oak St Palo Alto, CA^[Food]",
    "b11^11 Oak St Palo Alto, CA^[Food]",
    "b12^12 Elm St Stanford, CA^[Parks]",
]

REVIEW_LINES = [
    "r01^u1^b01^5",
    "r02^u2^b01^4",
    "r03^u3^b01^4",
    "r04^u1^b02^5.0",
    "r05^u1^b02^5.0",
    "r06^u2^b03^4",
    "r07^u3^b04^3",
    "r08^u1^b04^4",
    "r09^u2^b05^3",
    "r10^u3^b06^3",
    "r11^u1^b07^3",
    "r12^u2^b08^3",
    "r13^u3^b09^2",
    "r14^u1^b10^2",
    "r15^u2^b11^1",
    "r16^u3^b99^5",
]


@pytest.fixture(scope="module")
def tables(spark):
    return SourceTables(
        business_lines=line_table(spark, {"business.txt": BUSINESS_LINES}),
        review_lines=line_table(spark, {"review.txt": REVIEW_LINES}),
    )


def test_businesses_in_place_keeps_duplicates_and_substrings(tables):
    rows = places.businesses_in_place(tables.business()).collect()
    assert sorted(r.business_id for r in rows) == ["b01", "b03", "b04", "b11", "b11"]


def test_avg_rating_is_float32_mean(tables):
    got = {r.business_id: (r.avg_rating, r.n_reviews) for r in ratings.avg_rating(tables.reviews()).collect()}
    assert got["b01"] == (pytest.approx(4.3333335, abs=1e-7), 3)
    assert got["b02"] == (5.0, 2)
    assert got["b99"] == (5.0, 1)
    assert got["b04"] == (3.5, 2)
    assert "b12" not in got
    assert len(got) == 12


def test_top_rated_order_breaks_ties_by_id(tables):
    rows = ratings.top_rated_businesses(tables.reviews()).orderBy("rank").collect()
    assert [r.business_id for r in rows] == [
        "b02", "b99", "b01", "b03", "b04", "b05", "b06", "b07", "b08", "b09",
    ]
    assert [r.rank for r in rows] == list(range(1, 11))


def test_top_rated_details_drops_ids_without_business(tables):
    rows = details.top_rated_details(tables.business(), tables.reviews()).collect()
    assert sorted(r.business_id for r in rows) == [f"b0{i}" for i in range(1, 10)]
    b01 = next(r for r in rows if r.business_id == "b01")
    assert (b01.full_address, b01.categories) == ("1 Oak St Palo Alto, CA", "[Cafes, Food]")


def test_top_rated_details_with_two_business_rows(tables):
    rows = details.top_rated_details(tables.business(), tables.reviews(), min_business_rows=2)
    assert [r.business_id for r in rows.collect()] == ["b02"]


def test_reviews_in_place_does_not_multiply_rows(tables):
    rows = places.reviews_in_place(tables.business(), tables.reviews()).collect()
    assert sorted((r.user_id, r.stars) for r in rows) == [("u1", "5.0"), ("u1", "5.0"), ("u2", "4")]


def test_text_outputs(spark, tables, fresh_dir):
    write_top_rated_businesses(tables, f"{fresh_dir}/top")
    lines = [r.value for r in spark.read.text(f"{fresh_dir}/top").collect()]
    assert lines == ["b02", "b99", "b01", "b03", "b04", "b05", "b06", "b07", "b08", "b09"]

    write_top_rated_details(tables, f"{fresh_dir}/details")
    lines = [r.value for r in spark.read.text(f"{fresh_dir}/details").collect()]
    assert "b01\t1 Oak St Palo Alto, CA [Cafes, Food] 4.3333335" in lines
    assert lines == sorted(lines)

    write_avg_rating(tables, f"{fresh_dir}/ratings")
    saved = {r.value for r in spark.read.text(f"{fresh_dir}/ratings").collect()}
    assert "b01\t4.3333335" in saved and "b02\t5.0" in saved


def test_writing_to_an_existing_folder_fails(tables, fresh_dir):
    write_avg_rating(tables, f"{fresh_dir}/ratings")
    with pytest.raises(FileExistsError):
        write_avg_rating(tables, f"{fresh_dir}/ratings")


def test_run_reports_writes_every_folder(spark, tables, fresh_dir):
    summary = run_reports(spark, tables, f"{fresh_dir}/run", ReportSettings())
    counts = {r.report: r.n_rows for r in summary.collect()}
    assert counts == {
        "quarantine/business": 0,
        "quarantine/review": 0,
        "businesses_in_place": 5,
        "top_rated_businesses": 10,
        "top_rated_details": 9,
        "reviews_in_place": 3,
        "ratings": 12,
        "top_from_saved_ratings": 10,
    }
    top = [r.value for r in spark.read.text(f"{fresh_dir}/run/top_rated_businesses").collect()]
    again = [r.value for r in spark.read.text(f"{fresh_dir}/run/top_from_saved_ratings").collect()]
    assert again == top


def test_fewer_than_k_businesses_and_no_reviews(spark):
    few = SourceTables(
        business_lines=line_table(spark, {"b.txt": ["b1^x^[A]"]}),
        review_lines=line_table(spark, {"r.txt": ["r1^u1^b1^4.5", "r2^u2^b1^4.5", "r3^u1^b2^2"]}),
    )
    rows = ratings.top_rated(few.reviews()).orderBy("rank").collect()
    assert [(r.business_id, r.avg_rating) for r in rows] == [("b1", 4.5), ("b2", 2.0)]
    empty = SourceTables(
        business_lines=line_table(spark, {"b.txt": ["b1^x^[A]"]}),
        review_lines=line_table(spark, {"r.txt": ["review_id^user_id^business_id^stars", ""]}),
    )
    assert ratings.top_rated_businesses(empty.reviews()).count() == 0
    assert ratings.rank_businesses(empty.reviews()).count() == 0


def test_conflicting_lines_keep_the_greatest_pair_and_every_file_counts(spark):
    # Made-up lines for one business spread over two delivery files.
    t = SourceTables(
        business_lines=line_table(
            spark, {"b/2025-01-01.txt": ["b1^A St Stanford^[Z]"], "b/2026-01-01.txt": ["b1^B St^[Y]", "b2^Stanford Way^[]"]}
        ),
        review_lines=line_table(spark, {"r.txt": ["r1^u1^b1^5", "r2^u2^b2^4", "r3^u3^b3^3"]}),
    )
    chosen = details.dedupe_businesses(t.business()).collect()
    assert {(r.business_id, r.full_address, r.categories, r.n_lines, r.n_variants) for r in chosen} == {
        ("b1", "B St", "[Y]", 2, 2),
        ("b2", "Stanford Way", "[]", 1, 1),
    }
    rows = places.reviews_in_place(t.business(), t.reviews()).collect()
    assert sorted((r.user_id, r.stars) for r in rows) == [("u1", "5"), ("u2", "4")]
