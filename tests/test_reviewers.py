"""Reviewer reports, listing history and text reports on small invented rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from conftest import counted_lines, data_folder, line_table

from reviewlens import jobs
from reviewlens.__main__ import main
from reviewlens.operators.effects import two_way_effects
from reviewlens.operators.joins import lookup_join
from reviewlens.plans import details, integrity, listing_then, quality, ratings, reviewers
from reviewlens.plans.reports import text_reports
from reviewlens.sources.business import scan_business
from reviewlens.sources.reviews import scan_reviews
from reviewlens.sources.tables import SourceTables
from reviewlens.sources.users import scan_users, validate_user_lines


def test_newest_user_line_wins_and_bad_lines_are_quarantined(spark):
    lines = line_table(
        spark,
        {
            "2025-01-01.txt": ["user_id^name^url", "u1^Ann^x", "u2^ Bo ^y^more", " ", "u3^Cy"],
            "2025-02-01.txt": ["u1^^z", "u2", "u2^^", "u3^Cy"],
        },
    )
    rows = {r.user_id: r for r in reviewers.latest_user_profiles(scan_users(lines)).collect()}
    assert {u: (r.name, r.url, r.n_lines) for u, r in rows.items()} == {
        "u1": ("", "z", 2),
        "u2": (" Bo ", "y", 1),
        "u3": ("Cy", None, 2),
    }
    reasons = [r.reason for r in validate_user_lines(lines).orderBy("file", "offset").collect()]
    assert reasons == ["header", "blank", "too_few_fields", "too_few_fields"]


def test_history_counts_a_return_to_old_values_as_a_version(spark):
    lines = line_table(
        spark,
        {"1.txt": ["b^x^[A]", "b^x^[A]"], "2.txt": ["b^x^[A]", "b^x"], "3.txt": ["b^x", "b^x^[A]"]},
    )
    rows = details.business_history(scan_business(lines)).orderBy("version").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (1, "x", "[A]", 3, "1.txt", "2.txt"),
        (2, "x", None, 2, "2.txt", "3.txt"),
        (3, "x", "[A]", 1, "3.txt", None),
    ]


@pytest.mark.parametrize("n_ranges", [None, 7, 60])
def test_history_of_a_hot_business_is_spread_and_equals_a_direct_reading(spark, n_ranges):
    """One listing has most lines and changes often; ranges begin and end within its versions."""
    rng = np.random.default_rng(8)
    files = {}
    for day in range(1, 21):
        hot = [f"hot^{'xyz'[v]}^[A]" for v in np.repeat(rng.integers(0, 3, 30), rng.integers(1, 9, 30))]
        files[f"2025-01-{day:02}.txt"] = hot + [f"b{i}^{rng.integers(0, 2)}" for i in range(9)]
    lines = line_table(spark, files).repartition(5)
    want, last = {}, {}
    for name, rows in files.items():
        for business, *values in (row.split("^") for row in rows):
            versions = want.setdefault(business, [])
            if last.get(business) != values:
                if versions:
                    versions[-1][3] = name
                versions.append([values, 0, name, None])
            versions[-1][1] += 1
            last[business] = values
    got = {}
    for r in details.business_history(scan_business(lines), n_ranges).orderBy("business_id", "version").collect():
        versions = got.setdefault(r.business_id, [])
        versions.append([[v for v in r[2:4] if v is not None], *r[4:]])
        assert r.version == len(versions)
    assert got == want


def test_bias_is_the_distance_from_the_means_of_the_businesses(spark):
    lines = line_table(spark, {"1.txt": ["r1^u^b^5", "r2^v^b^1", "r2^v^b^1", "r3^u^c^2"]})
    rows = reviewers.reviewer_rating_bias(scan_reviews(lines), m=2).collect()
    bias = {r.user_id: (r.n_reviews, r.bias) for r in rows}
    assert bias == {"u": (2, round((5 - 7 / 3) / 2, 9)), "v": (2, round(1 - 7 / 3, 9))}


def test_adjusted_ratings_equal_the_exact_solution(spark):
    reviews = jobs.dedupe_reviews(spark, data_folder("sf0.001")).toPandas()
    reviews = reviews[reviews.rating.between(1, 5)]
    users, u = np.unique(reviews.user_id, return_inverse=True)
    businesses, b = np.unique(reviews.business_id, return_inverse=True)
    design = np.zeros((len(reviews), len(users) + len(businesses)))
    design[np.arange(len(reviews)), u] = 1
    design[np.arange(len(reviews)), len(users) + b] = 1
    mean = reviews.rating.astype(float).mean()
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (reviews.rating.astype(float) - mean)
    )
    expected = dict(zip(businesses, mean + effects[len(users) :]))
    rows = jobs.adjusted_business_ratings(spark, data_folder("sf0.001")).collect()
    assert {r.business_id for r in rows} == set(expected)
    assert sum(r.n_reviews for r in rows) == len(reviews)
    for r in rows:
        assert r.adjusted_rating == pytest.approx(expected[r.business_id], rel=1e-3)


def test_effects_on_dense_uneven_pairs_equal_the_exact_solution(spark):
    """Here reviewers and businesses are so entangled that fitting them in turn stalls."""
    rng = np.random.default_rng(4)
    u = (300 * rng.random(300_000) ** 2).astype(int)
    b = (300 * rng.random(300_000) ** 3 + u / 3).astype(int) % 300
    value = np.clip(np.round(3 + rng.normal(size=300)[u] + rng.normal(size=300)[b]), 1, 5)
    counts = np.zeros((300, 300))
    np.add.at(counts, (u, b), 1)
    above = value - value.mean()
    matrix = np.block([[np.diag(counts.sum(1)), counts], [counts.T, np.diag(counts.sum(0))]])
    right = np.concatenate([np.bincount(u, above, 300), np.bincount(b, above, 300)])
    exact = np.linalg.solve(matrix + 5 * np.eye(600), right)[300:]
    rows = spark.createDataFrame(pd.DataFrame({"u": u.astype(str), "b": b.astype(str), "value": value}))
    mean, effects = two_way_effects(rows, "u", "b", "value", w=5.0, tolerance=1e-4)
    assert mean == pytest.approx(value.mean())
    got = {int(r.b): r.effect for r in effects.collect()}
    assert set(got) == set(b)
    assert max(abs(got[i] - exact[i]) for i in got) <= 1e-4


def test_adjusted_ratings_of_no_reviews(spark):
    lines = line_table(spark, {"1.txt": ["r1^u^b^9"]})
    assert reviewers.adjusted_business_ratings(scan_reviews(lines)).collect() == []


def test_lookup_join_gives_the_same_rows_without_a_broadcast(spark):
    fact = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    side = spark.createDataFrame([("a", "x"), ("c", "y")], "k string, w string")
    rows = [
        sorted(lookup_join(fact, side, "k", max_broadcast_rows=n).select("v", "w").collect())
        for n in (10, 0)
    ]
    assert rows[0] == rows[1] == [(1, "x"), (2, "x"), (3, None), (4, None)]


def test_lookup_join_by_numbers_gives_the_same_rows_without_a_broadcast(spark):
    fact = spark.createDataFrame([(1, 1), (12, 2), (21, 3), (None, 4)], "k long, v int")
    side = spark.createDataFrame([(12, "x"), (-2, "y")], "k long, w string")
    for small in (True, False):
        joined = lookup_join(fact, side, "k", small=small)
        assert dict(joined.dtypes)["k"] == "bigint"
        assert sorted(joined.select("v", "w").collect()) == [(1, None), (2, "x"), (3, None), (4, None)]


def test_text_reports_from_text_files(spark, fresh_dir):
    for name, lines in {
        "business": ["b1^1 Oak St Palo Alto, CA^[Cafes]", "b2^2 Elm  St Stanford, CA"],
        "review": ["r1^u1^b1^4", "r2^u2^b1^4.0", "r3^u1^b2^ 5"],
    }.items():
        (spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{fresh_dir}/{name}"))
    tables = SourceTables.from_text(
        spark, business=f"{fresh_dir}/business", review=f"{fresh_dir}/review"
    )
    rows = sorted(tuple(r) for r in text_reports(spark, tables, f"{fresh_dir}/out").collect())
    assert rows == [
        ("businesses_in_place", "b1"),
        ("reviews_in_place", "u1\t 5"),
        ("top_rated_businesses", "b1"),
        ("top_rated_businesses", "b2"),
        ("top_rated_details", "b1\t1 Oak St Palo Alto, CA [Cafes] 4.0"),
        ("top_rated_details", "b2\t2 Elm  St Stanford, CA  5.0"),
    ]
    arguments = ["text-report", "top_rated_businesses", "--review", f"{fresh_dir}/review"]
    assert main([*arguments, "--out", f"{fresh_dir}/top"]) == 0
    assert [r.value for r in spark.read.text(f"{fresh_dir}/top").collect()] == ["b2", "b1"]
    with pytest.raises(FileExistsError):
        main([*arguments, "--out", f"{fresh_dir}/top"])


def test_text_reports_parse_each_line_once_and_rank_once(spark, fresh_dir, monkeypatch):
    # Made-up lines: a repeated one, one without categories, empty ids and one without fields.
    businesses = ["b1^1 Oak St Stanford^[Cafes]", "b1^1 Oak St Stanford^[Cafes]", "^Palo Alto", "x"]
    reviews = ["r1^u1^b1^4", "r1^u1^b1^4", "^^^5", "r2^u2^b2^ 3", "", "r3^u1^b1^bad"]
    business_lines, businesses_read = counted_lines(spark, {"business": businesses})
    review_lines, reviews_read = counted_lines(spark, {"review": reviews})
    rankings = []
    average = ratings.avg_rating
    monkeypatch.setattr(ratings, "avg_rating", lambda df: rankings.append(1) or average(df))
    tables = SourceTables(business_lines, review_lines)
    rows = sorted(tuple(r) for r in text_reports(spark, tables, f"{fresh_dir}/out").collect())
    assert rows == [
        ("businesses_in_place", ""),
        ("reviews_in_place", "u1\t4"),
        ("reviews_in_place", "u1\t4"),
        ("top_rated_businesses", ""),
        ("top_rated_businesses", "b1"),
        ("top_rated_businesses", "b2"),
        ("top_rated_details", "\tPalo Alto  5.0"),
        ("top_rated_details", "b1\t1 Oak St Stanford [Cafes] 4.0"),
    ]
    best_first = spark.read.text(f"{fresh_dir}/out/top_rated_businesses").collect()
    assert [r.value for r in best_first] == ["", "b1", "b2"]
    assert (businesses_read.value, reviews_read.value) == (len(businesses), len(reviews))
    assert len(rankings) == 1


def test_reviews_get_the_listing_of_their_first_delivery_in_one_pass(spark):
    # Made-up lines: a correction to another business, an empty id, and a file without a date.
    reviews = {
        "2025-01-01.txt": ["r1^u1^b1^4", "r2^u1^b2^3"],
        "2025-02-01.txt": ["r1^u1^b1^4", "r2^u1^b1^5", "^u2^b1^1", "r3^u2^^2"],
        "undated.txt": ["r4^u3^b1^2"],
    }
    businesses = {
        "2025-01-01.txt": ["b1^Old St^[Cafes]"],
        "2025-02-01.txt": ["b1^New St", "b2^Late St^[Bars]", "^No id St"],
    }
    lines, read = counted_lines(spark, reviews)
    business = scan_business(line_table(spark, businesses))
    found = listing_then.reviews_with_listing_then(scan_reviews(lines), business)
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[0]) == [
        ("", "u2", "b1", 1.0, "2025-02-01", 2, "New St", None),
        ("r1", "u1", "b1", 4.0, "2025-01-01", 1, "Old St", "[Cafes]"),
        ("r2", "u1", "b1", 5.0, "2025-01-01", 1, "Old St", "[Cafes]"),
        ("r3", "u2", "", 2.0, "2025-02-01", 1, "No id St", None),
        ("r4", "u3", "b1", 2.0, None, None, None, None),
    ]
    assert read.value == sum(map(len, reviews.values()))


def test_ingest_writes_ratings_and_users_with_their_quarantine(spark, fresh_dir):
    tables = SourceTables.from_folder(spark, data_folder("odd"))
    quality.ingest(tables, f"{fresh_dir}/typed")
    for table, report in (("rating", "validate_rating_lines"), ("user", "validate_user_lines")):
        got = quality.read_quarantine(spark, f"{fresh_dir}/typed", table).collect()
        want = getattr(jobs, report)(spark, data_folder("odd")).collect()
        assert sorted(map(repr, got)) == sorted(map(repr, want)) != []


def test_updated_review_table_holds_the_correction(spark, fresh_dir):
    old = scan_reviews(line_table(spark, {"1.txt": ["r1^u^b^5", "r2^u^c^3"]}))
    new = scan_reviews(line_table(spark, {"2.txt": ["r1^u^b^1"]}))
    target = integrity.write_updated_reviews(integrity.dedupe_reviews(old), new, f"{fresh_dir}/reviews")
    rows = {r.review_id: (r.rating, r.n_lines) for r in spark.read.parquet(target).collect()}
    assert rows == {"r1": (1.0, 2), "r2": (3.0, 1)}
