"""Properties that hold for any input: order, partitioning and duplicates do not matter."""

from __future__ import annotations

from conftest import data_folder
from pyspark.sql import functions as F

from reviewlens.plans import details, places, ratings
from reviewlens.sources.tables import SourceTables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark):
    t = SourceTables.from_folder(spark, data_folder("sf0.01"))
    shuffled = SourceTables(
        business_lines=t.business_lines.repartition(3, F.rand(seed=7)),
        review_lines=t.review_lines.repartition(11, F.rand(seed=11)),
    )
    for build in (
        lambda s: ratings.avg_rating(s.reviews()),
        lambda s: ratings.top_rated_businesses(s.reviews()),
        lambda s: details.dedupe_businesses(s.business()),
        lambda s: details.top_rated_details(s.business(), s.reviews()),
        lambda s: places.reviews_in_place(s.business(), s.reviews()),
    ):
        assert _rows(build(t)) == _rows(build(shuffled))


def test_repeating_business_lines_leaves_place_reviews_and_details_unchanged(spark):
    t = SourceTables.from_folder(spark, data_folder("sf0.01"))
    doubled = SourceTables(
        business_lines=t.business_lines.unionByName(t.business_lines),
        review_lines=t.review_lines,
    )
    assert _rows(places.reviews_in_place(t.business(), t.reviews())) == _rows(
        places.reviews_in_place(doubled.business(), doubled.reviews())
    )
    assert _rows(details.top_rated_details(t.business(), t.reviews())) == _rows(
        details.top_rated_details(doubled.business(), doubled.reviews())
    )


def test_top_k_is_a_prefix_of_top_k_plus_one_and_of_the_full_ranking(spark):
    reviews = SourceTables.from_folder(spark, data_folder("sf0.01")).reviews()
    full = [r.business_id for r in ratings.rank_businesses(reviews).orderBy("rank").collect()]
    for k in (1, 5, 10, 25):
        top = [r.business_id for r in ratings.top_rated_businesses(reviews, k).orderBy("rank").collect()]
        assert top == full[:k]


def test_rank_all_gives_consecutive_ranks(spark):
    reviews = SourceTables.from_folder(spark, data_folder("odd")).reviews()
    ranked = ratings.rank_businesses(reviews).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(ranked) + 1))
    ordered = sorted(ranked, key=lambda r: r["rank"])
    keys = [(-r.avg_rating, r.business_id.encode("utf-8")) for r in ordered]
    assert keys == sorted(keys)
