"""Place reports: businesses whose address contains a place name, and their reviews.

A place matches as an exact, case-sensitive substring of ``full_address``,
so "East Palo Alto" counts for "Palo Alto" and a "Stanford Way" counts for
"Stanford".  The set of matching business ids is small next to the review
table; it is broadcast when its measured size allows, so reviews are
filtered in the map tasks without a shuffle, and the hot business that lies
in a place costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import contains_text
from reviewlens.operators.aggregates import mean_from_parts, sum_count_by_key
from reviewlens.operators.joins import broadcast_if_small, semi_join
from reviewlens.operators.ranking import top_k, top_k_per_group
from reviewlens.plans.ratings import avg_rating, best_first

DEFAULT_PLACES = ("Palo Alto", "Stanford", "East Palo Alto")


def businesses_in_place(business: DataFrame, place: str = "Palo Alto") -> DataFrame:
    """The id of every valid business line whose address contains ``place``.

    One row per matching line: repeated lines and repeated ids each count.
    """
    return business.filter(contains_text("full_address", place)).select("business_id")


def place_business_ids(business: DataFrame, place: str) -> DataFrame:
    """Distinct ids of the businesses in ``place``."""
    return businesses_in_place(business, place).distinct()


def place_reviews(business: DataFrame, reviews: DataFrame, place: str) -> DataFrame:
    """Valid review lines of businesses in ``place``, duplicates kept.

    The matching business lines go straight into the semi join: a business
    on several lines does not multiply reviews, so no shuffle is spent on
    de-duplicating them.
    """
    return semi_join(
        reviews, businesses_in_place(business, place), "business_id", distinct_keys=False
    )


def reviews_in_place(business: DataFrame, reviews: DataFrame, place: str = "Stanford") -> DataFrame:
    """User and star text of every review of a business in ``place``.

    A business on several matching lines does not multiply rows; a repeated
    review line gives a row each time.  Stars stay as written.
    """
    return place_reviews(business, reviews, place).select("user_id", "stars")


def top_rated_in_place(
    business: DataFrame, reviews: DataFrame, place: str = "Palo Alto", k: int = 10
) -> DataFrame:
    """The k best-rated businesses in ``place``, with rating and review count.

    Reviews are narrowed to the place before the aggregation, so only the
    place's reviews are shuffled.
    """
    ratings = avg_rating(place_reviews(business, reviews, place))
    return top_k(ratings, best_first(), k).select("rank", "business_id", "avg_rating", "n_reviews")


def reviewers_in_place_named(
    business: DataFrame, reviews: DataFrame, users: DataFrame, place: str = "Stanford"
) -> DataFrame:
    """The rows of ``reviews_in_place`` with the reviewer's profile name added.

    A left join on the exact user_id: reviews without a profile keep a null
    name.  The join shuffles by user_id; a hot reviewer is split by adaptive
    execution's skew handling.
    """
    rows = place_reviews(business, reviews, place).select("user_id", "stars")
    names = users.select("user_id", "name")
    return rows.join(names, "user_id", "left").select("user_id", "name", "stars")


def place_reviews_per_user(
    business: DataFrame, reviews: DataFrame, place: str = "Stanford"
) -> DataFrame:
    """Per reviewer: reviews given to businesses in ``place`` and mean stars there."""
    rows = place_reviews(business, reviews, place)
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("stars_value").cast("float").alias("avg_given"),
    )


def place_business_pairs(business: DataFrame, places: list[str]) -> DataFrame:
    """Distinct (place, business_id) pairs of the businesses in each place."""
    matches = F.array(*[F.when(contains_text("full_address", p), F.lit(p)) for p in places])
    return (
        business.select("business_id", F.explode(matches).alias("place"))
        .filter(F.col("place").isNotNull())
        .distinct()
    )


def place_top_reviewers(
    business: DataFrame,
    reviews: DataFrame,
    users: DataFrame,
    places: Sequence[str] = DEFAULT_PLACES,
    k: int = 3,
) -> DataFrame:
    """Per place, the k reviewers with the most valid reviews there, with their names.

    Reviews meet the (place, business) pairs in a measured broadcast join,
    are counted per (place, user) with partial aggregation, and are ranked
    per place with a limit applied before the shuffle.  Profile names are
    looked up for the winners only: the profile table is filtered to them
    in its map tasks.  The winners, at most k for each place, are broadcast
    unmeasured.  Order: reviews descending, then user_id.
    """
    places = list(dict.fromkeys(places))
    pairs = broadcast_if_small(place_business_pairs(business, places))
    counts = (
        reviews.select("business_id", "user_id")
        .join(pairs, "business_id")
        .groupBy("place", "user_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    )
    top = top_k_per_group(counts, "place", [F.desc("n_reviews"), F.asc("user_id")], k)
    names = users.select("user_id", "name").join(F.broadcast(top), "user_id", "left_semi")
    return top.join(F.broadcast(names), "user_id", "left").select(
        "place", "rank", "user_id", "name", "n_reviews"
    )


def place_rating_summary(
    business: DataFrame, reviews: DataFrame, places: Sequence[str] = DEFAULT_PLACES
) -> DataFrame:
    """Per place: distinct businesses, their review lines, and the mean stars.

    Reviews are first reduced to one (sum, count) row per business; those
    are joined to the (place, business) pairs, so the review table is
    shuffled only in partially aggregated form.  A place with no business
    still gets a row, with zero counts and a null mean.
    """
    places = list(dict.fromkeys(places))
    spark = business.sparkSession
    pairs = place_business_pairs(business, places)
    parts = sum_count_by_key(reviews, "business_id", "stars_value")
    per_place = (
        pairs.join(parts, "business_id", "left")
        .groupBy("place")
        .agg(
            F.count(F.lit(1)).alias("n_businesses"),
            F.coalesce(F.sum("value_count"), F.lit(0)).cast("long").alias("value_count"),
            F.sum("value_sum").alias("value_sum"),
        )
    )
    wanted = spark.createDataFrame([(p,) for p in places], "place string")
    return wanted.join(per_place, "place", "left").select(
        "place",
        F.coalesce(F.col("n_businesses"), F.lit(0)).cast("long").alias("n_businesses"),
        F.coalesce(F.col("value_count"), F.lit(0)).cast("long").alias("n_reviews"),
        mean_from_parts().alias("avg_rating"),
    )
