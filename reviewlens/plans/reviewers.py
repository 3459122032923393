"""Reviewers: their current profiles, their bias, and ratings without that bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.aggregates import latest_per_key
from reviewlens.operators.effects import two_way_effects
from reviewlens.operators.joins import lookup_join
from reviewlens.plans.details import dedupe_businesses
from reviewlens.plans.integrity import dedupe_reviews


def latest_user_profiles(users: DataFrame) -> DataFrame:
    """One row per user_id: its newest valid line, and how many valid lines it has."""
    latest = latest_per_key(
        users, "user_id", ["file", "offset"], ["name", "url"], count_name="n_lines"
    )
    return latest.select("user_id", "name", "url", "file", "offset", "n_lines")


def reviews_with_details(reviews: DataFrame, business: DataFrame, users: DataFrame) -> DataFrame:
    """Every current review with its reviewer's name and its business's details.

    Details are null where no row has the id.  ``users`` has one row per user_id.
    """
    current = dedupe_reviews(reviews).select("review_id", "user_id", "business_id", "rating")
    details = dedupe_businesses(business).select("business_id", "full_address", "categories")
    wide = lookup_join(current, details, "business_id")
    wide = lookup_join(wide, users.select("user_id", "name"), "user_id")
    return wide.select(
        "review_id", "user_id", "name", "business_id", "full_address", "categories", "rating"
    )


def reviewer_rating_bias(reviews: DataFrame, m: int = 5) -> DataFrame:
    """Per reviewer with at least ``m`` valid lines, the mean of stars minus business mean.

    Negative is harsh, positive generous.  Lines are summed per reviewer and
    business first; a hot business is then one row per reviewer.
    """
    means = reviews.groupBy("business_id").agg(F.avg("stars_value").alias("_mean"))
    pairs = reviews.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("stars_value").alias("_stars")
    )
    above = F.sum(F.col("_stars") - F.col("_n") * F.col("_mean"))
    return (
        lookup_join(pairs, means, "business_id")
        .groupBy("user_id")
        .agg(F.sum("_n").alias("n_reviews"), above.alias("_above"))
        .filter(F.col("n_reviews") >= F.lit(m))
        .select("user_id", "n_reviews", F.round(F.col("_above") / F.col("n_reviews"), 9).alias("bias"))
    )


def adjusted_business_ratings(
    reviews: DataFrame, w: float = 5.0, tolerance: float = 2e-4
) -> DataFrame:
    """Rating of each business with the harshness or generosity of its reviewers taken out.

    Every review is modelled as the overall mean plus a number of its reviewer
    plus a number of its business; ``w`` pulls both numbers towards zero.  No
    rating is more than ``tolerance`` stars off the least-squares solution.
    Current reviews with 1 to 5 stars count.
    """
    ratings = dedupe_reviews(reviews).filter(F.col("rating").between(1, 5))
    mean, businesses = two_way_effects(
        ratings, "user_id", "business_id", "rating", w=w, tolerance=tolerance
    )
    return businesses.select(
        "business_id",
        (F.lit(mean) + F.col("effect")).alias("adjusted_rating"),
        F.col("n").alias("n_reviews"),
    )
