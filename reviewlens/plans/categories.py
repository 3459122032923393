"""Category reports.

Categories come from each business's chosen line (see ``dedupe_businesses``)
and are exploded to one row per (business, category).  The explode runs in
the same tasks as the deduplication, so the pairs stay partitioned by
business_id and join the per-business review totals without another
shuffle.  Per-category results are partial aggregations, so a category
that holds a third of all businesses is reduced in every task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.categories import category_names
from reviewlens.operators.aggregates import mean_from_parts, sum_count_by_key
from reviewlens.operators.ranking import top_k_per_group
from reviewlens.plans.details import dedupe_businesses
from reviewlens.plans.ratings import avg_rating, best_first, delivery_month


def business_categories(business: DataFrame) -> DataFrame:
    """Distinct (business_id, category) pairs from the chosen category lists."""
    chosen = dedupe_businesses(business).select("business_id", "categories")
    return chosen.select("business_id", F.explode(category_names("categories")).alias("category"))


def category_ratings(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category: businesses, their review lines and the mean stars of those lines.

    A review counts once in each category of its business.
    """
    parts = sum_count_by_key(reviews, "business_id", "stars_value")
    joined = business_categories(business).join(parts, "business_id", "left")
    return (
        joined.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("n_businesses"),
            F.coalesce(F.sum("value_count"), F.lit(0)).cast("long").alias("value_count"),
            F.sum("value_sum").alias("value_sum"),
        )
        .select(
            "category",
            "n_businesses",
            F.col("value_count").alias("n_reviews"),
            mean_from_parts().alias("avg_rating"),
        )
    )


def top_rated_per_category(
    business: DataFrame, reviews: DataFrame, k: int = 3, m: int = 5
) -> DataFrame:
    """The k best-rated businesses of every category, among those with at least m reviews."""
    ratings = avg_rating(reviews).filter(F.col("n_reviews") >= F.lit(m))
    candidates = business_categories(business).join(ratings, "business_id")
    ranked = top_k_per_group(candidates, "category", best_first(), k)
    return ranked.select("category", "rank", "business_id", "avg_rating", "n_reviews")


def category_rating_trend(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category and delivery month: review lines and mean stars of its businesses.

    Reviews are first reduced to (sum, count) per business and month, then
    joined to the (business, category) pairs on business_id, so the review
    table is shuffled only in partially aggregated form.  Months come from
    the delivery date in the file name; a review counts once in each
    category of its business.
    """
    parts = (
        reviews.withColumn("delivery_month", delivery_month())
        .groupBy("business_id", "delivery_month")
        .agg(
            F.sum("stars_value").alias("value_sum"),
            F.count(F.lit(1)).alias("value_count"),
        )
    )
    joined = business_categories(business).join(parts, "business_id")
    return (
        joined.groupBy("category", "delivery_month")
        .agg(
            F.sum("value_count").cast("long").alias("value_count"),
            F.sum("value_sum").alias("value_sum"),
        )
        .select(
            "category",
            "delivery_month",
            F.col("value_count").alias("n_reviews"),
            mean_from_parts().alias("avg_rating"),
        )
    )
