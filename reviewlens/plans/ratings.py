"""Rating reports over the typed review table.

Every report here starts with one grouped aggregation of the valid review
lines.  Partial aggregation in the map tasks collapses a hot business (one
may hold a tenth or more of all reviews) before the shuffle, so no reducer
sees more than one row per business per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.functions.numbers import mean_float32
from reviewlens.operators.aggregates import mean_by_key
from reviewlens.operators.ranking import rank_all, top_k, top_k_per_group


def best_first() -> list:
    """Best first: highest 32-bit mean, then business_id ascending by code point."""
    return [F.desc("avg_rating"), F.asc("business_id")]


def avg_rating(reviews: DataFrame) -> DataFrame:
    """Per business_id: the mean stars as a 32-bit float and the number of valid lines.

    Unweighted, no minimum count; a repeated line counts each time.
    """
    return mean_by_key(reviews, "business_id", "stars_value")


def top_rated(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k best-rated businesses with rank, avg_rating and n_reviews."""
    return top_k(avg_rating(reviews), best_first(), k).select(
        "rank", "business_id", "avg_rating", "n_reviews"
    )


def top_rated_businesses(
    reviews: DataFrame, k: int = 10, *, top: DataFrame | None = None
) -> DataFrame:
    """The ids of the k best-rated businesses, best first, with their rank.

    ``top`` is the result of ``top_rated``, if it is known already.
    """
    top = top_rated(reviews, k) if top is None else top
    return top.select("rank", "business_id")


def rank_businesses(reviews: DataFrame) -> DataFrame:
    """Every rated business with its 1-based position in the best-first order.

    Ranks are distinct and consecutive; equal ratings are ordered by id.
    """
    return rank_all(avg_rating(reviews).select("business_id", "avg_rating"), best_first())


def top_from_saved_ratings(saved: DataFrame, k: int = 10) -> DataFrame:
    """The first k rows of a saved ratings file, best first.

    A row limit: a line repeated in the file is its own row and can take
    two ranks.
    """
    return top_k(saved.select("business_id", "avg_rating"), best_first(), k).select(
        "rank", "business_id", "avg_rating"
    )


def top_rated_min_reviews(reviews: DataFrame, k: int = 10, m: int = 5) -> DataFrame:
    """The k best-rated businesses among those with at least m valid reviews."""
    candidates = avg_rating(reviews).filter(F.col("n_reviews") >= F.lit(m))
    return top_k(candidates, best_first(), k).select("rank", "business_id", "avg_rating", "n_reviews")


def most_reviewed_businesses(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k businesses with the most valid review lines."""
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    return top_k(counts, [F.desc("n_reviews"), F.asc("business_id")], k).select(
        "rank", "business_id", "n_reviews"
    )


def business_review_stats(reviews: DataFrame) -> DataFrame:
    """Per business: reviews, distinct reviewers, and mean, lowest and highest rating."""
    return reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("user_id").alias("n_users"),
        mean_float32("stars_value").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def stars_histogram(reviews: DataFrame) -> DataFrame:
    """Review count per (business_id, rating); `5`, `5.0` and ` 5` are one value."""
    return reviews.groupBy("business_id", "rating").agg(F.count(F.lit(1)).alias("n_reviews"))


def user_review_stats(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews written, distinct businesses, and mean stars given."""
    return reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("business_id").alias("n_businesses"),
        mean_float32("stars_value").alias("avg_given"),
    )


def approx_distinct_reviewers(reviews: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct reviewers per business, with the exact review count.

    Each task builds a HyperLogLog sketch per business; sketches merge in the
    shuffle, so memory per business stays bounded however hot it is.  With
    2^14 buckets the relative standard error is about 0.8%, and small
    counts are held as exact coupon lists.
    """
    return reviews.groupBy("business_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("n_users_approx"),
        F.count(F.lit(1)).alias("n_reviews"),
    )


def approx_median_rating(reviews: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median rating per business, a value that occurs in its data.

    A mergeable quantile summary bounds the rank error by n / accuracy, so
    the default keeps it under a thousandth of the business's review count.
    """
    return reviews.groupBy("business_id").agg(
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
        F.count(F.lit(1)).alias("n_reviews"),
    )


# The first calendar date in a delivery path, such as review/2025-01-01/part-0.txt.
DELIVERY_DATE = r"([0-9]{4}-[0-9]{2})-[0-9]{2}"


def delivery_month():
    """The ``YYYY-MM`` of the first date in a line's file name, or null."""
    month = F.regexp_extract("file", DELIVERY_DATE, 1)
    return F.when(month != F.lit(""), month)


def business_rating_trend(reviews: DataFrame) -> DataFrame:
    """Per business and delivery month: valid review lines and their mean stars.

    Months come from the delivery date in the file name, as in
    ``monthly_review_volume``; the aggregation is partial per task, so a
    hot business is reduced before the shuffle.
    """
    return (
        reviews.withColumn("delivery_month", delivery_month())
        .groupBy("business_id", "delivery_month")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            mean_float32("stars_value").alias("avg_rating"),
        )
    )


def monthly_review_volume(reviews: DataFrame) -> DataFrame:
    """Per delivery month: valid review lines, distinct businesses and mean stars.

    The month comes from the first ``YYYY-MM-DD`` date in the file name
    (deliveries are named by date); files without a date fall in a null
    month.  A handful of months means a handful of groups, each reduced by
    partial aggregation in every task.
    """
    return (
        reviews.withColumn("delivery_month", delivery_month())
        .groupBy("delivery_month")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_distinct("business_id").alias("n_businesses"),
            mean_float32("stars_value").alias("avg_rating"),
        )
    )


def saved_vs_current_ratings(saved: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare a saved ratings file with ratings computed from the reviews now.

    Per business_id in either: ``saved_rating`` (from its newest line in the
    file, by file then offset), ``current_rating`` and ``n_reviews`` from the
    valid reviews, their difference, and ``status``: ``both``,
    ``only_saved`` or ``only_current``.  Both sides hold one row per business,
    so the full outer join shuffles business-level rows only.
    """
    newest = saved.groupBy("business_id").agg(
        F.max(F.struct("file", "offset", "avg_rating")).alias("_newest")
    )
    saved_rows = newest.select("business_id", F.col("_newest.avg_rating").alias("saved_rating"))
    current = avg_rating(reviews).withColumnRenamed("avg_rating", "current_rating")
    joined = saved_rows.join(current, "business_id", "full_outer")
    status = (
        F.when(F.col("saved_rating").isNull(), F.lit("only_current"))
        .when(F.col("current_rating").isNull(), F.lit("only_saved"))
        .otherwise(F.lit("both"))
    )
    return joined.select(
        "business_id",
        "saved_rating",
        "current_rating",
        F.coalesce(F.col("n_reviews"), F.lit(0)).cast("long").alias("n_reviews"),
        (F.col("current_rating") - F.col("saved_rating")).cast("float").alias("difference"),
        status.alias("status"),
    )


def rating_shifts(dated: DataFrame, m: int = 10) -> DataFrame:
    """Per business, the date from which its ratings differ most from those before.

    ``dated`` has a row per review with ``business_id``, ``rating`` and
    ``delivered`` (see ``reviews_by_first_delivery``).  Reviews with 1 to 5
    stars and a date count.  A date splits them into those before it and those
    from it on, at least ``m`` each; ``gain`` is how much of the ratings'
    squared deviation two means explain over one.  Ratings are added up by date
    first, so a business has at most one row per date when its dates are lined up.
    """
    by_date = (
        dated.filter(F.col("rating").between(1, 5) & F.col("delivered").isNotNull())
        .groupBy("business_id", "delivered")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("stars"))
    )
    dates = Window.partitionBy("business_id").orderBy("delivered")
    before = dates.rowsBetween(Window.unboundedPreceding, -1)
    since = dates.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    splits = by_date.select(
        "business_id",
        F.col("delivered").alias("shifted_on"),
        F.sum("n").over(before).alias("n_before"),
        F.sum("n").over(since).alias("n_after"),
        F.sum("stars").over(before).alias("_before"),
        F.sum("stars").over(since).alias("_after"),
    ).filter((F.col("n_before") >= m) & (F.col("n_after") >= m) & (F.col("n_before") > 0))
    n_before, n_after = F.col("n_before"), F.col("n_after")
    change = F.col("mean_after") - F.col("mean_before")
    shifts = splits.select(
        "business_id", "shifted_on", "n_before", "n_after",
        (F.col("_before") / n_before).alias("mean_before"),
        (F.col("_after") / n_after).alias("mean_after"),
    ).withColumn("gain", F.round(n_before * n_after / (n_before + n_after) * change * change, 6))
    return top_k_per_group(shifts, "business_id", [F.desc("gain"), F.col("shifted_on")], 1).drop("rank")
