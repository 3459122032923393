"""Business details: deduplicated business rows joined with ratings.

The business file repeats lines and can hold several different lines for
one id.  ``dedupe_businesses`` chooses one whole line per id (the greatest
``(full_address, categories)`` pair, null lowest), which makes every join
below independent of file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.aggregates import having_count, one_row_per_key
from reviewlens.operators.joins import DEFAULT_MAX_BROADCAST_ROWS
from reviewlens.operators.setops import union_tagged
from reviewlens.operators.versions import version_parts
from reviewlens.plans.ratings import avg_rating, top_rated

DETAIL_COLUMNS = ["full_address", "categories"]


def dedupe_businesses(business: DataFrame) -> DataFrame:
    """One row per business_id with the chosen line, its line count and variant count."""
    return one_row_per_key(
        business, "business_id", DETAIL_COLUMNS, count_name="n_lines", variants_name="n_variants"
    )


def business_history(business: DataFrame, n_ranges: int | None = None) -> DataFrame:
    """Every version of each business listing, and from which file until which it held.

    A version is a run of successive lines, by file and offset, with the same
    address and categories.  Lines are read in ``n_ranges`` ranges, as many as
    their size calls for by default.
    """
    return whole_versions(version_parts(business, "business_id", DETAIL_COLUMNS, n_ranges))


def whole_versions(parts: DataFrame) -> DataFrame:
    """The history of the listings whose ``version_parts`` these are."""
    versions = parts.groupBy("business_id", "version", *DETAIL_COLUMNS, "until_file").agg(
        F.sum("n").alias("n_lines"), F.min("file").alias("from_file")
    )
    return versions.select(
        "business_id", "version", *DETAIL_COLUMNS, "n_lines", "from_file", "until_file"
    )


def merged_version_parts(parts: DataFrame, business: DataFrame) -> DataFrame:
    """``version_parts`` with offsets, of listings and of new lines that belong anywhere among theirs."""
    columns = ["business_id", "file", "offset", *DETAIL_COLUMNS]
    known = parts.drop("offset").withColumn("offset", F.explode("offsets")).select(*columns)
    lines = known.unionByName(business.select(*columns))
    return version_parts(lines, "business_id", DETAIL_COLUMNS, keep_offsets=True)


def top_rated_details(
    business: DataFrame,
    reviews: DataFrame,
    k: int = 10,
    min_business_rows: int = 1,
    *,
    top: DataFrame | None = None,
) -> DataFrame:
    """Address, categories and rating of the k best-rated businesses.

    The top k is chosen first and then joined to the business lines, so a
    top-k id without a business line leaves fewer than k rows.  The k rows
    are broadcast (their count is the parameter k), so only the matching
    business lines reach the aggregation.  ``min_business_rows=2`` gives the
    stricter rule of keeping only businesses listed at least twice.
    ``top`` is the result of ``top_rated``, if it is known already.
    """
    top = top_rated(reviews, k) if top is None else top
    top = top.select("business_id", "avg_rating")
    if k <= DEFAULT_MAX_BROADCAST_ROWS:
        top = F.broadcast(top)
    matched = business.join(top, "business_id")
    chosen = matched.groupBy("business_id", "avg_rating").agg(
        F.max(F.struct(*DETAIL_COLUMNS)).alias("_chosen"),
        F.count(F.lit(1)).alias("_n_lines"),
    )
    return chosen.filter(F.col("_n_lines") >= F.lit(min_business_rows)).select(
        "business_id",
        F.col("_chosen.full_address").alias("full_address"),
        F.col("_chosen.categories").alias("categories"),
        "avg_rating",
    )


def union_tagged_rows(business: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """Business lines (rating null) stacked with the top-k ratings (address null)."""
    lines = business.select("business_id", *DETAIL_COLUMNS)
    top = top_rated(reviews, k).select("business_id", "avg_rating")
    return union_tagged(lines, top).select("business_id", *DETAIL_COLUMNS, "avg_rating")


def businesses_with_many_rows(
    business: DataFrame, reviews: DataFrame, k: int = 10, threshold: int = 2
) -> DataFrame:
    """Ids with more than ``threshold`` rows in the tagged union, with the row count.

    With the default threshold of 2 a rated business needs at least two
    business lines and an unrated one three.
    """
    return having_count(union_tagged_rows(business, reviews, k), "business_id", threshold)


def rated_business_details(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every deduplicated business that has a rating, with rating and review count.

    Both inputs are aggregated by business_id with the same partitioning, so
    the inner join reuses it and adds no shuffle of its own.
    """
    details = dedupe_businesses(business).select("business_id", *DETAIL_COLUMNS)
    return details.join(avg_rating(reviews), "business_id").select(
        "business_id", *DETAIL_COLUMNS, "avg_rating", "n_reviews"
    )


def conflicting_business_rows(business: DataFrame) -> DataFrame:
    """Every distinct (address, categories) version of ids that have two or more.

    ``chosen`` marks the version ``dedupe_businesses`` keeps.  Nulls compare
    equal to nulls.  The conflicting ids (one row each) are broadcast by
    adaptive execution when their shuffled size turns out small.
    """
    variants = business.groupBy("business_id", *DETAIL_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("file").alias("first_file")
    )
    per_id = (
        variants.groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("_n_variants"),
            F.max(F.struct(*DETAIL_COLUMNS)).alias("_chosen"),
        )
        .filter(F.col("_n_variants") >= 2)
    )
    joined = variants.join(per_id, "business_id")
    chosen = F.col("full_address").eqNullSafe(F.col("_chosen.full_address")) & F.col(
        "categories"
    ).eqNullSafe(F.col("_chosen.categories"))
    return joined.select(
        "business_id", *DETAIL_COLUMNS, "n_lines", "first_file", chosen.alias("chosen")
    )
