"""Review deduplication and referential checks.

Review files are re-delivered and corrected: the same review_id can come
again in a later file, with the same or other stars.  File names begin with
their delivery date, so for one review_id the line with the greatest
``(file, offset)`` is the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import delivery_date, strip_whitespace
from reviewlens.operators.aggregates import latest_per_key
from reviewlens.operators.joins import anti_join
from reviewlens.plans.ratings import avg_rating
from reviewlens.sources.sinks import write_keyed_table

REVIEW_VALUES = ["user_id", "business_id", "stars", "rating"]


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id: its newest valid line and how many valid lines it has."""
    latest = latest_per_key(
        reviews, "review_id", ["file", "offset"], REVIEW_VALUES, count_name="n_lines"
    )
    cols = ["review_id", "user_id", "business_id", "stars", "rating", "file", "offset", "n_lines"]
    return latest.select(*cols)


def reviews_by_first_delivery(reviews: DataFrame) -> DataFrame:
    """Every current review with ``delivered``, the date of the file that brought it first.

    A re-delivery or correction thus changes a review's values but not its date.
    """
    values = ["user_id", "business_id", "rating"]
    ends = reviews.groupBy("review_id").agg(
        F.max(F.struct("file", "offset", *values)).alias("_latest"), F.min("file").alias("_first_file")
    )
    return ends.select(
        "review_id", *[F.col(f"_latest.{v}").alias(v) for v in values],
        delivery_date("_first_file").alias("delivered"),
    )


# Columns of a review table: one current row per review_id.
REVIEW_TABLE_VALUES = ["user_id", "business_id", "stars", "rating"]


def merge_review_rows(rows: DataFrame) -> DataFrame:
    """Merge rows of review tables into one: per review_id, the newest line wins.

    ``rows`` has review_id, file, offset, the values and ``n_lines``.  The
    newest line is the greatest (file, offset) and line counts add up, so
    the result does not depend on the order in which tables or deliveries
    are merged.
    """
    merged = rows.groupBy("review_id").agg(
        F.max(F.struct("file", "offset", *REVIEW_TABLE_VALUES)).alias("_latest"),
        F.sum("n_lines").cast("long").alias("n_lines"),
    )
    return merged.select(
        "review_id", *[F.col(f"_latest.{c}").alias(c) for c in REVIEW_TABLE_VALUES],
        F.col("_latest.file").alias("file"), F.col("_latest.offset").alias("offset"), "n_lines",
    )


def upsert_reviews(table: DataFrame, reviews: DataFrame) -> DataFrame:
    """A review table with new valid review lines merged in, newer line winning.

    ``table`` has the columns of ``dedupe_reviews``; ``reviews`` are typed
    valid review lines (for example from a new delivery).  Re-delivered
    lines count again in ``n_lines``; a correction from a newer file
    replaces the stars.
    """
    cols = ["review_id", *REVIEW_TABLE_VALUES, "file", "offset", "n_lines"]
    incoming = reviews.select(
        "review_id", *REVIEW_TABLE_VALUES, "file", "offset", F.lit(1).cast("long").alias("n_lines")
    )
    return merge_review_rows(table.select(*cols).unionByName(incoming))


def write_updated_reviews(table: DataFrame, reviews: DataFrame, target: str) -> str:
    """Merge new review lines into a review table and write it, by review_id, to a new folder."""
    return write_keyed_table(upsert_reviews(table, reviews), ["review_id"], target)


def latest_avg_rating(reviews: DataFrame) -> DataFrame:
    """Mean stars per business over deduplicated reviews.

    A re-delivered review counts once and a correction replaces the old
    stars.  Equals ``avg_rating`` when no review_id repeats.
    """
    current = latest_per_key(
        reviews, "review_id", ["file", "offset"], ["business_id", "stars_value"]
    )
    return avg_rating(current)


def repeated_review_ids(reviews: DataFrame) -> DataFrame:
    """Review ids on two or more valid lines, with how many distinct versions they have.

    A version is a distinct (user_id, business_id, stars) triple, stars
    compared as written.  The distinct count is planned as a two-level
    aggregation, each level partially aggregated before its shuffle.
    """
    return (
        reviews.groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct(F.struct("user_id", "business_id", "stars")).alias("n_versions"),
            F.min("file").alias("first_file"),
            F.max("file").alias("last_file"),
        )
        .filter(F.col("n_lines") >= 2)
    )


def review_corrections(reviews: DataFrame) -> DataFrame:
    """Review ids whose newest valid line changed the rating of the first one.

    Per review_id: the first line (least file, offset) and the newest line
    (greatest), taken in one partial aggregation; rows where the two ratings
    differ.  Columns: review_id, business_id and user_id of the newest line,
    first and newest stars (as written) and files, the line count and the
    rating change (newest minus first).
    """
    order = ["file", "offset"]
    values = ["stars", "rating", "user_id", "business_id"]
    ends = reviews.groupBy("review_id").agg(
        F.min(F.struct(*order, *values)).alias("_first"),
        F.max(F.struct(*order, *values)).alias("_latest"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    changed = ends.filter(F.col("_first.rating") != F.col("_latest.rating"))
    return changed.select(
        "review_id",
        F.col("_latest.business_id").alias("business_id"),
        F.col("_latest.user_id").alias("user_id"),
        F.col("_first.stars").alias("first_stars"),
        F.col("_first.file").alias("first_file"),
        F.col("_latest.stars").alias("latest_stars"),
        F.col("_latest.file").alias("latest_file"),
        "n_lines",
        (F.col("_latest.rating") - F.col("_first.rating")).cast("float").alias("rating_change"),
    )


def delivery_redelivery_report(reviews: DataFrame) -> DataFrame:
    """Per review delivery file: new, repeated and corrected valid lines.

    A line is ``new`` when it is the first line of its review_id (least
    file, offset); otherwise it repeats that first line when user_id,
    business_id and stars (as written) are the same, and corrects it when
    they differ.  Only review ids on two or more lines are looked up.  n_new + n_repeats + n_corrections = n_valid.
    """
    content = ["user_id", "business_id", "stars"]
    firsts = (
        reviews.groupBy("review_id")
        .agg(
            F.min(F.struct("file", "offset", *content)).alias("_first"),
            F.count(F.lit(1)).alias("_n"),
        )
        .filter(F.col("_n") >= 2)
        .select("review_id", "_first")
    )
    lines = reviews.select("file", "offset", "review_id", *content).join(
        firsts, "review_id", "left"
    )
    is_first = F.col("_first").isNull() | (
        (F.col("file") == F.col("_first.file")) & (F.col("offset") == F.col("_first.offset"))
    )
    same = F.lit(True)
    for c in content:
        same = same & F.col(c).eqNullSafe(F.col(f"_first.{c}"))
    kind = F.when(is_first, F.lit("new")).when(same, F.lit("repeat")).otherwise(F.lit("correction"))
    return (
        lines.withColumn("_kind", kind)
        .groupBy("file")
        .agg(
            F.count(F.lit(1)).alias("n_valid"),
            F.count_if(F.col("_kind") == "new").cast("long").alias("n_new"),
            F.count_if(F.col("_kind") == "repeat").cast("long").alias("n_repeats"),
            F.count_if(F.col("_kind") == "correction").cast("long").alias("n_corrections"),
        )
    )


def reviews_of_unknown_businesses(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Valid review lines whose business_id matches no valid business line exactly.

    Business ids are nearly unique while reviews hold hot businesses, so the
    ids are used without de-duplication (see ``semi_join``).
    """
    known = business.select("business_id")
    return anti_join(reviews, known, "business_id", distinct_keys=False).select(
        "file", "offset", "review_id", "business_id"
    )


def unreviewed_businesses(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct business ids of valid business lines that no valid review names."""
    ids = business.select("business_id").distinct()
    reviewed = reviews.select("business_id")
    return anti_join(ids, reviewed, "business_id")


# The profile page address of a user is this text followed by the user_id.
PROFILE_URL_PREFIX = "https://www.example.com/user_details?userid="
# The site part of a profile page address, in any case, over http or https.
PROFILE_SITE_PATTERN = r"(?i)^(https?://www\.example\.com/)"
PROFILE_PAGE_PATH = "user_details?userid="


def profile_issues(users: DataFrame) -> DataFrame:
    """Profiles with a missing or padded name, or a missing, wrong or non-canonical URL.

    ``url_wrong``: the URL, stripped of surrounding white space, is not the
    profile page of the row's own user_id on the site (site part compared
    without case, http or https).  ``url_not_canonical``: it is that page
    but not written exactly as ``https://www.example.com/user_details?userid=``
    followed by the user_id.  One row per profile with at least one issue;
    a per-row check that runs in the map tasks.
    """
    url = strip_whitespace("url")
    site = F.regexp_extract(url, PROFILE_SITE_PATTERN, 1)
    rest = F.substr(url, F.length(site) + F.lit(1))
    right_page = (site != F.lit("")) & (rest == F.concat(F.lit(PROFILE_PAGE_PATH), F.col("user_id")))
    canonical = F.concat(F.lit(PROFILE_URL_PREFIX), F.col("user_id"))
    flags = users.select(
        "user_id",
        "name",
        "url",
        F.col("name").isNull().alias("name_missing"),
        F.coalesce(strip_whitespace("name") != F.col("name"), F.lit(False)).alias("name_padded"),
        F.col("url").isNull().alias("url_missing"),
        F.coalesce(~right_page, F.lit(False)).alias("url_wrong"),
        F.coalesce(right_page & (F.col("url") != canonical), F.lit(False)).alias("url_not_canonical"),
    )
    return flags.filter(
        F.col("name_missing")
        | F.col("name_padded")
        | F.col("url_missing")
        | F.col("url_wrong")
        | F.col("url_not_canonical")
    )


def reviewers_without_profile(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Reviewers with no profile row, with their number of valid review lines.

    Reviews are counted per user first, so the anti join compares one row
    per user with the profile table.
    """
    counts = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    return counts.join(users.select("user_id"), "user_id", "left_anti")
