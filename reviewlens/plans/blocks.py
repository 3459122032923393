"""The building blocks of the reports, each applied to whole input tables.

Every function here runs one operator or column function of the library on
the typed business and review tables, so each block can be run, timed and
checked on its own: text sinks (as a write and read-back round trip),
filters and projections, the shuffle and broadcast joins, one-row-per-key,
the full ordering and top k, and the field splitting, casting and
formatting functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.numbers import float32_text, parse_float32
from reviewlens.functions.text import split_delimited, split_whitespace
from reviewlens.operators.aggregates import one_row_per_key
from reviewlens.operators.filters import filter_contains, project_columns
from reviewlens.operators.joins import semi_join, shuffle_join
from reviewlens.operators.ranking import top_k
from reviewlens.plans.details import DETAIL_COLUMNS, dedupe_businesses
from reviewlens.plans.places import businesses_in_place
from reviewlens.plans.ratings import avg_rating, best_first
from reviewlens.sources import sinks


def sink_key_value_round_trip(spark: SparkSession, reviews: DataFrame, target: str) -> DataFrame:
    """Write ``user_id<TAB>stars`` lines for every valid review and read them back."""
    sinks.write_key_value(reviews, "user_id", "stars", target)
    return spark.read.option("lineSep", "\n").text(target)


def sink_keys_round_trip(spark: SparkSession, business: DataFrame, target: str) -> DataFrame:
    """Write one business_id per valid business line and read the lines back."""
    sinks.write_keys(business, "business_id", target)
    return spark.read.option("lineSep", "\n").text(target)


def filter_address_contains(business: DataFrame, text: str = "Stanford") -> DataFrame:
    """Valid business lines whose address contains ``text``."""
    return filter_contains(business, "full_address", text)


def project_user_stars(reviews: DataFrame) -> DataFrame:
    """User and star text of every valid review, duplicates kept."""
    return project_columns(reviews, ["user_id", "stars"])


def business_lines_with_ratings(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every valid business line joined with its business's rating by a shuffle join.

    Neither side has to fit in memory: both are partitioned by business_id.
    """
    lines = business.select("business_id", *DETAIL_COLUMNS)
    return shuffle_join(lines, avg_rating(reviews).select("business_id", "avg_rating"), "business_id")


def reviews_of_place_businesses(business: DataFrame, reviews: DataFrame, place: str = "Stanford") -> DataFrame:
    """Every valid review whose business is in ``place``, by a size-checked semi join."""
    rows = semi_join(reviews, businesses_in_place(business, place), "business_id", distinct_keys=False)
    return rows.select("business_id", "review_id", "user_id", "stars")


def one_line_per_business(business: DataFrame) -> DataFrame:
    """One line per business_id: the greatest (full_address, categories) pair."""
    return one_row_per_key(business, "business_id", DETAIL_COLUMNS)


def ratings_best_first(reviews: DataFrame) -> DataFrame:
    """Every business rating, ordered best first (rating descending, then id)."""
    return avg_rating(reviews).select("business_id", "avg_rating").orderBy(*best_first())


def top_ratings(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k best rating rows with their rank."""
    return top_k(avg_rating(reviews).select("business_id", "avg_rating"), best_first(), k).select(
        "rank", "business_id", "avg_rating"
    )


def business_line_fields(business_lines: DataFrame) -> DataFrame:
    """Every business line split on ``^``, trailing empty fields dropped."""
    fields = split_delimited("line")
    return business_lines.select("file", "offset", F.size(fields).alias("n_fields"), fields.alias("fields"))


def rating_line_fields(rating_lines: DataFrame) -> DataFrame:
    """Every ratings-file line split on runs of white space."""
    fields = split_whitespace("line")
    return rating_lines.select("file", "offset", F.size(fields).alias("n_fields"), fields.alias("fields"))


def review_ratings(reviews: DataFrame) -> DataFrame:
    """The stars text of every valid review and the 32-bit float read from it."""
    return reviews.select("file", "offset", "stars", parse_float32("stars").alias("rating"))


def rating_texts(reviews: DataFrame) -> DataFrame:
    """Every business rating as the ratings file writes it, such as 4.3333335."""
    return avg_rating(reviews).select("business_id", float32_text("avg_rating").alias("rating_text"))


def detail_lines(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """``full_address categories rating`` text for every rated business."""
    rows = dedupe_businesses(business).join(avg_rating(reviews), "business_id")
    text = F.concat_ws(
        " ",
        F.coalesce("full_address", F.lit("")),
        F.coalesce("categories", F.lit("")),
        float32_text("avg_rating"),
    )
    return rows.select("business_id", text.alias("details"))
