"""Jobs over a data folder: one function per report, each taking (spark, folder).

``folder`` holds ``business_lines``, ``review_lines``, ``rating_lines`` and
``user_profiles`` as Parquet datasets (see ``SourceTables``); an opened
``SourceTables`` (for example over an ingest output) can be passed instead.  Every job
returns a lazy DataFrame; nothing runs until it is written or collected,
except the size checks that decide whether a small side is broadcast.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans import (
    blocks,
    categories,
    collusion,
    details,
    integrity,
    listing_then,
    places,
    quality,
    ratings,
    reports,
    same_listing,
)
from reviewlens.plans import recommendations
from reviewlens.plans import reviewers as reviewer_plans
from reviewlens.sources import business as business_src
from reviewlens.sources import ratings as ratings_src
from reviewlens.sources import reviews as reviews_src
from reviewlens.sources import users as users_src
from reviewlens.sources.storage import ensure_checkpoint_dir
from reviewlens.sources.tables import SourceTables


def _tables(spark: SparkSession, folder: str | SourceTables) -> SourceTables:
    if isinstance(folder, SourceTables):
        return folder
    return SourceTables.from_folder(spark, folder)


def run_on_ingested(spark: SparkSession, name: str, folder: str, ingested: str) -> DataFrame:
    """Run report ``name`` with business and review rows from an ingest output.

    The typed tables are read column-pruned from Parquet instead of parsing
    the raw lines; user profiles and the ratings file still come from
    ``folder``.  Reports over the raw lines themselves (quarantine, load
    counts, line splitting) are not available this way.
    """
    raw = SourceTables.from_folder(spark, folder)
    tables = SourceTables.from_ingested(
        spark, ingested, rating_lines=raw.rating_lines, users=raw.user_profiles
    )
    return globals()[name](spark, tables)


# Loading and quarantine ----------------------------------------------------


def scan_business(spark: SparkSession, folder: str) -> DataFrame:
    """Typed business rows, one per valid line."""
    return business_src.scan_business(_tables(spark, folder).business_lines)


def scan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Typed review rows, one per valid line."""
    rows = reviews_src.scan_reviews(_tables(spark, folder).review_lines)
    return rows.select("file", "offset", *reviews_src.REVIEW_COLUMNS)


def scan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the saved ratings file: file, offset, business_id, avg_rating."""
    return ratings_src.scan_ratings(_tables(spark, folder).rating_lines)


def validate_business_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined business lines with their reason."""
    return business_src.validate_business_lines(_tables(spark, folder).business_lines)


def validate_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined review lines with their reason."""
    return reviews_src.validate_review_lines(_tables(spark, folder).review_lines)


def validate_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines of the saved ratings file with their reason."""
    return ratings_src.validate_rating_lines(_tables(spark, folder).rating_lines)


def validate_user_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined raw user lines with their reason."""
    return users_src.validate_user_lines(_tables(spark, folder).user_lines)


def latest_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The current profile of each user in the raw user files."""
    return reviewer_plans.latest_user_profiles(users_src.scan_users(_tables(spark, folder).user_lines))


def ingest_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: line, valid, quarantine and byte counts."""
    t = _tables(spark, folder)
    return quality.ingest_file_report(t.business_lines, t.review_lines)


# Ratings and rankings --------------------------------------------------------


def avg_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stars (32-bit float) and review count per business."""
    return ratings.avg_rating(_tables(spark, folder).reviews())


def top_rated_businesses(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k best-rated business ids with their rank."""
    return ratings.top_rated_businesses(_tables(spark, folder).reviews(), k)


def rank_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Every rated business with its position in the best-first order."""
    return ratings.rank_businesses(_tables(spark, folder).reviews())


def top_from_saved_ratings(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k best rows of the saved ratings file."""
    saved = ratings_src.scan_ratings(_tables(spark, folder).rating_lines)
    return ratings.top_from_saved_ratings(saved, k)


def top_rated_min_reviews(spark: SparkSession, folder: str, k: int = 10, m: int = 5) -> DataFrame:
    """The k best-rated businesses with at least m reviews."""
    return ratings.top_rated_min_reviews(_tables(spark, folder).reviews(), k, m)


def most_reviewed_businesses(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k businesses with the most review lines."""
    return ratings.most_reviewed_businesses(_tables(spark, folder).reviews(), k)


def business_review_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per business: reviews, reviewers, mean, lowest and highest rating."""
    return ratings.business_review_stats(_tables(spark, folder).reviews())


def stars_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Review counts per business and star value."""
    return ratings.stars_histogram(_tables(spark, folder).reviews())


def user_review_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: reviews, distinct businesses and mean stars given."""
    return ratings.user_review_stats(_tables(spark, folder).reviews())


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reviewers per business."""
    return ratings.approx_distinct_reviewers(_tables(spark, folder).reviews())


def approx_median_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median rating per business."""
    return ratings.approx_median_rating(_tables(spark, folder).reviews())


def reviewer_rating_bias(spark: SparkSession, folder: str, m: int = 5) -> DataFrame:
    """Per reviewer, how far their stars lie from the means of the businesses they reviewed."""
    return reviewer_plans.reviewer_rating_bias(_tables(spark, folder).reviews(), m)


def adjusted_business_ratings(spark: SparkSession, folder: str, w: float = 5.0) -> DataFrame:
    """Business ratings with the bias of their reviewers taken out."""
    return reviewer_plans.adjusted_business_ratings(_tables(spark, folder).reviews(), w)


# Places ------------------------------------------------------------------------


def businesses_in_place(spark: SparkSession, folder: str, place: str = "Palo Alto") -> DataFrame:
    """Business ids of every business line in ``place``."""
    return places.businesses_in_place(_tables(spark, folder).business(), place)


def reviews_in_place(spark: SparkSession, folder: str, place: str = "Stanford") -> DataFrame:
    """User and stars of every review of a business in ``place``."""
    t = _tables(spark, folder)
    return places.reviews_in_place(t.business(), t.reviews(), place)


def top_rated_in_place(
    spark: SparkSession, folder: str, place: str = "Palo Alto", k: int = 10
) -> DataFrame:
    """The k best-rated businesses in ``place``."""
    t = _tables(spark, folder)
    return places.top_rated_in_place(t.business(), t.reviews(), place, k)


def reviewers_in_place_named(
    spark: SparkSession, folder: str, place: str = "Stanford"
) -> DataFrame:
    """Reviews in ``place`` with the reviewer's profile name."""
    t = _tables(spark, folder)
    return places.reviewers_in_place_named(t.business(), t.reviews(), t.users(), place)


def place_reviews_per_user(spark: SparkSession, folder: str, place: str = "Stanford") -> DataFrame:
    """Per reviewer: reviews and mean stars given in ``place``."""
    t = _tables(spark, folder)
    return places.place_reviews_per_user(t.business(), t.reviews(), place)


def place_rating_summary(
    spark: SparkSession, folder: str, place_names=places.DEFAULT_PLACES
) -> DataFrame:
    """Per place: businesses, reviews and mean stars."""
    t = _tables(spark, folder)
    return places.place_rating_summary(t.business(), t.reviews(), place_names)


def place_top_reviewers(
    spark: SparkSession, folder: str, place_names=places.DEFAULT_PLACES, k: int = 3
) -> DataFrame:
    """Per place, the k reviewers with the most reviews there, with profile names."""
    t = _tables(spark, folder)
    return places.place_top_reviewers(t.business(), t.reviews(), t.users(), place_names, k)


# Business details --------------------------------------------------------------


def top_rated_details(
    spark: SparkSession, folder: str, k: int = 10, min_business_rows: int = 1
) -> DataFrame:
    """Address, categories and rating of the k best-rated businesses."""
    t = _tables(spark, folder)
    return details.top_rated_details(t.business(), t.reviews(), k, min_business_rows)


def union_tagged(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Business lines stacked with the top-k rating rows."""
    t = _tables(spark, folder)
    return details.union_tagged_rows(t.business(), t.reviews(), k)


def businesses_with_many_rows(
    spark: SparkSession, folder: str, k: int = 10, threshold: int = 2
) -> DataFrame:
    """Ids with more than ``threshold`` rows in the tagged union."""
    t = _tables(spark, folder)
    return details.businesses_with_many_rows(t.business(), t.reviews(), k, threshold)


def dedupe_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """One chosen line per business_id."""
    return details.dedupe_businesses(_tables(spark, folder).business())


def rated_business_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every rated business with address, categories and rating."""
    t = _tables(spark, folder)
    return details.rated_business_details(t.business(), t.reviews())


def conflicting_business_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of businesses whose lines disagree."""
    return details.conflicting_business_rows(_tables(spark, folder).business())


def business_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each business listing, from which delivery until which."""
    return details.business_history(_tables(spark, folder).business())


def reviews_with_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every current review with reviewer name and business details."""
    t = _tables(spark, folder)
    return reviewer_plans.reviews_with_details(t.reviews(), t.business(), t.users())


# Review deduplication and integrity --------------------------------------------


def dedupe_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The newest valid line of each review_id."""
    return integrity.dedupe_reviews(_tables(spark, folder).reviews())


def latest_avg_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stars per business over deduplicated reviews."""
    return integrity.latest_avg_rating(_tables(spark, folder).reviews())


def repeated_review_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Review ids on more than one valid line."""
    return integrity.repeated_review_ids(_tables(spark, folder).reviews())


def reviews_of_unknown_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reviews whose business_id has no business line."""
    t = _tables(spark, folder)
    return integrity.reviews_of_unknown_businesses(t.business(), t.reviews())


def unreviewed_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses without a valid review."""
    t = _tables(spark, folder)
    return integrity.unreviewed_businesses(t.business(), t.reviews())


def reviewers_without_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewers without a profile row, with their review count."""
    t = _tables(spark, folder)
    return integrity.reviewers_without_profile(t.reviews(), t.users())


# Categories --------------------------------------------------------------------


def business_categories(spark: SparkSession, folder: str) -> DataFrame:
    """(business_id, category) pairs."""
    return categories.business_categories(_tables(spark, folder).business())


def category_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: businesses, reviews and mean stars."""
    t = _tables(spark, folder)
    return categories.category_ratings(t.business(), t.reviews())


def top_rated_per_category(spark: SparkSession, folder: str, k: int = 3, m: int = 5) -> DataFrame:
    """The k best-rated businesses of every category with at least m reviews."""
    t = _tables(spark, folder)
    return categories.top_rated_per_category(t.business(), t.reviews(), k, m)


def category_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and delivery month: reviews and mean stars."""
    t = _tables(spark, folder)
    return categories.category_rating_trend(t.business(), t.reviews())


# The report run ------------------------------------------------------------------


def run_reports(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    settings: reports.ReportSettings | None = None,
) -> DataFrame:
    """Write the quarantines and the four place and rating reports.

    Without ``target`` a new folder is made under the session's shared
    checkpoint folder.  Returns one row per written folder with its size.
    """
    if target is None:
        target = f"{ensure_checkpoint_dir(spark).rstrip('/')}/reports-{uuid.uuid4().hex}"
    return reports.run_reports(spark, _tables(spark, folder), target, settings)


# Trends and file comparisons ---------------------------------------------------------


def monthly_review_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery month: reviews, businesses and mean stars."""
    return ratings.monthly_review_volume(_tables(spark, folder).reviews())


def business_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per business and delivery month: reviews and mean stars."""
    return ratings.business_rating_trend(_tables(spark, folder).reviews())


def review_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews whose newest line changed the rating, with old and new stars."""
    return integrity.review_corrections(_tables(spark, folder).reviews())


def delivery_redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per review delivery file: new, repeated and corrected valid lines."""
    return integrity.delivery_redelivery_report(_tables(spark, folder).reviews())


def profile_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewer profiles with a missing or padded name, or a missing or wrong URL."""
    return integrity.profile_issues(_tables(spark, folder).users())


def saved_vs_current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The saved ratings file next to ratings computed from the reviews now."""
    t = _tables(spark, folder)
    saved = ratings_src.scan_ratings(t.rating_lines)
    return ratings.saved_vs_current_ratings(saved, t.reviews())


def reviews_with_listing_then(spark: SparkSession, folder: str) -> DataFrame:
    """Every current review with its business's listing as it was at first delivery."""
    t = _tables(spark, folder)
    return listing_then.reviews_with_listing_then(t.reviews(), t.business())


def rating_shifts(spark: SparkSession, folder: str, m: int = 10) -> DataFrame:
    """For each business the delivery date at which its ratings changed most."""
    dated = integrity.reviews_by_first_delivery(_tables(spark, folder).reviews())
    return ratings.rating_shifts(dated, m)


def businesses_listed_twice(spark: SparkSession, folder: str, d: int = 2) -> DataFrame:
    """Businesses listed under several ids with nearly the same address, and one id for each group."""
    return same_listing.businesses_listed_twice(_tables(spark, folder).business(), d)


def reviewers_acting_together(spark: SparkSession, folder: str, p: int = 8, q: int = 5) -> DataFrame:
    """Groups of reviewers who give the same stars to the same businesses."""
    return collusion.reviewers_acting_together(_tables(spark, folder).reviews(), p, q)


def recommended_businesses(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """k businesses for each reviewer that they have not reviewed, best first."""
    return recommendations.recommended_businesses(_tables(spark, folder).reviews(), k)


# Building blocks, each run on the whole tables ---------------------------------------


def _scratch_target(spark: SparkSession, name: str) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def sink_key_value(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """``user_id<TAB>stars`` lines of every valid review, written and read back."""
    target = target or _scratch_target(spark, "sink_key_value")
    return blocks.sink_key_value_round_trip(spark, _tables(spark, folder).reviews(), target)


def sink_keys(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One business_id per valid business line, written and read back."""
    target = target or _scratch_target(spark, "sink_keys")
    return blocks.sink_keys_round_trip(spark, _tables(spark, folder).business(), target)


def filter_contains(spark: SparkSession, folder: str, text: str = "Stanford") -> DataFrame:
    """Valid business lines whose address contains ``text``."""
    return blocks.filter_address_contains(_tables(spark, folder).business(), text)


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """User and star text of every valid review."""
    return blocks.project_user_stars(_tables(spark, folder).reviews())


def join_shuffle_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid business line with its rating, by a shuffle join."""
    t = _tables(spark, folder)
    return blocks.business_lines_with_ratings(t.business(), t.reviews())


def join_broadcast_semi(spark: SparkSession, folder: str, place: str = "Stanford") -> DataFrame:
    """Every valid review of a business in ``place``, by a size-checked semi join."""
    t = _tables(spark, folder)
    return blocks.reviews_of_place_businesses(t.business(), t.reviews(), place)


def one_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """One chosen business line per business_id."""
    return blocks.one_line_per_business(_tables(spark, folder).business())


def having_count(spark: SparkSession, folder: str, threshold: int = 2) -> DataFrame:
    """Business ids with more than ``threshold`` rows among business lines and the top ten."""
    t = _tables(spark, folder)
    return details.businesses_with_many_rows(t.business(), t.reviews(), 10, threshold)


def sort_desc(spark: SparkSession, folder: str) -> DataFrame:
    """Every business rating, best first."""
    return blocks.ratings_best_first(_tables(spark, folder).reviews())


def top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k best rating rows with their rank."""
    return blocks.top_ratings(_tables(spark, folder).reviews(), k)


def split_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Every business line split into its ``^`` fields."""
    return blocks.business_line_fields(_tables(spark, folder).business_lines)


def split_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Every ratings-file line split on white space."""
    return blocks.rating_line_fields(_tables(spark, folder).rating_lines)


def cast_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Stars text and 32-bit rating of every valid review."""
    return blocks.review_ratings(_tables(spark, folder).reviews())


def format_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Every business rating as ratings-file text."""
    return blocks.rating_texts(_tables(spark, folder).reviews())


def concat_details(spark: SparkSession, folder: str) -> DataFrame:
    """``full_address categories rating`` text of every rated business."""
    t = _tables(spark, folder)
    return blocks.detail_lines(t.business(), t.reviews())
