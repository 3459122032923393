"""The file-to-file reports: text in, text out.

Each writer produces one complete folder or nothing (see
``reviewlens.sources.storage``).  ``run_reports`` runs the place and rating
reports in one session with named parameters; it parses the raw lines once,
into typed tables from which every report reads only the columns it needs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.plans import details, places, quality, ratings
from reviewlens.sources import sinks
from reviewlens.sources.lines import read_text_lines
from reviewlens.sources.ratings import scan_ratings
from reviewlens.sources.storage import staged_folder, stored, write_atomically
from reviewlens.sources.tables import SourceTables


def write_businesses_in_place(tables: SourceTables, target: str, place: str = "Palo Alto") -> str:
    """One business_id per line, for every business line in ``place``."""
    return sinks.write_keys(places.businesses_in_place(tables.business(), place), "business_id", target)


def write_top_rated_businesses(
    tables: SourceTables, target: str, k: int = 10, *, top: DataFrame | None = None
) -> str:
    """The k best-rated business ids, one per line, best first.

    ``top`` is the result of ``ratings.top_rated``, if it is known already.
    """
    rows = ratings.top_rated_businesses(tables.reviews(), k, top=top)
    return sinks.write_keys(rows, "business_id", target, ordered_by=["rank"], single_file=True)


def write_top_rated_details(
    tables: SourceTables,
    target: str,
    k: int = 10,
    min_business_rows: int = 1,
    *,
    top: DataFrame | None = None,
) -> str:
    """``business_id<TAB>full_address categories rating`` for the k best-rated businesses.

    ``top`` is the result of ``ratings.top_rated``, if it is known already.
    """
    rows = details.top_rated_details(
        tables.business(), tables.reviews(), k, min_business_rows, top=top
    )
    return sinks.write_details(rows, target, single_file=True)


def write_reviews_in_place(tables: SourceTables, target: str, place: str = "Stanford") -> str:
    """``user_id<TAB>stars`` for every review of a business in ``place``."""
    rows = places.reviews_in_place(tables.business(), tables.reviews(), place)
    return sinks.write_key_value(rows, "user_id", "stars", target)


def write_avg_rating(tables: SourceTables, target: str) -> str:
    """The ratings file: ``business_id<TAB>rating`` for every rated business."""
    return sinks.write_ratings_file(ratings.avg_rating(tables.reviews()), target)


TEXT_REPORTS = {
    "businesses_in_place": write_businesses_in_place,
    "top_rated_businesses": write_top_rated_businesses,
    "top_rated_details": write_top_rated_details,
    "reviews_in_place": write_reviews_in_place,
}


def text_reports(spark: SparkSession, tables: SourceTables, target: str) -> DataFrame:
    """Write the four place and rating reports as text and return every written line.

    Each report has its own folder below ``target``, which must not exist.
    The lines are parsed once, into tables with the columns that the reports use,
    and both reports of the best-rated businesses start from one ranking.
    Columns: ``report`` and ``line``.
    """
    target = target.rstrip("/")
    with staged_folder(spark, target) as staging:
        business = stored(tables.business().select("business_id", *details.DETAIL_COLUMNS))
        reviews = stored(tables.reviews().select("user_id", "business_id", "stars", "stars_value"))
        parsed = SourceTables(typed={"business": lambda: business, "reviews": lambda: reviews})
        ranking = {"top": stored(ratings.top_rated(reviews))}
        shared = {"top_rated_businesses": ranking, "top_rated_details": ranking}
        for name, write in TEXT_REPORTS.items():
            write(parsed, f"{staging}/{name}", **shared.get(name, {}))
    rows = [
        # Only a line feed ends a line: addresses may hold other line separators.
        spark.read.option("lineSep", "\n")
        .text(f"{target}/{name}")
        .select(F.lit(name).alias("report"), F.col("value").alias("line"))
        for name in TEXT_REPORTS
    ]
    return reduce(DataFrame.unionByName, rows)


@dataclass
class ReportSettings:
    """Named parameters of the standard report run."""

    listing_place: str = "Palo Alto"
    review_place: str = "Stanford"
    k: int = 10
    min_business_rows: int = 1


def run_reports(
    spark: SparkSession, tables: SourceTables, target: str, settings: ReportSettings | None = None
) -> DataFrame:
    """Write the quarantines and the four place and rating reports under ``target``.

    Folders: ``quarantine/business``, ``quarantine/review``,
    ``businesses_in_place``, ``top_rated_businesses``, ``top_rated_details``,
    ``reviews_in_place``, ``ratings`` (the saved ratings file) and
    ``top_from_saved_ratings`` (the k best lines of that file, read back as
    text: the two-stage form of the ranking).  ``typed`` beside them holds the
    parsed lines, for further reports (``SourceTables.from_ingested``).
    ``target`` appears once all of it is written, so a stopped run can be
    repeated.  Returns one row per report with its line count, read back from
    what was written.
    """
    target = target.rstrip("/")
    with staged_folder(spark, target) as staging:
        written = _write_reports(spark, tables, staging, settings or ReportSettings())
    folders = {name: f"{target}{folder[len(staging):]}" for name, folder in written.items()}
    parts = []
    for name, folder in folders.items():
        if name.startswith("quarantine/"):
            df = spark.read.parquet(folder)
        else:
            df = spark.read.option("lineSep", "\n").text(folder)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("report"), F.lit(folder).alias("folder"), "n_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_reports(
    spark: SparkSession, tables: SourceTables, target: str, s: ReportSettings
) -> dict[str, str]:
    """Write every folder of the report run; returns name -> folder for the reports."""
    typed = f"{target}/typed"
    quality.ingest(SourceTables(tables.business_lines, tables.review_lines), typed)
    tables = SourceTables.from_ingested(spark, typed)
    folders = {
        f"quarantine/{table}": write_atomically(
            quality.read_quarantine(spark, typed, table), f"{target}/quarantine/{table}"
        )
        for table in ("business", "review")
    } | {
        "businesses_in_place": write_businesses_in_place(
            tables, f"{target}/businesses_in_place", s.listing_place
        ),
        "top_rated_businesses": write_top_rated_businesses(
            tables, f"{target}/top_rated_businesses", s.k
        ),
        "top_rated_details": write_top_rated_details(
            tables, f"{target}/top_rated_details", s.k, s.min_business_rows
        ),
        "reviews_in_place": write_reviews_in_place(
            tables, f"{target}/reviews_in_place", s.review_place
        ),
        "ratings": write_avg_rating(tables, f"{target}/ratings"),
    }
    saved = scan_ratings(read_text_lines(spark, folders["ratings"], root=target))
    folders["top_from_saved_ratings"] = sinks.write_keys(
        ratings.top_from_saved_ratings(saved, s.k),
        "business_id",
        f"{target}/top_from_saved_ratings",
        ordered_by=["rank"],
        single_file=True,
    )
    return folders
