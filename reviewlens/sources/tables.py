"""The input tables of a data folder.

A data folder holds the raw line tables ``business_lines``, ``review_lines``,
``rating_lines`` and ``user_lines`` and the parsed ``user_profiles`` table, one Parquet
dataset each (``<folder>/<name>.parquet``).  ``SourceTables`` opens them
lazily and hands out the typed views every report starts from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewlens.sources.business import classify_business_lines, typed_business
from reviewlens.sources.lines import read_line_table, read_text_lines
from reviewlens.sources.ratings import classify_rating_lines
from reviewlens.sources.reviews import classify_review_lines, scan_reviews
from reviewlens.sources.storage import path_exists

USER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)


class SourceTables:
    """The line tables and the parsed user table, opened on first use.

    Pass DataFrames directly, or use ``from_folder`` / ``from_text``, which
    open a table only when a report asks for it.
    """

    def __init__(
        self,
        business_lines: DataFrame | None = None,
        review_lines: DataFrame | None = None,
        rating_lines: DataFrame | None = None,
        user_profiles: DataFrame | None = None,
        user_lines: DataFrame | None = None,
        *,
        loaders: dict[str, Callable[[], DataFrame]] | None = None,
        typed: dict[str, Callable[[], DataFrame]] | None = None,
    ):
        given = {
            "business_lines": business_lines,
            "review_lines": review_lines,
            "rating_lines": rating_lines,
            "user_profiles": user_profiles,
            "user_lines": user_lines,
        }
        self._frames = {k: v for k, v in given.items() if v is not None}
        self._loaders = dict(loaders or {})
        self._typed = dict(typed or {})

    def _get(self, name: str) -> DataFrame | None:
        if name not in self._frames and name in self._loaders:
            self._frames[name] = self._loaders[name]()
        return self._frames.get(name)

    @property
    def business_lines(self) -> DataFrame:
        return self._require("business_lines")

    @property
    def review_lines(self) -> DataFrame:
        return self._require("review_lines")

    @property
    def rating_lines(self) -> DataFrame | None:
        return self._get("rating_lines")

    @property
    def user_profiles(self) -> DataFrame | None:
        return self._get("user_profiles")

    @property
    def user_lines(self) -> DataFrame | None:
        return self._get("user_lines")

    def _require(self, name: str) -> DataFrame:
        df = self._get(name)
        if df is None:
            raise ValueError(f"no {name} table was given")
        return df

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "SourceTables":
        """Open ``<folder>/<table>.parquet`` for each table, on first use.

        The ratings file and the raw user files may be absent.
        """
        folder = folder.rstrip("/")

        def optional_lines(name: str) -> DataFrame | None:
            path = f"{folder}/{name}.parquet"
            return read_line_table(spark, path) if path_exists(spark, path) else None

        return cls(
            loaders={
                "business_lines": lambda: read_line_table(spark, f"{folder}/business_lines.parquet"),
                "review_lines": lambda: read_line_table(spark, f"{folder}/review_lines.parquet"),
                "rating_lines": lambda: optional_lines("rating_lines"),
                "user_lines": lambda: optional_lines("user_lines"),
                "user_profiles": lambda: spark.read.schema(USER_SCHEMA).parquet(
                    f"{folder}/user_profiles.parquet"
                ),
            }
        )

    @classmethod
    def from_text(
        cls,
        spark: SparkSession,
        *,
        business: str,
        review: str,
        ratings: str | None = None,
        users: DataFrame | None = None,
        user_files: str | None = None,
        root: str | None = None,
    ) -> "SourceTables":
        """Open delivered text files (folders or globs) as line tables, on first use."""
        loaders = {
            "business_lines": lambda: read_text_lines(spark, business, root=root),
            "review_lines": lambda: read_text_lines(spark, review, root=root),
        }
        if ratings:
            loaders["rating_lines"] = lambda: read_text_lines(spark, ratings, root=root)
        if user_files:
            loaders["user_lines"] = lambda: read_text_lines(spark, user_files, root=root)
        return cls(user_profiles=users, loaders=loaders)

    @classmethod
    def from_ingested(
        cls,
        spark: SparkSession,
        folder: str,
        *,
        rating_lines: DataFrame | None = None,
        users: DataFrame | None = None,
    ) -> "SourceTables":
        """Use the typed tables that ``plans.quality.ingest`` wrote to ``folder``.

        Reports then read only the columns they need from Parquet and skip
        parsing, which is the main per-row cost of a report over raw lines.
        The raw line tables are not available in this form; their quarantine
        is in the same folder.
        """
        from reviewlens.plans.quality import read_ingested

        return cls(
            rating_lines=rating_lines,
            user_profiles=users,
            typed={
                "business": lambda: read_ingested(spark, folder, "business"),
                "reviews": lambda: read_ingested(spark, folder, "review"),
            },
        )

    # Typed views -----------------------------------------------------------

    def business_classified(self) -> DataFrame:
        return classify_business_lines(self.business_lines)

    def reviews_classified(self) -> DataFrame:
        return classify_review_lines(self.review_lines)

    def ratings_classified(self) -> DataFrame:
        if self.rating_lines is None:
            raise ValueError("no ratings file was given")
        return classify_rating_lines(self.rating_lines)

    def business(self) -> DataFrame:
        """Valid business lines: file, offset, business_id, full_address, categories."""
        if "business" in self._typed:
            return self._typed["business"]()
        return typed_business(self.business_classified())

    def reviews(self) -> DataFrame:
        """Valid review lines: file, offset, ids, stars text, rating and stars_value."""
        if "reviews" in self._typed:
            return self._typed["reviews"]()
        return scan_reviews(self.review_lines)

    def users(self) -> DataFrame:
        if self.user_profiles is None:
            raise ValueError("no user table was given")
        return self.user_profiles
