"""Streaming jobs: review deliveries processed as they arrive.

Review deliveries land in a folder as line-table files (columns ``file``,
``offset``, ``line``; any folder layout, ``key=value`` subfolders included).
Raw text deliveries are first turned into such files by
``start_text_deliveries``.
Each job reads that folder as a file stream with a fixed schema and keeps its
progress in a checkpoint folder, so a restart resumes at the first file not
yet committed, never skipping or repeating one.

Outputs are exactly-once in one of two ways:

* append-only results (quarantine, place reviews) use Spark's file sink,
  whose commit log lists the files of every finished batch;
* results that are merged or replaced (ratings, latest reviews, the top-k
  ranking) are written per batch with ``BatchTable``, which skips a batch
  that was already committed, and are resolved on read by an aggregation
  that does not depend on arrival order; merged tables are compacted into
  ever longer runs of batches, so reads and rewrites stay bounded.

Every ``start_*`` function returns the running ``StreamingQuery``; with the
default trigger it processes what has arrived and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewlens.operators.aggregates import sum_count_by_key
from reviewlens.operators.joins import broadcast_if_small
from reviewlens.operators.ranking import top_k
from reviewlens.plans.details import merged_version_parts, whole_versions
from reviewlens.plans.integrity import REVIEW_TABLE_VALUES, merge_review_rows
from reviewlens.plans.places import DEFAULT_PLACES, place_business_pairs, place_business_ids
from reviewlens.plans.ratings import best_first
from reviewlens.sources.business import scan_business
from reviewlens.sources.lines import LINE_SCHEMA, lines_with_offsets, text_scan_columns
from reviewlens.sources.storage import path_exists, write_atomically
from reviewlens.sources.reviews import classify_review_lines, scan_reviews, validate_review_lines
from reviewlens.streaming.tables import BatchTable, BucketTable

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
RATING_PARTS_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("value_sum", T.DoubleType()),
        T.StructField("value_count", T.LongType()),
    ]
)
LATEST_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.StringType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("n_lines", T.LongType()),
    ]
)
RANKING_SCHEMA = T.StructType(
    [T.StructField("rank", T.IntegerType()), T.StructField("business_id", T.StringType())]
)
PLACE_REVIEW_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("stars", T.StringType())]
)

CATCH_UP = {"availableNow": True}

# A table that every batch joins is broadcast anew each time, so only a small one is.
MAX_BATCH_BROADCAST_BYTES = 1 << 20


def line_stream(
    spark: SparkSession, landing: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The delivered line files as a stream of (file, offset, line) rows."""
    reader = spark.readStream.schema(LINE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing).select("file", "offset", "line")


def _start(writer, checkpoint: str, trigger: dict | None, target: str | None = None):
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP))
    return writer.start(target) if target else writer.start()


def _read_file_sink(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(target)
    except Exception as err:  # nothing committed yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


# Text deliveries ----------------------------------------------------------------


def start_text_deliveries(
    spark: SparkSession,
    text_landing: str,
    line_landing: str,
    checkpoint: str,
    *,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Turn arriving ``\\n``-separated text files into line-table files.

    A file is never split across micro-batches, so each batch holds whole
    files and gets exact byte offsets (``lines_with_offsets``).  Batch ``n``
    is committed as ``<line_landing>/batch_id=<n>`` by an atomic rename and
    skipped on replay, so the review jobs above can read ``line_landing``
    as their landing folder and never see a partial or doubled delivery.
    ``root`` is removed from the front of the file names.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option(
        "recursiveFileLookup", "true"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(text_landing).select(*text_scan_columns())
    line_landing = line_landing.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        target = f"{line_landing}/batch_id={batch_id}"
        if path_exists(spark, target):
            return
        batch = batch.persist()
        try:
            write_atomically(lines_with_offsets(batch, root=root), target, fmt="parquet")
        finally:
            batch.unpersist()

    return _start(raw.writeStream.foreachBatch(process), checkpoint, trigger)


# Quarantine -------------------------------------------------------------------


def start_review_quarantine(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every unparsable review line, with its reason, to ``target``."""
    lines = line_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    bad = classify_review_lines(lines).filter(F.col("reason").isNotNull())
    writer = bad.select("file", "offset", "line", "reason").writeStream.format("parquet")
    return _start(writer.outputMode("append"), checkpoint, trigger, target)


def read_review_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return _read_file_sink(spark, target, QUARANTINE_SCHEMA)


# Place reviews ------------------------------------------------------------------


def start_reviews_in_place(
    spark: SparkSession,
    business_lines: DataFrame,
    landing: str,
    target: str,
    checkpoint: str,
    *,
    place: str = "Stanford",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append (user_id, stars) for every arriving review of a business in ``place``.

    The business file is read whole when the query starts; its place ids are
    measured and broadcast when small, so every micro-batch filters reviews
    in its map tasks.
    """
    ids = broadcast_if_small(place_business_ids(scan_business(business_lines), place))
    lines = line_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    reviews = scan_reviews(lines)
    rows = reviews.join(ids, "business_id", "left_semi").select("user_id", "stars")
    writer = rows.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, trigger, target)


def read_reviews_in_place(spark: SparkSession, target: str) -> DataFrame:
    return _read_file_sink(spark, target, PLACE_REVIEW_SCHEMA)


# Ratings --------------------------------------------------------------------------


def _merge_rating_parts(rows: DataFrame) -> DataFrame:
    """Add up (sum, count) parts per business."""
    return rows.groupBy("business_id").agg(
        F.sum("value_sum").alias("value_sum"), F.sum("value_count").cast("long").alias("value_count")
    )


def start_avg_rating(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    compact_every: int = 10,
) -> StreamingQuery:
    """Keep per-business rating totals current; quarantine bad lines per batch.

    Each batch adds one (sum, count) row per business it touched to
    ``<target>/rating_parts`` and its invalid lines to ``<target>/quarantine``.
    Every ``compact_every`` batches the parts are added up into a run.
    ``read_avg_rating`` adds up the runs and the later parts.
    """
    parts = BatchTable(spark, f"{target.rstrip('/')}/rating_parts", RATING_PARTS_SCHEMA)
    quarantine = BatchTable(spark, f"{target.rstrip('/')}/quarantine", QUARANTINE_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        quarantine.append(
            validate_review_lines(batch).select(*QUARANTINE_SCHEMA.fieldNames()), batch_id
        )
        totals = (
            scan_reviews(batch)
            .groupBy("business_id")
            .agg(
                F.sum("stars_value").alias("value_sum"),
                F.count(F.lit(1)).alias("value_count"),
            )
        )
        parts.append(totals, batch_id)
        parts.compact(_merge_rating_parts, batch_id, compact_every)

    lines = line_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    return _start(lines.writeStream.foreachBatch(process), checkpoint, trigger)


def read_avg_rating(spark: SparkSession, target: str) -> DataFrame:
    """Current ratings: business_id, avg_rating (32-bit mean) and n_reviews."""
    parts = BatchTable(spark, f"{target.rstrip('/')}/rating_parts", RATING_PARTS_SCHEMA).read()
    return _merge_rating_parts(parts).select(
        "business_id",
        (F.col("value_sum") / F.col("value_count")).cast("float").alias("avg_rating"),
        F.col("value_count").alias("n_reviews"),
    )


def read_avg_rating_quarantine(spark: SparkSession, target: str) -> DataFrame:
    table = BatchTable(spark, f"{target.rstrip('/')}/quarantine", QUARANTINE_SCHEMA)
    return table.read()


# Place summary ---------------------------------------------------------------------

PLACE_PARTS_SCHEMA = T.StructType(
    [
        T.StructField("place", T.StringType()),
        T.StructField("value_sum", T.DoubleType()),
        T.StructField("value_count", T.LongType()),
    ]
)


def _merge_place_parts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("place").agg(
        F.sum("value_sum").alias("value_sum"), F.sum("value_count").cast("long").alias("value_count")
    )


def start_place_rating_summary(
    spark: SparkSession,
    business_lines: DataFrame,
    landing: str,
    target: str,
    checkpoint: str,
    *,
    places=DEFAULT_PLACES,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    compact_every: int = 10,
) -> StreamingQuery:
    """Keep per-place review counts and stars totals current as review files arrive.

    Each batch adds up its reviews by business, matches the businesses to
    places and adds one (sum, count) row per place to ``<target>/place_parts``.
    The (place, business) pairs are measured when the query starts and
    broadcast when small.  ``read_place_rating_summary`` adds the parts up and
    joins the per-place business counts.
    """
    places = list(dict.fromkeys(places))
    pairs = broadcast_if_small(
        place_business_pairs(scan_business(business_lines), places),
        max_bytes=MAX_BATCH_BROADCAST_BYTES,
    )
    parts = BatchTable(spark, f"{target.rstrip('/')}/place_parts", PLACE_PARTS_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        by_business = sum_count_by_key(scan_reviews(batch), "business_id", "stars_value")
        parts.append(_merge_place_parts(by_business.join(pairs, "business_id")), batch_id)
        parts.compact(_merge_place_parts, batch_id, compact_every)

    lines = line_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    return _start(lines.writeStream.foreachBatch(process), checkpoint, trigger)


def read_place_rating_summary(
    spark: SparkSession, business_lines: DataFrame, target: str, *, places=DEFAULT_PLACES
) -> DataFrame:
    """Current per-place summary: place, n_businesses, n_reviews and avg_rating."""
    places = list(dict.fromkeys(places))
    n_businesses = (
        place_business_pairs(scan_business(business_lines), places)
        .groupBy("place")
        .agg(F.count(F.lit(1)).alias("n_businesses"))
    )
    parts = BatchTable(spark, f"{target.rstrip('/')}/place_parts", PLACE_PARTS_SCHEMA).read()
    wanted = spark.createDataFrame([(p,) for p in places], "place string")
    return (
        wanted.join(n_businesses, "place", "left")
        .join(_merge_place_parts(parts), "place", "left")
        .select(
            "place",
            F.coalesce(F.col("n_businesses"), F.lit(0)).cast("long").alias("n_businesses"),
            F.coalesce(F.col("value_count"), F.lit(0)).cast("long").alias("n_reviews"),
            F.when(F.col("value_count") > 0, (F.col("value_sum") / F.col("value_count")).cast("float"))
            .alias("avg_rating"),
        )
    )


# Latest reviews --------------------------------------------------------------------


_LATEST_VALUES = REVIEW_TABLE_VALUES


def _merge_latest(rows: DataFrame) -> DataFrame:
    """Per review_id, the newest line (greatest file, offset) and the total line count.

    Few ids repeat, so the rows are shuffled before they are grouped at all, in
    the order of their lines, which compresses better than that of the ids.
    """
    return merge_review_rows(rows.repartition("review_id")).select(*LATEST_SCHEMA.fieldNames())


def start_latest_reviews(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    compact_every: int = 10,
) -> StreamingQuery:
    """Merge arriving reviews into a table with one current row per review_id.

    Each batch stores, per review_id, its newest line in the batch and its
    line count.  The newest line overall is the greatest (file, offset)
    across batches, so a late-arriving older file never replaces a newer
    line, whatever the arrival order.  Every ``compact_every`` batches are
    merged into a run, and as many runs into a longer one: review ids are
    spread over all files, so a table in key buckets would be rewritten whole.
    """
    table = BatchTable(spark, target, LATEST_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        reviews = scan_reviews(batch).withColumn("n_lines", F.lit(1).cast("long"))
        latest = _merge_latest(reviews.select(*LATEST_SCHEMA.fieldNames()))
        table.append(latest.sortWithinPartitions("file", "offset"), batch_id)
        table.compact(_merge_latest, batch_id, compact_every)

    lines = line_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    return _start(lines.writeStream.foreachBatch(process), checkpoint, trigger)


def read_latest_reviews(spark: SparkSession, target: str) -> DataFrame:
    """The merged review table: newest valid line per review_id and its line count."""
    merged = _merge_latest(BatchTable(spark, target, LATEST_SCHEMA).read())
    return merged.select(
        "review_id", *_LATEST_VALUES, "file", "offset", "n_lines"
    )


# Listing history -------------------------------------------------------------------

HISTORY_SCHEMA = (
    "business_id string, version int, full_address string, categories string, file string, "
    "offset bigint, n bigint, offsets array<bigint>, until_file string"
)


def start_business_history(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    n_buckets: int = 256,
) -> StreamingQuery:
    """Keep the history of every business listing current as business files arrive in any order.

    The table has each version's values once per file, with the places of its
    lines.  A late file can thus split a version, or begin one before others,
    without any older file being read again.  A batch rewrites the buckets of
    the businesses in it; ``n_buckets`` stays the same for the life of a table.
    """
    table = BucketTable(spark, target, HISTORY_SCHEMA, "business_id", n_buckets)

    def process(batch: DataFrame, batch_id: int) -> None:
        table.update(scan_business(batch), batch_id, merged_version_parts)

    lines = line_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    return _start(lines.writeStream.foreachBatch(process), checkpoint, trigger)


def read_business_history(spark: SparkSession, target: str, n_buckets: int = 256) -> DataFrame:
    """The history of every listing, with the rows of ``plans.details.business_history``."""
    table = BucketTable(spark, target, HISTORY_SCHEMA, "business_id", n_buckets)
    return whole_versions(table.read())


# Top-k ranking ------------------------------------------------------------------------


def start_top_rated(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    *,
    k: int = 10,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    compact_every: int = 10,
) -> StreamingQuery:
    """Republish the k best-rated businesses after every batch.

    Each batch adds one (sum, count) row per business it touched to
    ``<target>/rating_parts``, ranks the totals of all parts and publishes the
    k best as a new version under ``target``.  Spark's state store is not
    used: each of its tasks sends some 40 KB to the driver in every batch.
    """
    target = target.rstrip("/")
    versions = BatchTable(spark, target, RANKING_SCHEMA)
    parts = BatchTable(spark, f"{target}/rating_parts", RATING_PARTS_SCHEMA)
    if versions.committed_batches() and not parts.committed_batches():
        raise ValueError(f"{target} has rankings without their totals; start anew with another target and checkpoint")

    def publish(batch: DataFrame, batch_id: int) -> None:
        parts.append(sum_count_by_key(scan_reviews(batch), "business_id", "stars_value"), batch_id)
        parts.compact(_merge_rating_parts, batch_id, compact_every)
        ratings = read_avg_rating(spark, target).select("business_id", "avg_rating")
        versions.append(top_k(ratings, best_first(), k).select("rank", "business_id"), batch_id)

    lines = line_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    return _start(lines.writeStream.foreachBatch(publish), checkpoint, trigger)


def read_top_rated(spark: SparkSession, target: str) -> DataFrame:
    """The most recently published ranking: rank and business_id."""
    return BatchTable(spark, target, RANKING_SCHEMA).read_latest_batch()
