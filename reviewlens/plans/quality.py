"""Load checks: quarantine of unparsable lines and per-file load counts.

``ingest`` turns a delivery of raw line tables into typed Parquet tables and
their quarantine in a single pass per input: each classified line is written
once, partitioned by its outcome, so the valid table and the quarantine come
from the same scan and every line lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.business import business_columns, classify_business_lines
from reviewlens.sources.lines import LINE_SCHEMA
from reviewlens.sources.ratings import classify_rating_lines, rating_columns
from reviewlens.sources.reviews import classify_review_lines, review_columns
from reviewlens.sources.storage import staged_folder, write_atomically
from reviewlens.sources.tables import SourceTables
from reviewlens.sources.users import classify_user_lines, user_columns

REASONS = ["blank", "header", "too_few_fields", "bad_stars"]

# How the lines of each ingested table are checked, and its typed columns.
INGESTED = {
    "business": (classify_business_lines, business_columns),
    "review": (classify_review_lines, review_columns),
    "rating": (classify_rating_lines, rating_columns),
    "user": (classify_user_lines, user_columns),
}


def ingest_file_report(business_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Per (source, file): lines, valid lines, lines per quarantine reason, and bytes.

    ``n_bytes`` is the UTF-8 size of the lines plus one byte per line end.
    A file is a hot key by nature; the counts are partial aggregations.
    """
    classified = (
        classify_business_lines(business_lines)
        .select(F.lit("business").alias("source"), "file", "line", "reason")
        .unionByName(
            classify_review_lines(review_lines).select(
                F.lit("review").alias("source"), "file", "line", "reason"
            )
        )
    )

    def count_if(cond):
        return F.count_if(cond).cast("long")

    return classified.groupBy("source", "file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        count_if(F.col("reason").isNull()).alias("n_valid"),
        *[count_if(F.col("reason") == F.lit(r)).alias(f"n_{r}") for r in REASONS],
        F.sum(F.octet_length("line").cast("long") + F.lit(1)).alias("n_bytes"),
    )


def _outcomes(lines: DataFrame, table: str) -> DataFrame:
    """Valid lines as typed columns and invalid ones as they are, with their ``outcome``.

    Every row keeps its file, offset and UTF-8 size (``line_bytes``, with the
    line end), so load counts can be taken from the written table later.
    """
    classify, columns = INGESTED[table]
    base = classify(lines).select("file", "offset", *columns(), "line", "reason")
    valid = F.col("reason").isNull()
    return base.select(
        "file",
        "offset",
        *[F.when(valid, F.col(n)).alias(n) for n in base.columns[2:-2]],
        F.when(~valid, F.col("line")).alias("line"),
        (F.octet_length("line").cast("long") + F.lit(1)).alias("line_bytes"),
        F.coalesce(F.col("reason"), F.lit("valid")).alias("outcome"),
    )


def _read_outcomes(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """An ingested table with all outcomes; a table without lines has no files to tell its columns."""
    schema = _outcomes(spark.createDataFrame([], LINE_SCHEMA), table).schema
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{table}")


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """The per-file load counts of ``ingest_file_report``, from an ingest output.

    Reads only file, line size and outcome of the written tables.
    """
    business, review = (
        _read_outcomes(spark, folder, table).select(
            F.lit(table).alias("source"), "file", "line_bytes", "outcome"
        )
        for table in ("business", "review")
    )
    rows = business.unionByName(review)

    def count_if(cond):
        return F.count_if(cond).cast("long")

    return rows.groupBy("source", "file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        count_if(F.col("outcome") == F.lit("valid")).alias("n_valid"),
        *[count_if(F.col("outcome") == F.lit(r)).alias(f"n_{r}") for r in REASONS],
        F.sum("line_bytes").alias("n_bytes"),
    )


def ingest(tables: SourceTables, target: str) -> dict[str, str]:
    """Write typed tables (with quarantine) and the load report of businesses and reviews.

    The tables are ``business`` and ``review`` and, if the inputs have them,
    ``rating`` (a saved ratings file) and ``user`` (raw user files).

    Under ``target`` each table is partitioned by ``outcome``: ``valid`` for
    typed rows and the reason name for quarantined ones, which keep their
    original ``line``.  Each raw input is read once; the load report is
    computed from the written tables.  ``target`` appears once all of it is
    written.  Read the typed rows back with ``read_ingested``.
    """
    target = target.rstrip("/")
    spark = tables.business_lines.sparkSession
    inputs = {
        "business": tables.business_lines,
        "review": tables.review_lines,
        "rating": tables.rating_lines,
        "user": tables.user_lines,
    }
    inputs = {table: lines for table, lines in inputs.items() if lines is not None}
    with staged_folder(spark, target) as staging:
        for table, lines in inputs.items():
            write_atomically(
                _outcomes(lines, table), f"{staging}/{table}", partition_by=["outcome"]
            )
        write_atomically(load_report(spark, staging), f"{staging}/load_report")
    return {name: f"{target}/{name}" for name in [*inputs, "load_report"]}


def read_ingested(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Typed valid rows of an ingested table; the filter prunes to one partition."""
    df = _read_outcomes(spark, folder, table)
    cols = [c for c in df.columns if c not in ("line", "line_bytes", "outcome")]
    return df.filter(F.col("outcome") == F.lit("valid")).select(*cols)


def read_quarantine(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Quarantined lines of an ingested table: file, offset, line and reason."""
    df = _read_outcomes(spark, folder, table)
    return df.filter(F.col("outcome") != F.lit("valid")).select(
        "file", "offset", "line", F.col("outcome").alias("reason")
    )
