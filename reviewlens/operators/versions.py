"""Versions of a record: runs of successive rows of a key with the same values.

Rows are sorted into ranges of even size, whatever their keys, and each range is
compared row by row in a task of its own.  What crosses a border between ranges
is settled from a row or two per range, so a key with a third of all rows is
spread over as many tasks as its size calls for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.sources.storage import stored


def version_parts(
    df: DataFrame,
    key: str,
    values: list[str],
    n_ranges: int | None = None,
    keep_offsets: bool = False,
) -> DataFrame:
    """The ``version`` of each key that its rows belong to, counted from 1, by file.

    Rows are ordered by ``file`` and ``offset``.  A version ends where one of
    ``values`` changes, null being equal to null.  There is a row for each
    version and file that has rows of it, in more parts where a range ends:
    ``n`` rows up to ``offset``, and with ``keep_offsets`` the ``offsets`` of them
    all.  ``until_file`` is where the key's next
    version begins, null for its last one.
    """
    record = F.struct(key, *values)
    # The range is stored with each row: computing it again could draw other borders.
    lines = stored(
        df.select(key, "file", "offset", *values)
        .repartitionByRange(*([n_ranges] if n_ranges else []), key, "file", "offset")
        .withColumn("range", F.spark_partition_id())
    )
    in_range = Window.partitionBy("range").orderBy(key, "file", "offset")
    new = ~F.lag(record).over(in_range).eqNullSafe(record)
    parts = stored(
        lines.withColumn("new", new)
        .withColumn("cut", F.col("new") | (F.lag("file").over(in_range) != F.col("file")))
        .withColumn("part", F.sum(F.col("cut").cast("int")).over(in_range))
        .groupBy("range", "part", key, "file", *values)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max("offset").alias("offset"),
            F.max("new").alias("new"),
            *([F.collect_list("offset").alias("offsets")] if keep_offsets else []),
        )
    )

    # The first part of a range goes on with a version if the range before ends with the same record.
    ends = parts.groupBy("range").agg(
        F.min_by(record, "part").alias("first"), F.max_by(record, "part").alias("last")
    )
    before = F.lag("last").over(Window.orderBy("range"))
    goes_on = ends.select("range", before.eqNullSafe(F.col("first")).alias("goes_on"))
    parts = parts.join(F.broadcast(goes_on), "range").withColumn(
        "new", F.col("new") & ~((F.col("part") == 1) & F.col("goes_on"))
    )

    # Versions that begin in earlier ranges, and the file of the next one in later ranges.
    begins = F.when(F.col("new"), F.col("file"))
    by_range = parts.groupBy(key, "range").agg(
        F.sum(F.col("new").cast("int")).alias("n_new"), F.min(begins).alias("next_file")
    )
    ranges = Window.partitionBy(key).orderBy("range")
    earlier = F.sum("n_new").over(ranges.rowsBetween(Window.unboundedPreceding, -1))
    later = ranges.rowsBetween(1, Window.unboundedFollowing)
    around = by_range.select(
        key,
        "range",
        F.coalesce(earlier, F.lit(0)).alias("earlier"),
        F.first("next_file", ignorenulls=True).over(later).alias("later_file"),
    )
    own = Window.partitionBy(key, "range").orderBy("part")
    following = own.rowsBetween(1, Window.unboundedFollowing)
    # A part that goes on with an earlier range's version has no new one before it: its number is 0.
    return (
        parts.withColumn("number", F.sum(F.col("new").cast("int")).over(own))
        .withColumn("next_file", F.first(begins, ignorenulls=True).over(following))
        # Merged, as a row for each key is too much to send to every task.
        .join(around.hint("merge"), [key, "range"])
        .select(
            key,
            (F.col("earlier") + F.col("number")).cast("int").alias("version"),
            *values,
            "file",
            "offset",
            "n",
            *(["offsets"] if keep_offsets else []),
            F.coalesce("next_file", "later_file").alias("until_file"),
        )
    )
