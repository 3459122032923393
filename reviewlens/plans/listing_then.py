"""Reviews with their business's listing as it was when they were delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.functions.text import delivery_date
from reviewlens.operators.joins import lookup_join
from reviewlens.operators.versions import version_parts
from reviewlens.plans.details import DETAIL_COLUMNS
from reviewlens.plans.integrity import reviews_by_first_delivery
from reviewlens.sources.storage import stored

# Every executor holds a broadcast table whole, so a larger one is joined by a shuffle.
MAX_BROADCAST_BYTES = 64 << 20


def listings_by_date(business: DataFrame, dates: DataFrame) -> DataFrame:
    """For each ``business_id`` and ``date`` in ``dates``, the newest listing delivered until then.

    ``listing`` has its ``version`` (as in the business's history) and details.
    Lines are reduced to the newest of each business and date first, so a
    business has at most two rows per date when its dates are lined up.
    """
    line = F.struct("file", "offset", "version", *DETAIL_COLUMNS)
    listings = (
        version_parts(business, "business_id", DETAIL_COLUMNS)
        .withColumn("date", delivery_date("file"))
        .filter("date IS NOT NULL")
        .groupBy("business_id", "date")
        .agg(F.max(line).alias("listing"))
    )
    asked = dates.select("business_id", "date").distinct()
    both = listings.withColumn("asked", F.lit(False)).unionByName(
        asked.withColumn("asked", F.lit(True)), allowMissingColumns=True
    )
    until = Window.partitionBy("business_id").orderBy("date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        both.withColumn("listing", F.max("listing").over(until))
        .filter("asked AND listing IS NOT NULL")
        .select("business_id", "date", "listing")
    )


def reviews_with_listing_then(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Every current review with the address and categories its business had at first delivery.

    ``delivered`` is the date in the name of the file that brought the review
    first.  Later listings never count; without an earlier one ``version``,
    ``full_address`` and ``categories`` are null.

    The reviews and the listings found are stored, as each is read more than once.
    """
    dated = stored(reviews_by_first_delivery(reviews))
    # Dates have one length, so the text tells them and the ids apart.
    key = lambda date: F.concat(date, F.col("business_id")).alias("then")
    dates = dated.filter("delivered IS NOT NULL").withColumnRenamed("delivered", "date")
    columns = ["version", *DETAIL_COLUMNS]
    listings = listings_by_date(business, dates).select(
        key(F.col("date")), *[F.col(f"listing.{c}").alias(c) for c in columns]
    )
    joined = lookup_join(
        dated.withColumn("then", key(F.col("delivered"))),
        stored(listings),
        "then",
        max_broadcast_bytes=MAX_BROADCAST_BYTES,
    )
    return joined.select("review_id", "user_id", "business_id", "rating", "delivered", *columns)
