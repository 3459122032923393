"""Column helpers and the shared scratch tables of this package.

Arrays that are costly to compute are exploded with the ``_outer`` functions:
for the plain ones the optimizer adds a filter that computes the array again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.storage import ensure_checkpoint_dir, stored

# A table written once to the shared checkpoint folder and read back.
written = stored

# Words are runs of anything but a space, tab, line feed, vertical tab, form
# feed or carriage return.
WORD_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def total(numbers: Column) -> Column:
    """Sum of an array of longs; 0 for an empty one."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for an empty text."""
    return F.array_remove(F.split(text, WORD_SPACE), "")


def doubled(grams: Column, length: int) -> Column:
    """Hashes of all runs of ``2 * length`` words from the hashes of all runs of ``length``.

    The last ``length`` runs are cut short by the end of the text.
    """
    return let(
        grams,
        lambda g: F.zip_with(
            g,
            F.slice(g, length + 1, F.greatest(F.size(g) - length, F.lit(0))),
            lambda first, second: F.xxhash64(first, second),
        ),
    )


def texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``doc_id`` and ``text`` alone, with null texts as empty ones."""
    return df.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


def new_folder(spark: SparkSession) -> str:
    """Path of a folder, not yet made, below the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"


def spread_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on a long or string key of which ``left`` may hold very many rows and ``right`` one each.

    Joining on an expression makes Spark shuffle both sides for this join
    alone, even if ``right`` was just aggregated by the key.  Adaptive
    execution can then split a hot key's rows over several tasks.
    """
    turned = F.reverse(key) if dict(left.dtypes)[key] == "string" else F.bitwise_not(key)
    a = left.withColumn("_joined", turned)
    b = right.withColumn("_joined", turned).drop(key)
    return a.join(b.hint("merge"), "_joined", how).drop("_joined")
