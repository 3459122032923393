"""Two-way effects: what each row key and each column key adds to a value, by least squares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.joins import lookup_join, measure
from reviewlens.sources.storage import stored

# Both sides are sent to every task anew in each step, so only small ones are.
MAX_STEP_BROADCAST_BYTES = 1 << 20


def two_way_effects(
    df: DataFrame, row: str, column: str, value: str, *, w: float, tolerance: float = 1e-4
) -> tuple[float, DataFrame]:
    """The mean m of ``value``, and ``effect`` and row count ``n`` of each ``column`` key.

    The effects a of the ``row`` keys and b of the ``column`` keys minimise the
    sum of (value - m - a - b)^2 over all rows plus ``w`` (over 0) times the sum
    of all a^2 and b^2.  Each b returned is at most ``tolerance`` off.

    The best a for given b are weighted means, so only b is solved for, by
    conjugate gradients scaled by the row counts.  A step sends b along the
    pairs of keys that occur to the row keys and back.  The system matrix A has
    no positive entry off its diagonal and positive row sums, so no b is farther
    off than the greatest residual divided by its row's sum.  The steps stop by
    that bound.  They work on numbers in the place of the keys, which are far
    smaller to shuffle than text.
    """
    pairs = stored(
        df.groupBy(row, column).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("double")).alias("total")
        )
    )
    mean = pairs.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0] or 0.0
    above = F.sum(F.col("total") - F.col("n") * mean)
    rows = stored(
        pairs.groupBy(row)
        .agg((F.sum("n") + w).alias("weight"), above.alias("above"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    names = stored(pairs.select(column).distinct().withColumn("column", F.monotonically_increasing_id()))
    small = {"row": measure(rows)[1] <= MAX_STEP_BROADCAST_BYTES}
    pairs = lookup_join(pairs, rows.select(row, F.col("row").alias("_row")), row, small=small["row"])
    pairs = lookup_join(pairs, names.withColumnRenamed("column", "_column"), column)
    pairs = stored(pairs.select(F.col("_row").alias("row"), F.col("_column").alias("column"), "n", "total"))
    rows = rows.select("row", "weight", "above")

    def spread(side: DataFrame, key: str) -> DataFrame:
        """``pairs`` with the columns that ``side`` has for ``key``."""
        return lookup_join(pairs, side, key, small=small[key])

    # b = 0 leaves the whole right-hand side as residual.
    state = stored(
        spread(rows, "row")
        .groupBy("column")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("n") + w).alias("weight"),
            (F.sum(w * F.col("n") / F.col("weight")) + w).alias("row_sum"),
            (above - F.sum(F.col("n") * F.col("above") / F.col("weight"))).alias("residual"),
        )
        .withColumn("effect", F.lit(0.0))
        .withColumn("step", F.lit(0.0))
    )
    small["column"] = measure(state)[1] <= MAX_STEP_BROADCAST_BYTES
    scaled = F.col("residual") / F.col("weight")
    last_power = None
    while True:
        error, power = state.agg(
            F.max(F.abs("residual") / F.col("row_sum")), F.sum(F.col("residual") * scaled)
        ).first()
        if not error or error <= tolerance:
            return mean, lookup_join(state, names, "column").select(column, "effect", "n")
        turn = power / last_power if last_power else 0.0
        last_power = power
        steps = state.withColumn("step", scaled + turn * F.col("step"))
        sent = spread(steps.select("column", "step"), "column").groupBy("row")
        sent = stored(lookup_join(
            sent.agg(F.sum(F.col("n") * F.col("step")).alias("sum")), rows, "row", small=small["row"]
        ).select("row", (F.col("sum") / F.col("weight")).alias("sent")))
        back = spread(sent, "row").groupBy("column").agg(F.sum(F.col("n") * F.col("sent")).alias("back"))
        moved = stored(
            steps.join(back, "column").withColumn("moved", F.col("weight") * F.col("step") - F.col("back"))
        )
        length = power / moved.agg(F.sum(F.col("step") * F.col("moved"))).first()[0]
        state = moved.select(
            "column", "n", "weight", "row_sum", "step",
            (F.col("residual") - length * F.col("moved")).alias("residual"),
            (F.col("effect") + length * F.col("step")).alias("effect"),
        )
