"""Embedding vectors: which rows can be used, and their Arrow lists as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scaled components up to this size have exact products and distances in 64 bits.
LARGEST = 1 << 21


def usable(vector: Column, largest: float = LARGEST) -> Column:
    """True for a vector of components that are all finite and no larger than ``largest``."""
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) <= largest)
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, fits), F.lit(False))


def usual_length(df: DataFrame, vector_col: str) -> int:
    """The length that most vectors of the table have, the greatest of equals; 0 for no vectors."""
    lengths = df.filter(F.col(vector_col).isNotNull()).groupBy(F.size(vector_col).alias("n"))
    row = lengths.count().orderBy(F.desc("count"), F.desc("n")).first()
    return row["n"] if row else 0


def matrix(lists: pa.Array) -> np.ndarray:
    """A column of lists of one length as a matrix with a row for each."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def floored(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down to integers."""
    return np.floor(vectors.astype(np.float64) * scale).astype(np.int64)


def ragged(values: np.ndarray, counts: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """A column of lists from their values in a row and the length of each."""
    bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values, kind))
