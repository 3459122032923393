"""Vectors grouped around centroids, each assigned by a Walsh-Hadamard progressive search.

Vectors are rounded to integers and transformed once.  The transform keeps
squared distances up to a constant factor and gathers a vector's coarse shape
in its first coefficients, so most centroids drop out after a few of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import written
from reviewlens.llm.vectors import LARGEST, floored, matrix, ragged, usable

# Vectors compared at a time within a task.
SLICE = 2000


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of rows of 2**n integers, without division."""
    size, half = rows.shape[1], 1
    while half < size:
        a, b = np.split(rows.reshape(len(rows), size // half // 2, 2, half), 2, axis=2)
        rows = np.concatenate([a + b, a - b], axis=2).reshape(len(rows), size)
        half *= 2
    return rows


def coarse_first(size: int) -> np.ndarray:
    """Places of the coefficients in ascending order of their pattern's sign changes."""
    patterns = transform(np.eye(size, dtype=np.int64))
    return np.argsort((np.diff(patterns, axis=1) != 0).sum(axis=1), kind="stable")


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point its nearest centroid and their squared distance, both from coefficients.

    Distances grow by a few coefficients at a time, coarse ones first.  The
    centroid that leads is measured in full, and those already farther away
    than it are given up.  Of equally near centroids the first one wins.
    """
    size, each = points.shape[1], np.arange(len(points))
    far = np.iinfo(np.int64).max
    distance = np.zeros((len(points), len(centroids)), np.int64)
    start, end = 0, max(1, size // 8)
    while start < size:
        row, option = np.nonzero(distance < far)
        gaps = points[row, start:end] - centroids[option, start:end]
        distance[row, option] += (gaps * gaps).sum(axis=1)
        leader = distance.argmin(axis=1)
        rest = points[:, end:] - centroids[leader, end:]
        limit = distance[each, leader] + (rest * rest).sum(axis=1)
        distance[distance > limit[:, None]] = far
        start, end = end, min(size, 2 * end)
    best = distance.argmin(axis=1)
    return best, distance[each, best]


def cluster(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 16,
    rounds: int = 3,
    size: int = 64,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """One row per vector: the id, ``cluster``, ``distance`` and what is known of the cluster.

    Each component x counts as floor(``scale`` * x).  The ``k`` vectors whose
    ids hash lowest with ``seed`` are the first centroids (all vectors, if
    fewer).  Each round assigns every vector to its nearest centroid by squared
    distance, the lowest number of equals, and moves the centroids to the
    rounded-down means; one without vectors stays.  ``cluster_inertia`` and
    ``inertia`` add up the distances of the cluster and of all vectors, and
    ``centroid`` has the final centroid's components.

    Left out are vectors that are null, have another length than ``size``, or
    hold a component that is null, not finite, or beyond 2**21 once scaled.
    Repeated rows count each time, null ids hash last, and other columns play
    no part.  A table without usable vectors gives no rows.
    """
    width = 1 << max(0, size - 1).bit_length()
    order = coarse_first(width)
    kind = df.schema[id_col].dataType.simpleString()

    def transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.zeros((batch.num_rows, width), np.int64)
            whole[:, :size] = floored(matrix(batch.column(1)), scale)
            shapes = ragged(transform(whole)[:, order].ravel(), np.full(len(whole), width))
            yield pa.RecordBatch.from_arrays([batch.column(0), shapes], ["id", "shape"])

    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.filter((F.size("vector") == size) & usable(F.col("vector"), LARGEST / scale))
    points = written(rows.mapInArrow(transformed, f"id {kind}, shape array<bigint>"))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(hashed.asc_nulls_last(), "shape").limit(k).collect()
    centroids = np.array([r["shape"] for r in first], np.int64).reshape(len(first), width)

    for _ in range(rounds):
        parts = points.select("shape").mapInArrow(
            _sums(centroids), "cluster int, sums array<bigint>"
        )
        sums = np.zeros((len(centroids), width + 1), np.int64)
        totals = parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos")
        for r in totals.agg(F.sum("col").alias("sum")).collect():  # k times the length at most
            sums[r["cluster"], r["pos"]] = r["sum"]
        counts = sums[:, width]
        means = _untransformed(sums[:, :width], order) // np.maximum(counts, 1)[:, None]
        centroids = np.where(counts[:, None] > 0, transform(means)[:, order], centroids)

    assigned = written(
        points.mapInArrow(_assignments(centroids), f"id {kind}, cluster int, distance bigint")
    )
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()
    inertia = {r["cluster"]: r["sum"] for r in sums}
    components = _untransformed(centroids, order)[:, :size].tolist()
    known = df.sparkSession.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), components[c]) for c in inertia],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>",
    )
    return assigned.withColumnRenamed("id", id_col).join(F.broadcast(known), "cluster").select(
        id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def _untransformed(shapes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The integers whose coefficients these are."""
    natural = np.empty_like(shapes)
    natural[:, order] = shapes
    return transform(natural) // shapes.shape[1]


def _sums(centroids: np.ndarray):
    """Per task and cluster, the sum of its coefficients and, last, the number of its vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                points = matrix(batch.column(0).slice(at, SLICE))
                best, _ = nearest(points, centroids)
                np.add.at(sums, best, np.pad(points, ((0, 0), (0, 1)), constant_values=1))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(len(sums), dtype=np.int32)),
                ragged(sums.ravel(), np.full(len(sums), sums.shape[1])),
            ],
            ["cluster", "sums"],
        )

    return run


def _assignments(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                best, distance = nearest(matrix(part.column(1)), centroids)
                distance //= centroids.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(best.astype(np.int32)), pa.array(distance)],
                    ["id", "cluster", "distance"],
                )

    return run
