"""Hard negatives for contrastive training, found exactly through an inverted multi-index.

Each half of a vector is coded by the nearest of a few centroids; the pair of
codes is the vector's cell.  A half's inner product with an anchor's half is at
most that of its centroid plus the code's radius times the length of the
anchor's half, and the two bounds add up to one for the cell.  An anchor visits
cells by falling bounds and stops when the next one cannot change what it found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.llm.common import written
from reviewlens.llm.vectors import LARGEST, matrix, ragged, usable, usual_length

# Codes of each half; cells are their pairs.
CODES = 16
# Vectors that the codes are fitted on; they affect the speed, never the result.
SAMPLE = 10_000
# Rows scored at a time, and anchors that they are scored for.
BLOCK = 1000
ANCHORS = 256
# Rows in the cells that an anchor visits first, and how this grows from visit to visit.
FIRST_VISIT = 5000
GROWTH = 10
RESULT = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
    "positive_score bigint, negative_score bigint"
)
# Beyond any score, both ways.
MOST = 1 << 62


@dataclass
class Codes:
    """Centroids and radii of the codes of both halves, and the number of rows in each cell."""

    centroids: list[np.ndarray]
    radii: np.ndarray
    counts: np.ndarray

    def halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors.astype(np.float64), [self.centroids[0].shape[1]], axis=1)

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [_distances(h, c) for h, c in zip(self.halves(vectors), self.centroids)]

    def cells(self, vector: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Cells with rows by falling bound of their inner products with ``vector``."""
        bounds = []
        for half, centroids, radii in zip(self.halves(vector[None]), self.centroids, self.radii):
            bound = centroids @ half[0] + radii[: len(centroids)] * np.linalg.norm(half)
            bounds.append(bound + 1e-9 * np.abs(bound) + 1)  # room for rounding
        for bound, a, b in best_first(*bounds):
            if self.counts[a, b]:
                yield bound, a, b


def best_first(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of places in two arrays with their sums, greatest sum first."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap = [(-(first[a[0]] + second[b[0]]), 0, 0)]
    while heap:
        total, x, y = heapq.heappop(heap)
        yield -total, int(a[x]), int(b[y])
        if y + 1 < len(b):
            heapq.heappush(heap, (-(first[a[x]] + second[b[y + 1]]), x, y + 1))
        if y == 0 and x + 1 < len(a):
            heapq.heappush(heap, (-(first[a[x + 1]] + second[b[0]]), x + 1, 0))


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Distance of each point to each centroid."""
    return np.sqrt(((points[:, None] - centroids) ** 2).sum(axis=2))


def _fitted(points: np.ndarray) -> np.ndarray:
    """Up to CODES centroids by Lloyd's algorithm."""
    different = np.unique(points, axis=0)
    centroids = np.random.default_rng(1).permutation(different)[:CODES]
    for _ in range(10):
        code = _distances(points, centroids).argmin(axis=1)
        for c in np.unique(code):
            centroids[c] = points[code == c].mean(axis=0)
    return centroids


def _index(rows: DataFrame) -> tuple[Codes, DataFrame]:
    """The codes of a table of vectors, and its rows in blocks of about BLOCK within their cells."""
    sample = rows.orderBy(F.xxhash64("row")).limit(SAMPLE).select("vector").collect()
    vectors = np.array([r["vector"] for r in sample], np.float64)
    halves = np.split(vectors, [vectors.shape[1] // 2], axis=1)
    codes = Codes([_fitted(h) for h in halves], np.zeros((2, CODES)), np.zeros((CODES, CODES), np.int64))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                far = codes.distances(matrix(part.column(1)))
                places = [pa.array(f.argmin(axis=1).astype(np.int32)) for f in far]
                nearest = [pa.array(f.min(axis=1)) for f in far]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *places, *nearest], ["row", "a", "b", "far_a", "far_b"]
                )

    cells = rows.select("row", "vector").mapInArrow(
        coded, "row bigint, a int, b int, far_a double, far_b double"
    )
    cells = written(cells)
    known = cells.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"), F.max("far_a").alias("far_a"), F.max("far_b").alias("far_b")
    )
    for r in known.collect():  # one row for each cell
        a, b = r["a"], r["b"]
        codes.counts[a, b] = r["n"]
        codes.radii[0, a] = max(codes.radii[0, a], r["far_a"])
        codes.radii[1, b] = max(codes.radii[1, b], r["far_b"])
    parts = F.array(*[F.lit(int(n) // BLOCK + 1) for n in codes.counts.ravel()])
    cell = F.col("a") * CODES + F.col("b")
    blocks = (
        rows.join(cells.select("row", cell.alias("cell")), "row")
        .withColumn("part", F.pmod(F.xxhash64("row"), F.get(parts, F.col("cell"))))
        .groupBy("cell", "part")
        .agg(
            F.collect_list("id").alias("ids"),
            F.collect_list("label").alias("labels"),
            F.flatten(F.collect_list("vector")).alias("vectors"),
        )
    )
    return codes, written(blocks)


def _visits(codes: Codes, after: int, until: int):
    """For each anchor, the cells that have from ``after`` to ``until`` rows in better cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, sizes = [], []
            lowest = batch.column(2).to_pylist()
            for vector, least in zip(matrix(batch.column(1)), lowest):
                rows, before = 0, len(cells)
                for bound, a, b in codes.cells(vector):
                    if bound < least or rows >= until:
                        break
                    if rows >= after:
                        cells.append(a * CODES + b)
                    rows += codes.counts[a, b]
                sizes.append(len(cells) - before)
            lists = ragged(np.array(cells, np.int32), np.array(sizes, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["row", "cells"])

    return run


def _best_of_block(n: int, same_label: bool):
    """Per anchor and window, the ``n`` best rows of a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                one = {name: batch.column(name)[at].values for name in batch.schema.names}
                ids, labels = one["ids"].to_numpy(), one["labels"].to_numpy()
                own_ids, own_labels = one["anchor_ids"].to_numpy(), one["anchor_labels"].to_numpy()
                by_id = np.argsort(ids, kind="stable")
                rows = one["vectors"].to_numpy().reshape(len(ids), -1)[by_id].astype(np.float64)
                ids, labels = ids[by_id], labels[by_id]
                vectors = one["anchor_vectors"].to_numpy().reshape(len(own_ids), -1)
                scores = (vectors.astype(np.float64) @ rows.T).astype(np.int64)  # exact below 2**53
                fits = (labels == own_labels[:, None]) == same_label
                fits &= ids != own_ids[:, None]
                tops = one["tops"].to_numpy().reshape(len(own_ids), -1)
                bottoms = one["bottoms"].to_numpy().reshape(len(own_ids), -1)
                for window in range(tops.shape[1]):
                    inside = fits & (scores <= tops[:, window, None]) & (scores >= bottoms[:, window, None])
                    anchor, row = np.nonzero(inside)
                    score = scores[anchor, row]
                    order = np.lexsort((row, -score, anchor))
                    anchor, row, score = anchor[order], row[order], score[order]
                    place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
                    anchor, row, score = (x[place < n] for x in (anchor, row, score))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(one["rows"].to_numpy()[anchor]),
                            pa.array(np.full(len(row), window, np.int32)),
                            pa.array(ids[row]),
                            pa.array(score),
                        ],
                        ["row", "window", "id", "score"],
                    )

    return run


def _search(codes: Codes, blocks: DataFrame, anchors: DataFrame, n: int, same_label: bool) -> DataFrame:
    """The ``n`` best rows in each of the anchors' windows: ``row``, ``window``, ``id``, ``score``, ``rank``.

    ``anchors`` has ``row``, ``id``, ``label``, ``vector`` and the arrays
    ``tops`` and ``bottoms``, the highest and lowest score of each window.
    """
    best = Window.partitionBy("row", "window").orderBy(F.desc("score"), "id")
    schema = "row bigint, window int, id bigint, score bigint"
    found = anchors.sparkSession.createDataFrame([], f"{schema}, rank int")
    bottoms = anchors.select("row", "bottoms")
    n_groups = anchors.count() // ANCHORS + 1
    after, until, total = 0, FIRST_VISIT, int(codes.counts.sum())
    while after < total:
        asking = anchors.drop("bottoms").join(bottoms, "row")
        cells = asking.select("row", "vector", F.array_min("bottoms").alias("least")).mapInArrow(
            _visits(codes, after, until), "row bigint, cells array<int>"
        )
        visits = written(cells.select("row", F.explode("cells").alias("cell")))
        if not visits.isEmpty():
            groups = (
                asking.join(visits, "row")
                .groupBy("cell", F.pmod(F.xxhash64("row"), F.lit(n_groups)).alias("group"))
                .agg(
                    F.collect_list("row").alias("rows"),
                    F.collect_list("id").alias("anchor_ids"),
                    F.collect_list("label").alias("anchor_labels"),
                    *[F.flatten(F.collect_list(c)).alias(name) for c, name in
                      (("vector", "anchor_vectors"), ("tops", "tops"), ("bottoms", "bottoms"))],
                )
            )
            new = groups.join(blocks, "cell").drop("cell", "group", "part").mapInArrow(
                _best_of_block(n, same_label), schema
            )
            both = new.unionByName(found.drop("rank"))
            found = written(both.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n))
            # A window with n rows needs only what is as good as the last of them.
            full = found.filter(F.col("rank") == n).groupBy("row").agg(
                F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("last")
            )
            bottoms = anchors.select("row", "bottoms").join(full, "row", "left").select(
                "row",
                F.transform(
                    "bottoms",
                    lambda least, w: F.coalesce(F.try_element_at("last", w), least),
                ).alias("bottoms"),
            )
        after, until = until, until * GROWTH
    return found


def mine(
    df: DataFrame,
    anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    n_positives: int = 5,
    n_negatives: int = 5,
    low: int = 80,
    high: int = 100,
    scale: int = 256,
) -> DataFrame:
    """Rows of other labels that an anchor finds almost as near as its positives.

    Rows for which ``anchor`` is true are the anchors.  Scores are inner
    products of the vectors with each component x as floor(``scale`` * x);
    higher is nearer, and smaller ids go first among equals.  An anchor's
    positives are its ``n_positives`` nearest rows of the same label.  For each
    of them the result has the ``n_negatives`` nearest rows of other labels that
    score from ``low`` to ``high`` percent of it (all, if fewer): ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Ids and labels are integers.  Left out are rows whose id, label or vector
    is null, whose vector has another length than most, or holds a component
    that is null, not finite, or beyond 2**21 once scaled.  Rows that repeat
    count each time, but never as a partner of their own id.
    """
    size = usual_length(df, vector_col)
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    # A vector needs a component in each half.
    whole = F.concat(whole, F.array_repeat(F.lit(0), max(0, 2 - size)))
    rows = written(
        df.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(label_col).cast("long").alias("label"),
            F.col(vector_col).alias("vector"),
            F.coalesce(anchor, F.lit(False)).alias("asks"),
        )
        .filter((F.size("vector") == size) & usable(F.col("vector"), LARGEST / scale))
        .filter("id IS NOT NULL AND label IS NOT NULL")
        .select(F.monotonically_increasing_id().alias("row"), "id", "label", whole.alias("vector"), "asks")
    )
    if rows.isEmpty():
        return df.sparkSession.createDataFrame([], RESULT)
    codes, blocks = _index(rows.drop("asks"))
    anchors = written(rows.filter("asks").drop("asks"))
    limits = lambda top, bottom: [F.array(F.lit(x)).alias(c) for x, c in ((top, "tops"), (bottom, "bottoms"))]
    positives = _search(codes, blocks, anchors.select("*", *limits(MOST, -MOST)), n_positives, True)

    scores = positives.groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("scores")
    )
    each = F.transform(F.sequence(F.lit(1), F.lit(n_positives)), lambda i: F.try_element_at("scores", i))
    # No row can score within an impossible window.
    possible = lambda p, limit, other: F.when(low * p <= high * p, limit).otherwise(F.lit(other))
    windows = scores.select(
        "row",
        F.transform(each, lambda p: possible(p, F.floor(high * p / F.lit(100)), -MOST)).alias("tops"),
        F.transform(each, lambda p: possible(p, F.ceil(low * p / F.lit(100)), MOST)).alias("bottoms"),
    )
    negatives = _search(codes, blocks, anchors.join(windows, "row"), n_negatives, False)
    known = positives.select(
        "row",
        (F.col("rank") - 1).alias("window"),
        F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )
    return (
        negatives.join(known, ["row", "window"])
        .join(anchors.select("row", F.col("id").alias("anchor_id")), "row")
        .select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        )
    )
