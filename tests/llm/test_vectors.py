"""Vector operators against brute force, on small tables with odd rows.  All vectors are made up."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from conftest import data_folder
from pyspark.sql import functions as F

from reviewlens.llm import centroids, hard_negatives, jobs, neighbours

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, node int, vector string"
SIZE = 12


def _rows(n: int = 400) -> list[tuple]:
    """Vectors in a few groups; some repeat, some cannot be used, and other columns have clashing names."""
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(6, SIZE))
    vectors = middles[rng.integers(0, 6, n)] + rng.normal(size=(n, SIZE)) / 2
    vectors[50:110] = vectors[50]
    rows = [(i, [float(np.float32(x)) for x in v], int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    odd = [None, [], [1.0], [float("nan")] * SIZE, [float("inf")] * SIZE, [None] * SIZE]
    rows += [(n + i, v, 1) for i, v in enumerate(odd)]
    return [(*row, "x", 7, None) for row in rows]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def usable():
    rows = [r for r in _rows() if r[1] and len(r[1]) == SIZE and None not in r[1] and np.isfinite(r[1]).all()]
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float), np.array([r[2] for r in rows])


def test_clusters_equal_a_direct_search(vectors, usable):
    ids, points, _ = usable
    points = np.floor(points * 64).astype(int)
    by_hash = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    middles = points[by_hash[:16]]
    for turn in range(4):
        distances = ((points[:, None] - middles) ** 2).sum(axis=2)
        cluster = distances.argmin(axis=1)
        for c in range(16) if turn < 3 else []:
            if (cluster == c).any():
                middles[c] = points[cluster == c].sum(axis=0) // (cluster == c).sum()
    least = distances.min(axis=1)
    want = {
        int(i): (c, d, least[cluster == c].sum(), least.sum(), middles[c].tolist())
        for i, c, d in zip(ids, cluster, least)
    }
    rows = centroids.cluster(vectors, size=SIZE).collect()
    assert {r.vec_id: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)


def test_clusters_of_few_or_no_vectors(vectors):
    two = vectors.filter("vec_id < 2").unionByName(vectors.filter("vec_id = 0"))
    rows = centroids.cluster(two, size=SIZE).collect()
    assert len(rows) == 3 and {r.distance for r in rows} == {0}
    assert centroids.cluster(vectors.limit(0), size=SIZE).collect() == []


def test_transform_keeps_distances_and_has_coarse_patterns_first():
    a, b = np.random.default_rng(1).integers(-100, 100, (2, 1, 16))
    gap = centroids.transform(a) - centroids.transform(b)
    assert (gap**2).sum() == 16 * ((a - b) ** 2).sum()
    patterns = centroids.transform(np.eye(16, dtype=int))[centroids.coarse_first(16)]
    assert (np.diff(patterns, axis=1) != 0).sum(axis=1).tolist() == list(range(16))


def _nearest(usable, i: int) -> list[tuple[int, float]]:
    ids, points, _ = usable
    scores = points @ points[i]
    return [(int(ids[j]), scores[j]) for j in np.lexsort((ids, -scores)) if j != i]


def test_nearest_rows_of_a_small_table_are_exact(vectors, usable):
    found = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, k=20).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(by_query) == {i for i in range(400) if i % 20 == 0}
    hits = 0
    for query, rows in by_query.items():
        want = _nearest(usable, query)[:20]
        assert len(rows) == 20 and [s for _, s in rows] == sorted((s for _, s in rows), reverse=True)
        hits += len({i for i, _ in rows} & {i for i, _ in want})
        if 50 <= query < 110:  # equal vectors: the lowest ids first
            assert [i for i, _ in rows] == [i for i, _ in want]
    assert hits >= 0.95 * 20 * len(by_query)


def test_recall_on_random_vectors_of_many_blocks(spark):
    """Random directions are the hardest case; lengths differ by up to a half."""
    rng = np.random.default_rng(2)
    points = rng.normal(size=(6000, 32)).astype(np.float32) * rng.uniform(1, 1.5, (6000, 1)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id int, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10).collect()
    usable = np.arange(6000), points.astype(float), None
    want = {(q, i) for q in range(0, 6000, 20) for i, _ in _nearest(usable, q)[:10]}
    assert len(found) == len(want)
    assert len(want & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(want)


def test_nearest_rows_of_few_or_no_rows(vectors):
    few = neighbours.nearest(vectors.filter("vec_id < 3"), F.lit(True)).collect()
    assert len(few) == 6
    assert neighbours.nearest(vectors.filter("vec_id = 0"), F.lit(True)).collect() == []
    assert neighbours.nearest(vectors.limit(0), F.lit(True)).collect() == []


def _negatives(usable, anchors) -> Counter:
    ids, points, labels = usable
    points = np.floor(points * 256).astype(int)
    out = Counter()
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = points @ points[a]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[a]]
        for p in [j for j in order if labels[j] == labels[a]][:5]:
            near = [
                j for j in order
                if labels[j] != labels[a] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]
            ]
            out.update(
                (ids[a], ids[p], rank + 1, ids[j], scores[p], scores[j]) for rank, j in enumerate(near[:5])
            )
    return out


@pytest.mark.parametrize("first_visit", [hard_negatives.FIRST_VISIT, 20])
def test_hard_negatives_equal_a_direct_search(vectors, usable, monkeypatch, first_visit):
    """Also in several visits, of which later ones need not look at every cell."""
    monkeypatch.setattr(hard_negatives, "FIRST_VISIT", first_visit)
    anchors = [i for i in range(400) if i % 9 == 0]
    rows = hard_negatives.mine(vectors, F.col("vec_id").isin(anchors)).collect()
    assert Counter(map(tuple, rows)) == _negatives(usable, anchors)


def test_hard_negatives_without_partners(vectors):
    one = vectors.filter("vec_id = 0")
    for table in (vectors.limit(0), one, vectors.withColumn("label", F.lit(None).cast("int"))):
        assert hard_negatives.mine(table, F.lit(True)).collect() == []


def test_cells_come_by_falling_bound():
    first, second = np.random.default_rng(3).normal(size=(2, 7))
    sums = [total for total, _, _ in hard_negatives.best_first(first, second[:5])]
    assert sums == sorted((a + b for a in first for b in second[:5]), reverse=True)


def test_reports_over_a_folder_have_the_rows_of_their_operators(spark):
    folder = data_folder("odd")
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    want = {
        (r.vec_id, r.cluster, r.distance, hashlib.sha256(",".join(map(str, r.centroid)).encode()).hexdigest())
        for r in centroids.cluster(table).collect()
    }
    got = jobs.vector_clusters(spark, folder).select("vec_id", "cluster", "distance", "centroid_sha256")
    assert set(map(tuple, got.collect())) == want != set()
    nearest = jobs.nearest_vectors(spark, folder).groupBy("query_id").count().collect()
    assert nearest and {(r.query_id % 20, r["count"]) for r in nearest} == {(0, 20)}
