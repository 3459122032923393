"""Nearest vectors by inner product: a neighbour graph built by NN-descent and searched greedily.

Every vector starts with its nearest ones out of a few random blocks.  Then
neighbours of a vector, in either direction, are compared with each other, and
each keeps those that are nearer than its own.  A search walks the graph from
the vector's own neighbours to ever nearer ones.

The graph holds a vector once however many rows have it, and compares vectors
by 8-bit codes.  Scores in the results come from the vectors themselves.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.llm.common import written
from reviewlens.llm.vectors import matrix, ragged, usable, usual_length

# Neighbours that a vector keeps, and those of them that a step compares, new ones and others each.
NEIGHBOURS = 32
COMPARED = 16
# Partners that a vector takes from one comparison.
TAKEN = 4
# Random blocks that a vector starts from, and their size.
STARTS = 3
BLOCK = 1000
# The graph is done when this share of all neighbours at most is new.
NEW = 0.25
# Nearest vectors that a search keeps, and those that it goes on from at a time.
KEPT = 400
WALKED = 64

LISTS = "ids array<bigint>, scores array<float>, seen array<boolean>"


def _codes(column: pa.Array) -> np.ndarray:
    """Binary codes of one length as rows of small integers."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset :][: len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.int8)[ends[0] : ends[-1]].reshape(len(column), -1)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """8-bit codes of vectors, each to a scale of its own."""
    for batch in batches:
        vectors = matrix(batch.column(1)).astype(np.float64)
        scale = np.abs(vectors).max(axis=1) / 127
        codes = np.round(vectors / scale[:, None]).astype(np.int8)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(scale)],
            ["node", "code", "scale"],
        )


def _units(codes: np.ndarray) -> np.ndarray:
    """Codes as vectors of length 1: the graph joins vectors by their angle."""
    vectors = codes.astype(np.float32)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _best(lists: DataFrame, key: str, n: int, fresh: int, known: int) -> DataFrame:
    """Per key, the ``n`` best entries of all its lists, best first, each id once.

    An entry is ``seen`` if it was in any list.  ``picked`` are the first
    ``fresh`` entries that are not seen and the first ``known`` that are.
    """
    gathered = lists.groupBy(key).agg(
        *[F.flatten(F.collect_list(c)).alias(c) for c in ("ids", "scores", "seen")]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, scores, seen = (c.flatten().to_numpy(zero_copy_only=False) for c in batch.columns[1:])
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            owner = np.repeat(np.arange(batch.num_rows), sizes)
            order = np.lexsort((~seen, ids, owner))
            owner, ids, scores, seen = (x[order] for x in (owner, ids, scores, seen))
            first = np.ones(len(ids), bool)
            first[1:] = (ids[1:] != ids[:-1]) | (owner[1:] != owner[:-1])
            owner, ids, scores, seen = (x[first] for x in (owner, ids, scores, seen))
            order = np.lexsort((ids, -scores, owner))
            owner, ids, scores, seen = (x[order] for x in (owner, ids, scores, seen))
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            owner, ids, scores, seen = (x[place < n] for x in (owner, ids, scores, seen))
            sizes = np.bincount(owner, minlength=batch.num_rows)
            start = np.repeat(np.cumsum(sizes) - sizes, sizes)
            picked = np.zeros(len(ids), bool)
            for chosen, most in ((~seen, fresh), (seen, known)):
                before = np.cumsum(chosen) - chosen
                picked |= chosen & (before - before[start] < most)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[ragged(x, sizes) for x in (ids, scores, seen, picked)]],
                [key, "ids", "scores", "seen", "picked"],
            )

    return gathered.mapInArrow(run, f"{key} bigint, {LISTS}, picked array<boolean>")


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """The nearest vectors of each within random blocks."""
    n_blocks = nodes.count() // BLOCK + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids = batch.column(0)[at].values.to_numpy()
                units = _units(_codes(batch.column(1)[at].values))
                scores = units @ units.T
                np.fill_diagonal(scores, -np.inf)
                n = min(NEIGHBOURS, len(ids) - 1)
                best = np.argpartition(-scores, max(n - 1, 0), axis=1)[:, :n]
                sizes = np.full(len(ids), n)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids),
                        ragged(ids[best].ravel(), sizes),
                        ragged(np.take_along_axis(scores, best, 1).ravel(), sizes),
                        ragged(np.zeros(best.size, bool), sizes),
                    ],
                    ["node", "ids", "scores", "seen"],
                )

    turns = nodes.withColumn("turn", F.explode(F.array(*[F.lit(t) for t in range(STARTS)])))
    block = F.pmod(F.xxhash64("node", "turn"), F.lit(n_blocks)).alias("block")
    blocks = turns.groupBy("turn", block).agg(
        F.collect_list("node").alias("ids"), F.collect_list("code").alias("codes")
    )
    return blocks.select("ids", "codes").mapInArrow(run, f"node bigint, {LISTS}")


def _around(state: DataFrame, nodes: DataFrame, picked: str, most: int) -> DataFrame:
    """Each node's ``members``: neighbours in its list that ``picked`` marks, and nodes that list it.

    Of the nodes that list one, ``most`` stay, chosen by a hash, and the others
    leave it out as well: no node is in many groups, however many list it.
    """
    entry = F.explode(F.arrays_zip("ids", "seen", F.col(picked).alias("picked")))
    edges = state.select("node", entry.alias("e")).filter("e.picked").select(
        "node", F.col("e.ids").alias("member"), F.col("e.seen").alias("old")
    )
    listed = Window.partitionBy("member", "old").orderBy(F.xxhash64("node", "member"))
    edges = edges.withColumn("place", F.row_number().over(listed)).filter(F.col("place") <= most)
    both = edges.select(
        F.explode(
            F.array(
                F.struct("node", "member", "old"),
                F.struct(F.col("member").alias("node"), F.col("node").alias("member"), "old"),
            )
        ).alias("e")
    ).select("e.*")
    described = nodes.withColumnRenamed("node", "member")
    return both.join(described, "member").groupBy("node").agg(
        *[F.collect_list(c).alias(c) for c in ("member", "old", *described.columns[1:])]
    )


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Better neighbours for the members of each group, out of the group."""
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            part = batch.slice(at, 100)
            sizes = np.diff(part.column(0).offsets.to_numpy())
            group = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            member, old, codes, worst = (c.flatten() for c in part.columns)
            shape = (len(sizes), int(sizes.max()))
            ids = np.full(shape, -1, np.int64)
            ids[group, place] = member.to_numpy()
            known = np.ones(shape, bool)
            known[group, place] = old.to_numpy(zero_copy_only=False)
            limit = np.full(shape, np.inf, np.float32)
            limit[group, place] = worst.to_numpy()
            codes = _codes(codes)
            units = np.zeros((*shape, codes.shape[1]), np.float32)
            units[group, place] = _units(codes)
            scores = units @ units.transpose(0, 2, 1)
            useless = known[:, :, None] & known[:, None, :]
            useless |= (scores <= limit[:, :, None]) | (limit == np.inf)[:, None, :]
            useless |= ids[:, :, None] == ids[:, None, :]
            scores[useless] = -np.inf
            n = min(TAKEN, shape[1])
            best = np.argpartition(-scores, n - 1, axis=2)[:, :, :n]
            scores = np.take_along_axis(scores, best, 2)
            partners = np.take_along_axis(np.broadcast_to(ids[:, None, :], useless.shape), best, 2)
            found = scores > -np.inf
            counts = found.sum(axis=2)
            some = counts > 0
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[some]),
                    ragged(partners[found], counts[some]),
                    ragged(scores[found], counts[some]),
                    ragged(np.zeros(found.sum(), bool), counts[some]),
                ],
                ["node", "ids", "scores", "seen"],
            )


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """The nearest neighbours of each node by angle: ``node``, ``ids`` and ``scores``.

    ``nodes`` has ``node`` (a unique long) and ``code``.
    """
    best = lambda lists: written(_best(lists, "node", NEIGHBOURS, COMPARED, COMPARED))
    state = best(_in_blocks(nodes))
    while True:
        fresh = F.size(F.filter("seen", lambda s: ~s))
        share = state.agg(F.try_divide(F.sum(fresh), F.sum(F.size("ids")))).first()[0]
        if (share or 0) <= NEW:
            return state
        worst = F.when(F.size("ids") == NEIGHBOURS, F.array_min("scores")).otherwise(F.lit(-2.0))
        described = nodes.select("node", "code").join(
            state.select("node", worst.cast("float").alias("worst")), "node"
        )
        groups = _around(state, described, "picked", COMPARED).select("member", "old", "code", "worst")
        now_seen = F.zip_with("seen", "picked", lambda s, p: s | p).alias("seen")
        state = best(
            state.select("node", "ids", "scores", now_seen).unionByName(
                groups.mapInArrow(_compared, f"node bigint, {LISTS}")
            )
        )


def _walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Inner products of each query with the members around a node, if they exceed ``least``."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            members = part.column(3)
            sizes = np.diff(members.offsets.to_numpy())
            row = np.repeat(np.arange(len(sizes)), sizes)
            vectors = _codes(part.column(4).flatten()).astype(np.float32)
            asked = _units(_codes(part.column(1)))[row]
            scores = np.einsum("nd,nd->n", vectors, asked) * part.column(5).flatten().to_numpy()
            better = scores > part.column(2).to_numpy()[row]
            sizes = np.bincount(row[better], minlength=len(sizes))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    ragged(members.flatten().to_numpy()[better], sizes),
                    ragged(scores[better].astype(np.float32), sizes),
                    ragged(np.zeros(better.sum(), bool), sizes),
                ],
                ["query", "ids", "scores", "seen"],
            )


def _searched(nodes: DataFrame, graph: DataFrame, queries: DataFrame) -> DataFrame:
    """The best nodes that a walk from each ``query`` (a node) finds, best first, as ``ids``.

    A walk compares its query with all that lies around the best nodes found
    so far, until there is no new one among the KEPT best.
    """
    everything = graph.select("node", "ids", F.transform("ids", lambda x: F.lit(True)).alias("seen"))
    around = _around(everything, nodes, "seen", NEIGHBOURS).select("node", "member", "code", "scale")
    around = around.repartition("node").persist(StorageLevel.DISK_ONLY)
    asked = written(nodes.join(queries, nodes["node"] == queries["query"]).select("query", F.col("code").alias("asked")))
    one = lambda value, kind: F.array(F.lit(value).cast(kind))
    # A query's own node stays first, for the sake of rows with an equal vector.
    start = [one("Infinity", "float").alias("scores"), one(False, "boolean").alias("seen")]
    state = queries.select("query", F.array("query").alias("ids"), *start, one(True, "boolean").alias("picked"))
    while True:
        least = F.when(F.size("ids") == KEPT, F.array_min("scores")).otherwise(F.lit(float("-inf")))
        going = state.select(
            "query",
            least.cast("float").alias("least"),
            F.explode(F.filter("ids", lambda x, i: F.get("picked", i))).alias("node"),
        )
        walks = around.join(going.join(asked, "query").hint("shuffle_hash"), "node").select(
            "query", "asked", "least", "member", "code", "scale"
        )
        now_seen = F.zip_with("seen", "picked", lambda s, p: s | p).alias("seen")
        state = written(
            _best(
                state.select("query", "ids", "scores", now_seen).unionByName(
                    walks.mapInArrow(_walked, f"query bigint, {LISTS}")
                ),
                "query", KEPT, WALKED, 0,
            )
        )
        if state.filter(F.exists("picked", lambda p: p)).isEmpty():
            around.unpersist()
            return state


def nearest(
    df: DataFrame,
    query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
) -> DataFrame:
    """The ``k`` nearest rows found for each row where ``query`` is true.

    Columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; higher is nearer, smaller ids go first among
    equals.  All rows but the query's own are searched.  The search is
    approximate: it finds at least nine in ten of the true nearest on vectors
    of similar length, also on random ones.

    Ids are integers.  Left out are rows whose id or vector is null, whose
    vector has another length than most, is zero, or holds a component that is
    null or not finite.  Rows with equal vectors are all found; rows that
    repeat an id count each time, but never as a result of that id's query.
    """
    some = F.exists("vector", lambda x: x != 0)
    rows = written(
        df.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(vector_col).alias("vector"),
            F.coalesce(query, F.lit(False)).alias("asks"),
        )
        .filter((F.size("vector") == usual_length(df, vector_col)) & F.col("id").isNotNull())
        .filter(usable(F.col("vector"), sys.float_info.max) & some)
        .withColumn("node", F.xxhash64("vector"))
    )
    one_each = rows.groupBy("node").agg(F.first("vector").alias("vector"))
    nodes = written(one_each.mapInArrow(_coded, "node bigint, code binary, scale double"))
    queries = rows.filter("asks").select("id", F.col("node").alias("query"))
    found = _searched(nodes, neighbour_graph(nodes), queries.select("query").distinct())

    # Of equal vectors, the k + 1 lowest ids are enough for any query.
    copy = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    members = rows.select("node", "id", "vector").withColumn("copy", copy).filter(F.col("copy") <= k + 1)
    close = found.select("query", F.explode(F.slice("ids", 1, 2 * k + 2)).alias("node"))
    asked = rows.filter("asks").groupBy(F.col("node").alias("query")).agg(F.first("vector").alias("asked"))
    product = F.zip_with("asked", "vector", lambda x, y: x.cast("double") * y.cast("double"))
    score = F.aggregate(product, F.lit(0.0), lambda total, x: total + x).alias("score")
    best = lambda key: F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), "vec_id"))
    scored = close.join(members, "node").join(asked, "query").select("query", F.col("id").alias("vec_id"), score)
    scored = scored.withColumn("rank", best("query")).filter(F.col("rank") <= k + 1)
    return written(
        queries.withColumn("row", F.monotonically_increasing_id())
        .join(scored.drop("rank"), "query")
        .filter("vec_id != id")
        .withColumn("rank", best("row"))
        .filter(F.col("rank") <= k)
        .select(F.col("id").alias("query_id"), "rank", "vec_id", "score")
    )
