"""Removing byte strings of 200 or more that occur more than once in a corpus.

Equal strings are found by hashes of chosen stretches, without a suffix array
or an order of all positions.  Every string of 200 bytes is represented by one position inside it,
the smallest hash of 16 bytes among its first ones, so that only one position
in about 64 is looked at first.  Round one groups these positions by the 73
bytes that follow; unique ones are done.  Round two groups them by all bytes
of the strings that they stand for; equal ones are repeated throughout.  Only
where both kinds meet, at the edges of repeated passages, does round three
bring the bytes themselves together and compare single strings of 200 bytes.
Groups are made by 64-bit hashes of the bytes, all computed straight from the
text, twice where that is less than storing them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import new_folder, spread_join, texts, written
from reviewlens.llm.slices import ragged
from reviewlens.sources.storage import remove_made_folder

LENGTH = 200
GRAM = 16
# A string's position is chosen among its first CHOICES ones, a power of two.
CHOICES = 128
# Documents whose passages must be ranked in full, up to this many, are found by a broadcast.
BROADCAST_DOCUMENTS = 1_000_000
# So many different stretches with the same 73 bytes are compared in one task; the strings
# of more are joined to their counts, which spreads them over tasks.
HOT = 10_000

_FACTOR = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=1)
def _constants() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)


_POWERS: dict[int, np.ndarray] = {}


def _powers(factor: int, n: int) -> np.ndarray:
    own = _POWERS.get(factor)
    if own is None or len(own) < n:
        own = np.full(max(n, 1 << 21), factor, np.uint64)
        own[0] = 1
        own = _POWERS[factor] = np.multiply.accumulate(own)
    return own[:n]


class Names:
    """Names of all substrings of some bytes, from one pass over them."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_constants()[data] * _powers(_FACTOR, n), out=self.sums[1:])
        self.back = _powers(pow(_FACTOR, -1, 1 << 64), n + 1)

    def of(self, start: np.ndarray, size) -> np.ndarray:
        name = (self.sums[start + size] - self.sums[start]) * self.back[start]
        name ^= name >> np.uint64(32)
        name *= np.uint64(0xD6E8FEB86659FD93)
        return name ^ (name >> np.uint64(29))


def _batches(sizes: np.ndarray, limit: int = 1 << 20):
    """Ranges of neighbouring texts of about ``limit`` bytes; a longer one is alone."""
    first, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > limit:
            yield first, i
            first, held = i, 0
        held += size
    if first < len(sizes):
        yield first, len(sizes)


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column in a row, and the texts' lengths."""
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset :][: len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, np.diff(bounds).astype(np.int64)


def _positions(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, first and last string start, and both names of each chosen position."""
    starts = np.cumsum(sizes) - sizes
    names = Names(data)
    every = np.arange(max(len(data) - GRAM + 1, 0))
    low = names.of(every, GRAM) & np.uint64(0xFFFFFFFF00000000) | every.astype(np.uint64)
    step = 1
    while step < CHOICES:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    strings = np.maximum(sizes - LENGTH + 1, 0)
    at = ragged(starts, strings)
    chosen = (low[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(sizes)), strings)
    begins = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    ends = np.append(begins[1:], len(at)) - 1
    first, last, place = at[begins], at[ends], chosen[begins]
    near = names.of(place, LENGTH - CHOICES + 1)
    whole = names.of(first, last - first + LENGTH) ^ ((place - first) * 1000 + last - first).astype(
        np.uint64
    ) * np.uint64(_FACTOR)
    text = text[begins]
    return text, first - starts[text], last - starts[text], near.view(np.int64), whole.view(np.int64)


def _keyed(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows with a ``key`` of id and text, so that repeated rows share their passages."""
    return texts(df, id_col, text_col).select(
        "doc_id", F.xxhash64("doc_id", "text").alias("key"), F.col("text").cast("binary").alias("data")
    )


def _chosen(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, sizes = _bytes(batch.column(1))
            keys = batch.column(0).to_numpy()
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            for a, b in _batches(sizes):
                text, first, last, near, whole = _positions(data[bounds[a] : bounds[b]], sizes[a:b])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[a:b][text]),
                        pa.array(first.astype(np.int32)),
                        pa.array(last.astype(np.int32)),
                        pa.array(near),
                        pa.array(whole),
                    ],
                    ["key", "first", "last", "near", "whole"],
                )

    long_enough = docs.filter(F.octet_length("data") >= LENGTH).select("key", "data")
    return long_enough.mapInArrow(
        run, "key bigint, first int, last int, near bigint, whole bigint"
    )


def _strings(wanted: DataFrame) -> DataFrame:
    """Name of every string that the positions in ``at`` (first, last, whole) stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, sizes = _bytes(batch.column(0))
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            lists = batch.column(1)
            offsets = lists.offsets.to_numpy()
            first, last, whole = (c.to_numpy() for c in lists.flatten().flatten())
            offsets = offsets - offsets[0]
            for a, b in _batches(sizes):
                names = Names(data[bounds[a] : bounds[b]])
                own = slice(offsets[a], offsets[b])
                text = np.repeat(bounds[a:b] - bounds[a], np.diff(offsets[a : b + 1]))
                counts = (last[own] - first[own] + 1).astype(np.int64)
                at = ragged(text + first[own], counts)
                nth = ragged(np.zeros(len(counts), np.int64), counts)
                for i in range(0, len(at), 1 << 18):
                    part = slice(i, i + (1 << 18))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(names.of(at[part], LENGTH).view(np.int64)),
                            pa.array(np.repeat(whole[own], counts)[part]),
                            pa.array(nth[part].astype(np.int16)),
                        ],
                        ["name", "whole", "nth"],
                    )

    return wanted.select("data", "at").mapInArrow(run, "name bigint, whole bigint, nth smallint")


def _cut(docs: DataFrame) -> DataFrame:
    """The texts without the strings whose starts lie in ``spans`` (first, last)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True)
                kept, removed, runs = [], [], []
                for data, spans in rows:
                    if spans:
                        edges = np.zeros(len(data) + 1, np.int64)
                        np.add.at(edges, [s["first"] for s in spans], 1)
                        np.add.at(edges, [s["last"] + LENGTH for s in spans], -1)
                        gone = np.cumsum(edges[:-1]) > 0
                        kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
                        removed.append(int(gone.sum()))
                        runs.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
                    else:
                        kept.append(data)
                        removed.append(0)
                        runs.append(0)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(kept, pa.binary()),
                        pa.array(removed, pa.int64()),
                        pa.array(runs, pa.int64()),
                    ],
                    ["doc_id", "kept", "n_removed", "n_spans"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "data", "spans").mapInArrow(
        run, f"doc_id {kind}, kept binary, n_removed bigint, n_spans bigint"
    )


def _compared(stretches: DataFrame) -> DataFrame:
    """``whole`` and ``runs`` (first, last) of the strings that stretches with one ``near`` share.

    Only stretches that occur ``once`` are returned; others are repeated throughout.
    """

    def shared(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, sizes = _bytes(batch.column(2))
        counts = sizes - LENGTH + 1
        name = Names(data).of(ragged(np.cumsum(sizes) - sizes, counts), LENGTH)
        _, which, times = np.unique(name, return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sizes)), counts)
        once = batch.column(3).to_numpy(zero_copy_only=False)
        at = np.flatnonzero((times[which] > 1) & once[row])
        nth = ragged(np.zeros(len(sizes), np.int64), counts)[at]
        apart = (np.diff(at) != 1) | (np.diff(row[at]) != 0)
        begins = np.flatnonzero(np.append(True, apart)) if len(at) else at
        ends = np.append(begins[1:], len(at))[: len(begins)] - 1
        own, n_runs = np.unique(row[at[begins]], return_counts=True)
        runs = pa.StructArray.from_arrays(
            [pa.array(nth[begins].astype(np.int32)), pa.array(nth[ends].astype(np.int32))],
            ["first", "last"],
        )
        bounds = pa.array(np.append(0, np.cumsum(n_runs)).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [batch.column(1).take(pa.array(own)), pa.ListArray.from_arrays(bounds, runs)],
            ["whole", "runs"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last group, which the next batch may go on with
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                (batch,) = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()
            # Repeated rows of a document bring the same stretch.
            _, different = np.unique(batch.column(1).to_numpy(), return_index=True)
            if len(different) < batch.num_rows:
                batch = batch.take(pa.array(np.sort(different)))
            near = batch.column(0).to_numpy()
            last = int(np.searchsorted(near, near[-1]))
            if last:
                yield shared(batch.slice(0, last))
            held = batch.slice(last)
        if held is not None:
            yield shared(held)

    rows = stretches.select("near", "whole", "data", "once").repartition("near")
    return rows.sortWithinPartitions("near").mapInArrow(
        run, "whole bigint, runs array<struct<first:int,last:int>>"
    )


def _joined(strings: DataFrame) -> DataFrame:
    """As ``_compared``, from the strings' names, for groups of any size."""
    strings = written(strings)
    several = strings.groupBy("name").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    nth = F.col("nth")
    edge = lambda step: F.filter(nth, lambda x: ~F.array_contains(nth, (x + step).cast("smallint")))
    pair = lambda a, b: F.struct(a.cast("int").alias("first"), b.cast("int").alias("last"))
    return (
        spread_join(strings, several, "name")
        .groupBy("whole")
        .agg(F.sort_array(F.collect_set("nth")).alias("nth"))
        .select("whole", F.zip_with(edge(-1), edge(1), pair).alias("runs"))
    )


def _shared_runs(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``whole`` and ``runs`` of the strings that occur in two kinds of stretches or more."""
    kinds = classes.groupBy("near").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    hot, once = (F.col("kinds") > HOT).alias("hot"), (F.col("n") == 1).alias("once")
    place = F.struct("one.first", "one.last", "whole", "near", hot, once)
    ranked = written(
        spread_join(classes, kinds, "near")
        .groupBy("one.key")
        .agg(F.collect_list(place).alias("at"))
    )
    found = docs.select("key", "data")
    if ranked.count() <= BROADCAST_DOCUMENTS:
        found = found.join(F.broadcast(ranked.select("key")), "key", "left_semi")
    found = found.join(ranked.hint("merge"), "key")
    stretch = lambda a: F.struct(
        a["near"].alias("near"),
        a["whole"].alias("whole"),
        a["once"].alias("once"),
        F.substring("data", a["first"] + 1, a["last"] - a["first"] + LENGTH).alias("data"),
    )
    few = F.transform(F.filter("at", lambda a: ~a["hot"]), stretch)
    runs = _compared(found.select(F.explode_outer(few).alias("s")).filter("s IS NOT NULL").select("s.*"))
    if ranked.filter(F.exists("at", lambda a: a["hot"])).isEmpty():
        return runs
    many = F.transform(
        F.filter("at", lambda a: a["hot"]), lambda a: F.struct(a["first"], a["last"], a["whole"])
    )
    return runs.unionByName(_joined(_strings(found.withColumn("at", many).filter("size(at) > 0"))))


def remove(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``kept`` (bytes), ``n_removed`` and ``n_spans``.

    Every byte of a 200-byte string that starts anywhere else too is removed,
    in all places, judged on the input.  Strings never cross documents.  Null
    and short texts lose nothing; repeated rows are copies of each other.
    """
    spark = df.sparkSession
    docs = _keyed(df, id_col, text_col)
    groups = _chosen(docs).groupBy("near").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    made = [new_folder(spark), new_folder(spark)]

    def kept(rows: DataFrame, path: str) -> DataFrame:
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    # Joining on an expression lets Spark split a hot value's rows, as in ``spread_join``.
    turned = F.bitwise_not("near").alias("near")
    chosen = _chosen(docs).select("key", "first", "last", "whole", turned)
    shared = kept(chosen.join(groups.select(turned).hint("merge"), "near"), made[0])
    # Equal positions are repeated throughout; of each kind one goes on to the next round.
    classes = kept(
        shared.groupBy("whole").agg(
            F.count(F.lit(1)).alias("n"),
            F.first(F.struct("key", "first", "last")).alias("one"),
            F.first("near").alias("near"),
        ),
        made[1],
    )
    runs = _shared_runs(docs, classes)
    no_runs = F.lit(None).cast(runs.schema["runs"].dataType).alias("runs")
    everywhere = classes.filter("n > 1").select("whole", no_runs)
    repeated = everywhere.unionByName(runs)
    span = lambda a, b: F.struct(a.cast("int").alias("first"), b.cast("int").alias("last"))
    first = F.col("first")
    spans = written(
        spread_join(shared.select("key", "first", "last", "whole"), repeated, "whole")
        .select(
            "key",
            F.when(F.col("runs").isNull(), F.array(span(first, F.col("last"))))
            .otherwise(F.transform("runs", lambda r: span(first + r["first"], first + r["last"])))
            .alias("spans"),
        )
        .groupBy("key")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )
    for path in made:  # nothing reads these any more
        remove_made_folder(spark, path)
    return _cut(docs.join(spans.hint("merge"), "key", "left"))
