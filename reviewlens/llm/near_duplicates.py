"""Near-duplicate documents: word n-grams whose sets overlap by a Jaccard share or more.

Equal texts (the same words in the same order) are one text from the start.
MinHash values of a text's n-grams are hashed in bands; texts that share a
band meet.  They meet in blocks of bounded size, so that a group of any size
is compared piece by piece, and each pair of texts in exactly one task, which
compares the full n-gram sets.  A task returns a text's number of links and
one edge to the lowest text that its links lead to, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import let, spread_join, texts, words_of, written
from reviewlens.llm.components import components

GRAM = 5
THRESHOLD = 0.8
ROWS = 5
# Chance that two texts right at the threshold share a band.
RECALL = 0.999_999_999
# Texts of one block; a task compares two blocks at most.
BLOCK = 1000
# Texts to compare up to this many are found by a broadcast of their ids (16 bytes each).
BROADCAST_TEXTS = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def bands_for(threshold: float, rows: int, recall: float) -> int:
    """Bands of ``rows`` MinHash values that reach the recall at the threshold."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def _grams(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of GRAM words in an array of word hashes."""
    n = len(words) - GRAM + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(GRAM if n > 0 else 0):
        out = (out ^ words[k : k + n]) * _MIX
        out ^= out >> np.uint64(29)
    return out


def _bands(grams: np.ndarray, firsts: np.ndarray, n_bands: int) -> np.ndarray:
    """Band hashes by text; ``firsts`` are the places of the texts' first n-grams."""
    seeds = np.random.default_rng(1).integers(1, 1 << 63, (2, n_bands, ROWS), dtype=np.uint64)
    out = np.empty((len(firsts), n_bands), np.uint64)
    for band in range(n_bands):
        key = np.full(len(firsts), band + 1, np.uint64)
        for row in range(ROWS):
            flip, factor = seeds[0, band, row], seeds[1, band, row] | np.uint64(1)
            key = (key ^ np.minimum.reduceat((grams ^ flip) * factor, firsts)) * _MIX
            key ^= key >> np.uint64(31)
        out[:, band] = key
    return out.view(np.int64)


def _text_key(hashes: Column) -> Column:
    """Key of a text from its words' hashes; null for one without words."""
    return F.when(F.size(hashes) > 0, F.xxhash64(hashes))


def _word_hashes(text: Column) -> Column:
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def _hashed(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``words`` (hashes, at least GRAM unless there are none) and ``key`` of the text."""
    rows = texts(df, id_col, text_col).select(
        "doc_id", _word_hashes(F.col("text")).alias("words")
    )
    short = F.array_repeat(F.lit(0).cast("long"), F.greatest(GRAM - F.size("words"), F.lit(0)))
    return rows.select(
        "doc_id",
        F.when(F.size("words") == 0, F.col("words"))
        .otherwise(F.concat("words", short))
        .alias("words"),
        _text_key(F.col("words")).alias("key"),
    )


def _signatures(hashed: DataFrame, n_bands: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                sizes = np.diff(part.column(1).offsets.to_numpy())
                words = part.column(1).flatten().to_numpy().view(np.uint64)
                full = sizes > 0
                bands = np.zeros((0, n_bands), np.int64)
                if full.any():
                    grams = _grams(words)
                    # N-grams that run over the end of a text are left out.
                    ends = np.cumsum(sizes)[full]
                    keep = np.ones(len(words), bool)
                    for k in range(1, GRAM):
                        keep[ends - k] = False
                    counts = sizes[full] - GRAM + 1
                    bands = _bands(
                        grams[keep[: len(grams)]], np.cumsum(counts) - counts, n_bands
                    )
                bounds = np.concatenate([[0], np.cumsum(full * n_bands)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(bands.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), lists], ["doc_id", "key", "bands"]
                )

    kind = hashed.schema["doc_id"].dataType.simpleString()
    return hashed.select("doc_id", "words", "key").mapInArrow(
        run, f"doc_id {kind}, key bigint, bands array<bigint>"
    )


def _blocks(classes: DataFrame) -> DataFrame:
    """``key``, ``band`` and ``block`` of each text in the bands that it shares with another.

    Texts take the lowest text of their bands a few times over, after which
    most of a group agree on one; a block is a part of the texts that do.
    """
    entries = classes.select("key", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    entries = written(spread_join(entries, shared, "band").drop("n"))
    lows = entries.select("key", "band", F.col("key").alias("low"))
    for _ in range(3):
        in_band = lows.groupBy("band").agg(F.min("low").alias("low"))
        home = spread_join(entries, in_band, "band").groupBy("key").agg(F.min("low").alias("low"))
        home = written(home)
        lows = entries.join(home, "key")
    sizes = home.groupBy("low").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    home = spread_join(home, sizes, "low").select(
        "key", F.xxhash64("low", F.pmod(F.xxhash64("key"), "parts")).alias("block")
    )
    return entries.join(home, "key")


def _lowest_reached(linked: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each text the lowest key that links lead to, over any number of steps."""
    low, left = keys.copy(), linked.any(axis=1)
    for start in np.argsort(keys):
        front = np.flatnonzero(left[start : start + 1]) + start
        while len(front):
            low[front], left[front] = keys[start], False
            front = np.flatnonzero(linked[front].any(axis=0) & left)
    return low


def _compare(threshold: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("key")
        keys, blocks = rows["key"].to_numpy(), rows["block"].to_numpy()
        sets = [np.unique(_grams(np.asarray(w, np.int64).view(np.uint64))) for w in rows["words"]]
        sizes = np.array([len(s) for s in sets], np.float64)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(np.concatenate(sets), kind="stable")
        grams, owner = np.concatenate(sets)[order], owner[order]
        column = np.cumsum(np.diff(grams, prepend=grams[:1]) != 0)
        common = np.zeros((len(sets), len(sets)))
        shared = np.bincount(column)[column] > 1
        owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
        for at in range(0, int(column.max(initial=-1)) + 1, 4096):  # bounded dense pieces
            a, b = np.searchsorted(column, [at, at + 4096])
            piece = np.zeros((len(sets), 4096), np.float32)
            piece[owner[a:b], column[a:b] - at] = 1
            common += piece @ piece.T
        linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-9
        np.fill_diagonal(linked, False)
        if rows["two"].iat[0]:
            linked &= blocks[:, None] != blocks  # pairs inside a block have their own task
        links = linked.sum(axis=1)
        out = pd.DataFrame({"key": keys, "links": links, "low": _lowest_reached(linked, keys)})
        return out[links > 0]

    return run


def _classified(
    df: DataFrame, id_col: str, text_col: str, threshold: float, recall: float
) -> DataFrame:
    """One row per document: ``doc_id``, ``key`` of its text, and what is known of that text.

    ``root`` names the class by one of its keys; it is null for a text without words.
    """
    hashed = _hashed(df, id_col, text_col)
    signed = written(_signatures(hashed, bands_for(threshold, ROWS, recall)))
    classes = written(
        signed.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    )
    members = written(_blocks(classes))
    homes = members.select("key", "block").distinct()
    in_band = members.select("band", "block").distinct()
    pairs = (
        in_band.join(in_band.withColumnRenamed("block", "other"), "band")
        .filter("block <= other")
        .select("block", "other")
        .distinct()
        .withColumn("pair", F.xxhash64("block", "other"))
        .withColumn("two", F.col("block") != F.col("other"))
    )
    sides = pairs.select("block", "pair", "two").unionByName(
        pairs.filter("two").select(F.col("other").alias("block"), "pair", "two")
    )
    wanted = classes.select("key", F.col("first_id").alias("doc_id")).join(
        homes.select("key"), "key", "left_semi"
    )
    wanted = written(wanted.withColumnRenamed("key", "own_key"))
    if wanted.count() <= BROADCAST_TEXTS:
        wanted = F.broadcast(wanted)
    # A repeated id may carry another text, hence the second condition.
    compared = hashed.join(wanted, "doc_id").filter("key = own_key").select("key", "words")
    links = written(
        compared.join(homes.join(sides, "block").hint("merge"), "key")
        .select("pair", "two", "block", "key", "words")
        .groupBy("pair")
        .applyInPandas(_compare(threshold), "key bigint, links bigint, low bigint")
    )
    roots = components(links.select(F.col("key").alias("a"), F.col("low").alias("b")))
    described = (
        classes.select("key", "first_id")
        .join(links.groupBy("key").agg(F.sum("links").alias("n_links")), "key", "left")
        .join(roots.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("root", F.coalesce("root", "key"))
    )
    described = written(described)
    lowest = described.groupBy("root").agg(F.min("first_id").alias("class_id"))
    described = spread_join(described, lowest, "root")
    return spread_join(
        signed.select("doc_id", "key"),
        described.select("key", "root", "class_id", "n_links", "first_id"),
        "key",
        "left",
    )


def find(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
    recall: float = RECALL,
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links`` and ``same_text_as``.

    ``class_id`` is the smallest id among the documents that equal texts and
    links connect, ``n_links`` the number of different texts that reach the
    threshold with this one, and ``same_text_as`` the smallest id with equal
    words.  A text of fewer than five words is one n-gram.  A text without
    words, null or not, is alone in its class.  Repeated rows count as copies.
    """
    return _classified(df, id_col, text_col, threshold, recall).select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("first_id", "doc_id").alias("same_text_as"),
    )


def keep_one(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class, that with the smallest id, with its columns unchanged.

    Rows that share an id are told apart by their texts, and of rows that equal
    each other in both one stays.  Texts without words all stay.
    """
    rows = _classified(df, id_col, text_col, THRESHOLD, RECALL).filter("doc_id IS NOT NULL")
    copies = written(
        rows.groupBy("doc_id", "key").agg(F.first("root").alias("root"), F.count(F.lit(1)).alias("n"))
    )
    own = F.struct("doc_id", "key")
    lowest = copies.filter("root IS NOT NULL").groupBy("root").agg(F.min(own).alias("lowest"))
    judged = written(
        spread_join(copies, lowest, "root", "left").select(
            "doc_id", "key", "n", (F.col("key").isNull() | (own == F.col("lowest"))).alias("stays")
        )
    )
    # Most ids stay or go with all their rows; only the rows of the others are looked at again.
    ids = judged.groupBy("doc_id").agg(
        F.bool_and(F.col("stays") & (F.col("key").isNull() | (F.col("n") == 1))).alias("all_stay"),
        F.bool_or("stays").alias("any_stays"),
    )
    ids = written(ids.filter("NOT all_stay").withColumnRenamed("doc_id", id_col))
    columns = [F.col(f"`{c}`") for c in df.columns]
    kept = df.join(ids.select(id_col), id_col, "left_anti").select(*columns)
    mixed = ids.filter("any_stays").select(id_col)
    if mixed.isEmpty():
        return kept
    text = F.coalesce(F.col(text_col), F.lit(""))
    again = df.join(mixed, id_col, "left_semi").select(
        F.struct(*columns).alias("row"),
        F.col(id_col).alias("doc_id"),
        let(_word_hashes(text), _text_key).alias("key"),
    )
    chosen = judged.filter("stays AND key IS NOT NULL").select("doc_id", "key")
    one = again.join(chosen, ["doc_id", "key"], "left_semi").dropDuplicates(["doc_id", "key"])
    without_words = again.filter("key IS NULL")
    return kept.unionByName(one.unionByName(without_words).select("row.*"))
