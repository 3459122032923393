"""Token ids of a corpus in compressed files, in the order of the document ids.

A file is a Parquet file of frames.  A frame holds the ids of neighbouring
documents, each closed by an end id, coded by ``id_coder``; next to it stand
the documents' ids and lengths.  Spark writes and reads the files, so they can
lie in any store, and a lost task leaves nothing half written.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm import id_coder
from reviewlens.llm.common import texts
from reviewlens.llm.slices import SliceIds, class_table, groups_of, parts_of
from reviewlens.operators.joins import broadcast_if_small

# A frame is closed at the end of the document with which it reaches so many ids.
FRAME = 2_000_000
END = 0


def _characters() -> np.ndarray:
    """The character with which a byte-level vocabulary writes each byte, and a space for 255.

    No text in UTF-8 has the byte 255, and no byte is written as a space.
    """
    own = np.zeros(256, bool)
    own[33:127] = own[161:173] = own[174:] = True
    table = np.arange(256, dtype="<u4")
    table[~own] = np.arange(256, 256 + (~own).sum())
    table[255] = ord(" ")
    return table


class _Encoder:
    """Ids as a tokenizer file gives them, special tokens in texts included."""

    def __init__(self, path: str) -> None:
        from tokenizers import Regex, Tokenizer
        from tokenizers.pre_tokenizers import Split

        self.library, self.words = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.words.pre_tokenizer = None  # words come cut and written as the vocabulary writes them
        self.characters = _characters()
        # A token is written with one character for each of its bytes.
        vocabulary = self.library.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        with open(path, encoding="utf-8") as file:
            self.special = [t["content"] for t in json.load(file)["added_tokens"]]

        def members(pattern: str, text: str) -> str:
            matches = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(text)
            return "".join(piece for piece, _ in matches)

        self.slices = SliceIds(class_table(members), self._merge)

    def _merge(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and sizes of slices, which the library takes as the words of longer texts."""
        data = np.frombuffer(b"\xff".join([s.encode() for s in new]), np.uint8)
        words = self.characters[data].tobytes().decode("utf-32-le").split(" ")
        ids = []
        for at in range(0, len(words), 1000):  # the library's results are large
            (coded,) = self.words.encode_batch_fast(
                [words[at : at + 1000]], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(coded.ids, np.int32))
        flat = np.concatenate(ids)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        return flat, np.diff(np.searchsorted(np.cumsum(self.lengths[flat]), ends, "right"), prepend=0)

    def encode(self, own: list[str]) -> list[np.ndarray]:
        rare = {i for i, t in enumerate(own) if any(s in t for s in self.special)}
        ids, sizes = self.slices.encode(["" if i in rare else t for i, t in enumerate(own)])
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        for i in rare:
            parts[i] = np.array(self.library.encode(own[i], add_special_tokens=False).ids, np.int32)
        return parts


@lru_cache(maxsize=2)
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


def write(
    df: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode all texts and write them to the new folder ``path``.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    read.  A null or empty text has only the end id.  Documents are sorted by
    id; those that share one stay together in any order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        end = np.array([END], np.int32)
        keys, parts, held = [], [], 0

        def frame() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([keys], pa.list_(key_type)),
                    pa.array([[len(p) for p in parts]], pa.list_(pa.int64())),
                    pa.array([id_coder.pack(np.concatenate(parts))], pa.binary()),
                ],
                ["doc_ids", "sizes", "data"],
            )

        for batch in batches:
            key_type = batch.column(0).type
            for part in parts_of(batch):
                own_keys, own = part.column(0).to_pylist(), part.column(1).to_pylist()
                for a, b in groups_of(own):
                    for key, ids in zip(own_keys[a:b], encoder.encode(own[a:b]), strict=True):
                        keys.append(key)
                        parts.append(np.concatenate([ids, end]))
                        held += len(ids) + 1
                        if held >= FRAME:
                            yield frame()
                            keys, parts, held = [], [], 0
        if keys:
            yield frame()

    rows = texts(df, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kind = rows.schema["doc_id"].dataType.simpleString()
    frames = rows.mapInArrow(run, f"doc_ids array<{kind}>, sizes array<bigint>, data binary")
    frames.write.option("compression", "uncompressed").parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    A damaged block fails the read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = id_coder.unpack(batch.column(3)[row].as_py())
                sizes = batch.column(2).slice(row, 1).flatten().to_numpy()
                keys = batch.column(1).slice(row, 1).flatten()
                ends = np.cumsum(sizes)
                starts = ends - sizes + batch.column(0)[row].as_py()
                for a in range(0, len(sizes), 1000):
                    b = min(a + 1000, len(sizes))
                    first = int(ends[a] - sizes[a])
                    bounds = np.concatenate([[0], ends[a:b] - first]).astype(np.int32)
                    lists = pa.ListArray.from_arrays(
                        pa.array(bounds), pa.array(ids[first : int(ends[b - 1])])
                    )
                    yield pa.RecordBatch.from_arrays(
                        [keys.slice(a, b - a), pa.array(starts[a:b]), lists],
                        ["doc_id", "start", "ids"],
                    )

    frames = spark.read.parquet(path).withColumn("first_id", F.get("doc_ids", F.lit(0)))
    file, row = F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("r")
    frames = frames.withColumn("place", F.struct("first_id", file, row))
    # Frames are few: one for some megabytes of text.  Their sizes alone are put in order.
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda acc, n: acc + n)
    before = F.sum("n").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    starts = frames.select("place", size.alias("n")).select(
        "place", F.coalesce(before, F.lit(0)).alias("base")
    )
    kind = frames.schema["first_id"].dataType.simpleString()
    return (
        frames.join(broadcast_if_small(starts), "place")
        .select("base", "doc_ids", "sizes", "data")
        .mapInArrow(run, f"doc_id {kind}, start bigint, ids array<int>")
    )


def checksums(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids as little-endian 32-bit words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            data = lists.flatten().to_numpy().astype("<u4")
            sums = [zlib.crc32(data[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(np.diff(bounds).astype(np.int64)),
                    pa.array(sums, pa.int64()),
                ],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(
        run, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
