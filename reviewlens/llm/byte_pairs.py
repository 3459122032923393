"""Byte-level BPE: texts to token ids and back.

Slices come from ``slices``; the ranks merge each new slice once per worker.
Next to the ids stands the byte at which each token begins, so that any range
of tokens can be traced to its text, and decoding writes every token straight
to its place.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlens.llm.common import texts
from reviewlens.llm.slices import SliceIds, class_table, groups_of, parts_of, ragged


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks file: one token in base64 and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines) if t}


@lru_cache(maxsize=2)
def _encoder(path: str) -> SliceIds:
    import tiktoken

    ranks = read_ranks(path)

    @lru_cache(maxsize=None)
    def library(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "slices", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def members(pattern: str, text: str) -> str:
        matches = library(pattern)
        return matches.decode(matches.encode_ordinary(text))

    one = library(r"(?s:.+)").encode_ordinary  # the whole slice is one match

    def merge(new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [one(s) for s in new]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum())), sizes

    return SliceIds(class_table(members), merge)


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in a row, and each id's start and length there."""
    ranks = read_ranks(path)
    sizes = np.zeros(max(ranks.values(), default=-1) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    data = b"".join(sorted(ranks, key=ranks.get))
    return np.frombuffer(data, np.uint8), np.cumsum(sizes) - sizes, sizes


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.astype(np.int32)))


def encode(df: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``ids`` and ``offsets``, each token's first byte.

    ``ranks`` is the path of a ranks file that every executor can read.  A
    null or empty text has no tokens; repeated ids give one row each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (_, _, lengths) = _encoder(ranks), _vocabulary(ranks)
        for part in (p for batch in batches for p in parts_of(batch)):
            own = part.column(1).to_pylist()
            for a, b in groups_of(own):
                ids, sizes = encoder.encode(own[a:b])
                ends = np.cumsum(lengths[ids])
                starts = ends - lengths[ids]
                firsts = np.cumsum(sizes) - sizes
                base = np.concatenate([[0], ends])[firsts]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).slice(a, b - a),
                        _lists(ids, sizes),
                        _lists(starts - np.repeat(base, sizes), sizes),
                    ],
                    ["doc_id", "ids", "offsets"],
                )

    rows = texts(df, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids array<int>, offsets array<int>")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """One row per row of ``encode``: ``doc_id``, ``ids`` and the decoded ``bytes``.

    Takes any ids of the vocabulary, also a range of a document's tokens with
    its offsets; an id outside the vocabulary fails.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, begins, lengths = _vocabulary(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                column = part.column(1)
                sizes = np.diff(column.offsets.to_numpy())
                ids = column.flatten().to_numpy()
                offsets = part.column(2).flatten().to_numpy().astype(np.int64)
                firsts = np.cumsum(sizes) - sizes
                full = sizes > 0
                n_bytes = np.zeros(len(sizes), np.int64)
                lasts = (firsts + sizes - 1)[full]
                lead = offsets[firsts[full]]
                n_bytes[full] = offsets[lasts] + lengths[ids[lasts]] - lead
                base = np.cumsum(n_bytes) - n_bytes
                place = offsets + np.repeat(base, sizes) - np.repeat(
                    np.bincount(np.flatnonzero(full), lead, len(sizes)).astype(np.int64), sizes
                )
                out = np.empty(int(n_bytes.sum()), np.uint8)
                out[ragged(place, lengths[ids])] = data[ragged(begins[ids], lengths[ids])]
                bounds = np.concatenate([[0], np.cumsum(n_bytes)]).astype(np.int32)
                buffers = [None, pa.py_buffer(bounds), pa.py_buffer(out)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), column, pa.Array.from_buffers(pa.binary(), len(sizes), buffers)],
                    ["doc_id", "ids", "bytes"],
                )

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids", "offsets").mapInArrow(
        run, f"doc_id {kind}, ids array<int>, bytes binary"
    )
