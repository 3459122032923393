"""Cutting texts into the slices that byte-level BPE merges separately.

A slice is what the usual split pattern matches: a contraction, a run of
letters, digits or other characters with at most one space before it, or white
space.  No regular expression runs over the texts.  Each character becomes a
symbol that depends on its class and on what follows it.  Whether a slice
begins at a character depends on its symbol and the one before, except in and
right after contractions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Classes of characters.
OTHER, LETTER, DIGIT, SPACE = range(4)
# Symbols: the classes, white space by what follows, and the start of a contraction.
_LETTER, _DIGIT, _OTHER, _SHORT, _LONG, _RUN, _JOINS, _ALONE, _END = range(9)


def _pairs() -> np.ndarray:
    """Whether a slice begins at a symbol, by ``symbol * 9 + symbol before``."""
    begins = np.ones((9, 9), bool)
    for symbol in (_LETTER, _DIGIT, _OTHER):
        begins[symbol, [symbol, _JOINS]] = False
    # A quote that other characters lead up to belongs to them.
    begins[[_SHORT, _LONG], _OTHER] = begins[[_SHORT, _LONG], _JOINS] = False
    begins[_RUN, _RUN] = False
    return begins.ravel()


_BEGINS = _pairs()


def class_table(members: Callable[[str, str], str]) -> np.ndarray:
    """Class of every code point; ``members(pattern, text)`` gives the characters that match.

    The library that the ids must agree with answers, since Unicode versions differ.
    """
    kinds = (r"\p{L}", LETTER), (r"\p{N}", DIGIT), (r"\s", SPACE)
    table = np.full(0x110000, OTHER, np.uint8)
    for first in range(0, 0x110000, 1 << 14):
        block = "".join(chr(c) for c in range(first, first + (1 << 14)) if not 0xD800 <= c < 0xE000)
        if members(r"[\p{L}\p{N}\s]+", block):
            for pattern, kind in kinds:
                table[_points(members(f"{pattern}+", block))] = kind
    return table


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _symbols(points: np.ndarray, classes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    kind = classes[points]
    symbols = np.array([_OTHER, _LETTER, _DIGIT, _ALONE], np.uint8)[kind]
    blank = kind == SPACE
    blank[ends] = True
    follows = np.append(blank[1:], True)
    symbols[blank & follows] = _RUN
    symbols[(points == 0x20) & ~follows] = _JOINS
    quotes = np.flatnonzero(points == ord("'"))
    if len(quotes):
        one, two = (points[np.minimum(quotes + k, len(points) - 1)] for k in (1, 2))
        symbols[quotes[np.isin(one, _points("stmd"))]] = _SHORT
        pair = one.astype(np.uint64) << np.uint64(32) | two
        longs = [np.uint64(ord(a) << 32 | ord(b)) for a, b in ("re", "ve", "ll")]
        symbols[quotes[np.isin(pair, longs)]] = _LONG
    symbols[ends] = _END
    return symbols


def _starts(symbols: np.ndarray) -> np.ndarray:
    """Places of the characters at which a slice begins."""
    before = np.concatenate([[np.uint8(_END)], symbols[:-1]])
    begins = _BEGINS[symbols * np.uint8(9) + before]
    quotes = np.flatnonzero((symbols == _SHORT) | (symbols == _LONG))
    quotes = quotes[begins[quotes]]
    long = symbols[quotes] == _LONG
    begins[quotes + 1] = begins[quotes[long] + 2] = False
    begins[quotes + 2 + long] = True
    return np.flatnonzero(begins)


def cut(texts: Sequence[str], classes: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """All slices of the texts in order, each text followed by one line feed of its own.

    Also returns the places of those line feeds among the slices.
    """
    joined = "\n".join([*texts, ""])
    points = _points(joined)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    starts = _starts(_symbols(points, classes, ends))
    data = joined.encode()
    bounds = np.append(starts, len(points))
    if len(data) > len(points):
        widths = 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
        bounds = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])[bounds]
    slices = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )
    return slices, np.searchsorted(starts, ends)


# Slices of up to so many bytes are remembered; their bytes and length fill two 64-bit numbers.
SHORT = 15
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_TRIES = 4


def _keys(slices: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers that no other slice has, for each of up to SHORT bytes; (0, 0) for longer ones."""
    bounds = np.frombuffer(slices.buffers()[1], np.int32)[slices.offset :][: len(slices) + 1]
    data = bytes(slices.buffers()[2] or b"")[: bounds[-1]] + bytes(16)
    # Eight bytes from every position on.
    words = np.ndarray(len(data) - 7, "V8", data, strides=(1,))
    starts, sizes = bounds[:-1], np.diff(bounds)
    low = words[starts].view("<u8") & _MASKS[np.minimum(sizes, 8)]
    high = words[starts + 8].view("<u8") & _MASKS[np.clip(sizes - 8, 0, 7)]
    high |= sizes.astype(np.uint64) << np.uint64(56)
    low[sizes > SHORT] = high[sizes > SHORT] = 0
    return low, high


class SliceIds:
    """Ids of slices: short ones are merged once and then taken from a cache of bounded size.

    ``merge`` gives the ids of all its slices in a row, and the number of ids of each.
    The cache is a hash table in arrays, which takes a fraction of the memory of a dict.
    """

    def __init__(
        self,
        classes: np.ndarray,
        merge: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        limit: int = 1_000_000,
    ) -> None:
        self.classes, self.merge, self.limit = classes, merge, limit
        self.bits = max(2 * limit - 1, 1).bit_length()
        self._clear()

    def _clear(self) -> None:
        # Place 0 has no ids and the key of no slice.
        self.low, self.high = np.zeros(1, np.uint64), np.full(1, -1).view(np.uint64)
        self.bounds, self.ids = np.zeros(2, np.int64), np.zeros(0, np.int32)
        self.table = np.zeros(1 << self.bits, np.int32)

    def _slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        mixed = (low ^ (high * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def _find(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Places of slices by their keys; 0 for unknown ones."""
        slots, mask = self._slots(low, high), len(self.table) - 1
        places = self.table[slots]
        places[(self.low[places] != low) | (self.high[places] != high)] = 0
        for step in range(1, _TRIES):
            left = np.flatnonzero(places == 0)
            left = left[self.table[(slots[left] + step - 1) & mask] > 0]
            found = self.table[(slots[left] + step) & mask]
            same = (self.low[found] == low[left]) & (self.high[found] == high[left])
            places[left[same]] = found[same]
        return places

    def _add(self, low: np.ndarray, high: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Append slices; those that find no free slot are merged again when they return."""
        places = np.arange(len(self.low), len(self.low) + len(low), dtype=np.int32)
        self.low, self.high = np.concatenate([self.low, low]), np.concatenate([self.high, high])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids])
        left = np.flatnonzero(high)
        slots = self._slots(low[left], high[left])
        for _ in range(_TRIES):
            free = self.table[slots] == 0
            self.table[slots[free]] = places[left[free]]
            out = self.table[slots] != places[left]
            left, slots = left[out], (slots[out] + 1) & (len(self.table) - 1)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each."""
        slices, ends = cut(texts, self.classes)
        if len(self.low) > self.limit or len(self.ids) > 8 * self.limit:
            self._clear()
        coded = slices.dictionary_encode()
        low, high = _keys(coded.dictionary)
        places = self._find(low, high)
        unknown = np.flatnonzero(places == 0)
        if len(unknown):
            ids, sizes = self.merge(coded.dictionary.take(pa.array(unknown)).to_pylist())
            places[unknown] = np.arange(len(self.low), len(self.low) + len(unknown))
            self._add(low[unknown], high[unknown], sizes, ids)
        places = places[coded.indices.to_numpy()]
        places[ends] = 0
        starts = self.bounds[places]
        sizes = self.bounds[places + 1] - starts
        return self.ids[ragged(starts, sizes)], np.diff(np.cumsum(sizes)[ends], prepend=0)


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``sizes[i]`` places each, in a row."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def groups_of(texts: Sequence[str], characters: int = 1 << 20):
    """Ranges of neighbouring texts that hold about so many characters; a longer text is alone."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > characters:
            yield first, i
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def parts_of(batch, rows: int = 500):
    """An Arrow batch in pieces, so that only a piece's texts are Python strings at a time."""
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))
