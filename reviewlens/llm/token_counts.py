"""Counting tokens without building them.

For a word-end BPE vocabulary, in which white space parts words and is
dropped, a text's count is the sum of its words' counts.  A worker counts each
new word once.  All new words of a batch lie in ragged arrays: in every round
each sequence's pair of lowest rank is merged, in all sequences at once, until
no pair has a rank; the symbols that are left are the tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import texts

# Python's split also parts words at these, which the vocabulary's pattern keeps.
_KEPT = re.compile("[\x1c-\x1f]")
_WORDS = re.compile("(?:[^\\s]|[\x1c-\x1f])+")
_NEVER = np.iinfo(np.int32).max


class PairRanks:
    """Merge ranks of a vocabulary, looked up for whole arrays of pairs."""

    def __init__(self, vocabulary: dict[str, int], merges: Sequence[Sequence[str]]) -> None:
        self.size = max(vocabulary.values()) + 1
        pairs = np.array([[vocabulary[a], vocabulary[b]] for a, b in merges], np.int64)
        made = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NEVER)


def surviving_symbols(symbols: np.ndarray, sizes: np.ndarray, pairs: PairRanks) -> np.ndarray:
    """Number of symbols of each sequence once no pair can be merged; sizes are 1 or more."""
    counts = sizes.copy()
    live = np.arange(len(sizes))
    symbols, last = symbols.copy(), np.zeros(len(symbols), bool)
    last[np.cumsum(sizes) - 1] = True
    # Each symbol's rank with its successor; a merge changes only its neighbours'.
    ranks = np.full(len(symbols), _NEVER, np.int32)
    stale = np.flatnonzero(~last)
    while len(live):
        ranks[stale] = pairs.of(symbols[stale], symbols[stale + 1])
        firsts = np.cumsum(sizes) - sizes
        lowest = np.minimum.reduceat(ranks, firsts)
        at = np.flatnonzero((ranks == np.repeat(lowest, sizes)) & (ranks != _NEVER))
        # In a run such as "aaa" every second pair gives way to the one before.
        starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        run = np.repeat(starts, np.diff(np.append(starts, len(at))))
        at = at[(np.arange(len(at)) - run) % 2 == 0]
        symbols[at] = pairs.made[ranks[at]]
        last[at] = last[at + 1]
        merges = lowest != _NEVER
        keep = np.repeat(merges, sizes)  # sequences without a ranked pair are done
        keep[at + 1] = False
        sizes = sizes[merges] - np.add.reduceat(
            np.bincount(at, minlength=len(symbols)), firsts, dtype=np.int64
        )[merges]
        live = live[merges]
        counts[live] = sizes
        places = (np.cumsum(keep) - 1)[at]
        symbols, last, ranks = symbols[keep], last[keep], ranks[keep]
        ranks[places] = _NEVER
        before = places[places > 0] - 1
        stale = np.unique(np.concatenate([places, before]))
        stale = stale[~last[stale]]
    return counts


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself where it prints."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in prints else chr(next(spare)) for b in range(0x100)]


class WordCounts:
    """Token counts of words, each computed once and kept in a cache of bounded size."""

    def __init__(self, path: str, limit: int = 1_000_000) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocabulary = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.pairs = PairRanks(vocabulary, merges)
        library = Tokenizer.from_file(path)
        self.normalise = library.normalizer.normalize_str
        self.pieces = library.pre_tokenizer.pre_tokenize_str
        end = model["end_of_word_suffix"] or ""
        letters = _byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int32)
        self.final = np.array([vocabulary[c + end] for c in letters], np.int32)
        self.to_bytes = {ord(c): b for b, c in enumerate(letters)}
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.counts: dict[str, int] = {}
        self.limit = limit

    def _count(self, words: list[str]) -> list[int]:
        """Counts of words that hold no special token."""
        others = [w for w in words if not w.isascii()]
        normal = dict(zip(others, self.normalise(" ".join(others)).split(" ")))
        whole, owners, rest, rest_owners = [], [], [], []
        for i, w in enumerate(words):
            w = w.lower() if w.isascii() else normal[w]
            if w.isalpha():  # one piece
                whole.append(w.encode())
                owners.append(i)
            else:
                rest.append(w)
                rest_owners.append(i)
        line = " ".join(rest)
        begins = np.cumsum([0, *(len(w) + 1 for w in rest)])
        pieces = self.pieces(line)
        of = np.searchsorted(begins, [span[0] for _, span in pieces], "right") - 1
        owners = np.concatenate([owners, np.array(rest_owners, np.int64)[of]]).astype(np.int64)
        whole += [p.translate(self.to_bytes).encode("latin-1") for p, _ in pieces]
        if not whole:
            return [0] * len(words)
        sizes = np.fromiter(map(len, whole), np.int64, len(whole))
        data = np.frombuffer(b"".join(whole), np.uint8)
        symbols = self.inner[data]
        last = np.cumsum(sizes) - 1
        symbols[last] = self.final[data[last]]
        tokens = surviving_symbols(symbols, sizes, self.pairs)
        return np.bincount(owners, tokens, len(words)).astype(np.int64).tolist()

    def _learn(self, words: list[str]) -> None:
        plain, split = [], []
        for w in words:
            (split if self.special and self.special.search(w) else plain).append(w)
        self.counts.update(zip(plain, self._count(plain), strict=True))
        for w in split:  # a special token is one token and parts the word
            parts = [p for p in self.special.split(w) if p]
            self.counts[w] = len(self.special.findall(w)) + sum(self._count(parts))

    def of(self, texts: Sequence[str]) -> list[int]:
        """Token counts of texts."""
        lists = [t.split() if not _KEPT.search(t) else _WORDS.findall(t) for t in texts]
        words = set().union(*lists)
        new = words.difference(self.counts)
        if len(self.counts) + len(new) > self.limit:  # keep the words in use
            self.counts = {w: self.counts[w] for w in words.intersection(self.counts)}
        if new:
            self._learn(list(new))
        count = self.counts.__getitem__
        return [sum(map(count, words)) for words in lists]


@lru_cache(maxsize=2)
def _counter(path: str) -> WordCounts:
    return WordCounts(path)


def count(
    df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    read.  Its special tokens count as one where a text spells them out.  A
    null or empty text has no tokens; repeated ids give one row each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                counts = pa.array(counter.of(part.column(2).to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), counts], ["doc_id", "n_bytes", "n_tokens"]
                )

    rows = texts(df, id_col, text_col).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text"
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
