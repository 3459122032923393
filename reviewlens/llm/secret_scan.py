"""Finding and removing credentials in texts.

Three kinds have a fixed form: an assignment to a name such as ``password``,
an access key, and a long hexadecimal run.  Others look like noise: a fourth
kind, ``random``, holds long tokens whose characters follow each other more as
in random strings than as in ordinary identifiers.  Two first-order Markov
models say so by their log-likelihood ratio.  Both are counts of character
pairs, fitted on labelled strings; a fixed set of ordinary identifiers, paths
and rules counts as much as these, since a sample of prose holds hardly any.

Everything runs as column expressions; only the two tables of pair counts,
whose size the alphabet fixes, come to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import let, texts
from reviewlens.llm.identifiers import ordinary

# Characters that a credential may hold.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
TOKEN = r"[A-Za-z0-9+/_=-]"
ASSIGN = (
    r"((?i:passw(?:or)?d|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
# In the order in which spans that start at the same place are listed.
KINDS = ("assign", "access", "hex", "random")
MIN_RANDOM = 20
# Mean log-likelihood ratio per character pair from which a token counts as random.
MIN_SCORE = 0.7

SPAN = "struct<kind:string,start:bigint,end:bigint>"


@dataclass(frozen=True)
class PairModel:
    """``ratios[a * n + b]``: log of P(b after a) in random strings over that in identifiers."""

    ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Mean log-likelihood ratio of a token's character pairs."""
        table = F.split(F.lit(",".join(f"{r:.4f}" for r in self.ratios)), ",").cast("array<double>")
        n = len(ALPHABET)
        places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
        pairs = let(
            places,
            lambda p: F.zip_with(
                F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p) - 1), lambda a, b: a * n + b
            ),
        )
        return F.aggregate(
            pairs, F.lit(0.0), lambda acc, at: acc + F.coalesce(F.get(table, at), F.lit(0.0))
        ) / (F.length(token) - 1)


def _with_ordinary(own: list[int]) -> list[float]:
    """Counts of pairs in identifiers with those of the fixed set, which weigh as much for each first character."""
    n = len(ALPHABET)
    fixed = [0] * (n * n)
    for token in ordinary():
        places = [ALPHABET.index(c) for c in token]
        for a, b in pairwise(places):
            fixed[a * n + b] += 1
    out = []
    for a in range(0, n * n, n):
        row, more = own[a : a + n], fixed[a : a + n]
        scale = max(1.0, sum(row) / max(1, sum(more)))
        out += [x + scale * y for x, y in zip(row, more, strict=True)]
    return out


def fit(samples: DataFrame, weight: float = 20.0) -> PairModel:
    """Fit the two models on rows ``value string, random boolean``.

    Pairs that the samples lack fall back on a distribution that counts as
    ``weight`` pairs: all characters alike for random strings, and the
    characters' own frequencies for identifiers.  Nulls, empty strings and
    characters outside the alphabet add nothing.
    """
    n = len(ALPHABET)
    pairs = (
        samples.filter(F.length("value") > 1)
        .select("random", F.split("value", "").alias("c"))
        .select(
            "random",
            F.explode_outer(
                F.arrays_zip(
                    F.slice("c", 1, F.size("c") - 1).alias("a"),
                    F.slice("c", 2, F.size("c") - 1).alias("b"),
                )
            ).alias("p"),
        )
        .select(
            "random",
            (F.instr(F.lit(ALPHABET), F.col("p.a")) - 1).alias("a"),
            (F.instr(F.lit(ALPHABET), F.col("p.b")) - 1).alias("b"),
        )
        .filter("a >= 0 AND b >= 0 AND random IS NOT NULL")
    )
    counts = {True: [0] * (n * n), False: [0] * (n * n)}
    for row in pairs.groupBy("random", "a", "b").count().collect():  # at most 2 * n * n rows
        counts[row["random"]][row["a"] * n + row["b"]] += row["count"]
    counts[False] = _with_ordinary(counts[False])
    seen = [1 + sum(counts[False][b::n]) for b in range(n)]
    fallback = {True: [1 / n] * n, False: [s / sum(seen) for s in seen]}
    chances = {}
    for label, own in counts.items():
        rows = [weight + sum(own[a * n : a * n + n]) for a in range(n)]
        chances[label] = [
            (own[i] + weight * fallback[label][i % n]) / rows[i // n] for i in range(n * n)
        ]
    return PairModel(
        tuple(math.log(r / o) for r, o in zip(chances[True], chances[False], strict=True))
    )


def labelled_tokens(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_documents: int = 3_000
) -> DataFrame:
    """Labelled strings for ``fit`` from about ``max_documents`` documents chosen by their id's hash.

    Random: the values that the fixed forms find.  Not random: the other
    tokens of eight characters or more, which are words and identifiers.
    """
    share = min(1.0, max_documents / max(1, df.count()))
    sample = texts(df, id_col, text_col).filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    )
    fixed = rf"{ASSIGN}|{ACCESS}|[0-9a-f]{{16,}}"
    random = F.filter(
        F.concat(
            F.regexp_extract_all("text", F.lit(ASSIGN), 2),
            F.regexp_extract_all("text", F.lit(rf"{ACCESS}|[0-9a-f]{{16,}}"), 0),
        ),
        lambda v: F.length(v) >= 12,
    )
    plain = F.regexp_extract_all(
        F.regexp_replace("text", fixed, " "), F.lit(rf"{TOKEN}{{8,}}"), 0
    )
    return sample.select(
        F.explode_outer(
            F.concat(
                F.transform(random, lambda v: F.struct(v.alias("value"), F.lit(True).alias("random"))),
                F.transform(plain, lambda v: F.struct(v.alias("value"), F.lit(False).alias("random"))),
            )
        ).alias("s")
    ).select("s.*").filter("value IS NOT NULL")


def _spans(text: Column, kind: str, pattern: str, holds) -> Column:
    """Spans of the matches for which ``holds`` is true, in code points, end exclusive.

    The places follow from the lengths of the matches and of the text between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    step = lambda acc, x: F.struct(
        (acc["at"] + F.length(x["gap"]) + F.length(x["hit"])).cast("long").alias("at"),
        F.when(
            holds(x["hit"]),
            F.array_append(
                acc["out"],
                F.struct(
                    F.lit(kind).alias("kind"),
                    (acc["at"] + F.length(x["gap"])).cast("long").alias("start"),
                    (acc["at"] + F.length(x["gap"]) + F.length(x["hit"])).cast("long").alias("end"),
                ),
            ),
        )
        .otherwise(acc["out"])
        .alias("out"),
    )
    none = F.array().cast(f"array<{SPAN}>")
    return let(
        found,
        lambda hits: F.when(~F.exists(hits, holds), none).otherwise(
            F.aggregate(
                F.arrays_zip(
                    F.slice(F.split(text, pattern), 1, F.size(hits)).alias("gap"), hits.alias("hit")
                ),
                F.struct(F.lit(0).cast("long").alias("at"), none.alias("out")),
                step,
                lambda acc: acc["out"],
            )
        ),
    )


def find(
    df: DataFrame, model: PairModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (kind, start, end).

    Spans count code points, with the end exclusive, and are ordered by start
    and then kind.  ``random`` spans never overlap one of another kind.  A
    null or empty text has no spans; repeated ids give one row each.
    """
    return texts(df, id_col, text_col).select("doc_id", _all_spans(F.col("text"), model).alias("spans"))


def _all_spans(text: Column, model: PairModel) -> Column:
    fixed = F.concat(
        _spans(text, "assign", ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 12),
        _spans(text, "access", r"AKIA[A-Z0-9]{14,}", lambda m: F.length(m) >= 18),
        _spans(text, "hex", r"[0-9a-f]{16,}", lambda m: F.length(m) >= 16),
    )
    noise = _spans(
        text, "random", rf"{TOKEN}{{{MIN_RANDOM},}}", lambda m: model.score(m) >= MIN_SCORE
    )
    free = lambda own: F.filter(
        noise, lambda r: ~F.exists(own, lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"]))
    )
    rank = F.array(*(F.lit(k) for k in KINDS))
    keyed = lambda spans: F.transform(
        F.array_sort(
            F.transform(
                spans, lambda s: F.struct(s["start"], F.array_position(rank, s["kind"]), s.alias("s"))
            )
        ),
        lambda x: x["s"],
    )
    return let(fixed, lambda own: keyed(F.concat(own, free(own))))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def _without(text: Column, spans: Column, mark: str) -> Column:
    """The text with each stretch of touching or overlapping spans replaced by ``mark``."""
    step = lambda acc, s: F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"),
        F.when(
            s["start"] > acc["at"],
            F.array_append(
                acc["out"],
                F.substring(text, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")),
            ),
        )
        .when(F.size(acc["out"]) == 0, F.array(F.lit("")))
        .otherwise(acc["out"])
        .alias("out"),
    )
    return F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out")),
        step,
        lambda acc: F.array_join(
            F.array_append(
                acc["out"], F.substring(text, (acc["at"] + 1).cast("int"), F.length(text))
            ),
            mark,
        ),
    )


def redact(
    df: DataFrame,
    model: PairModel,
    text_col: str = "text",
    mark: str = "<secret>",
    length_col: str | None = None,
) -> DataFrame:
    """The same rows and columns with every credential in the text replaced by ``mark``.

    ``length_col`` names a column with the text's length, which is kept true
    where the text changes.
    """
    text = F.col(text_col)
    clean = let(
        _all_spans(F.coalesce(text, F.lit("")), model),
        lambda spans: F.when(F.size(spans) > 0, _without(text, spans, mark)),
    )
    changed = df.select(F.struct("*").alias("row"), clean.alias("clean"))
    new = {text_col: F.coalesce("clean", f"row.{text_col}")}
    if length_col:
        own = F.col(f"row.{length_col}")
        kind = df.schema[length_col].dataType
        new[length_col] = F.coalesce(F.length("clean").cast(kind), own)
    return changed.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in df.columns))
