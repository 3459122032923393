"""Quality rules kept as a ledger of failure bits.

``ledger`` measures each document once and evaluates every rule once: the
rules that a document fails are the set bits of one integer column.  Choosing
a policy, changing it, or asking what a rule costs are then bitwise operations
on that column; the texts are not read again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import doubled, let, texts, total, words_of

WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A rule holds SQL over the measurements; where it is true, the document fails."""

    name: str
    fails_if: str


# A rule's bit is its place in this list, so new rules go to the end.
RULES: tuple[Rule, ...] = (
    Rule("too_few_words", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbol_heavy", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 40 * n_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
)

# Policies by version: the rules that a document must pass.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": (
        "too_few_words",
        "repeated_passages",
        "symbol_heavy",
        "repeated_lines",
        "odd_word_length",
    ),
}

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
)


def mask_of(policy: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of a policy's rules."""
    place = {rule.name: 1 << i for i, rule in enumerate(rules)}
    return sum(place[name] for name in set(policy))


def _covered_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs at least twice.

    The windows are sorted by hash, so that equal ones are neighbours; their
    positions, sorted again, each add the words that the one before left out.
    """
    by_hash = F.sort_array(
        F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
    )

    def repeated(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["h"] == x["h"], F.lit(False))
        return F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))

    places = F.sort_array(F.transform(let(by_hash, repeated), lambda x: x["at"]))
    return let(
        places,
        lambda p: total(
            F.transform(
                p,
                lambda at, i: F.least(
                    F.lit(WINDOW), at - F.coalesce(F.get(p, i - 1), F.lit(-WINDOW))
                ).cast("long"),
            )
        ),
    )


def _repeat_words(words: Column) -> Column:
    """Words covered by windows that occur at least twice in the text.

    Most texts repeat no run of half a window, and are done after that check.
    """
    half = doubled(doubled(F.transform(words, lambda w: F.xxhash64(w)), 1), 2)
    whole = lambda runs: F.slice(
        doubled(runs, 4), 1, F.greatest(F.size(runs) - (WINDOW - 1), F.lit(0))
    )
    none = F.lit(0).cast("long")
    distinct = lambda runs: F.size(F.array_distinct(runs)) == F.size(runs)
    return let(
        half,
        lambda runs: F.when(distinct(runs), none).otherwise(
            let(whole(runs), lambda w: F.when(distinct(w), none).otherwise(_covered_words(w)))
        ),
    )


def _measures(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeat_words(w).alias("n_repeat_words"),
        ),
    )
    of_lines = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")
    return F.struct(of_words.alias("w"), of_lines.alias("l"), symbols.alias("n_symbols"))


def ledger(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """One row per document: ``doc_id``, the measurements and ``failures``, the failed rules' bits.

    A null or empty text has no words and fails ``too_few_words`` alone.
    Repeated ids give one row each; an empty table gives an empty ledger.
    """
    if len(rules) > 63:
        raise ValueError("a ledger holds at most 63 rules")
    measured = texts(df, id_col, text_col).select("doc_id", _measures(F.col("text")).alias("m"))
    flat = measured.select("doc_id", "m.w.*", "m.l.*", "m.n_symbols").select("doc_id", *MEASURES)
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        bits = bits + F.when(F.expr(rule.fails_if), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
    return flat.withColumn("failures", bits)


def passes(policy: Sequence[str], rules: Sequence[Rule] = RULES) -> Column:
    """Whether a ledger row fails none of a policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask_of(policy, rules))) == 0


def ablations(
    ledger_rows: DataFrame,
    policies: Mapping[str, Sequence[str]] = POLICIES,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """What each rule costs under each policy.

    Columns: ``policy``, ``rule``, ``n_failed`` (documents that fail the rule)
    and ``n_only`` (documents that the policy would keep without the rule).
    The ledger is first reduced to one count per combination of failed rules.
    """
    by_failures = ledger_rows.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
    cases = F.array(
        *(
            F.struct(
                F.lit(version).alias("policy"),
                F.lit(name).alias("rule"),
                F.lit(mask_of([name], rules)).cast("long").alias("bit"),
                F.lit(mask_of(policy, rules)).cast("long").alias("mask"),
            )
            for version, policy in policies.items()
            for name in policy
        )
    )
    failed = F.col("failures").bitwiseAND(F.col("c.mask"))
    return (
        by_failures.select("failures", "n", F.explode(cases).alias("c"))
        .groupBy("c.policy", "c.rule")
        .agg(
            F.sum(F.when(failed.bitwiseAND(F.col("c.bit")) != 0, F.col("n")).otherwise(0)).alias(
                "n_failed"
            ),
            F.sum(F.when(failed == F.col("c.bit"), F.col("n")).otherwise(0)).alias("n_only"),
        )
    )


def keep_good(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    policy: Sequence[str] = POLICIES["v1"],
) -> DataFrame:
    """The documents that pass a policy, with their columns unchanged."""
    judged = ledger(df.select(F.struct("*").alias("row"), F.col(text_col).alias("t")), "row", "t")
    return judged.filter(passes(policy)).select("doc_id.*")
