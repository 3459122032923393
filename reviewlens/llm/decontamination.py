"""Finding benchmark questions in documents, also with other numbers and names.

Both sides are turned into templates: a number becomes ``#``, a unit after a
number ``~`` and a capitalised word inside a sentence ``@``; other words lose
case and punctuation.  Windows of words are then matched by a hash join, both
as templates and as plain words without slots, so that a question copied word
for word is found whatever its capitals.  Matches that lie on one diagonal (the
same distance between the place in the document and in the question) belong to
one occurrence.  Where some of them match as templates only, the slots must
agree: one value in the question stands for one value in the document.  So a
question with its parameters replaced throughout is found, and text that merely
has the same shape is not.  A question shorter than a window is found by a hash
of all its words.  In scripts without spaces every character is a word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import doubled, let, texts, written

WINDOW = 8
# Windows that an occurrence needs: together they span twelve words.
MIN_WINDOWS = 5
# The same where most words are single characters: 24 of them say about as much.
MIN_CHARACTER_WINDOWS = 17
# Words of a window that must be literal, not slots.
MIN_LITERAL = 4
# Questions' windows up to this many rows (of 24 bytes each) are broadcast.
BROADCAST_WINDOWS = 2_000_000

# Units that may follow a number.
UNITS = (
    "mm|cm|km|m|kg|mg|g|lb|lbs|oz|ml|l|s|ms|min|h|seconds?|minutes?|hours?|days?|weeks?|months?|"
    "years?|meters?|metres?|kilometers?|kilometres?|miles?|feet|foot|inch(?:es)?|grams?|kilograms?|"
    "pounds?|liters?|litres?|percent|dollars?|euros?|cents?|mph|kph|usd|eur"
)
# Private-use characters that mark a slot's value; one more stands for the
# separator inside a number.  A text that holds them merely gains a slot.
NUMBER, UNIT, NAME, POINT = "\ue000", "\ue001", "\ue002", "\ue003"
# What parts words: white space and punctuation, apart from the marks.
NO_WORD = (
    r"[\x00-/:-@\[-`{-\xBF\u2000-\u206F\u3000-\u303F\uFF00-\uFF0F\uFF1A-\uFF20\uFF3B-\uFF40\uFF5B-\uFF65]+"
)
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters.
UNSPACED = (
    r"[\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
)


def _words(text: Column) -> Column:
    """The text's words without case and punctuation; slots begin with their mark."""
    named = F.regexp_replace(text, r"\x20(\p{Lu})(?<=[\p{L}\p{N},;] .)", f" {NAME}$1")
    counted = F.regexp_replace(named, r"(?<=[0-9])[.,](?=[0-9])", POINT)
    counted = F.regexp_replace(counted, rf"([0-9][0-9{POINT}]*)", f" {NUMBER}$1 ")
    counted = F.regexp_replace(
        counted, rf"({NUMBER}[0-9{POINT}]+\x20+)((?i:{UNITS}))(?![\p{{L}}0-9])", f"$1{UNIT}$2"
    )
    marked = F.when(text.rlike("[0-9]"), counted).otherwise(named)
    spaced = F.when(
        text.rlike(UNSPACED), F.regexp_replace(marked, f"({UNSPACED})", " $1 ")
    ).otherwise(marked)
    # Upper case writes ß as SS.
    lower = F.replace(F.lower(spaced), F.lit("ß"), F.lit("ss"))
    return F.array_remove(F.split(lower, NO_WORD), "")


def _is_slot(word: Column) -> Column:
    return word.between(NUMBER, POINT)


def _plain(word: Column) -> Column:
    """The word without the mark of a slot."""
    return F.when(_is_slot(word), F.substr(word, F.lit(2))).otherwise(word)


def _template(word: Column) -> Column:
    """The word, or only the mark of a slot."""
    return F.when(_is_slot(word), F.substring(word, 1, 1)).otherwise(word)


def _windows(words: Column, form: Callable[[Column], Column], length: int = WINDOW) -> Column:
    """Hashes of all runs of ``length`` words in one form; the place in the array is the first word's."""
    hashes = F.transform(words, lambda w: F.xxhash64(form(w)))
    reach = 1
    while reach < length:
        step = min(reach, length - reach)
        hashes = doubled(hashes, step)
        reach += step
    runs = let(
        hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (length - 1), F.lit(0)))
    )
    return runs if length == WINDOW else F.transform(runs, lambda h: F.xxhash64(h, F.lit(length)))


def _document_windows(docs: DataFrame, short: list[int]) -> DataFrame:
    """``doc_id, doc_at, hash``: each window as plain words and, if it has slots, as a template.

    ``short`` has the lengths of the shorter runs of plain words that are wanted too.
    """
    hashes = let(
        _words(F.col("text")),
        lambda words: F.flatten(
            F.transform(
                F.arrays_zip(
                    _windows(words, _plain).alias("plain"),
                    _windows(words, _template).alias("template"),
                    *(_windows(words, _plain, n).alias(f"run{n}") for n in short),
                ),
                lambda w: F.array(
                    w["plain"],
                    F.when(w["plain"] != w["template"], w["template"]),
                    *(w[f"run{n}"] for n in short),
                ),
            )
        ),
    )
    return docs.select("doc_id", F.posexplode_outer(hashes).alias("at", "hash")).select(
        "doc_id", F.floor(F.col("at") / (2 + len(short))).cast("int").alias("doc_at"), "hash"
    )


def _slots(words: Column, at: Column) -> Column:
    """Number of slots among the words of the window that starts at ``at``."""
    return F.size(
        F.filter(F.slice(words, at + 1, WINDOW), _is_slot)
    )


def _question_windows(items: DataFrame) -> DataFrame:
    """Each window as plain words and, if it has some slots but not too many, as a template.

    ``length`` is the number of words; a question of fewer than a window has one
    row.  ``n_needed`` windows make an occurrence, and so do the ``n_usable``
    that have few enough slots if the whole question fits there.
    """
    words = F.col("words")
    items = items.select("item_id", _words(F.col("text")).alias("words"))
    characters = F.size(F.filter(words, lambda w: w.rlike(UNSPACED)))
    least = F.when(characters * 2 > F.size(words), MIN_CHARACTER_WINDOWS).otherwise(MIN_WINDOWS)
    n_item = F.size(words) - (WINDOW - 1)
    places = F.sequence(F.lit(0), n_item - 1)
    usable = F.filter(places, lambda at: _slots(words, at) <= WINDOW - MIN_LITERAL)
    rows = (
        items.filter(F.size(words) >= WINDOW)
        .select(
            "item_id",
            "words",
            n_item.alias("n_item"),
            F.least(least, n_item).alias("n_needed"),
            F.size(usable).alias("n_usable"),
            F.posexplode_outer(
                F.arrays_zip(
                    _windows(words, _plain).alias("plain"),
                    _windows(words, _template).alias("template"),
                )
            ).alias("item_at", "w"),
        )
        .withColumn("slots", _slots(words, F.col("item_at")))
    )
    key = ["item_id", "item_at", "n_item", "n_needed", "n_usable"]
    length = F.lit(WINDOW).alias("length")
    plain = rows.select(F.col("w.plain").alias("hash"), *key, F.lit(True).alias("literal"), length)
    templates = rows.filter(F.col("slots").between(1, WINDOW - MIN_LITERAL)).select(
        F.col("w.template").alias("hash"), *key, F.lit(False).alias("literal"), length
    )
    run = F.coalesce(
        *(
            F.when(F.size(words) == n, F.get(_windows(words, _plain, n), F.lit(0)))
            for n in range(1, WINDOW)
        )
    )
    short = items.filter(F.size(words).between(1, WINDOW - 1)).select(
        run.alias("hash"),
        "item_id",
        F.lit(0).alias("item_at"),
        *(F.lit(1).alias(name) for name in key[2:]),
        F.lit(True).alias("literal"),
        F.size(words).alias("length"),
    )
    return plain.unionByName(templates).unionByName(short)


def _consistent(occurrences: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Of occurrences with replaced values, those whose slots agree, with whether any value differs.

    Where ``whole`` is true, all words must fit.
    """
    words = lambda df, id_col, name: df.select(id_col, _words(F.col("text")).alias(name))
    pairs = (
        occurrences.join(words(docs, "doc_id", "theirs"), "doc_id")
        .join(words(items, "item_id", "ours"), "item_id")
        .select(
            "doc_id",
            "item_id",
            "diagonal",
            "whole",
            F.explode_outer(
                F.arrays_zip(
                    F.slice("ours", F.col("first") + 1, F.col("last") - F.col("first") + WINDOW)
                    .alias("a"),
                    F.slice(
                        "theirs",
                        F.col("first") + F.col("diagonal") + 1,
                        F.col("last") - F.col("first") + WINDOW,
                    ).alias("b"),
                )
            ).alias("p"),
        )
        .withColumn("fits", ~F.col("whole") | _template(F.col("p.a")).eqNullSafe(_template(F.col("p.b"))))
        .filter(_is_slot(F.col("p.a")) | ~F.col("fits"))
    )
    key = ["doc_id", "item_id", "diagonal"]
    return (
        pairs.groupBy(*key, "p.a")
        .agg(
            F.min(_plain(F.col("p.b"))).alias("low"),
            F.max(_plain(F.col("p.b"))).alias("high"),
            F.bool_and("fits").alias("fits"),
        )
        .groupBy(*key)
        .agg(
            F.bool_and(F.col("fits") & (F.col("low") == F.col("high"))).alias("agree"),
            F.bool_or(F.col("low") != _plain(F.col("a"))).alias("changed"),
        )
        .filter("agree")
        .select(*key, "changed")
    )


def find(
    df: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and question found in it.

    Columns: ``doc_id``, ``item_id``, ``first_word`` (place of the first
    matching word among the document's template words), ``n_windows`` (windows
    of the best occurrence), ``share`` (of the question's windows) and
    ``changed`` (whether its numbers, units or names were replaced).

    An occurrence needs five matching windows of eight words, or all that a
    shorter question has; in scripts without spaces, 17 of eight characters.
    A question of fewer than eight words is found word for word only, wherever
    its words stand in a row, so one of a single word is found in every text
    with that word.  Texts without words, null ones among them, match nothing.
    Repeated questions are found each under its own id.
    """
    docs = texts(df, id_col, text_col)
    items = benchmark.select(
        F.col(item_id_col).alias("item_id"), F.coalesce(item_text_col, F.lit("")).alias("text")
    )
    questions = written(_question_windows(items))
    if questions.count() <= BROADCAST_WINDOWS:
        questions = F.broadcast(questions)
    # At most one row for each length below a window's.
    lengths = questions.filter(F.col("length") < WINDOW).select("length").distinct().collect()
    key = ["doc_id", "item_id", "diagonal"]
    sizes = ["n_item", "n_needed", "n_usable"]
    occurrences = (
        _document_windows(docs, sorted(row["length"] for row in lengths))
        .join(questions, "hash")
        .withColumn("diagonal", F.col("doc_at") - F.col("item_at"))
        .groupBy(*key, "item_at")
        .agg(*(F.max(c).alias(c) for c in sizes), F.bool_or("literal").alias("literal"))
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("n_windows"),
            F.min("item_at").alias("first"),
            F.max("item_at").alias("last"),
            *(F.max(c).alias(c) for c in sizes),
            F.bool_and("literal").alias("literal"),
        )
        .filter("n_windows >= least(n_needed, n_usable)")
        .withColumn("whole", F.col("n_windows") < F.col("n_needed"))
        .withColumn("first", F.when(F.col("whole"), 0).otherwise(F.col("first")))
        .withColumn("last", F.when(F.col("whole"), F.col("n_item") - 1).otherwise(F.col("last")))
        .withColumn("n_windows", F.when(F.col("whole"), F.col("n_item")).otherwise(F.col("n_windows")))
    )
    occurrences = written(occurrences)
    replaced = occurrences.filter("whole OR NOT literal")
    found = occurrences.filter("literal AND NOT whole").withColumn("changed", F.lit(False))
    if not replaced.isEmpty():
        judged = _consistent(replaced, docs, items)
        found = found.unionByName(replaced.join(judged, key))
    best = F.struct("n_windows", -F.col("diagonal"), "first", "n_item", "changed")
    return (
        found.groupBy("doc_id", "item_id")
        .agg(F.max(best).alias("b"))
        .select(
            "doc_id",
            "item_id",
            (F.col("b.first") - F.col("b.col2")).cast("long").alias("first_word"),
            F.col("b.n_windows").cast("long").alias("n_windows"),
            (F.col("b.n_windows") / F.col("b.n_item")).alias("share"),
            F.col("b.changed").alias("changed"),
        )
    )


def remove(
    df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents in which no benchmark question is found, with their columns unchanged."""
    found = find(df, benchmark, id_col, text_col).select(F.col("doc_id").alias(id_col)).distinct()
    columns = [F.col(f"`{c}`") for c in df.columns]  # a join puts its key first
    return df.join(written(found), id_col, "left_anti").select(*columns)
