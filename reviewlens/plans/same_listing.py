"""Businesses that are listed under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.categories import category_names
from reviewlens.operators.components import connected
from reviewlens.operators.joins import shuffle_join
from reviewlens.plans.details import dedupe_businesses
from reviewlens.sources.storage import stored


def similar_texts(texts: DataFrame, d: int) -> DataFrame:
    """Pairs ``a``, ``b`` of the ids of texts that ``d`` edits or fewer turn into each other.

    ``texts`` has ``id``, ``text`` and ``among``; only texts with an equal
    ``among`` are compared, and none is there twice with it.  If a text is cut
    into d + 1 pieces, d edits leave one of them whole, at most d places from
    where it was.  So each text is joined by its pieces with the longer ones (or
    equally long ones) that have such a piece, and only then compared in full.
    """
    places = F.sequence(F.lit(0), F.lit(d))
    shifts = F.sequence(F.lit(-d), F.lit(d))
    length = F.char_length("text")

    def start(i, size):
        return F.floor(i * size / F.lit(d + 1)).cast("int")

    def piece(i, size, shift):
        """What this text has where piece ``i`` of a text of ``size`` lies, moved by ``shift``."""
        at = start(i, size) + shift
        text = F.substr(F.col("text"), at + 1, start(i + 1, size) - start(i, size))
        return F.struct(size.alias("size"), i.alias("i"), text.alias("piece"))

    def moved(i, size):
        inside = F.filter(shifts, lambda shift: start(i, size) + shift >= 0)
        return F.transform(inside, lambda shift: piece(i, size, shift))

    own = F.transform(places, lambda i: piece(i, length, F.lit(0)))
    sizes = F.filter(F.transform(places, lambda less: length - less), lambda size: size >= 0)
    others = F.transform(
        sizes, lambda size: F.flatten(F.transform(places, lambda i: moved(i, size)))
    )

    def keyed(pieces, side: str) -> DataFrame:
        rows = texts.select("id", "text", "among", F.explode(F.array_distinct(pieces)).alias("piece"))
        names = [F.col(c).alias(f"{c}_{side}") for c in ("id", "text", "among")]
        return rows.select(F.xxhash64("among", "piece").alias("key"), *names)

    candidates = shuffle_join(keyed(own, "a"), keyed(F.flatten(others), "b"), "key")
    return (
        candidates.filter("id_a != id_b AND among_a = among_b")
        .filter(F.levenshtein("text_a", "text_b", d) >= 0)
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
        .distinct()
    )


def businesses_listed_twice(business: DataFrame, d: int = 2) -> DataFrame:
    """Businesses whose address and categories another id has too, and the id that stands for all.

    Addresses count in lower case with every run of other characters than
    letters and digits as one space.  Two match if they are at most ``d`` edits
    apart and have the same digits in order, and the businesses the same set of
    categories.  ``listing_id`` is the least id that matches lead to, and
    ``n_ids`` how many ids they connect.  Addresses without a digit are left out.
    """
    address = F.trim(F.regexp_replace(F.lower("full_address"), r"[^\p{L}\p{Nd}]+", " "))
    digits = F.regexp_replace("full_address", r"\P{Nd}+", "")
    names = F.coalesce(F.array_sort(category_names("categories")), F.array().cast("array<string>"))
    about = F.to_json(F.struct(digits.alias("digits"), names.alias("names")))
    rows = stored(
        dedupe_businesses(business)
        .filter(digits != "")
        .select("business_id", "full_address", address.alias("text"), about.alias("among"))
    )
    # Equal addresses are linked to the least id with them, which alone is compared.
    first = stored(rows.groupBy("among", "text").agg(F.min("business_id").alias("id")))
    equal = rows.join(first, ["among", "text"]).select(
        F.col("business_id").alias("a"), F.col("id").alias("b")
    )
    groups = stored(connected(equal.unionByName(similar_texts(first, d))))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("n_ids")).filter("n_ids > 1")
    return (
        groups.join(sizes, "root")
        .withColumnRenamed("node", "business_id")
        .join(rows.select("business_id", "full_address"), "business_id")
        .select("business_id", F.col("root").alias("listing_id"), "n_ids", "full_address")
    )
