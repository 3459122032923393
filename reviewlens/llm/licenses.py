"""Licences of files: from their own notices, else from the nearest directory above.

An SPDX tag says the licence itself.  Else the words around each licence name
are compared with templates of usual notices, by the cosine of sparse TF-IDF
vectors over words and word pairs; a licence file is also compared as a whole.
A name is no notice by itself, so a text about a driving licence or the Apache
helicopter matches nothing.  Equal wordings are scored once for the corpus.  A
file without a notice takes the licence of the nearest directory above it that
has a licence file, which joins on paths find.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import let, spread_join, written

BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: Redistributions of source code must retain the "
    "above copyright notice, this list of conditions and the following disclaimer. Redistributions in "
    "binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution. {more} THIS "
    "SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED "
    "WARRANTIES ARE DISCLAIMED"
)
ENDORSE = (
    "nor the names of its contributors may be used to endorse or promote products derived from this software"
)
# Licence identifiers and the wording of their usual notices, which | parts.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", "under the MIT License|The MIT License|MIT License|MIT licensed|License: MIT"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    ("ISC", "under the ISC License|ISC License|License: ISC"),
    ("ISC", "and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0|Apache License 2.0|under the Apache 2.0 license"),
    ("Apache-2.0", "Apache License, Version 2.0|Apache 2.0 licensed|License: Apache 2.0"),
    *(
        (f"{short}-{number}", wording.format(name=name, short=short, v=v, number=number))
        for short, name, versions in (
            ("GPL", "GNU General Public License", ("2", "3")),
            ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
            ("AGPL", "GNU Affero General Public License", ("3",)),
        )
        for v in versions
        for number in (v if "." in v else f"{v}.0",)
        for wording in (
            "{name}, version {v}|{name} v{v}|{name} {number}|version {v} of the {name}",
            "{name} as published by the Free Software Foundation, either version {v}",
            "GNU {short} version {v}|GNU {short} v{v}|License: {short} {number}",
            "{short}v{v} license|under the {short}v{v}|under the {short} {v}",
        )
    ),
    ("GPL", "GNU General Public License"),
    ("LGPL", "GNU Lesser General Public License"),
    ("AGPL", "GNU Affero General Public License"),
    ("BSD-3-Clause", "BSD 3-Clause License|3-clause BSD license|new BSD license|modified BSD license"),
    ("BSD-3-Clause", f"{ENDORSE}|{BSD.format(more=f'Neither the name of the copyright holder {ENDORSE}')}"),
    ("BSD-2-Clause", f"BSD 2-Clause License|2-clause BSD license|simplified BSD license|{BSD.format(more='')}"),
    ("MPL-2.0", "Mozilla Public License, version 2.0|License: MPL 2.0"),
    ("EPL-2.0", "Eclipse Public License, version 2.0|License: EPL 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0|under CC0 1.0|License: CC0 1.0"),
    *(
        (f"CC-{part}-{v}", f"under CC {part} {v}|License: CC {part} {v}|Creative Commons {name} {v}")
        for part, name in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for v in ("2.0", "3.0", "4.0")
    ),
)
SPDX = r"SPDX-License-Identifier:\s*\(?([A-Za-z0-9.+-]+(?: (?:OR|AND|WITH) [A-Za-z0-9.+-]+)*)"
LICENCE_FILE = r"(?i)(?:^|/)(licen[sc]e|copying|notice)(\.[a-z]+)?$"
# Terms that only notices are likely to hold; what stands around one is compared.
CUE = (
    r"mit|isc|apache|gnu|[al]?gpl(?:v[0-9.]+)?|bsd|mozilla|mpl|eclipse|epl|cc|cc0|commons|hereby|"
    r"unencumbered|endorse"
)
# What a sentence with a notice says besides; "mit" alone is also a German word.
SAYS = r"(?i)licen[sc]|gpl|hereby|public domain|endorse|\bcc\b|\bcc0|commons"
# Words taken before and after a cue: from a bare name to a whole sentence.
REACH = (
    (0, 1), (0, 2), (0, 3), (0, 4), (0, 5), (0, 13), (1, 1), (1, 2), (1, 4), (2, 1), (2, 18), (3, 3),
    (4, 3), (4, 7), (9, 8), (14, 1),
)
# A notice does not run beyond the end of a sentence or an empty line.
SENTENCE_END = r"[.!?;](?:\s+|$)|\n\s*\n"
MIN_COSINE = 0.8
# Terms are words, and numbers with their points.
TERM = r"[a-z]+[0-9][0-9.]*[0-9]|[a-z]+[0-9]*|[0-9]+(?:\.[0-9]+)*"


def _features(terms: Sequence[str]) -> set[str]:
    return {*terms, *(f"{a} {b}" for a, b in zip(terms, terms[1:]))}


def _weights(spark: SparkSession, templates: Sequence[tuple[str, str]]) -> tuple[DataFrame, DataFrame, float]:
    """Squared idf of each feature with the templates that hold it, the templates, and the rarest one's.

    All three depend on the templates alone, so their size is fixed.
    """
    rows = [
        (licence, _features(re.findall(TERM, wording.lower())))
        for licence, wordings in templates
        for wording in wordings.split("|")
    ]
    seen = Counter(feature for _, features in rows for feature in features)
    squared = lambda n: (math.log((1 + len(rows)) / (1 + n)) + 1) ** 2
    holders = {f: [i for i, (_, features) in enumerate(rows) if f in features] for f in seen}
    weights = spark.createDataFrame(
        [(f, squared(n), holders[f]) for f, n in sorted(seen.items())],
        "feature string, weight double, templates array<int>",
    )
    lengths = spark.createDataFrame(
        [(i, name, math.sqrt(sum(squared(seen[f]) for f in fs))) for i, (name, fs) in enumerate(rows)],
        "template int, licence string, length double",
    )
    return weights, lengths, squared(0)


def _terms(text: Column) -> Column:
    plain = F.regexp_replace(F.lower(text), "licence", "license")
    return F.regexp_extract_all(plain, F.lit(TERM), 0)


def _around_cues(terms: Column) -> Column:
    """The words around each cue, joined by spaces, in all widths of REACH."""
    places = F.filter(
        F.transform(terms, lambda t, i: F.when(t.rlike(f"^(?:{CUE})$"), i)), lambda i: i.isNotNull()
    )
    widths = lambda i: F.array(
        *(
            F.array_join(F.slice(terms, F.greatest(i - b, F.lit(0)) + 1, F.least(i, F.lit(b)) + a + 1), " ")
            for b, a in REACH
        )
    )
    return F.array_distinct(F.flatten(F.transform(places, widths)))


def _notices(text: Column, whole: Column) -> Column:
    """Wordings to compare: an array of ``place`` (of their sentence) and ``words``.

    ``whole`` says that the text itself is a licence, and so a notice too.
    """
    sentences = F.transform(
        F.split(text, SENTENCE_END), lambda s, i: F.struct(i.alias("place"), s.alias("text"))
    )
    cued = F.filter(sentences, lambda s: s["text"].rlike(SAYS) & s["text"].rlike(rf"(?i)\b(?:{CUE})\b"))
    found = F.flatten(
        F.transform(
            cued,
            lambda s: F.transform(
                let(_terms(s["text"]), _around_cues),
                lambda words: F.struct(s["place"].alias("place"), words.alias("words")),
            ),
        )
    )
    itself = F.array(F.struct(F.lit(-1).alias("place"), F.array_join(_terms(text), " ").alias("words")))
    return F.when(whole, F.concat(itself, found)).otherwise(found)


def _scored(words: DataFrame, templates: Sequence[tuple[str, str]]) -> DataFrame:
    """``words`` and ``match`` of each distinct wording that is close to a template.

    Of several templates the one with most weight in common counts, so a
    notice with its version beats the bare name.
    """
    weights, lengths, rarest = _weights(words.sparkSession, templates)
    features = let(
        F.split("words", " "),
        lambda t: F.array_distinct(
            F.concat(
                t,
                F.zip_with(
                    F.slice(t, 1, F.size(t) - 1),
                    F.slice(t, 2, F.size(t)),
                    lambda a, b: F.concat_ws(" ", a, b),
                ),
            )
        ),
    )
    # Template -1 sums up the wording's own weights.
    own = F.array(F.lit(-1))
    sums = (
        words.select("words", F.explode_outer(features).alias("feature"))
        .join(F.broadcast(weights), "feature", "left")
        .select(
            "words",
            F.coalesce("weight", F.lit(rarest)).alias("weight"),
            F.explode_outer(F.when(F.col("templates").isNull(), own).otherwise(F.concat(own, "templates")))
            .alias("template"),
        )
        .groupBy("words", "template")
        .agg(F.sum("weight").alias("common"))
    )
    total = F.array_max(F.transform(F.filter("sums", lambda s: s["template"] == -1), lambda s: s["common"]))
    # No longer than the list of templates.
    by_template = sums.groupBy("words").agg(F.collect_list(F.struct("template", "common")).alias("sums"))
    cosine = F.round(F.col("s.common") / F.col("length") / F.sqrt("total"), 6)
    match = F.struct(
        F.round(F.col("s.common") / F.sqrt("total"), 6).alias("common"), cosine.alias("cosine"), "licence"
    )
    return (
        by_template.select("words", total.alias("total"), F.explode("sums").alias("s"))
        .join(F.broadcast(lengths), F.col("s.template") == F.col("template"))
        .filter(cosine >= MIN_COSINE)
        .groupBy("words")
        .agg(F.max(match).alias("match"))
    )


def find(
    df: DataFrame,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
) -> DataFrame:
    """One row per file: ``doc_id``, ``licence``, ``cosine`` and ``taken_from``.

    ``taken_from`` is ``notice`` or the directory that the licence comes from;
    all three are null for a file without either.  The first sentence with a
    notice counts, but a licence file that is close to a template as a whole
    comes before its sentences; an SPDX tag comes first, with cosine 1.  Of
    several licence files in one directory the closest match counts, then the
    greater name.  The directory of a relative path without a slash is the
    empty one, above all other relative ones.  A null text has no notice, and a
    null path no directory.
    """
    path = F.col(path_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    is_licence = F.coalesce(path.rlike(LICENCE_FILE), F.lit(False))
    tag = F.regexp_extract(text, SPDX, 1)
    cued = (tag == "") & (is_licence | text.rlike(SAYS))
    # Equal texts have equal notices; a text without a cue has none, and its id only spreads the rows.
    key = F.when(cued, F.concat(F.sha2(text, 256), is_licence.cast("string"))).otherwise(
        F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    )
    notices = written(
        df.filter(cued)
        .select(key.alias("key"), F.explode_outer(_notices(text, is_licence)).alias("n"))
        .select("key", "n.place", "n.words")
        .filter("words != ''")
    )
    scored = _scored(notices.select("words").distinct(), templates)
    own = (
        spread_join(notices, scored, "words")
        .groupBy("key")
        .agg(F.max(F.struct(-F.col("place"), "match")).alias("best"))
        .select("key", F.struct("best.match.cosine", "best.match.licence").alias("noticed"))
    )
    files = df.select(
        F.col(id_col).alias("doc_id"),
        F.regexp_extract(path, r"^(.*)/[^/]*$", 1).alias("directory"),
        is_licence.alias("is_licence"),
        F.when(tag != "", F.struct(F.lit(1.0).alias("cosine"), tag.alias("licence"))).alias("tagged"),
        key.alias("key"),
    )
    files = written(
        spread_join(files, own, "key", "left").select(
            "doc_id", "directory", "is_licence", F.coalesce("tagged", "noticed").alias("own")
        )
    )
    of_directory = (
        files.filter("is_licence AND own IS NOT NULL AND directory IS NOT NULL")
        .groupBy("directory")
        .agg(F.max("own").alias("given"))
    )
    parts = F.split("directory", "/")
    above = (
        files.filter("own IS NULL AND directory IS NOT NULL")
        .select("directory")
        .distinct()
        .select(
            "directory",
            F.explode(
                F.transform(
                    F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/")
                )
            ).alias("ancestor"),
        )
    )
    nearest = (
        spread_join(above, of_directory.withColumnRenamed("directory", "ancestor"), "ancestor")
        .groupBy("directory")
        .agg(F.max_by(F.struct("given", "ancestor"), F.length("ancestor")).alias("near"))
    )
    joined = spread_join(files, nearest, "directory", "left")
    is_own = F.col("own").isNotNull()
    given = F.when(is_own, F.col("own")).otherwise(F.col("near.given"))
    return joined.select(
        "doc_id",
        given["licence"].alias("licence"),
        given["cosine"].alias("cosine"),
        F.when(is_own, "notice").otherwise(F.col("near.ancestor")).alias("taken_from"),
    )
