"""Groups of listings and of reviewers, against direct searches.  All rows here are made up."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest
from conftest import data_folder, line_table
from pyspark.sql import functions as F

from reviewlens.operators.components import connected
from reviewlens.plans import collusion, same_listing
from reviewlens.plans.details import dedupe_businesses
from reviewlens.sources.business import scan_business
from reviewlens.sources.reviews import scan_reviews


def _roots(nodes, edges) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_paths_and_random_edges(spark):
    rng = random.Random(1)
    path = [f"p{i:03}" for i in range(60)]
    edges = list(zip(path[1:], path)) + [(f"r{rng.randrange(80)}", f"r{rng.randrange(80)}") for _ in range(60)]
    rng.shuffle(edges)
    got = {r.node: r.root for r in connected(spark.createDataFrame(edges, "a string, b string")).collect()}
    assert got == _roots({n for e in edges for n in e}, edges)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("d", [0, 1, 2, 3])
def test_similar_texts_equal_all_comparisons(spark, d):
    rng = random.Random(d)
    texts = {"", "a", "ab"}
    while len(texts) < 150:
        text = list(rng.choice(["12 oak st palo alto", "é字 1", "aaaa", "main street 7"]))
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(text) + 1)
            text[at : at + rng.randrange(2)] = rng.choice(["", "a", "é", "𝒳", " "])
        texts.add("".join(text))
    rows = [(f"{i:03}", t, "xy"[i % 2]) for i, t in enumerate(sorted(texts))]
    want = {
        (a[0], b[0]) for a, b in itertools.combinations(rows, 2) if a[2] == b[2] and _edits(a[1], b[1]) <= d
    }
    found = same_listing.similar_texts(spark.createDataFrame(rows, "id string, text string, among string"), d)
    assert {tuple(sorted(r)) for r in found.collect()} == want


LISTINGS = [
    "b1^12 Oak St, Palo Alto^[Cafes, Food]",
    "b2^12 OAK  St. Palo-Alto^[Food, Cafes]",
    "b3^12 Oaks St Palo Altos^[Food, Cafes, Food]",
    "b4^12 Oakss Sts Palo Altos^[Cafes, Food]",
    "b5^12 Oak St Palo Alto^[Cafes]",
    "b6^13 Oak St Palo Alto^[Cafes, Food]",
    "b7^Oak St^[]",
    "b8^Oak St^[]",
    "b9^1 Éa^[]",
    "b10^1 éa",
    "b11^1 ea^[]",
]


def test_listings_are_grouped_along_chains(spark):
    rows = same_listing.businesses_listed_twice(scan_business(line_table(spark, {"1.txt": LISTINGS}))).collect()
    groups = {r.business_id: (r.listing_id, r.n_ids) for r in rows}
    assert groups == {**{f"b{i}": ("b1", 4) for i in range(1, 5)}, **{f"b{i}": ("b10", 3) for i in (9, 10, 11)}}
    assert {r.full_address for r in rows if r.business_id == "b2"} == {"12 OAK  St. Palo-Alto"}


def test_sample_listings_equal_all_comparisons(spark):
    """Every sample listing is there again with another id and one to four letters more."""
    lines = spark.read.parquet(f"{data_folder('sf0.001')}/business_lines.parquet")
    letters = F.substring(F.lit("abcd"), 1, 1 + F.abs(F.hash("line")) % 4)
    address = F.regexp_replace(
        F.expr("substring(line, 2)"), F.lit(r"^([^^]*)\^"), F.concat(F.lit("$1^"), letters)
    )
    again = F.concat(F.lit("~"), address)
    copies = lines.withColumn("line", again)
    business = scan_business(lines.unionByName(copies))
    known = {}
    for r in dedupe_businesses(business).collect():
        address = re.sub(r"[\W_]+", " ", (r.full_address or "").lower()).strip()
        digits = re.sub(r"\D", "", address)
        if digits:
            names = frozenset(filter(None, re.split(", ?", (r.categories or "[]").strip("[]"))))
            known[r.business_id] = (digits, names, address)
    by_key = {}
    for business_id, (digits, names, address) in known.items():
        by_key.setdefault((digits, names), []).append((business_id, address))
    pairs = [
        (a[0], b[0]) for rows in by_key.values() for a, b in itertools.combinations(rows, 2)
        if abs(len(a[1]) - len(b[1])) <= 2 and _edits(a[1], b[1]) <= 2
    ]
    assert pairs
    roots = _roots(known, pairs)
    sizes = Counter(roots.values())
    found = same_listing.businesses_listed_twice(business).collect()
    assert {r.business_id: (r.listing_id, r.n_ids) for r in found} == {
        n: (r, sizes[r]) for n, r in roots.items() if sizes[r] > 1
    }


def _core(edges, p, q):
    while True:
        users, verdicts = ([e[i] for e in edges] for i in (0, 1))
        left = {e for e in edges if users.count(e[0]) >= p and verdicts.count(e[1]) >= q}
        if left == edges:
            return left
        edges = left


def test_planted_groups_are_found_and_equal_direct_peeling(spark):
    rng = random.Random(3)
    given = {(f"u{rng.randrange(60)}", f"b{rng.randrange(30)}", rng.randrange(1, 6)) for _ in range(500)}
    given |= {(f"paid{g}-{u}", f"b{b}", 5) for g in (0, 1) for u in range(5) for b in range(100 * g, 100 * g + 8)}
    lines = [f"r{i}^{u}^{b}^{s}" for i, (u, b, s) in enumerate(sorted(given))]
    lines += [f"again^{u}^{b}^{s}.0" for u, b, s in sorted(given)[:1]]
    reviews = scan_reviews(line_table(spark, {"1.txt": lines}))
    for p, q in ((8, 5), (3, 3)):
        core = _core({(u, (b, float(s))) for u, b, s in given}, p, q)
        roots = _roots({x for e in core for x in e} - {v for _, v in core}, [
            (a[0], b[0]) for a, b in itertools.combinations(core, 2) if a[1] == b[1]
        ])
        rows = collusion.reviewers_acting_together(reviews, p, q).collect()
        assert len(rows) == len(core)
        assert {(r.user_id, (r.business_id, r.rating), r.group_id) for r in rows} == {(u, v, roots[u]) for u, v in core}
        assert {"paid0-0", "paid1-0"} <= {r.user_id for r in rows}
    assert collusion.reviewers_acting_together(reviews, 100, 100).collect() == []


def test_repeated_verdicts_of_a_reviewer_count_once(spark):
    once = [(f"u{u}", f"b{b}", 5.0) for u in range(3) for b in range(2)]
    again = [("u0", "b9", 5.0)] * 3 + [("u9", "b0", 5.0)] * 2
    edges = spark.createDataFrame(once + again, "user_id string, business_id string, rating float")
    core = collusion.dense_core(edges, 2, 3).select("user_id", "business_id", "rating")
    assert sorted(tuple(r) for r in core.collect()) == once
