"""Approximate reports checked against exact brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

from conftest import data_folder

from reviewlens.plans import ratings
from reviewlens.sources.tables import SourceTables


def _exact(reviews):
    users, values = defaultdict(set), defaultdict(list)
    for r in reviews.select("business_id", "user_id", "rating").collect():
        users[r.business_id].add(r.user_id)
        values[r.business_id].append(r.rating)
    return users, values


def test_distinct_reviewers_within_bound(spark):
    for folder in ("sf0.01", "odd"):
        reviews = SourceTables.from_folder(spark, data_folder(folder)).reviews()
        users, values = _exact(reviews)
        for r in ratings.approx_distinct_reviewers(reviews).collect():
            exact = len(users[r.business_id])
            assert abs(r.n_users_approx - exact) <= max(0.05 * exact, 2), (r, exact)
            assert r.n_reviews == len(values[r.business_id])


def test_median_within_rank_bound(spark):
    for folder in ("sf0.01", "odd"):
        reviews = SourceTables.from_folder(spark, data_folder(folder)).reviews()
        _, values = _exact(reviews)
        for r in ratings.approx_median_rating(reviews).collect():
            data = sorted(values[r.business_id])
            n = len(data)
            target = math.ceil(n / 2)
            slack = math.ceil(0.01 * n)
            positions = [i + 1 for i, v in enumerate(data) if v == r.median_rating]
            assert positions, (r, data)
            assert min(abs(p - target) for p in positions) <= slack, (r, data)
            assert r.n_reviews == n
