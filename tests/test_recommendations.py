"""Recommendations: candidates against brute force, and hits against plain popularity."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import data_folder

from reviewlens import jobs
from reviewlens.sources.reviews import scan_reviews


def _known(reviews) -> tuple[dict[str, set], dict[str, str], dict[str, int]]:
    """Known businesses and held-out business of each user, and known lines of each business."""
    known, held_out, lines = {}, {}, {}
    reviews = reviews.sort_values(["user_id", "file", "offset"])
    for user, rows in reviews.groupby("user_id"):
        businesses = rows.business_id.tolist()
        if len(businesses) > 1:
            held_out[user] = businesses.pop()
        known[user] = set(businesses)
        for b in businesses:
            lines[b] = lines.get(b, 0) + 1
    return known, held_out, lines


def _popular(known, lines, k):
    """The businesses with the most known lines that each user doesn't know."""
    order = sorted(lines, key=lambda b: (-lines[b], b))
    return {u: [b for b in order if b not in own][:k] for u, own in known.items()}


def _hits(chosen, held_out):
    return sum(b in chosen[u] for u, b in held_out.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_users_get_k_candidates_and_as_many_hits_as_by_popularity(spark, folder):
    known, held_out, lines = _known(jobs.scan_reviews(spark, data_folder(folder)).toPandas())
    chosen = {}
    rows = jobs.recommended_businesses(spark, data_folder(folder)).collect()
    for r in sorted(rows, key=lambda r: (r.user_id, r["rank"])):
        chosen.setdefault(r.user_id, []).append((r["rank"], r.business_id, r.score))
    assert set(chosen) == set(known)
    for user, own in chosen.items():
        businesses = [b for _, b, _ in own]
        assert [rank for rank, _, _ in own] == list(range(1, min(10, len(lines) - len(known[user])) + 1))
        assert len(set(businesses)) == len(businesses) and not set(businesses) & known[user]
        assert [s for *_, s in own] == sorted((s for *_, s in own), reverse=True)
    by_popularity = _hits(_popular(known, lines, 10), held_out)
    assert _hits({u: {b for _, b, _ in own} for u, own in chosen.items()}, held_out) >= 0.9 * by_popularity
