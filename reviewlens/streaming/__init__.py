"""Structured Streaming versions of the review jobs, restartable and exactly-once."""

from reviewlens.streaming.jobs import (
    line_stream,
    read_avg_rating,
    read_avg_rating_quarantine,
    read_business_history,
    read_latest_reviews,
    read_place_rating_summary,
    read_review_quarantine,
    read_reviews_in_place,
    read_top_rated,
    start_avg_rating,
    start_business_history,
    start_latest_reviews,
    start_place_rating_summary,
    start_review_quarantine,
    start_reviews_in_place,
    start_text_deliveries,
    start_top_rated,
)
from reviewlens.streaming.tables import BatchTable, BucketTable

__all__ = [
    "BatchTable",
    "BucketTable",
    "line_stream",
    "read_avg_rating",
    "read_avg_rating_quarantine",
    "read_business_history",
    "read_latest_reviews",
    "read_place_rating_summary",
    "read_review_quarantine",
    "read_reviews_in_place",
    "read_top_rated",
    "start_avg_rating",
    "start_business_history",
    "start_latest_reviews",
    "start_place_rating_summary",
    "start_review_quarantine",
    "start_reviews_in_place",
    "start_text_deliveries",
    "start_top_rated",
]
