"""Reusable DataFrame operators: filters, joins, aggregations, ranking, set operations."""

from reviewlens.operators.aggregates import (
    having_count,
    latest_per_key,
    mean_by_key,
    mean_from_parts,
    one_row_per_key,
    sum_count_by_key,
)
from reviewlens.operators.filters import filter_contains, project_columns
from reviewlens.operators.joins import (
    anti_join,
    broadcast_if_small,
    lookup_join,
    measure,
    semi_join,
    shuffle_join,
)
from reviewlens.operators.ranking import rank_all, top_k, top_k_per_group
from reviewlens.operators.setops import union_tagged

__all__ = [
    "anti_join",
    "broadcast_if_small",
    "filter_contains",
    "having_count",
    "latest_per_key",
    "lookup_join",
    "mean_by_key",
    "mean_from_parts",
    "measure",
    "one_row_per_key",
    "project_columns",
    "rank_all",
    "semi_join",
    "shuffle_join",
    "sum_count_by_key",
    "top_k",
    "top_k_per_group",
    "union_tagged",
]
