"""Reusable table operators, independent of the trade schema."""

from tradelens.operators.aggregates import (
    avg_by,
    count_by,
    max_by_key,
    mean_state,
    merge_means,
    sum_by,
)
from tradelens.operators.filters import value_if_listed, where_all, where_equals
from tradelens.operators.ranking import best_per_group, order_by_key_text, top_per_group

__all__ = [
    "avg_by",
    "best_per_group",
    "count_by",
    "max_by_key",
    "mean_state",
    "merge_means",
    "order_by_key_text",
    "sum_by",
    "top_per_group",
    "value_if_listed",
    "where_all",
    "where_equals",
]
