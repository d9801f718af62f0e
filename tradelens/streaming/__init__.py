"""Trade counts and means kept up to date while data arrives (Structured Streaming)."""

from tradelens.streaming.aggregates import (
    average_value_per_year_updates,
    daily_load_count_updates,
    flow_year_count_updates,
    read_changelog,
    read_lines_stream,
    read_table_stream,
    run_to_changelog,
    year_count_updates_from_lines,
)

__all__ = [
    "average_value_per_year_updates",
    "daily_load_count_updates",
    "flow_year_count_updates",
    "read_changelog",
    "read_lines_stream",
    "read_table_stream",
    "run_to_changelog",
    "year_count_updates_from_lines",
]
