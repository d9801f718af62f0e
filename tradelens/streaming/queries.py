"""Streaming trade queries over a data folder's stored tables.

Each call streams the table from a fresh checkpoint, processes everything
that has arrived, and returns the current result read from the changelog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.session import new_scratch_path
from tradelens.streaming.aggregates import (
    STATE_PARTITIONS,
    average_value_per_year_updates,
    daily_load_count_updates,
    flow_year_count_updates,
    read_changelog,
    read_table_stream,
    run_to_changelog,
)


def _run(spark: SparkSession, updates: DataFrame, keys: list[str], label: str,
         work_path: str | None) -> DataFrame:
    base = work_path or new_scratch_path(spark, label)
    run_to_changelog(updates, f"{base}/checkpoint", f"{base}/changelog", state_partitions=STATE_PARTITIONS)
    return read_changelog(spark, f"{base}/changelog", keys)


def stream_flow_year_counts(spark: SparkSession, folder: str, work_path: str | None = None) -> DataFrame:
    """Trade rows per flow and year, counted as the typed rows stream in."""
    updates = flow_year_count_updates(read_table_stream(spark, folder, "trade_records"))
    return _run(spark, updates, ["flow", "year"], "stream-flow-year", work_path)


def stream_average_value_per_year(spark: SparkSession, folder: str, work_path: str | None = None) -> DataFrame:
    """Mean trade value per year, maintained as the typed rows stream in."""
    updates = average_value_per_year_updates(read_table_stream(spark, folder, "trade_records"))
    return _run(spark, updates, ["year"], "stream-avg-year", work_path)


def stream_daily_load_counts(spark: SparkSession, folder: str, work_path: str | None = None) -> DataFrame:
    """Rows per UTC day of loading, late rows included."""
    updates = daily_load_count_updates(read_table_stream(spark, folder, "trade_records"))
    return _run(spark, updates, ["window_start", "window_end"], "stream-daily-loads", work_path)


# ---------------------------------------------------------------- the results, stated in SQL

STREAM_FLOW_YEAR_COUNTS_SQL = """
SELECT flow, year, count(*) AS n_transactions FROM trade_records GROUP BY flow, year
"""

STREAM_AVERAGE_VALUE_PER_YEAR_SQL = """
SELECT year, CAST(sum(trade_usd) AS DOUBLE) / nullif(count(trade_usd), 0) AS avg_trade_usd
FROM trade_records GROUP BY year
"""

STREAM_DAILY_LOAD_COUNTS_SQL = """
SELECT date_trunc('day', loaded_at AT TIME ZONE 'UTC') AS window_start,
       date_trunc('day', loaded_at AT TIME ZONE 'UTC') + INTERVAL 1 DAY AS window_end,
       count(*) AS n_transactions
FROM trade_records GROUP BY 1, 2
"""
