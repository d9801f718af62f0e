"""Access to the stored trade tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables a trade data folder holds, one Parquet dataset each.
TABLES = ("trade_lines", "trade_records", "trade_files", "value_summaries", "commodity_codes")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table as a lazy DataFrame.

    Parquet scans are columnar: the reports' projections and filters reach
    the scan as ``ReadSchema`` and ``PushedFilters``.
    """
    return spark.read.parquet(table_path(folder, name))
