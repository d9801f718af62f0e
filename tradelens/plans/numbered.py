"""The full trade report: every country, commodity, year and flow, numbered throughout and spread over files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.text import key_text
from tradelens.operators.ranking import number_in_order
from tradelens.session import new_scratch_path
from tradelens.sources.tables import read_table

KEYS = ("country_or_area", "comm_code", "year", "flow")


def numbered_totals(records: DataFrame) -> DataFrame:
    """Transactions and total value per country spelling, commodity, year and flow, with their position in that order."""
    totals = records.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_transactions"), F.sum("trade_usd").cast("decimal(30,2)").alias("total_usd"))
    order = ["country_or_area", "comm_code", F.col("year").cast("string"), "flow"]
    return number_in_order(totals, order, new_scratch_path(records.sparkSession, "numbered-totals"))


def write_in_position_order(report: DataFrame, path: str) -> None:
    """Write tab-separated lines to several files that follow each other by name; an existing folder is refused."""
    report.orderBy("position").select(F.concat_ws("\t", *(key_text(c) for c in report.columns))).write.text(path)


def numbered_trade_report(spark: SparkSession, folder: str, report_path: str | None = None) -> DataFrame:
    """Write a folder's full trade report and return its rows."""
    report = numbered_totals(read_table(spark, folder, "trade_records"))
    write_in_position_order(report, report_path or new_scratch_path(spark, "numbered-report"))
    return report


NUMBERED_TRADE_REPORT_SQL = """
SELECT row_number() OVER (ORDER BY country_or_area, comm_code, CAST(year AS VARCHAR), flow) AS position,
       country_or_area, comm_code, year, flow, n_transactions, total_usd
FROM (SELECT country_or_area, comm_code, year, flow, count(*) AS n_transactions, sum(trade_usd) AS total_usd
      FROM trade_records GROUP BY country_or_area, comm_code, year, flow) totals
"""
