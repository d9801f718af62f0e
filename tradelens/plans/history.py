"""How yearly figures developed from one delivery to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.plans.lines import PARSED_LINES_SQL
from tradelens.plans.loading import file_mean_states
from tradelens.sources.tables import read_table


def means_after_each_delivery(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """The yearly means as they stood after every file of the manifest had arrived.

    A row is a file and a year with a value in this file or any that arrived
    before or with it; files that add nothing repeat the earlier state. Lines
    of unlisted files do not count. Lines are reduced to one state per file and
    year first, so all later steps see as many rows as the result at most.
    """
    files = manifest.select("file_name", "received_at")
    added = (file_mean_states(lines).join(files, "file_name").groupBy("year", "received_at")
             .agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("year IS NOT NULL"))
    # Every arrival from a year's first value on; this is as many rows as the result has, for files of different times.
    since = added.groupBy("year").agg(F.min("received_at").alias("since"))
    arrivals = files.select("received_at").distinct().join(since, F.col("received_at") >= F.col("since")).select("year", "received_at")
    so_far = Window.partitionBy("year").orderBy("received_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = arrivals.join(added, ["year", "received_at"], "left").select(
        "year", "received_at", F.sum("n").over(so_far).alias("n_values"), F.sum("total").over(so_far).alias("total"))
    return files.join(states, "received_at").select(
        "file_name", "received_at", "year", "n_values", (F.col("total").cast("double") / F.col("n_values")).alias("avg_trade_usd"))


def yearly_means_after_each_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """A folder's yearly means after each of its deliveries."""
    return means_after_each_delivery(read_table(spark, folder, "trade_lines"), read_table(spark, folder, "trade_files"))


YEARLY_MEANS_AFTER_EACH_DELIVERY_SQL = PARSED_LINES_SQL + """, added AS (
    SELECT f.received_at, p.year, count(*) AS n, sum(p.trade_usd) AS total
    FROM parsed_lines p JOIN trade_files f ON p.file_name = f.file_name
    WHERE p.year IS NOT NULL AND p.trade_usd IS NOT NULL GROUP BY f.received_at, p.year
)
SELECT f.file_name, f.received_at, a.year, CAST(sum(a.n) AS BIGINT) AS n_values,
       CAST(sum(a.total) AS DOUBLE) / sum(a.n) AS avg_trade_usd
FROM trade_files f JOIN added a ON a.received_at <= f.received_at
GROUP BY f.file_name, f.received_at, a.year
"""
