"""Estimates from small summaries stored per delivered file, so that old files are never read again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.plans.lines import PARSED_LINES_SQL
from tradelens.plans.loading import latest_runs, log_run
from tradelens.session import new_scratch_path
from tradelens.sources.lines import parse_lines
from tradelens.sources.tables import read_table

# Log2 of the distinct sketch's registers (standard error 0.8 %), and the quantile sketch's size (rank error below 0.3 %).
CODE_BITS = 14
VALUE_ITEMS = 1600


def store_file_summaries(lines: DataFrame, path: str) -> None:
    """Summarise every file in ``lines`` per year, in place of any summaries stored for it before.

    A summary holds the number of lines and of values, a sketch of the distinct
    commodity codes and one of the trade values, each of bounded size. Other
    files' summaries stay as they are. The log is written last, so a stopped run
    leaves no trace.
    """
    run_id = uuid.uuid4().hex
    summaries = (parse_lines(lines, keep=["file_name"]).where("year IS NOT NULL").groupBy("file_name", "year")
                 .agg(F.count(F.lit(1)).alias("n_lines"), F.count("trade_usd").alias("n_values"),
                      F.hll_sketch_agg("comm_code", CODE_BITS).alias("codes"),
                      F.kll_sketch_agg_double(F.col("trade_usd").cast("double"), VALUE_ITEMS).alias("usd")))
    summaries.withColumn("load_run", F.lit(run_id)).write.mode("append").parquet(f"{path}/summaries")
    log_run(lines.select("file_name").distinct(), run_id, f"{path}/log")


def estimates_per_year(spark: SparkSession, path: str) -> DataFrame:
    """Per year, the number of lines and estimates of distinct commodity codes and the median trade value, from stored summaries alone."""
    stored = spark.read.parquet(f"{path}/summaries").join(latest_runs(spark, f"{path}/log"), ["file_name", "load_run"], "left_semi")
    merged = stored.groupBy("year").agg(
        F.sum("n_lines").alias("n_lines"), F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("approx_commodities"),
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("usd", VALUE_ITEMS).alias("usd"))
    return merged.select("year", "n_lines", "approx_commodities",
                         F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_double("usd", F.lit(0.5))).alias("approx_median_usd"))


def yearly_estimates_from_file_summaries(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Summarise a folder's delivered files and return the yearly estimates."""
    path = path or new_scratch_path(spark, "file-summaries")
    store_file_summaries(read_table(spark, folder, "trade_lines"), path)
    return estimates_per_year(spark, path)


# The exact figures that the estimates come near.
YEARLY_FIGURES_SQL = PARSED_LINES_SQL + """
SELECT year, count(*) AS n_lines, count(DISTINCT comm_code) AS commodities, list(trade_usd::DOUBLE ORDER BY trade_usd) FILTER (trade_usd IS NOT NULL) AS usd
FROM parsed_lines WHERE year IS NOT NULL GROUP BY year
"""
