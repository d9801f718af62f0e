"""Grouped trade analytics: means, mean states, maxima, top-k rankings, shares and growth.

Every query is a filter plus grouped aggregates (partial before the
shuffle), optionally followed by a window over the already aggregated,
key-bounded result. Rankings use ``row_number`` with a ``rank <= k`` filter,
which Spark turns into a WindowGroupLimit on both sides of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.operators.aggregates import (
    avg_by,
    count_by,
    exact_mean,
    max_by_key,
    mean_state,
    merge_means,
    sum_by,
)
from tradelens.operators.filters import value_if_listed, where_all, where_equals
from tradelens.operators.ranking import order_by_key_text, top_per_group
from tradelens.plans.reports import count_per_year
from tradelens.schema import DEFAULT_COUNTRY, LISTED_UNITS, RECORD_COLUMNS
from tradelens.sources.tables import read_table

TOTAL = "decimal(30,2)"

# Register width of the distinct-count sketches: 2^14 buckets, about 0.8%
# standard error, exact for small counts (the sketch keeps exact coupons
# until it fills).
SKETCH_LG_K = 14

# Relative rank accuracy of the approximate quantiles: 1 / 10000 of n.
QUANTILE_ACCURACY = 10_000


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trade_records")


def _nonnull_sum(value: str) -> F.Column:
    """Exact sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL)


# ---------------------------------------------------------------- means and states

def avg_value_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean trade value per country spelling and year."""
    return avg_by(_records(spark, folder), ["country_or_area", "year"], "trade_usd", "avg_trade_usd")


def year_flow_states(tx: DataFrame) -> DataFrame:
    """Additive mean states (count, exact total of trade value) per year and flow."""
    return mean_state(tx, ["year", "flow"], "trade_usd").select(
        "year", "flow", "n", F.col("total").cast(TOTAL).alias("total"))


def mean_state_by_year_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Mean states of the stored trade table per year and flow."""
    return year_flow_states(_records(spark, folder))


def merge_stored_states(stored: DataFrame, tx: DataFrame) -> DataFrame:
    """Merge stored per-batch states with the states of ``tx`` into means per year and flow.

    A redelivered batch repeats its rows identically, so stored rows count
    once each; groups of ``tx`` without any value add nothing. History is
    never rescanned: only the small state rows are combined.
    """
    old = stored.select("batch_id", "year", "flow", "n", "total").distinct().drop("batch_id")
    new = year_flow_states(tx).where(F.col("n") > 0)
    merged = merge_means(old.unionByName(new), ["year", "flow"])
    return merged.select("year", "flow", "n", F.col("total").cast("decimal(38,2)").alias("total"),
                         "avg_trade_usd")


def merge_mean_states(spark: SparkSession, folder: str) -> DataFrame:
    """Means per year and flow from the stored summaries plus the current trade table."""
    return merge_stored_states(read_table(spark, folder, "value_summaries"), _records(spark, folder))


# ---------------------------------------------------------------- maxima, sums, counts

def max_value_by_country_floor(spark: SparkSession, folder: str, floor: int = 0) -> DataFrame:
    """Largest trade value per country spelling, floored at ``floor`` (default 0)."""
    return max_by_key(_records(spark, folder), ["country_or_area"], "trade_usd", "max_trade_usd", floor=floor)


def sum_quantity_by_commodity_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quantity sum per commodity code and unit type; units are never added across."""
    sums = sum_by(_records(spark, folder), ["comm_code", "quantity_name"], "quantity", "total_quantity")
    return sums.withColumn("total_quantity", F.col("total_quantity").cast(TOTAL))


def value_per_category_year(spark: SparkSession, folder: str) -> DataFrame:
    """Total trade value per commodity category and year."""
    sums = sum_by(_records(spark, folder), ["category", "year"], "trade_usd", "total_trade_usd")
    return sums.withColumn("total_trade_usd", F.col("total_trade_usd").cast(TOTAL))


def count_by_category_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per category and flow."""
    return count_by(_records(spark, folder), ["category", "flow"])


def distinct_commodities_per_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct commodity codes per country spelling and year."""
    return _records(spark, folder).groupBy("country_or_area", "year").agg(
        F.count_distinct("comm_code").alias("n_commodities"))


def years_in_text_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per-year counts with each year's place in the text order of report files."""
    return order_by_key_text(count_per_year(_records(spark, folder)), ["year"], position_col="position")


# ---------------------------------------------------------------- filters and projections

def records_for_country(spark: SparkSession, folder: str, column: str = "country_or_area",
                        value: str = "Curaçao") -> DataFrame:
    """Trade rows whose ``column`` equals ``value`` exactly (default: Curaçao, precomposed ç)."""
    return where_equals(_records(spark, folder), column, value).select(*RECORD_COLUMNS)


def filter_flow_unit_year(spark: SparkSession, folder: str, equalities: dict | None = None) -> DataFrame:
    """Trade rows matching several exact equalities (default: Export, Number of items, 2010)."""
    eq = equalities or {"flow": "Export", "quantity_name": "Number of items", "year": 2010}
    return where_all(_records(spark, folder), eq).select("country_or_area", "comm_code", "trade_usd", "quantity")


def listed_unit_values(spark: SparkSession, folder: str, units: tuple[str, ...] = LISTED_UNITS,
                       default: int = 0) -> DataFrame:
    """Every trade row with its value kept when its unit is listed, else ``default``."""
    tx = _records(spark, folder)
    listed = value_if_listed("quantity_name", units, "trade_usd", default).cast("decimal(20,2)")
    return tx.select("country_or_area", "year", "quantity_name", "trade_usd", listed.alias("listed_value"))


def unit_value_per_commodity_year(spark: SparkSession, folder: str) -> DataFrame:
    """Unit value per commodity code, unit type and year: total value over total quantity.

    The standard price measure of trade statistics. Only rows with both a
    value and a positive quantity count, units are never mixed, and
    ``No Quantity`` rows (which carry no quantity) drop out by themselves.
    """
    rows = _records(spark, folder).where(F.col("trade_usd").isNotNull() & (F.col("quantity") > 0))
    sums = rows.groupBy("comm_code", "quantity_name", "year").agg(
        F.sum("trade_usd").cast(TOTAL).alias("trade_usd"), F.sum("quantity").cast(TOTAL).alias("quantity"),
        F.count(F.lit(1)).alias("n_transactions"))
    unit_value = F.col("trade_usd").cast("double") / F.col("quantity").cast("double")
    return sums.withColumn("unit_value_usd", unit_value)


# ---------------------------------------------------------------- rankings

def top3_commodities_by_value_per_country(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Per country spelling, the ``k`` commodity codes with the largest summed trade value."""
    sums = sum_by(_records(spark, folder), ["country_or_area", "comm_code"], "trade_usd", "total_trade_usd")
    top = top_per_group(sums, ["country_or_area"],
                        [F.col("total_trade_usd").desc_nulls_last(), F.col("comm_code").asc()], k)
    return top.select("country_or_area", "rank", "comm_code",
                      F.col("total_trade_usd").cast(TOTAL).alias("total_trade_usd"))


def top10_exporters_per_year(spark: SparkSession, folder: str, k: int = 10, flow: str = "Export") -> DataFrame:
    """Per year, the ``k`` countries with the largest export value."""
    sums = (where_equals(_records(spark, folder), "flow", flow)
            .groupBy("year", "country_or_area").agg(_nonnull_sum("trade_usd").alias("export_usd")))
    top = top_per_group(sums, ["year"], [F.col("export_usd").desc(), F.col("country_or_area").asc()], k)
    return top.select("year", "rank", "country_or_area", "export_usd")


def top5_commodities_by_count_per_year(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per year, the ``k`` most frequently traded commodity codes by row count."""
    counts = count_by(_records(spark, folder), ["year", "comm_code"])
    top = top_per_group(counts, ["year"], [F.col("n_transactions").desc(), F.col("comm_code").asc()], k)
    return top.select("year", "rank", "comm_code", "n_transactions")


# ---------------------------------------------------------------- balances, shares, growth

def trade_balance_per_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Exports, imports and their balance per country spelling and year."""
    rows = _records(spark, folder).where(F.col("flow").isin("Export", "Import"))

    def flow_sum(flow: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("flow") == flow, F.col("trade_usd"))), F.lit(0)).cast(TOTAL)

    sums = rows.groupBy("country_or_area", "year").agg(
        flow_sum("Export").alias("export_usd"), flow_sum("Import").alias("import_usd"))
    return sums.withColumn("balance_usd", F.col("export_usd") - F.col("import_usd"))


def category_share_of_exports(spark: SparkSession, folder: str, flow: str = "Export") -> DataFrame:
    """Each category's share of a country's total export value over all years.

    The window runs over the aggregated (country, category) rows, whose
    number per country is bounded by the fixed category list.
    """
    sums = (where_equals(_records(spark, folder), "flow", flow)
            .groupBy("country_or_area", "category").agg(_nonnull_sum("trade_usd").alias("export_usd")))
    country_total = F.sum("export_usd").over(Window.partitionBy("country_or_area"))
    share = F.when(country_total != 0, F.col("export_usd").cast("double") / country_total.cast("double"))
    return sums.select("country_or_area", "category", "export_usd", share.alias("share"))


def yearly_value_growth_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year growth of each country's total trade value.

    The previous total is the same country's total for exactly year - 1,
    taken with ``lag`` over the per-country yearly totals (a few dozen rows
    per country), and kept only when that row is the preceding year.
    """
    totals = (_records(spark, folder).groupBy("country_or_area", "year")
              .agg(F.sum("trade_usd").cast(TOTAL).alias("total_usd")))
    w = Window.partitionBy("country_or_area").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("total_usd").over(w))
    with_prev = totals.withColumn("prev_total_usd", prev.cast(TOTAL))
    growth = F.when(F.col("prev_total_usd") != 0,
                    F.col("total_usd").cast("double") / F.col("prev_total_usd").cast("double") - 1)
    return with_prev.select("country_or_area", "year", "total_usd", "prev_total_usd", growth.alias("growth"))


def brazil_share_of_exports_per_year(spark: SparkSession, folder: str,
                                     country: str = DEFAULT_COUNTRY, flow: str = "Export") -> DataFrame:
    """One country's share of all export value, per year."""
    sums = (where_equals(_records(spark, folder), "flow", flow).groupBy("year").agg(
        F.sum("trade_usd").cast(TOTAL).alias("world_export_usd"),
        F.coalesce(F.sum(F.when(F.col("country_or_area") == country, F.col("trade_usd"))),
                   F.lit(0)).cast(TOTAL).alias("brazil_export_usd")))
    share = F.when(F.col("world_export_usd") != 0,
                   F.col("brazil_export_usd").cast("double") / F.col("world_export_usd").cast("double"))
    return sums.withColumn("share", share)


# ---------------------------------------------------------------- sketches

def approx_distinct_commodities_per_country_year(spark: SparkSession, folder: str,
                                                 lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct commodity codes per country spelling and year.

    Each group keeps an HLL sketch of fixed size (mergeable across partial
    aggregates), exact while a group's codes are few.
    """
    return _records(spark, folder).groupBy("country_or_area", "year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("comm_code", lg_k)).alias("approx_commodities"))


def approx_median_value_per_year(spark: SparkSession, folder: str,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median trade value per year, an actual value within 1/accuracy of the middle rank."""
    return _records(spark, folder).groupBy("year").agg(
        F.percentile_approx("trade_usd", 0.5, accuracy).cast("double").alias("approx_median_usd"))


def approx_value_deciles_per_flow(spark: SparkSession, folder: str,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated trade-value deciles (0.1 to 0.9) per flow, non-decreasing."""
    fractions = [round(0.1 * i, 1) for i in range(1, 10)]
    return _records(spark, folder).groupBy("flow").agg(
        F.percentile_approx("trade_usd", fractions, accuracy).cast("array<double>").alias("deciles"))


# ---------------------------------------------------------------- the results, stated in SQL

AVG_VALUE_BY_COUNTRY_YEAR_SQL = """
SELECT country_or_area, year,
       CAST(sum(trade_usd) AS DOUBLE) / nullif(count(trade_usd), 0) AS avg_trade_usd
FROM trade_records GROUP BY country_or_area, year
"""

MEAN_STATE_BY_YEAR_FLOW_SQL = """
SELECT year, flow, count(trade_usd) AS n, sum(trade_usd) AS total
FROM trade_records GROUP BY year, flow
"""

MERGE_MEAN_STATES_SQL = """
WITH states AS (
    SELECT year, flow, n, total
    FROM (SELECT DISTINCT batch_id, year, flow, n, total FROM value_summaries) stored
    UNION ALL
    SELECT year, flow, count(trade_usd) AS n, sum(trade_usd) AS total
    FROM trade_records GROUP BY year, flow HAVING count(trade_usd) > 0
)
SELECT year, flow, sum(n) AS n, sum(total) AS total,
       CAST(sum(total) AS DOUBLE) / nullif(sum(n), 0) AS avg_trade_usd
FROM states GROUP BY year, flow
"""

MAX_VALUE_BY_COUNTRY_FLOOR_SQL = """
SELECT country_or_area, greatest(coalesce(max(trade_usd), 0), 0) AS max_trade_usd
FROM trade_records GROUP BY country_or_area
"""

SUM_QUANTITY_BY_COMMODITY_UNIT_SQL = """
SELECT comm_code, quantity_name, sum(quantity) AS total_quantity
FROM trade_records GROUP BY comm_code, quantity_name
"""

VALUE_PER_CATEGORY_YEAR_SQL = """
SELECT category, year, sum(trade_usd) AS total_trade_usd FROM trade_records GROUP BY category, year
"""

COUNT_BY_CATEGORY_FLOW_SQL = """
SELECT category, flow, count(*) AS n_transactions FROM trade_records GROUP BY category, flow
"""

DISTINCT_COMMODITIES_PER_COUNTRY_YEAR_SQL = """
SELECT country_or_area, year, count(DISTINCT comm_code) AS n_commodities
FROM trade_records GROUP BY country_or_area, year
"""

YEARS_IN_TEXT_ORDER_SQL = """
SELECT year, n_transactions,
       CAST(row_number() OVER (ORDER BY CAST(year AS VARCHAR)) AS INTEGER) AS position
FROM (SELECT year, count(*) AS n_transactions FROM trade_records GROUP BY year) counts
"""

RECORDS_FOR_COUNTRY_SQL = """
SELECT * FROM trade_records WHERE country_or_area = 'Curaçao'
"""

FILTER_FLOW_UNIT_YEAR_SQL = """
SELECT country_or_area, comm_code, trade_usd, quantity FROM trade_records
WHERE flow = 'Export' AND quantity_name = 'Number of items' AND year = 2010
"""

LISTED_UNIT_VALUES_SQL = """
SELECT country_or_area, year, quantity_name, trade_usd,
       CASE WHEN quantity_name IN ('Number of items', 'No Quantity', 'Weight in kilograms')
            THEN trade_usd ELSE 0 END AS listed_value
FROM trade_records
"""

UNIT_VALUE_PER_COMMODITY_YEAR_SQL = """
SELECT comm_code, quantity_name, year, sum(trade_usd) AS trade_usd, sum(quantity) AS quantity,
       count(*) AS n_transactions, CAST(sum(trade_usd) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) AS unit_value_usd
FROM trade_records WHERE trade_usd IS NOT NULL AND quantity > 0
GROUP BY comm_code, quantity_name, year
"""

TOP3_COMMODITIES_BY_VALUE_PER_COUNTRY_SQL = """
SELECT country_or_area, rank, comm_code, total_trade_usd
FROM (SELECT country_or_area, comm_code, total_trade_usd,
             CAST(row_number() OVER (PARTITION BY country_or_area
                                     ORDER BY total_trade_usd DESC NULLS LAST, comm_code) AS INTEGER) AS rank
      FROM (SELECT country_or_area, comm_code, sum(trade_usd) AS total_trade_usd
            FROM trade_records GROUP BY country_or_area, comm_code) sums) ranked
WHERE rank <= 3
"""

TOP10_EXPORTERS_PER_YEAR_SQL = """
SELECT year, rank, country_or_area, export_usd
FROM (SELECT year, country_or_area, export_usd,
             CAST(row_number() OVER (PARTITION BY year ORDER BY export_usd DESC, country_or_area)
                  AS INTEGER) AS rank
      FROM (SELECT year, country_or_area, coalesce(sum(trade_usd), 0) AS export_usd
            FROM trade_records WHERE flow = 'Export' GROUP BY year, country_or_area) sums) ranked
WHERE rank <= 10
"""

TOP5_COMMODITIES_BY_COUNT_PER_YEAR_SQL = """
SELECT year, rank, comm_code, n_transactions
FROM (SELECT year, comm_code, n_transactions,
             CAST(row_number() OVER (PARTITION BY year ORDER BY n_transactions DESC, comm_code)
                  AS INTEGER) AS rank
      FROM (SELECT year, comm_code, count(*) AS n_transactions
            FROM trade_records GROUP BY year, comm_code) counts) ranked
WHERE rank <= 5
"""

TRADE_BALANCE_PER_COUNTRY_YEAR_SQL = """
SELECT country_or_area, year, export_usd, import_usd, export_usd - import_usd AS balance_usd
FROM (SELECT country_or_area, year,
             coalesce(sum(CASE WHEN flow = 'Export' THEN trade_usd END), 0) AS export_usd,
             coalesce(sum(CASE WHEN flow = 'Import' THEN trade_usd END), 0) AS import_usd
      FROM trade_records WHERE flow IN ('Export', 'Import') GROUP BY country_or_area, year) sums
"""

CATEGORY_SHARE_OF_EXPORTS_SQL = """
SELECT country_or_area, category, export_usd,
       CASE WHEN sum(export_usd) OVER (PARTITION BY country_or_area) <> 0
            THEN CAST(export_usd AS DOUBLE)
                 / CAST(sum(export_usd) OVER (PARTITION BY country_or_area) AS DOUBLE) END AS share
FROM (SELECT country_or_area, category, coalesce(sum(trade_usd), 0) AS export_usd
      FROM trade_records WHERE flow = 'Export' GROUP BY country_or_area, category) sums
"""

YEARLY_VALUE_GROWTH_PER_COUNTRY_SQL = """
WITH totals AS (
    SELECT country_or_area, year, sum(trade_usd) AS total_usd
    FROM trade_records GROUP BY country_or_area, year
)
SELECT t.country_or_area, t.year, t.total_usd, p.total_usd AS prev_total_usd,
       CASE WHEN p.total_usd <> 0
            THEN CAST(t.total_usd AS DOUBLE) / CAST(p.total_usd AS DOUBLE) - 1 END AS growth
FROM totals t LEFT JOIN totals p
  ON p.country_or_area = t.country_or_area AND p.year = t.year - 1
"""

BRAZIL_SHARE_OF_EXPORTS_PER_YEAR_SQL = """
SELECT year, world_export_usd, brazil_export_usd,
       CASE WHEN world_export_usd <> 0
            THEN CAST(brazil_export_usd AS DOUBLE) / CAST(world_export_usd AS DOUBLE) END AS share
FROM (SELECT year, sum(trade_usd) AS world_export_usd,
             coalesce(sum(CASE WHEN country_or_area = 'Brazil' THEN trade_usd END), 0) AS brazil_export_usd
      FROM trade_records WHERE flow = 'Export' GROUP BY year) sums
"""
