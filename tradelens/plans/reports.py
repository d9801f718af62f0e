"""The ten trade reports: counts, means, maxima and best commodities.

They answer the questions asked of the trade data: transactions of one
country, per year, per flow in one year, per flow and year; the mean value
per year; one country's exports per year and their mean price per unit
type, year and category; the largest value per unit type, and the
commodity with the highest-valued row or the largest summed quantity.

All are filters and grouped aggregates over built-in expressions; the two
"best commodity" reports are one grouped aggregate each (see
``best_per_group``), so none of them sorts or gathers a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.aggregates import avg_by, count_by, max_by_key, sum_by
from tradelens.operators.filters import value_if_listed, where_all, where_equals
from tradelens.operators.ranking import best_per_group
from tradelens.schema import DEFAULT_COUNTRY, DEFAULT_FLOW, DEFAULT_YEAR, LISTED_UNITS
from tradelens.sources.tables import read_table


# ---------------------------------------------------------------- reports over a typed frame

def country_count(tx: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Rows of one country, matched exactly; no row at all when none match."""
    return count_by(where_equals(tx, "country_or_area", country), ["country_or_area"])


def count_per_year(tx: DataFrame) -> DataFrame:
    """Rows per year, repeats counted."""
    return count_by(tx, ["year"])


def flow_counts(tx: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One year's rows per flow; ``Re-Export`` and ``Re-Import`` are flows of their own."""
    return count_by(where_equals(tx, "year", year), ["flow"])


def top_commodity_per_flow(tx: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per flow, the commodity with the largest summed quantity in one year.

    Quantities are added across unit types as they stand; rows without a
    quantity are left out. A null commodity is its own group and loses every
    tie; otherwise ties go to the commodity first in code-point order.
    """
    rows = where_equals(tx, "year", year).where(F.col("quantity").isNotNull())
    return best_commodity_by_sum(sum_by(rows, ["flow", "commodity"], "quantity", "total_quantity"))


def best_commodity_by_sum(sums: DataFrame) -> DataFrame:
    """Pick each flow's commodity from per-(flow, commodity) quantity sums."""
    rows = sums.where(F.col("total_quantity").isNotNull())
    best = best_per_group(rows, ["flow"], "total_quantity", "commodity")
    return best.select("flow", "commodity", F.col("total_quantity").cast("double").alias("total_quantity"))


def avg_value_per_year(tx: DataFrame) -> DataFrame:
    """Mean trade value per year: exact sum over count, as double."""
    return avg_by(tx, ["year"], "trade_usd", "avg_trade_usd")


def export_counts(tx: DataFrame, country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW) -> DataFrame:
    """One country's rows in one flow, per year."""
    return count_by(where_all(tx, {"country_or_area": country, "flow": flow}), ["year"])


def avg_export_price(tx: DataFrame, country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW) -> DataFrame:
    """One country's mean price in one flow per unit type, year and category.

    The price is the row's trade value, never divided by its quantity.
    """
    rows = where_all(tx, {"country_or_area": country, "flow": flow})
    return avg_by(rows, ["quantity_name", "year", "category"], "trade_usd", "avg_trade_usd")


def max_value_per_unit(tx: DataFrame, year: int = DEFAULT_YEAR,
                       units: tuple[str, ...] = LISTED_UNITS) -> DataFrame:
    """One year's largest trade value per unit type, floored at 0, for listed units only.

    A row counts with its value when its unit is listed; other units report
    0, as do nulls and negative values.
    """
    rows = where_equals(tx, "year", year)
    listed = value_if_listed("quantity_name", units, F.col("trade_usd"))
    best = max_by_key(rows, ["quantity_name"], listed, "max_trade_usd", floor=0)
    return best.select("quantity_name", F.col("max_trade_usd").cast("double").alias("max_trade_usd"))


def priciest_commodity(tx: DataFrame) -> DataFrame:
    """The commodity on the highest-valued row of each unit type and year.

    No unit list applies and a negative maximum stays negative. Ties go to
    the commodity first in code-point order, a null commodity last.
    """
    return best_commodity_by_max(tx.groupBy("quantity_name", "year", "commodity")
                                 .agg(F.max("trade_usd").alias("max_trade_usd")))


def best_commodity_by_max(maxima: DataFrame) -> DataFrame:
    """Pick each (unit, year)'s commodity from per-commodity maxima.

    Taking the maximum per (unit, year, commodity) first is a hash aggregate
    that collapses the records map-side, so the ordered pick that follows
    only sorts one row per commodity, not every record.
    """
    rows = maxima.where(F.col("max_trade_usd").isNotNull())
    best = best_per_group(rows, ["quantity_name", "year"], "max_trade_usd", "commodity")
    return best.select("quantity_name", "year", "commodity",
                       F.col("max_trade_usd").cast("double").alias("max_trade_usd"))


def count_per_flow_year(tx: DataFrame) -> DataFrame:
    """Rows per flow and year."""
    return count_by(tx, ["flow", "year"])


def count_per_country(tx: DataFrame) -> DataFrame:
    """Rows per country spelling; spellings differing in case or spaces stay apart."""
    return count_by(tx, ["country_or_area"])


# ---------------------------------------------------------------- the same over a data folder

def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trade_records")


def brazil_transaction_count(spark: SparkSession, folder: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Trade rows of one country (default Brazil) in the stored table."""
    return country_count(_records(spark, folder), country)


def transactions_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Trade rows per year in the stored table."""
    return count_per_year(_records(spark, folder))


def flow_counts_2016(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One year's (default 2016) trade rows per flow in the stored table."""
    return flow_counts(_records(spark, folder), year)


def top_commodity_per_flow_2016(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per flow, the commodity with the largest summed quantity in one year (default 2016)."""
    return top_commodity_per_flow(_records(spark, folder), year)


def average_value_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean trade value per year in the stored table."""
    return avg_value_per_year(_records(spark, folder))


def brazil_exports_per_year(spark: SparkSession, folder: str, country: str = DEFAULT_COUNTRY,
                            flow: str = DEFAULT_FLOW) -> DataFrame:
    """One country's rows in one flow (default Brazil, Export) per year."""
    return export_counts(_records(spark, folder), country, flow)


def brazil_export_avg_price(spark: SparkSession, folder: str, country: str = DEFAULT_COUNTRY,
                            flow: str = DEFAULT_FLOW) -> DataFrame:
    """Mean export price of one country per unit type, year and category."""
    return avg_export_price(_records(spark, folder), country, flow)


def max_value_per_unit_2016(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Largest listed-unit trade value per unit type in one year, floored at 0."""
    return max_value_per_unit(_records(spark, folder), year)


def priciest_commodity_per_unit_year(spark: SparkSession, folder: str) -> DataFrame:
    """The commodity on the highest-valued row of each unit type and year."""
    return priciest_commodity(_records(spark, folder))


def transactions_per_flow_year(spark: SparkSession, folder: str) -> DataFrame:
    """Trade rows per flow and year in the stored table."""
    return count_per_flow_year(_records(spark, folder))


def transactions_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Trade rows per country spelling in the stored table."""
    return count_per_country(_records(spark, folder))


# ---------------------------------------------------------------- the results, stated in SQL

BRAZIL_TRANSACTION_COUNT_SQL = """
SELECT country_or_area, count(*) AS n_transactions
FROM trade_records WHERE country_or_area = 'Brazil' GROUP BY country_or_area
"""

TRANSACTIONS_PER_YEAR_SQL = """
SELECT year, count(*) AS n_transactions FROM trade_records GROUP BY year
"""

FLOW_COUNTS_2016_SQL = """
SELECT flow, count(*) AS n_transactions FROM trade_records WHERE year = 2016 GROUP BY flow
"""

TOP_COMMODITY_PER_FLOW_2016_SQL = """
SELECT flow, commodity, CAST(total AS DOUBLE) AS total_quantity
FROM (SELECT *, row_number() OVER (PARTITION BY flow
                                   ORDER BY total DESC, commodity ASC NULLS LAST) AS rn
      FROM (SELECT flow, commodity, sum(quantity) AS total FROM trade_records
            WHERE year = 2016 AND quantity IS NOT NULL GROUP BY flow, commodity) sums) ranked
WHERE rn = 1
"""

AVERAGE_VALUE_PER_YEAR_SQL = """
SELECT year, CAST(sum(trade_usd) AS DOUBLE) / nullif(count(trade_usd), 0) AS avg_trade_usd
FROM trade_records GROUP BY year
"""

BRAZIL_EXPORTS_PER_YEAR_SQL = """
SELECT year, count(*) AS n_transactions
FROM trade_records WHERE country_or_area = 'Brazil' AND flow = 'Export' GROUP BY year
"""

BRAZIL_EXPORT_AVG_PRICE_SQL = """
SELECT quantity_name, year, category,
       CAST(sum(trade_usd) AS DOUBLE) / nullif(count(trade_usd), 0) AS avg_trade_usd
FROM trade_records WHERE country_or_area = 'Brazil' AND flow = 'Export'
GROUP BY quantity_name, year, category
"""

MAX_VALUE_PER_UNIT_2016_SQL = """
SELECT quantity_name,
       CAST(max(CASE WHEN quantity_name IN ('Number of items', 'No Quantity', 'Weight in kilograms')
                      AND trade_usd > 0 THEN trade_usd ELSE 0 END) AS DOUBLE) AS max_trade_usd
FROM trade_records WHERE year = 2016 GROUP BY quantity_name
"""

PRICIEST_COMMODITY_PER_UNIT_YEAR_SQL = """
SELECT quantity_name, year, commodity, CAST(trade_usd AS DOUBLE) AS max_trade_usd
FROM (SELECT *, row_number() OVER (PARTITION BY quantity_name, year
                                   ORDER BY trade_usd DESC, commodity ASC NULLS LAST) AS rn
      FROM trade_records WHERE trade_usd IS NOT NULL) ranked
WHERE rn = 1
"""

TRANSACTIONS_PER_FLOW_YEAR_SQL = """
SELECT flow, year, count(*) AS n_transactions FROM trade_records GROUP BY flow, year
"""

TRANSACTIONS_PER_COUNTRY_SQL = """
SELECT country_or_area, count(*) AS n_transactions FROM trade_records GROUP BY country_or_area
"""
