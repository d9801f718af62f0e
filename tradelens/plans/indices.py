"""Trade indices: what countries specialise in, and how their export prices move."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.operators.filters import where_equals
from tradelens.sources.tables import read_table

TOTAL = "decimal(30,2)"


def comparative_advantage_per_country_year(spark: SparkSession, folder: str, flow: str = "Export") -> DataFrame:
    """Revealed comparative advantage (Balassa index) per country spelling, year and commodity code.

    A code's share of the country's exports over its share of all exports that
    year; null if one of the totals is 0. Totals are summed from the grouped
    rows and joined back, so no task holds a whole year.
    """
    sums = (where_equals(read_table(spark, folder, "trade_records"), "flow", flow).where("trade_usd IS NOT NULL")
            .groupBy("country_or_area", "year", "comm_code").agg(F.sum("trade_usd").cast(TOTAL).alias("export_usd")))

    def total(name: str, *keys: str) -> DataFrame:
        return sums.groupBy(*keys).agg(F.sum("export_usd").cast("double").alias(name))

    joined = (sums.join(total("of_country", "country_or_area", "year"), ["country_or_area", "year"])
              .join(total("of_code", "year", "comm_code"), ["year", "comm_code"]).join(total("of_all", "year"), "year"))
    some = (F.col("of_country") != 0) & (F.col("of_code") != 0) & (F.col("of_all") != 0)
    share = F.col("export_usd").cast("double") / F.col("of_country")
    return joined.select("country_or_area", "year", "comm_code", "export_usd",
                         F.when(some, share / (F.col("of_code") / F.col("of_all"))).alias("advantage"))


def export_price_index_per_country_year(spark: SparkSession, folder: str, flow: str = "Export") -> DataFrame:
    """Laspeyres, Paasche and Fisher price indices of each country's exports against the year before.

    Compares the unit values of items (a commodity code in one unit type) that
    the country exported in both years; rows need a positive value and quantity.
    """
    items = (where_equals(read_table(spark, folder, "trade_records"), "flow", flow).where("trade_usd > 0 AND quantity > 0")
             .groupBy("country_or_area", "comm_code", "quantity_name", "year")
             .agg(F.sum("trade_usd").cast("double").alias("v"), F.sum("quantity").cast("double").alias("q")))
    # One row per year in each window.
    by_year = Window.partitionBy("country_or_area", "comm_code", "quantity_name").orderBy("year")
    shared = (items.withColumn("last", F.lag(F.struct("year", "v", "q")).over(by_year)).where("last.year = year - 1"))
    return (shared.groupBy("country_or_area", "year")
            .agg(F.count("*").alias("n_items"),
                 (F.sum(F.expr("v / q * last.q")) / F.sum("last.v")).alias("laspeyres"),
                 (F.sum("v") / F.sum(F.expr("last.v / last.q * q"))).alias("paasche"))
            .withColumn("fisher", F.sqrt(F.col("laspeyres") * F.col("paasche"))))


COMPARATIVE_ADVANTAGE_PER_COUNTRY_YEAR_SQL = """
WITH s AS (SELECT country_or_area, year, comm_code, sum(trade_usd) AS usd FROM trade_records
           WHERE flow = 'Export' AND trade_usd IS NOT NULL GROUP BY ALL),
t AS (SELECT *, sum(usd) OVER (PARTITION BY country_or_area, year) AS c, sum(usd) OVER (PARTITION BY year, comm_code) AS k,
             sum(usd) OVER (PARTITION BY year) AS a FROM s)
SELECT country_or_area, year, comm_code, usd::DECIMAL(30,2) AS export_usd,
       CASE WHEN c <> 0 AND k <> 0 AND a <> 0 THEN (usd::DOUBLE / c::DOUBLE) / (k::DOUBLE / a::DOUBLE) END AS advantage
FROM t
"""

EXPORT_PRICE_INDEX_PER_COUNTRY_YEAR_SQL = """
WITH i AS (SELECT country_or_area, year, comm_code, quantity_name, sum(trade_usd)::DOUBLE AS v, sum(quantity)::DOUBLE AS q
           FROM trade_records WHERE flow = 'Export' AND trade_usd > 0 AND quantity > 0 GROUP BY ALL),
x AS (SELECT n.country_or_area, n.year, count(*) AS n_items, sum(n.v / n.q * o.q) / sum(o.v) AS laspeyres,
             sum(n.v) / sum(o.v / o.q * n.q) AS paasche
      FROM i n JOIN i o ON n.country_or_area = o.country_or_area AND n.comm_code = o.comm_code
                       AND n.quantity_name = o.quantity_name AND o.year = n.year - 1 GROUP BY ALL)
SELECT *, sqrt(laspeyres * paasche) AS fisher FROM x
"""
