"""Usual prices of commodities: filling missing quantities, and setting aside doubtful rows.

A row's price is its trade value for one unit of quantity, where both are above 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.medians import median_by
from tradelens.session import new_scratch_path
from tradelens.sources.tables import read_table

ITEM = ("comm_code", "quantity_name")
PRICE = "CASE WHEN trade_usd > 0 AND quantity > 0 THEN double(trade_usd) / double(quantity) END"


def fill_quantities(records: DataFrame) -> DataFrame:
    """The records with ``filled_quantity`` and its ``origin``: reported, estimated or missing.

    A missing quantity is the trade value over the median price of the same
    commodity and unit type in that year, or in all years if that year has no
    price. Only rows without a quantity are joined with the prices.
    """
    spark = records.sparkSession
    priced = records.select(*ITEM, "year", F.expr(PRICE).alias("price"))
    of_year = median_by(priced, [*ITEM, "year"], "price", new_scratch_path(spark, "yearly-prices")).select(*ITEM, "year", F.col("median").alias("of_year"))
    of_all = median_by(priced, ITEM, "price", new_scratch_path(spark, "prices")).select(*ITEM, F.col("median").alias("of_all"))
    reported = records.where("quantity IS NOT NULL").select("*", F.col("quantity").cast("double").alias("filled_quantity"), F.lit("reported").alias("origin"))
    estimate = F.when(F.col("trade_usd") > 0, F.col("trade_usd").cast("double") / F.coalesce("of_year", "of_all"))
    rest = (records.where("quantity IS NULL").join(of_year, [*ITEM, "year"], "left").join(of_all, list(ITEM), "left")
            .withColumn("filled_quantity", estimate)
            .select(*records.columns, "filled_quantity", F.when(F.col("filled_quantity").isNull(), "missing").otherwise("estimated").alias("origin")))
    return reported.union(rest)


def fill_missing_quantities(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Write a folder's trade records with filled quantities as a table and return it; an existing table is refused."""
    table_path = table_path or new_scratch_path(spark, "filled-quantities")
    filled = fill_quantities(read_table(spark, folder, "trade_records"))
    filled.write.parquet(table_path)
    return spark.read.schema(filled.schema).parquet(table_path)


def with_usual_price(records: DataFrame, min_rows: int = 10, max_deviations: float = 5) -> DataFrame:
    """The records with ``price``, ``usual_price`` and whether the price ``is_outlier``.

    Prices are compared by their logarithms within a commodity and unit type:
    an outlier is further from their median than ``max_deviations`` times the
    median distance, in a group of at least ``min_rows`` prices.
    """
    spark = records.sparkSession
    priced = records.withColumn("price", F.expr(PRICE))
    logs = priced.select(*ITEM, F.ln("price").alias("x"))
    middle = median_by(logs, ITEM, "x", new_scratch_path(spark, "log-prices")).withColumnRenamed("median", "m")
    spread = median_by(logs.join(middle, list(ITEM)).select(*ITEM, F.abs(F.col("x") - F.col("m")).alias("distance")), ITEM, "distance",
                       new_scratch_path(spark, "log-distances")).select(*ITEM, F.col("median").alias("d"))
    far = (F.col("n") >= min_rows) & (F.col("d") > 0) & (F.abs(F.ln("price") - F.col("m")) > max_deviations * F.col("d"))
    return (priced.join(middle.join(spread, list(ITEM)), list(ITEM), "left")
            .select(*records.columns, "price", F.exp("m").alias("usual_price"), F.coalesce(far, F.lit(False)).alias("is_outlier")))


def flag_price_outliers(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Split a folder's trade records into rows with doubtful prices and all others; return the doubtful ones.

    One pass writes both, as the partitions ``is_outlier=true`` and
    ``is_outlier=false`` of ``table_path``, each readable as a table of its own.
    """
    table_path = table_path or new_scratch_path(spark, "price-outliers")
    flagged = with_usual_price(read_table(spark, folder, "trade_records"))
    flagged.write.partitionBy("is_outlier").parquet(table_path)
    return spark.read.schema(flagged.schema).parquet(table_path).where("is_outlier").drop("is_outlier")


FILL_MISSING_QUANTITIES_SQL = """
WITH p AS (SELECT comm_code, quantity_name, year, trade_usd::DOUBLE / quantity::DOUBLE AS price
           FROM trade_records WHERE trade_usd > 0 AND quantity > 0),
y AS (SELECT comm_code, quantity_name, year, median(price) AS usual FROM p GROUP BY ALL),
a AS (SELECT comm_code, quantity_name, median(price) AS usual FROM p GROUP BY ALL),
f AS (SELECT r.*, CASE WHEN r.quantity IS NOT NULL THEN r.quantity::DOUBLE
                       WHEN r.trade_usd > 0 THEN r.trade_usd::DOUBLE / coalesce(y.usual, a.usual) END AS filled_quantity
      FROM trade_records r LEFT JOIN y USING (comm_code, quantity_name, year) LEFT JOIN a USING (comm_code, quantity_name))
SELECT country_or_area, year, comm_code, commodity, flow, trade_usd, weight_kg, quantity_name, quantity, category, loaded_at, filled_quantity,
       CASE WHEN quantity IS NOT NULL THEN 'reported' WHEN filled_quantity IS NULL THEN 'missing' ELSE 'estimated' END AS origin
FROM f
"""

FLAG_PRICE_OUTLIERS_SQL = """
WITH p AS (SELECT *, trade_usd::DOUBLE / quantity::DOUBLE AS price FROM trade_records WHERE trade_usd > 0 AND quantity > 0),
m AS (SELECT comm_code, quantity_name, count(*) AS n, median(ln(price)) AS m FROM p GROUP BY ALL),
d AS (SELECT comm_code, quantity_name, median(abs(ln(price) - m)) AS d FROM p JOIN m USING (comm_code, quantity_name) GROUP BY ALL)
SELECT country_or_area, year, comm_code, commodity, flow, trade_usd, weight_kg, quantity_name, quantity, category, loaded_at,
       price, exp(m) AS usual_price
FROM p JOIN m USING (comm_code, quantity_name) JOIN d USING (comm_code, quantity_name)
WHERE n >= 10 AND d > 0 AND abs(ln(price) - m) > 5 * d
"""
