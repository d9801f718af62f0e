"""The analysis-ready trade table: one spelling per country, official commodity texts, no double loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.text import fold_name
from tradelens.session import new_scratch_path
from tradelens.sources.tables import read_table


def chosen_spellings(records: DataFrame, column: str = "country_or_area") -> DataFrame:
    """(spelling, chosen): for every spelling of a name, the one of its kind with the most rows.

    Spellings are of one kind if they differ only in case, outer white space or
    Unicode form. Ties go to the first in code-point order. Rows are counted per
    spelling first, so a hot country costs no task more than others.
    """
    counted = records.groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("n")).withColumn("kind", fold_name("spelling"))
    best = counted.groupBy("kind").agg(F.min(F.struct((-F.col("n")).alias("n"), "spelling")).alias("best"))
    return counted.join(best, "kind").select("spelling", F.col("best.spelling").alias("chosen"))


def clean_records(records: DataFrame, codes: DataFrame) -> DataFrame:
    """The records with chosen country spellings and official commodity texts, each distinct row once.

    ``known_code`` tells whether ``codes`` has the row's comm_code; rows without
    one keep their commodity text. Cleaning the result again changes nothing.
    """
    official = codes.select("comm_code", F.col("commodity").alias("official"), F.lit(True).alias("known_code"))
    known = F.coalesce("known_code", F.lit(False))
    spelled = records.join(chosen_spellings(records), F.col("country_or_area") == F.col("spelling"), "left")
    return (spelled.join(official, "comm_code", "left")
            .withColumns({"country_or_area": F.col("chosen"), "commodity": F.when(known, F.col("official")).otherwise(F.col("commodity")),
                          "known_code": known})
            .select(*records.columns, "known_code").distinct())


def clean_trade_table(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Clean a folder's trade records, write them as a table partitioned by year and return it.

    An existing table is refused. Without ``table_path`` the table goes to a
    fresh folder under the session's shared checkpoint folder.
    """
    table_path = table_path or new_scratch_path(spark, "clean-trade-table")
    records = read_table(spark, folder, "trade_records")
    cleaned = clean_records(records, read_table(spark, folder, "commodity_codes"))
    cleaned.hint("rebalance", "year").write.partitionBy("year").parquet(table_path)
    return spark.read.schema(cleaned.schema).parquet(table_path).select(*cleaned.columns)


CLEAN_TRADE_TABLE_SQL = """
WITH spellings AS (
    SELECT country_or_area AS spelling, trim(lower(nfc_normalize(country_or_area))) AS kind, count(*) AS n
    FROM trade_records GROUP BY country_or_area
), chosen AS (
    SELECT spelling, first_value(spelling) OVER (PARTITION BY kind ORDER BY n DESC, spelling) AS country_or_area
    FROM spellings
)
SELECT DISTINCT s.country_or_area, r.year, r.comm_code,
       CASE WHEN c.comm_code IS NULL THEN r.commodity ELSE c.commodity END AS commodity,
       r.flow, r.trade_usd, r.weight_kg, r.quantity_name, r.quantity, r.category, r.loaded_at,
       c.comm_code IS NOT NULL AS known_code
FROM trade_records r JOIN chosen s ON r.country_or_area = s.spelling
LEFT JOIN commodity_codes c ON r.comm_code = c.comm_code
"""
