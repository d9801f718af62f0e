"""Data-quality checks on the typed trade table and the stored summaries.

They find what the reports would silently absorb: country names spelled
several ways, commodity codes missing from the classification or labelled
differently, nulls per column, exact duplicate rows and summary batches
delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.text import fold_name
from tradelens.operators.aggregates import count_by
from tradelens.session import new_scratch_path
from tradelens.sources.tables import read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trade_records")


def name_variants(tx: DataFrame, column: str = "country_or_area") -> DataFrame:
    """Spellings of a name that fold to the same form, with their row counts.

    Rows are first counted per exact spelling (a partial aggregate), so the
    Python fold runs once per distinct spelling, never per record. Folded
    forms with a single spelling give no rows.
    """
    spellings = count_by(tx, [column]).withColumn("folded_name", fold_name(F.col(column)))
    n_spellings = F.count(F.lit(1)).over(Window.partitionBy("folded_name"))
    return (spellings.withColumn("__n", n_spellings).where(F.col("__n") >= 2)
            .select("folded_name", column, "n_transactions"))


def country_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Country names spelled several ways, differing only in case, outer spaces or Unicode form."""
    return name_variants(_records(spark, folder))


def unknown_codes(tx: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows per commodity code that the classification does not list.

    The classification is a fixed-size dimension; once its size is checked
    it is broadcast, so the anti-join streams the trade rows without a
    shuffle and skewed codes cannot pile up in one task.
    """
    listed = codes.select("comm_code")
    return count_by(tx.join(listed, "comm_code", "left_anti"), ["comm_code"])


def unknown_commodity_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Trade rows per commodity code missing from the classification."""
    return unknown_codes(_records(spark, folder), read_table(spark, folder, "commodity_codes"))


def label_mismatches(tx: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows whose commodity text differs from the classification's label of their code.

    A null commodity differs; codes missing from the classification give no rows.
    """
    labels = codes.select("comm_code", F.col("commodity").alias("expected_commodity"))
    joined = tx.select("comm_code", "commodity").join(labels, "comm_code", "inner")
    differing = joined.where(~F.col("commodity").eqNullSafe(F.col("expected_commodity")))
    return count_by(differing, ["comm_code", "commodity", "expected_commodity"])


def commodity_label_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Trade rows whose commodity text differs from the classification, per code and text."""
    return label_mismatches(_records(spark, folder), read_table(spark, folder, "commodity_codes"))


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column: one scan with one counter per column, then one row per column."""
    counts = df.agg(F.count(F.lit(1)).alias("n_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return (counts.unpivot(["n_rows"], df.columns, "column_name", "n_null")
            .select("column_name", "n_null", "n_rows"))


def column_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column of the typed trade table."""
    return null_counts(_records(spark, folder))


def duplicate_groups(df: DataFrame, name: str = "n_copies") -> DataFrame:
    """Distinct rows occurring more than once (nulls equal to nulls), with their copy counts.

    Rows are first counted by a hash. Only those whose hash occurs again are
    grouped by all their columns, so tasks need not hold or send the others.
    The repeated hashes are stored: their size then tells Spark whether to broadcast them.
    """
    hashed = df.withColumn("__hash", F.xxhash64(*df.columns))
    again = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1").select("__hash")
    path = new_scratch_path(df.sparkSession, "repeated-hashes")
    again.write.parquet(path)
    again = df.sparkSession.read.schema(again.schema).parquet(path)
    return (hashed.join(again, "__hash", "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) > 1))


def duplicate_record_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Trade rows that occur more than once, with their number of copies."""
    return duplicate_groups(_records(spark, folder))


def dedup_counts_per_year(tx: DataFrame) -> DataFrame:
    """Distinct rows per year and the number of repeats removed.

    The repeats of each year come from the rows that occur more than once;
    all its other rows are distinct.
    """
    repeats = duplicate_groups(tx, "__copies").select("year", F.lit(0).cast("long").alias("__rows"), (F.col("__copies") - 1).alias("__repeats"))
    rows = count_by(tx, ["year"], "__rows").withColumn("__repeats", F.lit(0).cast("long"))
    return rows.unionByName(repeats).groupBy("year").agg(
        (F.sum("__rows") - F.sum("__repeats")).alias("n_transactions"), F.sum("__repeats").alias("n_repeats"))


def dedup_transactions_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Trade rows per year after removing exact duplicates, and the repeats removed."""
    return dedup_counts_per_year(_records(spark, folder))


def redelivered_batches(summaries: DataFrame) -> DataFrame:
    """Summary batches holding some (batch, year, flow) state on more than one row."""
    per_batch = summaries.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("year", "flow").alias("n_distinct"))
    return per_batch.where(F.col("n_rows") > F.col("n_distinct"))


def redelivered_summary_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Stored mean-state batches delivered more than once."""
    return redelivered_batches(read_table(spark, folder, "value_summaries"))


# ---------------------------------------------------------------- the results, stated in SQL

COUNTRY_NAME_VARIANTS_SQL = """
WITH spellings AS (
    SELECT country_or_area, count(*) AS n_transactions,
           trim(lower(nfc_normalize(country_or_area))) AS folded_name
    FROM trade_records GROUP BY country_or_area
)
SELECT folded_name, country_or_area, n_transactions FROM spellings
WHERE folded_name IN (SELECT folded_name FROM spellings GROUP BY folded_name HAVING count(*) >= 2)
"""

UNKNOWN_COMMODITY_CODES_SQL = """
SELECT comm_code, count(*) AS n_transactions FROM trade_records
WHERE comm_code NOT IN (SELECT comm_code FROM commodity_codes) GROUP BY comm_code
"""

COMMODITY_LABEL_MISMATCH_SQL = """
SELECT t.comm_code, t.commodity, c.commodity AS expected_commodity, count(*) AS n_transactions
FROM trade_records t JOIN commodity_codes c ON t.comm_code = c.comm_code
WHERE t.commodity IS DISTINCT FROM c.commodity
GROUP BY t.comm_code, t.commodity, c.commodity
"""

COLUMN_NULL_COUNTS_SQL = """
SELECT column_name, n_null, n_rows FROM (
    SELECT count(*) AS n_rows,
           count(*) FILTER (WHERE country_or_area IS NULL) AS country_or_area,
           count(*) FILTER (WHERE year IS NULL) AS year,
           count(*) FILTER (WHERE comm_code IS NULL) AS comm_code,
           count(*) FILTER (WHERE commodity IS NULL) AS commodity,
           count(*) FILTER (WHERE flow IS NULL) AS flow,
           count(*) FILTER (WHERE trade_usd IS NULL) AS trade_usd,
           count(*) FILTER (WHERE weight_kg IS NULL) AS weight_kg,
           count(*) FILTER (WHERE quantity_name IS NULL) AS quantity_name,
           count(*) FILTER (WHERE quantity IS NULL) AS quantity,
           count(*) FILTER (WHERE category IS NULL) AS category,
           count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at
    FROM trade_records
) UNPIVOT (n_null FOR column_name IN (country_or_area, year, comm_code, commodity, flow, trade_usd,
                                       weight_kg, quantity_name, quantity, category, loaded_at))
"""

DUPLICATE_RECORD_GROUPS_SQL = """
SELECT *, count(*) AS n_copies FROM trade_records GROUP BY ALL HAVING count(*) > 1
"""

DEDUP_TRANSACTIONS_PER_YEAR_SQL = """
SELECT year, count(*) AS n_transactions, sum(copies) - count(*) AS n_repeats
FROM (SELECT year, count(*) AS copies FROM trade_records
      GROUP BY country_or_area, year, comm_code, commodity, flow, trade_usd, weight_kg,
               quantity_name, quantity, category, loaded_at) distinct_rows
GROUP BY year
"""

REDELIVERED_SUMMARY_BATCHES_SQL = """
SELECT batch_id, count(*) AS n_rows, count(DISTINCT (year, flow)) AS n_distinct
FROM value_summaries GROUP BY batch_id HAVING count(*) > count(DISTINCT (year, flow))
"""
