"""What countries export lastingly and competitively, and what that says about them and about commodities.

A country specialises in a commodity code if the code's share of its exports
is at least the code's share of all exports. Country spellings that differ only
in case, outer white space or Unicode form are one country here.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.text import fold_name
from tradelens.operators.filters import where_equals
from tradelens.operators.ranking import top_per_group
from tradelens.sources.tables import read_table


def _exports(records: DataFrame) -> DataFrame:
    return where_equals(records, "flow", "Export").where("trade_usd > 0")


def export_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Every unbroken run of years in which a country spelling exported a commodity code.

    ``ongoing`` runs reach the latest year of any record. Rows are summed per
    year first, so a window holds one row for each year.
    """
    records = read_table(spark, folder, "trade_records")
    keys = ("country_or_area", "comm_code")
    years = _exports(records).groupBy(*keys, "year").agg(F.sum("trade_usd").alias("usd"))
    run = F.col("year") - F.row_number().over(Window.partitionBy(*keys).orderBy("year"))
    latest = records.agg(F.max("year")).scalar()
    return (years.withColumn("run", run).groupBy(*keys, "run")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count(F.lit(1)).cast("int").alias("n_years"),
                 F.sum("usd").cast("decimal(30,2)").alias("total_usd"))
            .drop("run").withColumn("ongoing", F.col("last_year") == latest))


def specialities(exports: DataFrame, *period: str) -> DataFrame:
    """(country, comm_code) pairs in which the country specialises, within each ``period`` (a column such as year) or overall.

    Shares are compared exactly, as products of whole cents.
    """
    cents = F.sum("usd").cast("decimal(19,0)")
    sums = (exports.groupBy("country_or_area", "comm_code", *period).agg((F.sum("trade_usd") * 100).alias("usd"))
            .groupBy(fold_name("country_or_area").alias("country"), "comm_code", *period).agg(cents.alias("usd")))
    totals = sums.groupBy(*period).agg(cents.alias("of_all"))
    joined = (sums.join(sums.groupBy("country", *period).agg(cents.alias("of_country")), ["country", *period])
              .join(sums.groupBy("comm_code", *period).agg(cents.alias("of_code")), ["comm_code", *period]))
    joined = joined.join(totals, list(period)) if period else joined.withColumn("of_all", totals.scalar())
    return joined.where("usd * of_all >= of_code * of_country").select("country", "comm_code", *period)


def related_commodities(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per classified commodity code, the ``k`` codes that most often are specialities of the same countries.

    ``proximity`` is the number of countries that specialise in both, over the
    larger of the codes' own numbers. Codes meet through countries, so the work
    follows the size of the nomenclature, not the number of records.
    """
    codes = read_table(spark, folder, "commodity_codes").select("comm_code")
    special = specialities(_exports(read_table(spark, folder, "trade_records")).join(codes, "comm_code", "left_semi"))
    counts = special.groupBy("comm_code").agg(F.count(F.lit(1)).alias("n"))
    held = special.join(counts, "comm_code")
    a, b = (held.select("country", F.struct("comm_code", "n").alias(x)) for x in "ab")
    both = (a.join(b, "country").where("a.comm_code < b.comm_code").groupBy("a", "b")
            .agg(F.count(F.lit(1)).alias("shared")).withColumn("proximity", F.col("shared") / F.greatest("a.n", "b.n")))
    pairs = both.select("proximity", F.explode(F.array(*(F.struct(F.col(f"{x}.comm_code").alias("comm_code"), F.col(f"{y}.comm_code").alias("related_code"))
                                                         for x, y in ("ab", "ba")))).alias("pair")).select("pair.*", "proximity")
    return top_per_group(pairs, ["comm_code"], [F.desc("proximity"), "related_code"], k).select("comm_code", "rank", "related_code", "proximity")


def fitness(special: pd.DataFrame, rounds: int) -> pd.DataFrame:
    """Country fitness from one year's specialities: many codes count, and codes that few weak countries manage count most."""
    country, countries = pd.factorize(special["country"], sort=True)
    code, codes = pd.factorize(special["comm_code"])
    fit, complexity = np.ones(len(countries)), np.ones(len(codes))
    with np.errstate(divide="ignore"):  # a fitness may vanish; its codes then have complexity 0
        for _ in range(rounds):
            fit, complexity = np.bincount(country, complexity[code]), 1 / np.bincount(code, 1 / fit[country])
            fit, complexity = fit / fit.mean(), complexity / complexity.mean()
    return pd.DataFrame({"country": countries, "year": special["year"].iloc[0], "n_specialities": np.bincount(country), "fitness": fit})


def country_fitness_per_year(spark: SparkSession, folder: str, rounds: int = 20) -> DataFrame:
    """Fitness of each country per year, and its number of specialities.

    A task holds one year's pairs of country and speciality; their number is
    bounded by the nomenclature, whatever the number of records.
    """
    special = specialities(_exports(read_table(spark, folder, "trade_records")), "year")
    return special.groupBy("year").applyInPandas(lambda pairs: fitness(pairs, rounds), "country string, year int, n_specialities long, fitness double")


EXPORT_SPELLS_SQL = """
WITH y AS (SELECT country_or_area, comm_code, year, sum(trade_usd) AS usd FROM trade_records
           WHERE flow = 'Export' AND trade_usd > 0 GROUP BY ALL),
r AS (SELECT *, year - row_number() OVER (PARTITION BY country_or_area, comm_code ORDER BY year) AS run FROM y)
SELECT country_or_area, comm_code, min(year) AS first_year, max(year) AS last_year, count(*)::INTEGER AS n_years,
       sum(usd)::DECIMAL(30,2) AS total_usd, max(year) = (SELECT max(year) FROM trade_records) AS ongoing
FROM r GROUP BY country_or_area, comm_code, run
"""

RELATED_COMMODITIES_SQL = """
WITH s AS (SELECT trim(lower(nfc_normalize(country_or_area))) AS country, comm_code, (sum(trade_usd) * 100)::HUGEINT AS usd
           FROM trade_records WHERE flow = 'Export' AND trade_usd > 0 AND comm_code IN (SELECT comm_code FROM commodity_codes) GROUP BY ALL),
t AS (SELECT *, (sum(usd) OVER (PARTITION BY country))::HUGEINT AS c, (sum(usd) OVER (PARTITION BY comm_code))::HUGEINT AS k,
             (sum(usd) OVER ())::HUGEINT AS a FROM s),
special AS (SELECT country, comm_code, count(*) OVER (PARTITION BY comm_code) AS n FROM t WHERE usd * a >= k * c),
pairs AS (SELECT x.comm_code, y.comm_code AS related_code, count(*) / greatest(x.n, y.n)::DOUBLE AS proximity
          FROM special x JOIN special y ON x.country = y.country AND x.comm_code <> y.comm_code
          GROUP BY x.comm_code, y.comm_code, x.n, y.n)
SELECT comm_code, (row_number() OVER (PARTITION BY comm_code ORDER BY proximity DESC, related_code))::INTEGER AS rank, related_code, proximity
FROM pairs QUALIFY rank <= 5
"""
