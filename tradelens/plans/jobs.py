"""Report jobs: from delivered text files to report files.

Each job reads every line of its input files as text, drops every header
line, parses the rest leniently (unparseable years form a null-year group),
computes its report and writes it as one headerless tab-separated file in
key text order. It refuses an existing output folder, and takes the input
paths, output path and parameters as arguments, defaulting to the usual
questions (Brazil, Export, 2016).

``all_reports`` produces the ten reports from one read of the lines: one
grouping-sets aggregate computes every report's groups in a single scan
and a single shuffle, each report is a slice of that small result, and one
job writes the ten report folders.

Run from the command line::

    python -m tradelens.plans.jobs transactions_per_year IN_PATH OUT_PATH
    python -m tradelens.plans.jobs flow_counts IN_PATH OUT_PATH --year 2015
    python -m tradelens.plans.jobs all_reports IN_PATH OUT_FOLDER
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.aggregates import exact_mean
from tradelens.plans import reports as R
from tradelens.plans.lines import PARSED_LINES_SQL, SPLIT_LINES_SQL
from tradelens.schema import (
    DEFAULT_COUNTRY,
    DEFAULT_FLOW,
    DEFAULT_YEAR,
    FIELD_SEPARATOR,
    LISTED_UNITS,
    TRADE_LAYOUT,
    Field,
)
from tradelens.sources.lines import parse_lines, scan_lines
from tradelens.sources.report_sink import report_lines, write_report


@dataclass(frozen=True)
class Job:
    """A report over typed rows, its key columns, the fields it reads and how its values are written."""

    report: Callable[..., DataFrame]
    keys: tuple[str, ...]
    fields: tuple[str, ...]
    render: Callable[[DataFrame], DataFrame] = lambda df: df


def _float_text(column: str) -> Callable[[DataFrame], DataFrame]:
    """Write a mean as 32-bit float text, e.g. 1.4265937E7."""
    return lambda df: df.withColumn(column, F.col(column).cast("float"))


JOBS: dict[str, Job] = {
    "brazil_transaction_count": Job(R.country_count, ("country_or_area",), ("country_or_area",)),
    "transactions_per_year": Job(R.count_per_year, ("year",), ("year",)),
    "flow_counts": Job(R.flow_counts, ("flow",), ("year", "flow")),
    "average_value_per_year": Job(R.avg_value_per_year, ("year",), ("year", "trade_usd"), _float_text("avg_trade_usd")),
    "brazil_exports_per_year": Job(R.export_counts, ("year",), ("country_or_area", "year", "flow")),
    "max_value_per_unit": Job(R.max_value_per_unit, ("quantity_name",), ("year", "trade_usd", "quantity_name")),
    "top_commodity_per_flow": Job(R.top_commodity_per_flow, ("flow",), ("year", "commodity", "flow", "quantity")),
    "brazil_export_avg_price": Job(R.avg_export_price, ("quantity_name", "year", "category"),
                                   ("country_or_area", "year", "flow", "trade_usd", "quantity_name", "category"),
                                   _float_text("avg_trade_usd")),
    "priciest_commodity_per_unit_year": Job(R.priciest_commodity, ("quantity_name", "year"),
                                            ("year", "commodity", "trade_usd", "quantity_name")),
    "transactions_per_flow_year": Job(R.count_per_flow_year, ("flow", "year"), ("year", "flow")),
}


def run_job(spark: SparkSession, name: str, input_paths: str | Sequence[str], output_path: str,
            strict: bool = False, layout: Sequence[Field] = TRADE_LAYOUT, sep: str = FIELD_SEPARATOR,
            **params) -> DataFrame:
    """Run report job ``name`` on text files and write its report file; return the report.

    ``layout`` and ``sep`` say where the fields stand. With ``strict`` the job
    fails on any absent or malformed field that it reads; otherwise those are
    null. The report (one row per key) is cached before writing, so returning
    it does not rescan the input; the caller may ``unpersist`` it.
    """
    job = JOBS[name]
    used = [field for field in layout if field.name in job.fields]
    report = job.report(parse_lines(scan_lines(spark, input_paths), strict=strict, layout=used, sep=sep), **params).cache()
    write_report(job.render(report), output_path, list(job.keys))
    return report


def brazil_transaction_count_job(spark, input_paths, output_path, country: str = DEFAULT_COUNTRY):
    """Lines of one country (field 0, exact); no line at all when none match."""
    return run_job(spark, "brazil_transaction_count", input_paths, output_path, country=country)


def transactions_per_year_job(spark, input_paths, output_path):
    """Lines per parsed year, plus one null-year line for blank or unparseable years."""
    return run_job(spark, "transactions_per_year", input_paths, output_path)


def flow_counts_job(spark, input_paths, output_path, year: int = DEFAULT_YEAR):
    """One year's lines per flow."""
    return run_job(spark, "flow_counts", input_paths, output_path, year=year)


def average_value_per_year_job(spark, input_paths, output_path):
    """Mean trade value per parsed year, written as 32-bit float text."""
    return run_job(spark, "average_value_per_year", input_paths, output_path)


def brazil_exports_per_year_job(spark, input_paths, output_path, country: str = DEFAULT_COUNTRY,
                                flow: str = DEFAULT_FLOW):
    """One country's lines in one flow per parsed year."""
    return run_job(spark, "brazil_exports_per_year", input_paths, output_path, country=country, flow=flow)


def max_value_per_unit_job(spark, input_paths, output_path, year: int = DEFAULT_YEAR):
    """One year's largest listed-unit value per unit type, floored at 0."""
    return run_job(spark, "max_value_per_unit", input_paths, output_path, year=year)


# ---------------------------------------------------------------- all ten reports, one scan

@dataclass(frozen=True)
class ReportSlice:
    """One report's share of the grouping-sets aggregate."""

    grouping: tuple[str, ...]
    keys: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]


def _slices(year: int) -> dict[str, ReportSlice]:
    def mean(df: DataFrame) -> Column:
        return exact_mean(F.col("total"), F.col("n_value")).alias("avg_trade_usd")

    def counts(*keys: str) -> Callable[[DataFrame], DataFrame]:
        return lambda df: df.select(*keys, "n_transactions")

    return {
        "country_count": ReportSlice(("is_country",), ("country_or_area",), lambda df: df.where("is_country")
                                     .select(F.col("the_country").alias("country_or_area"), "n_transactions")),
        "count_per_year": ReportSlice(("year",), ("year",), counts("year")),
        "flow_counts": ReportSlice(("flow", "year"), ("flow",), lambda df: df.where(F.col("year") == year)
                                   .select("flow", "n_transactions")),
        "top_commodity_per_flow": ReportSlice(("is_year", "flow", "commodity"), ("flow",), lambda df:
                                              R.best_commodity_by_sum(df.where("is_year").select(
                                                  "flow", "commodity", F.col("quantity_total")
                                                  .alias("total_quantity")))),
        "avg_value_per_year": ReportSlice(("year",), ("year",), lambda df: df.select("year", mean(df))),
        "export_counts": ReportSlice(("is_pair", "year"), ("year",), lambda df: df.where("is_pair")
                                     .select("year", "n_transactions")),
        "avg_export_price": ReportSlice(("is_pair", "quantity_name", "year", "category"),
                                        ("quantity_name", "year", "category"), lambda df: df.where("is_pair")
                                        .select("quantity_name", "year", "category", mean(df))),
        "max_value_per_unit": ReportSlice(("is_year", "quantity_name"), ("quantity_name",), lambda df:
                                          df.where("is_year").select("quantity_name", F.greatest(
                                              F.col("max_listed"), F.lit(0)).cast("double")
                                              .alias("max_trade_usd"))),
        "priciest_commodity": ReportSlice(("quantity_name", "year", "commodity"), ("quantity_name", "year"),
                                          lambda df: R.best_commodity_by_max(df.select(
                                              "quantity_name", "year", "commodity",
                                              F.col("max_value").alias("max_trade_usd")))),
        "count_per_flow_year": ReportSlice(("flow", "year"), ("flow", "year"), counts("flow", "year")),
    }


def all_report_groups(tx: DataFrame, country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW,
                      year: int = DEFAULT_YEAR, units: tuple[str, ...] = LISTED_UNITS) -> DataFrame:
    """Every report's groups from one grouping-sets aggregate over the typed rows.

    Rows are first aggregated by all that the reports tell apart, so the
    expansion to the grouping sets copies groups, not records. All aggregates
    are count, sum and max, so they stay hash-based. ``__set`` names the
    grouping set of a row.
    """
    finest = tx.groupBy((F.col("country_or_area") == country).alias("is_country"), "year", "flow", "commodity",
                        "quantity_name", "category").agg(
        F.count(F.lit(1)).alias("n"), F.count("trade_usd").alias("n_usd"), F.sum("trade_usd").alias("usd"),
        F.sum("quantity").alias("amount"), F.max("trade_usd").alias("max_usd"))
    flagged = finest.select(
        "*", (F.col("year") == year).alias("is_year"),
        (F.col("is_country") & (F.col("flow") == flow)).alias("is_pair"),
        F.when(F.col("quantity_name").isin(list(units)), F.col("max_usd")).alias("listed"),
    )
    slices = _slices(year)
    sets = list(dict.fromkeys(s.grouping for s in slices.values()))
    columns = list(dict.fromkeys(c for g in sets for c in g))
    grouped = flagged.groupingSets([[F.col(c) for c in g] for g in sets], *columns).agg(
        F.sum("n").alias("n_transactions"),
        F.sum("n_usd").alias("n_value"),
        F.sum("usd").alias("total"),
        F.sum("amount").alias("quantity_total"),
        F.max("listed").alias("max_listed"),
        F.max("max_usd").alias("max_value"),
        F.grouping_id(*columns).alias("__gid"),
    )
    set_name = None
    for g in sets:
        gid = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in g)
        label = ",".join(g)
        set_name = (F.when(F.col("__gid") == gid, label) if set_name is None
                    else set_name.when(F.col("__gid") == gid, label))
    return grouped.withColumn("__set", set_name).withColumn("the_country", F.lit(country))


def all_reports(spark: SparkSession, input_paths: str | Sequence[str], output_root: str,
                country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW, year: int = DEFAULT_YEAR,
                units: tuple[str, ...] = LISTED_UNITS, strict: bool = False, sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Write the ten reports from one read of the lines, one report folder each.

    With ``strict`` any absent or malformed field fails the job.

    The lines are scanned once into the grouping-sets aggregate, whose
    result (one row per report group) is cached while the ten reports are
    sliced from it. All ten are written by one
    job: rows are routed by report name into folders ``report=<name>``, one
    ordered file per folder. Returns the written lines read back:
    ``report``, ``line``.
    """
    groups = all_report_groups(parse_lines(scan_lines(spark, input_paths), strict=strict, sep=sep), country, flow, year, units)
    groups = groups.cache()
    try:
        rendered = None
        for name, piece in _slices(year).items():
            report = piece.build(groups.where(F.col("__set") == ",".join(piece.grouping)))
            if name == "avg_value_per_year":
                report = _float_text("avg_trade_usd")(report)
            lines = report_lines(report, list(piece.keys)).withColumn("report", F.lit(name))
            rendered = lines if rendered is None else rendered.unionByName(lines)
        (rendered.repartition("report").sortWithinPartitions("report", "__order", "line")
         .select("report", "line").write.partitionBy("report").text(output_root))
    finally:
        groups.unpersist()
    schema = "line string, report string"
    written = spark.read.schema(schema).option("lineSep", "\n").text(output_root).select("report", "line")
    missing = set(_slices(year)) - {r["report"] for r in written.select("report").distinct().collect()}
    for name in missing:  # a report without rows is an empty file
        spark.createDataFrame([], "line string").write.mode("append").text(f"{output_root}/report={name}")
    return written


def report_from_groups(groups: DataFrame, name: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One report's rows out of ``all_report_groups``' result."""
    piece = _slices(year)[name]
    return piece.build(groups.where(F.col("__set") == ",".join(piece.grouping)))


# ---------------------------------------------------------------- the results, stated in SQL

def _parsed(select: str) -> str:
    return PARSED_LINES_SQL + select


JOB_BRAZIL_TRANSACTION_COUNT_SQL = SPLIT_LINES_SQL + """
SELECT parts[1] AS country_or_area, count(*) AS n_transactions
FROM split_lines WHERE parts[1] = 'Brazil' GROUP BY parts[1]
"""

JOB_TRANSACTIONS_PER_YEAR_SQL = _parsed("""
SELECT year, count(*) AS n_transactions FROM parsed_lines GROUP BY year
""")

JOB_FLOW_COUNTS_2016_SQL = _parsed("""
SELECT flow, count(*) AS n_transactions FROM parsed_lines WHERE year = 2016 GROUP BY flow
""")

JOB_AVERAGE_VALUE_PER_YEAR_SQL = _parsed("""
SELECT year, CAST(sum(trade_usd) AS DOUBLE) / nullif(count(trade_usd), 0) AS avg_trade_usd
FROM parsed_lines GROUP BY year
""")

JOB_BRAZIL_EXPORTS_PER_YEAR_SQL = _parsed("""
SELECT year, count(*) AS n_transactions FROM parsed_lines
WHERE country_or_area = 'Brazil' AND flow = 'Export' GROUP BY year
""")

JOB_MAX_VALUE_PER_UNIT_2016_SQL = _parsed("""
SELECT quantity_name,
       CAST(max(CASE WHEN quantity_name IN ('Number of items', 'No Quantity', 'Weight in kilograms')
                      AND trade_usd > 0 THEN trade_usd ELSE 0 END) AS DOUBLE) AS max_trade_usd
FROM parsed_lines WHERE year = 2016 GROUP BY quantity_name
""")

JOB_TRANSACTIONS_PER_FLOW_YEAR_SQL = _parsed("""
SELECT flow, year, count(*) AS n_transactions FROM parsed_lines GROUP BY flow, year
""")

JOB_BRAZIL_EXPORT_AVG_PRICE_SQL = _parsed("""
SELECT quantity_name, year, category, CAST(sum(trade_usd) AS DOUBLE) / nullif(count(trade_usd), 0) AS avg_trade_usd
FROM parsed_lines WHERE country_or_area = 'Brazil' AND flow = 'Export' GROUP BY quantity_name, year, category
""")

JOB_PRICIEST_COMMODITY_PER_UNIT_YEAR_SQL = _parsed("""
SELECT quantity_name, year, commodity, CAST(trade_usd AS DOUBLE) AS max_trade_usd
FROM parsed_lines WHERE trade_usd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY quantity_name, year ORDER BY trade_usd DESC, commodity NULLS LAST) = 1
""")

JOB_TOP_COMMODITY_PER_FLOW_2016_SQL = _parsed("""
SELECT flow, commodity, CAST(total AS DOUBLE) AS total_quantity
FROM (SELECT flow, commodity, sum(quantity) AS total FROM parsed_lines
      WHERE year = 2016 AND quantity IS NOT NULL GROUP BY flow, commodity) sums
QUALIFY row_number() OVER (PARTITION BY flow ORDER BY total DESC, commodity NULLS LAST) = 1
""")

# The lines of every delivered file, as a scan of the files reads them back.
READ_TEXT_LINES_SQL = """
SELECT file_name,
       CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS value
FROM trade_lines
"""


# ---------------------------------------------------------------- command line

def main(argv: Sequence[str] | None = None) -> None:
    from tradelens.session import build_session

    parser = argparse.ArgumentParser(description="Run a trade report job on delimited text files.")
    parser.add_argument("job", choices=[*JOBS, "all_reports"])
    parser.add_argument("input", nargs="+", help="input files or folders, then the output path")
    parser.add_argument("--country", default=DEFAULT_COUNTRY)
    parser.add_argument("--flow", default=DEFAULT_FLOW)
    parser.add_argument("--year", type=int, default=DEFAULT_YEAR)
    parser.add_argument("--strict", action="store_true", help="fail on absent or malformed fields that the job reads")
    parser.add_argument("--sep", default=FIELD_SEPARATOR)
    args = parser.parse_args(argv)
    *inputs, output = args.input
    spark = build_session(app_name=f"tradelens-{args.job}")
    if args.job == "all_reports":
        all_reports(spark, inputs, output, args.country, args.flow, args.year, strict=args.strict, sep=args.sep)
        return
    params = {"brazil_transaction_count": {"country": args.country},
              "flow_counts": {"year": args.year},
              "brazil_exports_per_year": {"country": args.country, "flow": args.flow},
              "brazil_export_avg_price": {"country": args.country, "flow": args.flow},
              "top_commodity_per_flow": {"year": args.year},
              "max_value_per_unit": {"year": args.year}}.get(args.job, {})
    run_job(spark, args.job, inputs, output, strict=args.strict, sep=args.sep, **params)


if __name__ == "__main__":
    main()
