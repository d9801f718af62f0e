"""Loading raw trade lines into stored tables.

* ``load_lines`` writes the typed table, partitioned by year, keeping each
  row's source file and line.
* ``load_new_files`` loads newly delivered files exactly once across runs:
  rows carry the id of the run that wrote them and become visible only when
  that run is recorded in the load log, so a run stopped half-way leaves
  nothing visible and its files are simply loaded again by the next run.
* ``upsert_file_states`` keeps per-file mean states; reading takes each file's
  latest run, so reprocessing a file replaces its states.
* ``write_tab_report`` writes a report file and reads its lines back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tradelens.plans.lines import PARSED_LINES_SQL
from tradelens.plans.reports import count_per_year
from tradelens.schema import TRADE_COLUMNS
from tradelens.session import new_scratch_path
from tradelens.sources.lines import drop_header, parse_lines, quarantine_reason
from tradelens.sources.report_sink import read_report_lines, write_report
from tradelens.sources.tables import read_table

LINE_KEYS = ("line_id", "file_name", "line_no")
TABLE_COLUMNS = LINE_KEYS + TRADE_COLUMNS
LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, value string"


def typed_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the non-header lines, keeping the line's id, file and number."""
    return parse_lines(lines, keep=list(LINE_KEYS)).select(*TABLE_COLUMNS)


def load_lines(lines: DataFrame, table_path: str, mode: str = "errorifexists",
               files_per_year: int | None = None) -> None:
    """Write the typed rows of ``lines`` as a Parquet table partitioned by year.

    Rows are clustered by year before the write, and adaptive execution splits
    large years, so files are few however many tasks read. With ``files_per_year``
    the rows are first clustered by year and a hash bucket of the line id,
    so each year gets at most that many files and a hot year is spread over
    that many writer tasks.
    """
    typed = typed_lines(lines)
    if files_per_year:
        typed = typed.repartition(F.col("year"), F.pmod(F.xxhash64("line_id"), F.lit(files_per_year)))
    else:
        typed = typed.hint("rebalance", "year")
    typed.write.mode(mode).partitionBy("year").parquet(table_path)


def read_loaded_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed table as written by ``load_lines``, in its column order."""
    return _with_int_year(spark.read.parquet(table_path))


def _with_int_year(table: DataFrame) -> DataFrame:
    """The table's columns; a partition column without any value would have no type."""
    return table.withColumn("year", F.col("year").cast("int")).select(*TABLE_COLUMNS)


def load_lines_to_table(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Load a folder's trade lines into a typed, year-partitioned table and return it.

    Without ``table_path`` the table goes to a fresh folder under the
    session's shared checkpoint folder.
    """
    table_path = table_path or new_scratch_path(spark, "trade-table")
    load_lines(read_table(spark, folder, "trade_lines"), table_path)
    return read_loaded_table(spark, table_path)


# ---------------------------------------------------------------- loading with a quarantine

QUARANTINE_COLUMNS = ("line_id", "file_name", "line_no", "value", "reason")


def load_with_quarantine(lines: DataFrame, table_path: str, quarantine_path: str,
                         mode: str = "errorifexists") -> None:
    """Load fully parseable lines into the typed table and set the rest aside.

    Every non-header line lands in exactly one place: the year-partitioned
    table when it parses completely, else the quarantine table with the
    first reason it fails (blank, short, extra_fields, bad_year,
    bad_trade_usd, bad_number).
    """
    reasoned = drop_header(lines).withColumn("reason", quarantine_reason("value"))
    load_lines(reasoned.where(F.col("reason").isNull()).drop("reason"), table_path, mode)
    reasoned.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).write.mode(mode).parquet(quarantine_path)


def quarantine_bad_lines(spark: SparkSession, folder: str, base_path: str | None = None) -> DataFrame:
    """Load a folder's lines with a quarantine beside the table; return the quarantined lines."""
    base = base_path or new_scratch_path(spark, "quarantined-load")
    load_with_quarantine(read_table(spark, folder, "trade_lines"), f"{base}/table", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine").select(*QUARANTINE_COLUMNS)


# ---------------------------------------------------------------- incremental, file-once loading

LOG_COLUMNS = ("file_name", "load_run", "loaded_at")


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table, or None if the path is missing or empty. Any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def loaded_files(spark: SparkSession, log_path: str) -> DataFrame:
    """Files recorded in the load log, each with the first run that committed it."""
    log = read_or_none(spark, log_path)
    if log is None:
        return spark.createDataFrame([], "file_name string, load_run string, loaded_at timestamp")
    return log.groupBy("file_name").agg(F.min(F.struct("loaded_at", "load_run")).alias("first")).select(
        "file_name", "first.load_run", "first.loaded_at")


def load_new_files(spark: SparkSession, lines: DataFrame, manifest: DataFrame, table_path: str,
                   log_path: str, received_before=None) -> int:
    """Load the files that no earlier run loaded; return how many were loaded.

    A file is new once it has lines, whether the manifest lists it or not
    (optionally only if received before a cut-off; the manifest's time counts,
    else that of the lines). Typed rows are appended with this run's id, then
    the run's files are appended to the log. A run that stops before its log
    entry is invisible to ``read_incremental_table``, and its files stay "new"
    for the next run; a run with nothing new writes nothing.
    """
    arrived = F.min("received_at") if "received_at" in lines.columns else F.lit(None).cast("timestamp")
    listed = manifest.groupBy("file_name").agg(F.min("received_at").alias("listed_at"))
    candidates = lines.groupBy("file_name").agg(arrived.alias("arrived_at")).join(listed, "file_name", "left")
    if received_before is not None:
        candidates = candidates.where(F.coalesce("listed_at", "arrived_at") < F.lit(received_before))
    new_files = candidates.join(loaded_files(spark, log_path), "file_name", "left_anti").select("file_name").cache()
    try:
        n_new = new_files.count()
        if n_new == 0:
            return 0
        run_id = uuid.uuid4().hex
        wanted = lines.join(new_files, "file_name", "left_semi")
        (typed_lines(wanted).withColumn("load_run", F.lit(run_id)).hint("rebalance", "year")
         .write.mode("append").partitionBy("year").parquet(table_path))
        log_run(new_files, run_id, log_path)
        return n_new
    finally:
        new_files.unpersist()


def log_run(files: DataFrame, run_id: str, log_path: str) -> None:
    """Record that a run is complete for these files; only then do its rows count.

    Only the finished rows, one for each file, meet in the task that writes them.
    """
    (files.select("file_name", F.lit(run_id).alias("load_run"), F.current_timestamp().alias("loaded_at"))
     .repartition(1).write.mode("append").parquet(log_path))


def latest_runs(spark: SparkSession, log_path: str) -> DataFrame:
    """(file_name, load_run): the last complete run of each file."""
    return spark.read.parquet(log_path).groupBy("file_name").agg(
        F.max(F.struct("loaded_at", "load_run")).alias("last")).select("file_name", "last.load_run")


def read_incremental_table(spark: SparkSession, table_path: str, log_path: str) -> DataFrame:
    """Rows of committed runs only: each loaded file once, also if runs stopped half-way or overlapped."""
    table = read_or_none(spark, table_path)
    if table is None:
        return typed_lines(spark.createDataFrame([], LINES_SCHEMA))
    return _with_int_year(table.join(loaded_files(spark, log_path), ["file_name", "load_run"], "left_semi"))


def incremental_load_new_files(spark: SparkSession, folder: str, table_path: str | None = None,
                               log_path: str | None = None) -> DataFrame:
    """Load every not-yet-loaded file of a folder, then return the loaded table.

    Without paths, a fresh table and log go under the shared checkpoint folder.
    """
    base = new_scratch_path(spark, "incremental-load")
    table_path = table_path or f"{base}/table"
    log_path = log_path or f"{base}/load_log"
    load_new_files(spark, read_table(spark, folder, "trade_lines"), read_table(spark, folder, "trade_files"),
                   table_path, log_path)
    return read_incremental_table(spark, table_path, log_path)


# ---------------------------------------------------------------- per-file mean states

def file_mean_states(lines: DataFrame) -> DataFrame:
    """Mean states (count, exact total of trade value) per file, year and flow.

    Only lines with a parsed trade value count; null years and flows are
    groups of their own.
    """
    typed = parse_lines(lines, keep=["file_name"]).where(F.col("trade_usd").isNotNull())
    return typed.groupBy("file_name", "year", "flow").agg(
        F.count(F.lit(1)).alias("n"), F.sum("trade_usd").cast("decimal(30,2)").alias("total"))


def upsert_file_states(lines: DataFrame, state_path: str) -> None:
    """Store the mean states of every file in ``lines``, in place of any stored before.

    States are appended with a run id, and the run's files are then logged. A
    reprocessed file without any parsed value thus loses its old states.
    """
    run_id = uuid.uuid4().hex
    file_mean_states(lines).withColumn("load_run", F.lit(run_id)).write.mode("append").parquet(f"{state_path}/states")
    log_run(lines.select("file_name").distinct(), run_id, f"{state_path}/log")


def read_file_states(spark: SparkSession, state_path: str) -> DataFrame:
    """The states that each file's latest complete run computed."""
    return (spark.read.parquet(f"{state_path}/states").join(latest_runs(spark, f"{state_path}/log"), ["file_name", "load_run"], "left_semi")
            .select("file_name", "year", "flow", "n", "total"))


def upsert_file_mean_states(spark: SparkSession, folder: str, state_path: str | None = None) -> DataFrame:
    """Compute per-file mean states from a folder's lines, upsert them, and return the stored table."""
    state_path = state_path or new_scratch_path(spark, "file-states")
    upsert_file_states(read_table(spark, folder, "trade_lines"), state_path)
    return read_file_states(spark, state_path)


# ---------------------------------------------------------------- report file round trip

def write_tab_report(spark: SparkSession, folder: str, report_path: str | None = None) -> DataFrame:
    """Write the per-year counts as a tab-separated report file, then read its lines back."""
    report_path = report_path or new_scratch_path(spark, "year-report")
    write_report(count_per_year(read_table(spark, folder, "trade_records")), report_path, ["year"])
    return read_report_lines(spark, report_path)


# ---------------------------------------------------------------- the results, stated in SQL

LOAD_LINES_TO_TABLE_SQL = PARSED_LINES_SQL + ("""
SELECT line_id, file_name, line_no, country_or_area, year, comm_code, commodity, flow, trade_usd,
       weight_kg, quantity_name, quantity, category
FROM parsed_lines
""")

INCREMENTAL_LOAD_NEW_FILES_SQL = LOAD_LINES_TO_TABLE_SQL

UPSERT_FILE_MEAN_STATES_SQL = PARSED_LINES_SQL + ("""
SELECT file_name, year, flow, count(*) AS n, sum(trade_usd) AS total
FROM parsed_lines WHERE trade_usd IS NOT NULL GROUP BY file_name, year, flow
""")

WRITE_TAB_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY CAST(year AS VARCHAR)) AS INTEGER) AS line_no,
       coalesce(CAST(year AS VARCHAR), '') || chr(9) || CAST(n AS VARCHAR) AS line
FROM (SELECT year, count(*) AS n FROM trade_records GROUP BY year) counts
"""
