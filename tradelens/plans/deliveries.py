"""A store of delivered trade files that grows, and whose files can be replaced or withdrawn.

A store is a folder with three tables:

* ``rows``: every line of every run, under ``bad=false`` as typed trade rows by
  year, or under ``bad=true`` as the quarantine, with the reason. One write makes both.
* ``changes``: what each run adds to the yearly report and, with a minus sign,
  what the files that it replaces or withdraws had added.
* ``log``: one row for each file of a run, with its line counts.

The log is written last, in one file. Rows and changes count only if the log
names their run, so a run that stops at any point leaves no trace, and its files
are simply taken again. One run at a time may write to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.parsing import is_header
from tradelens.plans.lines import SPLIT_LINES_SQL
from tradelens.plans.loading import LINE_KEYS, LINES_SCHEMA, QUARANTINE_COLUMNS, TABLE_COLUMNS, read_or_none
from tradelens.session import new_scratch_path
from tradelens.sources.lines import classify_lines
from tradelens.sources.tables import read_table

COUNTS = ("n_lines", "n_headers", "n_quarantined", "n_loaded")
LOG_SCHEMA = f"run_no long, load_run string, file_name string, withdrawn boolean, {', '.join(f'{c} long' for c in COUNTS)}"
CHANGES_SCHEMA = "load_run string, file_name string, year int, n long, total decimal(30,2)"


def _log(spark: SparkSession, store: str) -> DataFrame:
    log = read_or_none(spark, f"{store}/log")
    return spark.createDataFrame([], LOG_SCHEMA) if log is None else log


def current_files(spark: SparkSession, store: str) -> DataFrame:
    """The log's last row of every file, withdrawn ones included."""
    log = _log(spark, store)
    last = log.groupBy("file_name").agg(F.max(F.struct("run_no", "load_run", "withdrawn", *COUNTS)).alias("last"))
    return last.select("file_name", "last.*")


def _rows(spark: SparkSession, store: str) -> DataFrame:
    """The stored lines of all runs, also of those that stopped half-way."""
    rows = read_or_none(spark, f"{store}/rows")
    if rows is None:
        rows = (classify_lines(spark.createDataFrame([], LINES_SCHEMA), LINE_KEYS)
                .withColumns({"load_run": F.lit(""), "bad": F.lit(False)}))
    # Partition columns are read as text where their values do not tell the type.
    return rows.withColumns({"year": F.col("year").cast("int"), "bad": F.col("bad").cast("boolean")})


def _changes(spark: SparkSession, store: str) -> DataFrame:
    """What finished runs changed in the yearly report."""
    changes = read_or_none(spark, f"{store}/changes")
    if changes is None:
        return spark.createDataFrame([], CHANGES_SCHEMA)
    return changes.join(_log(spark, store).select("load_run").distinct(), "load_run", "left_semi")


def _store_run(spark: SparkSession, store: str, lines: DataFrame, files: DataFrame, withdrawn: DataFrame) -> None:
    """Store the lines of ``files`` in place of their earlier versions, and take the ``withdrawn`` files out."""
    run = f"run-{uuid.uuid4().hex}"
    run_no = (_log(spark, store).agg(F.max("run_no")).first()[0] or 0) + 1
    bad = F.col("reason").isNotNull()
    (classify_lines(lines.join(files, "file_name", "left_semi"), LINE_KEYS)
     .withColumns({"load_run": F.lit(run), "bad": bad, "value": F.when(bad, F.col("value"))})
     .hint("rebalance", "bad", "year").write.mode("append").partitionBy("load_run", "bad", "year").parquet(f"{store}/rows"))
    written = _rows(spark, store).where(F.col("load_run") == run)

    added = written.where("NOT bad").groupBy("file_name", "year").agg(F.count(F.lit(1)).alias("n"), F.sum("trade_usd").alias("total"))
    touched = files.select("file_name").union(withdrawn.select("file_name"))
    removed = (_changes(spark, store).join(touched, "file_name", "left_semi").groupBy("file_name", "year")
               .agg((-F.sum("n")).alias("n"), (-F.sum("total")).alias("total")).where("n <> 0"))
    (added.union(removed).select(F.lit(run).alias("load_run"), "file_name", "year", "n", F.coalesce("total", F.lit(0)).cast("decimal(30,2)").alias("total"))
     .hint("rebalance").write.mode("append").parquet(f"{store}/changes"))

    quarantined = written.where("bad").groupBy("file_name").agg(F.count(F.lit(1)).alias("n_quarantined"))
    loaded = (files.join(quarantined, "file_name", "left").fillna(0, ["n_quarantined"]).withColumn("withdrawn", F.lit(False))
              .withColumn("n_loaded", F.col("n_lines") - F.col("n_headers") - F.col("n_quarantined")))
    out = withdrawn.select("file_name", F.lit(True).alias("withdrawn"), *(F.lit(0).cast("long").alias(c) for c in COUNTS))
    (loaded.unionByName(out).select(F.lit(run_no).cast("long").alias("run_no"), F.lit(run).alias("load_run"), "file_name", "withdrawn", *COUNTS)
     .repartition(1).write.mode("append").parquet(f"{store}/log"))  # one row for each file


def _counted_files(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(is_header("value")).alias("n_headers"))


def load_deliveries(spark: SparkSession, lines: DataFrame, store: str) -> int:
    """Load every file of ``lines`` that the store's log does not know yet; return how many there were.

    Good lines become typed rows, bad ones go to the quarantine with their
    reason, headers are only counted. Without new files nothing is written.
    """
    new = _counted_files(lines).join(_log(spark, store), "file_name", "left_anti").cache()
    try:
        if n := new.count():
            _store_run(spark, store, lines, new, new.select("file_name").limit(0))
        return n
    finally:
        new.unpersist()


def revise_deliveries(spark: SparkSession, lines: DataFrame, withdrawn: DataFrame, store: str) -> None:
    """Replace or add every file that ``lines`` holds, whole, and take out the ``withdrawn`` files (file_name).

    The yearly report changes by the difference alone; files that are not named
    are not read. The same revision again changes nothing. A file in both is replaced.
    """
    files = _counted_files(lines).cache()
    try:
        _store_run(spark, store, lines, files, withdrawn.select("file_name").distinct().join(files, "file_name", "left_anti"))
    finally:
        files.unpersist()


def _current_rows(spark: SparkSession, store: str, bad: bool) -> DataFrame:
    files = current_files(spark, store).where("NOT withdrawn").select("file_name", "load_run")
    return _rows(spark, store).where(F.col("bad") == bad).join(files, ["file_name", "load_run"], "left_semi")


def read_trade_rows(spark: SparkSession, store: str) -> DataFrame:
    """The typed rows of every file's current version."""
    return _current_rows(spark, store, False).select(*TABLE_COLUMNS)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """The bad lines of every file's current version, with their reasons."""
    return _current_rows(spark, store, True).select(*QUARANTINE_COLUMNS)


def read_yearly_report(spark: SparkSession, store: str) -> DataFrame:
    """Transactions, total and mean trade value per year of the current files, from the stored changes alone."""
    sums = _changes(spark, store).groupBy("year").agg(F.sum("n").alias("n_transactions"), F.sum("total").cast("decimal(30,2)").alias("total_usd"))
    return sums.where("n_transactions > 0").withColumn("avg_trade_usd", F.col("total_usd").cast("double") / F.col("n_transactions"))


def read_load_log(spark: SparkSession, store: str, manifest: DataFrame) -> DataFrame:
    """Release, line counts and status of every file that was loaded or that the manifest lists.

    Status is ``loaded``, ``withdrawn``, or ``waiting`` for a listed file without lines so far.
    """
    joined = current_files(spark, store).join(manifest.select("file_name", "release"), "file_name", "full_outer")
    status = F.when(F.col("withdrawn"), "withdrawn").when(F.col("run_no").isNull(), "waiting").otherwise("loaded")
    return joined.select("file_name", "release", *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS), status.alias("status"))


def load_delivered_folder(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load all files of a folder's trade lines that are new to the store, and return its load log.

    Without ``store`` a fresh one is made under the session's shared checkpoint folder.
    """
    store = store or new_scratch_path(spark, "deliveries")
    load_deliveries(spark, read_table(spark, folder, "trade_lines"), store)
    return read_load_log(spark, store, read_table(spark, folder, "trade_files"))


LINE_FAULTS_SQL = SPLIT_LINES_SQL + r""", judged AS (
    SELECT file_name, value, parts, NOT (len(parts) = 10
        AND regexp_full_match(parts[2], '[+-]?[0-9]+')
        AND regexp_full_match(parts[6], '-?[0-9]+(\.[0-9]{1,2})?')
        AND regexp_full_match(parts[7], '(-?[0-9]+(\.[0-9]{1,2})?)?')
        AND regexp_full_match(parts[9], '(-?[0-9]+(\.[0-9]{1,2})?)?')) AS bad
    FROM split_lines
)
"""

LOAD_LOG_SQL = LINE_FAULTS_SQL + """, delivered AS (
    SELECT file_name, count(*) AS n_lines FROM trade_lines GROUP BY file_name
), checked AS (
    SELECT file_name, count(*) AS n_checked, sum(CASE WHEN bad THEN 1 ELSE 0 END) AS n_bad FROM judged GROUP BY file_name
)
SELECT coalesce(d.file_name, f.file_name) AS file_name, f.release, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_lines, 0) - coalesce(n_checked, 0) AS n_headers, coalesce(n_bad, 0) AS n_quarantined,
       coalesce(n_checked, 0) - coalesce(n_bad, 0) AS n_loaded,
       CASE WHEN n_lines IS NULL THEN 'waiting' ELSE 'loaded' END AS status
FROM delivered d FULL OUTER JOIN trade_files f ON d.file_name = f.file_name
LEFT JOIN checked c ON c.file_name = d.file_name
"""
