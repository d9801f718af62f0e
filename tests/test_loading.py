"""Typed loading, file-once incremental loading, state upserts and the report round trip."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_same_rows, duck_rows
from tradelens.plans import loading as LD
from tradelens.sources.tables import read_table


def test_load_lines_to_table(spark, odd, scratch):
    df = LD.load_lines_to_table(spark, odd, f"{scratch}/table")
    assert_matches_sql(df, LD.LOAD_LINES_TO_TABLE_SQL, odd)


def test_clustered_load_bounds_files_per_year(spark, sf001, scratch):
    import glob
    LD.load_lines(read_table(spark, sf001, "trade_lines"), f"{scratch}/c", files_per_year=2)
    for year_dir in glob.glob(f"{scratch}/c/year=*"):
        assert 1 <= len(glob.glob(f"{year_dir}/*.parquet")) <= 2
    assert_matches_sql(LD.read_loaded_table(spark, f"{scratch}/c"), LD.LOAD_LINES_TO_TABLE_SQL, sf001)


def test_load_refuses_existing_table(spark, sf001, scratch):
    LD.load_lines_to_table(spark, sf001, f"{scratch}/t")
    with pytest.raises(PySparkException):
        LD.load_lines_to_table(spark, sf001, f"{scratch}/t")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_incremental_runs_stops_and_reruns(spark, odd, scratch):
    lines, files = read_table(spark, odd, "trade_lines"), read_table(spark, odd, "trade_files")
    table, log = f"{scratch}/table", f"{scratch}/log"
    arrivals = sorted(r.received_at for r in files.select("received_at").collect())
    expected = duck_rows(LD.INCREMENTAL_LOAD_NEW_FILES_SQL, odd)

    # First run sees only the earliest file.
    assert LD.load_new_files(spark, lines, files, table, log, received_before=arrivals[1]) == 1
    # A run that stopped after writing rows but before its log entry: rows stay invisible.
    stopped = LD.typed_lines(lines).withColumn("load_run", F.lit("stopped-run"))
    stopped.write.mode("append").partitionBy("year").parquet(table)
    first_file = files.orderBy("received_at").first().file_name
    first = LD.read_incremental_table(spark, table, log)
    assert first.count() == sum(1 for r in expected if r[1] == first_file)

    # The restart loads the remaining files exactly once; a rerun changes nothing.
    assert LD.load_new_files(spark, lines, files, table, log) == len(arrivals) - 1
    assert LD.load_new_files(spark, lines, files, table, log) == 0
    assert_same_rows(_rows(LD.read_incremental_table(spark, table, log)), expected)


def test_upsert_replaces_a_reprocessed_file(spark, odd, scratch):
    path = f"{scratch}/states"
    df = LD.upsert_file_mean_states(spark, odd, path)
    assert_matches_sql(df, LD.UPSERT_FILE_MEAN_STATES_SQL, odd)
    lines = read_table(spark, odd, "trade_lines")
    one_file = lines.select("file_name").orderBy("file_name").first().file_name
    LD.upsert_file_states(lines.where(F.col("file_name") == one_file), path)
    assert_matches_sql(LD.read_file_states(spark, path), LD.UPSERT_FILE_MEAN_STATES_SQL, odd)


def test_file_states_add_up_to_yearly_means(spark, odd, scratch):
    states = LD.upsert_file_mean_states(spark, odd, f"{scratch}/s")
    merged = states.groupBy("year").agg((F.sum("total").cast("double") / F.sum("n")).alias("avg"))
    expected = duck_rows(LD.PARSED_LINES_SQL + """
        SELECT year, CAST(sum(trade_usd) AS DOUBLE) / count(trade_usd) FROM parsed_lines
        WHERE trade_usd IS NOT NULL GROUP BY year""", odd)
    assert_same_rows(_rows(merged), expected)


def test_write_tab_report_round_trip(spark, sf001, scratch):
    path = f"{scratch}/report"
    df = LD.write_tab_report(spark, sf001, path)
    assert_matches_sql(df, LD.WRITE_TAB_REPORT_SQL, sf001, ordered=True)
    data_files = [f for f in __import__("os").listdir(path) if not f.startswith((".", "_"))]
    assert len(data_files) == 1
    with pytest.raises(PySparkException):
        LD.write_tab_report(spark, sf001, path)
