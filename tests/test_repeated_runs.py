"""Streams, loads and file jobs over hand-written lines: late files, reruns and odd endings."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tradelens.plans import jobs, loading as LD
from tradelens.streaming import aggregates as S

DAY = dt.datetime(2018, 1, 1)


def line(country="Brazil", year="2016", value="10", flow="Export"):
    """A made-up trade line."""
    return f"{country};{year};010101;Horses;{flow};{value};1;Number of items;1;01_live_animals"


def lines_of(spark, rows):
    rows = [(i, name, i, DAY, text) for i, (name, text) in enumerate(rows)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, received_at timestamp, value string")


def manifest_of(spark, rows):
    return spark.createDataFrame([(n, DAY, c) for n, c in rows], "file_name string, received_at timestamp, declared_lines long")


def put(folder, name, texts):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as file:
        file.write("\n".join(texts) + "\n")
    return f"{folder}/{name}"


def test_stream_counts_a_file_with_an_old_date(spark, scratch):
    landing = f"{scratch}/landing"

    def run():
        updates = S.year_count_updates_from_lines(S.read_lines_stream(spark, landing))
        S.run_to_changelog(updates, f"{scratch}/checkpoint", f"{scratch}/changelog", state_partitions=2)
        return {r["year"]: r["n_transactions"] for r in S.read_changelog(spark, f"{scratch}/changelog", ["year"]).collect()}

    os.makedirs(landing)
    assert run() == {}
    put(landing, "a.csv", [line(), line(year="2015")])
    assert run() == {2016: 1, 2015: 1}
    late = put(landing, "b.csv", [line()])
    month_ago = os.stat(late).st_mtime - 30 * 86400
    os.utime(late, (month_ago, month_ago))
    assert run() == {2016: 2, 2015: 1}


def test_incremental_load_takes_unlisted_and_late_lines(spark, scratch):
    table, log = f"{scratch}/table", f"{scratch}/log"
    manifest = manifest_of(spark, [("listed", 1), ("later", 1)])
    first = lines_of(spark, [("listed", line()), ("unlisted", line(year="n.a."))])
    assert LD.load_new_files(spark, first, manifest, table, log) == 2
    both = lines_of(spark, [("listed", line()), ("unlisted", line()), ("later", line()), ("header", "country_or_area;year")])
    assert LD.load_new_files(spark, both, manifest, table, log) == 2
    assert LD.load_new_files(spark, both, manifest, table, log) == 0
    loaded = LD.read_incremental_table(spark, table, log)
    assert sorted(r["file_name"] for r in loaded.collect()) == ["later", "listed", "unlisted"]


def test_incremental_table_counts_overlapping_runs_once(spark, scratch):
    table, log = f"{scratch}/table", f"{scratch}/log"
    some = lines_of(spark, [("a", line())])
    LD.load_new_files(spark, some, manifest_of(spark, [("a", 1)]), table, log)
    # A second run that started before the first one was logged.
    LD.typed_lines(some).withColumn("load_run", F.lit("other")).write.mode("append").partitionBy("year").parquet(table)
    LD.log_run(some.select("file_name"), "other", log)
    assert LD.read_incremental_table(spark, table, log).count() == 1


def test_loaded_year_is_an_integer_without_any_year(spark, scratch):
    LD.load_lines(lines_of(spark, [("a", line(year="n.a."))]), f"{scratch}/t")
    assert dict(LD.read_loaded_table(spark, f"{scratch}/t").dtypes)["year"] == "int"


def test_reprocessed_file_without_values_loses_its_states(spark, scratch):
    LD.upsert_file_states(lines_of(spark, [("0020180101", line()), ("b", line())]), scratch)
    LD.upsert_file_states(lines_of(spark, [("0020180101", line(value="NaN"))]), scratch)
    assert [r["file_name"] for r in LD.read_file_states(spark, scratch).collect()] == ["b"]


def test_files_per_year_do_not_follow_the_tasks(spark, scratch):
    many = lines_of(spark, [("a", line(year=str(2000 + i % 3))) for i in range(600)]).repartition(24)
    LD.load_lines(many, f"{scratch}/t")
    for year in (2000, 2001, 2002):
        assert len([f for f in os.listdir(f"{scratch}/t/year={year}") if f.endswith(".parquet")]) == 1


def test_jobs_remove_one_carriage_return(spark, scratch):
    put(f"{scratch}/in", "a.csv", ["Brazil;2016\r", "Brazil;2016\r\r"])
    report = jobs.transactions_per_year_job(spark, f"{scratch}/in", f"{scratch}/out")
    assert {r["year"]: r["n_transactions"] for r in report.collect()} == {2016: 1, None: 1}


def test_all_reports_writes_a_folder_for_each(spark, scratch):
    put(f"{scratch}/in", "a.csv", [line()])
    jobs.all_reports(spark, f"{scratch}/in", f"{scratch}/out", country="Nowhere")
    assert len([f for f in os.listdir(f"{scratch}/out") if f.startswith("report=")]) == 10


def test_strict_job_with_another_separator(spark, scratch):
    put(f"{scratch}/in", "a.csv", [line().replace(";", "|")])
    report = jobs.run_job(spark, "brazil_export_avg_price", f"{scratch}/in", f"{scratch}/out", strict=True, sep="|")
    assert [tuple(r) for r in report.collect()] == [("Number of items", 2016, "01_live_animals", 10.0)]
    put(f"{scratch}/bad", "a.csv", [line(value="1,250.00")])
    with pytest.raises(PySparkException):
        jobs.run_job(spark, "average_value_per_year", f"{scratch}/bad", f"{scratch}/out2", strict=True)


def test_all_reports_with_another_separator_and_strictly(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w") as out:  # lines made up for the test
        out.write("Chile|2016|01|Made-up|Export|4|1|Items|2|01_goods\n")
    reports = jobs.all_reports(spark, f"{scratch}/in", f"{scratch}/out", sep="|", strict=True)
    assert reports.where("report = 'count_per_year'").first()["line"] == "2016\t1"
    with pytest.raises(PySparkException):
        jobs.all_reports(spark, f"{scratch}/in", f"{scratch}/no", strict=True)
