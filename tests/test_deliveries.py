"""The delivery store: one-job loads, stops and restarts, replaced and withdrawn files."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql
from tradelens.plans import deliveries, loading
from tradelens.schema import HEADER_PREFIX
from tradelens.sources.lines import drop_header, quarantine_reason
from tradelens.sources.tables import read_table

SCHEMA = "line_id long, file_name string, line_no long, value string"


def rows(frame):
    return [tuple(r) for r in frame.collect()]


def test_stops_and_late_files_neither_repeat_nor_lose_lines(spark, sf001, scratch, monkeypatch):
    every, store = read_table(spark, sf001, "trade_lines"), f"{scratch}/store"
    names = sorted(r[0] for r in every.select("file_name").distinct().collect())
    early = every.where(F.col("file_name").isin(names[::2]))
    deliveries.load_deliveries(spark, early, store)
    # A run that stops after its rows are written, before the log names it.
    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "_changes", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            deliveries.load_deliveries(spark, every, store)
    manifest = read_table(spark, sf001, "trade_files")
    assert deliveries.read_load_log(spark, store, manifest).where("n_lines > 0").count() == len(names[::2])
    assert deliveries.load_deliveries(spark, every, store) == len(names[1::2])
    assert deliveries.load_deliveries(spark, every, store) == 0
    assert_matches_sql(deliveries.read_load_log(spark, store, manifest), deliveries.LOAD_LOG_SQL, sf001)
    assert deliveries.read_trade_rows(spark, store).count() == drop_header(every).where(quarantine_reason().isNull()).count()


def line(year, usd):
    return f"Chile;{year};010101;Made-up goods;Export;{usd};;No Quantity;;01_goods"


def delivered(spark, files):
    """Lines made up for the tests, by file name."""
    return spark.createDataFrame([(100 * i + n, name, n, value) for i, (name, values) in enumerate(files.items()) for n, value in enumerate(values, 1)], SCHEMA)


def test_revisions_equal_loading_only_the_latest_versions(spark, scratch):
    store = f"{scratch}/store"
    deliveries.load_deliveries(spark, delivered(spark, {"a": [line(2001, 5), line(2001, 7)], "b": [line(2002, 1)], "c": [line(2001, 3), "bad"]}), store)
    revised = delivered(spark, {"a": [line(2001, 5), line(2003, "-2.50")], "d": [HEADER_PREFIX, ""]})
    gone = spark.createDataFrame([("b",), ("never sent",), ("b",)], "file_name string")
    for _ in range(2):  # the second time changes nothing
        deliveries.revise_deliveries(spark, revised, gone, store)
        report = {r["year"]: (r["n_transactions"], float(r["total_usd"]), r["avg_trade_usd"]) for r in deliveries.read_yearly_report(spark, store).collect()}
        assert report == {2001: (2, 8.0, 4.0), 2003: (1, -2.5, -2.5)}
        kept = deliveries.read_trade_rows(spark, store).select("file_name", "year").collect()
        assert sorted(map(tuple, kept)) == [("a", 2001), ("a", 2003), ("c", 2001)]
    log = deliveries.read_load_log(spark, store, spark.createDataFrame([], "file_name string, release string"))
    assert {r["file_name"]: (r["status"], r["n_lines"], r["n_loaded"]) for r in log.collect()} == {
        "a": ("loaded", 2, 2), "b": ("withdrawn", 0, 0), "c": ("loaded", 2, 1), "d": ("loaded", 2, 0), "never sent": ("withdrawn", 0, 0)}
    # A withdrawn file that is sent again counts again.
    deliveries.revise_deliveries(spark, delivered(spark, {"b": [line(2002, 1)]}), gone.limit(0), store)
    assert deliveries.read_yearly_report(spark, store).where("year = 2002").count() == 1


def test_a_store_without_files_is_empty(spark, scratch):
    store = f"{scratch}/store"
    assert deliveries.load_deliveries(spark, spark.createDataFrame([], SCHEMA), store) == 0
    assert not rows(deliveries.read_trade_rows(spark, store)) and not rows(deliveries.read_yearly_report(spark, store))


def test_grouped_results_do_not_run_in_the_task_that_writes_them(spark, scratch, monkeypatch):
    """Merging the partitions of an aggregate gives one task the memory of all; its rows must be exchanged instead."""
    monkeypatch.setattr(type(spark.range(0)), "coalesce", lambda *_: pytest.fail("merged partitions"))
    every = delivered(spark, {"a": [line(2001, 5), line(2002, 7)], "b": ["bad"]})
    deliveries.load_deliveries(spark, every, f"{scratch}/store")
    deliveries.revise_deliveries(spark, every, every.select("file_name").limit(0), f"{scratch}/store")
    assert {(r["year"], r["n_transactions"]) for r in deliveries.read_yearly_report(spark, f"{scratch}/store").collect()} == {(2001, 1), (2002, 1)}
    loading.upsert_file_states(every, f"{scratch}/states")
    assert loading.read_file_states(spark, f"{scratch}/states").count() == 2
