"""Means after each delivery, and the numbered report."""

import datetime as dt
import glob

import pytest
from pyspark.errors import PySparkException

from tests.helpers import assert_matches_sql, duck_rows
from tradelens.operators.ranking import number_in_order
from tradelens.plans import history, numbered


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_means_after_each_delivery(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(history.yearly_means_after_each_delivery(spark, folder), history.YEARLY_MEANS_AFTER_EACH_DELIVERY_SQL, folder)


def test_equal_times_see_each_other_and_gaps_are_filled(spark):
    # Made-up deliveries: "b" and "c" arrive together, "d" adds nothing, "x" is not listed.
    day = [dt.datetime(2018, 1, d) for d in range(1, 5)]
    manifest = spark.createDataFrame([("a", day[0]), ("b", day[1]), ("c", day[1]), ("d", day[2])], "file_name string, received_at timestamp")
    values = [("a", 2001, 4), ("b", 2001, 8), ("c", 2002, 1), ("c", 2001, 0), ("x", 2001, 99)]
    lines = spark.createDataFrame([(f, f"Chile;{y};01;Made-up;Export;{usd};;No Quantity;;01_goods") for f, y, usd in values] + [("d", "")],
                                  "file_name string, value string")
    found = {(r["file_name"], r["year"]): (r["n_values"], r["avg_trade_usd"]) for r in history.means_after_each_delivery(lines, manifest).collect()}
    later = {2001: (3, 4.0), 2002: (1, 1.0)}
    assert found == {("a", 2001): (1, 4.0)} | {(f, y): state for f in "bcd" for y, state in later.items()}


def test_numbered_report_files_follow_each_other(spark, sf001, scratch):
    report = numbered.numbered_trade_report(spark, sf001, f"{scratch}/report")
    assert_matches_sql(report, numbered.NUMBERED_TRADE_REPORT_SQL, sf001)
    files = sorted(glob.glob(f"{scratch}/report/part-*"))
    lines = [line for f in files for line in open(f, encoding="utf-8", newline="\n").read().splitlines()]
    expected = sorted(duck_rows(numbered.NUMBERED_TRADE_REPORT_SQL, sf001))
    assert lines == ["\t".join("" if v is None else str(v) for v in row) for row in expected]
    with pytest.raises(PySparkException):
        numbered.numbered_trade_report(spark, sf001, f"{scratch}/report")


def test_positions_run_over_several_ranges(spark, scratch):
    numbers = spark.range(5000).selectExpr("4999 - id AS x").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = number_in_order(numbers, ["x"], f"{scratch}/n")
        assert found.where("position <> x + 1").count() == 0 and found.count() == 5000
        assert spark.read.parquet(f"{scratch}/n").select("__range").distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert number_in_order(numbers.limit(0), ["x"], f"{scratch}/none").count() == 0
