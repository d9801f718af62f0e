"""Operators on small invented frames, report laws on the real tables, and plan shapes."""

from decimal import Decimal

from pyspark.sql import functions as F

from tradelens.operators import (
    avg_by,
    best_per_group,
    count_by,
    max_by_key,
    mean_state,
    merge_means,
    order_by_key_text,
    top_per_group,
    value_if_listed,
    where_all,
    where_equals,
)
from tradelens.plans import reports as R
from tradelens.sources.tables import read_table

D = Decimal


def _frame(spark):
    # Made-up rows with nulls, a repeated row, negative and zero values.
    rows = [("a", 1, D("5.00"), "x"), ("a", 1, D("5.00"), "x"), ("a", 2, None, "y"),
            ("b", 1, D("-3.00"), None), ("b", 2, D("0.00"), "z"), (None, 1, D("7.50"), "x")]
    return spark.createDataFrame(rows, "k string, g int, v decimal(20,2), t string")


def test_filters(spark):
    df = _frame(spark)
    assert where_equals(df, "k", "a").count() == 3
    assert where_all(df, {"k": "a", "g": 1}).count() == 2
    assert where_all(df, {}).count() == 6
    listed = df.select(value_if_listed("t", ["x", "z"], "v").alias("lv")).collect()
    assert [r.lv for r in listed] == [D("5.00"), D("5.00"), 0, 0, D("0.00"), D("7.50")]


def test_counts_means_and_floored_max(spark):
    df = _frame(spark)
    assert sorted(count_by(df, ["k"]).collect(), key=str) == sorted(
        [("a", 3), ("b", 2), (None, 1)], key=str)
    means = {r.k: r.m for r in avg_by(df, ["k"], "v", "m").collect()}
    assert means == {"a": 5.0, "b": -1.5, None: 7.5}
    maxima = {r.k: r.m for r in max_by_key(df, ["k"], "v", "m", floor=0).collect()}
    assert maxima == {"a": D("5.00"), "b": D("0.00"), None: D("7.50")}
    no_floor = {r.k: r.m for r in max_by_key(df.where("k = 'b'"), ["k"], "v", "m").collect()}
    assert no_floor == {"b": D("0.00")}


def test_mean_states_merge_over_any_split(spark, sf001):
    tx = read_table(spark, sf001, "trade_records")
    direct = {r.year: r.avg_trade_usd for r in R.avg_value_per_year(tx).collect()}
    parts = [tx.where(F.col("country_or_area") < "G"), tx.where(~(F.col("country_or_area") < "G")),
             tx.where(F.col("country_or_area").isNull())]
    states = None
    for p in parts:
        s = mean_state(p, ["year"], "trade_usd")
        states = s if states is None else states.unionByName(s)
    merged = {r.year: r.avg_trade_usd for r in merge_means(states, ["year"]).collect()}
    assert merged.keys() == direct.keys()
    for y, v in direct.items():
        assert (v is None and merged[y] is None) or abs(merged[y] - v) <= 1e-9 * abs(v)


def test_best_and_top_per_group_ties(spark):
    # Made-up sums: a tie between "b" and "a", and a null name tied with them.
    rows = [("f", "b", 10), ("f", "a", 10), ("f", None, 10), ("f", "c", 3), ("g", None, 4), ("g", "z", 1)]
    df = spark.createDataFrame(rows, "grp string, name string, total int")
    best = {r.grp: (r.name, r.total) for r in best_per_group(df, ["grp"], "total", "name").collect()}
    assert best == {"f": ("a", 10), "g": (None, 4)}
    top = top_per_group(df, ["grp"], [F.col("total").desc(), F.col("name").asc_nulls_last()], 2)
    assert sorted((r.grp, r["rank"], r.name) for r in top.collect()) == [
        ("f", 1, "a"), ("f", 2, "b"), ("g", 1, None), ("g", 2, "z")]


def test_key_text_order(spark):
    df = spark.createDataFrame([(2020, 1), (999, 2), (None, 3), (1988, 4)], "year int, n int")
    assert [r.year for r in order_by_key_text(df, ["year"]).collect()] == [None, 1988, 2020, 999]
    pos = {r.year: r.p for r in order_by_key_text(df, ["year"], "p").collect()}
    assert pos == {None: 1, 1988: 2, 2020: 3, 999: 4}


def test_report_laws(spark, sf001):
    tx = read_table(spark, sf001, "trade_records")
    n = tx.count()
    per_year = {r.year: r.n_transactions for r in R.count_per_year(tx).collect()}
    assert sum(per_year.values()) == n
    rolled = {}
    for r in R.count_per_flow_year(tx).collect():
        rolled[r.year] = rolled.get(r.year, 0) + r.n_transactions
    assert rolled == per_year
    slice_2016 = {r.flow: r.n_transactions for r in R.count_per_flow_year(tx).collect() if r.year == 2016}
    assert {r.flow: r.n_transactions for r in R.flow_counts(tx).collect()} == slice_2016
    brazil = R.country_count(tx).collect()
    assert sum(r.n_transactions for r in R.export_counts(tx).collect()) <= brazil[0].n_transactions
    assert R.country_count(tx, "Atlantis").count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    tx = read_table(spark, sf001, "trade_records")
    for report in (R.top_commodity_per_flow, R.priciest_commodity, R.avg_export_price):
        a = sorted(map(tuple, report(tx).collect()), key=str)
        b = sorted(map(tuple, report(tx.repartition(7)).collect()), key=str)
        assert a == b


def _formatted(spark, df) -> str:
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_plans_push_filters_aggregate_partially_and_stay_in_the_jvm(spark, sf001):
    plan = _formatted(spark, R.avg_export_price(read_table(spark, sf001, "trade_records")))
    assert "EqualTo(country_or_area,Brazil)" in plan and "EqualTo(flow,Export)" in plan
    assert "partial_sum" in plan and "partial_count" in plan
    assert "Python" not in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "comm_code" not in read_schema and "loaded_at" not in read_schema


def test_top_k_limits_before_the_shuffle(spark, sf001):
    from tradelens.plans import analytics as A
    plan = A.top10_exporters_per_year(spark, sf001)._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in plan
