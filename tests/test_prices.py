"""Group medians, filled quantities and price outliers."""

import statistics
from decimal import Decimal

import pytest

from tests.helpers import assert_matches_sql
from tradelens.operators.medians import median_by
from tradelens.plans import prices


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_prices_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(prices.fill_missing_quantities(spark, path), prices.FILL_MISSING_QUANTITIES_SQL, path)
    assert_matches_sql(prices.flag_price_outliers(spark, path), prices.FLAG_PRICE_OUTLIERS_SQL, path)


def test_medians_over_several_ranges(spark, scratch):
    # "a" fills most ranges; "b" has two values, "c" one repeated value, "d" none.
    rows = [("a", float(i * i % 1009)) for i in range(3000)] + [("b", 1.0), ("b", 4.0)] + [("c", 7.0)] * 5 + [("d", None), (None, 1.0)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r["key"]: (r["n"], r["median"]) for r in
                 median_by(spark.createDataFrame(rows, "key string, x double"), ["key"], "x", f"{scratch}/m").collect()}
        assert spark.read.parquet(f"{scratch}/m").where("key = 'a'").select("__range").distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {"a": (3000, statistics.median(x for k, x in rows if k == "a")), "b": (2, 2.5), "c": (5, 7.0)}


def test_both_parts_hold_all_rows(spark, sf001, scratch):
    doubtful = prices.flag_price_outliers(spark, sf001, f"{scratch}/split")
    records = spark.read.parquet(f"{sf001}/trade_records.parquet")
    rest = spark.read.parquet(f"{scratch}/split/is_outlier=false")
    assert doubtful.count() + rest.count() == records.count()
    assert doubtful.select(records.columns).union(rest.select(records.columns)).exceptAll(records).isEmpty()


def test_filling_by_hand(spark):
    # Prices 2 and 4 in 2000; 2001 has none of its own; "2" never has a price.
    rows = [("1", 2000, 20, 10), ("1", 2000, 40, 10), ("1", 2000, 30, None), ("1", 2001, 30, None), ("2", 2000, 5, None), ("1", 2000, None, None), ("1", 2001, 9, 0)]
    records = spark.createDataFrame([(c, y, Decimal(v) if v is not None else None, Decimal(q) if q is not None else None, "Items") for c, y, v, q in rows],
                                    "comm_code string, year int, trade_usd decimal(20,2), quantity decimal(20,2), quantity_name string")
    found = sorted((r["comm_code"], r["year"], r["origin"], r["filled_quantity"]) for r in prices.fill_quantities(records).where("quantity IS NULL").collect()
                   if r["filled_quantity"])
    assert found == [("1", 2000, "estimated", 10.0), ("1", 2001, "estimated", 10.0)]
    origins = [r["origin"] for r in prices.fill_quantities(records).collect()]
    assert (origins.count("reported"), origins.count("missing")) == (3, 2)
