"""The analysis-ready trade table."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.helpers import assert_matches_sql, assert_same_rows
from tradelens.plans import cleaning
from tradelens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_table_and_cleaning_twice(spark, folder, request, scratch):
    folder = request.getfixturevalue(folder)
    cleaned = cleaning.clean_trade_table(spark, folder, f"{scratch}/clean")
    assert_matches_sql(cleaned, cleaning.CLEAN_TRADE_TABLE_SQL, folder)
    again = cleaning.clean_records(cleaned.drop("known_code"), read_table(spark, folder, "commodity_codes"))
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in cleaned.collect()])


def test_majority_ties_and_missing_codes(spark):
    at = dt.datetime(2018, 1, 1)
    schema = "country_or_area string, comm_code string, commodity string, trade_usd decimal(20,2), loaded_at timestamp"
    # Made-up rows: " Peru" and "peru" have two rows each, the space comes first; "É" is written in two Unicode forms.
    records = spark.createDataFrame([(c, code, text, Decimal(usd), at) for c, code, text, usd in [
        ("peru", "01", "x", 1), ("peru", "01", "y", 1), (" Peru", "02", None, 2), (" Peru", "02", None, 2), ("PERU", "02", "z", 2),
        ("É", "01", "x", 5), ("É", "01", "x", 5), ("é", "01", "x", 5)]], schema)
    codes = spark.createDataFrame([("01", "Horses")], "comm_code string, commodity string")
    found = {(r[0], r[1], r[2], float(r[3]), r[5]) for r in cleaning.clean_records(records, codes).collect()}
    assert found == {(" Peru", "01", "Horses", 1.0, True), (" Peru", "02", None, 2.0, False), (" Peru", "02", "z", 2.0, False),
                     ("É", "01", "Horses", 5.0, True)}
