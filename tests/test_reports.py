"""The ten trade reports against their SQL statement, on regular and odd data."""

import pytest

from tests.helpers import assert_matches_sql
from tradelens.plans import reports as R

CASES = [
    (R.brazil_transaction_count, R.BRAZIL_TRANSACTION_COUNT_SQL),
    (R.transactions_per_year, R.TRANSACTIONS_PER_YEAR_SQL),
    (R.flow_counts_2016, R.FLOW_COUNTS_2016_SQL),
    (R.top_commodity_per_flow_2016, R.TOP_COMMODITY_PER_FLOW_2016_SQL),
    (R.average_value_per_year, R.AVERAGE_VALUE_PER_YEAR_SQL),
    (R.brazil_exports_per_year, R.BRAZIL_EXPORTS_PER_YEAR_SQL),
    (R.brazil_export_avg_price, R.BRAZIL_EXPORT_AVG_PRICE_SQL),
    (R.max_value_per_unit_2016, R.MAX_VALUE_PER_UNIT_2016_SQL),
    (R.priciest_commodity_per_unit_year, R.PRICIEST_COMMODITY_PER_UNIT_YEAR_SQL),
    (R.transactions_per_flow_year, R.TRANSACTIONS_PER_FLOW_YEAR_SQL),
    (R.transactions_per_country, R.TRANSACTIONS_PER_COUNTRY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, path), sql, path)
