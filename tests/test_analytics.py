"""Grouped analytics against their SQL statement, and the sketches against exact bounds."""

import pytest

from tests.helpers import assert_matches_sql, duck_rows
from tradelens.plans import analytics as A

CASES = [
    (A.avg_value_by_country_year, A.AVG_VALUE_BY_COUNTRY_YEAR_SQL),
    (A.mean_state_by_year_flow, A.MEAN_STATE_BY_YEAR_FLOW_SQL),
    (A.merge_mean_states, A.MERGE_MEAN_STATES_SQL),
    (A.max_value_by_country_floor, A.MAX_VALUE_BY_COUNTRY_FLOOR_SQL),
    (A.sum_quantity_by_commodity_unit, A.SUM_QUANTITY_BY_COMMODITY_UNIT_SQL),
    (A.value_per_category_year, A.VALUE_PER_CATEGORY_YEAR_SQL),
    (A.count_by_category_flow, A.COUNT_BY_CATEGORY_FLOW_SQL),
    (A.distinct_commodities_per_country_year, A.DISTINCT_COMMODITIES_PER_COUNTRY_YEAR_SQL),
    (A.years_in_text_order, A.YEARS_IN_TEXT_ORDER_SQL),
    (A.records_for_country, A.RECORDS_FOR_COUNTRY_SQL),
    (A.filter_flow_unit_year, A.FILTER_FLOW_UNIT_YEAR_SQL),
    (A.listed_unit_values, A.LISTED_UNIT_VALUES_SQL),
    (A.top3_commodities_by_value_per_country, A.TOP3_COMMODITIES_BY_VALUE_PER_COUNTRY_SQL),
    (A.top10_exporters_per_year, A.TOP10_EXPORTERS_PER_YEAR_SQL),
    (A.top5_commodities_by_count_per_year, A.TOP5_COMMODITIES_BY_COUNT_PER_YEAR_SQL),
    (A.trade_balance_per_country_year, A.TRADE_BALANCE_PER_COUNTRY_YEAR_SQL),
    (A.category_share_of_exports, A.CATEGORY_SHARE_OF_EXPORTS_SQL),
    (A.yearly_value_growth_per_country, A.YEARLY_VALUE_GROWTH_PER_COUNTRY_SQL),
    (A.brazil_share_of_exports_per_year, A.BRAZIL_SHARE_OF_EXPORTS_PER_YEAR_SQL),
    (A.unit_value_per_commodity_year, A.UNIT_VALUE_PER_COMMODITY_YEAR_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_analytics_match_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, path), sql, path)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    approx = {(r[0], r[1]): r[2] for r in A.approx_distinct_commodities_per_country_year(spark, path).collect()}
    exact = {(r[0], r[1]): r[2] for r in A.distinct_commodities_per_country_year(spark, path).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, (key, approx[key], n)


def _rank_ok(folder, group_col, group, value, fraction):
    """``value`` occurs in the group and its rank range meets fraction * n within 0.01 n.

    One extra rank is allowed: ranks are whole numbers, so for small groups
    no value may lie within 0.01 n of a fractional target such as 15.5.
    """
    where = f"{group_col} = {group!r}" if isinstance(group, str) else f"{group_col} = {group}"
    n, lt, le = duck_rows(
        f"SELECT count(trade_usd), count(*) FILTER (WHERE trade_usd < {value}), "
        f"count(*) FILTER (WHERE trade_usd <= {value}) FROM trade_records WHERE {where}", folder)[0]
    target, slack = fraction * n, 0.01 * n + 1
    return le > lt and lt + 1 - slack <= target + 1e-9 and le + slack >= target - 1e-9


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_median_rank_bound(spark, request, folder):
    path = request.getfixturevalue(folder)
    for year, median in A.approx_median_value_per_year(spark, path).collect():
        assert median is not None
        assert _rank_ok(path, "year", year, median, 0.5)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_deciles_rank_bound(spark, request, folder):
    path = request.getfixturevalue(folder)
    for flow, deciles in A.approx_value_deciles_per_flow(spark, path).collect():
        assert len(deciles) == 9 and deciles == sorted(deciles)
        for i, v in enumerate(deciles, start=1):
            assert _rank_ok(path, "flow", flow, v, i / 10)
