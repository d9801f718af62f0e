"""Trade indices against their SQL, and indices, growth and shares on rows worked out by hand."""

from decimal import Decimal

import pytest

from tests.helpers import assert_matches_sql
from tradelens.plans import analytics, indices

CASES = [
    (indices.comparative_advantage_per_country_year, indices.COMPARATIVE_ADVANTAGE_PER_COUNTRY_YEAR_SQL),
    (indices.export_price_index_per_country_year, indices.EXPORT_PRICE_INDEX_PER_COUNTRY_YEAR_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_indices_match_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, path), sql, path)


@pytest.fixture(scope="module")
def few_exports(spark, tmp_path_factory):
    """Exports made up for the test: A trades in 2000, 2001 and 2003; B's values cancel out."""
    rows = [("A", 2000, "1", 100, 10), ("A", 2000, "2", 100, 50), ("A", 2001, "1", 300, 20), ("A", 2001, "2", 100, 50),
            ("A", 2003, "1", 50, 5), ("B", 2001, "1", 7, 1), ("B", 2001, "3", -7, 1), ("B", 2001, "2", None, 1)]
    folder = str(tmp_path_factory.mktemp("few") / "tables")
    (spark.createDataFrame([(c, y, k, Decimal(v) if v is not None else None, Decimal(q)) for c, y, k, v, q in rows],
                           "country_or_area string, year int, comm_code string, trade_usd decimal(20,2), quantity decimal(20,2)")
     .selectExpr("*", "'Export' AS flow", "'Number of items' AS quantity_name", "'c' || comm_code AS category")
     .write.parquet(f"{folder}/trade_records.parquet"))
    return folder


def test_price_index_by_hand(spark, few_exports):
    row, = indices.export_price_index_per_country_year(spark, few_exports).collect()
    # Item 1 rises from 10 to 15 each, item 2 stays at 2; 2003 has no year before.
    assert (row["country_or_area"], row["year"], row["n_items"]) == ("A", 2001, 2)
    assert row["laspeyres"] == pytest.approx(250 / 200) and row["paasche"] == pytest.approx(400 / 300)
    assert row["fisher"] == pytest.approx((1.25 * 4 / 3) ** 0.5)


def test_advantage_by_hand(spark, few_exports):
    found = {tuple(r[:3]): r["advantage"] for r in indices.comparative_advantage_per_country_year(spark, few_exports).collect()}
    assert found["A", 2001, "1"] == pytest.approx((300 / 400) / (307 / 400))
    assert found["B", 2001, "1"] is None and ("B", 2001, "2") not in found


def test_growth_and_shares_by_hand(spark, few_exports):
    growth = {(r["country_or_area"], r["year"]): r[-1] for r in analytics.yearly_value_growth_per_country(spark, few_exports).collect()}
    assert growth["A", 2001] == pytest.approx(1.0) and growth["A", 2000] is None and growth["A", 2003] is None
    shares = {(r[0], r[1]): r["share"] for r in analytics.category_share_of_exports(spark, few_exports).collect()}
    assert shares["A", "c1"] == pytest.approx(450 / 650) and shares["B", "c1"] is None
