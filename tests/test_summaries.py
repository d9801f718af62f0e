"""Yearly estimates from stored summaries of files."""

from bisect import bisect_left, bisect_right

import pytest

from tests.helpers import duck_rows
from tradelens.plans import summaries


def assert_near(rows, exact):
    found = {r["year"]: r for r in rows}
    assert set(found) == {year for year, *_ in exact}
    for year, n_lines, commodities, usd in exact:
        row = found[year]
        assert row["n_lines"] == n_lines and abs(row["approx_commodities"] - commodities) <= 0.05 * commodities
        if not usd:
            assert row["approx_median_usd"] is None
            continue
        first, last = bisect_left(usd, row["approx_median_usd"]) + 1, bisect_right(usd, row["approx_median_usd"])
        assert first <= last, "the estimate is one of the values"
        assert max(first - len(usd) / 2, len(usd) / 2 - last, 0) <= 0.01 * len(usd) + 1


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_estimates_stay_near(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_near(summaries.yearly_estimates_from_file_summaries(spark, path).collect(), duck_rows(summaries.YEARLY_FIGURES_SQL, path))


def test_files_one_by_one_and_loaded_again(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/trade_lines.parquet")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    for part in (names[:2], names[2:], names[:1]):
        summaries.store_file_summaries(lines.where(lines.file_name.isin(part)), f"{scratch}/s")
    assert_near(summaries.estimates_per_year(spark, f"{scratch}/s").collect(), duck_rows(summaries.YEARLY_FIGURES_SQL, odd))
