"""Export spells, related commodities and country fitness."""

from collections import defaultdict
from unicodedata import normalize

import pytest

from tests.helpers import assert_matches_sql
from tradelens.plans import specialities as S


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_spells_and_relations_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(S.export_spells(spark, path), S.EXPORT_SPELLS_SQL, path)
    assert_matches_sql(S.related_commodities(spark, path), S.RELATED_COMMODITIES_SQL, path)


def test_fitness_equals_plain_loops(spark, odd):
    usd = defaultdict(int)
    for r in spark.read.parquet(f"{odd}/trade_records.parquet").where("flow = 'Export' AND trade_usd > 0").collect():
        usd[r["year"], normalize("NFC", r["country_or_area"]).lower().strip(), r["comm_code"]] += int(r["trade_usd"] * 100)
    expected = {}
    for year in {y for y, _, _ in usd}:
        of = {(c, k): v for (y, c, k), v in usd.items() if y == year}
        by_country, by_code = defaultdict(int), defaultdict(int)
        for (c, k), v in of.items():
            by_country[c] += v
            by_code[k] += v
        pairs = [(c, k) for (c, k), v in of.items() if v * sum(of.values()) >= by_country[c] * by_code[k]]
        fit, hard = {c: 1.0 for c, _ in pairs}, {k: 1.0 for _, k in pairs}
        for _ in range(20):
            new = {c: sum(hard[k] for d, k in pairs if d == c) for c in fit}
            hard = {k: 1 / sum(1 / fit[c] for c, j in pairs if j == k) for k in hard}
            fit = {c: v * len(new) / sum(new.values()) for c, v in new.items()}
            hard = {k: v * len(hard) / sum(hard.values()) for k, v in hard.items()}
        expected |= {(c, year): (sum(d == c for d, _ in pairs), pytest.approx(v, rel=1e-6)) for c, v in fit.items()}
    assert {(r["country"], r["year"]): (r["n_specialities"], r["fitness"]) for r in S.country_fitness_per_year(spark, odd).collect()} == expected
