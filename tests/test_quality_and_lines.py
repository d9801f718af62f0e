"""Quality checks and raw-line queries against their SQL statement."""

import pytest
from pyspark.errors import PySparkException

from tests.helpers import assert_same_rows
from tradelens.plans import quality as Q
from tradelens.sources.lines import parse_lines


def test_strict_parse_fails_even_when_bad_field_is_pruned(spark):
    # Made-up lines: the second has a bad year, and only the country is selected.
    lines = spark.createDataFrame([("Chile;2016;1;a;Export;5;;No Quantity;;c",),
                                   ("Chile;20x6;1;a;Export;5;;No Quantity;;c",)], "value string")
    with pytest.raises(PySparkException, match="malformed trade line"):
        parse_lines(lines, strict=True).select("country_or_area").collect()


def test_strict_equals_lenient_on_clean_lines(spark):
    # Made-up lines: a header, CRLF ending, empty optional numbers, extra field, padded year.
    rows = [("country_or_area;year;comm_code;commodity;flow;trade_usd;weight_kg;quantity_name;quantity;category",),
            ("Brazil;02016;010101;Soy;Export;1000000;12.5;Weight in kilograms;500;food\r",),
            ("Peru;2016;010102;Art;Import;-3.25;;No Quantity;;art;extra",),
            ("Peru;+2008;010102;Art;Import;0;;No Quantity;;art",)]
    lines = spark.createDataFrame(rows, "value string")
    strict = [tuple(r) for r in parse_lines(lines, strict=True).collect()]
    lenient = [tuple(r) for r in parse_lines(lines).collect()]
    assert_same_rows(strict, lenient)
    assert len(strict) == 3
    assert {r[1] for r in strict} == {2016, 2008}
    assert [r[9] for r in strict if r[0] == "Brazil"] == ["food"]


def test_lenient_parse_edge_cases(spark):
    # Made-up lines: blank, short, bad numbers, a ';' inside the commodity, header not at start.
    rows = [("",), ("Chile;n.a.",), ("Chile;2016;1;a;Export;NaN;x;u;1,250.00;c",),
            ("Chile;2016;1;a;b;Export;7;;u;;c",), (" country_or_area;x",), ("Country_or_area;y",),
            ("country_or_area;2016",)]
    got = parse_lines(spark.createDataFrame(rows, "value string")).collect()
    assert len(got) == 6
    blank = [r for r in got if r.country_or_area == ""][0]
    assert blank.year is None and blank.flow is None
    bad = [r for r in got if r.comm_code == "1" and r.flow == "Export"][0]
    assert bad.trade_usd is None and bad.weight_kg is None and bad.quantity is None
    shifted = [r for r in got if r.flow == "b"][0]
    assert shifted.trade_usd is None and shifted.quantity_name == ""
    assert {r.country_or_area for r in got} >= {" country_or_area", "Country_or_area"}


def test_only_rows_with_copies_are_grouped_in_full(spark):
    rows = [(2001, "a"), (2001, None), (2001, None), (2001, None), (None, "b"), (None, "b"), (2002, "c"), (None, "a")]
    frame = spark.createDataFrame(rows, "year int, name string")
    groups = Q.duplicate_groups(frame)
    assert_same_rows([tuple(r) for r in groups.collect()], [(2001, None, 3), (None, "b", 2)])
    assert_same_rows([tuple(r) for r in Q.dedup_counts_per_year(frame).collect()], [(2001, 2, 2), (2002, 1, 0), (None, 2, 1)])
    assert "LeftSemi" in groups._jdf.queryExecution().optimizedPlan().toString()


def test_no_python_in_report_plans(spark, sf001):
    from tradelens.plans import reports as R
    plan = R.top_commodity_per_flow_2016(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
