"""The ten reports on a ten-row delivered file, checked by hand."""

import pytest

from tests.helpers import assert_same_rows
from tradelens.plans import reports as R
from tradelens.sources.lines import read_transactions

# Made-up trade lines; the header line is the file's own.
FIXTURE = """country_or_area;year;unused;commodity;flow;trade_usd;unused;quantity_name;quantity;category
Brazil;2016;-;Soy;Export;1000000;-;Weight in kilograms;500;food
Brazil;2016;-;Coffee;Export;3000000;-;Weight in kilograms;500;food
Brazil;2016;-;Horses;Import;44309;-;Number of items;40;animals
Chile;2016;-;Horses;Import;500000;-;Number of items;30;animals
Chile;2016;-;Wine;Import;2000000;-;Volume in litres;60;drinks
Peru;2016;-;Paintings;Import;1000000;-;No Quantity;;art
Brazil;2008;-;Soy;Export;1026804;-;Weight in kilograms;10;food
Peru;2008;-;Coffee;Export;1026804;-;Weight in kilograms;900;food
Brazil;2020;-;Soy;Re-Export;14265937;-;Weight in kilograms;7;food
brazil;2022;-;Wine;Export;87581;-;Volume in litres;3;drinks
"""

EXPECTED = {
    R.country_count: [("Brazil", 5)],
    R.count_per_year: [(2008, 2), (2016, 6), (2020, 1), (2022, 1)],
    R.flow_counts: [("Export", 2), ("Import", 4)],
    R.top_commodity_per_flow: [("Export", "Coffee", 500.0), ("Import", "Horses", 70.0)],
    R.avg_value_per_year: [(2008, 1026804.0), (2016, 1257384.8333333333), (2020, 14265937.0), (2022, 87581.0)],
    R.export_counts: [(2008, 1), (2016, 2)],
    R.avg_export_price: [("Weight in kilograms", 2008, "food", 1026804.0),
                         ("Weight in kilograms", 2016, "food", 2000000.0)],
    R.max_value_per_unit: [("No Quantity", 1000000.0), ("Number of items", 500000.0),
                           ("Volume in litres", 0.0), ("Weight in kilograms", 3000000.0)],
    R.priciest_commodity: [("No Quantity", 2016, "Paintings", 1000000.0), ("Number of items", 2016, "Horses", 500000.0),
                           ("Volume in litres", 2016, "Wine", 2000000.0), ("Volume in litres", 2022, "Wine", 87581.0),
                           ("Weight in kilograms", 2008, "Coffee", 1026804.0),
                           ("Weight in kilograms", 2016, "Coffee", 3000000.0),
                           ("Weight in kilograms", 2020, "Soy", 14265937.0)],
    R.count_per_flow_year: [("Export", 2008, 2), ("Export", 2016, 2), ("Export", 2022, 1), ("Import", 2016, 4),
                            ("Re-Export", 2020, 1)],
}


@pytest.fixture(scope="module")
def fixture_rows(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("delivered") / "transactions.csv"
    path.write_text(FIXTURE, encoding="utf-8")
    return read_transactions(spark, str(path))


@pytest.mark.parametrize("report", list(EXPECTED), ids=[r.__name__ for r in EXPECTED])
def test_fixture_report(fixture_rows, report):
    assert_same_rows([tuple(r) for r in report(fixture_rows).collect()], EXPECTED[report])
