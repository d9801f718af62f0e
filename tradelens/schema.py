"""The trade record layout and the constants the reports share."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Delimiter of the delivered trade files; fields are neither quoted nor escaped.
FIELD_SEPARATOR = ";"

# Every line starting with this text is a header line, wherever it occurs.
HEADER_PREFIX = "country_or_area"

# Money and quantity columns: exact to the cent.
MONEY = T.DecimalType(20, 2)


@dataclass(frozen=True)
class Field:
    """One field of a delimited line: its position, output name and kind.

    ``kind`` is ``"string"`` (text kept as is), ``"int"`` (optional sign and
    digits) or ``"money"`` (optional ``-``, digits, optional ``.`` and one or
    two decimals). ``optional`` numbers may be empty without making a line
    malformed in strict parsing; they are null then.
    """

    position: int
    name: str
    kind: str = "string"
    optional: bool = False


# The ten fields of a trade line, by position.
TRADE_LAYOUT: tuple[Field, ...] = (
    Field(0, "country_or_area"),
    Field(1, "year", "int"),
    Field(2, "comm_code"),
    Field(3, "commodity"),
    Field(4, "flow"),
    Field(5, "trade_usd", "money"),
    Field(6, "weight_kg", "money", optional=True),
    Field(7, "quantity_name"),
    Field(8, "quantity", "money", optional=True),
    Field(9, "category"),
)

# Number of fields a complete trade line carries.
TRADE_FIELD_COUNT = len(TRADE_LAYOUT)

TRADE_COLUMNS: tuple[str, ...] = tuple(f.name for f in TRADE_LAYOUT)

# Columns of the typed trade table as delivered (the ten fields plus load time).
RECORD_COLUMNS: tuple[str, ...] = TRADE_COLUMNS + ("loaded_at",)

# Unit types whose values the per-unit maximum report keeps; other units report 0.
LISTED_UNITS: tuple[str, ...] = ("Number of items", "No Quantity", "Weight in kilograms")

# Defaults of the report parameters.
DEFAULT_COUNTRY = "Brazil"
DEFAULT_FLOW = "Export"
DEFAULT_YEAR = 2016

KIND_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "money": MONEY}


def layout_schema(layout: tuple[Field, ...] = TRADE_LAYOUT) -> T.StructType:
    """Spark schema of the rows a layout produces."""
    return T.StructType([T.StructField(f.name, KIND_TYPES[f.kind], True) for f in layout])
