"""Expressions that turn one delimited text line into typed fields.

All of them are built-in Spark expressions, so parsing runs inside the
scan's whole-stage generated code with no Python in the row path.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.schema import FIELD_SEPARATOR, HEADER_PREFIX, MONEY

# An integer field: optional sign, then digits only (no spaces).
INT_PATTERN = r"^[+-]?[0-9]+\z"

# A money field: optional minus, digits, optionally a point and one or two decimals.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_final_cr(line: Column | str) -> Column:
    """The line without one final carriage return (files with CRLF endings)."""
    line = _col(line)
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def is_header(line: Column | str, prefix: str = HEADER_PREFIX) -> Column:
    """True for header lines: the line starts with ``prefix``, case-sensitively."""
    return _col(line).startswith(prefix)


def split_line(line: Column | str, sep: str = FIELD_SEPARATOR) -> Column:
    """Split on every separator, keeping empty fields, with no quoting or trimming."""
    return F.split(_col(line), re.escape(sep), -1)


def field_at(parts: Column | str, position: int) -> Column:
    """Field ``position`` (from 0) of a split line, null when the line is shorter."""
    return F.get(_col(parts), F.lit(position))


def int_text(text: Column) -> Column:
    """The integer a field spells (``02016`` is 2016), else null."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def money_text(text: Column) -> Column:
    """The exact decimal(20,2) a field spells, else null (``NaN``, ``1,250.00``, empty)."""
    return F.when(text.rlike(MONEY_PATTERN), text.try_cast(MONEY))


def parse_field(text: Column, kind: str) -> Column:
    """Type a field by its layout kind: ``string``, ``int`` or ``money``."""
    if kind == "string":
        return text
    if kind == "int":
        return int_text(text)
    if kind == "money":
        return money_text(text)
    raise ValueError(f"unknown field kind {kind!r}")
