"""Exact-match filters and the listed-value projection.

Equality on plain columns stays a simple predicate, so Catalyst pushes it
into the Parquet scan (``PushedFilters``) and skips row groups by statistics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def where_equals(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case, spaces and Unicode form matter)."""
    return df.where(F.col(column) == F.lit(value))


def where_all(df: DataFrame, equalities: Mapping[str, Any]) -> DataFrame:
    """Rows matching every ``column == value`` pair at once."""
    if not equalities:
        return df
    cond = None
    for column, value in equalities.items():
        term = F.col(column) == F.lit(value)
        cond = term if cond is None else cond & term
    return df.where(cond)


def value_if_listed(key: str | Column, allowed: Sequence[str], value: str | Column,
                    default: Any = 0) -> Column:
    """``value`` where ``key`` is one of ``allowed``, else ``default``; no row is dropped.

    The result keeps the value's type, and a null value on a listed key stays null.
    """
    key = F.col(key) if isinstance(key, str) else key
    value = F.col(value) if isinstance(value, str) else value
    return F.when(key.isin(list(allowed)), value).otherwise(F.lit(default))
