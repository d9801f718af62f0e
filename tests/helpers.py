"""Shared test helpers: data folders, DuckDB oracle runs and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLE_NAMES = ("trade_lines", "trade_records", "trade_files", "value_summaries", "commodity_codes")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return root.rstrip("/")


def data_dir(name: str) -> str:
    return f"{data_root()}/{name}"


def duck_rows(sql: str, folder: str) -> list[tuple]:
    """Run ``sql`` on DuckDB over views named like the tables of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, (int, float, Decimal)) else v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: list, expected: list, ordered: bool = False) -> None:
    """Compare two row lists as multisets (or in order), floats with a relative tolerance."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for x, y in zip(a, e):
        assert _close(x, y), f"row {x} != expected {y}"


def assert_matches_sql(df, sql: str, folder: str, ordered: bool = False) -> None:
    """The Spark result equals DuckDB's for ``sql`` over the same tables."""
    assert_same_rows([tuple(r) for r in df.collect()], duck_rows(sql, folder), ordered)
