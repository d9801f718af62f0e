"""Raw delimited trade lines: scanning, header removal and typed parsing.

A delivered trade file is `;`-separated text with no quoting. Lines are
kept as one ``value`` string column until a report needs fields; then
``parse_lines`` splits once and types only the fields the plan uses (the
optimizer prunes the rest).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.parsing import (
    INT_PATTERN,
    MONEY_PATTERN,
    field_at,
    is_header,
    parse_field,
    split_line,
    strip_final_cr,
)
from tradelens.schema import FIELD_SEPARATOR, HEADER_PREFIX, TRADE_FIELD_COUNT, TRADE_LAYOUT, Field

_PARTS = "__parts"


def scan_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Rows ``(file_name, value)`` of text files as they are, lines ending at ``\\n`` only."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.option("lineSep", "\n").text(paths).select(F.col("_metadata.file_name").alias("file_name"), "value")


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Scan text files into rows ``(file_name, value)``, one per line.

    Lines end at ``\\n`` only; one final ``\\r`` of a CRLF file is removed so
    it never leaks into the last field. Blank lines are rows. ``file_name`` is
    the file's base name, taken from the scan's file metadata.
    """
    return scan_lines(spark, paths).withColumn("value", strip_final_cr("value"))


def drop_header(lines: DataFrame, value_col: str = "value", prefix: str = HEADER_PREFIX) -> DataFrame:
    """Remove every header line, wherever it occurs; a headerless file loses nothing."""
    return lines.where(~is_header(value_col, prefix))


def _with_parts(lines: DataFrame, value_col: str, sep: str) -> DataFrame:
    return lines.withColumn(_PARTS, split_line(strip_final_cr(value_col), sep))


def _strict_violation(parts: Column, layout: Sequence[Field], min_fields: int) -> Column:
    """Null for a well-formed line, else the reason it is malformed."""
    checks = [(F.size(parts) < min_fields, F.lit(f"fewer than {min_fields} fields"))]
    for f in layout:
        if f.kind == "string":
            continue
        text = field_at(parts, f.position)
        pattern = INT_PATTERN if f.kind == "int" else MONEY_PATTERN
        bad = ~text.rlike(pattern)
        if f.optional:
            bad = (text != "") & bad
        checks.append((bad, F.lit(f"bad {f.kind} in field {f.position} ({f.name})")))
    reason = F.when(checks[0][0], checks[0][1])
    for cond, msg in checks[1:]:
        reason = reason.when(cond, msg)
    return reason


def project_fields(lines: DataFrame, layout: Sequence[Field] = TRADE_LAYOUT, *,
                   value_col: str = "value", keep: Sequence[str] = (),
                   sep: str = FIELD_SEPARATOR, strict: bool = False) -> DataFrame:
    """Pick fields by position and type them with a caller's layout.

    Absent fields are null. Lenient mode turns malformed numbers into nulls.
    Strict mode fails the whole query on the first short line or bad number:
    the check is a filter, so it runs even when later projections prune the
    field it guards.
    """
    parsed = _with_parts(lines, value_col, sep)
    parts = F.col(_PARTS)
    if strict:
        min_fields = max(TRADE_FIELD_COUNT if layout is TRADE_LAYOUT else 0,
                         max(f.position for f in layout) + 1)
        reason = _strict_violation(parts, layout, min_fields)
        parsed = parsed.where(F.when(reason.isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed trade line: "), reason, F.lit(": "),
                                   F.col(value_col)))))
    return parsed.select(*keep, *[parse_field(field_at(parts, f.position), f.kind).alias(f.name)
                                  for f in layout])


def parse_lines(lines: DataFrame, *, value_col: str = "value", keep: Sequence[str] = (),
                strict: bool = False, layout: Sequence[Field] = TRADE_LAYOUT,
                sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Drop header lines, then parse the rest into typed trade rows.

    One row per non-header line; repeated lines give repeated rows. Fields
    past the layout are ignored.
    """
    return project_fields(drop_header(lines, value_col), layout, value_col=value_col,
                          keep=keep, strict=strict, sep=sep)


def read_transactions(spark: SparkSession, paths: str | Sequence[str], *, strict: bool = False,
                      layout: Sequence[Field] = TRADE_LAYOUT, sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Read delimited trade files straight into typed rows (scan, drop headers, parse)."""
    lines = drop_header(scan_lines(spark, paths))  # parsing removes the one final carriage return
    return project_fields(lines, layout, sep=sep, strict=strict)


def _first_fault(parts: Column) -> Column:
    """The first reason why a split trade line cannot be fully parsed, or null."""
    def bad_optional(pos: int) -> Column:
        text = field_at(parts, pos)
        return (text != "") & ~text.rlike(MONEY_PATTERN)

    return (F.when((F.size(parts) == 1) & (field_at(parts, 0) == ""), F.lit("blank"))
            .when(F.size(parts) < TRADE_FIELD_COUNT, F.lit("short"))
            .when(F.size(parts) > TRADE_FIELD_COUNT, F.lit("extra_fields"))
            .when(~field_at(parts, 1).rlike(INT_PATTERN), F.lit("bad_year"))
            .when(~field_at(parts, 5).rlike(MONEY_PATTERN), F.lit("bad_trade_usd"))
            .when(bad_optional(6) | bad_optional(8), F.lit("bad_number")))


def quarantine_reason(value_col: str = "value", sep: str = FIELD_SEPARATOR) -> Column:
    """Why a trade line cannot be fully parsed, or null when it can.

    The first that applies of: ``blank``, ``short`` (fewer than ten fields),
    ``extra_fields`` (more than ten), ``bad_year``, ``bad_trade_usd`` and
    ``bad_number`` (a non-empty weight or quantity that is not a number).
    """
    return _first_fault(split_line(strip_final_cr(value_col), sep))


def classify_lines(lines: DataFrame, keep: Sequence[str] = (), sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Non-header lines with ``keep``, the typed trade fields, ``value`` and its ``reason`` for quarantine, null if good.

    Each line is split once for all of them.
    """
    split = _with_parts(drop_header(lines), "value", sep)
    typed = [parse_field(field_at(F.col(_PARTS), f.position), f.kind).alias(f.name) for f in TRADE_LAYOUT]
    return split.select(*keep, *typed, "value", _first_fault(F.col(_PARTS)).alias("reason"))
