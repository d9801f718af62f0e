"""Readers of trade lines and tables, and the report-file sink."""

from tradelens.sources.lines import (
    drop_header,
    parse_lines,
    project_fields,
    quarantine_reason,
    read_lines,
    read_transactions,
)
from tradelens.sources.report_sink import read_report_lines, write_report
from tradelens.sources.tables import TABLES, read_table

__all__ = [
    "TABLES",
    "drop_header",
    "parse_lines",
    "project_fields",
    "quarantine_reason",
    "read_lines",
    "read_report_lines",
    "read_table",
    "read_transactions",
    "write_report",
]
