"""Column expressions used by the readers and reports."""

from tradelens.functions.parsing import (
    field_at,
    int_text,
    is_header,
    money_text,
    parse_field,
    split_line,
    strip_final_cr,
)
from tradelens.functions.text import fold_name, key_text

__all__ = [
    "field_at",
    "fold_name",
    "int_text",
    "is_header",
    "key_text",
    "money_text",
    "parse_field",
    "split_line",
    "strip_final_cr",
]
