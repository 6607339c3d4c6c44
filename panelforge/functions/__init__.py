"""Column expressions shared by every job."""

from panelforge.functions.parsing import (
    date_prefix,
    is_missing_value,
    parse_value,
    parse_year,
    strip_thousands,
)

__all__ = [
    "date_prefix",
    "is_missing_value",
    "parse_value",
    "parse_year",
    "strip_thousands",
]
