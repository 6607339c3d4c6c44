"""Cleaning rules for the text columns of the raw zone.

Every raw column is text.  The trusted zone keeps a year (``date`` INT) and a
value (DOUBLE).  The rules below are plain JVM expressions, so Catalyst keeps
them inside whole-stage code generation and they cost nothing extra at scale.

* The year is the text before the first hyphen, trimmed.  Digits with an
  optional leading ``+`` and an optional ``.digits`` fraction give the integer
  part; anything else, and numbers above the 32-bit range, give null.  So
  ``2024-05-31`` gives 2024, ``31-05-2024`` gives 31 (and is later dropped by
  the year cutoff), ``31/05/2024`` and ``2024Q1`` give null.
* A comma is always a thousands separator: it is removed before the value is
  read.  A decimal comma is therefore misread (``9,25`` gives 925.0); sources
  that use one must be normalised first (see ``operators.side_files``).
* A value is a decimal number with optional sign, fraction and exponent, or
  ``Infinity`` / ``-Infinity`` / ``NaN``, with blanks around allowed.  Anything
  else (``n/a``, ``12.5%``, HTML error text, empty text) gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647

# Year text after trimming: digits, optional leading '+', optional '.digits'.
YEAR_PATTERN = r"^\+?([0-9]+)(\.[0-9]+)?\z"

# Numeric text accepted by the value rule (after commas are removed).
NUMBER_PATTERN = (
    r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity|NaN)\s*\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_prefix(c: Column | str) -> Column:
    """Everything before the first '-', or the whole text when there is none."""
    return F.substring_index(_col(c), "-", 1)


def parse_year(c: Column | str) -> Column:
    """Integer year of a date text by the cleaning rule, or null."""
    text = F.trim(date_prefix(c))
    digits = F.regexp_extract(text, YEAR_PATTERN, 1).try_cast("bigint")
    return (
        F.when(text.rlike(YEAR_PATTERN) & (digits <= F.lit(INT_MAX)), digits.cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def strip_thousands(c: Column | str) -> Column:
    """The text with every comma removed."""
    return F.replace(_col(c), F.lit(","), F.lit(""))


def parse_value(c: Column | str) -> Column:
    """Double value of a value text after removing commas, or null."""
    text = strip_thousands(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")).otherwise(
        F.lit(None).cast("double")
    )


def is_missing_value(c: Column | str) -> Column:
    """True when a parsed value is null or NaN (Infinity is a value)."""
    v = _col(c)
    return v.isNull() | F.isnan(v)
