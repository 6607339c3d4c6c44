"""Typing and filtering raw lines into trusted observations.

The order of the rules matters and follows the trusted zone's definition:
values are parsed first and dropped second (so unreadable text is dropped with
blanks), NaN is dropped while infinities and negatives stay, and the year
cutoff is inclusive with no upper bound.  Tables are bags: nothing here
deduplicates, so repeated lines each give a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions.parsing import is_missing_value, parse_value, parse_year

MIN_YEAR = 2000


def empty_as_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == F.lit(""), F.lit(None).cast("string")).otherwise(col)


def drop_missing_values(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse ``value_col`` to a double and drop rows where it is null or NaN."""
    typed = df.withColumn(value_col, parse_value(value_col))
    return typed.where(~is_missing_value(value_col))


def filter_min_year(
    df: DataFrame, min_year: int = MIN_YEAR, date_col: str = "date"
) -> DataFrame:
    """Replace ``date_col`` by its parsed year and keep years >= ``min_year``."""
    typed = df.withColumn(date_col, parse_year(date_col))
    return typed.where(F.col(date_col) >= F.lit(min_year))


def clean_observations(
    df: DataFrame,
    min_year: int = MIN_YEAR,
    keys: tuple[str, ...] = ("indicator", "country"),
    empty_country_as_null: bool = True,
) -> DataFrame:
    """Trusted rows ``(*keys, date INT, value DOUBLE)`` from labelled raw lines.

    ``date`` holds the year.  Rows are kept when the value is neither null nor
    NaN and the year is at least ``min_year``.
    """
    cols = [
        empty_as_null(k).alias(k) if (k == "country" and empty_country_as_null) else F.col(k)
        for k in keys
    ]
    typed = df.select(
        *cols, parse_year("date").alias("date"), parse_value("value").alias("value")
    )
    return typed.where(~is_missing_value("value") & (F.col("date") >= F.lit(min_year)))


def usable_observations(
    df: DataFrame, extra: tuple[str, ...] = (), keys: tuple[str, ...] = ("indicator", "country")
) -> DataFrame:
    """Rows ``(*keys, year, value, *extra)`` with a year and a value, no cutoff."""
    typed = df.select(
        *keys, parse_year("date").alias("year"), parse_value("value").alias("value"), *extra
    )
    return typed.where(F.col("year").isNotNull() & ~is_missing_value("value"))


def drop_reason(min_year: int = MIN_YEAR, date_col: str = "date", value_col: str = "value") -> Column:
    """First rule a raw line fails, or null when the trusted zone keeps it.

    ``bad_value`` (value null or NaN), then ``bad_year`` (no year), then
    ``before_cutoff`` (year below ``min_year``).
    """
    value = parse_value(value_col)
    year = parse_year(date_col)
    return (
        F.when(is_missing_value(value), F.lit("bad_value"))
        .when(year.isNull(), F.lit("bad_year"))
        .when(year < F.lit(min_year), F.lit("before_cutoff"))
    )
