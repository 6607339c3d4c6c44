"""Aggregates over trusted observations.

All of them group by low-cardinality keys (series, year, decade), so Spark runs
them as a partial aggregate before the shuffle and a final one after: each task
ships one small state per group, however skewed the input.  Means are
unweighted over rows, so sub-annual rows weigh more unless
``annual_rollup`` is applied first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ("indicator", "country")


def summarize(
    df: DataFrame, keys: Sequence[str] = SERIES, value_col: str = "value"
) -> DataFrame:
    """One unrounded mean per group, named ``avg_value``."""
    return df.groupBy(*keys).agg(F.avg(value_col).alias("avg_value"))


def annual_rollup(df: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """One mean per series and year: ``annual_mean`` and its ``rows``."""
    return df.groupBy(*keys, F.col("date").alias("year")).agg(
        F.avg("value").alias("annual_mean"), F.count(F.lit(1)).alias("rows")
    )


def decade_of(year_col: str = "date"):
    return (F.col(year_col) - F.pmod(F.col(year_col), F.lit(10))).cast("int")


def decade_averages(df: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Mean and row count per series and decade."""
    return df.groupBy(*keys, decade_of().alias("decade")).agg(
        F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("rows")
    )


def series_coverage(df: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """First and last year, distinct years, gaps between them and row count."""
    return (
        df.groupBy(*keys)
        .agg(
            F.min("date").alias("first_year"),
            F.max("date").alias("last_year"),
            F.count_distinct("date").alias("years"),
            F.count(F.lit(1)).alias("rows"),
        )
        .select(
            *keys,
            "first_year",
            "last_year",
            "years",
            (F.col("last_year") - F.col("first_year") + 1 - F.col("years")).cast("bigint").alias("gaps"),
            "rows",
        )
    )
