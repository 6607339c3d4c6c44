"""Monthly series without their yearly pattern.

Each series is explained by a level per calendar year and an effect per calendar
month.  Only one reading per month counts, so a series has at most twelve rows a
year when it is fitted, however many lines were landed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.parsing import parse_value
from panelforge.operators.cleaning import MIN_YEAR
from panelforge.sources.tables import PanelTables

MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
READING_SCHEMA = "indicator string, country string, month string, value double"


def monthly_readings(tables: PanelTables, min_year: int = MIN_YEAR) -> DataFrame:
    """The newest finite reading of each monthly series and month, as ``indicator, country, month, value``."""
    monthly = tables.indicators.where(F.col("frequency") == "monthly").select(
        F.col("file_name").alias("source_file"), F.col("label").alias("indicator")
    )
    month, value = F.trim("date"), parse_value("value")
    lines = (
        tables.raw.select("source_file", "country", month.alias("month"), value.alias("value"), "landed_at", "line_no")
        .where(F.col("month").rlike(MONTH_PATTERN) & (F.col("month") >= str(min_year)))
        .where(F.abs("value") < float("inf"))
    )
    newest = F.max(F.struct("landed_at", "line_no", "value"))["value"]
    return lines.join(monthly, "source_file").groupBy("indicator", "country", "month").agg(newest.alias("value"))


def month_effects(years: np.ndarray, months: np.ndarray, values: np.ndarray) -> np.ndarray | None:
    """Least-squares effects of the twelve months (0 to 11), which add up to 0.

    None if a month is missing or the effects aren't unique, as when no year
    links two groups of months.
    """
    _, year = np.unique(years, return_inverse=True)
    seen = np.zeros((year.max() + 1, 12))
    seen[year, months] = 1
    size = seen.sum(axis=1)
    within = values - (np.bincount(year, values) / size)[year]
    links = np.diag(seen.sum(axis=0)) - (seen / size[:, None]).T @ seen
    if not seen.any(axis=0).all() or np.linalg.matrix_rank(links) < 11:
        return None
    return np.linalg.solve(links + 1, np.bincount(months, within, minlength=12))


def without_season(readings: DataFrame) -> DataFrame:
    """``readings`` (one per series and month) with ``seasonal``, the month's effect, and ``adjusted``, the rest.

    Both are null for a series whose effects can't be told.
    """

    def adjust(series: pd.DataFrame) -> pd.DataFrame:
        months = series["month"].str[5:].astype(int).to_numpy() - 1
        effects = month_effects(series["month"].str[:4].astype(int).to_numpy(), months, series["value"].to_numpy())
        seasonal = None if effects is None else effects[months]
        return series.assign(seasonal=seasonal, adjusted=None if effects is None else series["value"] - seasonal)

    return (
        readings.select("indicator", "country", "month", "value")
        .groupBy("indicator", "country")
        .applyInPandas(adjust, f"{READING_SCHEMA}, seasonal double, adjusted double")
    )


def seasonal_adjustment(spark: SparkSession, root: str) -> DataFrame:
    """Every monthly series with its yearly pattern and without it, so that neighbouring months can be compared."""
    return without_season(monthly_readings(PanelTables(spark, root)))
