"""Harmonising the hand-kept side files onto the panel columns.

Side files carry ``fecha_emision`` (``DD/MM/YYYY`` or ``YYYY-MM-DD``),
``territorio`` and ``tasa_o_valor`` (a number with a decimal comma and dots
as thousands separators).  None of these names matches a panel column, so
without this mapping their readings never reach the trusted zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.functions.parsing import NUMBER_PATTERN, is_missing_value

DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def side_year(c: str = "fecha_emision"):
    col = F.col(c)
    return (
        F.when(col.rlike(DAY_FIRST), F.substring_index(col, "/", -1).cast("int"))
        .when(col.rlike(ISO_DATE), F.substring_index(col, "-", 1).cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def side_value(c: str = "tasa_o_valor"):
    text = F.replace(F.replace(F.col(c), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")).otherwise(
        F.lit(None).cast("double")
    )


def harmonise(side: DataFrame, min_year: int = 2000) -> DataFrame:
    """``indicator, country, year, value`` from labelled side-file lines."""
    typed = side.select(
        "indicator",
        F.trim(F.col("territorio")).alias("country"),
        side_year().alias("year"),
        side_value().alias("value"),
    )
    return typed.where((F.col("year") >= min_year) & ~is_missing_value("value"))
