"""How a panel changes from one landing of a file to the next.

A landing is the file's whole content until the next one.  Everything here works
on one row per series, year and landing, which Spark aggregates before it
shuffles, so a landing's lines are never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.keys import join_on_keys
from panelforge.operators.series import finite_points, forecast_next, linear_trend

SERIES = ("indicator", "country")
LANDING = ("source_file", "landed_at")


def bag_signature(value: str) -> Column:
    """Aggregate that is equal for groups holding the same values equally often, in any order.

    Two sums of independent 64-bit hashes and the count stand for the values.
    """
    number = F.col(value) + F.lit(0.0)  # -0.0 becomes 0.0
    sums = [F.sum(F.xxhash64(number, F.lit(salt)).cast("decimal(20,0)")) for salt in (0, 1)]
    return F.struct(F.count(F.lit(1)), *sums)


def annual_states(observations: DataFrame) -> DataFrame:
    """``observations(source_file, landed_at, indicator, country, date, value)`` by landing, series and year.

    Each row has annual_mean, rows and ``held``, which tells whether two landings hold the same values.
    """
    return observations.groupBy(*LANDING, *SERIES, F.col("date").alias("year")).agg(
        F.avg("value").alias("annual_mean"), F.count(F.lit(1)).alias("rows"), bag_signature("value").alias("held")
    )


def landing_sequence(lines: DataFrame) -> DataFrame:
    """``source_file, landed_at, place, next_landed_at`` for each landing of each file, in order."""
    order = Window.partitionBy("source_file").orderBy("landed_at")
    return (
        lines.select(*LANDING)
        .distinct()
        .select(
            *LANDING, F.row_number().over(order).alias("place"), F.lead("landed_at").over(order).alias("next_landed_at")
        )
    )


def validity_intervals(states: DataFrame, landings: DataFrame) -> DataFrame:
    """Unbroken runs of landings that hold the same values for a series and year.

    ``valid_from`` is the run's first landing, ``valid_to`` the file's next landing
    after it, null if the run still holds.
    """
    keys = ["source_file", *SERIES, "year"]
    order = Window.partitionBy(*keys).orderBy("place")
    follows = (F.lag("place").over(order) == F.col("place") - 1) & (F.lag("held").over(order) == F.col("held"))
    placed = states.join(landings, list(LANDING)).withColumn("starts", (~F.coalesce(follows, F.lit(False))).cast("int"))
    runs = placed.withColumn("run", F.sum("starts").over(order)).groupBy(*keys, "run")
    ends = runs.agg(
        F.min(F.struct("place", "annual_mean", "rows", "landed_at")).alias("first"),
        F.max(F.struct("place", "next_landed_at")).alias("last"),
    )
    return ends.select(
        *SERIES,
        "year",
        "first.annual_mean",
        "first.rows",
        F.col("first.landed_at").alias("valid_from"),
        F.col("last.next_landed_at").alias("valid_to"),
    )


def replayed_forecasts(states: DataFrame, landings: DataFrame) -> DataFrame:
    """Forecasts from every past landing beside what the latest landing holds for their year.

    All landings are fitted in one aggregation.  ``naive`` repeats the last finite
    annual mean, ``actual`` is finite.
    """
    placed = states.join(landings, list(LANDING))
    series = ["source_file", *SERIES]
    past = placed.filter(F.col("next_landed_at").isNotNull())
    fitted = linear_trend(past, [*series, "landed_at"])
    forecasts = forecast_next(fitted, [*series, "landed_at", "last_mean"]).withColumnRenamed("last_mean", "naive")
    actual = finite_points(placed.filter(F.col("next_landed_at").isNull())).select(
        *series, F.col("year").alias("target_year"), F.col("annual_mean").alias("actual")
    )
    return join_on_keys(forecasts, actual, [*series, "target_year"])
