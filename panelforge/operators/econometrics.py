"""Price levels and panel regressions from yearly values of many countries."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_levels(inflation: DataFrame, base_year: int) -> DataFrame:
    """``year, price_level`` chained from ``inflation(year, value)`` in percent, 1 in ``base_year``.

    The chain runs both ways and stops at the first year whose inflation is absent,
    infinite or -100 or less.  Each year occurs once, so the table has at most one
    row per calendar year.
    """
    rates = inflation.filter((F.col("value") > -100) & (F.col("value") < float("inf")))
    later = F.col("year") > base_year
    steps = rates.select(
        F.when(later, F.col("year")).otherwise(F.col("year") - 1).alias("year"),
        later.alias("later"),
        F.when(later, F.col("year") - base_year).otherwise(base_year - F.col("year") + 1).alias("step"),
        (1 + F.col("value") / 100).alias("growth"),
    )
    outwards = Window.partitionBy("later").orderBy("step")
    chained = steps.select(
        "year",
        "later",
        (F.row_number().over(outwards) == F.col("step")).alias("linked"),
        F.product("growth").over(outwards).alias("growth"),
    ).filter("linked")
    level = F.when(F.col("later"), F.col("growth")).otherwise(1 / F.col("growth"))
    base = inflation.sparkSession.createDataFrame([(base_year, 1.0)], "year int, price_level double")
    return base.union(chained.select("year", level))


def within_regression(rows: DataFrame, dependent: str, regressors: Sequence[str], group: str) -> DataFrame:
    """Least squares of ``dependent`` on ``regressors`` with a constant of its own for every ``group``.

    Returns regressor, coefficient, std_error, observations and countries (the number
    of groups).  Errors may be related within a group; the standard errors allow for
    it, without a small-sample correction.  Coefficient and error are null if the
    data don't determine the coefficients.

    Each group is reduced to its cross products, and these to one small matrix, the
    only thing that reaches the driver.
    """
    k = len(regressors)
    x = [F.col(f"`{name}`") for name in regressors]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    n = F.count(F.lit(1))
    sums = rows.groupBy(group).agg(
        n.alias("n"),
        *[(F.covar_pop(x[i], x[j]) * n).alias(f"x{i}_{j}") for i, j in pairs],
        *[(F.covar_pop(x[i], F.col(f"`{dependent}`")) * n).alias(f"xy{i}") for i in range(k)],
        *[F.sum(x[i] * x[i]).alias(f"size{i}") for i in range(k)],
    )
    moments = [f"x{i}_{j}" for i, j in pairs] + [f"xy{i}" for i in range(k)] + [f"size{i}" for i in range(k)]
    total = sums.agg(*[F.sum(c).alias(c) for c in ("n", *moments)], F.count(F.lit(1)).alias("groups")).first()

    squares = np.zeros((k, k))
    for i, j in pairs:
        squares[i, j] = squares[j, i] = total[f"x{i}_{j}"] or 0.0
    products = np.array([total[f"xy{i}"] or 0.0 for i in range(k)])
    sizes = np.array([total[f"size{i}"] or 0.0 for i in range(k)])
    results = [(None, None)] * k
    if _determined(squares, sizes):
        scale = 1 / np.sqrt(np.diag(squares))
        inverse = np.linalg.inv(squares * np.outer(scale, scale)) * np.outer(scale, scale)
        beta = inverse @ products
        # Of a group's residuals only their products with the regressors are needed.
        unexplained = [
            F.col(f"xy{i}") - sum(F.col(f"x{min(i, j)}_{max(i, j)}") * float(beta[j]) for j in range(k)) for i in range(k)
        ]
        spread = sums.agg(*[F.sum(unexplained[i] * unexplained[j]).alias(f"b{i}_{j}") for i, j in pairs]).first()
        middle = np.zeros((k, k))
        for i, j in pairs:
            middle[i, j] = middle[j, i] = spread[f"b{i}_{j}"]
        errors = np.sqrt(np.diag(inverse @ middle @ inverse))
        results = [(float(b), float(e)) for b, e in zip(beta, errors, strict=True)]
    return rows.sparkSession.createDataFrame(
        [(name, *result, total["n"] or 0, total["groups"]) for name, result in zip(regressors, results, strict=True)],
        "regressor string, coefficient double, std_error double, observations long, countries long",
    )


def _determined(squares: np.ndarray, sizes: np.ndarray) -> bool:
    """Whether the regressors vary within groups and none is a combination of others, up to rounding."""
    variation = np.diag(squares)
    if not (variation > 1e-28 * sizes).all():
        return False
    scale = 1 / np.sqrt(variation)
    return np.linalg.eigvalsh(squares * np.outer(scale, scale))[0] > 1e-10
