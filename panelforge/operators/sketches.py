"""Approximate counting over the landing history.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): a fixed-size,
  mergeable register array per group, so the partial aggregate ships a few
  kilobytes per group and task however many lines a file holds.
* Heavy hitters: a country text can only hold a share of the lines if its count
  reaches ``share * N``.  Counting per text is itself a partial aggregate
  (one small state per distinct text per task), which is cheaper than any
  sketch here and exact, so the reported counts carry no error at all.  ``N``
  is a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per(
    df: DataFrame, group: str, col: str, out: str, rsd: float = 0.01
) -> DataFrame:
    """``group, lines, <out>``: exact line count and HLL++ estimate of distinct ``col``."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(col, rsd).alias(out),
    )


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01) -> DataFrame:
    """Non-null values of ``col`` holding at least ``share`` of all rows, with counts."""
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("lines") >= F.lit(share) * total)
