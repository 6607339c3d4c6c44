"""Exact and approximate quantiles per group.

``exact_median`` never gathers a group into one task.  Values are first
collapsed to (group, value, count), which is a partial aggregate.  The
collapsed table is range-partitioned on (group, value), so a hot group is
spread over several partitions, and checkpointed so the range assignment is
fixed.  Running counts are then computed inside each (group, partition) slice,
offset by the totals of the earlier slices of the same group (a table of at
most groups x partitions rows), which gives every distinct value its exact
rank interval.  The median is read off the one or two values whose interval
holds the middle ranks.

``approx_quantiles`` uses Spark's mergeable Greenwald-Khanna sketch
(``percentile_approx``), whose rank error is at most ``1 / accuracy`` of the
group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.keys import join_on_keys
from panelforge.workspace import checkpoint_root


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str = "value", partitions: int | None = None
) -> DataFrame:
    """``(*keys, median, rows)``: the exact median of ``value_col`` per group."""
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = list(keys)
    counts = df.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("cnt"))
    # Without an explicit count, adaptive execution sizes the range partitions;
    # coalescing merges neighbouring ranges, so partition order still follows
    # (group, value) order.
    by_range = (
        counts.repartitionByRange(partitions, *keys, value_col)
        if partitions
        else counts.repartitionByRange(*keys, value_col)
    )
    ranged = (
        by_range
        .withColumn("pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn(
        "local_cum",
        F.sum("cnt").over(
            Window.partitionBy(*keys, "pid")
            .orderBy(value_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    totals = ranged.groupBy(*keys, "pid").agg(F.sum("cnt").alias("slice_total"))
    earlier = Window.partitionBy(*keys).orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "pid",
        F.coalesce(F.sum("slice_total").over(earlier), F.lit(0)).alias("offset"),
        F.sum("slice_total").over(Window.partitionBy(*keys)).alias("n"),
    )
    ranked = join_on_keys(local, offsets, [*keys, "pid"])
    hi = F.col("offset") + F.col("local_cum")
    lo = hi - F.col("cnt") + 1
    k_low = F.floor((F.col("n") + 1) / 2)
    k_high = F.floor(F.col("n") / 2) + 1
    picked = ranked.where(((lo <= k_low) & (k_low <= hi)) | ((lo <= k_high) & (k_high <= hi)))
    picked = picked.select(
        *keys,
        "n",
        F.when((lo <= k_low) & (k_low <= hi), F.col(value_col)).alias("v_low"),
        F.when((lo <= k_high) & (k_high <= hi), F.col(value_col)).alias("v_high"),
    )
    out = picked.groupBy(*keys).agg(
        F.max("v_low").alias("v_low"), F.max("v_high").alias("v_high"), F.max("n").alias("rows")
    )
    median = F.when(F.col("v_low") == F.col("v_high"), F.col("v_low")).otherwise(
        F.col("v_low") / 2 + F.col("v_high") / 2
    )
    return out.select(*keys, median.alias("median"), F.col("rows").cast("bigint").alias("rows"))


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float] = (0.5, 0.9),
    names: Sequence[str] = ("p50", "p90"),
    value_col: str = "value",
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per group, each an actual value of the group."""
    q = F.percentile_approx(value_col, list(probabilities), accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select(*keys, "rows", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
