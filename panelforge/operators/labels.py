"""Catalogue lookups: trusted labels, extractor names and API codes.

The catalogue has one row per indicator source (a few dozen rows), so the
lookups are joins with a small dimension table.  Spark sizes that table from
its file statistics and broadcasts it, leaving the observation side unshuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_key(catalog: DataFrame, key: str, value_col: str) -> DataFrame:
    """``key, value_col`` with one row per key: the row with the smallest id.

    Only the catalogue id is unique; should two rows name the same file or
    code, a plain join would repeat every observation of it.
    """
    order = ["indicator_id", value_col] if "indicator_id" in catalog.columns else [value_col]
    best = F.min(F.struct(*order)).alias("__best")
    return catalog.groupBy(key).agg(best).select(key, F.col(f"__best.{value_col}").alias(value_col))


def tag_indicator(
    df: DataFrame,
    catalog: DataFrame,
    file_col: str = "source_file",
    label_col: str = "label",
    out_col: str = "indicator",
) -> DataFrame:
    """Set ``out_col`` to the catalogue label of each row's file.

    Any existing ``out_col`` (a stale extractor name, or null) is replaced, and
    its position in the schema is kept.  A file missing from the catalogue gets
    a null label.  Row count is preserved.
    """
    lookup = one_per_key(catalog, "file_name", label_col).select(
        F.col("file_name").alias("__file"), F.col(label_col).alias("__label")
    )
    joined = df.join(lookup, F.col(file_col) == F.col("__file"), "left")
    cols = [
        F.col("__label").alias(out_col) if c == out_col else F.col(c) for c in df.columns
    ]
    if out_col not in df.columns:
        cols.append(F.col("__label").alias(out_col))
    return joined.select(*cols)


def label_by_api_code(
    df: DataFrame,
    catalog: DataFrame,
    code_col: str = "indicator_code",
    label_col: str = "label",
    out_col: str = "indicator",
) -> DataFrame:
    """Add ``out_col``: the catalogue ``label_col`` of each row's API code."""
    lookup = one_per_key(catalog.where(F.col("api_code").isNotNull()), "api_code", label_col).select(
        F.col("api_code").alias("__code"), F.col(label_col).alias(out_col)
    )
    return df.join(lookup, F.col(code_col) == F.col("__code"), "left").drop("__code")
