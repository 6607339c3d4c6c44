"""Where the corpus operators read their tables and keep intermediate ones."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelforge.workspace import discard, stored

__all__ = ["discard", "stored", "table"]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The corpus table ``name`` below ``root``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))
