"""Landing selection: which raw lines the raw zone holds at a moment.

A later landing of a file replaces the earlier one, so the raw zone holds, per
file, only the lines that carry the file's greatest ``landed_at``.  Landings can
reach storage out of order, so "latest" is decided by the timestamp, never by
storage order.

The latest timestamp per file is a two-column partial aggregate (one row per
file), written as a table of its own and joined back with a left-semi join.
Spark plans the join with that table's real size, so it broadcasts it and leaves
the raw lines where they are.  An aggregate inside the query would be planned as
large as the raw lines and have them all shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.workspace import stored


def latest_landing(
    df: DataFrame, file_col: str = "source_file", ts_col: str = "landed_at"
) -> DataFrame:
    """Lines whose ``ts_col`` equals the greatest ``ts_col`` of their file."""
    latest = stored(latest_landing_times(df, file_col, ts_col), "latest-landings")
    return df.join(latest, [file_col, ts_col], "left_semi").select(*df.columns)


def landing_as_of(
    df: DataFrame,
    as_of: dt.datetime | str,
    file_col: str = "source_file",
    ts_col: str = "landed_at",
) -> DataFrame:
    """The raw zone as it stood at ``as_of``: latest landing not after it."""
    # A wall-clock text literal: a datetime literal would pass through the
    # Python process's time zone and shift when the session zone differs.
    text = as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else str(as_of)
    known = df.where(F.col(ts_col) <= F.lit(text).cast("timestamp_ntz"))
    return latest_landing(known, file_col, ts_col)


def latest_landing_times(
    df: DataFrame, file_col: str = "source_file", ts_col: str = "landed_at"
) -> DataFrame:
    """One row per file with its current landing time."""
    return df.groupBy(file_col).agg(F.max(ts_col).alias(ts_col))
