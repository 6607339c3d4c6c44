"""Named queries that run the streaming jobs over the panel tables.

Each one streams a table to completion (``availableNow``) into a fresh run
folder with its own checkpoint, then reads the final result from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.plans.reference_sql import missing_sql, value_sql, year_sql
from panelforge.sources.tables import RAW, RESPONSES, PanelTables, table_path
from panelforge.streaming import jobs
from panelforge.workspace import run_folder


def stream_landing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per source file and landing day, counted as the raw table streams in."""
    base = run_folder(spark, "stream")
    q = jobs.start_landing_counts(
        jobs.read_stream(spark, table_path(root, RAW)),
        f"{base}/out",
        f"{base}/checkpoint",
        jobs.landing_span(PanelTables(spark, root).raw),
    )
    jobs.await_without_loss(q)
    return jobs.read_landing_counts(spark, f"{base}/out")


def stream_series_summary(spark: SparkSession, root: str) -> DataFrame:
    """Running mean per indicator and country over every streamed raw line."""
    base = run_folder(spark, "stream")
    t = PanelTables(spark, root)
    q = jobs.start_series_summary(
        jobs.read_stream(spark, table_path(root, RAW)), t.indicators, f"{base}/out", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return jobs.read_latest_complete(spark, f"{base}/out")


def stream_quarantine_counts(spark: SparkSession, root: str) -> DataFrame:
    """Dropped raw lines per source file and reason, counted as the table streams in."""
    base = run_folder(spark, "stream")
    q = jobs.start_quarantine_counts(
        jobs.read_stream(spark, table_path(root, RAW)), f"{base}/out", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return jobs.read_latest_complete(spark, f"{base}/out")


def stream_responses_to_raw(spark: SparkSession, root: str) -> DataFrame:
    """Accepted observations landed from the streamed responses."""
    base = run_folder(spark, "stream")
    t = PanelTables(spark, root)
    q = jobs.start_responses_to_raw(
        jobs.read_stream(spark, table_path(root, RESPONSES)),
        t.indicators,
        f"{base}/raw",
        f"{base}/quarantine",
        f"{base}/checkpoint",
    )
    q.awaitTermination()
    return jobs.read_landed(spark, f"{base}/raw")


# ------------------------------------------------- reference SQL (DuckDB)

STREAM_LANDING_COUNTS_SQL = """
SELECT source_file, CAST(landed_at AS DATE) AS day, count(*) AS lines FROM raw_observations GROUP BY 1, 2"""

STREAM_SERIES_SUMMARY_SQL = f"""
WITH typed AS (
  SELECT c.label AS indicator, r.country, {year_sql('r.date')} AS year, {value_sql('r.value')} AS value
  FROM raw_observations r LEFT JOIN indicator_catalog c ON c.file_name = r.source_file
)
SELECT indicator, country, avg(value) AS avg_value, count(*) AS rows FROM typed
WHERE NOT {missing_sql('value')} AND year >= 2000 GROUP BY 1, 2"""

STREAM_QUARANTINE_COUNTS_SQL = f"""
WITH typed AS (SELECT source_file, {year_sql('date')} AS y, {value_sql('value')} AS v FROM raw_observations),
reasons AS (
  SELECT source_file, CASE WHEN {missing_sql('v')} THEN 'bad_value' WHEN y IS NULL THEN 'bad_year'
                           WHEN y < 2000 THEN 'before_cutoff' END AS reason FROM typed
)
SELECT source_file, reason, count(*) AS lines FROM reasons WHERE reason IS NOT NULL GROUP BY 1, 2"""
