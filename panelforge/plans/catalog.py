"""Checks of the sources against the catalogue, runs and side files.

These reports aggregate the landing tables down to one row per file, batch or
month before anything is joined to the catalogue or to the run log, so the
joins are between small tables whatever the size of the raw zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators.labels import tag_indicator
from panelforge.operators.landings import latest_landing
from panelforge.operators.side_files import harmonise
from panelforge.plans.reference_sql import CURRENT_RAW_CTE, missing_sql, value_sql, year_sql
from panelforge.sources.tables import PanelTables

PANEL_HEADER = ("country", "date", "value")
SIDE_HEADER = ("fecha_emision", "territorio", "tasa_o_valor", "nota")


def current_line_counts(tables: PanelTables) -> DataFrame:
    """``file_name, lines, kind``: lines of each file's current landing."""
    raw = (
        latest_landing(tables.raw)
        .groupBy(F.col("source_file").alias("file_name"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.max(F.col("indicator").isNotNull()).alias("labelled"),
        )
        .withColumn("kind", F.lit("raw"))
    )
    side = (
        latest_landing(tables.side_rows, file_col="file_name")
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("labelled", F.lit(False))
        .withColumn("kind", F.lit("side"))
    )
    return raw.unionByName(side)


def missing_required_sources(spark: SparkSession, root: str) -> DataFrame:
    """Each catalogued source with its current line count; required and absent blocks."""
    t = PanelTables(spark, root)
    counts = current_line_counts(t).groupBy("file_name").agg(F.sum("lines").alias("lines"))
    joined = t.indicators.join(counts, "file_name", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    present = lines > 0
    return joined.select(
        "label",
        "file_name",
        "required",
        present.alias("present"),
        lines.alias("lines"),
        (F.col("required") & ~present).alias("blocking"),
    )


def blocking_sources(report: DataFrame) -> list[str]:
    """File names of required sources that are absent (bounded by the catalogue)."""
    return [r.file_name for r in report.where(F.col("blocking")).select("file_name").collect()]


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per current source, its header and which panel columns it lacks."""
    t = PanelTables(spark, root)
    counts = current_line_counts(t).join(t.indicators.select("file_name"), "file_name", "left_semi")
    raw_header = F.when(
        F.col("labelled"), F.array(*[F.lit(c) for c in (*PANEL_HEADER, "indicator")])
    ).otherwise(F.array(*[F.lit(c) for c in PANEL_HEADER]))
    header = F.when(F.col("kind") == "raw", raw_header).otherwise(F.array(*[F.lit(c) for c in SIDE_HEADER]))
    framed = counts.select("file_name", header.alias("header"))
    missing = F.filter(F.array(*[F.lit(c) for c in PANEL_HEADER]), lambda c: ~F.array_contains(F.col("header"), c))
    return framed.select(
        "file_name",
        "header",
        missing.alias("missing"),
        (~F.array_contains(F.col("header"), "date") | ~F.array_contains(F.col("header"), "value")).alias("vanishes"),
    )


def run_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Runs per month and status, with the mean duration of finished runs."""
    runs = PanelTables(spark, root).runs
    minutes = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at")) / F.lit(60_000_000.0)
    return runs.groupBy(
        F.trunc(F.to_date("started_at"), "month").alias("month"), "status"
    ).agg(F.count(F.lit(1)).alias("runs"), F.avg(minutes).alias("avg_minutes"))


def unfinished_run_landings(spark: SparkSession, root: str) -> DataFrame:
    """Batches that landed lines but did not succeed (or have no run record)."""
    t = PanelTables(spark, root)
    landed = t.raw.select("batch_id", F.col("source_file").alias("file_name")).unionByName(
        t.side_rows.select("batch_id", "file_name")
    )
    per_batch = landed.groupBy("batch_id").agg(
        F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines")
    )
    joined = per_batch.join(t.runs.select("batch_id", "status"), "batch_id", "left")
    return joined.where(F.col("status").isNull() | (F.col("status") != "succeeded")).select(
        "batch_id", "status", "files", "lines"
    )


def local_rows_harmonized(spark: SparkSession, root: str) -> DataFrame:
    """Current side-file readings mapped onto indicator, country, year and value."""
    t = PanelTables(spark, root)
    current = latest_landing(t.side_rows, file_col="file_name")
    labelled = tag_indicator(current, t.indicators, file_col="file_name")
    return harmonise(labelled)


# ------------------------------------------------- reference SQL (DuckDB)

CURRENT_COUNTS_CTE = f"""{CURRENT_RAW_CTE},
side_latest AS (SELECT file_name, max(landed_at) AS landed_at FROM local_rows GROUP BY file_name),
current_side AS (SELECT s.* FROM local_rows s JOIN side_latest l USING (file_name, landed_at)),
counts AS (
  SELECT source_file AS file_name, count(*) AS lines, bool_or(indicator IS NOT NULL) AS labelled, 'raw' AS kind
  FROM current_raw GROUP BY 1
  UNION ALL
  SELECT file_name, count(*), false, 'side' FROM current_side GROUP BY 1
)"""

MISSING_REQUIRED_SOURCES_SQL = f"""WITH {CURRENT_COUNTS_CTE}
SELECT c.label, c.file_name, c.required, coalesce(n.lines, 0) > 0 AS present,
       coalesce(n.lines, 0) AS lines, c.required AND NOT coalesce(n.lines, 0) > 0 AS blocking
FROM indicator_catalog c LEFT JOIN (SELECT file_name, sum(lines) AS lines FROM counts GROUP BY 1) n
  USING (file_name)"""

SCHEMA_DRIFT_REPORT_SQL = f"""WITH {CURRENT_COUNTS_CTE}
SELECT file_name,
       CASE WHEN kind = 'side' THEN ['fecha_emision', 'territorio', 'tasa_o_valor', 'nota']
            WHEN labelled THEN ['country', 'date', 'value', 'indicator']
            ELSE ['country', 'date', 'value'] END AS header,
       CASE WHEN kind = 'side' THEN ['country', 'date', 'value'] ELSE []::VARCHAR[] END AS missing,
       kind = 'side' AS vanishes
FROM counts WHERE file_name IN (SELECT file_name FROM indicator_catalog)"""

RUN_DURATION_STATS_SQL = """
SELECT CAST(date_trunc('month', started_at) AS DATE) AS month, status, count(*) AS runs,
       avg(epoch_us(finished_at) - epoch_us(started_at)) / 60000000.0 AS avg_minutes
FROM ingest_runs GROUP BY 1, 2"""

UNFINISHED_RUN_LANDINGS_SQL = """
WITH landed AS (
  SELECT batch_id, source_file AS file_name FROM raw_observations
  UNION ALL SELECT batch_id, file_name FROM local_rows
),
per_batch AS (SELECT batch_id, count(DISTINCT file_name) AS files, count(*) AS lines FROM landed GROUP BY 1)
SELECT p.batch_id, r.status, p.files, p.lines
FROM per_batch p LEFT JOIN ingest_runs r USING (batch_id)
WHERE r.status IS NULL OR r.status <> 'succeeded'"""

LOCAL_ROWS_HARMONIZED_SQL = """
WITH side_latest AS (SELECT file_name, max(landed_at) AS landed_at FROM local_rows GROUP BY file_name),
current_side AS (SELECT s.* FROM local_rows s JOIN side_latest l USING (file_name, landed_at)),
typed AS (
  SELECT c.label AS indicator, trim(s.territorio) AS country,
         CASE WHEN regexp_full_match(s.fecha_emision, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(split_part(s.fecha_emision, '/', 3) AS INTEGER)
              WHEN regexp_full_match(s.fecha_emision, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(split_part(s.fecha_emision, '-', 1) AS INTEGER) END AS year,
         TRY_CAST(replace(replace(s.tasa_o_valor, '.', ''), ',', '.') AS DOUBLE) AS value
  FROM current_side s LEFT JOIN indicator_catalog c ON c.file_name = s.file_name
)
SELECT * FROM typed WHERE year >= 2000 AND value IS NOT NULL AND NOT isnan(value)"""


# ---------------------------------------------------------------- file sources


def catalogued_sources(catalog: DataFrame, folder: str) -> list:
    """One ``Source`` per catalogue row: ``<folder>/<file_name>``, its label and flag.

    The catalogue is a few dozen rows, so it is read to the driver to plan one
    scan per file.
    """
    from panelforge.sources.files import Source

    rows = catalog.select("file_name", "label", "required").orderBy("file_name").collect()
    return [Source(f"{folder.rstrip('/')}/{r.file_name}", r.label, bool(r.required)) for r in rows]


def load_catalogued_sources(spark: SparkSession, catalog: DataFrame, folder: str) -> DataFrame:
    """Every catalogued file under ``folder``, read one by one and stacked by name."""
    from panelforge.sources.files import load_sources

    union, _ = load_sources(spark, catalogued_sources(catalog, folder))
    return union


def source_load_report(spark: SparkSession, catalog: DataFrame, folder: str) -> DataFrame:
    """Load the catalogued files and report, per catalogue row, whether it loaded.

    Fails, naming every file, when a required file is absent.
    """
    from panelforge.sources.files import load_sources

    sources = catalogued_sources(catalog, folder)
    union, absent = load_sources(spark, sources)
    per_label = (
        union.groupBy(F.col("indicator").alias("label")).agg(F.count(F.lit(1)).alias("loaded_lines"))
        if union is not None
        else spark.createDataFrame([], "label string, loaded_lines bigint")
    )
    absent_names = [s.path.rsplit("/", 1)[-1] for s in absent]
    report = catalog.select("label", "file_name").join(per_label, "label", "left")
    loaded = ~F.col("file_name").isin(absent_names) if absent_names else F.lit(True)
    return report.select(
        "label",
        "file_name",
        loaded.alias("loaded"),
        F.when(loaded, F.coalesce(F.col("loaded_lines"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("lines"),
    )


def read_landing_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Landed CSV files (or all files below folders), each read by its own header and stacked by column name.

    Files may differ in header (with or without ``indicator``); the result has
    ``country, date, value, indicator`` as text.
    """
    from panelforge.sources.files import read_csv_files, union_by_name

    frames = read_csv_files(spark, paths)
    if not frames:
        return spark.createDataFrame([], "country string, date string, value string, indicator string")
    union = union_by_name(frames)
    for c in ("country", "date", "value", "indicator"):
        if c not in union.columns:
            union = union.withColumn(c, F.lit(None).cast("string"))
    return union.select("country", "date", "value", "indicator")


# ---------------------------------------------------------------- landing quality


def landing_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per landing of each file: lines kept by the trusted rules, drops by reason,
    and whether it is the file's current landing.

    A landing that suddenly drops most of its lines (an HTML error page saved
    as data, a changed date format) shows up here before it replaces a good one.
    """
    from panelforge.operators.cleaning import drop_reason
    from panelforge.operators.landings import latest_landing_times

    raw = PanelTables(spark, root).raw
    reasons = raw.select("source_file", "landed_at", drop_reason().alias("reason"))
    per_landing = reasons.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("kept"),
        F.count(F.when(F.col("reason") == "bad_value", 1)).alias("bad_value"),
        F.count(F.when(F.col("reason") == "bad_year", 1)).alias("bad_year"),
        F.count(F.when(F.col("reason") == "before_cutoff", 1)).alias("before_cutoff"),
    )
    latest = latest_landing_times(raw).select("source_file", F.col("landed_at").alias("__latest"))
    joined = per_landing.join(latest, "source_file")
    return joined.select(
        "source_file",
        "landed_at",
        "lines",
        "kept",
        "bad_value",
        "bad_year",
        "before_cutoff",
        (F.col("landed_at") == F.col("__latest")).alias("current"),
    )


LANDING_QUALITY_SQL = f"""
WITH typed AS (
  SELECT source_file, landed_at, {year_sql('date')} AS y, {value_sql('value')} AS v FROM raw_observations
),
r AS (
  SELECT source_file, landed_at,
         CASE WHEN {missing_sql('v')} THEN 'bad_value' WHEN y IS NULL THEN 'bad_year'
              WHEN y < 2000 THEN 'before_cutoff' END AS reason
  FROM typed
),
latest AS (SELECT source_file, max(landed_at) AS latest FROM raw_observations GROUP BY 1)
SELECT source_file, landed_at, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS kept,
       count(*) FILTER (WHERE reason = 'bad_value') AS bad_value,
       count(*) FILTER (WHERE reason = 'bad_year') AS bad_year,
       count(*) FILTER (WHERE reason = 'before_cutoff') AS before_cutoff,
       landed_at = any_value(latest) AS current
FROM r JOIN latest USING (source_file) GROUP BY source_file, landed_at"""


# ---------------------------------------------------------------- freshness


def source_freshness(spark: SparkSession, root: str, stale_after_days: float = 1.5) -> DataFrame:
    """Per catalogued file: its latest landing, landings so far, and lag.

    ``lag_days`` is how far the file's latest landing trails the newest landing
    of any file; with a daily refresh, a file more than ``stale_after_days``
    behind missed at least one run.  Files that never landed have null times
    and count as stale.
    """
    t = PanelTables(spark, root)
    landings = (
        t.raw.select(F.col("source_file").alias("file_name"), "landed_at")
        .unionByName(t.side_rows.select("file_name", "landed_at"))
        .groupBy("file_name")
        .agg(F.max("landed_at").alias("last_landed_at"), F.count_distinct("landed_at").alias("landings"))
    )
    newest = landings.agg(F.max("last_landed_at")).scalar()
    lag = F.timestamp_diff("MICROSECOND", F.col("last_landed_at"), newest) / F.lit(86_400_000_000.0)
    joined = t.indicators.select("label", "file_name", "required").join(landings, "file_name", "left")
    return joined.select(
        "label",
        "file_name",
        "required",
        "last_landed_at",
        F.coalesce(F.col("landings"), F.lit(0)).cast("bigint").alias("landings"),
        lag.alias("lag_days"),
        F.coalesce(lag > F.lit(stale_after_days), F.lit(True)).alias("stale"),
    )


SOURCE_FRESHNESS_SQL = """
WITH landed AS (
  SELECT source_file AS file_name, landed_at FROM raw_observations
  UNION ALL SELECT file_name, landed_at FROM local_rows
),
per_file AS (
  SELECT file_name, max(landed_at) AS last_landed_at, count(DISTINCT landed_at) AS landings
  FROM landed GROUP BY 1
),
newest AS (SELECT max(last_landed_at) AS t FROM per_file)
SELECT c.label, c.file_name, c.required, p.last_landed_at, coalesce(p.landings, 0) AS landings,
       (epoch(newest.t) - epoch(p.last_landed_at)) / 86400.0 AS lag_days,
       coalesce((epoch(newest.t) - epoch(p.last_landed_at)) / 86400.0 > 1.5, true) AS stale
FROM indicator_catalog c LEFT JOIN per_file p USING (file_name), newest"""
