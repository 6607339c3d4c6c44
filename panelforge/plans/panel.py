"""The trusted-observation pipeline and the queries on single raw lines.

``trusted_rows`` is the heart of the engine: current landing per file,
catalogue label, parsed year and value, missing values and early years
dropped.  It is one narrow plan (scan, semi-join with a broadcast per-file
maximum, broadcast catalogue join, project, filter) with no shuffle of the
observations themselves.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.parsing import (
    date_prefix,
    parse_value,
    parse_year,
    strip_thousands,
)
from panelforge.operators import aggregates
from panelforge.operators.cleaning import (
    MIN_YEAR,
    clean_observations,
    drop_reason,
    usable_observations,
)
from panelforge.operators.cleaning import drop_missing_values as drop_missing
from panelforge.operators.cleaning import filter_min_year as keep_min_year
from panelforge.operators.labels import tag_indicator as tag_with_label
from panelforge.operators.landings import latest_landing
from panelforge.plans.reference_sql import (
    ANNUAL_CTE,
    CURRENT_RAW_CTE,
    TRUSTED_CTE,
    missing_sql,
    value_sql,
    year_sql,
)
from panelforge.sources.tables import PanelTables
from panelforge.workspace import run_folder, stored

RAW_COLUMNS = (
    "batch_id",
    "source_file",
    "line_no",
    "country",
    "date",
    "value",
    "indicator",
    "landed_at",
)


def labelled_raw(tables: PanelTables, current_only: bool) -> DataFrame:
    raw = tables.raw
    if current_only:
        raw = latest_landing(raw)
    return tag_with_label(raw, tables.indicators)


def trusted_rows(tables: PanelTables, min_year: int = MIN_YEAR) -> DataFrame:
    """``indicator, country, date INT, value DOUBLE`` of the current raw zone."""
    return clean_observations(labelled_raw(tables, current_only=True), min_year)


def annual_means(tables: PanelTables, min_year: int = MIN_YEAR) -> DataFrame:
    """``indicator, country, year, annual_mean, rows`` of the trusted rows."""
    return aggregates.annual_rollup(trusted_rows(tables, min_year))


# ---------------------------------------------------------------- queries


def current_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """Each file's latest landing; late-arriving older landings are not current."""
    return latest_landing(PanelTables(spark, root).raw).select(*RAW_COLUMNS)


def tag_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line with its catalogue label in place of its own indicator text."""
    t = PanelTables(spark, root)
    return tag_with_label(t.raw, t.indicators).select(*RAW_COLUMNS)


def _distinct_texts(spark: SparkSession, root: str, col: str) -> DataFrame:
    return PanelTables(spark, root).raw.select(col).distinct()


def date_prefix_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct date text with the part before its first hyphen."""
    return _distinct_texts(spark, root, "date").select(
        "date", date_prefix("date").alias("prefix")
    )


def cast_year_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct date text with the year the cleaning rule reads from it."""
    return _distinct_texts(spark, root, "date").select("date", parse_year("date").alias("year"))


def strip_thousands_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct value text with its commas removed."""
    return _distinct_texts(spark, root, "value").select(
        "value", strip_thousands("value").alias("stripped")
    )


def cast_value_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct value text with the double the cleaning rule reads from it."""
    return _distinct_texts(spark, root, "value").select(
        "value", parse_value("value").alias("parsed")
    )


def drop_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines with a readable, non-NaN value (typed as double)."""
    return drop_missing(PanelTables(spark, root).raw).select(*RAW_COLUMNS)


def filter_min_year(spark: SparkSession, root: str, min_year: int = MIN_YEAR) -> DataFrame:
    """Raw lines whose parsed year is at least ``min_year`` (date becomes the year)."""
    return keep_min_year(PanelTables(spark, root).raw, min_year).select(*RAW_COLUMNS)


def avg_by_indicator_country(spark: SparkSession, root: str) -> DataFrame:
    """Mean cleaned value per series over every landing ever made.

    Country is kept as written: null and empty text are separate groups.
    """
    t = PanelTables(spark, root)
    kept = clean_observations(labelled_raw(t, current_only=False), empty_country_as_null=False)
    return aggregates.summarize(kept)


def dedupe_exact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw lines with the number of copies of each.

    Few lines have copies, so counting them where they are read would hold nearly
    all lines of a file split in memory.  They are dealt out first.
    """
    dealt = PanelTables(spark, root).raw.repartition(*RAW_COLUMNS)
    return dealt.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def quarantine_bad_lines(spark: SparkSession, root: str, min_year: int = MIN_YEAR) -> DataFrame:
    """Current raw lines that the trusted zone drops, stored beside it with the first rule each fails."""
    columns = ["batch_id", "source_file", "line_no", "landed_at", "country", "date", "value"]
    current = latest_landing(PanelTables(spark, root).raw).select(columns)
    return stored(quarantined(current, min_year), "zones", "quarantine")


def quarantined(lines: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """The raw ``lines`` that the trusted zone drops, with ``reason``, the first rule each fails."""
    return lines.withColumn("reason", drop_reason(min_year)).where(F.col("reason").isNotNull())


def annual_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One mean per series and year, so sub-annual rows stop weighing more."""
    return annual_means(PanelTables(spark, root))


def decade_averages(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each series per decade, every trusted row weighing one."""
    return aggregates.decade_averages(trusted_rows(PanelTables(spark, root)))


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """First and last year, years present and gaps of each trusted series."""
    return aggregates.series_coverage(trusted_rows(PanelTables(spark, root)))


def _usable_all_landings(tables: PanelTables) -> DataFrame:
    labelled = tag_with_label(tables.raw, tables.indicators)
    return usable_observations(labelled, extra=("landed_at", "line_no"))


def latest_revision_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Per series and year, the value of the most recent landing that supplied one."""
    table = RevisionTable(spark, run_folder(spark, "revisions"))
    table.merge(_usable_all_landings(PanelTables(spark, root)))
    return table.read().drop("line_no")


def latest_revisions(tables: PanelTables) -> DataFrame:
    """``indicator, country, year, value, landed_at, line_no`` of the most recent landings."""
    return merge_revisions(None, _usable_all_landings(tables))


class RevisionTable:
    """The latest value of every series and year, kept at ``path`` between runs.

    ``merge`` takes the lines of new landings, in whatever order they arrive.  It
    writes the merged table as a new version, so that readers and a merge that is
    broken off never disturb the version before.
    """

    SCHEMA = "indicator string, country string, year int, value double, landed_at timestamp_ntz, line_no int"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def _version(self) -> int:
        """The newest version, 0 before the first merge."""
        try:
            versions = self.spark.read.schema("version int").parquet(f"{self.path}/versions")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0
        return versions.agg(F.max("version")).first()[0] or 0

    def read(self) -> DataFrame:
        """The newest version; no rows before the first merge."""
        version = self._version()
        if not version:
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.path}/data-{version}")

    def merge(self, lines: DataFrame) -> None:
        """Merge ``lines(indicator, country, year, value, landed_at, line_no)``."""
        version = self._version()
        known = self.read() if version else None
        merge_revisions(known, lines).write.mode("overwrite").parquet(f"{self.path}/data-{version + 1}")
        # The new version counts once it is listed.
        self.spark.range(version + 1, version + 2).select(F.col("id").cast("int").alias("version")).coalesce(1).write.mode(
            "append"
        ).parquet(f"{self.path}/versions")


def merge_revisions(known: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Merge landed ``lines`` into the keyed table ``known`` of the latest value per series and year.

    A newer landing replaces a value and an older one never does, in whatever
    order they come.  Ties on ``landed_at`` go to the greater line number, then
    the greater value.  The maximum of a struct is combined within each task
    first, so no series is gathered or sorted.
    """
    columns = ["indicator", "country", "year", "value", "landed_at", "line_no"]
    rows = lines.select(columns) if known is None else known.select(columns).union(lines.select(columns))
    best = rows.groupBy("indicator", "country", "year").agg(F.max(F.struct("landed_at", "line_no", "value")).alias("b"))
    return best.select("indicator", "country", "year", "b.value", "b.landed_at", "b.line_no")


def value_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Series-years whose value differs between landings, with the spread.

    The distinct values and landings of a file split would hardly be fewer than its
    lines and fill a task's memory, so the lines are dealt out first.
    """
    lines = _usable_all_landings(PanelTables(spark, root))
    usable = lines.repartition("indicator", "country", "year", "landed_at", "value")
    # Normalise -0.0 to 0.0 and count NaN-free values: usable rows have no NaN.
    v = F.col("value") + F.lit(0.0)
    return (
        usable.groupBy("indicator", "country", "year")
        .agg(
            F.count_distinct("landed_at").alias("landings"),
            F.count_distinct(v).alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("distinct_values") >= 2)
    )


# ------------------------------------------------- reference SQL (DuckDB)


CURRENT_RAW_ZONE_SQL = f"""WITH {CURRENT_RAW_CTE}
SELECT batch_id, source_file, line_no, country, date, value, indicator, landed_at FROM current_raw"""

TAG_INDICATOR_SQL = """
SELECT r.batch_id, r.source_file, r.line_no, r.country, r.date, r.value, c.label AS indicator, r.landed_at
FROM raw_observations r LEFT JOIN indicator_catalog c ON c.file_name = r.source_file"""

DATE_PREFIX_SQL = """
SELECT date, CASE WHEN date IS NULL THEN NULL
                  WHEN strpos(date, '-') = 0 THEN date
                  ELSE substr(date, 1, strpos(date, '-') - 1) END AS prefix
FROM (SELECT DISTINCT date FROM raw_observations)"""

CAST_YEAR_SQL = f"""
SELECT date, {year_sql('date')} AS year FROM (SELECT DISTINCT date FROM raw_observations)"""

STRIP_THOUSANDS_SQL = """
SELECT value, replace(value, ',', '') AS stripped FROM (SELECT DISTINCT value FROM raw_observations)"""

CAST_VALUE_SQL = f"""
SELECT value, {value_sql('value')} AS parsed FROM (SELECT DISTINCT value FROM raw_observations)"""

DROP_MISSING_VALUES_SQL = f"""
SELECT batch_id, source_file, line_no, country, date, v AS value, indicator, landed_at
FROM (SELECT *, {value_sql('value')} AS v FROM raw_observations)
WHERE NOT {missing_sql('v')}"""

FILTER_MIN_YEAR_SQL = f"""
SELECT batch_id, source_file, line_no, country, y AS date, value, indicator, landed_at
FROM (SELECT *, {year_sql('date')} AS y FROM raw_observations)
WHERE y >= 2000"""

AVG_BY_INDICATOR_COUNTRY_SQL = f"""
WITH typed AS (
  SELECT c.label AS indicator, r.country, {year_sql('r.date')} AS year, {value_sql('r.value')} AS value
  FROM raw_observations r LEFT JOIN indicator_catalog c ON c.file_name = r.source_file
)
SELECT indicator, country, avg(value) AS avg_value FROM typed
WHERE NOT {missing_sql('value')} AND year >= 2000
GROUP BY indicator, country"""

DEDUPE_EXACT_ROWS_SQL = """
SELECT batch_id, source_file, line_no, country, date, value, indicator, landed_at, count(*) AS copies
FROM raw_observations
GROUP BY ALL"""

QUARANTINE_BAD_LINES_SQL = f"""WITH {CURRENT_RAW_CTE},
typed AS (SELECT *, {year_sql('date')} AS y, {value_sql('value')} AS v FROM current_raw)
SELECT batch_id, source_file, line_no, landed_at, country, date, value,
       CASE WHEN {missing_sql('v')} THEN 'bad_value' WHEN y IS NULL THEN 'bad_year'
            WHEN y < 2000 THEN 'before_cutoff' END AS reason
FROM typed WHERE {missing_sql('v')} OR y IS NULL OR y < 2000"""

ANNUAL_ROLLUP_SQL = f"""WITH {ANNUAL_CTE}
SELECT indicator, country, year, annual_mean, rows FROM annual"""

DECADE_AVERAGES_SQL = f"""WITH {TRUSTED_CTE}
SELECT indicator, country, CAST(date - date % 10 AS INTEGER) AS decade, avg(value) AS avg_value, count(*) AS rows
FROM trusted GROUP BY 1, 2, 3"""

SERIES_COVERAGE_SQL = f"""WITH {TRUSTED_CTE}
SELECT indicator, country, min(date) AS first_year, max(date) AS last_year,
       count(DISTINCT date) AS years, max(date) - min(date) + 1 - count(DISTINCT date) AS gaps,
       count(*) AS rows
FROM trusted GROUP BY 1, 2"""

USABLE_CTE = f"""
usable AS (
  SELECT * FROM (
    SELECT c.label AS indicator, r.country, {year_sql('r.date')} AS year,
           {value_sql('r.value')} AS value, r.landed_at, r.line_no
    FROM raw_observations r LEFT JOIN indicator_catalog c ON c.file_name = r.source_file)
  WHERE year IS NOT NULL AND NOT {missing_sql('value')}
)"""

LATEST_REVISION_PER_YEAR_SQL = f"""WITH {USABLE_CTE}
SELECT indicator, country, year,
       arg_max(value, (landed_at, line_no, value)) AS value, max(landed_at) AS landed_at
FROM usable GROUP BY 1, 2, 3"""

VALUE_REVISIONS_SQL = f"""WITH {USABLE_CTE}
SELECT indicator, country, year, count(DISTINCT landed_at) AS landings,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value
FROM usable GROUP BY 1, 2, 3 HAVING count(DISTINCT value) >= 2"""
