"""One yearly panel by catalogue country, from API answers and landed files together.

Every reading ever received is considered, and the one known last counts for
its period.  ``country_panel_job`` stores the panel, the readings that don't
fit in it and the rejected responses; ``panel_values`` is the plan behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions.names import name_key
from panelforge.functions.parsing import is_missing_value, parse_value, parse_year
from panelforge.operators import responses as resp
from panelforge.operators.cleaning import MIN_YEAR
from panelforge.operators.countries import catalog_keys, with_country
from panelforge.operators.labels import label_by_api_code, tag_indicator
from panelforge.plans.analytics import NAME_KEY
from panelforge.plans.economics import INFLATION, INVESTMENT
from panelforge.plans.reference_sql import RESPONSES_CTE, missing_sql, value_sql, year_sql
from panelforge.sources import files
from panelforge.sources.tables import PanelTables
from panelforge.workspace import run_folder

QUARTER_PATTERN = r"^([0-9]{4})Q[1-4]\z"
PANEL_COLUMNS = ("indicator", "country_code", "year", "value", "periods", "known_at")
PANEL_SCHEMA = "year int, value double, periods long, known_at timestamp_ntz, indicator string, country_code string"
READING = ("indicator", "frequency", "country", "date", "value", "known_at")


def year_of_period(date: str) -> Column:
    """The year of a date text, which may also name a quarter such as 2024Q1."""
    quarter_year = F.regexp_extract(F.trim(date), QUARTER_PATTERN, 1).try_cast("int")
    return F.coalesce(parse_year(date), quarter_year)


def all_readings(tables: PanelTables, judged: DataFrame) -> DataFrame:
    """Landed lines and accepted API observations, labelled, with the time they became known."""
    landed, catalog = tables.raw.withColumn("value", parse_value("value")), tables.indicators
    for column in ("label", "frequency"):
        landed = tag_indicator(landed, catalog, label_col=column, out_col="indicator" if column == "label" else column)
    answers = judged.where("position IS NOT NULL")
    answers = label_by_api_code(answers, catalog)
    answers = label_by_api_code(answers, catalog, label_col="frequency", out_col="frequency")
    return landed.withColumnRenamed("landed_at", "known_at").select(*READING).unionByName(
        answers.withColumnRenamed("fetched_at", "known_at").select(*READING)
    )


def reading_fault(min_year: int = MIN_YEAR) -> Column:
    """Why a reading has no place in the panel, its country aside, or null."""
    year = year_of_period("date")
    return (
        F.when(is_missing_value("value"), "bad_value")
        .when(year.isNull(), "bad_year")
        .when(year < min_year, "before_cutoff")
        .when(F.col("indicator").isNull(), "unknown_indicator")
    )


def panel_values(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Yearly means of each indicator and catalogue country over the newest reading of each period.

    Readings are reduced to one per country text and period before names are
    matched, so few rows are shuffled however often a series was landed.
    """
    year = year_of_period("date")
    period = F.when(F.col("frequency") == "annual", year.cast("string")).otherwise(F.trim("date"))
    newest = F.max(F.struct("known_at", "value")).alias("newest")
    by_text = (
        readings.where(reading_fault().isNull())
        .groupBy("indicator", "country", year.alias("year"), period.alias("period"))
        .agg(newest)
        .select("indicator", "country", "year", "period", "newest.*")
    )
    matched = with_country(by_text, countries).where(F.col("country_code").isNotNull())
    periods = matched.groupBy("indicator", "country_code", "is_aggregate", "year", "period").agg(newest)
    return periods.groupBy("indicator", "country_code", "is_aggregate", "year").agg(
        F.avg("newest.value").alias("value"),
        F.count(F.lit(1)).alias("periods"),
        F.max("newest.known_at").alias("known_at"),
    )


def left_out_readings(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Readings that the panel doesn't take, each with its reason."""
    known = readings.select("country").distinct().withColumn("__key", name_key("country"))
    known = known.join(catalog_keys(countries), "__key", "left_semi").select(F.col("country").alias("__known"))
    return (
        readings.join(known, F.col("country") == F.col("__known"), "left")
        .withColumn("reason", F.coalesce(reading_fault(), F.when(F.col("__known").isNull(), "unknown_country")))
        .where(F.col("reason").isNotNull())
        .select(*READING, "reason")
    )


def country_panel_job(tables: PanelTables, out_root: str) -> dict[str, str]:
    """Replace the panel under ``out_root``, its quarantine and its list of rejected responses."""
    files.check_output_path(out_root, [tables.root])
    paths = {name: f"{out_root}/{name}" for name in ("panel", "quarantine", "rejected")}
    judged = resp.judged_observations(tables.responses)
    resp.rejections(judged).write.mode("overwrite").parquet(paths["rejected"])
    readings = all_readings(tables, judged)
    left_out_readings(readings, tables.countries).write.mode("overwrite").parquet(paths["quarantine"])
    panel = panel_values(readings, tables.countries).drop("is_aggregate")
    files.write_trusted(panel, paths["panel"], keys=("indicator", "country_code"))
    return paths


def episodes(panel: DataFrame, threshold: float, inflation: str, investment: str) -> DataFrame:
    """Longest runs of years with ``inflation`` above ``threshold``, with ``investment`` before and during.

    Expects the rows of ``panel_values``.  Aggregates and infinite values are left out.
    """
    values = panel.where(~F.col("is_aggregate") & (F.abs("value") < float("inf")))
    years = Window.partitionBy("country_code").orderBy("year")
    runs = (
        values.where((F.col("indicator") == inflation) & (F.col("value") > threshold))
        .withColumn("run", F.col("year") - F.row_number().over(years))
        .groupBy("country_code", "run")
        .agg(
            F.min("year").alias("start_year"),
            F.max("year").alias("end_year"),
            F.max("value").alias("peak_inflation"),
            ((F.product(1 + F.col("value") / 100) - 1) * 100).alias("price_rise"),
        )
        .drop("run")
    )
    invested = values.where(F.col("indicator") == investment).select(
        F.col("country_code").alias("__code"), F.col("year").alias("__year"), F.col("value").alias("invested")
    )
    near = (F.col("country_code") == F.col("__code")) & F.col("__year").between(F.col("start_year") - 3, F.col("end_year"))
    before = F.col("__year") < F.col("start_year")
    return (
        runs.join(invested, near, "left")
        .groupBy(*runs.columns)
        .agg(
            F.avg(F.when(before, F.col("invested"))).alias("investment_before"),
            F.avg(F.when(~before, F.col("invested"))).alias("investment_during"),
        )
    )


# ---------------------------------------------------------------- queries


def country_panel(spark: SparkSession, root: str) -> DataFrame:
    """Store the panel in a fresh folder and read it back."""
    paths = country_panel_job(PanelTables(spark, root), run_folder(spark, "country-panel"))
    return spark.read.schema(PANEL_SCHEMA).parquet(paths["panel"]).select(*PANEL_COLUMNS)


def inflation_episodes(
    spark: SparkSession, root: str, threshold: float = 10, inflation: str = INFLATION, investment: str = INVESTMENT
) -> DataFrame:
    """Each country's spells of high inflation, with direct investment during them and the three years before."""
    tables = PanelTables(spark, root)
    readings = all_readings(tables, resp.judged_observations(tables.responses))
    panel = panel_values(readings.where(F.col("indicator").isin(inflation, investment)), tables.countries)
    return episodes(panel, threshold, inflation, investment)


# ------------------------------------------------- reference SQL (DuckDB)

PANEL_CTE = f"""{RESPONSES_CTE},
readings AS (
  SELECT c.label, c.frequency, r.country, r.date, {value_sql('r.value')} AS value, r.landed_at AS known_at
  FROM raw_observations r JOIN indicator_catalog c ON c.file_name = r.source_file
  UNION ALL
  SELECT c.label, c.frequency, o.country, o.date, o.value, o.fetched_at
  FROM observations o JOIN indicator_catalog c ON c.api_code = o.indicator_code WHERE o.outcome = 'ok'
),
dated AS (
  SELECT *, coalesce({year_sql('date')},
                     TRY_CAST(regexp_extract(trim(date), '^([0-9]{{4}})Q[1-4]$', 1) AS INTEGER)) AS year
  FROM readings
),
coded AS (SELECT {NAME_KEY.format('display_name')} AS name, min(country_code) AS country_code FROM country_catalog GROUP BY 1),
periods AS (
  SELECT label AS indicator, country_code, year, CASE frequency WHEN 'annual' THEN year::VARCHAR ELSE trim(date) END AS period,
         arg_max(value, (known_at, value)) AS value, max(known_at) AS known_at
  FROM dated JOIN coded ON name = {NAME_KEY.format('country')}
  WHERE NOT {missing_sql('value')} AND year >= 2000 GROUP BY ALL
),
panel AS (
  SELECT indicator, country_code, year, avg(value) AS value, count(*) AS periods, max(known_at) AS known_at
  FROM periods GROUP BY ALL
)"""

COUNTRY_PANEL_SQL = f"WITH {PANEL_CTE} SELECT * FROM panel"

INFLATION_EPISODES_SQL = f"""WITH {PANEL_CTE},
finite AS (
  SELECT p.* FROM panel p JOIN country_catalog c USING (country_code) WHERE NOT c.is_aggregate AND isfinite(value)
),
high AS (
  SELECT country_code, year, value, year - row_number() OVER (PARTITION BY country_code ORDER BY year) AS run
  FROM finite WHERE indicator = '{INFLATION}' AND value > 10
),
runs AS (
  SELECT country_code, min(year) AS start_year, max(year) AS end_year, max(value) AS peak_inflation,
         (product(1 + value / 100) - 1) * 100 AS price_rise
  FROM high GROUP BY country_code, run
)
SELECT r.*,
       (SELECT avg(value) FROM finite f WHERE f.indicator = '{INVESTMENT}' AND f.country_code = r.country_code
        AND f.year BETWEEN r.start_year - 3 AND r.start_year - 1) AS investment_before,
       (SELECT avg(value) FROM finite f WHERE f.indicator = '{INVESTMENT}' AND f.country_code = r.country_code
        AND f.year BETWEEN r.start_year AND r.end_year) AS investment_during
FROM runs r"""
