"""Series analytics over the trusted zone: rollups, ranks, trends and outliers.

Each query starts from ``trusted_rows`` (or its annual means) and composes
operators from ``operators.series``, ``operators.quantiles`` and
``operators.countries``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import aggregates, quantiles
from panelforge.operators import series as ops
from panelforge.operators.countries import regional_totals, with_country
from panelforge.plans.panel import annual_means, trusted_rows
from panelforge.plans.reference_sql import ANNUAL_CTE, TRUSTED_CTE
from panelforge.sources.tables import PanelTables

SERIES = ("indicator", "country")
DEFAULT_PAIR = ("consumer_prices_annual", "direct_investment_in_annual")


def year_over_year_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of each series' annual mean against the previous calendar year."""
    return ops.year_over_year(annual_means(PanelTables(spark, root)))


def rolling_three_year_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the annual means of the current and two previous calendar years."""
    return ops.rolling_mean(annual_means(PanelTables(spark, root)), 3)


def country_rank_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Countries ranked by annual mean within each indicator and year."""
    annual = annual_means(PanelTables(spark, root)).where(F.col("country").isNotNull())
    ranked = ops.rank_within(annual, ["indicator", "year"], "annual_mean")
    return ranked.select("indicator", "year", "country", "annual_mean", "rank")


def top_countries_per_indicator(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` countries with the highest mean per indicator, boundary ties kept."""
    summary = aggregates.summarize(trusted_rows(PanelTables(spark, root)))
    summary = summary.where(F.col("country").isNotNull() & ~F.isnan("avg_value"))
    ranked = ops.rank_within(summary, ["indicator"], "avg_value")
    return ranked.where(F.col("rank") <= k).select("indicator", "country", "avg_value", "rank")


def latest_value_per_series(spark: SparkSession, root: str) -> DataFrame:
    """Each series' most recent year and its annual mean."""
    return ops.latest_value(annual_means(PanelTables(spark, root)))


def indicator_pivot_wide(
    spark: SparkSession, root: str, indicators: tuple[str, ...] = DEFAULT_PAIR
) -> DataFrame:
    """One row per country and year, one annual-mean column per chosen indicator."""
    return ops.pivot_indicators(annual_means(PanelTables(spark, root)), indicators)


def region_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Mean per indicator, region and year over countries matching the catalogue."""
    t = PanelTables(spark, root)
    totals = regional_totals(trusted_rows(t), t.countries, ["indicator", F.col("date").alias("year")])
    return totals.groupBy("indicator", "region", "year").agg(
        (F.sum("sum") / F.sum("n")).alias("avg_value"),
        F.count_distinct("country_code").alias("countries"),
        F.sum("n").cast("bigint").alias("rows"),
    )


def summary_cube(spark: SparkSession, root: str) -> DataFrame:
    """Means over the full cube of indicator, region and decade, with subtotals."""
    t = PanelTables(spark, root)
    totals = regional_totals(trusted_rows(t), t.countries, ["indicator", aggregates.decade_of().alias("decade")])
    cube = totals.cube("indicator", "region", "decade").agg(
        F.grouping_id().cast("int").alias("level"),
        (F.sum("sum") / F.sum("n")).alias("avg_value"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    return cube.select("indicator", "region", "decade", "level", "avg_value", "rows")


def median_by_series(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of the trusted values of each series."""
    return quantiles.exact_median(trusted_rows(PanelTables(spark, root)), SERIES)


def approx_quantiles_by_series(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of each series (rank error 1e-4)."""
    return quantiles.approx_quantiles(trusted_rows(PanelTables(spark, root)), SERIES)


def zscore_outliers(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Trusted rows more than ``threshold`` deviations from their series mean."""
    return ops.zscores(trusted_rows(PanelTables(spark, root)), threshold)


def compound_growth_rate(spark: SparkSession, root: str) -> DataFrame:
    """Compound annual growth rate between each series' first and last year."""
    return ops.compound_growth(annual_means(PanelTables(spark, root)))


def cross_indicator_correlation(
    spark: SparkSession, root: str, first: str = DEFAULT_PAIR[0], second: str = DEFAULT_PAIR[1]
) -> DataFrame:
    """Per country, correlation of two indicators' annual means over shared years."""
    return ops.indicator_correlation(annual_means(PanelTables(spark, root)), first, second)


def gap_fill_interpolation(spark: SparkSession, root: str) -> DataFrame:
    """Annual means completed by straight-line interpolation over missing years."""
    return ops.interpolate_gaps(annual_means(PanelTables(spark, root)))


def linear_trend_per_series(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of annual mean against year for each series."""
    trend = ops.linear_trend(annual_means(PanelTables(spark, root)))
    return trend.select(*SERIES, "points", "slope", "intercept", "r2")


def forecast_next_year(spark: SparkSession, root: str) -> DataFrame:
    """Each series' fitted trend evaluated one year past its last point."""
    return ops.forecast_next(ops.linear_trend(annual_means(PanelTables(spark, root))))


def country_name_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct country text with its catalogue code and line count."""
    t = PanelTables(spark, root)
    lines = t.raw.groupBy("country").agg(F.count(F.lit(1)).alias("lines"))
    return with_country(lines, t.countries).select("country", "country_code", "lines")


def unmatched_country_names(spark: SparkSession, root: str) -> DataFrame:
    """Non-null country texts that match no catalogue country after normalisation."""
    t = PanelTables(spark, root)
    lines = t.raw.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return with_country(lines, t.countries).where(F.col("country_code").isNull()).select("country", "lines")


# ------------------------------------------------- reference SQL (DuckDB)

NAME_KEY = "lower(nfc_normalize(trim({})))"

YEAR_OVER_YEAR_CHANGE_SQL = f"""WITH {ANNUAL_CTE}
SELECT a.indicator, a.country, a.year, a.annual_mean - p.annual_mean AS change,
       CASE WHEN p.annual_mean <> 0 THEN (a.annual_mean - p.annual_mean) / abs(p.annual_mean) * 100 END AS pct_change
FROM annual a JOIN annual p
  ON a.indicator IS NOT DISTINCT FROM p.indicator AND a.country IS NOT DISTINCT FROM p.country
 AND p.year = a.year - 1"""

ROLLING_THREE_YEAR_MEAN_SQL = f"""WITH {ANNUAL_CTE}
SELECT a.indicator, a.country, a.year, avg(p.annual_mean) AS window_mean, CAST(count(*) AS INTEGER) AS window_years
FROM annual a JOIN annual p
  ON a.indicator IS NOT DISTINCT FROM p.indicator AND a.country IS NOT DISTINCT FROM p.country
 AND p.year BETWEEN a.year - 2 AND a.year
GROUP BY 1, 2, 3"""

COUNTRY_RANK_PER_YEAR_SQL = f"""WITH {ANNUAL_CTE}
SELECT indicator, year, country, annual_mean,
       CAST(rank() OVER (PARTITION BY indicator, year ORDER BY annual_mean DESC) AS INTEGER) AS rank
FROM annual WHERE country IS NOT NULL"""

TOP_COUNTRIES_PER_INDICATOR_SQL = f"""WITH {TRUSTED_CTE},
summary AS (
  SELECT indicator, country, avg(value) AS avg_value FROM trusted
  WHERE country IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY indicator ORDER BY avg_value DESC) AS INTEGER) AS rank
  FROM summary WHERE NOT isnan(avg_value)
)
SELECT indicator, country, avg_value, rank FROM ranked WHERE rank <= 10"""

LATEST_VALUE_PER_SERIES_SQL = f"""WITH {ANNUAL_CTE}
SELECT indicator, country, max(year) AS last_year, arg_max(annual_mean, year) AS last_value
FROM annual GROUP BY 1, 2"""

INDICATOR_PIVOT_WIDE_SQL = f"""WITH {ANNUAL_CTE}
SELECT country, year,
       max(annual_mean) FILTER (WHERE indicator = '{DEFAULT_PAIR[0]}') AS {DEFAULT_PAIR[0]},
       max(annual_mean) FILTER (WHERE indicator = '{DEFAULT_PAIR[1]}') AS {DEFAULT_PAIR[1]}
FROM annual WHERE indicator IN ('{DEFAULT_PAIR[0]}', '{DEFAULT_PAIR[1]}')
GROUP BY 1, 2"""

REGION_ROWS_CTE = f"""{TRUSTED_CTE},
matched AS (
  SELECT t.*, c.country_code, c.region FROM trusted t
  JOIN country_catalog c ON {NAME_KEY.format('t.country')} = {NAME_KEY.format('c.display_name')}
  WHERE NOT c.is_aggregate AND c.region IS NOT NULL
)"""

REGION_ROLLUP_SQL = f"""WITH {REGION_ROWS_CTE}
SELECT indicator, region, date AS year, avg(value) AS avg_value,
       count(DISTINCT country_code) AS countries, count(*) AS rows
FROM matched GROUP BY 1, 2, 3"""

SUMMARY_CUBE_SQL = f"""WITH {REGION_ROWS_CTE}
SELECT indicator, region, CAST(date - date % 10 AS INTEGER) AS decade,
       CAST(grouping(indicator, region, CAST(date - date % 10 AS INTEGER)) AS INTEGER) AS level,
       avg(value) AS avg_value, count(*) AS rows
FROM matched GROUP BY CUBE (indicator, region, CAST(date - date % 10 AS INTEGER))"""

MEDIAN_BY_SERIES_SQL = f"""WITH {TRUSTED_CTE}
SELECT indicator, country, quantile_cont(value, 0.5) AS median, count(*) AS rows
FROM trusted GROUP BY 1, 2"""

FINITE_ANNUAL_CTE = f"""{ANNUAL_CTE},
finite AS (SELECT * FROM annual WHERE isfinite(annual_mean))"""

COMPOUND_GROWTH_RATE_SQL = f"""WITH {FINITE_ANNUAL_CTE},
ends AS (
  SELECT indicator, country, min(year) AS first_year, max(year) AS last_year,
         arg_min(annual_mean, year) AS fm, arg_max(annual_mean, year) AS lm, count(*) AS n
  FROM finite GROUP BY 1, 2
)
SELECT indicator, country, first_year, last_year,
       pow(lm / fm, 1.0 / (last_year - first_year)) - 1 AS cagr
FROM ends WHERE n >= 2 AND fm > 0 AND lm > 0"""

TREND_CTE = f"""{FINITE_ANNUAL_CTE},
fit AS (
  SELECT indicator, country, count(*) AS points,
         regr_slope(annual_mean, year) AS slope, regr_intercept(annual_mean, year) AS intercept,
         covar_pop(year, annual_mean) AS cxy, var_pop(year) AS vx, var_pop(annual_mean) AS vy,
         max(year) AS last_year
  FROM finite GROUP BY 1, 2
  HAVING count(*) >= 3 AND var_pop(year) > 0
)"""

LINEAR_TREND_PER_SERIES_SQL = f"""WITH {TREND_CTE}
SELECT indicator, country, points, slope, intercept,
       CASE WHEN vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM fit"""

FORECAST_NEXT_YEAR_SQL = f"""WITH {TREND_CTE}
SELECT indicator, country, CAST(last_year + 1 AS INTEGER) AS target_year,
       intercept + slope * (last_year + 1) AS forecast
FROM fit"""

GAP_FILL_INTERPOLATION_SQL = f"""WITH {FINITE_ANNUAL_CTE},
seg AS (
  SELECT indicator, country, year AS ya, annual_mean AS a,
         lead(year) OVER w AS yb, lead(annual_mean) OVER w AS b
  FROM finite WINDOW w AS (PARTITION BY indicator, country ORDER BY year)
)
SELECT indicator, country, CAST(y AS INTEGER) AS year,
       CASE WHEN y = ya THEN a ELSE a + (b - a) * (y - ya) / (yb - ya) END AS value,
       y <> ya AS filled
FROM seg, range(ya, coalesce(yb, ya + 1)) t(y)"""

ZSCORE_OUTLIERS_SQL = f"""WITH {TRUSTED_CTE},
finite AS (SELECT * FROM trusted WHERE isfinite(value)),
stats AS (SELECT indicator, country, avg(value) AS mu, stddev_pop(value) AS sd FROM finite GROUP BY 1, 2)
SELECT f.indicator, f.country, f.date AS year, f.value, (f.value - s.mu) / s.sd AS zscore
FROM finite f JOIN stats s
  ON f.indicator IS NOT DISTINCT FROM s.indicator AND f.country IS NOT DISTINCT FROM s.country
WHERE s.sd > 0 AND abs((f.value - s.mu) / s.sd) > 3"""

CROSS_INDICATOR_CORRELATION_SQL = f"""WITH {FINITE_ANNUAL_CTE},
pairs AS (
  SELECT a.country, a.annual_mean AS x, b.annual_mean AS y
  FROM finite a JOIN finite b ON a.country = b.country AND a.year = b.year
  WHERE a.indicator = '{DEFAULT_PAIR[0]}' AND b.indicator = '{DEFAULT_PAIR[1]}'
)
SELECT country, count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM pairs GROUP BY 1"""

COUNTRY_NAME_NORMALIZATION_SQL = f"""
WITH lines AS (SELECT country, count(*) AS lines FROM raw_observations GROUP BY 1)
SELECT l.country, c.country_code, l.lines
FROM lines l LEFT JOIN country_catalog c
  ON {NAME_KEY.format('l.country')} = {NAME_KEY.format('c.display_name')}"""

UNMATCHED_COUNTRY_NAMES_SQL = f"""
WITH lines AS (SELECT country, count(*) AS lines FROM raw_observations WHERE country IS NOT NULL GROUP BY 1)
SELECT l.country, l.lines FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM country_catalog c
                  WHERE {NAME_KEY.format('l.country')} = {NAME_KEY.format('c.display_name')})"""


def country_coverage_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Per indicator and year, how many catalogue countries have trusted values.

    Only non-aggregate catalogue countries count; ``share`` is that number over
    all of them, the completeness of the panel for cross-country comparison.
    """
    t = PanelTables(spark, root)
    totals = regional_totals(trusted_rows(t), t.countries, ["indicator", F.col("date").alias("year")])
    catalogue = t.countries.where(~F.col("is_aggregate")).agg(F.count(F.lit(1))).scalar()
    per_year = totals.groupBy("indicator", "year").agg(F.count_distinct("country_code").alias("countries"))
    return per_year.select(
        "indicator",
        "year",
        "countries",
        F.lit(catalogue).cast("bigint").alias("catalogue_countries"),
        (F.col("countries") / F.lit(catalogue)).alias("share"),
    )


COUNTRY_COVERAGE_PER_YEAR_SQL = f"""WITH {REGION_ROWS_CTE},
cat AS (SELECT count(*) AS n FROM country_catalog WHERE NOT is_aggregate)
SELECT indicator, date AS year, count(DISTINCT country_code) AS countries,
       any_value(cat.n) AS catalogue_countries, count(DISTINCT country_code) / any_value(cat.n) AS share
FROM matched, cat GROUP BY 1, 2"""
