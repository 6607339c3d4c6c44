"""The panel as it stood at past moments, and how it changed between them.

A moment's raw zone is each file's latest landing not after that moment, so a
snapshot is a filter on ``landed_at`` ahead of the same plan as the current
summary.  Two snapshots are compared with one null-safe full outer join of two
per-series summaries (one row per series each).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import aggregates
from panelforge.operators.cleaning import MIN_YEAR, clean_observations
from panelforge.operators.keys import join_on_keys
from panelforge.operators.labels import tag_indicator
from panelforge.operators.landings import landing_as_of
from panelforge.operators.quantiles import exact_median
from panelforge.operators.revisions import (
    LANDING,
    annual_states,
    landing_sequence,
    replayed_forecasts,
    validity_intervals,
)
from panelforge.operators.sketches import approx_distinct_per, heavy_hitters
from panelforge.plans.panel import labelled_raw
from panelforge.plans.reference_sql import missing_sql, value_sql, year_sql
from panelforge.sources.tables import PanelTables
from panelforge.workspace import stored

SERIES = ("indicator", "country")
DEFAULT_AS_OF = dt.datetime(2024, 1, 1)
DEFAULT_BEFORE = dt.datetime(2023, 1, 1)
DEFAULT_AFTER = dt.datetime(2026, 1, 1)
RELATIVE_TOLERANCE = 1e-9


def summary_as_of(tables: PanelTables, as_of: dt.datetime, min_year: int = MIN_YEAR) -> DataFrame:
    raw = landing_as_of(tables.raw, as_of)
    trusted = clean_observations(tag_indicator(raw, tables.indicators), min_year)
    return aggregates.summarize(trusted)


def compare_summaries(before: DataFrame, after: DataFrame, rel_tol: float = RELATIVE_TOLERANCE) -> DataFrame:
    """Series added, removed or changed between two summaries."""
    b = before.select(*SERIES, F.col("avg_value").alias("before_value"), F.lit(True).alias("__b"))
    a = after.select(*SERIES, F.col("avg_value").alias("after_value"), F.lit(True).alias("__a"))
    both = join_on_keys(b, a, SERIES, "full")
    bv, av = F.col("before_value"), F.col("after_value")
    # NaN and infinity equal only themselves; a relative tolerance would let infinity equal anything.
    both_finite = (F.abs(bv) < F.lit(float("inf"))) & (F.abs(av) < F.lit(float("inf")))
    close = F.abs(bv - av) <= F.lit(rel_tol) * F.greatest(F.abs(bv), F.abs(av))
    same = F.when(both_finite, close).otherwise(bv.eqNullSafe(av))
    change = (
        F.when(F.col("__b").isNull(), F.lit("added"))
        .when(F.col("__a").isNull(), F.lit("removed"))
        .when(~F.coalesce(same, F.lit(False)), F.lit("changed"))
    )
    return both.select(*SERIES, "before_value", "after_value", change.alias("change")).where(
        F.col("change").isNotNull()
    )


# ---------------------------------------------------------------- queries


def as_of_snapshot(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The series summary rebuilt from the landings known at ``as_of``."""
    return summary_as_of(PanelTables(spark, root), as_of)


def summary_diff_between_times(
    spark: SparkSession, root: str, before: dt.datetime = DEFAULT_BEFORE, after: dt.datetime = DEFAULT_AFTER
) -> DataFrame:
    """Series added, removed or changed between the summaries at two moments."""
    t = PanelTables(spark, root)
    return compare_summaries(summary_as_of(t, before), summary_as_of(t, after))


def _annual_states(tables: PanelTables) -> tuple[DataFrame, DataFrame]:
    """Annual means as each landing holds them, and the order of the landings."""
    lines = labelled_raw(tables, current_only=False)
    observations = clean_observations(lines, keys=(*SERIES, *LANDING))
    return annual_states(observations), stored(landing_sequence(tables.raw), "landings")


def revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Every annual mean with the time during which it held.

    The rows with ``valid_from`` not after a moment and ``valid_to`` null or after it
    are the annual rollup as it stood then.
    """
    return validity_intervals(*_annual_states(PanelTables(spark, root)))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How far yearly forecasts from past landings were off, by indicator.

    ``trend_error`` and ``naive_error`` are the medians of the absolute errors of the
    fitted trend and of repeating the last value.
    """
    replayed = replayed_forecasts(*_annual_states(PanelTables(spark, root)))
    errors = replayed.select(
        "indicator",
        F.explode(
            F.create_map(
                F.lit("trend"), F.abs(F.col("forecast") - F.col("actual")), F.lit("naive"), F.abs(F.col("naive") - F.col("actual"))
            )
        ).alias("method", "value"),
    )
    medians = exact_median(errors, ["indicator", "method"])
    return medians.groupBy("indicator").agg(
        F.max("rows").alias("forecasts"),
        *[F.max(F.when(F.col("method") == m, F.col("median"))).alias(f"{m}_error") for m in ("trend", "naive")],
    )


def approx_distinct_countries(spark: SparkSession, root: str) -> DataFrame:
    """Per source file: exact line count and estimated distinct country texts."""
    return approx_distinct_per(PanelTables(spark, root).raw, "source_file", "country", "distinct_countries")


def heavy_hitter_countries(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Country texts holding at least ``share`` of all landed lines."""
    return heavy_hitters(PanelTables(spark, root).raw, "country", share)


# ------------------------------------------------- reference SQL (DuckDB)


def snapshot_sql(as_of: dt.datetime) -> str:
    ts = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return f"""
  SELECT c.label AS indicator, nullif(r.country, '') AS country, avg(v) AS avg_value
  FROM (SELECT r.*, {year_sql('r.date')} AS y, {value_sql('r.value')} AS v
        FROM raw_observations r
        JOIN (SELECT source_file, max(landed_at) AS landed_at FROM raw_observations
              WHERE landed_at <= TIMESTAMP '{ts}' GROUP BY 1) l USING (source_file, landed_at)) r
  LEFT JOIN indicator_catalog c ON c.file_name = r.source_file
  WHERE NOT {missing_sql('v')} AND y >= 2000
  GROUP BY 1, 2"""


AS_OF_SNAPSHOT_SQL = snapshot_sql(DEFAULT_AS_OF)

SUMMARY_DIFF_BETWEEN_TIMES_SQL = f"""
WITH b AS ({snapshot_sql(DEFAULT_BEFORE)}), a AS ({snapshot_sql(DEFAULT_AFTER)}),
j AS (
  SELECT coalesce(b.indicator, a.indicator) AS indicator,
         CASE WHEN b.indicator IS NOT NULL THEN b.country ELSE a.country END AS country,
         b.avg_value AS before_value, a.avg_value AS after_value,
         b.indicator IS NOT NULL OR b.avg_value IS NOT NULL OR b.country IS NOT NULL AS in_b,
         a.indicator IS NOT NULL OR a.avg_value IS NOT NULL OR a.country IS NOT NULL AS in_a
  FROM b FULL OUTER JOIN a
    ON b.indicator IS NOT DISTINCT FROM a.indicator AND b.country IS NOT DISTINCT FROM a.country
)
SELECT indicator, country, before_value, after_value,
       CASE WHEN NOT in_b THEN 'added' WHEN NOT in_a THEN 'removed' ELSE 'changed' END AS change
FROM j
WHERE NOT (in_b AND in_a AND CASE WHEN isfinite(before_value) AND isfinite(after_value)
       THEN abs(before_value - after_value) <= 1e-9 * greatest(abs(before_value), abs(after_value))
       ELSE before_value IS NOT DISTINCT FROM after_value END)"""


LANDED_ANNUAL_CTE = f"""
typed AS (
  SELECT r.source_file, r.landed_at, c.label AS indicator, nullif(r.country, '') AS country,
         {year_sql('r.date')} AS year, {value_sql('r.value')} AS value
  FROM raw_observations r LEFT JOIN indicator_catalog c ON c.file_name = r.source_file
),
landed_annual AS (
  SELECT source_file, landed_at, indicator, country, year, avg(value) AS annual_mean, count(*) AS rows,
         list(value ORDER BY value) AS held
  FROM typed WHERE NOT {missing_sql('value')} AND year >= 2000 GROUP BY 1, 2, 3, 4, 5
),
landings AS (
  SELECT source_file, landed_at, row_number() OVER w AS place, lead(landed_at) OVER w AS next_landed_at
  FROM (SELECT DISTINCT source_file, landed_at FROM raw_observations)
  WINDOW w AS (PARTITION BY source_file ORDER BY landed_at)
),
placed AS (SELECT * FROM landed_annual JOIN landings USING (source_file, landed_at))"""

REVISION_HISTORY_SQL = f"""WITH {LANDED_ANNUAL_CTE},
marked AS (
  SELECT *, CASE WHEN lag(place) OVER w = place - 1 AND lag(held) OVER w = held THEN 0 ELSE 1 END AS starts
  FROM placed WINDOW w AS (PARTITION BY source_file, indicator, country, year ORDER BY place)
),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY source_file, indicator, country, year ORDER BY place) AS run FROM marked
)
SELECT indicator, country, year, arg_min(annual_mean, place) AS annual_mean, min(rows) AS rows,
       min(landed_at) AS valid_from,
       CASE WHEN bool_or(next_landed_at IS NULL) THEN NULL ELSE max(next_landed_at) END AS valid_to
FROM runs GROUP BY source_file, indicator, country, year, run"""

FORECAST_BACKTEST_SQL = f"""WITH {LANDED_ANNUAL_CTE},
fit AS (
  SELECT source_file, landed_at, indicator, country, max(year) + 1 AS target_year, arg_max(annual_mean, year) AS naive,
         regr_intercept(annual_mean, year) + regr_slope(annual_mean, year) * (max(year) + 1) AS forecast
  FROM placed WHERE next_landed_at IS NOT NULL AND isfinite(annual_mean)
  GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3 AND var_pop(year) > 0
)
SELECT f.indicator, count(*) AS forecasts, median(abs(f.forecast - a.annual_mean)) AS trend_error,
       median(abs(f.naive - a.annual_mean)) AS naive_error
FROM fit f JOIN placed a
  ON a.source_file = f.source_file AND a.indicator IS NOT DISTINCT FROM f.indicator
 AND a.country IS NOT DISTINCT FROM f.country AND a.year = f.target_year
WHERE a.next_landed_at IS NULL AND isfinite(a.annual_mean)
GROUP BY 1"""
