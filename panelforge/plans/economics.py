"""Questions about prices and investment that need more than one series.

Both queries read the keyed table of the latest value per series and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators.cleaning import MIN_YEAR
from panelforge.operators.econometrics import price_levels, within_regression
from panelforge.plans.panel import USABLE_CTE, latest_revisions
from panelforge.sources.tables import PanelTables
from panelforge.workspace import stored

INFLATION, OUTPUT, INVESTMENT = "consumer_prices_annual", "output_growth_annual", "direct_investment_in_annual"
COMMON_AREA = "All Territories"
MONEY = "current_usd"
INFINITY = float("inf")


def constant_price_values(
    spark: SparkSession, root: str, base_year: int = 2020, inflation: str = INFLATION, price_area: str = COMMON_AREA
) -> DataFrame:
    """Every money series in the prices of ``base_year``, so that its years can be compared.

    All amounts are in one currency, so one country's or area's inflation applies to
    all.  Years that a gap in that inflation cuts off from the base year have no row.
    """
    t = PanelTables(spark, root)
    money = t.indicators.filter(F.col("unit") == MONEY).select(F.col("label").alias("indicator")).distinct()
    values = stored(latest_revisions(t).select("indicator", "country", "year", "value"), "yearly-values")
    rates = values.filter((F.col("indicator") == inflation) & (F.col("country") == price_area))
    return (
        values.filter(F.abs("value") < INFINITY)
        .join(money, "indicator", "left_semi")
        .join(price_levels(rates.select("year", "value"), base_year), "year")
        .select(
            "indicator",
            "country",
            "year",
            F.col("value").alias("nominal"),
            "price_level",
            (F.col("value") / F.col("price_level")).alias("real_value"),
        )
    )


def fixed_effects_regression(
    spark: SparkSession, root: str, dependent: str = INVESTMENT, regressors: tuple[str, ...] = (INFLATION, OUTPUT)
) -> DataFrame:
    """How ``dependent`` moves with ``regressors`` within countries, lasting differences between them set aside."""
    chosen = (dependent, *regressors)
    values = latest_revisions(PanelTables(spark, root)).filter(
        F.col("indicator").isin(*chosen)
        & (F.col("country") != "")
        & (F.col("year") >= MIN_YEAR)
        & (F.abs("value") < INFINITY)
    )
    wide = values.groupBy("country", "year").pivot("indicator", list(dict.fromkeys(chosen))).agg(F.first("value"))
    return within_regression(stored(wide.dropna(), "regression-rows"), dependent, regressors, "country")


# ------------------------------------------------- reference SQL (DuckDB)


LATEST_VALUES_CTE = f"""{USABLE_CTE},
latest_values AS (
  SELECT indicator, country, year, arg_max(value, (landed_at, line_no, value)) AS value
  FROM usable GROUP BY 1, 2, 3
)"""

CONSTANT_PRICE_VALUES_SQL = f"""WITH RECURSIVE {LATEST_VALUES_CTE},
growth AS (
  SELECT year, 1 + value / 100 AS growth FROM latest_values
  WHERE indicator = '{INFLATION}' AND country = '{COMMON_AREA}' AND isfinite(value) AND value > -100
),
up AS (
  SELECT 2020 AS year, CAST(1 AS DOUBLE) AS price_level
  UNION ALL SELECT g.year, u.price_level * g.growth FROM up u JOIN growth g ON g.year = u.year + 1
),
down AS (
  SELECT 2020 AS year, CAST(1 AS DOUBLE) AS price_level
  UNION ALL SELECT d.year - 1, d.price_level / g.growth FROM down d JOIN growth g ON g.year = d.year
),
levels AS (SELECT * FROM up UNION SELECT * FROM down)
SELECT v.indicator, v.country, v.year, v.value AS nominal, l.price_level, v.value / l.price_level AS real_value
FROM latest_values v JOIN levels l USING (year)
WHERE isfinite(v.value) AND v.indicator IN (SELECT label FROM indicator_catalog WHERE unit = '{MONEY}')"""

FIXED_EFFECTS_REGRESSION_SQL = f"""WITH {LATEST_VALUES_CTE},
chosen AS (
  SELECT * FROM latest_values WHERE country <> '' AND year >= 2000 AND isfinite(value)
),
complete AS (
  SELECT d.country, d.value AS y, a.value AS a, b.value AS b
  FROM chosen d JOIN chosen a USING (country, year) JOIN chosen b USING (country, year)
  WHERE d.indicator = '{INVESTMENT}' AND a.indicator = '{INFLATION}' AND b.indicator = '{OUTPUT}'
),
within AS (
  SELECT country, y - avg(y) OVER c AS y, a - avg(a) OVER c AS a, b - avg(b) OVER c AS b
  FROM complete WINDOW c AS (PARTITION BY country)
),
total AS (
  SELECT sum(a * a) AS aa, sum(a * b) AS ab, sum(b * b) AS bb, sum(a * y) AS ay, sum(b * y) AS yb,
         sum(a * a) * sum(b * b) - sum(a * b) * sum(a * b) AS det, count(*) AS n, count(DISTINCT country) AS countries
  FROM within
),
fit AS (SELECT *, (bb * ay - ab * yb) / det AS ca, (aa * yb - ab * ay) / det AS cb FROM total),
scores AS (
  SELECT sum(w.a * (w.y - ca * w.a - cb * w.b)) AS ua, sum(w.b * (w.y - ca * w.a - cb * w.b)) AS ub
  FROM within w, fit GROUP BY w.country
),
middle AS (SELECT sum(ua * ua) AS saa, sum(ua * ub) AS sab, sum(ub * ub) AS sbb FROM scores)
SELECT '{INFLATION}' AS regressor, ca AS coefficient,
       sqrt(bb * bb * saa - 2 * bb * ab * sab + ab * ab * sbb) / det AS std_error, n AS observations, countries
FROM fit, middle
UNION ALL
SELECT '{OUTPUT}', cb, sqrt(ab * ab * saa - 2 * aa * ab * sab + aa * aa * sbb) / det, n, countries FROM fit, middle"""
