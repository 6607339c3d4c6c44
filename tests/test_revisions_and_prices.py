"""Validity intervals, replayed forecasts, price levels and panel regressions on hand-made tables."""

from __future__ import annotations

import datetime as dt
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.operators.aggregates import annual_rollup
from panelforge.operators.cleaning import clean_observations
from panelforge.operators.econometrics import price_levels, within_regression
from panelforge.operators.labels import tag_indicator
from panelforge.operators.landings import landing_as_of
from panelforge.operators.revisions import annual_states, landing_sequence, replayed_forecasts, validity_intervals
from panelforge.plans import history, panel
from panelforge.plans.panel import RevisionTable
from panelforge.sources.tables import PanelTables
from tests.compare import assert_same_bag, rows_of
from tests.conftest import TABLES, scale_dir

OBSERVED = "source_file string, landed_at timestamp_ntz, indicator string, country string, date int, value double"
INF = float("inf")


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


@pytest.mark.parametrize("moment", ["2020-06-01", "2023-03-05 12:00:00", "2030-01-01"])
def test_history_gives_the_rollup_of_any_moment(spark, moment):
    root = scale_dir("sf0.001")
    t = PanelTables(spark, root)
    trusted = clean_observations(tag_indicator(landing_as_of(t.raw, moment), t.indicators))
    at = F.lit(moment).cast("timestamp_ntz")
    valid = history.revision_history(spark, root).filter(
        (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    )
    assert_same_bag(rows_of(valid.drop("valid_from", "valid_to")), rows_of(annual_rollup(trusted)))


def test_runs_break_at_changes_and_absences(spark):
    values = [[1.0, 3.0], [3.0, 1.0], [2.0, 2.0], None, [2.0, 2.0], [2.0, 2.0, 2.0]]
    rows = [("f", day(n), "i", None, 2020, v) for n, held in enumerate(values) for v in held or ()]
    rows += [("f", day(3), "i", "other", 2020, -0.0), ("f", day(4), "i", "other", 2020, 0.0)]
    observed = spark.createDataFrame(rows[::-1], OBSERVED)
    runs = validity_intervals(annual_states(observed), landing_sequence(observed)).collect()
    assert sorted((r.country or "", r.annual_mean, r.rows, r.valid_from, r.valid_to) for r in runs) == [
        ("", 2.0, 2, day(0), day(2)),
        ("", 2.0, 2, day(2), day(3)),
        ("", 2.0, 2, day(4), day(5)),
        ("", 2.0, 3, day(5), None),
        ("other", 0.0, 1, day(3), day(5)),
    ]


def test_replayed_forecasts_equal_a_loop(spark):
    landed = {n: {2000 + y: (y * 7 + n * 3) % 11 + y / 2 for y in range(n + 2)} for n in range(6)}
    landed[2][2001] = INF
    rows = [("f", day(n), "i", "c", y, v) for n, points in landed.items() for y, v in points.items()]
    observed = spark.createDataFrame(rows, OBSERVED)
    want = []
    for n in range(5):
        points = {y: v for y, v in landed[n].items() if v != INF}
        target = max(points) + 1
        if len(points) >= 3 and target in landed[5]:
            slope, intercept = statistics.linear_regression(list(points), list(points.values()))
            want.append((target, intercept + slope * target, points[target - 1], landed[5][target]))
    got = replayed_forecasts(annual_states(observed), landing_sequence(observed))
    assert len(want) == 4
    assert_same_bag(rows_of(got.select("target_year", "forecast", "naive", "actual")), want)


def test_price_levels_stop_at_gaps(spark):
    rates = {2015: 9.0, 2017: 25.0, 2018: INF, 2019: -50.0, 2020: 100.0, 2021: 10.0, 2022: 0.0, 2023: -100.0, 2024: 5.0}
    levels = price_levels(spark.createDataFrame(list(rates.items()), "year int, value double"), 2020)
    assert_same_bag(rows_of(levels), [(2018, 1.0), (2019, 0.5), (2020, 1.0), (2021, 1.1), (2022, 1.1)])
    alone = price_levels(spark.createDataFrame([(2000, 1.0)], "year int, value double"), 2020)
    assert rows_of(alone) == [(2020, 1.0)]


def test_regression_equals_dummy_variables(spark):
    draw = np.random.default_rng(3)
    country = np.repeat(np.arange(9), draw.integers(1, 12, 9))
    x = draw.normal(size=(len(country), 3)) * [1, 50, 1e-3] + country[:, None]
    y = 1e9 * (x @ [2.0, -0.1, 300.0] + country**2 + draw.normal(size=len(country)))
    data = spark.createDataFrame([(f"c{c}", float(v), *map(float, r)) for c, v, r in zip(country, y, x, strict=True)], "country string, y double, a double, `b c` double, d double")
    dummies = (country[:, None] == np.unique(country)).astype(float)
    beta = np.linalg.lstsq(np.hstack([x, dummies]), y, rcond=None)[0]
    residuals = y - np.hstack([x, dummies]) @ beta
    within = x - dummies @ (dummies.T @ x / dummies.sum(0)[:, None])
    scores = dummies.T @ (within * residuals[:, None])
    inverse = np.linalg.inv(within.T @ within)
    errors = np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse))
    got = rows_of(within_regression(data, "y", ["a", "b c", "d"], "country"))
    want = [(name, float(b), float(e), len(y), 9) for name, b, e in zip(["a", "b c", "d"], beta, errors, strict=False)]
    assert_same_bag(got, want, rel=1e-7)


@pytest.mark.parametrize("second", ["3 * x + length(country)", "length(country) * 1e6", "0.1"])
def test_regression_without_a_unique_answer(spark, second):
    rows = [("a" * (1 + i % 3), float(i % 7), float(i * i % 5)) for i in range(20)]
    data = spark.createDataFrame(rows, "country string, x double, y double").selectExpr("*", f"CAST({second} AS DOUBLE) AS z")
    assert rows_of(within_regression(data, "y", ["x", "z"], "country")) == [("x", None, None, 20, 3), ("z", None, None, 20, 3)]
    assert rows_of(within_regression(data.limit(0), "y", ["x"], "country")) == [("x", None, None, 0, 0)]


def test_revision_table_outlives_a_run(spark, scratch_dir):
    def merge(*rows):
        table = RevisionTable(spark, scratch_dir)
        table.merge(spark.createDataFrame(list(rows), "indicator string, country string, year int, value double, landed_at timestamp_ntz, line_no int"))
        return sorted((r.country or "", r.value) for r in RevisionTable(spark, scratch_dir).read().collect())

    assert RevisionTable(spark, scratch_dir).read().collect() == []
    assert merge(("i", None, 2020, 5.0, day(5), 2), ("i", "b", 2020, 1.0, day(1), 2)) == [("", 5.0), ("b", 1.0)]
    assert merge(("i", None, 2020, 4.0, day(4), 9), ("i", "b", 2020, 2.0, day(2), 2)) == [("", 5.0), ("b", 2.0)]
    assert merge(("i", None, 2020, 6.0, day(5), 3)) == [("", 6.0), ("b", 2.0)]


@pytest.fixture(scope="module")
def without_observations(spark, tmp_path_factory):
    """The catalogues of the small tables, with no row in any other table."""
    root = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        rows = spark.read.parquet(f"{scale_dir('sf0.001')}/{name}.parquet")
        (rows if "catalog" in name else rows.limit(0)).write.parquet(f"{root}/{name}.parquet")
    return root
