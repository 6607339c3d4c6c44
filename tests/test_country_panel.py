"""The country panel and inflation episodes on hand-made readings."""

from __future__ import annotations

import datetime as dt

import pytest

from panelforge.plans.countries import country_panel_job, episodes, left_out_readings, panel_values
from panelforge.sources.tables import PanelTables
from tests.conftest import scale_dir

READINGS = "indicator string, frequency string, country string, date string, value double, known_at timestamp_ntz"
COUNTRIES = "country_code string, display_name string, region string, is_aggregate boolean"
PANEL = "indicator string, country_code string, is_aggregate boolean, year int, value double"


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


def test_newest_reading_of_each_period_counts(spark):
    countries = spark.createDataFrame([("AA", "Aland", "r", False), ("AB", "aland ", "r", False)], COUNTRIES)
    rows = [
        ("gdp", "quarterly", "ALAND", "2020Q1", 1.0, at(1)),
        ("gdp", "quarterly", " aland", "2020Q1", 3.0, at(2)),
        ("gdp", "quarterly", "Aland", "2020Q2", 5.0, at(1)),
        ("cpi", "annual", "Aland", "2020-12-31", 7.0, at(3)),
        ("cpi", "annual", "Aland", "2020", 8.0, at(3)),
        ("cpi", "annual", "Elsewhere", "2020", 8.0, at(3)),
        ("cpi", "annual", None, "2020", 8.0, at(3)),
        ("cpi", "annual", "Aland", "1999", 8.0, at(3)),
        ("cpi", "annual", "Aland", "2020Q5", 8.0, at(3)),
        ("cpi", "annual", "Aland", "2020", None, at(4)),
        (None, None, "Aland", "2020", 8.0, at(4)),
    ]
    readings = spark.createDataFrame(rows, READINGS)
    found = panel_values(readings.union(readings), countries).drop("is_aggregate").collect()
    assert sorted(map(tuple, found)) == [("cpi", "AA", 2020, 8.0, 1, at(3)), ("gdp", "AA", 2020, 4.0, 2, at(2))]
    reasons = [r.reason for r in left_out_readings(readings, countries).collect()]
    assert sorted(reasons) == [
        "bad_value", "bad_year", "before_cutoff", "unknown_country", "unknown_country", "unknown_indicator",
    ]


def test_a_rerun_replaces_the_panel(spark, scratch_dir):
    tables = PanelTables(spark, scale_dir("sf0.001"))
    sizes = [spark.read.parquet(country_panel_job(tables, f"{scratch_dir}/out")["panel"]).count() for _ in range(2)]
    assert sizes[0] == sizes[1] > 0


def test_a_missing_year_ends_an_episode(spark):
    rows = [("inflation", "AA", False, y, v) for y, v in {2003: 20.0, 2004: 50.0, 2005: 10.0, 2007: 11.0}.items()]
    rows += [("investment", "AA", False, y, float(y)) for y in (1999, 2000, 2002, 2004)]
    rows += [("inflation", "EU", True, 2003, 90.0), ("inflation", "BB", False, 2003, float("inf"))]
    found = episodes(spark.createDataFrame(rows, PANEL), 10, "inflation", "investment").orderBy("start_year").collect()
    assert [tuple(r) for r in found] == [
        ("AA", 2003, 2004, 50.0, pytest.approx(80.0), 2001.0, 2004.0),
        ("AA", 2007, 2007, 11.0, pytest.approx(11.0), 2004.0, None),
    ]
