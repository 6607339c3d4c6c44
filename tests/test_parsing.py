"""Cleaning rules on hand-made texts, including odd ones."""

from __future__ import annotations

import math

import pytest

from panelforge.functions.parsing import date_prefix, parse_value, parse_year, strip_thousands

# Made-up date and value texts, including malformed ones, for the cleaning rules.
YEARS = [
    ("2000", 2000),
    ("1999", 1999),
    ("2024-05", 2024),
    ("2024-05-31 10:00:00", 2024),
    (" 2024 ", 2024),
    ("2024.0", 2024),
    ("2024.5", 2024),
    ("+2024", 2024),
    ("202405", 202405),
    ("31-05-2024", 31),
    ("31/05/2024", None),
    ("2024Q1", None),
    ("-2024", None),
    ("99999999999", None),
    ("2147483647", 2147483647),
    ("2147483648", None),
    ("000000000000000000000002024", 2024),
    ("2024.", None),
    ("2024\n", None),
    ("", None),
    (None, None),
]

VALUES = [
    ("-0.35", -0.35),
    ("0", 0.0),
    ("1,234,567.5", 1234567.5),
    ("9,25", 925.0),
    ("1.234,56", 1.23456),
    ("1e3", 1000.0),
    ("9.758585e+00", 9.758585),
    (" 7 ", 7.0),
    (".5", 0.5),
    ("Infinity", math.inf),
    ("-Infinity", -math.inf),
    ("NaN", "nan"),
    ("9.25%", None),
    ("$5", None),
    ("n/a", None),
    ("1d", None),
    ("inf", None),
    ("<html><head><title>502 Bad Gateway</title></head></html>", None),
    ("", None),
    (None, None),
]


def test_year_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in YEARS], "date string")
    got = dict(df.select("date", parse_year("date").alias("y")).collect())
    for text, want in YEARS:
        assert got[text] == want, text


def test_date_prefix_keeps_blanks_and_empty(spark):
    df = spark.createDataFrame([(" 2024 ",), ("-2024",), ("",), (None,), ("abc",)], "date string")
    got = dict(df.select("date", date_prefix("date").alias("p")).collect())
    assert got == {" 2024 ": " 2024 ", "-2024": "", "": "", None: None, "abc": "abc"}


def test_value_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in VALUES], "value string")
    got = dict(df.select("value", parse_value("value").alias("v")).collect())
    for text, want in VALUES:
        v = got[text]
        if want == "nan":
            assert v is not None and math.isnan(v), text
        elif want is None:
            assert v is None, text
        else:
            assert v == pytest.approx(want), text


def test_strip_thousands(spark):
    df = spark.createDataFrame([("1,234,567.50",), ("9,25",), (None,), ("a,,b",)], "value string")
    got = dict(df.select("value", strip_thousands("value").alias("s")).collect())
    assert got == {"1,234,567.50": "1234567.50", "9,25": "925", None: None, "a,,b": "ab"}
