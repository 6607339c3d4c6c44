"""Fetching on executors, strict landing and side-file harmonising."""

from __future__ import annotations

import os

import pytest

from panelforge.operators.side_files import harmonise
from panelforge.plans import extract
from panelforge.sources import files


class FlakyTransport:
    """A made-up API: one URL times out, one is missing, the rest answer."""

    def __call__(self, url: str, timeout: float):
        if url.endswith("slow"):
            raise TimeoutError(f"no answer within {timeout}s")
        if url.endswith("missing"):
            return 404, "not found"
        return 200, '[{"pages":1},[]]'


def responses(spark, bad: bool):
    rows = [(1, 1, "C1", "u1", 200, '[{"pages":1},[{"country":{"value":"A"},"date":"2020","value":1}]]')]
    if bad:
        rows.append((2, 1, "C1", "u2", 503, "unavailable"))
    return spark.createDataFrame(
        [(*r, None) for r in rows],
        "response_id long, batch_id long, indicator_code string, url string, status int, body string, "
        "fetched_at timestamp_ntz",
    )


def catalog(spark):
    return spark.createDataFrame(
        [("C1", "one", "one.csv"), ("C2", "two", "two.csv")], "api_code string, extract_name string, file_name string"
    )


def test_strict_landing_stops_before_any_dataset_is_touched(spark, scratch_dir):
    raw = f"{scratch_dir}/raw"
    with pytest.raises(RuntimeError, match="rejected response 2: status"):
        extract.api_to_raw_job(spark, responses(spark, True), catalog(spark), raw, f"{scratch_dir}/rej", strict=True)
    assert not os.path.exists(raw)


def test_lenient_landing_empties_datasets_without_rows(spark, scratch_dir):
    raw = f"{scratch_dir}/raw"
    extract.api_to_raw_job(spark, responses(spark, True), catalog(spark), raw, f"{scratch_dir}/rej", strict=False)
    back = spark.read.options(**files.CSV_READ_OPTIONS).schema(extract.LABELLED_DATASET_SCHEMA).csv(raw)
    assert [(r.dataset, r.country, r.value, r.indicator) for r in back.collect()] == [("one", "A", 1.0, "one")]
    assert os.path.isdir(f"{raw}/dataset=two")
    rejected = spark.read.parquet(f"{scratch_dir}/rej").collect()
    assert [(r.response_id, r.reason) for r in rejected] == [(2, "status")]


def test_side_files_read_day_first_dates_and_decimal_commas(spark):
    # Made-up side-file lines with the formats the hand-kept files use.
    rows = [
        ("p", "31/01/2020", "  Aland ", "4,25"),
        ("p", "2021-02-28", "Aland", "1.234,5"),
        ("p", "1999-01-01", "Aland", "1,0"),
        ("p", "2020/01/31", "Aland", "1,0"),
        ("p", "31/01/2022", "Aland", "n/d"),
        ("p", None, None, None),
    ]
    df = spark.createDataFrame(rows, "indicator string, fecha_emision string, territorio string, tasa_o_valor string")
    got = sorted(tuple(r) for r in harmonise(df).collect())
    assert got == [("p", "Aland", 2020, 4.25), ("p", "Aland", 2021, 1234.5)]
