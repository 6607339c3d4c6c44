"""A hand-computed case through the file sources and both zone jobs."""

from __future__ import annotations

import glob
import json
import os

import pytest
from panelforge.sources import files
from panelforge.sources.files import Source

# Made-up landed files: stale labels, reordered headers, junk values and a side file.
RATES = """country,date,value,indicator
Aland,2001,2.0,old
Aland,2000,4.0,old
Aland,1999,100.0,old
New Borea,2001,-1.5,old
New Borea,2000,,old
"""

FLOWS = '''value,country,date
"1,000,000.5",Aland,2001
"3,000,000.5",Aland,2002
n/a,Aland,2003
NaN,"Corvia, Rep.",2001
7,"Corvia, Rep.",2002
'''

MONTHLY = """date,value
2020-01-31,1
2020-02-29,2
2021-01-31,6
31/01/2022,50
"""

POLICY = '''Fecha de emisión,Tasa (%)
2020-01-31,"4,25"
'''

EXPECTED = {
    ("rate", "Aland"): 3.0,
    ("rate", "New Borea"): -1.5,
    ("flow", "Aland"): 2000000.5,
    ("flow", "Corvia, Rep."): 7.0,
    ("index", None): 3.0,
}


@pytest.fixture
def landed(scratch_dir):
    root = os.path.join(scratch_dir, "raw")
    os.makedirs(root)
    for name, text in [
        ("rates.csv", RATES),
        ("flows.csv", FLOWS),
        ("monthly.csv", MONTHLY),
        ("Tasa de interés (diaria).csv", POLICY),
    ]:
        with open(os.path.join(root, name), "w", encoding="utf-8") as f:
            f.write(text)
    sources = [
        Source(f"{root}/rates.csv", "rate"),
        Source(f"{root}/flows.csv", "flow"),
        Source(f"{root}/monthly.csv", "index"),
        Source(f"{root}/Tasa de interés (diaria).csv", "policy"),
    ]
    return scratch_dir, root, sources


def test_planning_many_files_starts_no_job(spark, landed):
    base, root, sources = landed
    spark.sparkContext.setJobGroup("headers", "reading headers")
    try:
        union, _ = files.load_sources(spark, sources)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("headers")
    finally:
        spark.sparkContext.setJobGroup("", "")
    assert union.count() == 15


@pytest.mark.parametrize("header", ['"a ""b""",c,é', "\ufeffa,b,c", "a,,c", "a,A,b", "x"])
def test_headers_read_as_spark_reads_them(spark, scratch_dir, header):
    with open(f"{scratch_dir}/[1].csv", "w", encoding="utf-8") as f:
        f.write(f"{header}\n1,,3\n")
    path = files.literal_path(f"{scratch_dir}/[1].csv")
    want = spark.read.options(**files.CSV_READ_OPTIONS).csv(path)
    got = files.read_csv(spark, f"{scratch_dir}/[1].csv")
    assert got.columns == want.columns and got.collect() == want.collect()


def test_missing_optional_source_is_skipped(spark, landed):
    base, root, sources = landed
    union, skipped = files.load_sources(spark, [*sources, Source(f"{root}/absent.csv", "x", required=False)])
    assert [s.label for s in skipped] == ["x"]
    assert union.count() == 15


def test_missing_required_sources_are_all_named(spark, landed):
    base, root, sources = landed
    extra = [Source(f"{root}/gone-a.csv", "a"), Source(f"{root}/gone [b].csv", "b")]
    with pytest.raises(FileNotFoundError) as err:
        files.load_sources(spark, [*sources, *extra])
    assert "gone-a.csv" in str(err.value) and "gone [b].csv" in str(err.value)


def test_trusted_keys_round_trip_as_text(spark, scratch_dir):
    rows = [("007", "", 2001, 1.0), ("a/b=c", None, 2002, 2.0), ("x", "Tráfico [v2]", 2003, 3.0)]
    df = spark.createDataFrame(rows, "indicator string, country string, date int, value double")
    path = f"{scratch_dir}/trusted"
    files.write_trusted(df, path)
    back = {tuple(r) for r in files.read_trusted(spark, path).collect()}
    assert back == {("007", None, 2001, 1.0), ("a/b=c", None, 2002, 2.0), ("x", "Tráfico [v2]", 2003, 3.0)}


def test_trusted_zone_is_replaced_whole(spark, scratch_dir):
    path = f"{scratch_dir}/trusted"
    old = spark.createDataFrame([("old", "A", 2001, 1.0)], "indicator string, country string, date int, value double")
    new = spark.createDataFrame([("new", "B", 2002, 2.0)], old.schema)
    files.write_trusted(old, path)
    files.write_trusted(new, path)
    assert [tuple(r) for r in files.read_trusted(spark, path).collect()] == [("new", "B", 2002, 2.0)]


def test_partition_filter_reads_only_matching_directories(spark, scratch_dir):
    path = f"{scratch_dir}/trusted"
    df = spark.createDataFrame(
        [("a", "X", 2001, 1.0), ("b", "Y", 2002, 2.0)], "indicator string, country string, date int, value double"
    )
    files.write_trusted(df, path)
    filtered = files.read_trusted(spark, path).where("indicator = 'a'")
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(indicator" in plan and "(indicator#" in plan
    assert [r.indicator for r in filtered.collect()] == ["a"]


def test_raw_datasets_replace_only_their_own(spark, scratch_dir):
    root = f"{scratch_dir}/raw"
    schema = "country string, date string, value double, dataset string"
    files.write_raw_datasets(spark.createDataFrame([("A", "2001", 1.0, "one"), ("B", "2001", 2.0, "two")], schema), root)
    files.write_raw_datasets(spark.createDataFrame([("C", "2002", 3.0, "one")], schema), root)
    back = spark.read.options(**files.CSV_READ_OPTIONS).schema(schema).csv(root)
    assert sorted((r.dataset, r.country) for r in back.collect()) == [("one", "C"), ("two", "B")]
    files.empty_raw_dataset(spark, root, "two", ["country", "date", "value"])
    back = spark.read.options(**files.CSV_READ_OPTIONS).schema(schema).csv(root)
    assert sorted((r.dataset, r.country) for r in back.collect()) == [("one", "C")]


def test_summary_csv_quotes_and_second_write(spark, scratch_dir):
    path = f"{scratch_dir}/csv"
    schema = "indicator string, country string, avg_value double"
    first = spark.createDataFrame([("i", 'Corvia, "Rep."', 1.0), ("i", None, 2.0)], schema)
    files.write_summary_csv(first, path)
    back = {tuple(r) for r in files.read_summary_csv(spark, path).collect()}
    assert back == {("i", 'Corvia, "Rep."', 1.0), ("i", None, 2.0)}
    files.write_summary_csv(spark.createDataFrame([("j", "A", 3.0)], schema), path)
    assert [tuple(r) for r in files.read_summary_csv(spark, path).collect()] == [("j", "A", 3.0)]
