"""Rules about which landing counts, how summaries compare, and where jobs may write."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from panelforge.operators.landings import latest_landing
from panelforge.operators.quantiles import exact_median
from panelforge.plans import extract
from panelforge.plans.catalog import read_landing_files
from panelforge.plans.history import compare_summaries
from panelforge.plans.panel import merge_revisions
from panelforge.sources.files import CSV_READ_OPTIONS, check_output_path, read_csv_files
from panelforge.streaming import jobs

INF, NAN = float("inf"), float("nan")
LINES = "batch_id long, source_file string, line_no int, landed_at timestamp_ntz, country string, date string, value string, indicator string"


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_raw_lines_stay_where_they_are(spark, scratch_dir):
    lines = spark.range(60_000).select((F.col("id") % 3).alias("source_file"), (F.col("id") % 7).alias("landed_at"), F.uuid().alias("text"))
    lines.write.parquet(f"{scratch_dir}/lines")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        plan = latest_landing(spark.read.parquet(f"{scratch_dir}/lines"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "before, after, change",
    [(1.0, 1.0 + 1e-12, None), (1.0, 1.1, "changed"), (INF, INF, None), (NAN, NAN, None), (1.0, INF, "changed"),
     (-INF, INF, "changed"), (NAN, 1.0, "changed"), (0.0, 0.0, None)],
)
def test_summary_changes(spark, before, after, change):
    schema = "indicator string, country string, avg_value double"
    a, b = (spark.createDataFrame([("i", "c", v)], schema) for v in (before, after))
    assert [r.change for r in compare_summaries(a, b).collect()] == ([change] if change else [])


def test_median_next_to_infinity(spark):
    rows = spark.createDataFrame([("a", -INF), ("a", 4.0), ("b", 1.0), ("b", 4.0)], "k string, value double")
    assert {r.k: r.median for r in exact_median(rows, ["k"]).collect()} == {"a": -INF, "b": 2.5}


@pytest.mark.parametrize("output", ["/data", "file:/data", "file:///data/", "/data/in", "file:///data/x/../in"])
def test_output_over_an_input_is_refused(spark, output):
    for source in ("/data/in", "file:/data/in", "file:///data/in/"):
        with pytest.raises(ValueError):
            check_output_path(output, [source])


def test_output_beside_an_input(spark):
    check_output_path("file:///data/in2", ["/data/in"])
    check_output_path("s3a://bucket/data", ["/data/in", "s3a://other/data"])


def test_empty_landing_replaces_rows(spark, scratch_dir):
    full = '[{"pages":1},[{"country":{"value":"A"},"date":"2020","value":1}]]'
    rows = [(1, 1, "C1", "u", 200, full, day(0)), (2, 2, "C1", "u", 200, '[{"pages":1},[]]', day(1))]
    schema = "response_id long, batch_id long, indicator_code string, url string, status int, body string, fetched_at timestamp_ntz"
    catalog = spark.createDataFrame([("C1", "one", "one.csv")], "api_code string, extract_name string, file_name string")
    raw = f"{scratch_dir}/raw"

    def landed(responses) -> int:
        extract.land_batches(spark.createDataFrame(responses, schema), catalog, raw)
        return spark.read.options(**CSV_READ_OPTIONS).schema(extract.RAW_DATASET_SCHEMA).csv(raw).count()

    assert landed(rows[:1]) == 1
    assert landed(rows) == 0


def test_older_landings_never_replace_newer_ones(spark):
    schema = "indicator string, country string, year int, value double, landed_at timestamp_ntz, line_no int"

    def lines(*rows):
        return spark.createDataFrame([("i", None, 2020, *r) for r in rows], schema)

    known = merge_revisions(None, lines((1.0, day(5), 2), (9.0, day(4), 7)))
    assert merge_revisions(known, lines((2.0, day(3), 9))).first().value == 1.0
    assert merge_revisions(known, lines((3.0, day(6), 1))).first().value == 3.0


def test_lines_later_than_the_watermark_fail_the_run(spark, scratch_dir):
    def stream(name: str, lateness: str):
        for i, n in enumerate((0, 100, 200, 10)):
            path = f"{scratch_dir}/{name}/in/part={i}"
            spark.createDataFrame([("a.csv", day(n))], "source_file string, landed_at timestamp_ntz").coalesce(1).write.parquet(path)
        source = spark.readStream.schema("source_file string, landed_at timestamp_ntz").option("maxFilesPerTrigger", 1)
        query = jobs.start_landing_counts(
            source.parquet(f"{scratch_dir}/{name}/in"), f"{scratch_dir}/{name}/out", f"{scratch_dir}/{name}/cp", lateness
        )
        jobs.await_without_loss(query)
        return jobs.read_landing_counts(spark, f"{scratch_dir}/{name}/out").count()

    assert stream("enough", "300 days") == 4
    with pytest.raises(RuntimeError, match="later than the watermark"):
        stream("short", "20 days")


def test_many_landing_files_share_one_scan_for_each_header(spark, scratch_dir):
    heads = {"plain": "country,date,value", "turned": "value,country,date", "labelled": "country,date,value,indicator"}
    for name, head in heads.items():
        for i in range(12):
            cells = {"country": f'"{name}, {i}"', "date": "2001", "value": "", "indicator": "x"}
            folder = Path(scratch_dir, "land [é] %3A", name)
            folder.mkdir(parents=True, exist_ok=True)
            lines = [head, *[",".join(cells[c] for c in head.split(","))] * 2]
            (folder / f"{i}.csv").write_text("\n".join(lines), encoding="utf-8")
    (folder / "empty.csv").touch()
    found = read_landing_files(spark, [str(folder.parent)])
    expected = [(f"{name}, {i}", "2001", None, "x" if name == "labelled" else None) for name in heads for i in range(12)]
    assert Counter(map(tuple, found.collect())) == Counter(expected * 2)
    assert len(read_csv_files(spark, [str(folder.parent)])) == len(heads)
    assert read_landing_files(spark, []).count() == 0
