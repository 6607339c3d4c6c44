"""Streaming jobs: late landings, restarts without double counting."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from panelforge.sources.tables import PanelTables
from panelforge.streaming import jobs
from tests.compare import assert_same_bag, rows_of
from tests.conftest import duck_for, scale_dir


def split_raw(spark, root, folder, parts=4):
    """Write the raw table as several files, later landings first."""
    raw = PanelTables(spark, root).raw
    bucket = F.pmod(F.xxhash64("source_file", "landed_at"), F.lit(parts))
    files = []
    for i in range(parts):
        raw.where(bucket == i).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
        (data,) = glob.glob(f"{folder}/part{i}/*.parquet")
        files.append(data)
    return files


def test_landing_counts_survive_restart(spark, scratch_dir):
    root = scale_dir("sf0.001")
    parts = split_raw(spark, root, f"{scratch_dir}/split")
    source = f"{scratch_dir}/source"
    os.makedirs(source)
    out, cp = f"{scratch_dir}/out", f"{scratch_dir}/cp"
    # First run sees two files; the restart sees all four and must not recount.
    for i, p in enumerate(parts[:2]):
        os.rename(p, f"{source}/p{i}.parquet")
    jobs.start_landing_counts(jobs.read_stream(spark, source, 1), out, cp, "3000 days").awaitTermination()
    for i, p in enumerate(parts[2:], 2):
        os.rename(p, f"{source}/p{i}.parquet")
    jobs.start_landing_counts(jobs.read_stream(spark, source, 1), out, cp, "3000 days").awaitTermination()
    got = rows_of(jobs.read_landing_counts(spark, out))
    con = duck_for(root)
    want = con.execute(
        "SELECT source_file, CAST(landed_at AS DATE), count(*) FROM raw_observations GROUP BY 1, 2"
    ).fetchall()
    assert_same_bag(got, want)


def test_series_summary_restart(spark, scratch_dir):
    root = scale_dir("sf0.001")
    parts = split_raw(spark, root, f"{scratch_dir}/split", parts=3)
    source = f"{scratch_dir}/source"
    os.makedirs(source)
    out, cp = f"{scratch_dir}/out", f"{scratch_dir}/cp"
    catalog = PanelTables(spark, root).indicators
    os.rename(parts[0], f"{source}/p0.parquet")
    jobs.start_series_summary(jobs.read_stream(spark, source, 1), catalog, out, cp).awaitTermination()
    for i, p in enumerate(parts[1:], 1):
        os.rename(p, f"{source}/p{i}.parquet")
    jobs.start_series_summary(jobs.read_stream(spark, source, 1), catalog, out, cp).awaitTermination()
    got = rows_of(jobs.read_latest_complete(spark, out))
    from panelforge.plans.streams import STREAM_SERIES_SUMMARY_SQL

    assert_same_bag(got, duck_for(root).execute(STREAM_SERIES_SUMMARY_SQL).fetchall())


def test_responses_to_raw_restart_is_exactly_once(spark, scratch_dir):
    from panelforge.plans.extract import API_TO_RAW_SQL

    root = scale_dir("sf0.001")
    t = PanelTables(spark, root)
    bucket = F.pmod(F.col("response_id"), F.lit(3))
    parts = []
    for i in range(3):
        t.responses.where(bucket == i).coalesce(1).write.mode("overwrite").parquet(f"{scratch_dir}/split/r{i}")
        (data,) = glob.glob(f"{scratch_dir}/split/r{i}/*.parquet")
        parts.append(data)
    source = f"{scratch_dir}/source"
    os.makedirs(source)
    raw_out, quarantine, cp = f"{scratch_dir}/raw", f"{scratch_dir}/quarantine", f"{scratch_dir}/cp"
    os.rename(parts[0], f"{source}/r0.parquet")
    jobs.start_responses_to_raw(jobs.read_stream(spark, source, 1), t.indicators, raw_out, quarantine, cp).awaitTermination()
    for i, p in enumerate(parts[1:], 1):
        os.rename(p, f"{source}/r{i}.parquet")
    # The restart resumes from the checkpoint; already landed batches are not landed again.
    jobs.start_responses_to_raw(jobs.read_stream(spark, source, 1), t.indicators, raw_out, quarantine, cp).awaitTermination()
    got = rows_of(jobs.read_landed(spark, raw_out))
    assert_same_bag(got, duck_for(root).execute(API_TO_RAW_SQL).fetchall())
    reasons = {r.reason for r in spark.read.parquet(quarantine).collect()}
    assert reasons <= {"status", "envelope", "truncated"} and reasons


def test_response_bodies_are_not_kept_between_the_two_outputs(spark, scratch_dir, monkeypatch):
    good = '[{"pages": 1}, [{"country": {"value": "Peru"}, "date": "2001", "value": 2.5}, {"date": "2002", "value": null}]]'
    rows = [(1, 7, "X", "u1", 200, good), (2, 7, "X", "u2", 500, good), (3, 7, "X", "u3", 200, "[{}, []]"), (4, 7, "X", "u4", 200, None)]
    responses = spark.createDataFrame(rows, "response_id long, batch_id long, indicator_code string, url string, status int, body string")
    responses.withColumn("fetched_at", F.current_timestamp()).write.parquet(f"{scratch_dir}/responses")
    catalog = spark.createDataFrame([(1, "X", "x")], "indicator_id int, api_code string, extract_name string")
    monkeypatch.setattr(type(responses), "persist", lambda *_: pytest.fail("bodies are kept"))
    stream = jobs.read_stream(spark, f"{scratch_dir}/responses")
    outputs = [f"{scratch_dir}/{name}" for name in ("raw", "quarantine", "checkpoint")]
    jobs.start_responses_to_raw(stream, catalog, *outputs).awaitTermination()
    assert_same_bag(rows_of(jobs.read_landed(spark, outputs[0])), [(1, 7, "x", "Peru", "2001", 2.5), (1, 7, "x", None, "2002", None)])
    rejected = spark.read.parquet(outputs[1]).drop("micro_batch")
    assert_same_bag(rows_of(rejected), [(2, 7, "u2", 500, "status"), (4, 7, "u4", 200, "envelope")])
