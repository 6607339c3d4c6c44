"""Laws the jobs must keep: landing order, restarts, reruns, sketch bounds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelforge.operators.landings import latest_landing
from panelforge.plans import history
from panelforge.sources.tables import PanelTables
from tests.conftest import scale_dir

RAW_SCHEMA = (
    "batch_id long, source_file string, line_no int, country string, date string, "
    "value string, indicator string, landed_at timestamp_ntz"
)
CATALOG_SCHEMA = "file_name string, label string"


def ts(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 5, 0)


def test_latest_landing_ignores_storage_order(spark):
    # The newest landing of f.csv is stored first; the older one arrives late.
    rows = [
        (2, "f.csv", 2, "A", "2001", "5", None, ts(2)),
        (2, "f.csv", 2, "A", "2001", "5", None, ts(2)),
        (1, "f.csv", 2, "A", "2001", "1", None, ts(1)),
        (1, "g.csv", 2, "B", "2001", "1", None, ts(1)),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    got = sorted((r.source_file, r.batch_id) for r in latest_landing(df).collect())
    assert got == [("f.csv", 2), ("f.csv", 2), ("g.csv", 1)]


def test_quarantine_and_trusted_cover_every_current_line(spark):
    from panelforge.plans import panel

    root = scale_dir("sf0.001")
    t = PanelTables(spark, root)
    current = latest_landing(t.raw).count()
    assert panel.quarantine_bad_lines(spark, root).count() + panel.trusted_rows(t).count() == current


def test_approx_distinct_within_five_percent(spark):
    root = scale_dir("sf0.01")
    t = PanelTables(spark, root)
    exact = dict(
        t.raw.groupBy("source_file").agg(F.count_distinct("country").alias("n")).select("source_file", "n").collect()
    )
    for r in history.approx_distinct_countries(spark, root).collect():
        assert abs(r.distinct_countries - exact[r.source_file]) <= 0.05 * exact[r.source_file]


def test_heavy_hitters_bounds(spark):
    root = scale_dir("sf0.01")
    raw = PanelTables(spark, root).raw
    n = raw.count()
    exact = dict(raw.where("country IS NOT NULL").groupBy("country").count().collect())
    got = dict(history.heavy_hitter_countries(spark, root).collect())
    for c, k in exact.items():
        if k >= 0.01 * n:
            assert c in got
    for c, k in got.items():
        assert exact[c] >= (0.01 - 0.001) * n
        assert abs(k - exact[c]) <= 0.001 * n


def test_approx_quantile_rank_error(spark):
    from panelforge.plans import analytics, panel

    root = scale_dir("sf0.01")
    t = PanelTables(spark, root)
    trusted = panel.trusted_rows(t)
    q = analytics.approx_quantiles_by_series(spark, root)
    joined = trusted.join(q, (trusted.indicator.eqNullSafe(q.indicator)) & (trusted.country.eqNullSafe(q.country)))
    stats = joined.groupBy(q.indicator, q.country).agg(
        F.first("rows").alias("n"),
        F.sum((F.col("value") < F.col("p50")).cast("int")).alias("below50"),
        F.sum((F.col("value") <= F.col("p50")).cast("int")).alias("upto50"),
        F.sum((F.col("value") < F.col("p90")).cast("int")).alias("below90"),
        F.sum((F.col("value") <= F.col("p90")).cast("int")).alias("upto90"),
        F.sum((F.col("value") == F.col("p50")).cast("int")).alias("hit50"),
    ).collect()
    for s in stats:
        assert s.hit50 >= 1
        tol = 0.01 * s.n + 1
        assert s.below50 - tol <= 0.5 * s.n <= s.upto50 + tol
        assert s.below90 - tol <= 0.9 * s.n <= s.upto90 + tol


@pytest.mark.parametrize("skew", [1, 5])
def test_exact_median_on_skewed_groups(spark, skew):
    from panelforge.operators.quantiles import exact_median

    # Made-up values: one hot group with many repeats, one group with a null key.
    rows = [("hot", float(i % 97)) for i in range(3000 * skew)] + [(None, 1.0), (None, 4.0), ("one", 2.0)]
    df = spark.createDataFrame(rows, "k string, value double")
    got = {r.k: (r.median, r.rows) for r in exact_median(df, ["k"], partitions=7).collect()}
    import statistics

    hot = [v for k, v in rows if k == "hot"]
    assert got["hot"] == (statistics.median(hot), len(hot))
    assert got[None] == (2.5, 2)
    assert got["one"] == (2.0, 1)


def test_duplicate_catalogue_entries_do_not_repeat_lines(spark):
    from panelforge.operators.labels import label_by_api_code, tag_indicator

    raw = spark.createDataFrame([(1, "f.csv", 2, "A", "2001", "1", "stale", ts(1))] * 3, RAW_SCHEMA)
    # Made-up catalogue in which two entries name the same file and code.
    catalog = spark.createDataFrame(
        [(7, "f.csv", "second", "X.1"), (3, "f.csv", "first", "X.1")],
        "indicator_id long, file_name string, label string, api_code string",
    )
    tagged = tag_indicator(raw, catalog).collect()
    assert len(tagged) == 3 and {r.indicator for r in tagged} == {"first"}
    obs = spark.createDataFrame([(1, "X.1")], "response_id long, indicator_code string")
    assert [r.indicator for r in label_by_api_code(obs, catalog).collect()] == ["first"]
