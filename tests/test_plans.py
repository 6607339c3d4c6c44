"""Plan checks: pruning, pushdown and no Python on the hot paths."""

from __future__ import annotations

from panelforge.plans import panel
from panelforge.sources.tables import PanelTables
from tests.conftest import scale_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_file_latest_is_a_small_table_not_a_window(spark):
    df = panel.current_raw_zone(spark, scale_dir("sf0.001"))
    plan = plan_of(df)
    assert "Window" not in plan
    assert "BroadcastHashJoin" in plan


def test_filter_on_raw_reaches_the_scan(spark):
    t = PanelTables(spark, scale_dir("sf0.001"))
    df = t.raw.where("source_file = 'x.csv'").select("value")
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file,x.csv)]" in plan_of(df)


def test_raw_lines_are_dealt_out_before_copies_are_counted(spark):
    plan = plan_of(panel.dedupe_exact_rows(spark, scale_dir("sf0.001")))
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
    assert plan.count("Exchange") == 1


def test_raw_lines_are_dealt_out_before_revisions_are_counted(spark):
    plan = plan_of(panel.value_revisions(spark, scale_dir("sf0.001")))
    assert plan.index("REPARTITION_BY_COL") > plan.rindex("Expand")
