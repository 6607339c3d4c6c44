"""Every query with a reference SQL text matches DuckDB on the small tables."""

from __future__ import annotations

import pytest

from panelforge.plans import analytics, countries
from tests.compare import assert_same_bag
from tests.conftest import duck_for, scale_dir


@pytest.fixture(scope="module")
def small():
    root = scale_dir("sf0.001")
    return root, duck_for(root)


def test_gap_fill_matches_reference_sql_per_series(spark, small):
    root, con = small
    df = analytics.gap_fill_interpolation(spark, root)
    got = df.groupBy("indicator", "country").agg(
        {"*": "count", "value": "sum", "year": "max"}
    ).collect()
    sql = f"""SELECT indicator, country, count(*), sum(value), max(year)
              FROM ({analytics.GAP_FILL_INTERPOLATION_SQL}) GROUP BY 1, 2"""
    want = con.execute(sql).fetchall()
    norm = lambda rows: [(r[0], r[1], int(r[2]), float(r[3]), int(r[4])) for r in rows]
    got_rows = [(r["indicator"], r["country"], r["count(1)"], r["sum(value)"], r["max(year)"]) for r in got]
    assert_same_bag(norm(got_rows), norm(want), rel=1e-7)


@pytest.fixture(scope="module")
def odd():
    import os

    # The odd tables (nulls, repeated rows, repeated keys) sit beside the scale folders.
    root = os.path.join(os.path.dirname(scale_dir("sf0.001")), "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables beside the scale folders")
    return root, duck_for(root)
