"""Seasonal effects against a regression on dummy variables."""

from __future__ import annotations

import numpy as np
import pytest

from panelforge.plans.seasonal import READING_SCHEMA, month_effects, seasonal_adjustment, without_season
from tests.conftest import duck_for, scale_dir


def by_dummies(years, months, values):
    """Effects by a plain regression on one column per year and per month."""
    x = np.column_stack([years == y for y in np.unique(years)] + [months == m for m in range(12)]).astype(float)
    effects = np.linalg.lstsq(x, values, rcond=None)[0][-12:]
    return effects - effects.mean()


@pytest.mark.parametrize("seed", range(5))
def test_gaps_in_the_series(seed):
    draw = np.random.default_rng(seed)
    places = np.array([(2000 + y, m) for y in range(6) for m in range(12) if y == 3 or draw.random() < 0.6])
    years, months = places.T
    values = draw.normal(size=len(places)) + months * 3 + years
    effects = month_effects(years, months, values)
    assert effects == pytest.approx(by_dummies(years, months, values))
    assert month_effects(years, months, values + 1000) == pytest.approx(effects)


def test_effects_that_cannot_be_told():
    months = np.arange(12)
    assert month_effects(np.full(11, 2000), months[:11], np.ones(11)) is None
    assert month_effects(np.where(months < 6, 2000, 2001), months, np.ones(12)) is None


def test_series_are_adjusted_on_their_own(spark):
    rows = [("i", None, f"{y}-{m:02}", y + m * 1.0) for y in (2000, 2001) for m in range(1, 13)]
    rows += [("i", "short", "2000-01", 5.0)]
    found = {(r.country, r.month): r for r in without_season(spark.createDataFrame(rows, READING_SCHEMA)).collect()}
    assert len(found) == 25
    assert found[None, "2001-01"].seasonal == pytest.approx(-5.5)
    assert found[None, "2001-12"].adjusted == pytest.approx(2007.5)
    assert found["short", "2000-01"].seasonal is None and found["short", "2000-01"].adjusted is None
    assert without_season(spark.createDataFrame([], READING_SCHEMA)).count() == 0


def test_readings_of_the_panel(spark):
    root = scale_dir("sf0.01")
    want = duck_for(root).execute(
        """
        SELECT c.label, r.country, trim(r.date) AS month,
               arg_max(TRY_CAST(replace(r.value, ',', '') AS DOUBLE), (landed_at, line_no))
        FROM raw_observations r JOIN indicator_catalog c ON c.file_name = r.source_file
        WHERE c.frequency = 'monthly' AND regexp_full_match(trim(r.date), '2[0-9]{3}-(0[1-9]|1[0-2])')
          AND isfinite(TRY_CAST(replace(r.value, ',', '') AS DOUBLE))
        GROUP BY ALL
        """
    ).fetchall()
    found = seasonal_adjustment(spark, root).collect()
    assert found and {tuple(r)[:4] for r in found} == set(want) and len(found) == len(want)
    assert any(r.seasonal for r in found)
