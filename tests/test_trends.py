"""Trends, quantiles and column profiles against row-by-row versions in numpy and pandas."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from brute_lowess import brute_lowess
from cohortlens.operators.lowess import local_line_fit, lowess
from cohortlens.plans import runs, studies, trends


@pytest.fixture(scope="module")
def cleaned(spark, data_root):
    return studies.cleaned_studies(spark, f"{data_root}/sf0.001").toPandas()


def _fit(points):
    fitted = brute_lowess(points.year_published, points.prevalence_per_1000)
    return dict(zip(points.year_published.astype(int), fitted, strict=True))


def test_trend_matches_row_by_row_fit(spark, data_root, cleaned):
    points = cleaned.dropna(subset=["year_published", "prevalence_per_1000"])
    found = {r.year_published: r.fitted for r in trends.lowess_trend(spark, f"{data_root}/sf0.001").collect()}
    assert found == pytest.approx(_fit(points), rel=1e-8, abs=1e-8)
    by_country = {(r.country, r.year_published): r.fitted
                  for r in trends.lowess_trend_by_country(spark, f"{data_root}/sf0.001").collect()}
    expected = {(country, year): y for country, own in points.dropna(subset=["country"]).groupby("country")
                for year, y in _fit(own).items()}
    assert by_country == pytest.approx(expected, rel=1e-8, abs=1e-8)


def test_quantiles_are_near_exact_ranks(spark, data_root, cleaned):
    points = cleaned.dropna(subset=["year_published", "prevalence_per_1000"])
    own = {int(y): np.sort(x.to_numpy()) for y, x in points.groupby("year_published").prevalence_per_1000}
    found = trends.approx_prevalence_quantiles_by_year(spark, f"{data_root}/sf0.001").collect()
    assert {r.year_published: r.studies for r in found} == {y: len(x) for y, x in own.items()}
    for row in found:
        values = own[row.year_published]
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            low, high = np.searchsorted(values, value, "left"), np.searchsorted(values, value, "right")
            assert low - 1 <= q * len(values) <= high + 1


def test_profiles_and_hourly_jobs(spark, data_root, cleaned):
    found = {r.column_name: (r.null_count, r.row_count) for r in studies.profile_study_columns(spark, f"{data_root}/sf0.001").collect()}
    assert found == {c: (int(cleaned[c].isna().sum()), len(cleaned)) for c in cleaned.columns}
    history = runs.current_run_states(spark, f"{data_root}/sf0.001").toPandas()
    exact = history.groupby(history.start_time // 3_600_000).job_id.agg(["size", "nunique"])
    hours = runs.approx_active_jobs_by_hour(spark, f"{data_root}/sf0.001").toPandas().sort_values("hour_start")
    assert hours.runs.tolist() == exact["size"].tolist()
    assert np.allclose(hours.active_jobs, exact["nunique"], rtol=0.03, atol=1)


@pytest.mark.parametrize("frac", [0.02, 0.3, 1.0])
def test_continuous_x_matches_row_by_row_fit(spark, frac):
    """Measurements with repeated x, dense and empty stretches, and a far outlier."""
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(size=300), rng.normal(40, 0.01, size=150), [7.0] * 40, [900.0]])
    y = np.sin(x) + rng.normal(scale=0.2, size=len(x))
    points = spark.createDataFrame(list(zip(x.tolist(), y.tolist(), strict=True)), "x double, y double")
    found = {r.x: r.fitted for r in lowess(points, "x", "y", frac=frac).collect()}
    assert found == pytest.approx(dict(zip(x.tolist(), brute_lowess(x, y, frac), strict=True)), rel=1e-6, abs=1e-6)


def test_many_distinct_x_fit_in_bounded_memory():
    """100,000 distinct x: a table of all pairs would take 80 GB."""
    rng = np.random.default_rng(4)
    xs = np.sort(rng.normal(size=100_000))
    ones = np.ones(len(xs))
    tracemalloc.start()
    fit = local_line_fit(xs, ones, ones, 3 * xs + 1, 2_000, np.full(len(xs), np.nan))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(fit, 3 * xs + 1) and peak < 200 << 20
