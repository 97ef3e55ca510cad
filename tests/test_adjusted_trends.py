"""Trends over sample sizes and the adjusted yearly rise, against direct calculations."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from brute_lowess import brute_lowess
from cohortlens.operators.adjusted_rise import ADJUSTMENTS, adjusted_rise
from cohortlens.operators.studies import typed
from cohortlens.plans import studies, trends

COLUMNS = "criterion string, method string, country string, year_published int, prevalence_per_1000 double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_size_trend_is_near_the_exact_fit(spark, data_root, folder):
    if not os.path.isdir(f"{data_root}/{folder}"):
        pytest.skip(f"no table folder {folder}")
    rows = studies.cleaned_studies(spark, f"{data_root}/{folder}").select("sample_size", "prevalence_per_1000").toPandas()
    rows = rows[(rows.sample_size > 0) & np.isfinite(rows.prevalence_per_1000.astype(float))]
    rows["want"] = brute_lowess(np.log10(rows.sample_size.astype(float)), rows.prevalence_per_1000)
    want = rows.groupby("sample_size").agg(want=("want", "first"), n=("want", "size"))
    got = trends.sample_size_trend(spark, f"{data_root}/{folder}").toPandas().set_index("sample_size")
    assert len(got) == len(want) and (got.n_rows == want.n.reindex(got.index)).all()
    error = (got.fitted - want.want.reindex(got.index)).abs().max() / rows.prevalence_per_1000.abs().mean()
    assert error < 0.01, error


def _direct(rows: pd.DataFrame, factors: list[str]):
    """Least squares over one column per level, as the definition says."""
    rows = rows[rows.year_published.notna() & (rows.prevalence_per_1000 > 0) & np.isfinite(rows.prevalence_per_1000)]
    n = len(rows)
    if n == 0:
        return 0, None, None, None
    x, y = rows.year_published.to_numpy(float) - 2000, np.log(rows.prevalence_per_1000.to_numpy(float))
    levels = [np.ones(n)] + [np.array([v == w or (v is None and w is None) for v in rows[f]], float)
                             for f in factors for w in set(rows[f])]
    others = np.column_stack(levels)
    whole = np.column_stack([others, x])
    rank = np.linalg.matrix_rank(whole)
    if rank == np.linalg.matrix_rank(others):
        return n, None, None, None
    rest = x - others @ np.linalg.lstsq(others, x, rcond=None)[0]
    slope = rest @ y / (rest @ rest)
    percent = lambda b: 100 * (math.exp(b) - 1)
    if n == rank:
        return n, percent(slope), None, None
    left = y - whole @ np.linalg.lstsq(whole, y, rcond=None)[0]
    error = math.sqrt(left @ left / (n - rank) / (rest @ rest))
    return n, percent(slope), percent(slope - 1.96 * error), percent(slope + 1.96 * error)


def _check(result, rows: pd.DataFrame) -> None:
    rows = rows.astype(object).where(rows.notna(), None)
    rows["prevalence_per_1000"] = rows["prevalence_per_1000"].astype(float)
    got = {row.adjusted_for: tuple(row)[1:] for row in result.collect()}
    factors = {"nothing": [], "criterion": ["criterion"], "method": ["method"], "country": ["country"],
               "all": ["criterion", "method", "country"]}
    assert set(got) == set(ADJUSTMENTS)
    for name, row in got.items():
        for mine, direct in zip(row, _direct(rows, factors[name]), strict=True):
            assert (mine is None) == (direct is None), (name, row)
            assert mine is None or math.isclose(mine, direct, rel_tol=1e-6, abs_tol=1e-6), (name, row)


def test_adjusted_rise_matches_least_squares(spark, data_root):
    current = studies.current_study_versions(spark, f"{data_root}/sf0.01").withColumnsRenamed(
        {"case_criterion": "criterion", "case_identification_method": "method"})
    rows = typed(current, "criterion", "method").select("criterion", "method", "country", "year_published", "prevalence_per_1000")
    _check(trends.adjusted_prevalence_rise(spark, f"{data_root}/sf0.01"), rows.toPandas())


@pytest.mark.parametrize("rows", [
    [],
    [("a", None, "x", 2000, 1.0)],
    [("a", "m", "x", 2000, 1.0), ("a", "m", "x", 2003, 2.0)],
    [("a", "m", "x", 2000, 1.0), ("b", "m", "x", 2003, 2.0), ("b", None, "", 2003, 3.0), ("b", None, None, None, 3.0)],
    [("a", "m", "x", 2000, 1.0), ("b", "k", "x", 2003, 2.0), ("a", "m", "x", 2005, 4.0), ("b", "k", "y", 2009, 0.0),
     ("b", "k", "y", 2001, 2.5), ("b", "k", "x", 2002, 2.5)],
], ids=["none", "one", "exact", "undetermined", "dependent factors"])
def test_adjusted_rise_of_few_studies(spark, rows):
    table = spark.createDataFrame(rows, COLUMNS)
    _check(adjusted_rise(table), table.toPandas())
