"""Jobs that keep an output leave one complete copy of it, also after a rerun."""

from __future__ import annotations

from collections import Counter

from cohortlens.plans import studies, trends
from cohortlens.session import output_path


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_study_outputs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for _ in range(2):
        charted, flagged = trends.prevalence_trend(spark, folder), studies.validate_study_records(spark, folder)
    at = lambda name: output_path(spark, folder, name)
    cleaned = _rows(studies.cleaned_studies(spark, folder))
    assert _rows(studies.read_clean_export(spark, at("clean_studies"))) == cleaned
    header = spark.read.option("header", True).csv(at("clean_studies")).columns
    assert "Area(s)" in header and len(header) == len(studies.cleaned_studies(spark, folder).columns)
    assert spark.read.parquet(at("clean_studies_columns")).count() == len(header)
    assert _rows(spark.read.parquet(at("prevalence_trend"))) == _rows(charted)
    assert charted.count() == sum(cleaned.values())
    assert _rows(spark.read.parquet(at("study_quarantine"))) == _rows(flagged)
