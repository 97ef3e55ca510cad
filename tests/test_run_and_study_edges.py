"""Rows at the edges of the run and study jobs, made up for the tests."""

from __future__ import annotations

import pytest

from cohortlens.operators.runs import concurrency_limit_breaches
from cohortlens.plans.studies import select_study_fields_strict


def test_run_without_length_breaches_a_limit(spark):
    runs = spark.createDataFrame([(1, 7, 1000, 9000, "PERIODIC"), (2, 7, 5000, 5000, "PERIODIC"), (3, 7, 9500, 0, "PERIODIC")],
                                 "run_id long, job_id long, start_time long, end_time long, trigger string")
    jobs = spark.createDataFrame([(7, 1)], "job_id long, max_concurrent_runs int")
    assert [(r.run_id, r.busy) for r in concurrency_limit_breaches(runs, jobs).collect()] == [(2, 1)]


def test_strict_selection_fails_on_an_absent_field(spark, data_root, scratch_dir):
    records = spark.read.parquet(f"{data_root}/sf0.001/study_records.parquet")
    records.drop("iq_score_70").write.parquet(f"{scratch_dir}/study_records.parquet")
    with pytest.raises(ValueError, match="iq_score_70"):
        select_study_fields_strict(spark, scratch_dir)
