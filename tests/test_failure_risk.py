"""Risks of failing runs: their quality on real histories, and a plain version."""

from __future__ import annotations

from collections import Counter

import pytest

from cohortlens.operators import failure_risk
from cohortlens.plans import runs
from cohortlens.session import output_path

COLUMNS = "run_id long, job_id long, start_time long, end_time long, result_state string, trigger string"

# Made-up runs: overlapping, ending as another starts, of no length, unfinished, without a trigger or result.
RUNS = [(1, 7, 100, 200, "FAILED", "RETRY"), (2, 7, 150, 180, "SUCCESS", "PERIODIC"), (3, 7, 200, 260, "FAILED", None),
        (4, 7, 201, 0, None, "PERIODIC"), (5, 7, 300, 300, "FAILED", "PERIODIC"), (6, 7, 90_000_000, 90_000_100, None, "RETRY"),
        (7, 7, 180_000_000, 180_000_100, "SUCCESS", "RETRY"), (8, 8, 50, 60, "SUCCESS", "RETRY"), (9, 8, 400, 500, "FAILED", "RETRY")]


def _plain_contexts(rows):
    for run_id, job, start, _, _, trigger in rows:
        ended = sorted((r[3], r[0], r[4] or "none") for r in rows if r[1] == job and 0 < r[3] < start)
        results = ["none", "none", *[r[2] for r in ended]]
        yield run_id, (trigger or "none", results[-1], results[-2], job)


def test_risks_match_a_plain_version(spark):
    table = spark.createDataFrame(RUNS, COLUMNS)
    contexts = failure_risk.run_contexts(table)
    got = {row.run_id: row.risk for row in failure_risk.score(contexts, failure_risk.learn(contexts.filter("end_time > 0"))).collect()}
    plain = dict(_plain_contexts(RUNS))
    seen, failed = Counter(), Counter()
    for run_id, _, _, end, result, _ in RUNS:
        for depth in range(5 if end > 0 else 0):
            seen[plain[run_id][:depth]] += 1
            failed[plain[run_id][:depth]] += result == "FAILED"
    for run_id, context in plain.items():
        risk = (failed[()] + 0.5) / (seen[()] + 1)
        for depth in range(1, 5):
            risk = (failed[context[:depth]] + 100 * risk) / (seen[context[:depth]] + 100)
        assert got[run_id] == pytest.approx(risk, rel=1e-12)
    assert len(got) == len(RUNS)


def test_nothing_learned_gives_a_half(spark):
    contexts = failure_risk.run_contexts(spark.createDataFrame(RUNS, COLUMNS))
    scored = failure_risk.score(contexts, failure_risk.learn(contexts.filter("false"))).collect()
    assert len(scored) == len(RUNS) and all(row.risk == 0.5 for row in scored)
    assert failure_risk.run_contexts(spark.createDataFrame([], COLUMNS)).count() == 0


def test_risks_beat_the_share_of_failures(spark, data_root):
    folder = f"{data_root}/sf0.01"
    first = runs.run_failure_risk(spark, folder)
    again = runs.run_failure_risk(spark, folder)
    assert first.count() == again.count() > 1000
    assert first.exceptAll(again).count() == 0
    assert first.filter("risk <= 0 OR risk >= 1 OR risk IS NULL").count() == 0
    report = spark.read.parquet(output_path(spark, folder, "run_failure_log_loss")).first()
    assert report.log_loss <= 0.92 * report.log_loss_of_share
