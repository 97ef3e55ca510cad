"""Run-history jobs: each takes a session and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import runs as R
from cohortlens.operators import duration_shifts as shifts
from cohortlens.operators import failure_risk, run_samples, schedules
from cohortlens.operators import runs as ops
from cohortlens.operators.profile import profile_columns
from cohortlens.session import output_path
from cohortlens.sources.tables import job_defs, job_runs


def _runs(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return ops.current_runs(job_runs(spark, data_dir), columns)


def current_run_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's latest known state, nested state flattened."""
    return _runs(spark, data_dir)


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration in seconds and coded state of every run."""
    return ops.run_durations(_runs(spark, data_dir, ["job_id", "start_time", "end_time", "result_state"]))


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest runs of every job."""
    return ops.latest_runs(_runs(spark, data_dir, ["job_id", "start_time", "end_time", "result_state"]))


def failed_runs_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures among each job's five newest runs (the alert's count)."""
    return ops.failed_runs_by_job(_runs(spark, data_dir, ["job_id", "start_time", "result_state"]))


def job_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: run counts by outcome, failure rate and durations."""
    return ops.job_run_stats(_runs(spark, data_dir, ["job_id", "start_time", "end_time", "result_state"]))


def daily_job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and UTC day: runs, outcomes and run time used."""
    return ops.daily_job_summary(_runs(spark, data_dir, ["job_id", "start_time", "end_time", "result_state"]))


def trigger_outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and trigger type: runs and how they ended."""
    return ops.trigger_outcome_mix(_runs(spark, data_dir, ["start_time", "trigger", "result_state"]))


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed runs grouped by the first line of their message, per job."""
    runs = _runs(spark, data_dir, ["job_id", "start_time", "result_state", "state_message"])
    return ops.failure_reasons(runs, job_defs(spark, data_dir))


def run_duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished runs over three times their job's median successful time."""
    return ops.duration_anomalies(_runs(spark, data_dir, ["job_id", "start_time", "end_time", "result_state"]))


def concurrency_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs started while their job was already at its concurrency limit."""
    runs = _runs(spark, data_dir, ["job_id", "start_time", "end_time", "trigger"])
    return ops.concurrency_limit_breaches(runs, job_defs(spark, data_dir))


def concurrent_runs_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, the most runs in progress at one instant and when."""
    return ops.concurrent_runs_peak(_runs(spark, data_dir, ["job_id", "start_time", "end_time"]))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaks of consecutive failed runs and their recovery."""
    return ops.failure_streaks(_runs(spark, data_dir, ["job_id", "start_time", "end_time", "result_state"]))


def job_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: how often streaks occur and how long recovery takes."""
    return ops.job_recovery_times(failure_streaks(spark, data_dir))


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retried chains of runs and how each ended."""
    cols = ["job_id", "start_time", "end_time", "result_state", "attempt_number", "original_attempt_run_id"]
    return ops.retry_chains(_runs(spark, data_dir, cols))


def top_failing_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten jobs with the most failed runs."""
    runs = _runs(spark, data_dir, ["job_id", "result_state"])
    return ops.top_failing_jobs(runs, job_defs(spark, data_dir))


def job_last_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every defined job's last run, outcome and last success."""
    runs = _runs(spark, data_dir, ["job_id", "start_time", "end_time", "result_state"])
    return ops.job_last_status(runs, job_defs(spark, data_dir))


def run_export_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay between a run's end and its first finished export."""
    return ops.run_export_lag(job_runs(spark, data_dir))


def profile_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and NULL count of every column of the raw export."""
    return profile_columns(job_runs(spark, data_dir))


def approx_job_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile duration per job."""
    return ops.approx_duration_quantiles(_runs(spark, data_dir, ["job_id", "start_time", "end_time"]))


def approx_active_jobs_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and approximate distinct jobs per UTC hour of start."""
    return ops.approx_active_jobs_by_hour(_runs(spark, data_dir, ["job_id", "start_time"]))


def sample_run_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-second state samples the exporter would have shown."""
    runs = _runs(spark, data_dir, ["job_id", "start_time", "end_time", "result_state"])
    return run_samples.sample_run_states(runs)


def history_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sustained-failure alerts backfilled from the run history."""
    runs = _runs(spark, data_dir, ["job_id", "start_time", "end_time", "result_state"])
    return run_samples.history_failure_alerts(runs)


def missed_schedule_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled fire times of periodic jobs that no scheduled run served,
    checked over the span of the run export."""
    runs = job_runs(spark, data_dir).select("job_id", "start_time", "trigger")
    first_ms, last_ms = schedules.observed_period(runs)
    return schedules.missed_schedule_runs(runs, job_defs(spark, data_dir), first_ms, last_ms)


def duration_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, when its run times shifted most and how sure that is."""
    return shifts.duration_shifts(_runs(spark, data_dir, ["job_id", "start_time", "end_time", "result_state"]))


def run_failure_risk(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """How likely each run of the last ``days`` days was to fail, judged at its start
    by a model of the runs that ended before them. The model is kept as a table for
    scoring new runs, with the log loss that it reached beside it."""
    runs = _runs(spark, data_dir, ["job_id", "start_time", "end_time", "result_state", "trigger"])
    contexts = failure_risk.run_contexts(runs.checkpoint()).checkpoint()
    since = contexts.select(F.max("start_time") - days * R.MS_PER_DAY).scalar()
    model_path = output_path(spark, data_dir, "run_failure_model")
    (failure_risk.learn(contexts.filter((F.col("end_time") > 0) & (F.col("end_time") < since)))
     .write.mode("overwrite").parquet(model_path))
    scored = failure_risk.score(contexts.filter(F.col("start_time") >= since), spark.read.parquet(model_path)).checkpoint()
    failure_risk.log_loss(scored).write.mode("overwrite").parquet(output_path(spark, data_dir, "run_failure_log_loss"))
    return scored.select("run_id", "job_id", "start_time", "risk")
