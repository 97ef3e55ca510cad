"""Operators over the run-history export.

The export holds several rows per run (one per export); ``current_runs``
reduces it to each run's newest export with a partially aggregated
``max_by``.  Per-job reports are grouped aggregates; ordered per-job logic
(streaks, concurrency) runs as two-level running sums over (job, day), so a
busy job is spread over its days instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import runs as R
from cohortlens.operators.latest import latest_per_key
from cohortlens.operators.medians import median_seconds, middle_values
from cohortlens.operators.prefix import running_sums

STATE_FIELDS = ["life_cycle_state", "result_state", "state_message", "user_cancelled_or_timedout"]


def flatten_runs(job_runs: DataFrame) -> DataFrame:
    """Every top-level column but ``state``, plus the four state fields."""
    cols = []
    for c in schemas.FLAT_RUN_COLUMNS:
        cols.append(F.col(f"state.{c}").alias(c) if c in STATE_FIELDS else F.col(c))
    return job_runs.select(*cols)


def current_runs(job_runs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each run's newest export, state flattened.  ``columns`` limits the
    flattened columns carried through the reduction (run_id is always kept),
    so reports read and shuffle only what they use."""
    flat = flatten_runs(job_runs)
    if columns is not None:
        keep = ["run_id"] + [c for c in columns if c not in ("run_id", "exported_at")] + ["exported_at"]
        flat = flat.select(*keep)
    return latest_per_key(flat, "run_id", "exported_at")


def run_durations(runs: DataFrame) -> DataFrame:
    return runs.select(
        "run_id", "job_id", R.result_or_unknown("result_state").alias("result_state"),
        R.duration_seconds().alias("duration_seconds"),
        R.state_code("result_state").alias("state_code"))


def newest_runs(runs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest runs of every job (start time, then run id,
    descending) with their rank.  Spark plans the rank filter as a window
    group limit, so each task keeps only ``n`` rows per job before the
    shuffle and a busy job does not concentrate its whole history."""
    w = Window.partitionBy("job_id").orderBy(F.col("start_time").desc(), F.col("run_id").desc())
    return (runs.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n))


def latest_runs(runs: DataFrame, n: int = 5) -> DataFrame:
    return newest_runs(runs, n).select(
        "job_id", "run_id", F.col("rank").cast("int").alias("rank"), "start_time", "end_time",
        R.result_or_unknown("result_state").alias("result_state"))


def failed_runs_by_job(runs: DataFrame, n: int = 5) -> DataFrame:
    """Per job, failures among its ``n`` newest runs, for jobs with any."""
    failed = F.col("result_state") == "FAILED"
    agg = newest_runs(runs, n).groupBy("job_id").agg(
        F.count_if(failed).alias("failed_runs"),
        F.max_by(F.when(failed, F.col("run_id")),
                 F.when(failed, F.struct("start_time", "run_id"))).alias("newest_failed_run_id"))
    return agg.filter(F.col("failed_runs") > 0)


def _outcome_counts():
    rs = F.col("result_state")
    return [
        F.count_if(rs == "SUCCESS").alias("succeeded"),
        F.count_if(rs == "FAILED").alias("failed"),
        F.count_if(rs == "CANCELED").alias("canceled"),
        F.count_if(rs == "TIMEDOUT").alias("timed_out"),
    ]


def job_run_stats(runs: DataFrame) -> DataFrame:
    rs = F.col("result_state")
    agg = runs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs"), *_outcome_counts(),
        F.count_if(rs.isNull()).alias("no_result"),
        F.count(rs).alias("_finished"),
        F.avg(R.finished_duration_seconds()).alias("mean_duration_seconds"),
        F.max(R.finished_duration_seconds()).alias("max_duration_seconds"))
    return agg.select(
        "job_id", "runs", "succeeded", "failed", "canceled", "timed_out", "no_result",
        F.when(F.col("_finished") > 0, F.col("failed") / F.col("_finished")).alias("failure_rate"),
        "mean_duration_seconds", "max_duration_seconds")


def daily_job_summary(runs: DataFrame) -> DataFrame:
    rs = F.col("result_state")
    return (runs.groupBy("job_id", R.utc_day_of_millis("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(rs == "SUCCESS").alias("succeeded"),
                 F.count_if(rs == "FAILED").alias("failed"),
                 F.coalesce(F.sum(R.finished_duration_seconds()), F.lit(0.0))
                  .alias("total_duration_seconds")))


def trigger_outcome_mix(runs: DataFrame) -> DataFrame:
    rs = F.col("result_state")
    agg = (runs.groupBy(R.utc_day_of_millis("start_time").alias("day"), "trigger")
           .agg(F.count(F.lit(1)).alias("runs"), *_outcome_counts(),
                F.count_if(rs.isNull()).alias("unfinished")))
    ended = F.col("succeeded") + F.col("failed") + F.col("canceled") + F.col("timed_out")
    return agg.withColumn("failure_rate", F.when(ended > 0, F.col("failed") / ended))


def failure_reason(c="state_message"):
    """The message cut before its first line break and before 'Trace:',
    white space stripped; '' for no message."""
    first_line = F.regexp_extract(F.col(c), r"^([^\r\n]*)", 1)
    before_trace = F.substring_index(first_line, "Trace:", 1)
    return F.coalesce(F.regexp_replace(before_trace, r"^\s+|\s+$", ""), F.lit(""))


def failure_reasons(runs: DataFrame, job_defs: DataFrame) -> DataFrame:
    failed = runs.filter(F.col("result_state") == "FAILED")
    agg = (failed.groupBy("job_id", failure_reason().alias("reason"))
           .agg(F.count(F.lit(1)).alias("failed_runs"),
                F.max("start_time").alias("last_start_time"),
                F.max_by("run_id", F.struct("start_time", "run_id")).alias("last_run_id")))
    names = job_defs.select("job_id", "job_name")
    return (agg.join(names, "job_id", "left")
            .select("job_id", "reason", "job_name", "failed_runs", "last_start_time", "last_run_id"))


def duration_anomalies(runs: DataFrame, factor: float = 3.0, min_successes: int = 10) -> DataFrame:
    """Finished runs longer than ``factor`` times their job's median
    successful duration (jobs with at least ``min_successes`` successes)."""
    finished = runs.filter(F.col("end_time") != 0).withColumn(
        "duration_seconds", R.finished_duration_seconds())
    succeeded = (finished.filter(F.col("result_state") == "SUCCESS")
                 .select("job_id", (F.col("end_time") - F.col("start_time")).alias("ms")))
    medians = (middle_values(succeeded, ["job_id"], "ms").filter(F.col("n") >= min_successes)
               .select("job_id", median_seconds().alias("job_median_seconds")).filter(F.col("job_median_seconds") > 0))
    return (finished.join(medians, "job_id")
            .filter(F.col("duration_seconds") > F.lit(factor) * F.col("job_median_seconds"))
            .select("run_id", "job_id", R.result_or_unknown("result_state").alias("result_state"),
                    "duration_seconds", "job_median_seconds",
                    (F.col("duration_seconds") / F.col("job_median_seconds")).alias("ratio")))


def _running_in_progress(runs: DataFrame) -> DataFrame:
    """Start (+1) and end (-1) events of every run, with the number of the
    job's runs in progress just after all events at the same instant.  A run
    that ends before it starts is treated as zero-length."""
    end_eff = F.greatest(F.col("end_time"), F.col("start_time"))
    starts = runs.select("job_id", "run_id", F.col("start_time").alias("t"),
                         F.lit(1).alias("delta"), F.lit(True).alias("is_start"))
    ends = (runs.filter(F.col("end_time") != 0)
            .select("job_id", "run_id", end_eff.alias("t"),
                    F.lit(-1).alias("delta"), F.lit(False).alias("is_start")))
    return running_sums(starts.unionByName(ends), ["job_id"], ["t"], {"in_progress": F.col("delta")},
                        R.floor_to("t", R.MS_PER_DAY), frame="range")


def concurrency_limit_breaches(runs: DataFrame, job_defs: DataFrame) -> DataFrame:
    """Runs that started while their job already had as many runs in
    progress as it allows.  A sweep over start and end events per job gives
    the in-progress count at every start without pairing runs."""
    cur = runs.select("run_id", "job_id", "start_time", "end_time", "trigger")
    events = _running_in_progress(cur).filter(F.col("is_start"))
    counted = events.select("run_id", "in_progress")
    limits = job_defs.select("job_id", "max_concurrent_runs")
    # A run counts among those in progress at its own start unless it has no length.
    itself = ((F.col("end_time") == 0) | (F.col("end_time") > F.col("start_time"))).cast("int")
    return (cur.join(counted, "run_id").join(limits, "job_id")
            .withColumn("busy", (F.col("in_progress") - itself).cast("bigint"))
            .filter(F.col("busy") >= F.col("max_concurrent_runs"))
            .select("run_id", "job_id", "start_time", "busy", "max_concurrent_runs", "trigger"))


def concurrent_runs_peak(runs: DataFrame) -> DataFrame:
    """Per job, the most runs occupying one instant ([start, end) intervals)
    and the earliest start at which that many run."""
    spans = runs.filter(F.col("end_time") > F.col("start_time"))
    events = (spans.select("job_id", F.col("start_time").alias("t"), F.lit(1).alias("delta"))
              .unionByName(spans.select("job_id", F.col("end_time").alias("t"), F.lit(-1).alias("delta"))))
    running = running_sums(events, ["job_id"], ["t", "delta"], {"n": F.col("delta")},
                           R.floor_to("t", R.MS_PER_DAY))
    best = running.groupBy("job_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("t")).alias("neg_t"))).alias("b"))
    return best.select("job_id", F.col("b.n").cast("bigint").alias("peak_concurrent"),
                       (-F.col("b.neg_t")).alias("peak_at"))


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Maximal runs of consecutive failures per job (finished runs in start
    order) with the first later success that recovered them.

    One ordered pass per job numbers the non-failed runs seen so far (the
    streak id) and the successes seen so far; a streak's recovery is the
    job's next success, found by an equi-join on its ordinal."""
    done = runs.filter(F.col("result_state").isNotNull()).select(
        "job_id", "run_id", "start_time", "end_time", "result_state")
    failed = F.col("result_state") == "FAILED"
    success = F.col("result_state") == "SUCCESS"
    seq = running_sums(
        done, ["job_id"], ["start_time", "run_id"],
        {"streak_no": F.when(failed, 0).otherwise(1), "successes_before": F.when(success, 1).otherwise(0)},
        R.floor_to("start_time", R.MS_PER_DAY))
    streaks = (seq.filter(failed)
               .groupBy("job_id", "streak_no")
               .agg(F.min_by("run_id", F.struct("start_time", "run_id")).alias("first_run_id"),
                    F.max_by(F.struct("run_id", "end_time"), F.struct("start_time", "run_id")).alias("last"),
                    F.count(F.lit(1)).alias("failed_runs"),
                    F.min_by("start_time", F.struct("start_time", "run_id")).alias("started_at"),
                    F.first("successes_before").alias("successes_before")))
    recoveries = seq.filter(success).select(
        "job_id", F.col("successes_before").alias("success_no"),
        F.col("run_id").alias("recovered_run_id"), F.col("end_time").alias("recovered_end"))
    joined = streaks.join(
        recoveries,
        (streaks.job_id == recoveries.job_id)
        & (recoveries.success_no == streaks.successes_before + 1), "left")
    return joined.select(
        streaks.job_id, "first_run_id", F.col("last.run_id").alias("last_run_id"), "failed_runs",
        "started_at", F.col("last.end_time").alias("ended_at"), "recovered_run_id",
        ((F.col("recovered_end") - F.col("last.end_time")) / F.lit(1000.0)).alias("recovery_seconds"))


def job_recovery_times(streaks: DataFrame) -> DataFrame:
    rec = F.col("recovered_run_id").isNotNull()
    return streaks.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("streaks"),
        F.count_if(rec).alias("recovered_streaks"),
        F.count_if(~rec).alias("open_streaks"),
        F.avg(F.when(rec, F.col("recovery_seconds"))).alias("mean_recovery_seconds"),
        F.max(F.when(rec, F.col("recovery_seconds"))).alias("max_recovery_seconds"),
        F.max("failed_runs").alias("longest_streak"))


def retry_chains(runs: DataFrame) -> DataFrame:
    """Chains of runs sharing an original attempt, for chains that retried."""
    order = F.struct("attempt_number", "start_time", "run_id")
    agg = runs.groupBy(F.col("original_attempt_run_id").alias("original_run_id")).agg(
        F.max("job_id").alias("job_id"),
        F.count(F.lit(1)).alias("attempts"),
        F.max("attempt_number").alias("_max_attempt"),
        F.max_by(F.struct("run_id", "result_state"), order).alias("final"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"))
    final_result = R.result_or_unknown("final.result_state")
    return (agg.filter(F.col("_max_attempt") > 0)
            .select("original_run_id", "job_id", "attempts",
                    F.col("final.run_id").alias("final_run_id"), final_result.alias("final_result"),
                    "first_start", "last_end", (final_result == "SUCCESS").alias("recovered")))


def top_failing_jobs(runs: DataFrame, job_defs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` jobs with most failures (ties: smaller job id).  The top-n
    is taken per task before the final merge, so only ``n`` rows per task
    reach one partition."""
    per_job = runs.groupBy("job_id").agg(
        F.count_if(F.col("result_state") == "FAILED").alias("failed_runs"),
        F.count(F.lit(1)).alias("runs"))
    top = (per_job.filter(F.col("failed_runs") > 0)
           .orderBy(F.col("failed_runs").desc(), F.col("job_id").asc()).limit(n))
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("failed_runs").desc(), F.col("job_id").asc())))
    return (ranked.join(job_defs.select("job_id", "job_name"), "job_id", "left")
            .select(F.col("rank").cast("int").alias("rank"), "job_id", "job_name", "failed_runs", "runs"))


def job_last_status(runs: DataFrame, job_defs: DataFrame) -> DataFrame:
    order = F.struct("start_time", "run_id")
    per_job = runs.groupBy("job_id").agg(
        F.max_by(F.struct("run_id", "start_time", "result_state"), order).alias("last"),
        F.max(F.when(F.col("result_state") == "SUCCESS", F.col("end_time"))).alias("last_success_end"),
        F.count(F.lit(1)).alias("runs"))
    j = job_defs.select("job_id", "job_name").join(per_job, "job_id", "left")
    return j.select(
        "job_id", "job_name", F.col("last.run_id").alias("last_run_id"),
        F.col("last.start_time").alias("last_start_time"),
        F.when(F.col("last").isNotNull(), R.result_or_unknown("last.result_state")).alias("last_result"),
        "last_success_end", F.coalesce(F.col("runs"), F.lit(0)).cast("bigint").alias("runs"))


def run_export_lag(job_runs: DataFrame) -> DataFrame:
    """How long after a run ended its finished state first reached the
    export."""
    final = job_runs.filter(F.col("end_time") != 0).select("run_id", "job_id", "end_time", "exported_at")
    first = final.groupBy("run_id").agg(
        F.min_by(F.struct("job_id", "end_time"), "exported_at").alias("f"),
        F.min("exported_at").alias("first_final_export"))
    return first.select(
        "run_id", F.col("f.job_id").alias("job_id"), F.col("f.end_time").alias("end_time"),
        "first_final_export",
        ((R.epoch_millis("first_final_export") - F.col("f.end_time")) / F.lit(1000.0)).alias("lag_seconds"))


def approx_duration_quantiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    finished = runs.filter(F.col("end_time") != 0).select(
        "job_id", R.finished_duration_seconds().alias("d"))
    q = F.percentile_approx("d", [0.5, 0.95], accuracy)
    return (finished.groupBy("job_id")
            .agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
            .select("job_id", "runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def approx_active_jobs_by_hour(runs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Runs and an HLL estimate of distinct jobs per UTC hour of start.  The
    sketch keeps exact coupons at small counts and about 1% error beyond."""
    return (runs.groupBy(R.utc_hour_of_millis("start_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("job_id", lg_config_k)).alias("active_jobs")))
