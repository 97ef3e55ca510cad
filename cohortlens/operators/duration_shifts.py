"""The point in a job's history where its run times shifted most.

Method: A. N. Pettitt, "A non-parametric approach to the change-point problem",
Applied Statistics 28 (1979). The statistic compares every earlier run with every
later one. Pairs within the same side cancel out, so it equals a running sum over
time of how many runs of the job are shorter than each run, minus how many are
longer. Those numbers come from counts per duration; no pairs are formed and no
busy job is held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import runs as R
from cohortlens.operators.medians import median_seconds, middle_values, value_counts
from cohortlens.operators.prefix import running_sums


def duration_shifts(runs: DataFrame, min_runs: int = 20) -> DataFrame:
    """Per job with at least ``min_runs`` successful runs that don't all take equally
    long on average before and after: the first run after the greatest shift, the
    median seconds on both sides and the probability of such a shift by chance."""
    done = (runs.filter("result_state = 'SUCCESS' AND end_time <> 0")
            .select("job_id", "run_id", "start_time", (F.col("end_time") - F.col("start_time")).alias("d")).checkpoint())
    counts = value_counts(done, ["job_id"], "d").checkpoint()
    sizes = counts.groupBy("job_id").agg(F.max("upto").alias("runs")).filter(F.col("runs") >= min_runs)
    shorter_minus_longer = 2 * F.col("upto") - F.col("rows") - F.col("runs")
    scores = counts.join(sizes, "job_id").select("job_id", "d", "runs", shorter_minus_longer.alias("score"))
    series = running_sums(done.join(scores, ["job_id", "d"]), ["job_id"], ["start_time", "run_id"],
                          {"t": F.lit(1), "u": F.col("score")}, F.floor(F.col("start_time") / R.MS_PER_DAY)).checkpoint()
    height = F.abs("u")
    peaks = (series.groupBy("job_id", "runs").agg(F.max(height).alias("k"), F.min_by("t", F.struct(-height, F.col("t"))).alias("peak"))
             .filter("k > 0"))
    sides = series.join(peaks, ["job_id", "runs"]).withColumn("after", F.col("t") > F.col("peak")).checkpoint()
    medians = middle_values(sides.select("job_id", "after", "d"), ["job_id", "after"], "d")
    side = lambda after: F.max(F.when(F.col("after") == after, median_seconds()))
    seconds = medians.groupBy("job_id").agg(side(False).alias("before_seconds"), side(True).alias("after_seconds"))
    n, k = F.col("runs").cast("double"), F.col("k").cast("double")
    p_value = F.least(F.lit(1.0), 2 * F.exp(-6 * k * k / (n * n * n + n * n)))
    return (sides.filter("t = peak + 1").join(seconds, "job_id")
            .select("job_id", "runs", F.col("run_id").alias("shift_run_id"), F.col("start_time").alias("shifted_at"),
                    "before_seconds", "after_seconds", p_value.alias("p_value")))
