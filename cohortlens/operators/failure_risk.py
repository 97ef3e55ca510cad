"""How likely a run is to fail, judged at its start from the runs before it.

A run's context is how it was triggered, how the job's two runs that ended last
before it went, and its job. The model is a table of counts: runs and failures per
context and per each shorter context. A risk starts from the share of failures among
all runs and is drawn, context by context, towards the share seen there; contexts with
few runs move it little. Counts are whole numbers, so learning twice gives equal risks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import runs as R
from cohortlens.operators.prefix import lag_across, running_max_before

CONTEXT = ["how", "last_result", "result_before", "job_id"]  # from the widest context to the narrowest
PRIOR_RUNS = 100  # runs in a context that weigh as much as all wider contexts together
NONE = "none"     # stands for a trigger or result that is not known


def run_contexts(runs: DataFrame) -> DataFrame:
    """Every run with its context. Only runs that ended before a run started count
    for it, so what happens later never changes it."""
    day = lambda c: F.floor(F.col(c) / R.MS_PER_DAY)
    result = F.coalesce("result_state", F.lit(NONE))
    ended = runs.filter("end_time > 0").select("job_id", "run_id", "end_time", result.alias("result"))
    ended = lag_across(ended, ["job_id"], ["end_time", "run_id"], F.col("result"), 1, "before", day("end_time"))
    no_end = F.lit(None).cast("struct<at: bigint, run_id: bigint, result: string, before: string>")
    starts = runs.select("job_id", "run_id", F.col("start_time").alias("at"), F.lit(0).alias("ends"), no_end.alias("end"))
    ends = ended.select("job_id", "run_id", F.col("end_time").alias("at"), F.lit(1).alias("ends"),
                        F.struct(F.col("end_time").alias("at"), "run_id", "result", "before").alias("end"))
    # at one instant, starts come first: a run doesn't see those that end as it starts
    events = starts.unionByName(ends).checkpoint()
    seen = running_max_before(events, ["job_id"], ["at", "ends", "run_id"], F.col("end"), "seen", day("at"))
    seen = seen.filter("ends = 0").select("run_id", F.coalesce("seen.result", F.lit(NONE)).alias("last_result"),
                                          F.coalesce("seen.before", F.lit(NONE)).alias("result_before"))
    return runs.withColumn("how", F.coalesce("trigger", F.lit(NONE))).join(seen, "run_id")


def learn(contexts: DataFrame) -> DataFrame:
    """The model: runs and failures per context and per shorter one (``depth`` tells
    how many columns of ``CONTEXT`` it has; the others are NULL)."""
    depth = len(CONTEXT) - sum((F.grouping(c).cast("int") for c in CONTEXT), F.lit(0))
    failed = F.count_if(F.col("result_state") == "FAILED")
    return contexts.rollup(*CONTEXT).agg(depth.alias("depth"), F.count(F.lit(1)).alias("runs"), failed.alias("failed"))


def score(contexts: DataFrame, model: DataFrame) -> DataFrame:
    """``contexts`` with each run's ``risk`` of failing, above 0 and below 1; a half
    where the model has seen no run at all."""
    whole = model.filter("depth = 0").select(F.struct(F.sum("runs").alias("runs"), F.sum("failed").alias("failed"))).scalar()
    none = F.lit(0)
    risk: Column = (F.coalesce(whole["failed"], none) + 0.5) / (F.coalesce(whole["runs"], none) + 1)
    scored = contexts.withColumn("risk", risk)
    for depth in range(1, len(CONTEXT) + 1):
        counts = model.filter(F.col("depth") == depth).select(*CONTEXT[:depth], F.col("runs").alias("_runs"), F.col("failed").alias("_failed"))
        drawn = (F.coalesce("_failed", none) + PRIOR_RUNS * F.col("risk")) / (F.coalesce("_runs", none) + PRIOR_RUNS)
        scored = scored.join(counts, CONTEXT[:depth], "left").withColumn("risk", drawn).drop("_runs", "_failed")
    return scored


def log_loss(scored: DataFrame) -> DataFrame:
    """One row: over the runs whose result is known, their number, the mean log loss of
    their risks and that of giving each of them their actual share of failures."""
    failed = F.col("result_state") == "FAILED"
    share = F.avg(failed.cast("int"))
    entropy = -(share * F.log(share) + (1 - share) * F.log(1 - share))
    return scored.filter("result_state IS NOT NULL").agg(
        F.count(F.lit(1)).alias("runs"), F.avg(-F.log(F.when(failed, F.col("risk")).otherwise(1 - F.col("risk")))).alias("log_loss"),
        F.coalesce(entropy, F.lit(0.0)).alias("log_loss_of_share"))
