"""Scheduled fire times of periodic jobs and the ones no run served.

A job's Quartz schedule is expanded once per job definition into allowed
months, days and seconds of the day (``cohortlens.functions.cron``).  Spark
then builds one row per job and local calendar day of the observed period,
marks the days the schedule allows and explodes their fire times, so the
work grows with jobs x days x schedule density, never with the run count.

A run serves the latest fire at or before its start (an as-of match).  That
fire is computed per run without ordering a job's runs: the run is joined on
(job, local day) to the day table, which carries the previous allowed day,
and the fire time of day is picked from the schedule's sorted array.  Fires
with no serving run are found with an anti-join on (job, fire time), so no
task ever holds all runs of one busy job.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.cron import expand_quartz

MS_PER_DAY = 86_400_000
SECONDS_PER_DAY = 86_400

_NUMBERS = T.ArrayType(T.IntegerType())
SCHEDULE_TYPE = T.StructType([
    T.StructField("times_of_day", _NUMBERS),
    T.StructField("months", _NUMBERS),
    T.StructField("years", _NUMBERS),
    T.StructField("days_of_month", _NUMBERS),
    T.StructField("days_before_month_end", T.IntegerType()),
    T.StructField("nearest_weekday_to", T.IntegerType()),
    T.StructField("last_weekday", T.BooleanType()),
    T.StructField("days_of_week", _NUMBERS),
    T.StructField("week_of_month", T.IntegerType()),
    T.StructField("last_week_of_month", T.BooleanType()),
])
SATURDAY, SUNDAY = 7, 1  # as dayofweek numbers them


@F.pandas_udf(SCHEDULE_TYPE)
def expand_schedule(exprs: pd.Series) -> pd.DataFrame:
    """Quartz expression -> allowed values (all NULL when not valid)."""
    rows = [expand_quartz(e) or {} for e in exprs]
    # objects, so that whole numbers beside NULLs don't turn into floats
    return pd.DataFrame({n: pd.Series([r.get(n) for r in rows], dtype=object) for n in SCHEDULE_TYPE.names})


def observed_period(job_runs: DataFrame) -> tuple[int, int]:
    """First and last run start in the export (epoch ms): the span in which
    fires are checked.  Two numbers reach the driver."""
    row = (job_runs.filter(F.col("start_time") > 0)
           .agg(F.min("start_time").alias("first"), F.max("start_time").alias("last")).first())
    return int(row["first"] or 0), int(row["last"] or 0)


def scheduled_jobs(job_defs: DataFrame, first_ms: int) -> DataFrame:
    """Jobs with a valid schedule, their zone (UTC when unset) and
    the earliest instant their fires count from."""
    jobs = job_defs.filter(F.col("schedule_cron").isNotNull()).select(
        "job_id", "job_name", "schedule_cron",
        F.coalesce(F.col("timezone_id"), F.lit("UTC")).alias("timezone_id"),
        F.greatest(F.col("created_time"), F.lit(first_ms)).alias("from_ms"),
        expand_schedule(F.col("schedule_cron")).alias("spec"))
    return jobs.filter(F.size("spec.times_of_day") > 0)


def unreadable_schedules(job_defs: DataFrame) -> DataFrame:
    """Jobs whose schedule is not a valid expression, so no fire is known."""
    jobs = job_defs.filter(F.col("schedule_cron").isNotNull())
    return (jobs.withColumn("_spec", expand_schedule(F.col("schedule_cron")))
            .filter(F.col("_spec.times_of_day").isNull()).select("job_id", "job_name", "schedule_cron", "timezone_id"))


def _nearest_weekday(day: F.Column) -> F.Column:
    """The day itself, or the Monday to Friday closest to it in its month."""
    weekday = F.dayofweek(day)
    return (F.when(weekday == SATURDAY, F.date_add(day, F.when(F.dayofmonth(day) == 1, 2).otherwise(-1)))
            .when(weekday == SUNDAY, F.date_add(day, F.when(day == F.last_day(day), -2).otherwise(1)))
            .otherwise(day))


def fires_on(spec: F.Column, date: F.Column) -> F.Column:
    """Whether an expanded schedule fires on a calendar day. A rule for a day
    that a month lacks, such as the 31st in April, skips that month."""
    day, month_end = F.dayofmonth(date), F.last_day(date)
    wanted = F.date_add(F.trunc(date, "month"), spec["nearest_weekday_to"] - 1)
    rules = [
        F.array_contains(spec["months"], F.month(date)),
        F.array_contains(spec["years"], F.year(date)),
        F.array_contains(spec["days_of_month"], day),
        date == F.date_sub(month_end, spec["days_before_month_end"]),
        (wanted <= month_end) & (date == _nearest_weekday(wanted)),
        F.when(spec["last_weekday"], date == _nearest_weekday(month_end)),
        F.array_contains(spec["days_of_week"], F.dayofweek(date)),
        F.ceil(day / 7) == spec["week_of_month"],
        F.when(spec["last_week_of_month"], F.date_add(date, 7) > month_end),
    ]
    # a rule that the schedule does not set is NULL
    return reduce(and_, (F.coalesce(rule, F.lit(True)) for rule in rules))


def _wall_to_instant_ms(wall_seconds, tz) -> F.Column:
    """Local wall-clock seconds in zone ``tz`` -> epoch ms of that instant."""
    return F.unix_millis(F.to_utc_timestamp(F.timestamp_seconds(wall_seconds), tz))


def schedule_days(jobs: DataFrame, first_ms: int, last_ms: int) -> DataFrame:
    """One row per job and local calendar day around the period, with
    whether the schedule fires that day and the last firing day before it."""
    first_day, last_day = first_ms // MS_PER_DAY - 1, last_ms // MS_PER_DAY + 1
    days = jobs.select(
        "job_id", "timezone_id", "from_ms", "spec",
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("unix_day"))
    date = F.date_from_unix_date("unix_day")
    fires = fires_on(F.col("spec"), date)
    earlier = (Window.partitionBy("job_id").orderBy("unix_day")
               .rowsBetween(Window.unboundedPreceding, -1))
    return days.select(
        "job_id", "timezone_id", "from_ms", "unix_day", "spec",
        fires.alias("fires"),
        F.last(F.when(fires, F.col("unix_day")), ignorenulls=True).over(earlier).alias("prev_fire_day"))


def fire_times(days: DataFrame, last_ms: int) -> DataFrame:
    """Every fire of every job inside [from_ms, last_ms], one row each."""
    fired = (days.filter("fires")
             .repartition("job_id", "unix_day")
             .select("job_id", "timezone_id", "from_ms", "unix_day",
                     F.explode("spec.times_of_day").alias("second_of_day")))
    wall = F.col("unix_day") * SECONDS_PER_DAY + F.col("second_of_day")
    at = fired.select("job_id", "from_ms", _wall_to_instant_ms(wall, F.col("timezone_id")).alias("fire_ms"))
    return (at.filter((F.col("fire_ms") >= F.col("from_ms")) & (F.col("fire_ms") <= F.lit(last_ms)))
            .select("job_id", "fire_ms").dropDuplicates(["job_id", "fire_ms"]))


def served_fires(runs: DataFrame, jobs: DataFrame, days: DataFrame) -> DataFrame:
    """(job_id, fire_ms) of the latest fire at or before each run's start.

    The zone comes from the job table (one row per job), which Spark
    broadcasts when its measured size is under the broadcast threshold;
    the day join spreads a busy job's runs over (job, day) keys."""
    wall_ms = F.unix_millis(F.from_utc_timestamp(F.timestamp_millis("start_time"), F.col("timezone_id")))
    local = runs.join(jobs.select("job_id", "timezone_id"), "job_id").select(
        "job_id", F.floor(wall_ms / MS_PER_DAY).alias("unix_day"),
        F.floor(F.pmod(wall_ms, F.lit(MS_PER_DAY)) / 1000).cast("int").alias("second_of_day"))
    matched = local.join(days, ["job_id", "unix_day"])
    tods = F.col("spec.times_of_day")
    today = F.array_max(F.filter(tods, lambda t: t <= F.col("second_of_day")))
    fire_wall = (F.when(F.col("fires") & today.isNotNull(), F.col("unix_day") * SECONDS_PER_DAY + today)
                 .otherwise(F.col("prev_fire_day") * SECONDS_PER_DAY + F.element_at(tods, -1)))
    return (matched.select("job_id", _wall_to_instant_ms(fire_wall, F.col("timezone_id")).alias("fire_ms"))
            .filter(F.col("fire_ms").isNotNull())
            .dropDuplicates(["job_id", "fire_ms"]))


def missed_schedule_runs(job_runs: DataFrame, job_defs: DataFrame, first_ms: int, last_ms: int) -> DataFrame:
    """Fire times between a job's creation (or the period's start) and the
    period's end for which no scheduled (PERIODIC) run started before the
    job's next fire.  Manual, retry and file-arrival runs do not serve a
    fire.  A job whose schedule is not valid has one row without a time.
    Wall-clock times skipped by a daylight-saving change fire at the
    shifted instant; repeated ones fire once."""
    jobs = scheduled_jobs(job_defs, first_ms)
    days = schedule_days(jobs, first_ms, last_ms)
    runs = (job_runs.filter((F.col("trigger") == "PERIODIC") & (F.col("start_time") > 0))
            .select("job_id", "start_time"))
    served = served_fires(runs, jobs, days)
    missed = fire_times(days, last_ms).join(served, ["job_id", "fire_ms"], "left_anti")
    named = missed.join(jobs.select("job_id", "job_name", "schedule_cron", "timezone_id"), "job_id")
    unknown = unreadable_schedules(job_defs).withColumn("fire_ms", F.lit(None).cast("long"))
    return named.unionByName(unknown).select(
        "job_id", "job_name", "schedule_cron", "timezone_id",
        F.col("fire_ms").alias("scheduled_time"),
        F.timestamp_millis("fire_ms").alias("scheduled_at"))
