"""Missed scheduled fires against a minute-by-minute brute force.

The brute force walks every UTC minute of the period, converts it to the
job's local wall clock and asks a hand-written predicate whether the
schedule fires then; a fire is served when a scheduled run starts at or
after it and before the job's next fire.  The period avoids daylight-saving
changes, where the two walks would legitimately differ.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.cron import expand_quartz
from cohortlens.operators import schedules

UTC = dt.timezone.utc


def _ms(text: str) -> int:
    return int(dt.datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp() * 1000)


# Made-up job definitions for the test: five-minute, weekday-morning,
# hourly with no zone, last-day-of-month, no schedule, and one that does not
# fire in the period.
JOBS = [
    (1, "five_min", "0 */5 * * * ?", "UTC", _ms("2026-01-29T00:00:00")),
    (2, "weekday_morning", "0 15 6 ? * MON-FRI", "Europe/Berlin", 0),
    (3, "hourly", "0 0 * * * ?", None, _ms("2026-01-30T12:30:00")),
    (4, "month_end", "0 0 1 L * ?", "America/New_York", 0),
    (5, "manual_only", None, None, 0),
    (6, "second_monday", "0 0 12 ? * MON#2", "UTC", 0),
]

MATCHES = {
    1: lambda t: t.second == 0 and t.minute % 5 == 0,
    2: lambda t: t.second == 0 and t.minute == 15 and t.hour == 6 and t.weekday() < 5,
    3: lambda t: t.second == 0 and t.minute == 0,
    4: lambda t: (t.second == 0 and t.minute == 0 and t.hour == 1
                  and (t + dt.timedelta(days=1)).month != t.month),
}
ZONES = {1: "UTC", 2: "Europe/Berlin", 3: "UTC", 4: "America/New_York"}


def _runs():
    rows = []
    run_id = 100
    # five-minute job: served except around 2026-01-30 10:00-10:30 UTC
    t = _ms("2026-01-29T00:00:07")
    while t < _ms("2026-02-02T00:00:00"):
        if not _ms("2026-01-30T10:00:00") <= t < _ms("2026-01-30T10:30:00"):
            rows.append((run_id, 1, t, "PERIODIC"))
            run_id += 1
        t += 300_000
    # a retry inside the gap serves no fire; a repeated export of one run
    rows.append((run_id, 1, _ms("2026-01-30T10:06:00"), "RETRY"))
    rows.append(rows[3])
    # weekday job: runs on two of the weekdays, one of them late in the day
    rows.append((run_id + 1, 2, _ms("2026-01-29T05:16:00"), "PERIODIC"))
    rows.append((run_id + 2, 2, _ms("2026-02-02T20:00:00"), "PERIODIC"))
    # hourly job: one run before its creation, a few after
    rows.append((run_id + 3, 3, _ms("2026-01-29T08:00:01"), "PERIODIC"))
    for h in ("2026-01-30T13:00:02", "2026-01-30T15:59:59", "2026-01-31T00:00:00"):
        rows.append((run_id + 4, 3, _ms(h), "PERIODIC"))
        run_id += 1
    # month-end job: a manual run only, and one scheduled run with no start
    rows.append((run_id + 5, 4, _ms("2026-01-31T06:10:00"), "ONE_TIME"))
    rows.append((run_id + 6, 4, 0, "PERIODIC"))
    rows.append((run_id + 7, 5, _ms("2026-02-01T09:00:00"), "ONE_TIME"))
    rows.append((run_id + 8, 6, _ms("2026-02-03T12:00:00"), "PERIODIC"))
    return rows


def _brute_force(runs, first_ms, last_ms):
    missed = set()
    for job_id, _, _, _, created in JOBS:
        if job_id not in MATCHES:
            continue
        zone = ZoneInfo(ZONES[job_id])
        fires = []
        minute = first_ms - first_ms % 60_000 - 2 * 86_400_000
        while minute <= last_ms + 2 * 86_400_000:
            local = dt.datetime.fromtimestamp(minute / 1000, UTC).astimezone(zone)
            if MATCHES[job_id](local):
                fires.append(minute)
            minute += 60_000
        starts = [s for _, j, s, trig in runs if j == job_id and trig == "PERIODIC" and s > 0]
        for fire, nxt in zip(fires, fires[1:] + [float("inf")]):
            if max(created, first_ms) <= fire <= last_ms and not any(fire <= s < nxt for s in starts):
                missed.add((job_id, fire))
    return missed


def test_missed_fires_match_brute_force(spark):
    runs = _runs()
    job_runs = spark.createDataFrame(runs, "run_id long, job_id long, start_time long, trigger string")
    job_defs = spark.createDataFrame(
        JOBS, "job_id long, job_name string, schedule_cron string, timezone_id string, created_time long")
    first_ms, last_ms = schedules.observed_period(job_runs)
    assert (first_ms, last_ms) == (min(r[2] for r in runs if r[2] > 0), max(r[2] for r in runs))
    got = schedules.missed_schedule_runs(job_runs, job_defs, first_ms, last_ms).collect()
    assert len(got) == len({(r.job_id, r.scheduled_time) for r in got})
    assert {(r.job_id, r.scheduled_time) for r in got} == _brute_force(runs, first_ms, last_ms)
    assert {r.job_id for r in got} == {1, 2, 3, 4}
    assert {r.timezone_id for r in got if r.job_id == 3} == {"UTC"}


@pytest.mark.parametrize("expr, expected", [
    ("0 */5 * * * ?", {"times_of_day": 288, "months": 12, "days_of_month": None, "days_of_week": None}),
    ("0 15 6 ? * MON-FRI", {"times_of_day": 1, "days_of_week": [2, 3, 4, 5, 6]}),
    ("0 0 22-2 ? NOV-FEB FRI-MON", {"times_of_day": 5, "months": [1, 2, 11, 12], "days_of_week": [1, 2, 6, 7]}),
    ("0 0 20-4/3 * * ?", {"times_of_day": 3}),
    ("30 0/20 8-9 1,15 JAN,JUL ?", {"times_of_day": 6, "months": [1, 7], "days_of_month": [1, 15]}),
])
def test_expand_quartz(expr, expected):
    spec = expand_quartz(expr)
    for key, value in expected.items():
        got = spec[key]
        assert (len(got) if isinstance(value, int) else got) == value


@pytest.mark.parametrize("expr", [None, "", "0 0 12 ? * MON#6", "0 0 12 32W * ?", "0 0 12 L-40 * ?", "0 0 12 * * ? soon",
                                  "0 0 12 1 * MON", "0 61 * * * ?", "* * *"])
def test_expand_quartz_rejects(expr):
    assert expand_quartz(expr) is None


def _weekday_near(day: dt.date) -> dt.date:
    near = [day + dt.timedelta(days=n) for n in (0, -1, 1, -2, 2)]
    return next(d for d in near if d.month == day.month and d.weekday() < 5)


def _month_end(day: dt.date) -> dt.date:
    return (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)


DAY_FORMS = {
    "0 0 12 ? * MON#2": lambda d: d.weekday() == 0 and 8 <= d.day <= 14,
    "0 0 12 ? * 6#5": lambda d: d.weekday() == 4 and d.day >= 29,
    "0 0 12 ? * FRIL": lambda d: d.weekday() == 4 and (d + dt.timedelta(days=7)).month != d.month,
    "0 0 12 ? * L": lambda d: d.weekday() == 5,
    "0 0 12 L * ?": lambda d: d == _month_end(d),
    "0 0 12 L-3 * ?": lambda d: d == _month_end(d) - dt.timedelta(days=3),
    "0 0 12 LW * ?": lambda d: d == _weekday_near(_month_end(d)),
    "0 0 12 1W * ?": lambda d: d == _weekday_near(d.replace(day=1)),
    "0 0 12 15W * ?": lambda d: d == _weekday_near(d.replace(day=15)),
    "0 0 12 31W * ?": lambda d: _month_end(d).day == 31 and d == _weekday_near(_month_end(d)),
    "0 0 12 1 * ? 2027": lambda d: d.day == 1 and d.year == 2027,
    "0 0 12 1 6 ? 2026-2028/2": lambda d: (d.day, d.month) == (1, 6) and d.year in (2026, 2028),
}


def test_day_forms_match_the_calendar(spark):
    """Every form over three years of days, against a predicate in plain Python."""
    forms = spark.createDataFrame([(x,) for x in DAY_FORMS], "expr string")
    first, days = dt.date(2026, 1, 1), 3 * 365
    date = F.date_add(F.lit(first), F.col("n"))
    table = (forms.select("expr", schedules.expand_schedule("expr").alias("spec"), F.explode(F.sequence(F.lit(0), F.lit(days))).alias("n"))
             .select("expr", date.alias("day"), schedules.fires_on(F.col("spec"), date).alias("fires")))
    found = {(r.expr, r.day) for r in table.filter("fires").collect()}
    calendar = [first + dt.timedelta(days=n) for n in range(days + 1)]
    assert found == {(x, d) for x, holds in DAY_FORMS.items() for d in calendar if holds(d)}


def test_invalid_schedules_are_reported(spark):
    runs = spark.createDataFrame([(1, 1, 1_000, "PERIODIC")], "run_id long, job_id long, start_time long, trigger string")
    jobs = spark.createDataFrame([(1, "broken", "every noon", None, 0), (2, "manual", None, None, 0)],
                                 "job_id long, job_name string, schedule_cron string, timezone_id string, created_time long")
    found = schedules.missed_schedule_runs(runs, jobs, 0, 2_000).collect()
    assert [(r.job_id, r.scheduled_time) for r in found] == [(1, None)]
