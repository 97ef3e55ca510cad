"""Column expressions over job runs: durations, state codes and UTC buckets.

Day and hour buckets are computed from epoch values, not through the session
time zone, so a report is the same whichever zone the session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
US_PER_DAY = 86_400_000_000
US_PER_HOUR = 3_600_000_000

# Coded run state reported by the exporter: 1 success, 2 failure, 0 for any
# other outcome (cancelled, timed out, unfinished).
STATE_CODES = {"SUCCESS": 1, "FAILED": 2}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_seconds(start="start_time", end="end_time") -> Column:
    """Run length in seconds; 0 while the run has not ended (end 0)."""
    return F.when(_col(end) != 0, (_col(end) - _col(start)) / F.lit(1000.0)).otherwise(F.lit(0.0))


def finished_duration_seconds(start="start_time", end="end_time") -> Column:
    """Run length in seconds, NULL while the run has not ended."""
    return F.when(_col(end) != 0, (_col(end) - _col(start)) / F.lit(1000.0))


def result_or_unknown(c="result_state") -> Column:
    return F.coalesce(_col(c), F.lit("UNKNOWN"))


def state_code(c="result_state") -> Column:
    """1 for SUCCESS, 2 for FAILED, 0 otherwise."""
    expr = F.lit(0)
    for state, code in STATE_CODES.items():
        expr = F.when(_col(c) == state, F.lit(code)).otherwise(expr)
    return expr.cast("int")


def utc_day_of_millis(c) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour_of_millis(c) -> Column:
    """Start of the UTC hour of an epoch-millisecond value, as a timestamp."""
    return F.timestamp_millis(F.floor(_col(c) / F.lit(MS_PER_HOUR)) * F.lit(MS_PER_HOUR))


def utc_hour_of_ts(c) -> Column:
    """Start of the UTC hour of a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(c)) / F.lit(US_PER_HOUR)) * F.lit(US_PER_HOUR))


def utc_day_of_ts(c) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(US_PER_DAY)).cast("int"))


def epoch_millis(c) -> Column:
    """Epoch milliseconds of a timestamp (sub-millisecond part truncated)."""
    return F.unix_millis(_col(c))


def ceil_to(c, step: int) -> Column:
    """Smallest multiple of ``step`` at or above the value."""
    return F.ceil(_col(c) / F.lit(step)).cast("bigint") * F.lit(step)


def floor_to(c, step: int) -> Column:
    """Largest multiple of ``step`` at or below the value."""
    return F.floor(_col(c) / F.lit(step)).cast("bigint") * F.lit(step)
