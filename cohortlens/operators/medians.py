"""Exact medians of groups of any size, from counts instead of sorted rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.prefix import running_sums


def value_counts(df: DataFrame, keys: list[str], value: str, span: int = 60_000) -> DataFrame:
    """One row per group and distinct integer ``value``: its rows (``rows``) and those
    of the group up to and including that value (``upto``). Values are summed in
    chunks of ``span``, so no task holds more than ``span`` values of a group."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    return running_sums(counts, keys, [value], {"upto": F.col("rows")}, F.floor(F.col(value) / span))


def middle_values(df: DataFrame, keys: list[str], value: str, span: int = 60_000) -> DataFrame:
    """Per group the number of rows (``n``) and the two middle values of the integer
    ``value`` (``low`` and ``high``, equal for an odd number), whose mean is the exact
    median. Keys and values must not be NULL."""
    counts = value_counts(df, keys, value, span)
    sizes = counts.groupBy(*keys).agg(F.max("upto").alias("n"))
    first, second = F.floor((F.col("n") + 1) / 2), F.floor((F.col("n") + 2) / 2)
    holds = lambda rank: (F.col("upto") >= rank) & (F.col("upto") - F.col("rows") < rank)
    middle = counts.join(sizes, keys).filter(holds(first) | holds(second))
    return middle.groupBy(*keys, "n").agg(F.min(value).alias("low"), F.max(value).alias("high"))


def median_seconds() -> Column:
    """The median in seconds from middle values in milliseconds."""
    return (F.col("low") / 1000 + F.col("high") / 1000) / 2
