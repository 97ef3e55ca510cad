"""Chunked running sums equal one ordered window pass per key, on rows
built here with ties, a NULL ordering value and keys spread over many
chunks, and on the run history."""

from __future__ import annotations

import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.operators import listings
from cohortlens.operators.prefix import lag_across, lead_across, running_max_before, running_sums
from cohortlens.sources.tables import job_runs
from frames import assert_same_rows


def _plain(df, keys, order, sums, frame):
    w = Window.partitionBy(*keys).orderBy(*order)
    bound = (Window.unboundedPreceding, Window.currentRow)
    w = w.rangeBetween(*bound) if frame == "range" else w.rowsBetween(*bound)
    return df.select("*", *[F.sum(e).over(w).alias(n) for n, e in sums.items()])


def _rows():
    rng = random.Random(3)
    rows = []
    for i in range(400):
        # one key holds most rows, spread over many chunks
        key = "hot" if i % 4 else rng.choice(["a", "b", "c"])
        t = rng.randrange(0, 60)
        rows.append((key, t, i, rng.choice([-1, 1]), rng.random() < 0.3))
    # repeated ordering values, a lone key and a row without an ordering value
    rows += [("hot", 7, 1000, 1, True), ("hot", 7, 1001, -1, False),
             ("lone", 5, 2000, 1, True), ("a", None, 3000, 1, False)]
    return rows


def test_rows_frame_matches_single_window(spark):
    df = spark.createDataFrame(_rows(), "k string, t int, id int, delta int, flag boolean")
    sums = {"run": F.col("delta"), "flags": F.when(F.col("flag"), 1).otherwise(0)}
    chunk = F.floor(F.col("t") / 10)
    actual = running_sums(df, ["k"], ["t", "id"], sums, chunk)
    expected = _plain(df, ["k"], ["t", "id"], sums, "rows")
    assert_same_rows(actual.toPandas(), expected.toPandas())


def test_range_frame_counts_ties_together(spark):
    df = spark.createDataFrame(_rows(), "k string, t int, id int, delta int, flag boolean")
    sums = {"run": F.col("delta")}
    actual = running_sums(df, ["k"], ["t"], sums, F.floor(F.col("t") / 10), frame="range")
    expected = _plain(df, ["k"], ["t"], sums, "range")
    assert_same_rows(actual.toPandas(), expected.toPandas())


def test_run_history_by_day(spark, data_root):
    runs = job_runs(spark, os.path.join(data_root, "sf0.001")).select("job_id", "run_id", "start_time")
    sums = {"n": F.lit(1)}
    actual = running_sums(runs, ["job_id"], ["start_time", "run_id"], sums,
                          F.floor(F.col("start_time") / 86_400_000))
    expected = _plain(runs, ["job_id"], ["start_time", "run_id"], sums, "rows")
    assert_same_rows(actual.toPandas(), expected.toPandas())


def _unique_rows():
    """Rows with a unique (t, id) order per key; the value is sometimes NULL."""
    rng = random.Random(11)
    rows = [("hot" if i % 5 else rng.choice(["a", "b"]), rng.randrange(0, 80), i,
             None if rng.random() < 0.1 else rng.randrange(-50, 50)) for i in range(300)]
    # a key with a single row, and one whose rows sit in chunks far apart
    rows += [("lone", 3, 900, 4), ("sparse", 0, 901, 1), ("sparse", 79, 902, 2), ("sparse", 40, 903, 3)]
    return rows


def test_running_max_before_matches_single_window(spark):
    df = spark.createDataFrame(_unique_rows(), "k string, t int, id int, v int")
    actual = running_max_before(df, ["k"], ["t", "id"], F.col("v"), "reach", F.floor(F.col("t") / 10))
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumn("reach", F.max("v").over(w))
    assert_same_rows(actual.toPandas(), expected.toPandas())


def test_lead_across_chunks_matches_single_window(spark):
    df = spark.createDataFrame(_unique_rows(), "k string, t int, id int, v int")
    w = Window.partitionBy("k").orderBy("t", "id")
    for n in (1, 5, 12):
        # narrow chunks, so a partner often lies several chunks ahead
        actual = lead_across(df, ["k"], ["t", "id"], F.col("v"), n, "ahead", F.floor(F.col("t") / 3))
        expected = df.withColumn("ahead", F.lead("v", n).over(w))
        assert_same_rows(actual.toPandas(), expected.toPandas())


def test_lag_across_chunks_matches_single_window(spark):
    df = spark.createDataFrame(_unique_rows(), "k string, t int, id int, v int")
    w = Window.partitionBy("k").orderBy("t", "id")
    for n in (1, 5):
        actual = lag_across(df, ["k"], ["t", "id"], F.struct("t", "v"), n, "behind", F.floor(F.col("t") / 3))
        expected = df.withColumn("behind", F.lag(F.struct("t", "v"), n).over(w))
        assert_same_rows(actual.toPandas(), expected.toPandas())


def test_lead_needs_no_join_and_takes_null_as_a_key(spark):
    rows = _unique_rows() + [(None, t, 2000 + t, t) for t in (1, 2, 30, 70)] + [("a", None, 3000, 5)]
    df = spark.createDataFrame(rows, "k string, t int, id int, v int")
    expected = df.withColumn("ahead", F.lead("v", 5).over(Window.partitionBy("k").orderBy("t", "id")))
    for keep in (False, True):
        actual = lead_across(df, ["k"], ["t", "id"], F.col("v"), 5, "ahead", F.floor(F.col("t") / 3), keep=keep)
        assert "Join" not in actual._jdf.queryExecution().optimizedPlan().toString()
        assert_same_rows(actual.toPandas(), expected.toPandas())
