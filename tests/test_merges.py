"""Upserts give the same final table whatever the batch order, with replayed
batches, and after a stop between batches."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from cohortlens.plans import merges
from cohortlens.sources.versioned_table import VersionedTable


def _apply_in_shuffled_groups(spark, root, rows, key, order, seed, groups=5):
    """Apply the batches in a random order, a few at a time, then apply two
    of the groups again."""
    ids = sorted(r[0] for r in rows.select("batch_id").distinct().collect())
    rng = random.Random(seed)
    rng.shuffle(ids)
    chunks = [ids[i::groups] for i in range(groups)]
    table = VersionedTable(spark, root)
    for chunk in chunks + rng.sample(chunks, k=2):
        merges.apply_batches(table, rows, "batch_id", key, order, batches=chunk)
    return table


def test_repeated_rows_change_nothing(spark, scratch_dir):
    import datetime as dt
    t1, t2 = dt.datetime(2026, 9, 1, 1), dt.datetime(2026, 9, 2, 1)
    rows = spark.createDataFrame(
        [("k", t1, "a", "d1"), ("k", t2, "b", "d2"), ("k", t2, "b", "d2")],
        "key string, at timestamp, v string, batch_id string")
    table = VersionedTable(spark, f"{scratch_dir}/t")
    for b in ["d2", "d1", "d2", "d1"]:
        merges.apply_batches(table, rows, "batch_id", "key", "at", batches=[b])
    out = table.read().select("key", "at", "v", F.size("_seen").alias("n")).collect()
    assert [tuple(r) for r in out] == [("k", t2, "b", 2)]


def test_a_small_merge_rewrites_no_older_rows(spark, scratch_dir):
    import datetime as dt
    at = F.timestamp_seconds(F.col("id") + 1_000)
    many = spark.range(5_000).select(F.col("id").alias("key"), at.alias("at"), F.lit("old").alias("v"))
    table = VersionedTable(spark, f"{scratch_dir}/small")
    table.upsert(many, "key", "at", ["first"])
    before = {f.path for f in table.latest().folders}
    for n in range(40):
        row = spark.createDataFrame([(n, dt.datetime(2026, 1, 1), f"new {n}")], "key long, at timestamp, v string")
        table.upsert(row, "key", "at", [f"one-{n}"])
        folders = table.latest().folders
        assert before <= {f.path for f in folders} and len(folders) <= 8
    out = {r.key: (r.v, r.n) for r in table.read().select("key", "v", F.size("_seen").alias("n")).collect()}
    assert out == {k: (f"new {k}", 2) if k < 40 else ("old", 1) for k in range(5_000)}


def test_a_few_merges_write_each_row_once(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/few")
    for n in range(5):
        rows = spark.range(n * 50, n * 50 + 100).select(F.col("id").alias("key"), F.timestamp_seconds(F.lit(n)).alias("at"), F.lit(n).alias("v"))
        table.upsert(rows, "key", "at", [f"batch-{n}"])
    assert spark.read.parquet(f"{scratch_dir}/few/data/*").count() == 500
    found = {r.key: (r.v, r.n) for r in table.read().select("key", "v", F.size("_seen").alias("n")).collect()}
    assert found == {k: (min(k // 50, 4), 1 if k < 50 or k >= 250 else 2) for k in range(300)}
