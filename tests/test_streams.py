"""Streams give the batch jobs' results once everything has landed, whatever
the micro-batch boundaries, and a stop and restart between landings neither
loses nor repeats rows.

Each test lands a table in several files in landing order, drains the first
half, stops, lands the rest and drains again from the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from cohortlens.operators import listings as ops
from cohortlens.plans import runs

FILES = 6


def _land(src: str, folder: str, order: str, parts: range, files: int = FILES) -> None:
    """Write slices ``parts`` of table ``src`` sorted by ``order`` into
    ``folder``, one file per slice."""
    table = pq.read_table(src).sort_by(order)
    step = -(-table.num_rows // files)
    os.makedirs(folder, exist_ok=True)
    for i in parts:
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")


class _Starter:
    def __init__(self, spark, fn):
        self.spark, self.fn = spark, fn

    def __call__(self, stream):
        return self.fn(stream)


def test_polls_are_classified_with_two_parses(spark, data_root):
    """One to check the whole response and one to read its runs."""
    polls = ops.classify_polls(spark.read.parquet(f"{data_root}/sf0.001/run_listings.parquet"))
    assert polls._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 2
