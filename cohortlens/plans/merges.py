"""Upsert jobs: fold batches of versioned rows into persistent tables.

Run exports are applied in batches by UTC hour of ``exported_at`` and study
versions by UTC day of ``updated_at``.  Each run applies every batch not yet
committed, in one merge, and records the batch ids with the new version, so
a rerun after a stop resumes from the last committed batch and a replayed
batch changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import runs as R
from cohortlens.operators import upsert
from cohortlens.operators.runs import flatten_runs
from cohortlens.session import work_path
from cohortlens.sources.tables import job_runs, study_records
from cohortlens.sources.versioned_table import VersionedTable, batch_sizes, pending_batches


def _table_for(spark: SparkSession, name: str, data_dir: str) -> VersionedTable:
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return VersionedTable(spark, work_path(spark, "tables", f"{name}-{digest}"))


def apply_batches(table: VersionedTable, rows: DataFrame, batch_col: str, key: str, order_col: str,
                  batches: list[str] | None = None) -> int | None:
    """Merge the rows of the given batches (default: every batch not yet
    committed with the rows it has now) into the table as one new version.  Returns the version, or
    None when there was nothing to apply."""
    sizes = batch_sizes(rows, batch_col)
    todo = batches if batches is not None else pending_batches(table, sizes)
    if not todo:
        return None
    batch = rows.filter(F.col(batch_col).cast("string").isin(todo)).drop(batch_col)
    return table.upsert(batch, key, order_col, todo, {b: sizes.get(b, 0) for b in todo})


def run_export_batches(job_runs_df: DataFrame) -> DataFrame:
    """Flattened run exports tagged with their batch: the UTC hour of export."""
    hour = F.date_format(R.utc_hour_of_ts("exported_at"), "yyyy-MM-dd'T'HH")
    return flatten_runs(job_runs_df).withColumn("batch_id", hour)


def run_history_view(state: DataFrame) -> DataFrame:
    """The merged run table as reported: newest export per run plus the
    number of distinct exports seen."""
    return state.select(*schemas.FLAT_RUN_COLUMNS, F.size(upsert.SEEN).cast("bigint").alias("exports"))


def merge_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold every pending hourly batch of run exports into the run table."""
    table = _table_for(spark, "run_history", data_dir)
    apply_batches(table, run_export_batches(job_runs(spark, data_dir)), "batch_id", "run_id", "exported_at")
    return run_history_view(table.read())


def study_version_batches(records: DataFrame) -> DataFrame:
    """Study versions tagged with their batch: the UTC day of the update."""
    return records.withColumn("batch_id", F.date_format(R.utc_day_of_ts("updated_at"), "yyyy-MM-dd"))


def study_table_view(state: DataFrame) -> DataFrame:
    """The merged study table: newest version per record, first update
    time and number of distinct versions seen."""
    return state.select(
        "record_id", "updated_at", F.array_min(upsert.SEEN).alias("first_updated_at"),
        F.size(upsert.SEEN).cast("bigint").alias("versions"), *schemas.STUDY_SOURCE_FIELDS)


def merge_study_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold every pending daily batch of pulled study versions into the
    current-record table."""
    table = _table_for(spark, "study_versions", data_dir)
    apply_batches(table, study_version_batches(study_records(spark, data_dir)), "batch_id",
                  "record_id", "updated_at")
    return study_table_view(table.read())
