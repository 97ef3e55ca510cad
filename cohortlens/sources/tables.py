"""Parquet table scans with declared schemas.

Every job names the table it reads and the folder that holds it; the scan
applies the declared schema so column pruning and filter pushdown reach the
Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortlens import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with the columns that it really has;
    a declared column that the files lack is not filled with NULL."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def append_new(rows: DataFrame, path: str, key: str, by: str | None = None) -> None:
    """Append the rows whose ``key`` the Parquet table at ``path`` doesn't hold
    yet, in folders by the column ``by``; no earlier file is touched."""
    try:
        held = rows.sparkSession.read.schema(rows.schema).parquet(path)
        rows = rows.join(held.select(key), key, "left_anti").select(rows.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    writer = rows.write.mode("append")
    (writer.partitionBy(by) if by else writer).parquet(path)


def study_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "study_records")


def study_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "study_pages")


def job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_runs")


def job_defs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_defs")


def exporters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exporters")


def run_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_listings")
