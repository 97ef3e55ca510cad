"""Jobs over the raw pages of the study list, as its open-data service sends them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.operators import studies
from cohortlens.operators import study_pages as ops
from cohortlens.session import fresh_work_path, output_path
from cohortlens.sources.csv_files import CSV_OPTIONS
from cohortlens.sources.tables import study_pages
from cohortlens.sources.versioned_table import VersionedTable


def _pulls(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The classified pages, the end of each pull, and the records of complete pulls."""
    classified = ops.classify_pages(study_pages(spark, data_dir))
    pages = ops.counting_pages(classified).checkpoint()  # one small row per page; the bodies are parsed again for the records
    ends = ops.pull_ends(pages).checkpoint()
    return classified, ends, ops.pull_records(classified, pages, ends)


def ingest_study_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of every complete pull, kept as a table by pull. Unusable responses
    and incomplete pulls are reported in tables beside it. A rerun replaces all three."""
    classified, ends, records = _pulls(spark, data_dir)
    records = records.checkpoint()
    at = lambda name: output_path(spark, data_dir, name)
    records.write.mode("overwrite").partitionBy("pull_id").parquet(at("study_pulls"))
    ops.quarantine(classified).write.mode("overwrite").parquet(at("study_page_quarantine"))
    ops.incomplete_pulls(classified, ends).write.mode("overwrite").parquet(at("incomplete_study_pulls"))
    return records


def study_list_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each record of the study list appeared, changed, was withdrawn or came back.

    Periods are kept in a persistent table that knows which pulls it holds. A run adds
    those that are new; when one of them is older than a pull already held, which moves
    the places of later ones, the table is built anew from all pulls.
    """
    table = VersionedTable(spark, output_path(spark, data_dir, "study_history"))
    _, ends, records = _pulls(spark, data_dir)
    pulls = ops.number_pulls(ends)
    apply_pulls(table, records, pulls)
    stored = table.read()
    return ops.history(stored, pulls) if stored is not None else ops.history(_listings(records, pulls), pulls)


def _listings(records: DataFrame, pulls: DataFrame) -> DataFrame:
    """Each listing of a record as a stretch of one pull."""
    placed = records.join(pulls.select("pull_id", "pull"), "pull_id")
    return placed.select("dataset_id", "record_id", F.col("pull").alias("first"), F.col("pull").alias("last"),
                         F.lit("added").alias("opened_by"), *ops.CONTENT)


def apply_pulls(table: VersionedTable, records: DataFrame, pulls: DataFrame) -> int | None:
    """Add the pulls that the table doesn't hold; returns the new version, or None if there is none."""
    places = {(r.dataset_id, r.pull): str(r.pull_id) for r in pulls.collect()}  # a row per pull, not per record
    held, last = table.latest_batches(), {}
    for (dataset, place), pull in places.items():
        if pull in held:
            last[dataset] = max(place, last.get(dataset, 0))
    new = {key: pull for key, pull in places.items() if pull not in held}
    if not new:
        return None
    stretches = None
    if held and held <= set(places.values()) and all(place > last.get(dataset, 0) for dataset, place in new):
        records = records.filter(F.col("pull_id").cast("string").isin(list(new.values())))
        stretches = table.read()
    added = _listings(records, pulls)
    return table.commit(ops.periods(added if stretches is None else stretches.unionByName(added)), list(places.values()))


def refresh_study_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each complete pull into an export of its own and report what changed since
    the one before. Exports are CSV with display headers, in a folder per pull; a rerun
    replaces an export whole, and a pull that misses pages leaves the others as they are."""
    _, ends, records = _pulls(spark, data_dir)
    pulls = ops.number_pulls(ends).checkpoint()
    path = fresh_work_path(spark, "listed-studies")
    records.drop(*schemas.STUDY_UNUSED_FIELDS).write.parquet(path)
    records = spark.read.parquet(path)
    typed = studies.typed(records, *ops.PULL)
    means = typed.groupBy("pull_id").agg(*studies.means_of(studies.MEAN_FILLS))
    exported = ops.fill_by_pull(typed, means).select("pull_id", *schemas.CLEAN_STUDIES.fieldNames())
    (exported.withColumnsRenamed(schemas.CLEAN_STUDY_HEADERS).write.mode("overwrite").partitionBy("pull_id")
     .options(**CSV_OPTIONS, partitionOverwriteMode="dynamic").csv(output_path(spark, data_dir, "study_exports")))
    listed = records.groupBy("pull_id").agg(F.count("*").alias("listed"))
    return ops.refresh_report(listed, typed, means, pulls)
