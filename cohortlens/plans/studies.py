"""Study-list jobs: each takes a session and the folder holding the tables and
returns the job's result as a DataFrame (nothing is collected)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.operators import studies as ops
from cohortlens.operators import study_reports
from cohortlens.operators.countries import standard_countries
from cohortlens.operators.profile import profile_columns
from cohortlens.session import output_path
from cohortlens.sources import csv_files
from cohortlens.sources.tables import stored_table, study_records


def current_study_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study list as the service would return it today: each record's
    newest version, every column unchanged."""
    return ops.current_versions(study_records(spark, data_dir))


def parse_study_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end year of each record's study period, falling back to the
    publication year."""
    cur = current_study_versions(spark, data_dir)
    return (ops.parse_years(cur)
            .select("record_id", "study_years",
                    F.col("year_published_value").alias("year_published"),
                    "year_started", "year_ended"))


def parse_age_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Youngest and oldest age of each record's age range."""
    cur = current_study_versions(spark, data_dir)
    return ops.parse_ages(cur).select("record_id", "age_range", "youngest_age", "oldest_age")


def parse_study_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """64-bit sample size and case count of every record that has both."""
    cur = ops.require_present(current_study_versions(spark, data_dir),
                              "sample_size", "number_of_cases")
    return (ops.parse_counts(cur)
            .select("record_id",
                    F.col("sample_size").alias("raw_sample_size"),
                    F.col("number_of_cases").alias("raw_number_of_cases"),
                    F.col("sample_size_value").alias("sample_size"),
                    F.col("cases_value").alias("cases")))


def select_study_fields_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row reduced to five identifying fields; fails when a
    field meant to be removed is absent from the input."""
    return ops.select_identity_fields(stored_table(spark, data_dir, "study_records"))


def exclude_adult_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records without the exact adult span '18 to 64' and with an
    age range."""
    cur = current_study_versions(spark, data_dir)
    return ops.exclude_value(cur, "age_range", "18 to 64").select("record_id", "age_range")


def cleaned_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed, cleaned row per usable current study.  Unused fields are
    dropped before the newest versions are picked, so they are never read."""
    used = ops.drop_columns(study_records(spark, data_dir), schemas.STUDY_UNUSED_FIELDS)
    return ops.clean(ops.current_versions(used))


def clean_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily cleaning job: export the cleaned studies as CSV and the
    report of their column types beside it, and return the export's rows, as a
    copy that a later run leaves alone."""
    return read_clean_export(spark, refresh_clean_export(spark, data_dir)).checkpoint()


def refresh_clean_export(spark: SparkSession, data_dir: str) -> str:
    """Replace the standing export and its column report; returns the export's path."""
    export_path = output_path(spark, data_dir, "clean_studies")
    report = export_clean_studies(spark, data_dir, export_path)
    report.write.mode("overwrite").parquet(output_path(spark, data_dir, "clean_studies_columns"))
    return export_path


def export_clean_studies(spark: SparkSession, data_dir: str, export_path: str) -> DataFrame:
    """Write the cleaned table as CSV with display
    headers (replacing any earlier export whole) and return the column
    report (type and NULL count of each exported column)."""
    cleaned = cleaned_studies(spark, data_dir)
    csv_files.write_csv(cleaned, export_path, schemas.CLEAN_STUDY_HEADERS)
    return profile_columns(read_clean_export(spark, export_path))


def read_clean_export(spark: SparkSession, export_path: str) -> DataFrame:
    """Read the cleaning export back with the declared cleaned schema."""
    return csv_files.read_csv(spark, export_path, schemas.CLEAN_STUDIES)


def profile_study_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and NULL count of every cleaned column."""
    return profile_columns(cleaned_studies(spark, data_dir))


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many values each filled column received and the fill constant."""
    kept = ops.require_present(current_study_versions(spark, data_dir),
                               "sample_size", "number_of_cases")
    return study_reports.imputation_report(kept)


def validate_study_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report: each current record that cleaning drops or cannot
    fully read, once per reason.  The report is kept as a table beside the
    cleaned export."""
    return spark.read.parquet(write_quarantine(spark, data_dir, output_path(spark, data_dir, "study_quarantine"))).checkpoint()


def write_quarantine(spark: SparkSession, data_dir: str, path: str) -> str:
    """Write the quarantine report as Parquet beside the cleaned export."""
    issues = study_reports.validation_issues(current_study_versions(spark, data_dir))
    issues.write.mode("overwrite").parquet(path)
    return path


def study_revision_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change log: which source fields each revision of a record changed."""
    return study_reports.revision_diffs(study_records(spark, data_dir))


def studies_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned studies per named area and country."""
    return study_reports.studies_by_area(cleaned_studies(spark, data_dir))


def standardize_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One standard name for every country spelling in the cleaned studies."""
    return standard_countries(cleaned_studies(spark, data_dir))
