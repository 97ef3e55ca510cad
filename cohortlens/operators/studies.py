"""Cleaning transforms for the study list.

Each function maps a DataFrame to a DataFrame and takes column names as
parameters, so the cleaning job is a chain of ``df.transform`` calls that
Catalyst collapses into one projection over the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import text
from cohortlens.operators.latest import latest_per_key


def current_versions(records: DataFrame) -> DataFrame:
    """Each record's row with the greatest ``updated_at``; repeated deliveries
    collapse to one row and every column is returned unchanged."""
    return latest_per_key(records, "record_id", "updated_at")


def drop_columns(df: DataFrame, columns: list[str], strict: bool = False) -> DataFrame:
    """Drop the named columns.  Absent names are ignored unless ``strict``,
    in which case any absent name raises before any work is done."""
    if strict:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"columns to drop are missing from the input: {missing}")
    return df.drop(*columns)


def select_identity_fields(records: DataFrame) -> DataFrame:
    """Reduce raw study rows to their five identifying fields, failing when
    any field meant to be removed is absent."""
    kept = drop_columns(records, schemas.STUDY_STRICT_DROP_FIELDS, strict=True)
    return kept.select("author", "year_published", "country", "area_s", "study_years")


def fill_constant(df: DataFrame, column: str, value, output: str | None = None) -> DataFrame:
    """Replace NULL (only NULL; an empty string stays) with a constant."""
    return df.withColumn(output or column, F.coalesce(F.col(column), F.lit(value)))


def exclude_value(df: DataFrame, column: str, value, keep_nulls: bool = False) -> DataFrame:
    """Drop rows whose column equals ``value`` exactly.  NULL rows are dropped
    too unless ``keep_nulls``."""
    if keep_nulls:
        return df.filter(~F.col(column).eqNullSafe(F.lit(value)))
    return df.filter(F.col(column) != F.lit(value))


def require_present(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the raw columns is NULL (pushed to the scan)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def parse_counts(df: DataFrame, sample_col: str = "sample_size",
                 cases_col: str = "number_of_cases") -> DataFrame:
    """Typed 64-bit ``sample_size`` and ``cases`` from their free text."""
    return df.withColumns({
        "sample_size_value": text.read_count(sample_col),
        "cases_value": text.read_count(cases_col),
    })


def parse_years(df: DataFrame, years_col: str = "study_years",
                published_col: str = "year_published") -> DataFrame:
    """Typed publication, start and end years; a period with no year found
    falls back to the publication year."""
    published = text.read_truncated_int(published_col)
    return df.withColumns({
        "year_published_value": published,
        "year_started": F.coalesce(text.first_year(years_col), published),
        "year_ended": F.coalesce(text.last_year(years_col), published),
    })


def parse_ages(df: DataFrame, age_col: str = "age_range") -> DataFrame:
    """Youngest and oldest age of the first 'N to M' span."""
    return df.withColumns({
        "youngest_age": text.youngest_age(age_col),
        "oldest_age": text.oldest_age(age_col),
    })


def means_of(decimals: dict[str, int | None]) -> list[Column]:
    """The mean of each column, rounded to its ``decimals`` unless they are None."""
    return [(F.avg(c) if places is None else F.round(F.avg(c), places)).alias(c) for c, places in decimals.items()]


def impute_with_mean(df: DataFrame, decimals: dict[str, int | None]) -> DataFrame:
    """Fill NULLs of each named column with that column's mean over ``df``.

    All means come from one aggregate without groups, evaluated as a scalar
    subquery: Spark runs it once, ahead of the main plan, and inlines the
    values, so no row moves to a single partition and no value passes
    through the driver program.  A mean is rounded half away from zero to
    its column's ``decimals``, or left as it is where they are None.  A column with nothing to average stays NULL.
    """
    found = df.select(F.struct(*means_of(decimals))).scalar()
    return df.withColumns({c: F.coalesce(F.col(c), found[c]) for c in decimals})


# Columns whose gaps cleaning fills with their mean, and the decimals it is rounded to.
MEAN_FILLS = {"youngest_age": 1, "oldest_age": 1, "sex_ratio": None}


def typed(current: DataFrame, *keys: str) -> DataFrame:
    """Current record versions with both counts present, every value typed and
    unused fields dropped; gaps are not filled with means yet. ``keys`` are
    columns to keep in front."""
    return (current
            .transform(drop_columns, schemas.STUDY_UNUSED_FIELDS)
            .transform(require_present, "sample_size", "number_of_cases")
            .transform(fill_constant, "area_s", "Unknown", "areas")
            .transform(parse_counts)
            .transform(parse_years)
            .transform(parse_ages)
            .select(
                *keys, "record_id", "areas",
                text.read_number("asd_prevalence_estimate_per").alias("prevalence_per_1000"),
                "author", "country",
                text.read_number("male_female_sex_ratio").alias("sex_ratio"),
                F.col("cases_value").alias("cases"),
                F.col("sample_size_value").alias("sample_size"),
                F.col("year_published_value").alias("year_published"),
                "year_started", "year_ended", "youngest_age", "oldest_age"))


def clean(current: DataFrame) -> DataFrame:
    """The cleaning chain over current record versions: drop unused fields,
    keep records with both counts present, type every value and fill gaps."""
    return impute_with_mean(typed(current), MEAN_FILLS)
