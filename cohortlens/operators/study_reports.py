"""Side reports of the cleaning job: what was filled, what cannot be read,
and what changed between versions of a record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import text


def imputation_report(kept: DataFrame) -> DataFrame:
    """How many values each filled column received and the constant used.

    ``kept`` is the current records that cleaning keeps, raw text intact.
    One aggregate pass counts the filled values and computes the means.
    """
    young = text.youngest_age("age_range")
    old = text.oldest_age("age_range")
    ratio = text.read_number("male_female_sex_ratio")
    stats = kept.agg(
        F.count_if(young.isNull()).alias("youngest_age_n"),
        F.count_if(old.isNull()).alias("oldest_age_n"),
        F.count_if(ratio.isNull()).alias("sex_ratio_n"),
        F.count_if(F.col("area_s").isNull()).alias("areas_n"),
        F.count_if(text.first_year("study_years").isNull()).alias("year_started_n"),
        F.count_if(text.last_year("study_years").isNull()).alias("year_ended_n"),
        F.round(F.avg(young), 1).alias("youngest_age_v"),
        F.round(F.avg(old), 1).alias("oldest_age_v"),
        F.avg(ratio).alias("sex_ratio_v"),
    )
    rows = []
    for name in ["youngest_age", "oldest_age", "sex_ratio", "areas", "year_started", "year_ended"]:
        value = F.col(f"{name}_v") if name in ("youngest_age", "oldest_age", "sex_ratio") \
            else F.lit(None).cast("double")
        rows.append(F.struct(F.lit(name).alias("column_name"),
                             F.col(f"{name}_n").cast("bigint").alias("filled_rows"),
                             value.alias("fill_value")))
    return stats.select(F.inline(F.array(*rows)))


def validation_issues(current: DataFrame) -> DataFrame:
    """One row per (record_id, reason) for every current record that cleaning
    drops or cannot fully read, with the raw text behind the reason."""

    def issue(cond, reason, column):
        return F.when(cond, F.struct(F.lit(reason).alias("reason"),
                                     F.col(column).alias("raw_value")))

    def unreadable(column, parsed):
        return F.col(column).isNotNull() & parsed.isNull()

    checks = F.array(
        issue(F.col("sample_size").isNull(), "missing_sample_size", "sample_size"),
        issue(F.col("number_of_cases").isNull(), "missing_case_count", "number_of_cases"),
        issue(unreadable("sample_size", text.read_count("sample_size")),
              "unreadable_sample_size", "sample_size"),
        issue(unreadable("number_of_cases", text.read_count("number_of_cases")),
              "unreadable_case_count", "number_of_cases"),
        issue(unreadable("year_published", text.read_number("year_published")),
              "unreadable_year_published", "year_published"),
        issue(unreadable("asd_prevalence_estimate_per",
                         text.read_number("asd_prevalence_estimate_per")),
              "unreadable_prevalence", "asd_prevalence_estimate_per"),
        issue(text.first_year("study_years").isNull(), "no_study_year", "study_years"),
        issue(text.youngest_age("age_range").isNull(), "no_age_range", "age_range"),
        issue(unreadable("male_female_sex_ratio", text.read_number("male_female_sex_ratio")),
              "unreadable_sex_ratio", "male_female_sex_ratio"),
    )
    return (current
            .select("record_id", F.filter(checks, lambda x: x.isNotNull()).alias("issues"))
            .select("record_id", F.inline("issues")))


def revision_diffs(records: DataFrame) -> DataFrame:
    """For each version of a record after its first, the ascending names of
    the source fields that differ from the version before.

    Versions are the distinct ``updated_at`` values of a record; the window
    is partitioned by record, so each record's few versions are compared in
    one task and no record is large.
    """
    fields = schemas.STUDY_SOURCE_FIELDS
    versions = records.dropDuplicates(["record_id", "updated_at"])
    w = Window.partitionBy("record_id").orderBy("updated_at")
    prev = versions.select(
        "record_id", "updated_at",
        F.lag("updated_at").over(w).alias("previous_updated_at"),
        *[F.col(f) for f in fields],
        *[F.lag(f).over(w).alias(f"_prev_{f}") for f in fields],
    )
    changed = F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"_prev_{f}")), F.lit(f)) for f in fields])
    return (prev
            .filter(F.col("previous_updated_at").isNotNull())
            .select("record_id", "updated_at", "previous_updated_at",
                    F.array_sort(F.filter(changed, lambda x: x.isNotNull())).alias("changed_fields")))


def studies_by_area(cleaned: DataFrame) -> DataFrame:
    """Count cleaned studies per named area and country.  Area lists are
    split at ';', trimmed, emptied parts dropped and repeats within a record
    counted once."""
    areas = F.array_distinct(text.split_trimmed("areas", ";"))
    return (cleaned
            .select("record_id", "country", F.explode(areas).alias("area"))
            .groupBy("area", "country")
            .agg(F.count(F.lit(1)).alias("studies"))
            .select("area", "country", "studies"))
