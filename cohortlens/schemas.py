"""Declared schemas for every input and output table.

Tables are read with these schemas instead of inferred ones, so a missing or
renamed column fails at the scan and not deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 free-text fields of one published study, in source order.
STUDY_SOURCE_FIELDS = [
    "author", "year_published", "country", "area_s", "age_range", "study_years",
    "sample_size", "number_of_cases", "asd_prevalence_estimate_per",
    "male_female_sex_ratio", "title", "link_to_publication", "cdc_calculated_values",
    "adaptive_score_70", "diagnosis_age_range_months", "diagnosis_median_age_months",
    "diagnosis_mean_age_months", "non_verbal_or_minimally_verbal",
    "percentage_of_individual", "iq_score_70", "non_hispanic_white_hispanic",
    "white_black_prevalence_ratio", "autism_types_included", "case_criterion",
    "confidence_interval_ci", "case_identification_method",
]

# The 16 source fields that cleaning never uses.
STUDY_UNUSED_FIELDS = [
    "title", "link_to_publication", "cdc_calculated_values", "adaptive_score_70",
    "diagnosis_age_range_months", "diagnosis_median_age_months",
    "diagnosis_mean_age_months", "non_verbal_or_minimally_verbal",
    "percentage_of_individual", "iq_score_70", "non_hispanic_white_hispanic",
    "white_black_prevalence_ratio", "autism_types_included", "case_criterion",
    "confidence_interval_ci", "case_identification_method",
]

# Fields the strict identity selection removes: the unused ones plus the
# measured values, leaving five identifying fields.
STUDY_STRICT_DROP_FIELDS = STUDY_UNUSED_FIELDS + [
    "age_range", "sample_size", "number_of_cases", "asd_prevalence_estimate_per",
    "male_female_sex_ratio",
]

STUDY_RECORDS = T.StructType(
    [T.StructField("record_id", T.StringType()), T.StructField("updated_at", T.TimestampType())]
    + [T.StructField(name, T.StringType()) for name in STUDY_SOURCE_FIELDS]
)

# One response of the open-data service to a request for a page of the study list.
STUDY_PAGES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("dataset_id", T.StringType()),
    T.StructField("pull_id", T.LongType()),
    T.StructField("pulled_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# The records of such a page, all values as text.
STUDY_PAGE_BODY = T.ArrayType(T.StructType(
    [T.StructField(name, T.StringType()) for name in [":id", ":updated_at", *STUDY_SOURCE_FIELDS]]))

# Cleaned study table, in export order.
CLEAN_STUDIES = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("areas", T.StringType()),
    T.StructField("prevalence_per_1000", T.DoubleType()),
    T.StructField("author", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("sex_ratio", T.DoubleType()),
    T.StructField("cases", T.LongType()),
    T.StructField("sample_size", T.LongType()),
    T.StructField("year_published", T.IntegerType()),
    T.StructField("year_started", T.IntegerType()),
    T.StructField("year_ended", T.IntegerType()),
    T.StructField("youngest_age", T.DoubleType()),
    T.StructField("oldest_age", T.DoubleType()),
])

# Display headers of the CSV export, keyed by cleaned column name.
CLEAN_STUDY_HEADERS = {
    "record_id": "Record ID",
    "areas": "Area(s)",
    "prevalence_per_1000": "ASD Prevalence Estimate per 1,000",
    "author": "Author",
    "country": "Country",
    "sex_ratio": "Male:Female Sex Ratio",
    "cases": "Number of Cases",
    "sample_size": "Sample Size",
    "year_published": "Year Published",
    "year_started": "Year Started",
    "year_ended": "Year Ended",
    "youngest_age": "Youngest Age",
    "oldest_age": "Oldest Age",
}

RUN_STATE = T.StructType([
    T.StructField("life_cycle_state", T.StringType()),
    T.StructField("result_state", T.StringType()),
    T.StructField("state_message", T.StringType()),
    T.StructField("user_cancelled_or_timedout", T.BooleanType()),
])

JOB_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("start_time", T.LongType()),
    T.StructField("end_time", T.LongType()),
    T.StructField("setup_duration", T.LongType()),
    T.StructField("execution_duration", T.LongType()),
    T.StructField("cleanup_duration", T.LongType()),
    T.StructField("state", RUN_STATE),
    T.StructField("trigger", T.StringType()),
    T.StructField("attempt_number", T.IntegerType()),
    T.StructField("original_attempt_run_id", T.LongType()),
    T.StructField("creator_user_name", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

JOB_DEFS = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("creator_user_name", T.StringType()),
    T.StructField("schedule_cron", T.StringType()),
    T.StructField("timezone_id", T.StringType()),
    T.StructField("max_concurrent_runs", T.IntegerType()),
    T.StructField("created_time", T.LongType()),
])

EXPORTERS = T.StructType([
    T.StructField("instance", T.StringType()),
    T.StructField("scrape_job", T.StringType()),
    T.StructField("app", T.StringType()),
    T.StructField("scrape_interval_s", T.IntegerType()),
    T.StructField("job_ids", T.StringType()),
])

RUN_LISTINGS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("scrape_id", T.LongType()),
    T.StructField("instance", T.StringType()),
    T.StructField("job_key", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# One run inside a fetched run list.  Times stay long so absent keys can be
# told apart from zero.
LISTED_RUN = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("start_time", T.LongType()),
    T.StructField("end_time", T.LongType()),
    T.StructField("state", T.StructType([
        T.StructField("life_cycle_state", T.StringType()),
        T.StructField("state_message", T.StringType()),
        T.StructField("result_state", T.StringType()),
    ])),
    T.StructField("trigger", T.StringType()),
    T.StructField("attempt_number", T.IntegerType()),
])

RUN_LIST_BODY = T.StructType([
    T.StructField("runs", T.ArrayType(LISTED_RUN)),
    T.StructField("has_more", T.BooleanType()),
])

TABLES = {
    "study_records": STUDY_RECORDS,
    "study_pages": STUDY_PAGES,
    "job_runs": JOB_RUNS,
    "job_defs": JOB_DEFS,
    "exporters": EXPORTERS,
    "run_listings": RUN_LISTINGS,
}

# Flattened run row: every top-level column but the nested state, plus the
# four state fields, in the order downstream reports use.
FLAT_RUN_COLUMNS = [
    "run_id", "job_id", "run_name", "start_time", "end_time", "setup_duration",
    "execution_duration", "cleanup_duration", "life_cycle_state", "result_state",
    "state_message", "user_cancelled_or_timedout", "trigger", "attempt_number",
    "original_attempt_run_id", "creator_user_name", "exported_at",
]
