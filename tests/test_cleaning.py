"""Cleaning transforms on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import schemas
from cohortlens.functions import text
from cohortlens.operators import studies as ops
from cohortlens.operators import study_reports


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(name, T.StringType())]))


def _records(spark, rows):
    """Raw study rows: dicts of source fields; absent fields are NULL."""
    base = {"record_id": None, "updated_at": dt.datetime(2026, 9, 1)}
    full = []
    for i, r in enumerate(rows):
        rec = dict(base, record_id=f"row-{i:04d}")
        rec.update(r)
        full.append(tuple(rec.get(f.name) for f in schemas.STUDY_RECORDS.fields))
    return spark.createDataFrame(full, schemas.STUDY_RECORDS)


def test_study_years_examples(spark):
    cases = {
        "2001-2003": (2001, 2003), "2001, 2002, 2003": (2001, 2003), "2004": (2004, 2004),
        "2001-2003 (est)": (2001, 2003), "2001-03": (2001, 2001), "2001–2003": (2001, 2003),
        "2011-2013 ": (2011, 2013), "Born 2017": (2017, 2017), "n/a": (None, None), None: (None, None),
    }
    df = _one_col(spark, list(cases)).select("v", text.first_year("v").alias("a"), text.last_year("v").alias("b"))
    got = {r.v: (r.a, r.b) for r in df.collect()}
    assert got == cases


def test_year_fallback_to_publication(spark):
    df = _records(spark, [{"study_years": "n/a", "year_published": "2010"},
                          {"study_years": None, "year_published": " 2010.0"},
                          {"study_years": "2001-03", "year_published": "2010"},
                          {"study_years": None, "year_published": None}])
    got = [(r.year_published_value, r.year_started, r.year_ended)
           for r in ops.parse_years(df).orderBy("record_id").collect()]
    assert got == [(2010, 2010, 2010), (2010, 2010, 2010), (2010, 2001, 2001), (None, None, None)]


def test_age_ranges(spark):
    cases = {
        "3 to 17": (3.0, 17.0), "3to17": (3.0, 17.0), "ages 3 to 17 years": (3.0, 17.0),
        "1.5 to 5 .5": (1.5, 5.5), "8": (None, None), "16+": (None, None), "3-17": (None, None),
        "3 TO 17": (None, None), "": (None, None), None: (None, None), "18 to 64": (18.0, 64.0),
        "4 to 9;9 to 13": (4.0, 9.0), "7 to 13 (months)": (7.0, 13.0),
    }
    df = _one_col(spark, list(cases)).select("v", text.youngest_age("v").alias("a"), text.oldest_age("v").alias("b"))
    assert {r.v: (r.a, r.b) for r in df.collect()} == cases


def test_counts(spark):
    cases = {"1,234,567": 1234567, "12.7": 12, " 4,500 ": 4500, "3,000,000,000": 3000000000,
             "": None, "n/a": None, "~5000": None, "-12.7": -12, "99999999999999999999": None}
    df = _one_col(spark, list(cases)).select("v", text.read_count("v").alias("n"))
    assert {r.v: r.n for r in df.collect()} == cases


def test_read_number_rejects_words(spark):
    cases = {"4.1": 4.1, " 5.2": 5.2, "11": 11.0, "NaN": None, "n/a": None, "3.5:1": None,
             "12d": None, "Infinity": None, "1e3": 1000.0, "": None}
    df = _one_col(spark, list(cases)).select("v", text.read_number("v").alias("n"))
    assert {r.v: r.n for r in df.collect()} == cases


@pytest.mark.parametrize("areas,expected", [
    (["USA", None, "Europe"], ["USA", "Unknown", "Europe"]),
    (["Asia", "Africa"], ["Asia", "Africa"]),
    ([None, None], ["Unknown", "Unknown"]),
    (["", None], ["", "Unknown"]),
])
def test_fill_constant(spark, areas, expected):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(areas)], "i int, area string")
    out = ops.fill_constant(df, "area", "Unknown").orderBy("i")
    assert [r.area for r in out.collect()] == expected


def test_exclude_value(spark):
    df = _one_col(spark, ["18 to 64", None, "3 to 5", "18 to  64", " 18 to 64", ""], "age_range")
    kept = sorted(r.age_range for r in ops.exclude_value(df, "age_range", "18 to 64").collect())
    assert kept == ["", " 18 to 64", "18 to  64", "3 to 5"]
    with_nulls = ops.exclude_value(df, "age_range", "18 to 64", keep_nulls=True)
    assert with_nulls.count() == 5


def test_strict_selection_fails_on_missing_field(spark):
    df = _records(spark, [{"author": "A"}])
    out = ops.select_identity_fields(df)
    assert out.columns == ["author", "year_published", "country", "area_s", "study_years"]
    with pytest.raises(ValueError):
        ops.select_identity_fields(df.drop("iq_score_70"))


def test_current_versions_keeps_newest_whatever_order(spark):
    t1, t2 = dt.datetime(2026, 9, 1), dt.datetime(2026, 9, 5)
    df = _records(spark, [
        {"record_id": "r1", "updated_at": t2, "author": "new"},
        {"record_id": "r1", "updated_at": t1, "author": "old"},
        {"record_id": "r1", "updated_at": t2, "author": "new"},
        {"record_id": "r2", "updated_at": t1, "author": None},
    ])
    got = {r.record_id: r.author for r in ops.current_versions(df).collect()}
    assert got == {"r1": "new", "r2": None}


def test_impute_means(spark):
    df = spark.createDataFrame([(1.0, "2"), (2.0, "5"), (2.0, "n/a"), (None, "NaN"), (None, None)],
                               "age double, ratio string")
    df = df.withColumn("ratio", text.read_number("ratio"))
    out = ops.impute_with_mean(df, {"age": 1, "ratio": None}).collect()
    assert [r.age for r in out] == [1.0, 2.0, 2.0, 1.7, 1.7]
    assert [r.ratio for r in out] == [2.0, 5.0, 3.5, 3.5, 3.5]


def test_impute_all_null_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "age double")
    assert [r.age for r in ops.impute_with_mean(df, {"age": 1}).collect()] == [None, None]


def test_clean_drops_missing_counts_and_keeps_junk(spark):
    df = _records(spark, [
        {"sample_size": "1,000", "number_of_cases": "10", "age_range": "2 to 4", "area_s": None,
         "asd_prevalence_estimate_per": " 10.0", "male_female_sex_ratio": "4"},
        {"sample_size": "n/a", "number_of_cases": "", "age_range": "8", "area_s": "",
         "male_female_sex_ratio": "3.5:1"},
        {"sample_size": None, "number_of_cases": "5"},
        {"sample_size": "5", "number_of_cases": None},
    ])
    cleaned = ops.clean(ops.current_versions(df)).orderBy("record_id").collect()
    assert len(cleaned) == 2
    a, b = cleaned
    assert (a.sample_size, a.cases, a.areas, a.prevalence_per_1000) == (1000, 10, "Unknown", 10.0)
    assert (b.sample_size, b.cases, b.areas) == (None, None, "")
    assert (b.youngest_age, b.oldest_age) == (2.0, 4.0)
    assert b.sex_ratio == 4.0


def test_validation_reasons(spark):
    df = _records(spark, [
        {"sample_size": None, "number_of_cases": "n/a", "year_published": "20x", "study_years": "n/a",
         "age_range": "8", "male_female_sex_ratio": "NaN", "asd_prevalence_estimate_per": "n/a"},
    ])
    got = {(r.reason, r.raw_value) for r in study_reports.validation_issues(df).collect()}
    assert got == {("missing_sample_size", None), ("unreadable_case_count", "n/a"),
                   ("unreadable_year_published", "20x"), ("unreadable_prevalence", "n/a"),
                   ("no_study_year", "n/a"), ("no_age_range", "8"), ("unreadable_sex_ratio", "NaN")}


def test_revision_diffs(spark):
    t1, t2, t3 = dt.datetime(2026, 9, 1), dt.datetime(2026, 9, 2), dt.datetime(2026, 9, 3)
    df = _records(spark, [
        {"record_id": "r", "updated_at": t1, "author": "A", "country": None},
        {"record_id": "r", "updated_at": t2, "author": "A", "country": "USA"},
        {"record_id": "r", "updated_at": t2, "author": "A", "country": "USA"},
        {"record_id": "r", "updated_at": t3, "author": "B ", "country": "USA", "title": "x"},
    ])
    got = [(r.updated_at, r.previous_updated_at, r.changed_fields)
           for r in study_reports.revision_diffs(df).orderBy("updated_at").collect()]
    assert got == [(t2, t1, ["country"]), (t3, t2, ["author", "title"])]


def test_studies_by_area(spark):
    df = spark.createDataFrame([("r1", "A; B ;A;", "X"), ("r2", "A", None), ("r3", "Unknown", "X")],
                               "record_id string, areas string, country string")
    got = {(r.area, r.country, r.studies) for r in study_reports.studies_by_area(df).collect()}
    assert got == {("A", "X", 1), ("B", "X", 1), ("A", None, 1), ("Unknown", "X", 1)}


def test_csv_round_trip(spark, scratch_dir):
    from cohortlens.sources import csv_files
    rows = [("r1", 'Quoted "x", comma', "Åsa  Lund, et al.", " lead", 1.5),
            ("r2", "", None, "trail ", None),
            ("r3", "two\nlines", "three\r\nand\rfour", "\n", 2.0)]
    schema = "record_id string, areas string, author string, country string, v double"
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch_dir}/export"
    csv_files.write_csv(df, path, {"areas": "Area(s)", "v": "ASD Prevalence Estimate per 1,000"})
    header = spark.read.text(path).filter(F.col("value").startswith("record_id")).first().value
    assert header == 'record_id,Area(s),author,country,"ASD Prevalence Estimate per 1,000"'
    back = csv_files.read_csv(spark, path, T._parse_datatype_string(schema)).orderBy("record_id").collect()
    assert [tuple(r) for r in back] == rows
