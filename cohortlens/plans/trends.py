"""Trend jobs over the cleaned studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import trends
from cohortlens.operators.adjusted_rise import adjusted_rise
from cohortlens.operators.lowess import lowess
from cohortlens.operators.studies import typed
from cohortlens.plans.studies import cleaned_studies, current_study_versions, read_clean_export, refresh_clean_export
from cohortlens.session import output_path


def lowess_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust local trend of reported prevalence against publication year."""
    return trends.lowess_by_year(cleaned_studies(spark, data_dir))


def lowess_trend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same robust trend, fitted separately for every country text."""
    return trends.lowess_by_year(cleaned_studies(spark, data_dir), group=["country"])


def prevalence_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies far from the robust trend."""
    cleaned = cleaned_studies(spark, data_dir)
    return trends.outliers(cleaned, trends.lowess_by_year(cleaned))


def chart_table(spark: SparkSession, export_path: str) -> DataFrame:
    """The chart job proper: read the cleaning export with its declared
    schema and attach bins, colours and the trend at each year."""
    studies = read_clean_export(spark, export_path)
    return trends.chart_points(studies, trends.lowess_by_year(studies))


def prevalence_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job first, then build the chart table from its export
    and keep it beside the export."""
    export_path = refresh_clean_export(spark, data_dir)
    return spark.read.parquet(write_chart_table(spark, export_path, output_path(spark, data_dir, "prevalence_trend"))).checkpoint()


def write_chart_table(spark: SparkSession, export_path: str, chart_path: str) -> str:
    """Write the chart table as Parquet."""
    chart_table(spark, export_path).write.mode("overwrite").parquet(chart_path)
    return chart_path


def bin_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart legend as data: four bins, colours and study counts."""
    points = cleaned_studies(spark, data_dir).select(trends.size_bin("sample_size").alias("size_bin"))
    return trends.bin_legend(spark, points)


def trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and prevalence range per publication year and size bin."""
    points = cleaned_studies(spark, data_dir).select(
        "year_published", "prevalence_per_1000", trends.size_bin("sample_size").alias("size_bin"))
    return trends.trend_by_year(points)


def prevalence_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country summary of the cleaned studies."""
    return trends.prevalence_by_country(cleaned_studies(spark, data_dir))


def pooled_prevalence_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled and mean reported prevalence per publication year."""
    return trends.pooled_prevalence_by_year(cleaned_studies(spark, data_dir))


def country_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line yearly change in prevalence per country."""
    return trends.country_trend_slopes(cleaned_studies(spark, data_dir))


def approx_prevalence_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of prevalence per publication year."""
    return trends.approx_quantiles_by_year(cleaned_studies(spark, data_dir))


def lowess_trend_approx(spark: SparkSession, data_dir: str, grid_step: float = 0.05) -> DataFrame:
    """Scalable approximate robust trend for a continuous x: reported
    prevalence against log10 of the sample size, x rounded to a grid of
    ``grid_step`` decades and the residual median taken approximately."""
    cleaned = cleaned_studies(spark, data_dir).filter(F.col("sample_size") > 0)
    pts = cleaned.select(F.log10(F.col("sample_size").cast("double")).alias("log10_sample_size"),
                         "prevalence_per_1000")
    fit = lowess(pts, "log10_sample_size", "prevalence_per_1000", grid_step=grid_step,
                 approximate=True)
    return fit.select(F.col("x").alias("log10_sample_size"), "fitted",
                      F.col("n_rows").cast("bigint").alias("n_rows"))


def lowess_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The robust trend by year with a 90% bootstrap band around it."""
    return trends.lowess_band_by_year(cleaned_studies(spark, data_dir))


def prevalence_meta_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-effects estimate of the prevalence per decade."""
    return trends.meta_analysis(cleaned_studies(spark, data_dir))


def prevalence_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies and their median prevalence per whole age they cover."""
    return trends.prevalence_by_age(current_study_versions(spark, data_dir))


def sample_size_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether small studies report more: the robust trend over sample sizes."""
    return trends.lowess_by_sample_size(cleaned_studies(spark, data_dir))


def adjusted_prevalence_rise(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast reported prevalence rises per year, before and after differences in
    criteria, case finding and country are taken out."""
    current = current_study_versions(spark, data_dir).withColumnsRenamed(
        {"case_criterion": "criterion", "case_identification_method": "method"})
    return adjusted_rise(typed(current, "criterion", "method"))
