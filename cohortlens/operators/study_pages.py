"""Operators over the open-data service's raw JSON pages of the study list.

A pull asks for the list page by page. It is complete when its usable pages
follow one another from the first to one that is not full; only complete pulls
count. Repeated requests for a page are settled by the latest usable one, so
pages may land in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import text
from cohortlens.operators import studies
from cohortlens.operators.latest import latest_per_key

PULL = ["dataset_id", "pull_id", "pulled_at"]
CONTENT = ["updated_at", *schemas.STUDY_SOURCE_FIELDS]


def classify_pages(pages: DataFrame) -> DataFrame:
    """Each response with a quarantine ``reason`` (NULL when usable) and the
    parsed ``records`` of a usable one."""
    reason = (F.when(F.col("status_code").eqNullSafe(200), F.when(~text.is_json("body", "["), "invalid_json"))
              .otherwise("http_status"))
    return (pages.withColumn("reason", reason)
            .withColumn("records", F.when(F.col("reason").isNull(), F.from_json("body", schemas.STUDY_PAGE_BODY))).drop("body"))


def quarantine(classified: DataFrame) -> DataFrame:
    """Responses that are no usable page, each once."""
    return classified.filter("reason is not null").select("request_id", "pull_id", "page_offset", "status_code", "reason").distinct()


def counting_pages(classified: DataFrame) -> DataFrame:
    """One small row per pull and offset: the latest usable request and how many records it brought."""
    page = F.struct("request_id", "page_limit", F.size("records").alias("n_records"))
    return (classified.filter("reason is null").groupBy(*PULL, "page_offset").agg(F.max(page).alias("page"))
            .select(*PULL, "page_offset", "page.*"))


def pull_ends(pages: DataFrame) -> DataFrame:
    """Per pull, the offset ``last`` of its first page that isn't full, how many ``pages``
    lead there, and whether it is ``complete``: none is missing on the way."""
    steps = pages.filter("page_offset % page_limit = 0")
    last = steps.groupBy(*PULL).agg(F.min(F.when(F.col("n_records") < F.col("page_limit"), F.col("page_offset"))).alias("last"))
    counted = steps.join(last, PULL).groupBy(*PULL, "last").agg(
        F.count_if(F.col("page_offset") <= F.col("last")).alias("pages"), F.max("page_limit").alias("page_limit"))
    complete = F.coalesce(F.col("pages") == F.expr("last div page_limit + 1"), F.lit(False))
    return counted.withColumn("complete", complete).drop("page_limit")


def incomplete_pulls(classified: DataFrame, ends: DataFrame) -> DataFrame:
    """Pulls that miss a page, also those without any usable one."""
    complete = ends.filter("complete").select("pull_id")
    return classified.select(*PULL).distinct().join(complete, "pull_id", "left_anti").select(*PULL)


def pull_records(classified: DataFrame, pages: DataFrame, ends: DataFrame) -> DataFrame:
    """The records of complete pulls, one row per pull and record. Columns: the
    pull's, ``record_id``, ``updated_at`` and the source fields."""
    chosen = (pages.join(ends.filter("complete").select("pull_id", "last"), "pull_id")
              .filter(F.col("page_offset") <= F.col("last")).select("request_id"))
    listed = (classified.filter("reason is null").join(chosen, "request_id", "left_semi")
              .select(*PULL, "request_id", F.explode("records").alias("record")))
    rows = listed.select(*PULL, "request_id", F.col("record")[":id"].alias("record_id"),
                         F.col("record")[":updated_at"].try_cast("timestamp").alias("updated_at"),
                         *[F.col("record")[name].alias(name) for name in schemas.STUDY_SOURCE_FIELDS])
    return latest_per_key(rows.filter("record_id is not null"), [*PULL, "record_id"], "request_id").drop("request_id")


def number_pulls(ends: DataFrame) -> DataFrame:
    """Complete pulls with their place ``pull`` among those of their dataset, from 1.
    The table has one row per pull, a few thousand in ten years."""
    order = Window.partitionBy("dataset_id").orderBy("pulled_at", "pull_id")
    return ends.filter("complete").select(*PULL, F.row_number().over(order).alias("pull"))


def periods(stretches: DataFrame) -> DataFrame:
    """Join stretches of pulls that list a record with the same content.

    Each row says that ``record_id`` was listed with this content in the pulls
    ``first`` to ``last``; a single listing is a stretch of one pull. Stretches that
    follow one another without a gap become one. ``opened_by`` tells whether the
    pull before a stretch listed the record too (changed), only an earlier one did
    (returned) or none (added). Applying this to its own result and further pulls
    gives the same as to all pulls at once.
    """
    record = Window.partitionBy("dataset_id", "record_id").orderBy("first", "last")
    content = F.struct(*CONTENT)
    before = stretches.withColumns({"end": F.max("last").over(record.rowsBetween(Window.unboundedPreceding, -1)),
                                    "same": F.lag(content).over(record).eqNullSafe(content)})
    joins = F.coalesce(F.col("same") & (F.col("first") <= F.col("end") + 1), F.lit(False))
    opened = (F.when(F.col("end").isNull(), "added").when(F.col("end") + 1 < F.col("first"), "returned").otherwise("changed"))
    numbered = before.withColumns({"opened_by": opened, "period": F.sum((~joins).cast("int")).over(record)})
    joined = numbered.groupBy("dataset_id", "record_id", "period").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.min_by(F.struct("opened_by", *CONTENT), "first").alias("row"))
    return joined.select("dataset_id", "record_id", "first", "last", "row.*")


def history(periods: DataFrame, pulls: DataFrame) -> DataFrame:
    """Periods with the times of their first pull and of the one after their last."""
    start = pulls.select("dataset_id", F.col("pull").alias("first"), F.col("pulled_at").alias("valid_from"))
    end = pulls.select("dataset_id", (F.col("pull") - 1).alias("last"), F.col("pulled_at").alias("valid_to"))
    return (periods.join(start, ["dataset_id", "first"]).join(end, ["dataset_id", "last"], "left")
            .select("dataset_id", "record_id", "valid_from", "valid_to", "opened_by", *CONTENT))


def fill_by_pull(typed: DataFrame, means: DataFrame) -> DataFrame:
    """Cleaned studies of many pulls with gaps filled by the means of their own pull."""
    return typed.join(means.withColumnsRenamed({c: f"{c}_fill" for c in studies.MEAN_FILLS}), "pull_id").select(
        *[F.coalesce(c, f"{c}_fill").alias(c) if c in studies.MEAN_FILLS else F.col(c) for c in typed.columns])


def _changes(typed: DataFrame, pulls: DataFrame) -> DataFrame:
    """Per dataset and pull, records added, removed and changed since the pull before."""
    record = Window.partitionBy("dataset_id", "record_id").orderBy("pull")
    row = F.struct(*[c for c in schemas.CLEAN_STUDIES.fieldNames() if c != "record_id"])
    rows = typed.join(pulls.select("pull_id", "pull"), "pull_id").select("dataset_id", "record_id", "pull", row.alias("row"))
    known = F.coalesce(F.lag("pull").over(record) == F.col("pull") - 1, F.lit(False))
    stays = F.coalesce(F.lead("pull").over(record) == F.col("pull") + 1, F.lit(False))
    same = F.lag("row").over(record).eqNullSafe(F.col("row"))
    event: Column = F.when(~known, "added").when(~same, "changed")
    events = rows.select("dataset_id", "pull", event.alias("event"), stays.alias("stays"))
    both = (events.select("dataset_id", "pull", "event").filter("event is not null")
            .union(events.filter("not stays").select("dataset_id", F.col("pull") + 1, F.lit("removed"))))
    return both.groupBy("dataset_id", "pull").agg(*[F.count_if(F.col("event") == x).alias(x) for x in ("added", "removed", "changed")])


def refresh_report(listed: DataFrame, typed: DataFrame, means: DataFrame, pulls: DataFrame) -> DataFrame:
    """One row per complete pull: how many records it lists and exports, the means
    that fill its gaps, and what changed since the dataset's complete pull before it."""
    exported = typed.groupBy("pull_id").agg(F.count("*").alias("exported"))
    first = F.col("pull") == 1
    since = [F.when(~first, F.coalesce(x, F.lit(0))).alias(x) for x in ("added", "removed", "changed")]
    return (pulls.join(listed, "pull_id", "left").join(exported, "pull_id", "left").join(means, "pull_id", "left")
            .join(_changes(typed, pulls), ["dataset_id", "pull"], "left")
            .select(*PULL, *[F.coalesce(x, F.lit(0)).alias(x) for x in ("listed", "exported")],
                    F.col("youngest_age").alias("youngest_age_fill"), F.col("oldest_age").alias("oldest_age_fill"),
                    F.col("sex_ratio").alias("sex_ratio_fill"), *since))
