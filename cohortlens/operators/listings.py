"""Operators over the run lists that metric exporters fetch on every scrape.

Each row of the fetch log is one request (a poll) for one job; polls of one
scrape share ``scrape_id`` and ``scraped_at``.  A redelivered poll is an
exact copy and counts once.  A poll is usable when it answered 200 with a
body that is a JSON object; a scrape yields samples only when all of its
polls are usable, because one failed request fails the exporter's whole
response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import runs as R
from cohortlens.functions import text
from cohortlens.operators.prefix import lag_across, lead_across, running_sums
from cohortlens.operators.run_samples import alert_text

EPISODE_GAP_S = 45
HOLD_S = 300
SCRAPE_INTERVAL_S = 30

DURATION_METRIC = "job_run_duration_seconds"
STATE_METRIC = "job_run_state"


def classify_polls(listings: DataFrame) -> DataFrame:
    """Per-row poll fields: ``usable``, a quarantine ``reason`` (NULL when
    usable), the trimmed ``job_id`` and the parsed ``runs`` array.  Row-wise
    only, so it also runs on a stream."""
    status_ok = F.col("status_code") == 200
    valid = text.is_json("body", "{")
    reason = (F.when(~status_ok, F.lit("http_status"))
              .when(~valid, F.lit("invalid_json")))
    # the reason is a column of its own first: what depends on it reads it
    # instead of checking the response again
    return (listings.withColumn("reason", reason)
            .select("poll_id", "scrape_id", "instance", "job_key",
                    text.strip("job_key").alias("job_id"), "scraped_at", "received_at",
                    "status_code", "reason",
                    F.when(F.col("reason").isNull(), F.from_json("body", schemas.RUN_LIST_BODY)["runs"])
                    .alias("runs"),
                    F.col("reason").isNull().alias("usable")))


def parse_polls(listings: DataFrame) -> DataFrame:
    """One row per distinct poll with the fields of ``classify_polls`` and
    ``scrape_usable`` (all polls of its scrape usable).

    Responses are parsed where they are read, so that the shuffle carries only
    the parsed fields that a job uses. Polls are clustered by scrape once; the
    duplicate filter and the scrape-wide check both run on that clustering.
    """
    by_scrape = classify_polls(listings).repartition("scrape_id")
    first_copy = F.row_number().over(Window.partitionBy("scrape_id", "poll_id").orderBy("received_at"))
    polls = by_scrape.withColumn("_copy", first_copy).filter(F.col("_copy") == 1).drop("_copy")
    scrape_ok = F.min(F.col("usable").cast("int")).over(Window.partitionBy("scrape_id")) == 1
    return polls.withColumn("scrape_usable", scrape_ok)


def quarantine(polls: DataFrame) -> DataFrame:
    """Unusable polls: ``poll_id``, ``status_code`` and the reason."""
    return polls.filter(~F.col("usable")).select("poll_id", "scrape_id", "instance", "scraped_at",
                                                 "status_code", "reason")


def listed_runs(polls: DataFrame, scrape_wide: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per run listed in a usable poll (or, with ``scrape_wide``, in
    a poll of a scrape whose polls are all usable), with any ``extra`` columns
    of the poll carried along."""
    keep = F.col("scrape_usable") if scrape_wide else F.col("usable")
    run = F.col("run")
    return (polls.filter(keep)
            .select("poll_id", "scrape_id", "instance", "scraped_at", "job_id", *extra,
                    F.explode("runs").alias("run"))
            .select("poll_id", "scrape_id", "instance", "scraped_at", "job_id", *extra,
                    F.coalesce(run["run_id"], F.lit(0)).alias("run_id"),
                    F.coalesce(run["start_time"], F.lit(0)).alias("start_time"),
                    F.coalesce(run["end_time"], F.lit(0)).alias("end_time"),
                    run["state"]["life_cycle_state"].alias("life_cycle_state"),
                    run["state"]["result_state"].alias("result_state"),
                    run["attempt_number"].alias("attempt_number")))


def ingest_columns(runs: DataFrame) -> DataFrame:
    return runs.select("poll_id", "scrape_id", "instance", "scraped_at", "job_id", "run_id",
                       "start_time", "end_time", "life_cycle_state", "result_state", "attempt_number")


def samples_of(runs: DataFrame, *extra: str) -> DataFrame:
    """Two samples per listed run: duration in seconds and coded state,
    at the scrape time, with any ``extra`` columns carried along."""
    state = R.result_or_unknown("result_state")
    both = F.array(
        F.struct(F.lit(DURATION_METRIC).alias("metric"), F.lit(None).cast("string").alias("state"),
                 R.duration_seconds().alias("value")),
        F.struct(F.lit(STATE_METRIC).alias("metric"), state.alias("state"),
                 R.state_code(state).cast("double").alias("value")))
    return (runs.select(F.col("scraped_at").alias("ts"), "instance", "job_id", "run_id", *extra,
                        F.inline(both))
            .select("ts", "instance", "job_id", "run_id", "metric", "state", "value", *extra))


def metric_samples(polls: DataFrame) -> DataFrame:
    """The exporter's two samples per listed run of every sample-yielding
    scrape: duration in seconds and coded state."""
    return samples_of(listed_runs(polls, scrape_wide=True))


def attach_target_labels(samples: DataFrame, exporters: DataFrame) -> DataFrame:
    """Samples with their exporter's ``job`` and ``app`` target labels.  The
    exporter table has one row per exporter (its size follows the fleet, not
    the samples), so the planner broadcasts it when it is small."""
    targets = exporters.select("instance", F.col("scrape_job").alias("job"), "app")
    return samples.join(targets, "instance", "left").select(
        "ts", "instance", "job_id", "run_id", "metric", "state", "value", "job", "app")


def metric_line(samples: DataFrame) -> DataFrame:
    """Text exposition line of each sample, value with three decimals."""
    labels = F.when(F.col("metric") == STATE_METRIC,
                    F.format_string('job_id="%s",run_id="%d",state="%s"', "job_id", "run_id", "state")) \
        .otherwise(F.format_string('job_id="%s",run_id="%d"', "job_id", "run_id"))
    return samples.select("instance", "ts", F.format_string("%s{%s} %.3f", "metric", labels, "value").alias("line"))


def latest_exposition(samples: DataFrame) -> DataFrame:
    """Lines of each instance's newest sample-yielding scrape."""
    newest = samples.groupBy("instance").agg(F.max("ts").alias("ts"))
    return metric_line(samples.join(newest, ["instance", "ts"], "left_semi")).select("instance", "line")


def configured_jobs(exporters: DataFrame) -> DataFrame:
    """One row per (exporter, position) of its comma-separated job list:
    the raw part, the trimmed job id; empty parts dropped."""
    parts = F.split(F.col("job_ids"), ",")
    kept = F.filter(F.transform(parts, lambda p: F.struct(p.alias("raw_job_id"), text.strip(p).alias("job_id"))),
                    lambda s: s["job_id"] != F.lit(""))
    return (exporters.select("instance", F.posexplode(kept).alias("pos", "part"))
            .select("instance", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("part.raw_job_id").alias("raw_job_id"), F.col("part.job_id").alias("job_id")))


def select_configured_jobs(exporters: DataFrame, job_defs: DataFrame) -> DataFrame:
    known = job_defs.select(F.col("job_id").cast("string").alias("job_id")).distinct() \
        .withColumn("known", F.lit(True))
    return (configured_jobs(exporters).join(known, "job_id", "left")
            .select("instance", "position", "raw_job_id", "job_id",
                    F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def job_health(exporters: DataFrame, polls: DataFrame) -> DataFrame:
    """For each configured job, the runs listed in its newest
    sample-yielding scrape, with duration, coded state and the number of
    failed runs there."""
    jobs = configured_jobs(exporters).select("instance", "job_id").distinct()
    polled = (polls.filter(F.col("scrape_usable"))
              .join(jobs, ["instance", "job_id"], "left_semi"))
    newest = polled.groupBy("instance", "job_id").agg(F.max_by("poll_id", F.struct("scraped_at", "poll_id"))
                                                       .alias("poll_id"))
    chosen = polled.join(newest.select("poll_id"), "poll_id", "left_semi")
    runs = listed_runs(chosen, scrape_wide=True)
    failed = F.count_if(F.col("result_state") == "FAILED").over(Window.partitionBy("poll_id"))
    state = R.result_or_unknown("result_state")
    return runs.select(
        "job_id", "run_id", "scraped_at", state.alias("result_state"),
        R.duration_seconds().alias("duration_seconds"), R.state_code(state).alias("state_code"),
        failed.alias("failed_runs"))


def failing_job_samples(polls: DataFrame) -> DataFrame:
    """Per job and sample-yielding scrape, the number of listed failed runs,
    where above zero."""
    runs = listed_runs(polls, scrape_wide=True)
    return (runs.groupBy("job_id", "scraped_at", "instance")
            .agg(F.count_if(F.col("result_state") == "FAILED").alias("failed_runs"))
            .filter(F.col("failed_runs") > 0)
            .select("job_id", "scraped_at", "instance", "failed_runs"))


def with_failure_flag(polls: DataFrame) -> DataFrame:
    """Add ``lists_failed``: the poll lists at least one FAILED run."""
    runs_failed = F.exists(F.coalesce(F.col("runs"), F.array()),
                           lambda r: r["state"]["result_state"].eqNullSafe(F.lit("FAILED")))
    return polls.withColumn("lists_failed", runs_failed)


def condition_series(polls: DataFrame) -> DataFrame:
    """Per exporter, job and scrape time, whether the alert condition holds:
    the job's poll in a sample-yielding scrape lists a failed run.  Failed
    scrapes of the exporter appear as not holding for each of its jobs, so
    they end an episode even when the job itself was not polled."""
    flagged = polls if "lists_failed" in polls.columns else with_failure_flag(polls)
    per_poll = flagged.select("instance", "job_id", "scraped_at",
                              (F.col("scrape_usable") & F.col("lists_failed")).alias("holds"))
    jobs = polls.select("instance", "job_id").distinct()
    failed_scrapes = (polls.filter(~F.col("scrape_usable"))
                      .select("instance", "scraped_at").distinct())
    markers = failed_scrapes.join(jobs, "instance").withColumn("holds", F.lit(False))
    series = per_poll.unionByName(markers.select("instance", "job_id", "scraped_at", "holds"))
    return series.groupBy("instance", "job_id", "scraped_at").agg(F.bool_and("holds").alias("holds"))


def failure_episodes(polls: DataFrame, gap_s: int = EPISODE_GAP_S) -> DataFrame:
    """Holding scrapes numbered into episodes: maximal series of holding
    scrapes, each at most ``gap_s`` after the one before, broken by any
    scrape where the condition does not hold."""
    # one boolean per (exporter, job, scrape); the chunked passes below read
    # it several times, so keep it in the checkpoint folder instead of
    # parsing the run lists again for each read
    series = condition_series(polls).checkpoint(eager=True)
    keys = ["instance", "job_id"]
    day = F.floor(F.unix_seconds("scraped_at") / F.lit(86_400))
    with_prev = lag_across(series, keys, ["scraped_at"], F.struct("scraped_at", "holds"), 1, "_prev", day)
    prev_ts = F.col("_prev.scraped_at")
    gap = F.unix_micros("scraped_at") - F.unix_micros(prev_ts)
    starts = F.col("holds") & (prev_ts.isNull() | ~F.col("_prev.holds")
                               | (gap > F.lit(gap_s * 1_000_000)))
    marked = with_prev.withColumn("_start", starts.cast("int"))
    numbered = running_sums(marked, keys, ["scraped_at"], {"_episode": F.col("_start")}, day)
    holding = numbered.filter(F.col("holds"))
    first = holding.groupBy(*keys, "_episode").agg(F.min("scraped_at").alias("active_at"))
    return holding.join(first, [*keys, "_episode"]).select(*keys, "scraped_at", "active_at")


def alert_states(episodes: DataFrame, hold_s: int = HOLD_S) -> DataFrame:
    elapsed = F.unix_micros("scraped_at") - F.unix_micros("active_at")
    state = F.when(elapsed < F.lit(hold_s * 1_000_000), F.lit("pending")).otherwise(F.lit("firing"))
    return episodes.select("job_id", F.col("scraped_at").alias("ts"), "active_at", state.alias("alert_state"))


def episode_spans(episodes: DataFrame, hold_s: int = HOLD_S) -> DataFrame:
    """One row per episode: its exporter and job, first and last scrape, and the
    first scrape at least ``hold_s`` after the first one (NULL while there is none)."""
    elapsed = F.unix_micros("scraped_at") - F.unix_micros("active_at")
    firing = elapsed >= F.lit(hold_s * 1_000_000)
    return (episodes.groupBy("instance", "job_id", "active_at")
            .agg(F.min(F.when(firing, F.col("scraped_at"))).alias("fired_at"),
                 F.max("scraped_at").alias("last_seen_at")))


def exporter_alerts(spans: DataFrame) -> DataFrame:
    """One alert per episode that held long enough to fire, with its texts."""
    return (spans.filter(F.col("fired_at").isNotNull())
            .select("instance", "job_id", "active_at", "fired_at", "last_seen_at", *alert_text(F.col("job_id"))))


def sustained_failure_alerts(episodes: DataFrame, hold_s: int = HOLD_S) -> DataFrame:
    """The alerts of all exporters' jobs."""
    return exporter_alerts(episode_spans(episodes, hold_s)).drop("instance")


def job_alert_summary(alerts: DataFrame) -> DataFrame:
    secs = (F.unix_micros("last_seen_at") - F.unix_micros("fired_at")) / F.lit(1_000_000.0)
    return alerts.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.sum(secs).alias("firing_seconds"),
        F.min("fired_at").alias("first_fired_at"),
        F.max("fired_at").alias("last_fired_at"))


def scrape_gaps(listings: DataFrame, interval_s: int = SCRAPE_INTERVAL_S,
                tolerance_s: int = EPISODE_GAP_S) -> DataFrame:
    """Stretches longer than ``tolerance_s`` between consecutive scrapes of
    an exporter, with the number of scrapes missed."""
    scrapes = listings.select("instance", "scrape_id", "scraped_at").distinct() \
        .select("instance", "scraped_at").distinct()
    day = F.floor(F.unix_seconds("scraped_at") / F.lit(86_400))
    nxt = lead_across(scrapes, ["instance"], ["scraped_at"], F.col("scraped_at"), 1, "gap_end", day)
    gap_us = F.unix_micros("gap_end") - F.unix_micros("scraped_at")
    return (nxt.filter(F.col("instance").isNotNull() & F.col("gap_end").isNotNull() & (gap_us > F.lit(tolerance_s * 1_000_000)))
            .select("instance", F.col("scraped_at").alias("gap_start"), "gap_end",
                    (F.round(gap_us / F.lit(interval_s * 1_000_000.0)) - 1).cast("bigint")
                    .alias("missing_scrapes")))


def exporter_error_rates(polls: DataFrame) -> DataFrame:
    """Hourly scrapes, requests and failures per exporter."""
    per_scrape = (polls.groupBy("instance", R.utc_hour_of_ts("scraped_at").alias("hour_start"), "scrape_id")
                  .agg(F.count(F.lit(1)).alias("requests"),
                       F.count_if(~F.col("usable")).alias("failed_requests")))
    agg = per_scrape.groupBy("instance", "hour_start").agg(
        F.count(F.lit(1)).alias("scrapes"),
        F.count_if(F.col("failed_requests") > 0).alias("failed_scrapes"),
        F.sum("requests").alias("requests"),
        F.sum("failed_requests").alias("failed_requests"))
    return agg.select("instance", "hour_start", "scrapes", "failed_scrapes", "requests", "failed_requests",
                      (F.col("failed_scrapes") / F.col("scrapes")).alias("scrape_error_rate"))


def reconcile(polls: DataFrame, current: DataFrame) -> DataFrame:
    """Finished runs an exporter listed that the history lacks or records
    with another result (newest listing per run wins)."""
    listed = listed_runs(polls).filter(F.col("result_state").isNotNull())
    newest = listed.groupBy("run_id").agg(
        F.max_by(F.struct("job_id", "result_state"), F.struct("scraped_at", "poll_id")).alias("l"))
    hist = current.select("run_id", F.col("result_state").alias("history_result"),
                          F.lit(True).alias("_present"))
    j = newest.join(hist, "run_id", "left")
    issue = (F.when(F.col("_present").isNull(), F.lit("missing_in_history"))
             .when(~F.col("l.result_state").eqNullSafe(F.col("history_result")), F.lit("result_mismatch")))
    return (j.select("run_id", F.col("l.job_id").alias("job_id"),
                     F.col("l.result_state").alias("listed_result"), "history_result", issue.alias("issue"))
            .filter(F.col("issue").isNotNull()))


def metric_stretches(samples: DataFrame, gap_s: int = EPISODE_GAP_S) -> DataFrame:
    """One row per stretch in which a run's metric keeps its state and value, with
    its first and last time and how many samples it holds. A gap of more than
    ``gap_s`` seconds starts a new stretch. A series is that of one run, so both
    windows and the aggregate share one shuffle by run and metric."""
    series = ["instance", "job_id", "run_id", "metric"]
    rows = samples.repartition(*series)
    in_time = Window.partitionBy(*series).orderBy("ts")
    held = F.struct("state", "value")
    gap = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(in_time))
    goes_on = F.coalesce((gap <= gap_s * 1_000_000) & F.lag(held).over(in_time).eqNullSafe(held), F.lit(False))
    numbered = rows.withColumn("starts", (~goes_on).cast("int")).withColumn("stretch", F.sum("starts").over(in_time))
    return (numbered.groupBy(*series, "stretch")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.first("state").alias("state"),
                 F.first("value").alias("value"), F.count("*").alias("samples"))
            .select(*series, "first_ts", "last_ts", "state", "value", "samples"))


def alert_coverage(current: DataFrame, polls: DataFrame, alerts: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """For each failed run that ended while its job was watched: when a scrape first
    showed it, the first alert that covers it and the outcome.

    A run is unseen if no scrape showed it, missed if no alert was firing when one
    did, masked if the alert fired before the run was first shown, and otherwise
    announced. Showings and alerts meet by job and hour: an alert is spread over
    the hours it lasts, so neither a busy job nor a long alert meets everything.
    """
    watched = polls.groupBy("job_id").agg(F.min("scraped_at").alias("since"), F.max("scraped_at").alias("until"))
    ended = F.timestamp_millis("end_time")
    failed = (current.filter("result_state = 'FAILED'").select("run_id", F.col("job_id").alias("job"), "end_time",
                                                               F.col("job_id").cast("string").alias("job_id"))
              .join(watched, "job_id").filter((ended >= F.col("since")) & (ended <= F.col("until"))).drop("since", "until"))
    bucket = lambda ts: F.floor(F.unix_seconds(ts) / bucket_s)
    shown = (listed_runs(polls, scrape_wide=True).filter("result_state = 'FAILED'").select("job_id", "run_id", "scraped_at").distinct()
             .join(failed.select("job_id", "run_id"), ["job_id", "run_id"], "left_semi")
             .withColumn("bucket", bucket("scraped_at")).checkpoint())
    firing = alerts.select("job_id", "fired_at", "last_seen_at",
                           F.explode(F.sequence(bucket("fired_at"), bucket("last_seen_at"))).alias("bucket"))
    covered = (shown.join(firing, ["job_id", "bucket"]).filter("scraped_at between fired_at and last_seen_at")
               .groupBy("job_id", "run_id").agg(F.min("fired_at").alias("fired_at")))
    first = shown.groupBy("job_id", "run_id").agg(F.min("scraped_at").alias("first_shown_at"))
    outcome = (F.when(F.col("first_shown_at").isNull(), "unseen").when(F.col("fired_at").isNull(), "missed")
               .when(F.col("fired_at") < F.col("first_shown_at"), "masked").otherwise("announced"))
    return (failed.join(first, ["job_id", "run_id"], "left").join(covered, ["job_id", "run_id"], "left")
            .select("run_id", F.col("job").alias("job_id"), "end_time", "first_shown_at", "fired_at", outcome.alias("outcome")))
