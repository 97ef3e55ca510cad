"""Jobs over raw study pages against a plain version that walks the pulls one by one."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlens import schemas
from cohortlens.functions import text
from cohortlens.operators import studies
from cohortlens.plans import study_pages
from cohortlens.session import output_path
from cohortlens.sources.versioned_table import VersionedTable

FIELDS = schemas.STUDY_SOURCE_FIELDS


def _records(body):
    try:
        parsed = json.loads(body)
    except ValueError:
        return None
    return parsed if isinstance(parsed, list) else None


def _plain_pulls(pages):
    """Complete pulls in order, each as (dataset, pull, time, {record: (updated_at, *fields)})."""
    pulls: dict = {}
    for page in sorted(pages, key=lambda r: r.request_id):
        records = _records(page.body) if page.status_code == 200 and page.body else None
        own = pulls.setdefault((page.dataset_id, page.pulled_at, page.pull_id), {})
        if records is not None:
            own[page.page_offset] = records, page.page_limit
    for (dataset, at, pull), own in sorted(pulls.items()):
        offset, listed = 0, {}
        while offset in own:
            records, limit = own[offset]
            for record in records:
                when = dt.datetime.strptime(record[":updated_at"], "%Y-%m-%dT%H:%M:%S.%fZ")
                listed[record[":id"]] = when, *[record.get(name) for name in FIELDS]
            offset += limit
            if len(records) < limit:
                yield dataset, pull, at, listed
                break


def _plain_history(pulls):
    rows, datasets = [], {}
    for dataset, _, at, listed in pulls:
        datasets.setdefault(dataset, []).append((at, listed))
    for dataset, own in datasets.items():
        for record in {x for _, listed in own for x in listed}:
            seen, start = False, None
            for i, (at, listed) in enumerate(own):
                before = own[i - 1][1].get(record) if i else None
                now = listed.get(record)
                if start and now != before:
                    rows.append((dataset, record, start[0], at, *start[1:]))
                    start = None
                if now and now != before:
                    start = at, "changed" if before else "returned" if seen else "added", *now
                seen = seen or now is not None
            if start:
                rows.append((dataset, record, start[0], None, *start[1:]))
    return Counter(rows)


def _folders(root):
    odd = os.path.join(root, "odd")
    return [os.path.join(root, "sf0.001"), *([odd] if os.path.isdir(odd) else [])]


def test_ingest_and_history(spark, data_root):
    for folder in _folders(data_root):
        pages = spark.read.parquet(f"{folder}/study_pages.parquet").collect()
        pulls = list(_plain_pulls(pages))
        assert pulls
        expected = Counter((dataset, pull, at, record, *row) for dataset, pull, at, listed in pulls for record, row in listed.items())
        first = study_pages.ingest_study_pages(spark, folder)
        again = study_pages.ingest_study_pages(spark, folder)
        assert Counter(map(tuple, first.collect())) == Counter(map(tuple, again.collect())) == expected
        at = lambda name, folder=folder: output_path(spark, folder, name)
        assert spark.read.parquet(at("study_pulls")).count() == expected.total()
        bad = {r.request_id for r in pages if r.status_code != 200 or _records(r.body or "") is None}
        assert {r.request_id for r in spark.read.parquet(at("study_page_quarantine")).collect()} == bad
        missing = {r.pull_id for r in pages} - {pull for _, pull, _, _ in pulls}
        assert {r.pull_id for r in spark.read.parquet(at("incomplete_study_pulls")).collect()} == missing
        for _ in range(2):
            assert Counter(map(tuple, study_pages.study_list_history(spark, folder).collect())) == _plain_history(pulls)


def _write_pages(spark, path, pulls, seed=1):
    """Made-up pulls {pull: {record: sample size}} as pages of three records, in random order."""
    rows, rng = [], random.Random(seed)
    for pull, listed in pulls.items():
        records = [{":id": i, ":updated_at": "2026-09-01T00:00:00.000Z", "sample_size": n, "number_of_cases": "1"} for i, n in listed.items()]
        for offset in range(0, len(records) + 1, 3):
            rows.append((pull * 100 + offset, "d", pull, dt.datetime(2026, 9, pull), dt.datetime(2026, 9, pull), offset, 3, 200,
                         json.dumps(records[offset:offset + 3])))
    rows.append((9999, "d", 9, dt.datetime(2026, 9, 9), dt.datetime(2026, 9, 9), 3, 3, 200, "[]"))  # its first page is missing
    rng.shuffle(rows)
    spark.createDataFrame(rows, schemas.STUDY_PAGES).write.mode("overwrite").parquet(f"{path}/study_pages.parquet")


def test_pulls_are_added_as_they_come(spark, tmp_path):
    days = {1: {"a": "10", "b": "20", "c": "30", "d": "5"}, 2: {"a": "10", "c": "31", "d": "5"}, 4: {"a": "10", "b": "20", "c": "31"},
            5: {"b": "20", "c": "31", "e": "1"}, 3: {"a": "11", "b": "20", "c": "31"}}  # the third day lands last
    shown = {}
    table = VersionedTable(spark, output_path(spark, str(tmp_path), "study_history"))
    for version, day in enumerate(days, 1):
        shown[day] = days[day]
        _write_pages(spark, tmp_path, shown, seed=day)
        found = Counter(map(tuple, study_pages.study_list_history(spark, str(tmp_path)).collect()))
        assert found == _plain_history(list(_plain_pulls(spark.read.parquet(f"{tmp_path}/study_pages.parquet").collect())))
        study_pages.study_list_history(spark, str(tmp_path))
        assert table.latest().version == version


def test_exports_of_each_pull(spark, data_root):
    for folder in _folders(data_root):
        pulls = list(_plain_pulls(spark.read.parquet(f"{folder}/study_pages.parquet").collect()))
        for _ in range(2):
            found = {r.pull_id: r for r in study_pages.refresh_study_exports(spark, folder).collect()}
        assert set(found) == {pull for _, pull, _, _ in pulls}
        before = None
        for _, pull, _, listed in pulls:
            records = spark.createDataFrame([(i, *row) for i, row in listed.items()], schemas.STUDY_RECORDS)
            typed = {r.record_id: r for r in studies.typed(records).collect()}
            cleaned, row = studies.clean(records).collect(), found[pull]
            changes = (None,) * 3 if before is None else (
                len(typed.keys() - before.keys()), len(before.keys() - typed.keys()),
                sum(typed[i] != before[i] for i in typed.keys() & before.keys()))
            assert (row.listed, row.exported, row.added, row.removed, row.changed) == (len(listed), len(cleaned), *changes)
            export = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(
                f"{output_path(spark, folder, 'study_exports')}/pull_id={pull}")
            ratios = {r["Record ID"]: float(r["Male:Female Sex Ratio"]) for r in export.collect()}
            assert ratios == pytest.approx({r.record_id: r.sex_ratio for r in cleaned})
            before = typed


def test_json_is_checked_to_its_end(spark):
    good = ['{"a":1}', ' \n{"a":[1,{"b":"]}"}]}\t', "{}", '{"a":1,"a":2}']
    bad = ['{"a":1} junk }', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1},0] x', '{"a":', "[1]", "", "null", None, "{'a':1}", '{"a":NaN}']
    rows = spark.createDataFrame([(x,) for x in good + bad], "body string")
    found = rows.select("body", text.is_json("body", "{").alias("ok")).collect()
    assert [r.body for r in found if r.ok] == good and all(r.ok is not None for r in found)
    assert rows.filter(text.is_json(F.lit("[{}]"), "[")).count() == len(good + bad)
