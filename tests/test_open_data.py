"""What the paged reader asks the open-data service for."""

from __future__ import annotations

import json

import pytest

from cohortlens.sources import open_data


def _reader(monkeypatch, rows, columns=None, **options):
    """A reader whose service is a made-up list of rows, and the requests it got."""
    asked = []

    def fetch(url, *_):
        asked.append(url)
        if "count(" in url:
            return [{"count": str(rows)}]
        limit, offset = (int(url.split(f"${name}=")[1].split("&")[0]) for name in ("limit", "offset"))
        return [{":id": f"row-{i}", "country": "Peru"} for i in range(offset, min(rows, offset + limit))]

    monkeypatch.setattr(open_data, "_fetch", fetch)
    schema = open_data.study_text_schema()
    if columns:
        schema = open_data.T.StructType([f for f in schema if f.name in columns])
    return open_data.OpenDataReader({"url": "http://data", "page_size": "10", **options}, schema), asked


def test_requests_name_columns_condition_and_limit(monkeypatch):
    reader, asked = _reader(monkeypatch, 100, ["record_id", "country"], where="country = 'Peru'", limit="25")
    rows = [row for page in reader.partitions() for row in reader.read(page)]
    assert rows == [(f"row-{i}", "Peru") for i in range(25)]
    condition = "&$where=country%20%3D%20%27Peru%27"
    assert asked == [f"http://data?$select=count(*){condition}"] + [
        f"http://data?$select=:id,country{condition}&$order=:id&$limit={n}&$offset={at}" for n, at in ((10, 0), (10, 10), (5, 20))]


@pytest.mark.parametrize("rows", [0, 1, 10, 21])
def test_whole_dataset_by_default(monkeypatch, rows):
    reader, asked = _reader(monkeypatch, rows)
    assert len([row for page in reader.partitions() for row in reader.read(page)]) == rows
    assert all("$select=:id,:updated_at,*&$order=:id&$limit=10&" in url for url in asked[1:])


def test_limit_and_columns_through_spark(spark, tmp_path):
    for at in (0, 2):
        (tmp_path / f"page-{at}.json").write_text(json.dumps([{":id": f"row-{at + i}", "country": "Peru"} for i in range(2)]))
    (tmp_path / "count.json").write_text('[{"count": "4"}]')
    (tmp_path / "none.json").write_text('[{"count": "0"}]')
    read = lambda count, **options: open_data.read_open_data(
        spark, f"file://{tmp_path}", page_size=2, page_url="{url}/page-{offset}.json", count_url="{url}/" + count, **options)
    assert [tuple(r) for r in read("count.json", columns=["country", "record_id"], limit=3).collect()] == [
        ("Peru", "row-0"), ("Peru", "row-1"), ("Peru", "row-2")]
    assert read("none.json").count() == 0
