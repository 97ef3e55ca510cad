"""Paged read of a dataset served by an open-data REST service.

The service answers a count request and pages of JSON records addressed by
``$limit`` / ``$offset`` in a stable ``:id`` order.  The driver asks for the
row count only (one number); every page is one Spark input partition,
fetched by the executor that reads it, so a large dataset is pulled in
parallel and a lost executor's pages are simply fetched again.  Failed
requests (429 and 5xx) are retried with backoff inside the task before the
task itself fails and Spark retries it.

Each record becomes one row of text fields: scalars as their text, nested
objects (locations, links) as compact JSON, missing keys as NULL.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from cohortlens.schemas import STUDY_SOURCE_FIELDS

FORMAT_NAME = "opendata"

# Request layout of the service: records in row-id order, the row id and
# version time selected alongside the fields, and a count query.
PAGE_URL = "{url}?$select={select}{where}&$order=:id&$limit={limit}&$offset={offset}"
COUNT_URL = "{url}?$select=count(*){where}"

# System fields the service adds to each record, and the columns they land in.
SYSTEM_FIELDS = {":id": "record_id", ":updated_at": "updated_at"}

RETRY_STATUSES = {429, 500, 502, 503, 504}


@dataclass(frozen=True)
class Page(InputPartition):
    offset: int
    limit: int


def _fetch(url: str, token: str | None, attempts: int, timeout_s: float):
    """JSON body of one GET, retrying throttled and failed requests."""
    headers = {"Accept": "application/json"}
    if token:
        headers["X-App-Token"] = token
    delay = 1.0
    for attempt in range(attempts):
        try:
            with urllib.request.urlopen(urllib.request.Request(url, headers=headers),
                                        timeout=timeout_s) as resp:
                return json.loads(resp.read().decode("utf-8"))
        except urllib.error.HTTPError as err:
            if err.code not in RETRY_STATUSES or attempt == attempts - 1:
                raise
        except urllib.error.URLError:
            if attempt == attempts - 1:
                raise
        time.sleep(delay)
        delay *= 2
    raise RuntimeError(f"no response from {url}")


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return str(value)
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False, sort_keys=True)


class OpenDataReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.url = options["url"]
        self.page_size = int(options.get("page_size", "1000"))
        self.page_url = options.get("page_url", PAGE_URL)
        self.count_url = options.get("count_url", COUNT_URL)
        self.token = options.get("app_token")
        self.attempts = int(options.get("attempts", "5"))
        self.timeout_s = float(options.get("timeout_s", "60"))
        self.limit = int(options["limit"]) if "limit" in options else None
        self.columns = [f.name for f in schema.fields]
        self.where = options.get("where")

    def _format(self, template: str, **kw) -> str:
        names = {column: field for field, column in SYSTEM_FIELDS.items()}
        everything = self.columns == study_text_schema().names
        fields = [*names.values(), "*"] if everything else [names.get(c, c) for c in self.columns]
        where = "&$where=" + quote(self.where) if self.where else ""
        return template.format(url=self.url, select=",".join(fields), where=where, **kw)

    def partitions(self):
        body = _fetch(self._format(self.count_url), self.token, self.attempts, self.timeout_s)
        total = int(next(iter(body[0].values()))) if body else 0
        if self.limit is None:
            return [Page(offset, self.page_size) for offset in range(0, total, self.page_size)]
        total = min(total, self.limit)
        return [Page(offset, min(self.page_size, total - offset)) for offset in range(0, total, self.page_size)]

    def read(self, partition: Page | None):
        if partition is None:  # a dataset without rows
            return
        url = self._format(self.page_url, limit=partition.limit, offset=partition.offset)
        records = _fetch(url, self.token, self.attempts, self.timeout_s)
        for record in records[:partition.limit]:
            row = {SYSTEM_FIELDS.get(k, k): v for k, v in record.items()}
            yield tuple(_text(row.get(c)) for c in self.columns)


class OpenDataSource(DataSource):
    """``spark.read.format("opendata")``: options ``url`` (dataset
    endpoint), ``page_size``, ``app_token``, ``where`` (a condition in the
    service's query language), ``limit`` (rows in all), and ``page_url`` /
    ``count_url`` templates for services that lay requests out otherwise."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self) -> T.StructType:
        return study_text_schema()

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return OpenDataReader(dict(self.options), schema)


def study_text_schema() -> T.StructType:
    """Row id, version time and the 26 study fields, all as text."""
    names = list(SYSTEM_FIELDS.values()) + STUDY_SOURCE_FIELDS
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def read_open_data(spark: SparkSession, url: str, page_size: int = 1000,
                   schema: T.StructType | None = None, columns: list[str] | None = None,
                   where: str | None = None, limit: int | None = None, **options: str) -> DataFrame:
    """The dataset at ``url`` as a DataFrame of text fields.

    ``columns``, ``where`` and ``limit`` are part of the requests, so the
    service sends nothing else. A limit takes the first rows by row id.
    """
    if columns is not None:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    options |= {k: v for k, v in {"where": where, "limit": limit}.items() if v is not None}
    spark.dataSource.register(OpenDataSource)
    reader = spark.read.format(FORMAT_NAME).option("url", url).option("page_size", str(page_size))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load()
