"""A Parquet table updated by committed versions, for upsert jobs that must be
safe to replay and to resume.

Layout under the table folder::

    data/v=000001/...      rows written by commit 1
    _commits/000001/       one JSON row: version, folders, batch ids

``commit`` replaces the whole table.  ``upsert`` only appends the changed rows as
they come, as a folder of their own, and a reader folds all folders by key in one
shuffle, however many there are.  Folders are merged only to keep their number
small: once there are more than ``MAX_FOLDERS``, the newest one absorbs those before
it while they hold at most twice its rows.  So a table of n rows has at most about
``MAX_FOLDERS`` + log2(n) folders, and most batches are merged without rewriting any.

A commit is visible only once its commit record is complete (Spark's writer
publishes the record's folder atomically at the end of the write).  A job
stopped before that leaves an unreferenced snapshot that the next attempt
overwrites, so readers always see the last committed version.  The folder is
expected to sit under the shared checkpoint folder of the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cohortlens.operators import upsert

_COMMIT_SCHEMA = ("version long, snapshot string, batches array<string>, sizes map<string,bigint>, "
                  "folders array<struct<path:string,rows:bigint>>, key string, order_col string")


# Folders of upserted rows that a table may have before the newest are merged.
MAX_FOLDERS = 8


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> list:
        try:
            df = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits/*")
            return sorted(df.collect(), key=lambda r: r.version)
        except AnalysisException:
            return []

    def latest(self):
        """The newest commit record, or None for an empty table."""
        commits = self._commits()
        return commits[-1] if commits else None

    def committed_batches(self) -> set[str]:
        """Every batch id applied by any commit."""
        return {b for c in self._commits() for b in (c.batches or [])}

    def latest_batches(self) -> set[str]:
        """The batch ids that the newest commit names."""
        last = self.latest()
        return set(last.batches or []) if last else set()

    def committed_sizes(self) -> dict[str, int]:
        """The rows that each batch had when it was last applied."""
        return {b: n for c in self._commits() for b, n in (c.sizes or {}).items()}

    def read(self, columns: list[str] | None = None) -> DataFrame | None:
        """The table as last committed, or None for an empty table.  ``columns``
        limits what is read and shuffled; the key and order column are kept."""
        last = self.latest()
        if last is None:
            return None
        rows = self.spark.read.parquet(*([f.path for f in last.folders] if last.folders else [last.snapshot]))
        if columns is not None:
            rows = rows.select(*dict.fromkeys([c for c in (last.key, last.order_col) if c] + columns))
        return upsert.fold(rows, last.key, last.order_col) if last.folders else rows

    def commit(self, snapshot: DataFrame, batches: list[str], sizes: dict[str, int] | None = None) -> int:
        """Write ``snapshot`` as the next version and record the batches it
        applied.  Returns the new version number."""
        version, path = self._next(self.latest())
        snapshot.write.mode("overwrite").parquet(path)
        return self._record(version, path, batches, sizes)

    def upsert(self, batch: DataFrame, key: str, order_col: str, batches: list[str],
               sizes: dict[str, int] | None = None) -> int:
        """Merge raw rows into the table by ``key``, the greatest ``order_col``
        winning, and record the batches applied.  Returns the new version number."""
        last = self.latest()
        version, path = self._next(last)
        upsert.with_seen(batch, order_col).write.mode("overwrite").parquet(path)
        older = list(last.folders or [(last.snapshot, self.spark.read.parquet(last.snapshot).count())]) if last else []
        rows = self.spark.read.parquet(path).count()
        merged = [path]
        crowded = len(older) >= MAX_FOLDERS
        while crowded and older and older[-1][1] <= 2 * rows:
            absorbed, held = older.pop()
            merged.append(absorbed)
            rows += held
        if len(merged) > 1:
            path = f"{path}-merged"
            upsert.fold(self.spark.read.parquet(*merged), key, order_col).write.mode("overwrite").parquet(path)
            rows = self.spark.read.parquet(path).count()
        return self._record(version, path, batches, sizes, [*older, (path, rows)], key, order_col)

    def _next(self, last) -> tuple[int, str]:
        version = (last.version if last else 0) + 1
        return version, f"{self.root}/data/v={version:06d}"

    def _record(self, version: int, path: str, batches: list[str], sizes: dict[str, int] | None, *upserted) -> int:
        folders, key, order_col = upserted or (None, None, None)
        record = self.spark.createDataFrame(
            [(version, path, sorted(batches), sizes or {}, folders, key, order_col)], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("overwrite").json(f"{self.root}/_commits/{version:06d}")
        return version


def batch_sizes(rows: DataFrame, column: str = "batch_id") -> dict[str, int]:
    """Rows per batch id (one entry per day or hour, not data)."""
    return {r[0]: r[1] for r in rows.groupBy(F.col(column).cast("string")).count().collect()}


def pending_batches(table: VersionedTable, sizes: dict[str, int]) -> list[str]:
    """Batches that were never committed, or have other rows now than when
    they were: more rows may land in an hour that was merged before its end."""
    done = table.committed_sizes()
    return sorted(b for b, n in sizes.items() if done.get(b) != n)
