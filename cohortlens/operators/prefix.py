"""Running sums, maxima and leads per key that do not put a busy key in one task.

A window partitioned by key alone sends all of a key's rows to one task, so
a key holding a large share of the data serialises that share.  Here the
rows are cut into chunks of their ordering value (for instance one day of
start times): each chunk's running sums are a window partitioned by
(key, chunk), and each chunk's offset is the sum of the totals of the key's
earlier chunks, from a partially aggregated ``groupBy`` and a window over
one row per (key, chunk).  The result equals the single ordered pass.
Running maxima combine the same way; a ``lead`` of ``n`` places looks past the
end of its chunk in a second window, over the first and last ``n`` rows of the
key's chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
# stands in for a NULL chunk; NULL ordering values sort first, and so does it
NULL_CHUNK = -(2 ** 63)


def _with_chunk(df: DataFrame, chunk: Column) -> DataFrame:
    return df.withColumn(CHUNK, F.coalesce(chunk.cast("bigint"), F.lit(NULL_CHUNK)))


def running_sums(df: DataFrame, keys: list[str], order: list, sums: dict[str, Column],
                 chunk: Column, frame: str = "rows") -> DataFrame:
    """``df`` with one column per entry of ``sums``: the sum of that
    expression over the key's rows up to and including the current one in
    ``order``.  ``chunk`` must not decrease along ``order`` within a key
    (a coarsened first ordering column).  Keys and summed expressions must
    not be NULL.  ``frame="range"`` counts rows tied on the (single) ordering
    column together, as a range frame does."""
    bound = (Window.unboundedPreceding, Window.currentRow)
    inner = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    inner = inner.rangeBetween(*bound) if frame == "range" else inner.rowsBetween(*bound)
    local = _with_chunk(df, chunk).select(
        "*", *[F.sum(expr).over(inner).alias(name) for name, expr in sums.items()])
    # per-chunk totals from the windowed rows, which are already partitioned
    # by (key, chunk): no second pass over the input and no extra shuffle
    totals = local.groupBy(*keys, CHUNK).agg(*[F.sum(expr).alias(name) for name, expr in sums.items()])
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*_chunk_keys(keys),
                            *[F.coalesce(F.sum(name).over(earlier), F.lit(0))
                              .alias(f"_before_{name}") for name in sums])
    joined = _join_on_chunk(local, offsets, keys)
    return joined.select(*df.columns, *[(F.col(name) + F.col(f"_before_{name}")).alias(name)
                                        for name in sums])


def _join_on_chunk(local: DataFrame, per_chunk: DataFrame, keys: list[str]) -> DataFrame:
    """Rows joined to their (key, chunk) row of ``per_chunk``, whose key
    columns are named ``_key_<column>``.  A plain equi-join on the columns
    the rows are already partitioned by, so only the small per-chunk side
    moves."""
    on = [local[k] == per_chunk[f"_key_{k}"] for k in [*keys, CHUNK]]
    return local.join(per_chunk, on)


def _chunk_keys(keys: list[str]) -> list[Column]:
    return [F.col(k).alias(f"_key_{k}") for k in [*keys, CHUNK]]


def running_max_before(df: DataFrame, keys: list[str], order: list, value: Column, name: str,
                       chunk: Column) -> DataFrame:
    """``df`` with ``name``: the largest ``value`` among the key's rows
    strictly before the current one in ``order`` (NULL for the first)."""
    chunked = _with_chunk(df, chunk).withColumn("_value", value)
    inner = (Window.partitionBy(*keys, CHUNK).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1))
    local = chunked.withColumn("_local", F.max("_value").over(inner))
    totals = local.groupBy(*keys, CHUNK).agg(F.max("_value").alias("_most"))
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*_chunk_keys(keys), F.max("_most").over(earlier).alias("_before"))
    joined = _join_on_chunk(local, offsets, keys)
    return joined.select(*df.columns, F.greatest("_local", "_before").alias(name))


def lead_across(df: DataFrame, keys: list[str], order: list, value: Column, n: int, name: str,
                chunk: Column, keep: bool = False) -> DataFrame:
    """``df`` with ``name``: ``value`` at the row ``n`` places later in the
    key's ``order`` (NULL past the key's last row).  ``order`` must be
    unique within a key; NULL is a key like any other.  The partner of one of a
    chunk's last ``n`` rows is among the first ``n`` rows of a later chunk, so
    these rows are ordered once more per key, without those between them.
    ``keep`` stores the rows in the checkpoint folder after the pass per chunk,
    so that they are computed, shuffled and sorted only once."""
    inner = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    local = _with_chunk(df, chunk).select(
        *df.columns, F.lead(value, n).over(inner).alias(name), (F.row_number().over(inner) <= n).alias("_first"),
        F.lead(F.lit(True), n).over(inner).isNull().alias("_last"))
    local = local.checkpoint() if keep else local
    whole_key = Window.partitionBy(*keys).orderBy(CHUNK, *order)
    ends = (_with_chunk(local.filter("_first or _last"), chunk)
            .withColumn(name, F.lead(value, n).over(whole_key)).filter("_last")
            # spread a key over its chunks again: later steps may make many rows of each
            .repartition(*keys, CHUNK))
    return local.filter("not _last").select(*df.columns, name).union(ends.select(*df.columns, name))


def lag_across(df: DataFrame, keys: list[str], order: list[str], value: Column, n: int, name: str,
               chunk: Column) -> DataFrame:
    """``df`` with ``name``: ``value`` at the row ``n`` places earlier in the
    key's ascending ``order`` (NULL before the key's first row): the
    chunked lead over the reversed order.  ``order`` must be unique within
    a key and its first column must not be NULL."""
    return lead_across(df, keys, [F.col(c).desc() for c in order], value, n, name, -chunk)
