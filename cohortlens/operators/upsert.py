"""Idempotent upsert of versioned rows into a table keyed by one column.

The merged table keeps, per key, the row with the greatest order value and
the set of order values seen so far.  Merging is commutative and idempotent
(newest-wins plus set union), so batches may arrive in any order and any
batch may be applied twice without changing the result.  Rows are folded per
key with a partially aggregated ``max_by``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEEN = "_seen"


def with_seen(rows: DataFrame, order_col: str) -> DataFrame:
    """Raw rows, each with its own order value as the values seen (``_seen``)."""
    return rows.withColumn(SEEN, F.array_compact(F.array(order_col)))


def fold(state: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key: the newest row's columns plus the set of order values
    seen, if the rows have them.  The rows may be raw or folded before."""
    rest = [c for c in state.columns if c not in (key, SEEN)]
    seen = [F.array_distinct(F.flatten(F.collect_list(SEEN))).alias(SEEN)] if SEEN in state.columns else []
    agg = state.groupBy(key).agg(F.max_by(F.struct(*rest), F.col(order_col)).alias("_row"), *seen)
    return agg.select(key, *[F.col(f"_row.{c}").alias(c) for c in rest], *[SEEN for _ in seen])
