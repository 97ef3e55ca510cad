"""Keep the newest version of every key.

Both the study pull log and the run-history export deliver many versions of
one entity; reports read only the newest.  The reduction is a grouped
``max_by`` over a struct of the row, so each map task collapses its own
versions before the shuffle (partial aggregation), and the shuffle carries at
most one row per key and task.  Rows that tie on the order column are exact
copies by the tables' promise, so any of them may win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str] | str, order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``; columns and
    column order unchanged."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys]
    picked = (df.groupBy(*keys)
                .agg(F.max_by(F.struct(*rest), F.col(order_col)).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)
