"""Column profiles: each column's type and NULL count in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per top-level column: ``column_name``, ``data_type`` (Spark's
    simple type string), ``null_count`` and ``row_count``.

    All counts come from a single aggregate with partial aggregation on every
    task; only one row per task crosses the shuffle.  A struct counts as NULL
    only when the struct itself is NULL.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)]
    counts = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_n{i}").cast("bigint").alias("null_count"))
        for i, f in enumerate(fields)
    ])
    return (counts
            .select(F.inline(entries), F.col("_rows").cast("bigint").alias("row_count"))
            .select("column_name", "data_type", "null_count", "row_count"))
