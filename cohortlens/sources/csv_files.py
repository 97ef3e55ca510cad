"""CSV export and read-back with display headers.

The writer keeps text exactly as it is: commas and quotes are quoted with a
doubled quote (RFC 4180), leading and trailing spaces are not trimmed and
UTF-8 text passes through.  NULL is written as an empty field and the empty
string as ``""``, so the two stay distinct on read-back.  The export is a
folder of part files written in parallel by the executors; ``overwrite``
replaces it whole, so a rerun after a stop leaves one complete export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
}


def write_csv(df: DataFrame, path: str, headers: dict[str, str] | None = None) -> str:
    """Overwrite ``path`` with ``df`` as CSV, renaming columns to display
    headers when given.  Returns the path."""
    out = df
    if headers:
        out = df.select(*[F.col(c).alias(headers.get(c, c)) for c in df.columns])
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


# Marker the reader gives a quoted empty field, so that '' and NULL stay
# apart on read-back; it is turned back into '' right after the scan.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export with a declared schema; columns are taken by
    position, so display headers map back to internal names."""
    options = dict(CSV_OPTIONS)
    options["emptyValue"] = _EMPTY_MARK
    options["mode"] = "FAILFAST"
    options["multiLine"] = "true"  # a quoted text may hold line breaks
    options["lineSep"] = "\n"
    df = spark.read.schema(schema).options(**options).csv(path)
    restored = {f.name: F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
                for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(restored) if restored else df
