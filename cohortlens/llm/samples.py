"""Bounded training samples."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_STRETCHES = 10


def _from_across(text: str, characters: int) -> Column:
    """The text itself, or of a longer one as many characters as given, in equal stretches from its start to its end."""
    size = characters // _STRETCHES
    step = f"(char_length(text) - {size}) / {_STRETCHES - 1}"
    parts = [F.expr(f"substring(text, cast({i} * {step} as int) + 1, {size})") for i in range(_STRETCHES)]
    return F.when(F.char_length(text) > characters, F.concat_ws(" ", *parts)).otherwise(F.col(text))


def sample_texts(documents: DataFrame, chosen: DataFrame, *, id_column: str, text: str, label: str, rows: int,
                 characters: int = 10_000) -> pa.Table:
    """The ``text`` and ``label`` of at most ``rows`` documents, fit for the driver.

    ``chosen`` holds (id, label) rows to sample from. Those with the smallest
    hash of the id are taken, so the sample is the same in every run; null texts
    are then left out of it. Of a text with more than ``characters``, stretches from
    its whole length are taken.
    """
    chosen = chosen.filter(F.col(id_column).isNotNull() & F.col(label).isNotNull())
    ids = (chosen.select(F.col(id_column).alias("id"), F.col(label).alias("label"))
           .orderBy(F.xxhash64("id"), "id").limit(rows))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    return (texts.join(F.broadcast(ids), "id").filter("text is not null").orderBy(F.xxhash64("id"), "id")
            .select(_from_across("text", characters).alias("text"), "label").toArrow())
