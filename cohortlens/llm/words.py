"""Words and word sequences of whole Arrow batches as numpy arrays.

A text column is handled as one buffer of UTF-8 bytes, so splitting and
hashing cost a few array passes per batch instead of Python work per word.
Hashes are 64 bits wide and the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
FILTER_BITS = 28

_MIX = np.uint64(0xFF51AFD7ED558CCD)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Words between ASCII white space, and words of ASCII letters, digits and any
# character beyond ASCII (every byte of such a character is 0x80 or above).
BETWEEN_SPACES = ~byte_class((0x20, 0x20), (0x09, 0x0D))
LETTERS_AND_DIGITS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

# Bytes with A-Z turned into a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class Words(NamedTuple):
    """Words of several texts in order. ``first[i]:first[i + 1]`` are those of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * _MIX
    return x ^ (x >> np.uint64(29))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with at most ``max_bytes`` of text,
    so that working arrays stay small; a longer text is a run of its own."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts (null: empty)."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, up to n."""
    if "up" not in _powers or len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[start:end]``."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES.take(data) * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray,
                fold: np.ndarray | None = None) -> Words:
    """The maximal runs of ``word_bytes`` in each text, hashed after ``fold``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes.take(data)
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    met = edges[inside[edges] & inside[edges + 1]]  # a word at the end of a text and one at the start of the next
    starts[met] = ends[met] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    folded = data if fold is None else fold.take(data)
    return Words(span_hashes(folded, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive values; the caller drops those that
    reach over the end of a text."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * _BASE + hashes[i:i + count]
    return mix(total)


def whole_sequences(first: np.ndarray, n: int, count: int) -> np.ndarray:
    """Flags for the ``count`` sequences of n words: true if all in one text."""
    whole = np.zeros(count, dtype=bool)
    texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole[:] = texts[:count] == texts[n - 1:n - 1 + count]
    return whole


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and the length of each list."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def key_slots(keys: np.ndarray) -> np.ndarray:
    """The bit that stands for each 64-bit hash in a key filter."""
    return keys.view(np.uint64) >> np.uint64(64 - FILTER_BITS)


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A table of 2**FILTER_BITS bits (32 MB) with those of all keys set.

    It always has the same size, so it can be broadcast however many keys
    there are. It may also pass keys that are not among them; a caller uses
    it to send fewer rows into a shuffle, never to decide a result.
    """
    slot = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    filled = (keys.select(F.shiftright(slot, 3).cast("int").alias("byte"),
                          F.expr("1").alias("one"), slot.bitwiseAND(F.lit(7)).cast("int").alias("bit"))
              .groupBy("byte").agg(F.bit_or(F.expr("shiftleft(one, bit)")).cast("int").alias("bits")).toArrow())
    table = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    table[filled["byte"].to_numpy()] = filled["bits"].to_numpy()
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Flags for the keys that a key filter may hold."""
    slots = key_slots(keys)
    return (table.take((slots >> np.uint64(3)).astype(np.int64)) >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
