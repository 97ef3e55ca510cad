"""Toxicity scores from averaged subword embeddings and a linear softmax.

A text is the bag of the byte n-grams within and at the edges of its words.
Each n-gram has an embedding; the text's average goes into a softmax over
clean and toxic. Embeddings and softmax are trained together, so a new
misspelling is close to the words with which it shares most n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import words as W
from cohortlens.llm.samples import sample_texts

_SIZES = (4, 5, 6)
_SLOT_BITS = 18
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_GAIN = np.float32(100)  # an average over many n-grams is small; this brings it to the softmax's scale


def _grams(texts: pa.Array) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each n-gram size the slots at all byte positions and flags for those
    that hold an n-gram; and the offsets of the texts, with a space between texts."""
    data, offsets = W.utf8(texts)
    inside = W.LETTERS_AND_DIGITS.take(data)
    spaced = np.full(len(data) + len(texts) + 1 + max(_SIZES), 0x20, np.uint8)
    at = np.arange(len(data)) + np.repeat(np.arange(1, len(texts) + 1), np.diff(offsets))
    spaced[at] = np.where(inside, W.LOWER.take(data), 0x20)
    offsets = offsets + np.arange(len(offsets))
    letters = spaced != 0x20
    count = int(offsets[-1])
    packed, found = spaced[:count].astype(np.uint64), []
    within = np.ones(count, dtype=bool)
    for i in range(1, max(_SIZES)):
        packed |= spaced[i:i + count].astype(np.uint64) << np.uint64(8 * i)
        if i + 1 in _SIZES:
            slots = ((packed + np.uint64(1)) * _FACTOR >> np.uint64(64 - _SLOT_BITS)).astype(np.int32)
            found.append((slots, within.copy()))
        within &= letters[i:i + count]
    return found, offsets


class _Sums:
    """Weighted sums of values picked by ``index``, one sum per group; the groups are in order."""

    def __init__(self, index: np.ndarray, weights: np.ndarray, groups: np.ndarray, count: int):
        self.index, self.weights, self.count = index, weights, count
        self.starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]][:len(groups)])
        self.groups = groups[self.starts]

    def of(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.count, np.float32)
        if len(self.starts):
            sums[self.groups] = np.add.reduceat(values.take(self.index) * self.weights, self.starts)
        return sums


class ToxicityModel:
    """Embeddings of n-gram slots and the softmax over (clean, toxic)."""

    def __init__(self, size: int = 8, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.embeddings = rng.normal(0, 0.01, (1 << _SLOT_BITS, size)).astype(np.float32)
        self.softmax = rng.normal(0, 1, (size, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)

    def fit(self, texts: pa.Array, toxic: np.ndarray, weights: np.ndarray, steps: int = 150, rate: float = 0.05,
            decay: float = 1e-3) -> None:
        """Train on texts with flags and weights, all of them in each step."""
        slots, rows, values = [], [], []
        start = 0
        for part in W.slices(iter([pa.record_batch({"text": texts})])):
            found, offsets = _grams(part.column("text"))
            row = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            keys = np.concatenate([(row[held].astype(np.int64) << _SLOT_BITS) + own[held] for own, held in found])
            keys, counts = np.unique(keys, return_counts=True)
            row = keys >> _SLOT_BITS
            total = np.maximum(1, np.bincount(row, counts, part.num_rows))
            slots.append((keys & ((1 << _SLOT_BITS) - 1)).astype(np.int32))
            rows.append((row + start).astype(np.int32))
            values.append((counts / total[row]).astype(np.float32))
            start += part.num_rows
        slots, rows, values = np.concatenate(slots), np.concatenate(rows), np.concatenate(values) * _GAIN
        texts_with = np.bincount(slots, minlength=1 << _SLOT_BITS)
        often = texts_with[slots] >= 3  # an n-gram of one or two texts says more about them than about toxicity
        slots, rows, values = slots[often], rows[often], values[often]
        used, slots = np.unique(slots, return_inverse=True)
        self.embeddings[np.setdiff1d(np.arange(1 << _SLOT_BITS), used)] = 0
        own = self.embeddings[used]
        state = {name: [x, np.zeros_like(x), np.zeros_like(x)]
                 for name, x in (("own", own), ("softmax", self.softmax), ("bias", self.bias))}
        wanted = toxic.astype(np.float32)
        weights = (weights / weights.sum()).astype(np.float32)
        by_row, by_slot = np.argsort(rows, kind="stable"), np.argsort(slots, kind="stable")
        of_texts = _Sums(slots[by_row], values[by_row], rows[by_row], len(toxic))
        of_slots = _Sums(rows[by_slot], values[by_slot], slots[by_slot], len(used))
        for step in range(1, steps + 1):
            # With two classes only the difference of their scores counts.
            margin = of_texts.of(own @ (self.softmax[:, 1] - self.softmax[:, 0])) + self.bias[1] - self.bias[0]
            slope = (0.5 + 0.5 * np.tanh(0.5 * margin) - wanted) * weights
            slope = np.stack([-slope, slope], axis=1)
            back = of_slots.of(slope[:, 1])
            back = np.stack([-back, back], axis=1)
            slopes = {"own": back @ self.softmax.T + decay / len(used) * own, "softmax": own.T @ back, "bias": slope.sum(axis=0)}
            for name, (x, mean, square) in state.items():
                mean += 0.1 * (slopes[name] - mean)
                # One scale for all n-grams, so that rare ones don't learn as fast as frequent ones.
                square += 0.01 * (np.square(slopes[name]).mean() - square)
                x -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-12)
        self.embeddings[used] = own

    def margins(self) -> np.ndarray:
        """Toxic less clean score of every slot: the softmax is linear, so the
        average of these is that of the average embedding."""
        return (self.embeddings @ (self.softmax[:, 1] - self.softmax[:, 0]) * _GAIN).astype(np.float32)

    def scores(self, texts: pa.Array, margins: np.ndarray) -> np.ndarray:
        """The probability that each text is toxic."""
        found, offsets = _grams(texts)
        sums, counts = np.zeros(len(texts)), np.zeros(len(texts))
        for slots, held in found:
            values = np.where(held, margins.take(slots), np.float32(0))
            for total, x in ((sums, values), (counts, held)):
                ends = np.r_[0, np.cumsum(x, dtype=np.float64)][offsets]
                total += np.diff(ends)
        margin = sums / np.maximum(1, counts) + self.bias[1] - self.bias[0]
        return 1 / (1 + np.exp(-margin))


def train(documents: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text: str = "text", label: str = "toxic",
          sample_rows: int = 1500) -> ToxicityModel:
    """Fit a model to at most ``sample_rows`` documents of either label (0 and 1).

    The sample may hold a larger share of toxic texts than the labels do;
    weights restore their share.
    """
    marked = labels.select(F.col(id_column), F.col(label).cast("int").alias("label")).filter("label in (0, 1)")
    counts = {row["label"]: row["count"] for row in marked.groupBy("label").count().collect()}
    model = ToxicityModel()
    parts = [sample_texts(documents, marked.filter(F.col("label") == own), id_column=id_column, text=text, label="label",
                          rows=sample_rows) for own in (0, 1)]
    sizes = [part.num_rows for part in parts]
    if not all(sizes):
        model.embeddings[:] = 0
        model.bias[:] = (0, -30) if counts.get(0) or not counts else (-30, 0)
        return model
    toxic = np.repeat([False, True], sizes)
    weights = np.repeat([counts[own] / n for own, n in enumerate(sizes)], sizes)
    model.fit(pa.concat_tables(parts)["text"].combine_chunks(), toxic, weights)
    return model


def score(documents: DataFrame, model: ToxicityModel, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id and ``score`` from 0 to 1, higher for toxic texts. A null
    or empty text has the score of a text about which nothing is known."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    margins = model.margins()
    small = ToxicityModel.__new__(ToxicityModel)
    small.bias = model.bias
    shared = rows.sparkSession.sparkContext.broadcast((small, margins))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, margins = shared.value
        for batch in W.slices(batches):
            yield pa.record_batch({"id": batch.column("id"), "score": own.scores(batch.column("text"), margins)})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_column)
