"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word forwards and backwards, byte by byte, and gives
every position a probability for each language. A document's probabilities
are the mean over all its positions. As the state starts anew at each word, a
word gets the same answer wherever it stands, so frequent words are read once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import words as W
from cohortlens.llm.samples import sample_texts

UNDETERMINED = "und"
_PIECE_BYTES = 24
_CACHE_BITS = 17


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedLayer:
    """One direction: an update gate, a reset gate and a candidate state."""

    def __init__(self, size: int, rng: np.random.Generator):
        self.size = size
        self.weights = {"bytes": rng.normal(0, 0.3, (256, 3 * size)).astype(np.float32),
                        "state": rng.normal(0, size**-0.5, (size, 3 * size)).astype(np.float32)}

    def forward(self, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte, as (position, row, size)."""
        n = self.size
        inputs, state = self.weights["bytes"][data.T], np.zeros((len(data), n), np.float32)
        states = np.empty((data.shape[1], len(data), n), np.float32)
        for t in range(data.shape[1]):
            own = state @ self.weights["state"]
            gates = _sigmoid(inputs[t, :, :2 * n] + own[:, :2 * n])
            new = np.tanh(inputs[t, :, 2 * n:] + gates[:, n:] * own[:, 2 * n:])
            if keep is not None:
                keep.append((state, gates, new, own[:, 2 * n:]))
            state = new + gates[:, :n] * (state - new)
            states[t] = state
        return states

    def backward(self, data: np.ndarray, kept: list, slopes: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights, by going back through time from the states' slopes."""
        n = self.size
        total = {name: np.zeros_like(x) for name, x in self.weights.items()}
        slope = np.zeros((len(data), n), np.float32)
        for t in reversed(range(data.shape[1])):
            state, gates, new, own = kept[t]
            slope = slope + slopes[t]
            update, reset = gates[:, :n], gates[:, n:]
            of_new = slope * (1 - update) * (1 - new * new)
            inputs = np.concatenate([slope * (state - new) * update * (1 - update),
                                     of_new * own * reset * (1 - reset), of_new], axis=1)
            through = np.concatenate([inputs[:, :2 * n], of_new * reset], axis=1)
            np.add.at(total["bytes"], data[:, t], inputs)
            total["state"] += state.T @ through
            slope = slope * update + through @ self.weights["state"].T
        return total


class LanguageModel:
    """Probabilities of ``languages`` for words."""

    def __init__(self, languages: list[str], size: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.layers = [GatedLayer(size, rng), GatedLayer(size, rng)]
        self.out = {"out": rng.normal(0, 0.1, (2 * size, len(languages))).astype(np.float32),
                    "bias": np.zeros(len(languages), np.float32)}
        self.tags = self.sums = None

    def _positions(self, data: np.ndarray, kept: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """States of both directions, and the probabilities at every position."""
        states = np.concatenate([self.layers[0].forward(data, kept[0]),
                                 self.layers[1].forward(data[:, ::-1], kept[1])[::-1]], axis=2)
        scores = states @ self.out["out"] + self.out["bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return states, scores / scores.sum(axis=2, keepdims=True)

    def fit(self, pieces: dict[int, tuple[np.ndarray, np.ndarray]], steps: int, rows: int = 512, rate: float = 0.01,
            seed: int = 11) -> None:
        """Train on words, given by length as bytes and the number of their language."""
        rng = np.random.default_rng(seed)
        lengths = np.array(sorted(pieces))
        share = np.array([pieces[n][0].size for n in lengths], float)
        weights = {(i, name): x for i, layer in enumerate(self.layers) for name, x in layer.weights.items()}
        weights |= {(2, name): x for name, x in self.out.items()}
        moments = {key: (np.zeros_like(x), np.zeros_like(x)) for key, x in weights.items()}
        size = self.layers[0].size
        for step in range(1, steps + 1):
            data, wanted = pieces[int(rng.choice(lengths, p=share / share.sum()))]
            own = rng.integers(0, len(data), rows)
            data, wanted = data[own], wanted[own]
            kept: tuple[list, list] = ([], [])
            states, slopes = self._positions(data, kept)
            slopes[:, np.arange(rows), wanted] -= 1
            slopes /= slopes.shape[0] * rows
            flat = slopes.reshape(-1, slopes.shape[2])
            back = slopes @ self.out["out"].T
            found = {(2, "out"): states.reshape(len(flat), -1).T @ flat, (2, "bias"): flat.sum(axis=0)}
            found |= {(0, k): x for k, x in self.layers[0].backward(data, kept[0], back[:, :, :size]).items()}
            found |= {(1, k): x for k, x in self.layers[1].backward(data[:, ::-1], kept[1], back[::-1, :, size:]).items()}
            for key, slope in found.items():
                mean, square = moments[key]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                weights[key] -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (
                    np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def word_sums(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Summed probabilities over the positions of each distinct word; recent words are remembered."""
        if self.tags is None:
            self.tags = np.zeros(1 << _CACHE_BITS, np.uint64)
            self.sums = np.zeros((1 << _CACHE_BITS, len(self.languages)), np.float32)
        slots = (keys >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        sums = self.sums[slots]
        new = np.flatnonzero(self.tags[slots] != keys)
        for length in np.unique(lengths[new]):
            own = new[lengths[new] == length]
            sums[own] = self._positions(data[starts[own][:, None] + np.arange(length)])[1].sum(axis=0)
        self.tags[slots[new]] = keys[new]
        self.sums[slots[new]] = sums[new]
        return sums

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """The mean over all positions of each text; zeros for a text without words."""
        data, first, starts, ends, keys = _pieces(texts)
        keys, index, where = np.unique(keys, return_index=True, return_inverse=True)
        sums = self.word_sums(keys, data, starts[index], (ends - starts)[index])
        totals = np.zeros((len(starts) + 1, len(self.languages)))
        np.cumsum(sums[where], axis=0, out=totals[1:])
        sizes = np.r_[0, np.cumsum(ends - starts)]
        return (totals[first[1:]] - totals[first[:-1]]) / np.maximum(1, sizes[first[1:]] - sizes[first[:-1]])[:, None]


def _pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, the first piece of each text, and the starts, ends and
    hashes of pieces: words, cut where they are very long."""
    data, offsets = W.utf8(texts)
    text = W.split_words(data, offsets, W.LETTERS_AND_DIGITS, W.LOWER)
    data, (keys, starts, ends, first) = W.LOWER.take(data), text
    if len(starts) and (ends - starts).max() > _PIECE_BYTES:
        parts = -(-(ends - starts) // _PIECE_BYTES)
        place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.r_[0, np.cumsum(parts)][first]
        starts, ends = np.repeat(starts, parts) + place * _PIECE_BYTES, np.repeat(ends, parts)
        ends = np.minimum(ends, starts + _PIECE_BYTES)
        keys = W.span_hashes(data, starts, ends)
    return data, first, starts, ends, keys


def train(documents: DataFrame, *, id_column: str = "doc_id", text: str = "text", lang: str = "lang",
          sample_rows: int = 2000, steps: int = 1200) -> LanguageModel:
    """Fit a model to at most ``sample_rows`` of the given documents, those with a language."""
    sample = sample_texts(documents, documents, id_column=id_column, text=text, label=lang, rows=sample_rows)
    languages = sorted(set(sample["label"].to_pylist()))
    model = LanguageModel(languages)
    if len(languages) < 2:
        return model
    pieces = defaultdict(list)
    for batch in W.slices(sample.combine_chunks().to_batches()):  # keeps working arrays small
        data, first, starts, ends, _ = _pieces(batch.column("text"))
        wanted = np.repeat(np.searchsorted(languages, batch.column("label").to_pylist()), np.diff(first))
        lengths = ends - starts
        for n in np.unique(lengths):
            own = lengths == n
            pieces[int(n)].append((data[starts[own][:, None] + np.arange(n)], wanted[own]))
    model.fit({n: tuple(np.concatenate(part) for part in zip(*parts, strict=True)) for n, parts in pieces.items()}, steps)
    return model


def identify(documents: DataFrame, model: LanguageModel, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, ``lang_pred`` and ``score``, the mean probability of that
    language over the whole text. A text without a letter, or a null one, is
    ``und`` with score 0, and so is every text if the model knows no language.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    if not model.languages:
        return rows.select(F.col("id").alias(id_column), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages, dtype=object)
        for batch in W.slices(batches):
            found = shared.value.probabilities(batch.column("text"))
            yield pa.record_batch({"id": batch.column("id"), "lettered": batch.column("lettered"),
                                   "found": pa.array(names[found.argmax(axis=1)], pa.string()), "p": found.max(axis=1)})

    kind = rows.schema["id"].dataType.simpleString()
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return rows.withColumn("lettered", lettered).mapInArrow(predict, f"id {kind}, lettered boolean, found string, p double").select(
        F.col("id").alias(id_column), F.when(F.col("lettered"), F.col("found")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered"), F.least("p", F.lit(1.0))).otherwise(0.0).alias("score"))
