"""Licence notices in documents, found by a trained paragraph classifier.

A sparse logistic regression over word n-grams gives each paragraph a
probability for every licence family and for "unknown". It is trained on
varied notices, on fragments, mixtures and statements of other terms as
unknown, and its probabilities are calibrated on variations it has not seen.
A prediction only counts if the paragraph also holds most of one of the
family's notices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import words as W

# Common notices of each licence family.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "You may not use this file except in compliance with the Apache License, Version 2.0."],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
                     "Use of this source code is governed by a BSD-style license."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "You can redistribute it under the terms of the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "You can redistribute it under the terms of the GNU General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
# Statements of other terms, which name no family above.
OTHER_TERMS = ["All rights reserved.", "This work is licensed under the terms of a separate agreement.",
               "Released under the terms of the company license.", "Licensed under a proprietary license, version 1.",
               "Use of this work is subject to the terms of service.", "Released under the old name of the work."]
UNKNOWN = "unknown"
_SIZES = (1, 2, 3)
_NEAR = 12  # words between known runs of one notice, and around them


def _words(texts: pa.Array) -> W.Words:
    return W.split_words(*W.utf8(texts), W.LETTERS_AND_DIGITS, W.LOWER)


def _grams(words: np.ndarray) -> set[int]:
    return {int(x) for n in _SIZES for x in W.sequence_hashes(words, n) + np.uint64(n)}


class NoticeModel:
    """Weights of the n-grams that occur in notices, for each family and for unknown."""

    def __init__(self, seed: int = 13, variations: int = 60, steps: int = 400):
        rng = np.random.default_rng(seed)
        self.families = [*NOTICES, UNKNOWN]
        notices = [(i, x) for i, own in enumerate(NOTICES.values()) for x in own]
        split = _words(pa.array([x for _, x in notices] + OTHER_TERMS))
        parts = [split.hashes[a:b] for a, b in zip(split.first[:-1], split.first[1:], strict=True)]
        known, other = parts[:len(notices)], parts[len(notices):]
        self.grams = np.array(sorted(set().union(*map(_grams, parts))), np.uint64)
        self.flags = np.zeros(1 << 20, dtype=bool)
        self.flags[(self.grams >> np.uint64(44)).astype(np.int64)] = True
        self.notices = np.zeros((len(notices), len(self.grams)), np.float32)
        for row, own in zip(self.notices, known, strict=True):
            row[:] = self._features(own)
        self.of_family = np.array([i for i, _ in notices])
        rows, wanted = [], []
        for _ in range(variations):
            for (family, _), own in zip(notices, known, strict=True):
                around = [rng.choice(np.concatenate(parts), rng.integers(0, 4)) for _ in range(2)]
                rows.append(self._features(np.concatenate([around[0], own[rng.random(len(own)) > 0.03], around[1]])))
                start = rng.integers(0, len(own))
                piece = own[start:start + 1 + rng.integers(0, max(1, len(own) // 3))]
                rows.append(self._features(np.concatenate([piece, rng.choice(np.concatenate(parts), 3)])))
                rows.append(self._features(other[rng.integers(0, len(other))]))
                wanted += [family, len(NOTICES), len(NOTICES)]
        rows, wanted = np.array(rows), np.eye(len(self.families), dtype=np.float32)[wanted]
        held = rng.random(len(rows)) < 0.25
        self.weights, self.bias, self.sharpness = np.zeros((rows.shape[1], wanted.shape[1]), np.float32), np.zeros(wanted.shape[1]), 1.0
        for _ in range(steps):
            slope = (self.probabilities(rows[~held]) - wanted[~held]) / (~held).sum()
            self.weights -= 2.0 * (rows[~held].T @ slope + 1e-5 * self.weights)
            self.bias -= 2.0 * slope.sum(axis=0)

        def loss(sharpness: float) -> float:
            self.sharpness = sharpness
            return -np.log(np.maximum(1e-12, (self.probabilities(rows[held]) * wanted[held]).sum(axis=1))).mean()

        self.sharpness = min(np.geomspace(0.25, 4, 17), key=loss)

    def _features(self, words: np.ndarray) -> np.ndarray:
        return np.isin(self.grams, np.array(list(_grams(words)), np.uint64)).astype(np.float32)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = (features @ self.weights + self.bias) * self.sharpness
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def _columns(self, hashes: np.ndarray, n: int) -> np.ndarray:
        """The feature of each run of ``n`` words, or -1 for runs no notice has."""
        grams = W.sequence_hashes(hashes, n) + np.uint64(n)
        at = np.flatnonzero(self.flags.take((grams >> np.uint64(44)).astype(np.int64)))
        column = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        found = np.full(len(grams), -1)
        found[at] = np.where(self.grams[column] == grams[at], column, -1)
        return found

    def found(self, texts: pa.Array, least_probability: float, least_overlap: float) -> list[tuple]:
        """Confirmed notices in order: text, line number, family, probability and overlap.

        Known runs of three words that stand close together in a paragraph are
        judged with the words around them. The words of a confirmed notice are
        then taken out and the rest is judged again, until nothing is found.
        """
        data, offsets = W.utf8(texts)
        text = W.split_words(data, offsets, W.LETTERS_AND_DIGITS, W.LOWER)
        breaks = np.flatnonzero(data == 0x0A)
        owner = np.repeat(np.arange(len(texts)), np.diff(text.first))
        line = np.searchsorted(breaks, text.starts)
        paragraph = np.cumsum(np.r_[False, (np.diff(line) > 1) | (np.diff(owner) > 0)]) if len(line) else line
        words, notices = text.hashes.copy(), {}
        runs = self._columns(words, 3)
        at = np.flatnonzero(runs >= 0)
        at = at[paragraph[at] == paragraph[at + 2]]
        while len(at):
            new = np.r_[True, (np.diff(at) > _NEAR) | (np.diff(paragraph[at]) > 0)]
            stretch, heads = np.cumsum(new) - 1, np.flatnonzero(new)
            own = paragraph[at[heads]]
            start = np.maximum(at[heads] - _NEAR, np.searchsorted(paragraph, own))
            stop = np.minimum(at[np.r_[heads[1:], len(at)] - 1] + 3 + _NEAR, np.searchsorted(paragraph, own, side="right"))
            sizes = stop - start
            of = np.repeat(np.arange(len(heads)), sizes)
            near = words[np.arange(len(of)) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)]
            features = np.zeros((len(heads), len(self.grams)), np.float32)
            for n in _SIZES:
                column = self._columns(near, n)
                hit = np.flatnonzero(column >= 0)
                hit = hit[of[hit] == of[hit + n - 1]]
                features[of[hit], column[hit]] = 1
            p = self.probabilities(features)
            family = p.argmax(axis=1)
            overlap = np.where(self.of_family == family[:, None], features @ self.notices.T / self.notices.sum(axis=1), -1)
            best = overlap.argmax(axis=1)
            sure = (family < len(NOTICES)) & (p.max(axis=1) >= least_probability) & (overlap.max(axis=1) >= least_overlap)
            taken = sure[stretch] & (self.notices[best[stretch], runs[at]] > 0)
            which, first = np.unique(stretch[taken], return_index=True)
            for i, word in zip(which.tolist(), at[taken][first].tolist(), strict=True):
                row = int(owner[word])
                notice = (row, int(line[word] - np.searchsorted(breaks, offsets[row])), int(family[i]), float(p[i].max()),
                          float(overlap[i].max()))
                key = (int(own[i]), notice[2])
                notices[key] = min(notices.get(key, (word, notice)), (word, notice))
            used = np.zeros(len(words), dtype=bool)
            for n in range(3):
                used[at[taken] + n] = True
            words[used] = 0
            at = at[np.isin(stretch, which) & ~(used[at] | used[at + 1] | used[at + 2])]
        return [notice for _, notice in sorted(notices.values())]


def licence_notices(documents: DataFrame, *, id_column: str = "doc_id", text: str = "text", least_probability: float = 0.5,
                    least_overlap: float = 0.7) -> DataFrame:
    """Per row: its id and ``notices``, one entry (line, family, probability,
    overlap) for each licence family that a paragraph has a notice of, in order.

    A paragraph ends at a line without words; ``line`` is where the notice
    starts, counted from 0. ``overlap`` is the share of the best notice's n-grams
    that it holds. A text without a notice, or a null one, has an empty list.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    shared = rows.sparkSession.sparkContext.broadcast(NoticeModel())
    kind = pa.list_(pa.struct({"line": pa.int32(), "family": pa.string(), "probability": pa.float64(), "overlap": pa.float64()}))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in W.slices(batches):
            notices: list[list] = [[] for _ in range(batch.num_rows)]
            for row, line, family, p, overlap in model.found(batch.column("text"), least_probability, least_overlap):
                notices[row].append({"line": line, "family": model.families[family], "probability": p, "overlap": overlap})
            yield pa.record_batch({"id": batch.column("id"), "notices": pa.array(notices, kind)})

    id_kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {id_kind}, notices array<struct<line:int,family:string,probability:double,overlap:double>>"
                           ).withColumnRenamed("id", id_column)
