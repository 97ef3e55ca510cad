"""Which tokens of two vocabularies cover the same bytes of a text.

A text is cut before every single space that stands between two other
characters. Neither tokenizer joins bytes across such a place, so each distinct
unit is encoded and aligned once per block of documents, and both vocabularies
always have a token boundary between units.

Within a block the tokens of both vocabularies are intervals of bytes. Sorted by
their start, with a running maximum of their ends, they fall into groups: a new
one begins where a start reaches that maximum. Pairs that overlap are spelled out
within the groups.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortlens.llm import words as W
from cohortlens.llm.byte_pairs import Spelling

BLOCK_BYTES = 1 << 21
_UNITS_AT_ONCE = 1000

_UNIT_END = re.compile(r"(?<=\S) (?=\S)")
_SPACE_AT_END = re.compile(r"^\s|\s\Z")
_MARKS = [b",", b"|", b";", b""]


def _byte_level_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = count(0x100)
    return {chr(byte if byte in plain else next(others)): byte for byte in range(256)}


class Vocabularies:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.a, self.b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        stands_for = _byte_level_characters()
        own = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = Spelling([bytes(map(stands_for.__getitem__, x)) for x in own])
        size = self.b.get_piece_size()
        names = map(self.b.id_to_piece, range(size))
        self.b_bytes = Spelling([bytes([int(x[1:-1], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode()
                                 for i, x in enumerate(names)])
        self.numbers = Spelling([b"%d%s" % (i, mark) for i in range(max(size, len(own))) for mark in _MARKS])

    def encode_a(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.a.encode_batch_fast([" " + x for x in texts], add_special_tokens=False)]

    def encode_b(self, texts: list[str]) -> list[list[int]]:
        return self.b.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def _loaded(byte_level: str, pieces: bytes) -> Vocabularies:
    """The tokenizers of this Python process, read once for all its tasks."""
    return Vocabularies(byte_level, pieces)


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(lengths.sum())), lengths


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _spelt_exactly(ids: np.ndarray, counts: np.ndarray, spelling: Spelling, texts: list[bytes]) -> np.ndarray:
    """Flags for the texts whose tokens' bytes, joined, are the text itself."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    exact = np.bincount(np.repeat(np.arange(len(texts)), counts), spelling.lengths[ids], len(texts)) == sizes
    have = np.frombuffer(spelling.join(ids[np.repeat(exact, counts)]), np.uint8)
    want = np.frombuffer(b"".join(text for text, own in zip(texts, exact, strict=True) if own), np.uint8)
    wrong = np.searchsorted(np.cumsum(sizes[exact]), np.flatnonzero(have != want), side="right")
    exact[np.flatnonzero(exact)[wrong]] = False
    return exact


def _tokens(units: list[str], texts: list[bytes], encode: Callable[[list[str]], list[list[int]]],
            spelling: Spelling) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All token ids, how many each unit has and whether they spell it exactly. Units
    without white space at an end come first, and many of them are encoded as one
    text; only if that alters any of them, each is encoded by itself."""
    joined = sum(not _SPACE_AT_END.search(x) for x in units)
    edges = [*range(0, joined, _UNITS_AT_ONCE), *range(joined, len(units) + 1)]
    parts = [slice(*edge) for edge in pairwise(edges)]
    ids, counts = _flat(encode([" ".join(units[part]) for part in parts]))
    if _spelt_exactly(ids, counts, spelling, [b"".join(texts[part]) for part in parts]).all():
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        last = np.searchsorted(np.cumsum(spelling.lengths[ids]), ends)
        return ids, np.diff(last, prepend=-1), np.ones(len(units), bool)
    ids, counts = _flat(encode(units))
    return ids, counts, _spelt_exactly(ids, counts, spelling, texts)


class Units:
    """Distinct units of text with their tokens, groups and overlapping pairs.
    ``exact`` is false for units that either tokenizer alters; they have no tokens."""

    def __init__(self, units: list[str], vocabularies: Vocabularies):
        texts = [b" " + x.encode() for x in units]
        every = np.arange(len(units))
        a_ids, self.n_a, a_exact = _tokens(units, texts, vocabularies.encode_a, vocabularies.a_bytes)
        b_ids, self.n_b, b_exact = _tokens(units, texts, vocabularies.encode_b, vocabularies.b_bytes)
        self.exact = a_exact & b_exact
        a_ids, b_ids = a_ids[np.repeat(self.exact, self.n_a)], b_ids[np.repeat(self.exact, self.n_b)]
        self.n_a, self.n_b = self.n_a * self.exact, self.n_b * self.exact
        a_lengths, b_lengths = vocabularies.a_bytes.lengths[a_ids], vocabularies.b_bytes.lengths[b_ids]
        a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
        a_starts, b_starts = a_ends - a_lengths, b_ends - b_lengths
        own = np.r_[np.repeat(every, self.n_a), np.repeat(every, self.n_b)]  # the unit of each token

        starts, ends = np.r_[a_starts, b_starts], np.r_[a_ends, b_ends]
        is_b = np.repeat([False, True], [len(a_ids), len(b_ids)])
        order = np.lexsort((is_b, starts))
        reached = np.maximum.accumulate(ends[order])
        breaks = np.ones(len(order), bool)
        breaks[1:] = starts[order][1:] >= reached[:-1]
        self.n_groups = np.bincount(own[order][breaks], minlength=len(units))
        group = np.cumsum(breaks)
        self.listings = _listings(np.r_[a_ids, b_ids][order], own[order], group, is_b[order], len(units), vocabularies.numbers)

        first = np.searchsorted(b_ends, a_starts, side="right")
        overlapping = np.searchsorted(b_starts, a_ends, side="left") - first
        self.links = np.repeat(a_ids, overlapping) * len(vocabularies.b_bytes.lengths) + b_ids[_ranges(first, overlapping)]
        self.n_links = np.bincount(own[:len(a_ids)], overlapping, len(units)).astype(np.int64)
        self.first_link = np.cumsum(self.n_links) - self.n_links


def _listings(ids: np.ndarray, own: np.ndarray, group: np.ndarray, is_b: np.ndarray, units: int,
              numbers: Spelling) -> list[bytes]:
    """Each unit's groups as ``a1,a2|b1;a3|b2``."""
    order = np.lexsort((is_b, group))
    own, group, is_b = own[order], group[order], is_b[order]
    mark = np.full(len(order), 3)  # the last token of a unit has no mark after it
    mark[:-1] = np.select([own[1:] != own[:-1], group[1:] != group[:-1], is_b[1:] != is_b[:-1]], [3, 2, 1], 0)
    codes = ids[order] * len(_MARKS) + mark
    text = numbers.join(codes)
    edges = np.r_[0, np.cumsum(numbers.lengths[codes])][np.searchsorted(own, np.arange(units + 1))].tolist()
    return [text[start:end] for start, end in zip(edges, edges[1:], strict=False)]


def _aligned(batch: pa.RecordBatch, block: int, vocabularies: Vocabularies) -> pa.RecordBatch:
    own = [_UNIT_END.split(text) if text else [] for text in batch.column("text").to_pylist()]
    distinct = dict.fromkeys(chain.from_iterable(own))
    index = {unit: i for i, unit in enumerate(sorted(distinct, key=lambda x: _SPACE_AT_END.search(x) is not None))}
    units = Units(list(index), vocabularies)
    lengths = np.fromiter(map(len, own), np.int64, len(own))
    held = np.fromiter(map(index.__getitem__, chain.from_iterable(own)), np.int64, int(lengths.sum()))
    row = np.repeat(np.arange(len(own)), lengths)
    broken = np.bincount(row, ~units.exact[held], len(own)) > 0
    held, row = held[~broken[row]], row[~broken[row]]
    total = lambda values: pa.array(np.bincount(row, values[held], len(own)).astype(np.int64))

    pairs, links = np.unique(units.links, return_inverse=True)
    of_unit = units.n_links[held]
    codes = np.repeat(row, of_unit) * max(1, len(pairs)) + links[_ranges(units.first_link[held], of_unit)]
    codes, times = np.unique(codes, return_counts=True)
    per_row = np.bincount(codes // max(1, len(pairs)), minlength=len(own))
    listings = dict(zip(index, units.listings, strict=True))
    groups = [b"" if gone else b";".join([listings[x] for x in parts]) for parts, gone in zip(own, broken, strict=True)]
    return pa.record_batch({
        "id": batch.column("id"), "block": pa.array(np.full(len(own), block)),
        "n_a": total(units.n_a), "n_b": total(units.n_b), "n_groups": total(units.n_groups), "n_links": total(units.n_links),
        "groups": pa.array([x.decode() for x in groups], pa.string()),
        "pairs": W.lists(pairs[codes % max(1, len(pairs))], per_row, pa.int64()),
        "times": W.lists(times, per_row, pa.int32())})


def align(documents: DataFrame, byte_level: str, pieces: str, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id and how the tokens of vocabularies A and B lie over each other.

    ``byte_level`` is the path of A, a byte-level BPE in JSON, and ``pieces`` that of
    B, a piece model with byte fallback that puts a space before each text; A gets
    the same space. The driver reads both files. Special tokens are not used.

    ``n_a`` and ``n_b`` count the tokens and ``n_groups`` the stretches of bytes
    between places where both vocabularies end a token; ``groups`` lists the ids in
    each stretch as ``a1,a2|b1;a3|b2,b3``. ``n_links`` counts overlapping pairs of
    tokens; ``pairs`` holds each different pair once, as A's id times the size of B
    plus B's id, and ``times`` how often it occurs. Rows with the same ``block``
    were aligned together. A text that is null or empty, or that a tokenizer alters,
    has no tokens. Rows with equal or unset ids are aligned one by one.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        shared = rows.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _loaded(*shared.value)
        first = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(W.slices(batches, max_bytes=BLOCK_BYTES), first):
            yield _aligned(batch, block, vocabularies)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(aligned, f"id {kind}, block long, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                    "pairs array<long>, times array<int>").withColumnRenamed("id", id_column)


def piece_count(pieces: str) -> int:
    """The size of a piece model's vocabulary."""
    return SentencePieceProcessor(model_file=pieces).get_piece_size()


def rank_links(aligned: DataFrame, size: int) -> DataFrame:
    """Weigh each text's links by how many texts of the corpus hold the same pair.

    ``aligned`` is a stored result of ``align``, as it is read three times, and
    ``size`` that of vocabulary B. Instead of ``pairs`` and ``times`` the rows get
    ``n_best``, the links whose pair is the most widely held of its A token (ties
    included), and ``count_sum``, the number of texts that hold the pair, summed
    over the links. Pairs are first counted within a block, so that a pair that
    stands in every text costs one row a block.
    """
    held = aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("held"))
    totals = held.groupBy("pair").agg(F.sum("held").alias("held")).withColumn("a", F.expr(f"pair div {size}"))
    highest = totals.groupBy("a").agg(F.max("held").alias("highest"))
    weights = totals.join(highest, "a").select("pair", "held", (F.col("held") == F.col("highest")).alias("best"))
    weights = held.select(F.col("block").alias("of_block"), "pair").join(weights, "pair")
    kept = [name for name in aligned.columns if name not in ("block", "pairs", "times")]

    def weighed(texts: pa.Table, weights: pa.Table) -> pa.Table:
        weights = weights.sort_by("pair")
        pairs, times = (texts[name].combine_chunks() for name in ("pairs", "times"))
        row = np.repeat(np.arange(len(pairs)), np.diff(pairs.offsets.to_numpy()))
        at = np.searchsorted(weights["pair"].to_numpy(), pairs.flatten().to_numpy())
        times = times.flatten().to_numpy().astype(np.int64)
        sums = np.zeros((2, len(pairs)), np.int64)
        np.add.at(sums[0], row, times * weights["best"].to_numpy()[at])
        np.add.at(sums[1], row, times * weights["held"].to_numpy()[at])
        return texts.select(kept).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    schema = ", ".join(f"`{name}` {aligned.schema[name].dataType.simpleString()}" for name in kept)
    return aligned.groupBy("block").cogroup(weights.groupBy("of_block")).applyInArrow(weighed, f"{schema}, n_best long, count_sum long")
