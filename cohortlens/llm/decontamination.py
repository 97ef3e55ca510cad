"""Benchmark decontamination: which words of a document also stand in a benchmark.

Every benchmark item is cut into windows of consecutive words. A window is a
set of word shingles ordered by how rare they are in the corpus. A document
that holds the whole window must hold its rarest shingle, so only that prefix
of the set is looked up in the documents. Its place in the window gives the
one place where the window can start; windows that would reach over either
end of the document are dropped, and the others are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import words as W

_FILTER_SHIFT = np.uint64(64 - 20)


class Windows:
    """Benchmark windows of one length with the shingle each is found by."""

    def __init__(self, words: np.ndarray, items: np.ndarray, shingle: int):
        self.words, self.items = words, items
        self.length = words.shape[1]
        self.shingle = min(shingle, self.length)
        flat = W.sequence_hashes(words.ravel(), self.shingle)
        at = np.arange(len(words))[:, None] * self.length + np.arange(self.length - self.shingle + 1)
        self.shingles = flat[at]

    def order(self, counts: dict[int, int]) -> None:
        """Find each window by its shingle with the lowest count, the first of several."""
        seen, where = np.unique(self.shingles, return_inverse=True)
        rarity = np.array([counts.get(int(x), 0) for x in seen.view(np.int64)])[where].reshape(self.shingles.shape)
        offsets = rarity.argmin(axis=1)
        keys = self.shingles[np.arange(len(offsets)), offsets]
        by_key = np.argsort(keys, kind="stable")
        self.keys, self.offsets = keys[by_key], offsets[by_key]
        self.words, self.items = self.words[by_key], self.items[by_key]
        self.shingles = None
        self.flags = _flags(self.keys)

    def found(self, text: W.Words) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the windows that occur in the texts, and their rows here."""
        hashes = W.sequence_hashes(text.hashes, self.shingle)
        at = _known(hashes, self.flags)
        low = np.searchsorted(self.keys, hashes[at], side="left")
        many = np.searchsorted(self.keys, hashes[at], side="right") - low
        rows = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        starts = np.repeat(at, many) - self.offsets[rows]
        fits = (starts >= 0) & (starts + self.length <= len(text.hashes))
        starts, rows = starts[fits], rows[fits]
        fits = (np.searchsorted(text.first, starts, side="right")
                == np.searchsorted(text.first, starts + self.length - 1, side="right"))
        starts, rows = starts[fits], rows[fits]
        for i in range(self.length):
            same = text.hashes[starts + i] == self.words[rows, i]
            starts, rows = starts[same], rows[same]
        return starts, rows


def _flags(keys: np.ndarray) -> np.ndarray:
    flags = np.zeros(1 << 20, dtype=bool)
    flags[(keys >> _FILTER_SHIFT).astype(np.int64)] = True
    return flags


def _known(hashes: np.ndarray, flags: np.ndarray) -> np.ndarray:
    return np.flatnonzero(flags.take((hashes >> _FILTER_SHIFT).astype(np.int64)))


def _words(column: pa.Array) -> W.Words:
    return W.split_words(*W.utf8(column), W.LETTERS_AND_DIGITS, W.LOWER)


def benchmark_windows(items: pa.Array, window: int, shingle: int) -> list[Windows]:
    """The windows of the item texts, grouped by length; an item shorter than
    ``window`` is one window, one without words none."""
    text = _words(items)
    counts = np.diff(text.first)
    found = []
    for length in np.unique(np.minimum(counts, window)):
        if length:
            own = np.flatnonzero((counts == length) | ((counts > window) & (length == window)))
            many = counts[own] - length + 1
            starts = np.repeat(text.first[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
            found.append(Windows(text.hashes[starts[:, None] + np.arange(length)], np.repeat(own, many), shingle))
    return found


def _corpus_counts(documents: DataFrame, text: str, windows: list[Windows]) -> dict[int, int]:
    """How often each shingle of the windows occurs in all documents."""
    wanted = {}
    for size in {w.shingle for w in windows}:
        keys = np.unique(np.concatenate([w.shingles.ravel() for w in windows if w.shingle == size]))
        wanted[size] = keys, _flags(keys)
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(keys), np.int64) for size, (keys, _) in shared.value.items()}
        for batch in W.slices(batches, text):
            own = _words(batch.column(text))
            for size, (keys, flags) in shared.value.items():
                hashes = W.sequence_hashes(own.hashes, size)
                hashes = hashes[_known(hashes, flags)]
                at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                totals[size] += np.bincount(at[keys[at] == hashes], minlength=len(keys))
        for size, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch({"shingle": shared.value[size][0][seen].view(np.int64), "n": total[seen]})

    counted = documents.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n")).toArrow()
    return dict(zip(counted[0].to_pylist(), counted[1].to_pylist(), strict=True))


def benchmark_spans(documents: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", window: int = 10, shingle: int = 5,
                    block_bytes: int = 16 << 20) -> DataFrame:
    """Per document id: ``n_words``, ``spans`` (start and end, in words, of each
    stretch covered by benchmark windows, in order) and ``items`` (the ids of
    the items with a window in it).

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z lower-cased. A null or empty text has no words and no spans, and so
    has every document when the benchmark is empty. Items without an id still
    cover words. Rows with equal document ids count as one document. The
    benchmark is broadcast in blocks of about ``block_bytes`` of text, each
    compared with all documents, so its size is not limited.
    """
    documents = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    benchmark = benchmark.select(F.col(item_id).alias("item"), F.col(text).alias("text"))
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + int(total) // block_bytes
    found = None
    for i in range(blocks):
        block = benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).toArrow().combine_chunks()
        own = _spans_of_block(documents, block, window, shingle, benchmark.schema["item"].dataType.simpleString())
        found = own if found is None else found.unionByName(own)
    spans = F.array_sort(F.flatten(F.collect_list("spans")))
    merged = F.expr("""aggregate(all_spans, cast(array() as array<struct<start:bigint,end:bigint>>), (done, x) ->
        if(size(done) > 0 and element_at(done, -1).end >= x.start,
           concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).start as start,
                  greatest(element_at(done, -1).end, x.end) as end))),
           concat(done, array(x))))""")
    return (found.groupBy("id").agg(F.max("n_words").alias("n_words"), spans.alias("all_spans"),
                                    F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
            .select(F.col("id").alias(id_column), "n_words",
                    (merged if blocks > 1 else F.col("all_spans")).alias("spans"), "items"))


def _spans_of_block(documents: DataFrame, block: pa.Table, window: int, shingle: int, item_kind: str) -> DataFrame:
    windows = benchmark_windows(pa.concat_arrays(block["text"].chunks) if block.num_rows else pa.array([], pa.string()),
                                window, shingle)
    counts = _corpus_counts(documents, "text", windows) if windows else {}
    for w in windows:
        w.order(counts)
    shared = documents.sparkSession.sparkContext.broadcast((windows, block["item"].to_pylist()))
    item_type = block.schema.field("item").type

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, items = shared.value
        for batch in W.slices(batches):
            text = _words(batch.column("text"))
            change = np.zeros(len(text.hashes) + 1, np.int64)
            held: list[set] = [set() for _ in range(batch.num_rows)]
            for w in windows:
                starts, rows = w.found(text)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + w.length, -1)
                for doc, item in zip(np.searchsorted(text.first, starts, side="right") - 1, w.items[rows], strict=True):
                    held[doc].add(items[item])
            hit = np.cumsum(change)[:-1] > 0
            spans = [[] for _ in held]
            for doc in (i for i, x in enumerate(held) if x):
                first = text.first[doc]
                edges = np.flatnonzero(np.diff(np.r_[False, hit[first:text.first[doc + 1]], False]))
                spans[doc] = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
            yield pa.record_batch({
                "id": batch.column("id"), "n_words": np.diff(text.first),
                "spans": pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                "items": pa.array([[x for x in own if x is not None] for own in held], pa.list_(item_type))})

    id_kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(
        search, f"id {id_kind}, n_words long, spans array<struct<start:long,end:long>>, items array<{item_kind}>")
