"""Removal of passages that an earlier document already holds.

A passage is repeated if a run of at least ``min_words`` words also stands in a
document with a smaller id. The earlier documents are the reference. As it
grows with the corpus, it is not broadcast whole: it is dealt into shards so
that equal runs always meet in the same shard, and each shard has a suffix
automaton of its own, which the documents' words then stream through.

1. Every run of ``min_words`` words has an anchor: of the short word sequences
   in it, the one with the smallest hash. Equal runs have equal anchors.
2. Anchors that stand in one document only can't mark a repeat. A bit table of
   fixed size with the other anchors is broadcast.
3. The stretches around those anchors are shuffled by anchor and ordered by
   document id. For each anchor an automaton takes in one document after the
   other; before that, it gives the matching statistics of the document's
   words, and runs of ``min_words`` or more that it knows are repeats.
   Around a common phrase there may be any number of different stretches. Runs
   with such an anchor are shuffled one by one, by all their words, so that
   only equal ones meet and no automaton grows with the corpus.
4. The repeats go back to their documents, where their words are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import words as W

ANCHOR_WORDS = 5
COMMON = 10_000  # an anchor of more stretches is common


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, after: dict, link: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, before: int, symbol: int) -> int:
        """The state for one more symbol after ``before``, cloned if it also stands for longer runs."""
        after = self.next[before][symbol]
        if self.length[after] == self.length[before] + 1:
            return after
        clone = self._state(self.length[before] + 1, dict(self.next[after]), self.link[after])
        self.link[after] = clone
        while before >= 0 and self.next[before].get(symbol) == after:
            self.next[before][symbol] = clone
            before = self.link[before]
        return clone

    def add(self, sequence: list[int]) -> None:
        last = 0
        for symbol in sequence:
            if symbol in self.next[last]:
                last = self._split(last, symbol)
                continue
            new, before = self._state(self.length[last] + 1, {}, 0), last
            while before >= 0 and symbol not in self.next[before]:
                self.next[before][symbol] = new
                before = self.link[before]
            if before >= 0:
                self.link[new] = self._split(before, symbol)
            last = new

    def matches(self, sequence: list[int]) -> list[int]:
        """For each position, the length of the longest known run that ends there."""
        state = length = 0
        found = []
        after, link, lengths = self.next, self.link, self.length
        for symbol in sequence:
            while state and symbol not in after[state]:
                state = link[state]
                length = lengths[state]
            if symbol in after[state]:
                state = after[state][symbol]
                length += 1
            found.append(length)
        return found


def _anchored_runs(batch: pa.RecordBatch, min_words: int):
    """The words of a batch, and of each maximal series of runs with the same
    anchor in one text: the anchor, the text, the first run and their number."""
    text = W.split_words(*W.utf8(batch.column("text")), W.BETWEEN_SPACES)
    count = max(0, len(text.hashes) - min_words + 1)
    size = min(ANCHOR_WORDS, min_words)
    sequences = W.sequence_hashes(text.hashes, size)
    anchors = sequences[:count].copy()
    for i in range(1, min_words - size + 1):
        np.minimum(anchors, sequences[i:i + count], out=anchors)
    texts = np.repeat(np.arange(batch.num_rows), np.diff(text.first))
    whole = np.flatnonzero(texts[:count] == texts[min_words - 1:min_words - 1 + count])
    anchors, texts = anchors[whole], texts[whole]
    new = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (texts[1:] != texts[:-1])][:len(whole)])
    return text, anchors[new], texts[new], whole[new], np.diff(np.r_[new, len(whole)])


def _singly(words: np.ndarray, common: np.ndarray, min_words: int, anchors: np.ndarray, texts: np.ndarray,
            starts: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, ...]:
    """The series of runs, those with a common anchor cut into single runs that have a hash of all their words as anchor."""
    often = np.isin(anchors, common)
    if not often.any():
        return anchors, texts, starts, runs
    times = np.where(often, runs, 1)
    at = np.repeat(np.arange(len(runs)), times)
    starts = starts[at] + np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
    return (np.where(often[at], W.sequence_hashes(words, min_words)[starts], anchors[at]), texts[at], starts,
            np.where(often[at], 1, runs[at]))


def _known_here(codes: np.ndarray, lengths: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Flags for stretches that a smaller id of the same batch holds word for word.

    They are repeats whatever the other batches hold and add nothing to the
    reference, so they needn't meet the others: a passage that very many
    documents share reaches its shard about once per batch.
    """
    if not len(lengths):
        return np.zeros(0, dtype=bool)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(codes)) - np.repeat(first, lengths)
    keys = np.add.reduceat(W.mix(codes.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32))), first)
    order = np.lexsort((ranks, keys))
    new = np.r_[True, keys[order][1:] != keys[order][:-1]]
    lowest = ranks[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    known = np.empty(len(keys), dtype=bool)
    known[order] = ranks[order] > lowest
    return known


def _repeated_anchors(documents: DataFrame, min_words: int) -> DataFrame:
    """The anchors that stand in more than one document, and the number ``n`` of their stretches."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            _, keys, texts, _, _ = _anchored_runs(batch, min_words)
            yield pa.record_batch({"anchor": keys.view(np.int64), "id": batch.column("id").take(pa.array(texts))})

    kind = documents.schema["id"].dataType.simpleString()
    ids = documents.mapInArrow(anchors, f"anchor long, id {kind}").groupBy("anchor").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
    return ids.filter("low < high").select("anchor", "n")


def repeated_spans(documents: DataFrame, min_words: int = 13) -> DataFrame:
    """Stretches of words of (id, version, text) rows that an earlier id also
    holds: ``id``, ``version``, ``start`` and ``end`` in words, with overlaps
    between rows. ``version`` is a whole number that tells apart the texts of one id."""
    kind = documents.schema["id"].dataType.simpleString()
    repeated = _repeated_anchors(documents, min_words).checkpoint()
    common = repeated.filter(F.col("n") > COMMON).select("anchor").toArrow()["anchor"].to_numpy().view(np.uint64)
    shared = documents.sparkSession.sparkContext.broadcast((W.key_filter(repeated, "anchor"), common))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_filter, often = shared.value
        for batch in W.slices(batches):
            text, anchors, texts, starts, runs = _anchored_runs(batch, min_words)
            held = W.may_hold(anchor_filter, anchors)
            anchors, texts, starts, runs = _singly(text.hashes, often, min_words, anchors[held], texts[held], starts[held], runs[held])
            lengths = runs + min_words - 1
            at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            codes = (text.hashes[at] >> np.uint64(32)).astype(np.uint32)
            known = _known_here(codes, lengths, pa.compute.rank(batch.column("id"), tiebreaker="dense").to_numpy()[texts])
            offsets = np.zeros(len(lengths) + 1, np.int32)
            np.cumsum(lengths * 4, out=offsets[1:])
            words = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(codes)])
            starts = starts - text.first[texts]
            yield pa.record_batch({
                "anchor": np.where(known, W.mix(anchors + texts.astype(np.uint64)), anchors).view(np.int64),
                "id": batch.column("id").take(pa.array(texts)), "version": batch.column("version").take(pa.array(texts)),
                "start": starts, "end": starts + lengths,
                "words": pa.compute.if_else(pa.array(known), None, words)})

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor = last = automaton = None
        waiting: list[list[int]] = []
        for batch in batches:
            rows, starts, ends = [], [], []
            columns = (batch.column(x).to_pylist() for x in ("anchor", "id", "start", "end", "words"))
            for row, (key, doc, start, stop, codes) in enumerate(zip(*columns, strict=True)):
                if codes is None:
                    rows.append(row)
                    starts.append(start)
                    ends.append(stop)
                    continue
                words = np.frombuffer(codes, np.uint32).tolist()
                if key != anchor:
                    anchor, last, automaton, waiting = key, doc, SuffixAutomaton(), []
                elif doc != last:
                    for own in waiting:
                        automaton.add(own)
                    last, waiting = doc, []
                known = automaton.matches(words)
                run = None
                for end, length in enumerate(known, 1):
                    if length >= min_words:
                        run = end - min_words if run is None else run
                        if end == len(known) or known[end] < min_words:
                            rows.append(row)
                            starts.append(start + run)
                            ends.append(start + end)
                            run = None
                if min(known[min_words - 1:]) < min_words:
                    waiting.append(words)
            own = batch.select(["id", "version"]).take(pa.array(rows, pa.int64()))
            yield pa.record_batch({"id": own.column("id"), "version": own.column("version"),
                                   "start": pa.array(starts, pa.int64()), "end": pa.array(ends, pa.int64())})

    around = documents.mapInArrow(stretches, f"anchor long, id {kind}, version int, start long, end long, words binary")
    return (around.repartition("anchor").sortWithinPartitions("anchor", "id")
            .mapInArrow(stream, f"id {kind}, version int, start long, end long"))


def without_repeats(documents: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                    min_words: int = 13) -> DataFrame:
    """Per document: id, ``kept_text``, ``n_words`` and ``n_removed``.

    Words lie between ASCII white space and are compared as they are. Every
    word in a run of ``min_words`` words that also stands in a document with
    a smaller id is cut, with the white space after it; all runs are judged on
    the texts as given. Texts without a repeat stay as they are, null texts
    stay null with no words. Rows with equal ids never repeat one another, but
    each may repeat a smaller id. Rows without an id are kept as they are.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.hash(text).alias("version"), F.col(text).alias("text"))
    spans = (repeated_spans(rows.filter("id is not null"), min_words).groupBy("id", "version")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            data, offsets = W.utf8(batch.column("text"))
            own = W.split_words(data, offsets, W.BETWEEN_SPACES)
            spans = batch.column("spans")
            texts = np.repeat(np.arange(batch.num_rows), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            flat = spans.flatten()
            change = np.zeros(len(own.hashes) + 1, np.int64)
            np.add.at(change, own.first[texts] + flat.field("start").to_numpy(), 1)
            np.add.at(change, own.first[texts] + flat.field("end").to_numpy(), -1)
            removed = np.cumsum(change)[:-1] > 0
            gone = np.flatnonzero(removed)
            after = np.r_[own.starts, len(data)][gone + 1]
            after = np.minimum(after, offsets[np.searchsorted(own.first, gone, side="right")])
            edge = np.zeros(len(data) + 1, np.int64)
            np.add.at(edge, own.starts[gone], 1)
            np.add.at(edge, after, -1)
            keep = np.cumsum(edge)[:-1] == 0
            kept_offsets = np.r_[0, np.cumsum(keep)][offsets]
            texts = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(kept_offsets.astype(np.int64)),
                                                     pa.py_buffer(data[keep]))
            counts = np.r_[0, np.cumsum(removed)]
            yield pa.record_batch({
                "id": batch.column("id"),
                "kept_text": pa.compute.if_else(batch.column("text").is_null(), None, texts).cast(pa.string()),
                "n_words": np.diff(own.first), "n_removed": counts[own.first[1:]] - counts[own.first[:-1]]})

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.join(spans, ["id", "version"], "left").select("id", "text", "spans")
            .mapInArrow(cut, f"id {kind}, kept_text string, n_words long, n_removed long")
            .withColumnRenamed("id", id_column))
