"""Near-duplicate documents by weighted MinHash signatures made of darts.

A document is a weighted set: its word shingles, each weighted by how often it
occurs. Every shingle owns a fixed random pattern of darts on a board whose
axes are weight and rank. A document keeps the darts below its weights, each
dart belongs to one coordinate of the signature, and the earliest dart of a
coordinate is its value. So a long document throws about one dart per shingle
in all, instead of one hash per shingle and coordinate.

Two signatures agree in a coordinate with the probability of the documents'
weighted Jaccard similarity. Signatures are cut into bands; texts that share a
band are candidates. Two bits of each coordinate and a sketch of the shingles
tell most dissimilar ones apart, and the similarity of the others is then
computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm import words as W
from cohortlens.session import fresh_work_path

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_CELLS = 1024  # bits of a text's sketch
_ASKING = 128  # texts of a band that are compared with its others in the second round
_BLOCK = 512  # texts, about, that are compared with the others of their band by one task in the last round
# Chances of more than 0, 1, 2, ... darts on a unit square, as 64-bit thresholds (mean one dart).
_MORE = [np.uint64(int((1 - sum(math.exp(-1) / math.factorial(i) for i in range(n + 1))) * 2.0**64)) for n in range(14)]


def _words(texts: pa.Array) -> tuple[W.Words, np.ndarray]:
    """The words of the texts, and a hash of each text's words."""
    text = W.split_words(*W.utf8(texts), W.LETTERS_AND_DIGITS, W.LOWER)
    counts = np.diff(text.first)
    place = np.arange(len(text.hashes)) - np.repeat(text.first[:-1], counts)
    sums = np.r_[np.uint64(0), np.cumsum(W.mix(text.hashes + place.astype(np.uint64) * _STEP), dtype=np.uint64)]
    return text, W.mix(sums[text.first[1:]] - sums[text.first[:-1]] + counts.astype(np.uint64))


def shingles(text: W.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' shingle occurrences, and where those of each text begin.

    The second occurrence of a shingle in a text differs from the first and so
    on, so that sets of occurrences are the texts' weighted sets. A text of
    fewer words than a shingle has one shingle, a text without words none.
    """
    counts = np.diff(text.first)
    hashes = np.zeros(len(text.hashes), np.uint64)
    full = W.sequence_hashes(text.hashes, size)
    hashes[:len(full)] = full
    keep = np.ones(len(hashes), dtype=bool)
    for n in range(1, size):
        keep[text.first[1:][counts >= n] - n] = False  # too near the end of the text
    for n in range(1, size):
        short = text.first[:-1][counts == n]
        keep[short] = True
        hashes[short] = W.sequence_hashes(text.hashes, n)[short] + np.uint64(n)
    hashes = hashes[keep]
    sizes = np.where(counts >= size, counts - size + 1, counts > 0)
    keys = hashes + np.repeat(np.arange(len(counts), dtype=np.uint64) * _STEP, sizes)
    order = np.argsort(keys)
    keys = keys[order]
    same = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    if len(same):
        runs = np.flatnonzero(np.r_[True, np.diff(same) > 1])
        repeat = same - np.repeat(same[runs] - 1, np.diff(np.r_[runs, len(same)]))
        hashes[order[same]] += repeat.astype(np.uint64) * _STEP
    return W.mix(hashes), np.r_[0, np.cumsum(sizes)]


def signatures(elements: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates for every set of
    elements; sets without elements have zeros.

    Darts are thrown on unit squares by rising rank until every coordinate has
    one; enough for that are usually thrown at once.
    """
    found = np.full((len(first) - 1) * size, np.iinfo(np.uint64).max, np.uint64)
    weights = np.diff(first)
    open_sets = np.flatnonzero(weights)
    ranks = np.zeros(len(weights), np.int64)
    wanted = size * math.log(size) + 2 * size
    while len(open_sets):
        rounds = np.ceil(wanted / weights[open_sets]).astype(np.int64)
        for part in np.array_split(np.arange(len(open_sets)), 1 + int((rounds * weights[open_sets]).sum() >> 20)):
            own, depth = open_sets[part], rounds[part]
            squares = weights[own] * depth
            sets = np.repeat(own, squares)
            place = np.arange(len(sets)) - np.repeat(np.cumsum(squares) - squares, squares)
            rank = (ranks[sets] + place // weights[sets]).astype(np.uint64)
            seeds = W.mix(elements[first[sets] + place % weights[sets]] + (rank + np.uint64(1)) * _STEP)
            darts = np.zeros(len(seeds), np.int64)
            for limit in _MORE:
                darts += seeds < limit
            at = np.repeat(np.arange(len(seeds)), darts)
            turn = np.arange(len(at)) - np.repeat(np.cumsum(darts) - darts, darts)
            values = W.mix(seeds[at] ^ ((turn + 1).astype(np.uint64) * _STEP))
            coordinates = ((values >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
            np.minimum.at(found, sets[at] * size + coordinates, (rank[at] << np.uint64(32)) | (values & _LOW))
        ranks[open_sets] += rounds
        open_sets = open_sets[(found.reshape(-1, size)[open_sets] == np.iinfo(np.uint64).max).any(axis=1)]
    found = found.reshape(-1, size)
    found[weights == 0] = 0
    return found


def _bit_planes(found: np.ndarray) -> np.ndarray:
    """The lowest bits of 64 coordinates at a time, then their second lowest bits, as 64-bit values."""
    whole = found[:, :found.shape[1] // 64 * 64]
    planes = [np.packbits((whole >> np.uint64(i)).astype(np.uint8) & 1, axis=1) for i in range(2)]
    return np.hstack(planes).view(np.int64)


def _odd_cells(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set, one bit per cell that tells whether an odd number of its elements fall there, as 64-bit values.

    Elements that two sets share cancel out, so the sets differ in at least as
    many elements as their bits do.
    """
    sets = np.repeat(np.arange(len(first) - 1), np.diff(first))
    cells, counts = np.unique(sets * _CELLS + (elements % np.uint64(_CELLS)).astype(np.int64), return_counts=True)
    odd = np.zeros((len(first) - 1) * _CELLS, np.uint8)
    odd[cells[counts % 2 == 1]] = 1
    return np.packbits(odd).view(np.int64).reshape(-1, _CELLS // 64)


def _may_be_similar(a: str, b: str, size: int, similarity: float) -> str:
    """SQL that is false for most pairs of texts below ``similarity``.

    Texts of that similarity never differ in more than a known share of their
    elements, which their sketches bound from below. Their bit planes also
    agree in as many coordinates as expected, less four standard deviations
    (which misses about one such pair in 30,000).
    """
    groups = size // 64
    chance = similarity + (1 - similarity) / 4
    least = 64 * groups * chance - 4 * math.sqrt(64 * groups * chance * (1 - chance))
    differ = [f"bit_count(({a}.planes[{i}] ^ {b}.planes[{i}]) | ({a}.planes[{i + groups}] ^ {b}.planes[{i + groups}]))" for i in range(groups)]
    cells = [f"bit_count({a}.cells[{i}] ^ {b}.cells[{i}])" for i in range(_CELLS // 64)]
    return (f"{' + '.join(['0', *differ])} <= {64 * groups - least}D and "
            f"greatest(abs({a}.size - {b}.size), {' + '.join(cells)}) <= {(1 - similarity) / (1 + similarity) + 1e-9}D * ({a}.size + {b}.size)")


def _signed(documents: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """id, content (a hash of the words, null without any), the band hashes of the signature, and what tells dissimilar texts apart."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            text, content = _words(batch.column("text"))
            elements, first = shingles(text, size)
            found = signatures(elements, first, bands * rows)
            own, planes, cells = found.reshape(-1, bands, rows), _bit_planes(found), _odd_cells(elements, first)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), own.shape[:2])
            for i in range(rows):
                keys = W.mix(keys * _STEP + own[:, :, i])
            yield pa.record_batch({
                "id": batch.column("id"), "content": pa.array(content.view(np.int64), mask=np.diff(first) == 0),
                "bands": W.lists(keys.ravel().view(np.int64), np.full(len(keys), bands), pa.int64()),
                "sketch": pa.StructArray.from_arrays([
                    W.lists(planes.ravel(), np.full(len(keys), planes.shape[1]), pa.int64()),
                    W.lists(cells.ravel(), np.full(len(keys), cells.shape[1]), pa.int64()),
                    pa.array(np.diff(first))], ["planes", "cells", "size"])})

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(
        sign, f"id {kind}, content long, bands array<long>, sketch struct<planes: array<long>, cells: array<long>, size: long>")


def _sets(documents: DataFrame, contents: DataFrame, size: int) -> DataFrame:
    """content and elements (32 bits each) of the texts whose content is asked for, and perhaps of others."""
    shared = documents.sparkSession.sparkContext.broadcast(W.key_filter(contents, "content"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            text, content = _words(batch.column("text"))
            _, chosen = np.unique(content, return_index=True)
            chosen = chosen[(np.diff(text.first)[chosen] > 0) & W.may_hold(shared.value, content[chosen])]
            elements, first = shingles(_words(batch.column("text").take(pa.array(chosen)))[0], size)
            parts = [np.unique((elements[a:b] >> np.uint64(32)).astype(np.uint32)).view(np.int32)
                     for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
            yield pa.record_batch({
                "content": content[chosen].view(np.int64),
                "elements": W.lists(np.concatenate([np.zeros(0, np.int32), *parts]),
                                    np.fromiter(map(len, parts), np.int64, len(parts)), pa.int32())})

    return documents.mapInArrow(collect, "content long, elements array<int>").groupBy("content").agg(
        F.first("elements").alias("elements"))


def _stored(table: DataFrame) -> DataFrame:
    """The table as written to the shared work folder and read again.

    Unlike a checkpointed one, it brings along nothing of the plans before it,
    which would grow from round to round.
    """
    path = fresh_work_path(table.sparkSession, "near-duplicates")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def merge_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels (node, label) after joining all labels that links (a, b) of
    labels connect: the smallest of each connected set stands for it. Other columns stay."""
    both = _stored(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    parents = _stored(both.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("parent")))
    while True:
        around = both.join(parents.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("parent").alias("near"))
        # A smaller label goes to the node that sees it and to that node's parent, so long chains fold up in a few rounds.
        seen = parents.join(around, parents.node == around.a).select("node", "parent", "near")
        offers = seen.select("node", F.least("parent", "near").alias("next")).union(seen.select("parent", F.least("parent", "near")))
        lower = parents.join(offers.groupBy("node").agg(F.min("next").alias("next")), "node")
        above = parents.select(F.col("node").alias("next"), F.col("parent").alias("top"))
        stepped = lower.join(above, "next").select("node", F.col("top").alias("parent"), (F.col("top") != F.col("parent")).alias("moved"))
        stepped = _stored(stepped)
        parents = stepped.select("node", "parent")
        if not stepped.filter("moved").limit(1).count():
            break
    return labels.join(parents.withColumnRenamed("node", "label"), "label", "left").withColumn(
        "label", F.coalesce("parent", "label")).drop("parent")


def near_duplicate_groups(documents: DataFrame, *, id_column: str = "doc_id", text: str = "text", shingle: int = 5,
                          similarity: float = 0.8, bands: int = 28, rows: int = 7) -> DataFrame:
    """Per row: its id and ``class_id``, the smallest id of its group.

    Groups are the connected sets of texts that are linked by a weighted
    Jaccard similarity of at least ``similarity`` over shingles of ``shingle``
    words (runs of letters and digits, A-Z lower-cased). Texts with the same
    words are copies and always share a group. A text without words, null
    texts too, is a group of its own.

    Texts that share a band are compared in three rounds: first one text of
    each band with its others, then some more, and in the last round all that
    are still in different groups. The first two join most copies, so that few
    pairs are left for the last.
    """
    source = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    signed = _stored(_signed(source, shingle, bands, rows))
    texts = signed.filter("content is not null").groupBy("content").agg(F.first("bands").alias("bands"))
    keyed = texts.select(F.col("content").alias("node"), F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    keyed = _stored(keyed.join(shared, "band"))
    sets = _stored(_sets(source, keyed.select(F.col("node").alias("content")), shingle))
    sketches = signed.groupBy(F.col("content").alias("node")).agg(F.first("sketch").alias("sketch"))
    labels = _stored(sketches.join(keyed, "node", "left_semi").withColumn("label", F.col("node")))
    alike = _may_be_similar("x.sketch", "sketch", bands * rows, similarity)
    for turn in range(3):
        marked = keyed.join(labels, "node").select("band", "node", "label", "sketch")
        counts = marked.groupBy("band", "label").agg(F.count("*").alias("n"))
        marked = _stored(marked.join(counts, ["band", "label"]))
        unsettled = (counts.groupBy("band").agg(F.sum("n").alias("all"), F.max(F.struct("n", "label")).alias("largest"))
                     .filter("all > largest.n").withColumn("blocks", F.ceil((F.col("all") - F.col("largest.n")) / _BLOCK)))
        open_bands = marked.join(unsettled, "band")
        if turn < 2:
            order = Window.partitionBy("band").orderBy(F.xxhash64("node", F.lit(turn)), "node")
            asking = (open_bands.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= (_ASKING if turn else 1))
                      .withColumn("block", F.lit(0)))
            answering = marked.withColumn("block", F.lit(0))
            # Texts of the larger group ask those of the smaller, never a few strays a whole large group.
            chosen = "x.n > n or x.n = n and x.label < label" if turn else "true"
        else:
            # Of two groups the smaller asks, so the largest of a band needn't and every pair meets once.
            asking = open_bands.filter("label <> largest.label").withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
            answering = open_bands.withColumn("block", F.explode(F.expr("sequence(0, cast(blocks as int) - 1)")))
            chosen = "x.n < n or x.n = n and x.label < label"
        asking = asking.groupBy("band", "block").agg(F.collect_list(F.struct("node", "label", "n", "sketch")).alias("asking"))
        asked = answering.join(asking, ["band", "block"]).select("node", "label", F.expr(
            f"transform(filter(asking, x -> x.label <> label and ({chosen}) and {alike}), x -> struct(x.node, x.label))").alias("by"))
        # Two texts often share several bands; a text's bands are put together before its pairs are spelt out.
        pairs = (asked.filter("size(by) > 0").groupBy("node", "label").agg(F.array_distinct(F.flatten(F.collect_list("by"))).alias("by"))
                 .select(F.col("node").alias("a"), F.col("label").alias("la"), F.explode("by").alias("by"))
                 .select("a", "la", F.col("by.node").alias("b"), F.col("by.label").alias("lb")))
        one = sets.select(F.col("content").alias("a"), F.col("elements").alias("ea"))
        two = sets.select(F.col("content").alias("b"), F.col("elements").alias("eb"))
        common = F.size(F.array_intersect("ea", "eb"))
        links = _stored(pairs.join(two, "b").join(one, "a")
                 .filter(common >= similarity * (F.size("ea") + F.size("eb") - common))
                 .select(F.least("la", "lb").alias("a"), F.greatest("la", "lb").alias("b")).distinct())
        if links.limit(1).count():
            labels = _stored(merge_labels(labels, links))
        # A band of few texts has now compared all with all.
        if turn == 1:
            large = keyed.groupBy("band").agg(F.count("*").alias("n")).filter(F.col("n") > _ASKING).select("band")
            keyed = _stored(keyed.join(large, "band"))
            if not keyed.limit(1).count():
                break
    grouped = (signed.select("id", "content")
               .join(labels.select(F.col("node").alias("content"), "label"), "content", "left")
               .select("id", F.coalesce("label", "content").alias("label")))
    lowest = grouped.filter("label is not null").groupBy("label").agg(F.min("id").alias("class_id"))
    return grouped.join(lowest, "label", "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"))
