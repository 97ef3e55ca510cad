"""Nearest neighbours by inner product with an adaptive scan of dimensions.

Vectors are dealt into lists around centres. A query probes the lists whose
centres are nearest and scans each of their vectors in blocks of dimensions.
All vectors are rotated at random first, so the distance over some dimensions
estimates the whole one; after each block a hypothesis test drops candidates
that are too far to be among the nearest with near certainty. The few that
reach the end are ranked by their exact inner product.

An added dimension gives all vectors the same length, which makes the largest
inner product the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_CERTAINTY = 2.1  # standard errors by which a partial distance may exceed its share


class ListIndex:
    """Centres, the rotation and the places of lists in blocks of candidates."""

    def __init__(self, sample: np.ndarray, largest: float, lists: int, rounds: int = 8, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.largest = largest
        size = sample.shape[1] + 1
        self.rotation = np.linalg.qr(rng.normal(size=(size, size)))[0].astype(np.float32)
        self.sample = self.turned(sample, rows=True)
        centres = self.sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
        for _ in range(rounds):
            self.centres = centres
            own = self.near(self.sample)[:, 0]
            sums = np.zeros_like(centres)
            np.add.at(sums, own, self.sample)
            counts = np.bincount(own, minlength=len(centres))
            centres = np.where(counts[:, None] > 0, sums / np.maximum(1, counts)[:, None], centres)
        self.centres = centres
        self.sample_lists = self.near(self.sample)[:, 0]

    def turned(self, vectors: np.ndarray, rows: bool) -> np.ndarray:
        """Rotated vectors; rows of the index are first brought to one length."""
        more = np.sqrt(np.maximum(0, self.largest - np.square(vectors).sum(axis=1))) if rows else np.zeros(len(vectors))
        return np.column_stack([vectors, more]).astype(np.float32) @ self.rotation

    def near(self, turned: np.ndarray, count: int = 1) -> np.ndarray:
        """The ``count`` nearest lists of each vector, nearest first for one."""
        distance = 0.5 * np.square(self.centres).sum(axis=1) - turned @ self.centres.T
        return distance.argmin(axis=1)[:, None] if count == 1 else np.argpartition(distance, count - 1, axis=1)[:, :count]

    def reached(self, turned: np.ndarray, probes: np.ndarray, k: int) -> np.ndarray:
        """An inner product that more than k rows of the probed lists reach, going by those in the sample."""
        k += k // 2 + 1  # the query itself, and some to spare for rows that a test drops wrongly
        if len(self.sample) < k:
            return np.full(len(turned), -np.inf)
        found = np.where(probes[:, self.sample_lists], turned @ self.sample.T, -np.inf)
        return np.partition(found, len(self.sample) - k, axis=1)[:, len(self.sample) - k] - 1e-4 * self.largest


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _packed(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def scan(rows: pa.Table, queries: pa.Table, k: int, block: int = 32, queries_at_once: int = 64) -> pa.Table:
    """The k nearest rows of a block of candidates for each query that probes it."""
    ids, lists = rows["id"].to_numpy(), rows["list"].to_numpy()
    vectors, turned = _matrix(rows["vector"], np.float64), _matrix(rows["turned"], np.float32)
    size, found = turned.shape[1], []
    for start in range(0, len(queries), queries_at_once):
        part = queries.slice(start, queries_at_once)
        own, far = _matrix(part["turned"], np.float32), part["far"].to_numpy()
        probed = np.unpackbits(_matrix(part["probes"], np.uint8), axis=1)[:, lists].astype(bool)
        head = np.square(own[:, :block]).sum(axis=1)[:, None] + np.square(turned[:, :block]).sum(axis=1)
        head -= 2 * own[:, :block] @ turned[:, :block].T
        end = min(block, size)

        def limit(end: int, far: np.ndarray = far) -> np.ndarray:
            """The largest distance over the first dimensions that leaves a candidate a chance."""
            return far * (end / size) * (1 + _CERTAINTY * (end < size) / end**0.5) ** 2 + 1e-4

        q, r = np.nonzero(probed & (head <= limit(end)[:, None]))
        partial = head[q, r]
        while end < size:
            more = slice(end, min(end + block, size))
            partial = partial + np.square(own[q, more] - turned[r, more]).sum(axis=1)
            end = more.stop
            near = partial <= limit(end)[q]
            q, r, partial = q[near], r[near], partial[near]
        query_ids = part["id"].to_numpy()
        other = query_ids[q] != ids[r]
        q, r = q[other], r[other]
        scores = (_matrix(part["vector"], np.float64)[q] * vectors[r]).sum(axis=1)
        order = np.lexsort((ids[r], -scores, q))
        q, r, scores = q[order], r[order], scores[order]
        first = np.searchsorted(q, q)
        best = np.arange(len(q)) - first < k
        found.append(pa.table({"query_id": query_ids[q[best]], "vec_id": ids[r[best]], "score": scores[best]}))
    return pa.concat_tables(found)


def nearest(vectors: DataFrame, queries: DataFrame, *, k: int = 20, id_column: str = "vec_id", vector: str = "embedding",
            sample_rows: int = 8192, probe: float = 0.6, block_rows: int = 8192) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    A row is no neighbour of a query with its own id; equal scores go by the
    smaller id. Vectors that are null, all zero or hold a null or non-finite
    number take no part, nor do those of another length than most. Ids are
    whole numbers. Centres come from at most ``sample_rows`` vectors; every
    vector is indexed. A query probes the share ``probe`` of the lists, or all of them
    if those hold few rows.
    """
    def clean(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        finite = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        return rows.filter(f"id is not null and {finite} and exists(vector, x -> x <> 0)")

    rows, queries = clean(vectors), clean(queries)
    spark = rows.sparkSession
    empty = "query_id long, rank int, vec_id long, score double"
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], empty)
    size = usual["size"]
    rows, queries = rows.filter(F.size("vector") == size), queries.filter(F.size("vector") == size)
    count = usual["count"]
    largest = rows.agg(F.max(F.expr("aggregate(vector, 0D, (s, x) -> s + x * x)"))).first()[0]
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()
    sample = np.array(sample["vector"].to_pylist(), float)
    index = ListIndex(sample, largest, min(4096, 1 + int(2 * count**0.5)))
    lists = len(index.centres)
    shared = spark.sparkContext.broadcast(index)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("vector").flatten().to_numpy().reshape(-1, size)
            turned = shared.value.turned(own, rows=True)
            yield pa.record_batch({"id": batch.column("id"), "list": shared.value.near(turned)[:, 0].astype(np.int32),
                                   "vector": _packed(own), "turned": _packed(turned)})

    dealt = rows.mapInArrow(deal, "id long, list int, vector binary, turned binary").checkpoint()
    counts = np.zeros(lists, np.int64)
    for row in dealt.groupBy("list").count().collect():
        counts[row["list"]] = row["count"]
    # Lists lie one after the other; a block is a stretch of rows, so a very long list spans several.
    starts = np.cumsum(counts) - counts
    places = spark.createDataFrame([(i, int(a), int(n)) for i, (a, n) in enumerate(zip(starts, counts, strict=True))],
                                   "list int, start long, n long")
    place = F.col("start") + F.pmod(F.xxhash64("id"), F.greatest("n", F.lit(1)))
    blocks = dealt.join(F.broadcast(places), "list").select(
        F.floor(place / block_rows).cast("int").alias("block"), "id", "list", "vector", "turned")
    bounds = starts // block_rows, np.maximum(starts, starts + counts - 1) // block_rows

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, width = shared.value, int(bounds[1].max()) + 1
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                own = part.column("vector").flatten().to_numpy().reshape(-1, size)
                turned = index.turned(own, rows=False)
                probes = np.zeros((len(own), lists), dtype=bool)
                np.put_along_axis(probes, index.near(turned, max(1, round(probe * lists))), True, axis=1)
                probes[probes @ counts <= 4 * k] = True  # too few rows to choose from
                far = np.square(own).sum(axis=1) + index.largest - 2 * index.reached(turned, probes, k)
                asked = np.zeros((len(own), width + 1), np.int64)
                for edge, step in ((bounds[0], 1), (bounds[1] + 1, -1)):
                    q, own_list = np.nonzero(probes & (counts > 0))
                    np.add.at(asked, (q, edge[own_list]), step)
                q, block = np.nonzero(np.cumsum(asked, axis=1)[:, :width])
                yield pa.record_batch({
                    "block": block.astype(np.int32), "id": part.column("id").take(pa.array(q)), "far": far[q],
                    "vector": _packed(own[q]), "turned": _packed(turned[q]), "probes": _packed(np.packbits(probes, axis=1)[q])})

    asked = queries.mapInArrow(ask, "block int, id long, far double, vector binary, turned binary, probes binary")
    # Queries of a block are cut into parts too, each of which meets the block's rows.
    parts = 1 + queries.count() // block_rows
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    blocks = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def meet(rows: pa.Table, asking: pa.Table) -> pa.Table:
        if not len(rows) or not len(asking):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        return scan(rows.combine_chunks(), asking.combine_chunks(), k)

    found = (blocks.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
             .applyInArrow(meet, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
