"""Byte-level BPE encoding and decoding with a given vocabulary.

The split pattern cuts a text into pieces, and each piece is merged on its own:
again and again the adjacent pair of tokens with the lowest rank, the leftmost
of equals, becomes one token. A segment tree over the byte positions of a piece
keeps that pair at its root, and a merge changes three leaves and the nodes
above them. Many pieces are merged side by side, one tree per row of an array.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import words as W

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = np.int64(1) << 62
_CACHED_PIECES = 400_000
_ROWS = 1 << 14


class BytePairs:
    """A vocabulary of tokens with their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)])
        self.tokens = [b""] * self.size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        pairs = {ranks[token[:i]] * self.size + ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[x] for x in self.pairs.tolist()], np.int64)
        self.cache: dict[str, bytes] = {}

    @classmethod
    def read(cls, path: str) -> BytePairs:
        """From a rank file: a token in base64 and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def __getstate__(self) -> dict:
        return self.__dict__ | {"cache": {}}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``_NONE`` if it makes no token or has no right side."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((right >= 0) & (self.pairs[at] == keys), self.merged[at], _NONE)

    def _merge(self, tokens: np.ndarray) -> np.ndarray:
        """Merge rows of byte tokens, -1 beyond their end, as far as they go;
        a token stays where its first byte was, and -1 in its other places."""
        rows, width = tokens.shape
        leaves = 1 << max(0, (width - 1).bit_length())
        at = np.arange(leaves)
        after = np.broadcast_to(np.arange(1, width + 1), tokens.shape).copy()
        before = np.broadcast_to(np.arange(-1, width - 1), tokens.shape).copy()
        tokens = np.concatenate([tokens, np.full((rows, 1), -1)], axis=1)  # what stands after the last
        tree = np.full((rows, 2 * leaves), _NONE)
        ranks = self._ranks(tokens[:, :-1], tokens[:, 1:])
        tree[:, leaves:leaves + width] = np.where(ranks < _NONE, ranks * leaves + at[:width], _NONE)
        for node in range(leaves - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])

        def update(rows: np.ndarray, place: np.ndarray, ranks: np.ndarray) -> None:
            node = place + leaves
            tree[rows, node] = np.where(ranks < _NONE, ranks * leaves + place, _NONE)
            while node[0] > 1:  # all leaves are equally deep
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        live = np.flatnonzero(tree[:, 1] < _NONE)
        while len(live):
            best = tree[live, 1]
            left, token = best % leaves, best // leaves
            right = after[live, left]
            beyond = after[live, right]
            tokens[live, left] = token
            tokens[live, right] = -1
            after[live, left] = beyond
            inner = beyond < width
            before[live[inner], beyond[inner]] = left[inner]
            update(live, right, np.full(len(live), _NONE))
            update(live, left, self._ranks(token, tokens[live, beyond]))
            first = before[live, left]
            some = first >= 0
            if some.any():
                update(live[some], first[some], self._ranks(tokens[live[some], first[some]], token[some]))
            live = live[tree[live, 1] < _NONE]
        return tokens[:, :-1]

    def _learn(self, pieces: list[str]) -> None:
        """Merge new pieces, those of about equal length together, and keep their ids."""
        encoded = [piece.encode("utf-8", "surrogatepass") for piece in pieces]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        order = np.argsort(lengths, kind="stable")
        start = 0
        while start < len(order):
            width = int(lengths[order[start]])
            room = 1 << (width - 1).bit_length()
            end = int(np.searchsorted(lengths[order], room, side="right"))
            own = order[start:min(end, start + max(1, _ROWS * 16 // room))]
            width = int(lengths[own[-1]])
            tokens = np.full((len(own), width), -1)
            tokens[np.arange(width) < lengths[own, None]] = self.bytes[
                np.frombuffer(b"".join([encoded[i] for i in own]), np.uint8)]
            tokens = self._merge(tokens)
            held = tokens >= 0
            ids, ends = tokens[held].astype(np.int32).tobytes(), (4 * np.cumsum(held.sum(axis=1))).tolist()
            last = 0
            for i, stop in zip(own.tolist(), ends, strict=True):
                self.cache[pieces[i]] = ids[last:stop]
                last = stop
            start += len(own)

    def encode(self, texts: list[str], split: regex.Pattern) -> list[np.ndarray]:
        """The token ids of each text."""
        pieces = [split.findall(text) for text in texts]
        if len(self.cache) > _CACHED_PIECES:
            self.cache.clear()
        self._learn(list(set(chain.from_iterable(pieces)).difference(self.cache)))
        return [np.frombuffer(b"".join(map(self.cache.__getitem__, own)), np.int32) for own in pieces]


class Spelling:
    """Joins what each token id stands for, for many ids at once."""

    def __init__(self, parts: list[bytes]):
        self.lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(parts), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = np.repeat(self.starts[ids] - ends + lengths, lengths)
        at += np.arange(len(at))
        return self.data.take(at).tobytes()


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """The rank file in a folder of tokenizers, by default that in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(documents: DataFrame, vocabulary: str, *, id_column: str = "doc_id", text: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Per row: its id and ``token_ids`` of the whole text, without special
    tokens. A null or empty text has no tokens. ``vocabulary`` is the path of
    a rank file, which the driver reads."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    shared = rows.sparkSession.sparkContext.broadcast(BytePairs.read(vocabulary))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        for batch in W.slices(batches):
            ids = shared.value.encode([x or "" for x in batch.column("text").to_pylist()], split)
            yield pa.record_batch({"id": batch.column("id"),
                                   "token_ids": W.lists(np.concatenate(ids), np.fromiter(map(len, ids), np.int64), pa.int32())})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_column)


def spell(tokens: DataFrame, vocabulary: str, *, id_column: str = "doc_id", ids: str = "token_ids") -> DataFrame:
    """Per row: its id, ``decoded`` (the bytes that the token ids stand for) and
    ``decimals`` (the ids as decimal numbers with one space between). A null
    list counts as empty."""
    rows = tokens.select(F.col(id_column).alias("id"), F.col(ids).alias("ids"))
    parts = BytePairs.read(vocabulary).tokens
    shared = rows.sparkSession.sparkContext.broadcast((Spelling(parts), Spelling([b"%d " % i for i in range(len(parts))])))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded, decimals = shared.value
        for batch in batches:
            for row in range(0, batch.num_rows, 64):
                own = batch.slice(row, 64)
                lists = [np.asarray(x.values) if x.is_valid else np.zeros(0, np.int32) for x in own.column("ids")]
                yield pa.record_batch({"id": own.column("id"),
                                       "decoded": pa.array([decoded.join(x) for x in lists], pa.binary()),
                                       "decimals": pa.array([decimals.join(x)[:-1].decode() for x in lists], pa.string())})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(spelled, f"id {kind}, decoded binary, decimals string").withColumnRenamed("id", id_column)
