"""Find stretches of a text that repeat themselves with a fixed period.

How far two places of a text agree is answered by a grammar that recompression
builds: blocks of equal symbols become one symbol, then pairs of neighbours do, and
so on in turns until all symbols differ. Equal stretches are cut in the same places
wherever they stand, up to their ends, so a question climbs the levels while the
places agree and comes down again, with a few steps a level.

A stretch of period p that is long enough holds a point of a grid whose width grows
with p; together these grids are a harmonic series. At each point the words p apart
are compared, and where some agree, the grammar tells how far the stretch reaches.
All texts of an Arrow batch share one grammar, with a symbol of its own between texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import words as W

_POINTS = 1 << 20
_COMPARED = 4


class Level(NamedTuple):
    """One sequence of the grammar. ``parent`` is the place of each symbol's group
    one level up and ``child`` the first place of each group; ``blocks`` tells
    whether the groups are blocks of equal symbols or pairs."""

    symbols: np.ndarray
    parent: np.ndarray
    child: np.ndarray
    blocks: bool

    def backwards(self) -> Level:
        last = np.r_[self.child[1:], len(self.symbols)] - 1
        return Level(self.symbols[::-1], (len(self.child) - 1 - self.parent)[::-1],
                     (len(self.symbols) - 1 - last)[::-1], self.blocks)

    def equal_ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many equal symbols both places can pass at once: what both blocks
        have left, one symbol between pairs, none if the symbols differ."""
        same = self.symbols[a] == self.symbols[b]
        if not self.blocks:
            return same.astype(np.int64)
        ends = np.r_[self.child[1:], len(self.symbols)]
        return np.where(same, np.minimum(ends[self.parent[a]] - a, ends[self.parent[b]] - b), 0)


def _level(symbols: np.ndarray, heads: np.ndarray, blocks: bool) -> Level:
    child = np.flatnonzero(heads)
    return Level(symbols, np.cumsum(heads) - 1, child, blocks)


def recompress(symbols: np.ndarray) -> list[Level]:
    """The levels of the grammar, lowest first. The first and the last symbol must
    stand nowhere else. Above the highest level all symbols differ."""
    coin = np.random.default_rng(1)
    distinct, symbols = np.unique(symbols, return_inverse=True)
    size, levels = len(distinct), []
    while size < len(symbols):
        heads = np.r_[True, symbols[1:] != symbols[:-1]]
        if not heads.all():
            level = _level(symbols, heads, blocks=True)
            lengths = np.diff(np.r_[level.child, len(symbols)])
            distinct, symbols = np.unique(symbols[heads] * (lengths.max() + 1) + lengths, return_inverse=True)
            size = len(distinct)
            levels.append(level)
        left = coin.random(size) < 0.5  # a pair is a left symbol before a right one
        second = np.r_[False, left[symbols[:-1]] & ~left[symbols[1:]]]
        if second.any():
            level = _level(symbols, ~second, blocks=False)
            paired = np.r_[second[1:], False][level.child]
            after = symbols[np.minimum(level.child + 1, len(symbols) - 1)]
            distinct, symbols = np.unique(symbols[level.child] * (size + 1) + np.where(paired, after + 1, 0), return_inverse=True)
            size = len(distinct)
            levels.append(level)
    return levels


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of different places, how many symbols from them on are equal."""
    start, a, b = a, a.copy(), b.copy()
    live, turned = np.arange(len(a)), []
    for level in levels:
        x, y = a[live], b[live]
        inside = (level.child[level.parent[x]] != x) | (level.child[level.parent[y]] != y)
        steps = np.where(inside, level.equal_ahead(x, y), 0)  # to the end of the group
        x, y = x + steps, y + steps
        on = ((level.symbols[x] == level.symbols[y])
              & (level.child[level.parent[x]] == x) & (level.child[level.parent[y]] == y))
        a[live], b[live] = np.where(on, level.parent[x], x), np.where(on, level.parent[y], y)
        turned.append(live[~on])
        live = live[on]
    for level, at_this in zip(reversed(levels), reversed(turned), strict=True):
        x, y = level.child[a[live]], level.child[b[live]]
        steps = level.equal_ahead(x, y)
        a[live], b[live] = x + steps, y + steps
        live = np.r_[live, at_this]
    return a - start


def _grid(first: np.ndarray, least: int, times: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """All grid points as (text, place in the text, period, words to compare), in
    bounded portions. A stretch of period p with ``least`` words and ``times`` p agrees
    with itself p words on over max(least - p, (times - 1) p) words."""
    sizes = np.diff(first)
    periods = np.where(sizes >= least, sizes // times, 0)
    compared = max(1, min([_COMPARED, *(max(least - p, (times - 1) * p) for p in range(1, least + 1))]))
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    width = np.maximum(least - period, (times - 1) * period) - compared + 1
    points = np.maximum(0, (sizes[text] - period - compared) // width + 1)
    ends = np.cumsum(points)
    at = 0
    while at < len(text):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _POINTS, side="right")))
        own = slice(at, end)
        n = points[own]
        place = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * np.repeat(width[own], n)
        yield np.repeat(text[own], n), place, np.repeat(period[own], n), compared
        at = end


def periodic_runs(words: np.ndarray, first: np.ndarray, least: int, times: int) -> np.ndarray:
    """All maximal stretches as rows (text, start, length, period), in this order.
    ``first[i]:first[i + 1]`` are the words of text i."""
    found = []
    for text, place, period, compared in _grid(first, least, times):
        at = first[text] + place
        for i in range(compared):
            same = words[at + i] == words[at + period + i]
            text, at, period = text[same], at[same], period[same]
        found.append(np.stack([text, at, period]))
    text, at, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    if not len(text):
        return np.zeros((0, 4), np.int64)

    own, which = np.unique(text, return_inverse=True)  # only these texts need a grammar
    sizes = first[own + 1] - first[own]
    begins = np.cumsum(sizes + 1) - sizes  # one place is left free before each text
    total = int(begins[-1] + sizes[-1]) + 1
    _, codes = np.unique(words, return_inverse=True)
    symbols = np.arange(total) + len(words)
    places = np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
    symbols[places] = codes[places - np.repeat(begins - first[own], sizes)]
    levels = recompress(symbols)
    mirrored = [level.backwards() for level in levels]

    runs = []
    at = at - first[text] + begins[which]
    for i in range(0, len(at), _POINTS):
        x, p, w = at[i:i + _POINTS], period[i:i + _POINTS], which[i:i + _POINTS]
        start = x - agreement(mirrored, total - x, total - x - p)
        end = x + p + agreement(levels, x, x + p)
        long = end - start >= np.maximum(least, times * p)
        runs.append(np.unique(np.stack([own[w], start - begins[w], end - start, p], axis=1)[long], axis=0))
    runs = np.unique(np.concatenate(runs), axis=0)
    # A stretch is also found with the multiples of its smallest period, which come after it.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    return runs[new]


def _without(data: bytes, starts: np.ndarray, ends: np.ndarray, runs: np.ndarray) -> str:
    """The words outside the repeats of any run, joined by one space."""
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, runs[:, 1] + runs[:, 2], -1)
    kept = np.cumsum(change[:-1]) == 0
    return b" ".join([data[a:b] for a, b in zip(starts[kept].tolist(), ends[kept].tolist(), strict=True)]).decode()


def find_runs(documents: DataFrame, *, least: int = 24, times: int = 3, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, ``n_words``, ``runs`` and ``collapsed``.

    Words lie between ASCII white space and are compared by 64 bits of their hash.
    A run is a stretch of at least ``least`` words and ``times`` periods in which words
    one period apart are equal and which no word beside it continues. It has ``start``
    (the number of its first word, from 0), ``length`` and its smallest ``period``, and
    runs are in the order of start, then period. ``collapsed`` is the text without the
    words that a run repeats after its first period, the others joined by one space; it
    is the text itself if there is no run. Whole texts are searched. A null text has no
    words and stays null. Rows with equal or unset ids are searched one by one.
    """
    if least < 2 or times < 2:
        raise ValueError("a run needs two words and two periods at least")
    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            data, offsets = W.utf8(batch.column("text"))
            words = W.split_words(data, offsets, W.BETWEEN_SPACES)
            runs = periodic_runs(words.hashes, words.first, least, times)
            texts = batch.column("text").to_pylist()
            edges = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
            whole = data.tobytes()
            for i in np.unique(runs[:, 0]).tolist():
                own = slice(words.first[i], words.first[i + 1])
                texts[i] = _without(whole, words.starts[own], words.ends[own], runs[edges[i]:edges[i + 1]])
            values = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], fields=list(run))
            yield pa.record_batch({
                "id": batch.column("id"), "n_words": pa.array(np.diff(words.first).astype(np.int64)),
                "runs": pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), values), "collapsed": pa.array(texts, pa.string())})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(searched, f"id {kind}, n_words long, runs array<struct<start long, length long, period long>>, "
                                     "collapsed string").withColumnRenamed("id", id_column)
