"""How certain a robust trend is: a bootstrap band around it.

A resample draws as many rows as there are, with replacement. Rows with equal x
and y are alike, so a resample is a table of random counts per cell (x, y):
independent Poisson counts with the cell's size as mean, which is how often rows are
drawn but for a total that varies by its square root.

The counts of a cell depend only on the cell and the seed. So no table of cells times
resamples is ever kept: the cells lie in blocks of equal x, and each pass over them
draws the counts anew and returns only sums per block and resample. All resamples are
fitted side by side by the rules of ``lowess``. Its exact median of the residuals takes
two passes: the first counts residuals in bins of about 5%, the second returns those in
the bins that hold the middle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.lowess import ZERO_SCALE, local_line_fit

CELLS_PER_BLOCK = 1_000
CELLS_PER_TASK = 8_192
# Up to so many distinct x, their fits are sent to every task instead of shuffled.
FEW_X = 2_000
FITS_PER_TASK = 25

# Bins of a residual: 16 for each power of two from 2^-40 to 2^40; the outermost take the rest.
_FIRST_BIN, _BINS = (1023 - 40) << 4, 80 << 4

_COUNTS = "resample int, value double, count long"
_SUMS = "resample int, x double, c double, a double, r double, ry double, fit double, s double"
_FITS = "resample int, x double, fit double, y_scale double"


def resampled_counts(x: float, ys: np.ndarray, sizes: np.ndarray, resamples: int, seed: int = 0) -> np.ndarray:
    """How often each resample (column) draws each cell (row) at ``x``."""
    at = np.float64(x).view(np.uint64)
    return np.stack([np.random.default_rng([seed, at, y]).poisson(n, resamples)
                     for y, n in zip(ys.view(np.uint64), sizes, strict=True)])


def _blocks(cells: DataFrame, tasks: int) -> DataFrame:
    """The cells (x, y, n) as rows of one x with arrays of y and n."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = np.arange(len(batch)) // CELLS_PER_BLOCK
            yield batch.groupby(["x", part])[["y", "n"]].agg(list).reset_index(level="x")

    return cells.repartitionByRange(tasks, "x", "y").mapInPandas(pack, "x double, y array<double>, n array<long>")


def _bins(residuals: np.ndarray) -> np.ndarray:
    return np.clip((residuals.view(np.int64) >> 48) - _FIRST_BIN, 0, _BINS - 1)


def _at_ranks(counts: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per resample: ``low`` and ``high``, the values that hold the ranks ``low_rank``
    and ``high_rank``, and ``below``, how many rows have a value less than ``low``."""
    upto = F.sum("count").over(Window.partitionBy("resample").orderBy("value"))
    summed = counts.groupBy("resample", "value").agg(F.sum("count").alias("count")).withColumn("upto", upto).join(ranks, "resample")
    below = F.col("upto") - F.col("count")
    holds = {name: (below <= F.col(f"{name}_rank")) & (F.col(f"{name}_rank") < F.col("upto")) for name in ("low", "high")}
    return summed.groupBy("resample").agg(
        *[F.max(F.when(held, F.col("value"))).alias(name) for name, held in holds.items()],
        F.max(F.when(holds["low"], below)).alias("below"))


class _Resamples:
    """The passes over the blocks, each with the state of the fits at the block's x."""

    def __init__(self, blocks: DataFrame, few_x: bool, resamples: int, seed: int):
        self.blocks, self.join, self.resamples, self.seed = blocks, "broadcast" if few_x else "merge", resamples, seed

    def _pass(self, state: DataFrame, work: Callable, schema: str) -> DataFrame:
        """``work`` over an iterator of (x, ys, counts, one array per column of ``state``)."""
        names = [c for c in state.columns if c not in ("resample", "x")]
        rows = F.array_sort(F.collect_list(F.struct("resample", *names)))
        by_x = state.groupBy("x").agg(rows.alias("state")).select("x", *[F.col("state")[c].alias(c) for c in names])
        resamples, seed = self.resamples, self.seed

        def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
            for batch in batches:
                for x, ys, sizes, *arrays in batch.itertuples(index=False):
                    ys = np.asarray(ys, float)
                    yield x, ys, resampled_counts(x, ys, sizes, resamples, seed), *[np.asarray(a, float) for a in arrays]

        return self.blocks.join(by_x.hint(self.join), "x").select("x", "y", "n", *names).mapInPandas(
            lambda batches: work(blocks(batches)), schema)

    def sums(self, state: DataFrame) -> DataFrame:
        """Per resample and x: rows, sum of |y|, and the sums of the robustness weights
        and of weighted y. An infinite scale ``s`` gives every row the weight 1."""

        def work(blocks: Iterator[tuple]) -> Iterator[pd.DataFrame]:
            for x, ys, counts, fit, s in blocks:
                with np.errstate(divide="ignore", invalid="ignore"):
                    u = np.abs(ys[:, None] - fit) / (6.0 * s)
                weights = counts * np.where((s == 0) | np.isinf(s), 1.0, np.where(u < 1, (1 - u * u) ** 2, 0.0))
                yield pd.DataFrame({"resample": np.arange(len(fit)), "x": x, "c": counts.sum(axis=0), "a": np.abs(ys) @ counts,
                                    "r": weights.sum(axis=0), "ry": ys @ weights, "fit": fit, "s": s})

        return self._pass(state.select("resample", "x", "fit", "s"), work, _SUMS).groupBy("resample", "x").agg(
            *[F.sum(c).alias(c) for c in ("c", "a", "r", "ry")], F.first("fit").alias("fit"), F.first("s").alias("s"))

    def median_residuals(self, fits: DataFrame) -> DataFrame:
        """The exact median ``s`` of the absolute residuals per resample."""

        def count_bins(blocks: Iterator[tuple]) -> Iterator[pd.DataFrame]:
            total = None
            for _, ys, counts, fit in blocks:
                at = _bins(np.abs(ys[:, None] - fit)) + np.arange(len(fit)) * _BINS
                found = np.bincount(at.ravel(), (counts * ~np.isnan(fit)).ravel(), len(fit) * _BINS)
                total = found if total is None else total + found
            if total is not None:
                held = np.flatnonzero(total)
                yield pd.DataFrame({"resample": held // _BINS, "value": held % _BINS, "count": total[held]}).astype({"count": int})

        def middle(blocks: Iterator[tuple]) -> Iterator[pd.DataFrame]:
            for _, ys, counts, fit, low, high in blocks:
                residuals = np.abs(ys[:, None] - fit)
                bins = _bins(residuals)
                cell, resample = np.nonzero((counts > 0) & (low <= bins) & (bins <= high) & ~np.isnan(fit))
                yield pd.DataFrame({"resample": resample, "value": residuals[cell, resample], "count": counts[cell, resample]})

        binned = self._pass(fits.select("resample", "x", "fit"), count_bins, _COUNTS).groupBy("resample", "value").agg(
            F.sum("count").alias("count")).checkpoint()
        ranks = binned.groupBy("resample").agg(F.sum("count").alias("n")).selectExpr(
            "resample", "(n - 1) div 2 as low_rank", "n div 2 as high_rank")
        held = _at_ranks(binned, ranks).join(ranks, "resample").checkpoint()
        near = self._pass(fits.join(held, "resample", "left").select("resample", "x", "fit", "low", "high"), middle, _COUNTS)
        left = held.selectExpr("resample", "low_rank - below as low_rank", "high_rank - below as high_rank")
        return _at_ranks(near, left).selectExpr("resample", "low / 2 + high / 2 as s")


def _fit_resample(frac: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def fit(sums: pd.DataFrame) -> pd.DataFrame:
        sums = sums.sort_values("x")
        x, c, r, ry, fitted = (sums[name].to_numpy(float, na_value=np.nan) for name in ("x", "c", "r", "ry", "fit"))
        n = c.sum()
        if sums["s"].iloc[0] != 0:
            fitted = local_line_fit(x, c, r, ry, int(min(max(math.floor(frac * n + 1e-10), 2), n)), fitted)
        return sums[["resample", "x"]].assign(fit=fitted, y_scale=sums["a"].sum() / n if n else np.nan)
    return fit


def lowess_band(points: DataFrame, x: str, y: str, *, resamples: int = 600, coverage: float = 0.9, seed: int = 0,
                frac: float = 0.3, robust_passes: int = 3) -> DataFrame:
    """Per distinct x: ``lower`` and ``upper``, between which the fitted value lies in the
    share ``coverage`` of the resamples. The fit is taken at every x of the points, also
    where a resample has no row; a resample that gives an x no value is left out there.
    Rows with a NULL or non-finite x or y take no part."""
    finite = [f"{c} is not null and not isnan({c}) and abs({c}) < double('infinity')" for c in ("x", "y")]
    cells = (points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).filter(" and ".join(finite))
             .select((F.col("x") + 0.0).alias("x"), (F.col("y") + 0.0).alias("y")).groupBy("x", "y").agg(F.count("*").alias("n"))
             .checkpoint())
    size = cells.agg(F.count("*").alias("cells"), F.count_distinct("x").alias("xs")).first()
    blocks = _blocks(cells, size.cells // CELLS_PER_TASK + 1).checkpoint()
    drawn = _Resamples(blocks, size.xs <= FEW_X, resamples, seed)

    state = cells.select("x").distinct().select(
        F.explode(F.sequence(F.lit(0), F.lit(resamples - 1))).alias("resample"), "x",
        F.lit(None).cast("double").alias("fit"), F.lit(math.inf).alias("s"))
    for further in range(robust_passes, -1, -1):
        sums = drawn.sums(state).repartition(resamples // FITS_PER_TASK + 1, "resample")
        fits = sums.groupBy("resample").applyInPandas(_fit_resample(frac), _FITS).checkpoint()
        if further:
            # as in lowess, a tiny median is the rounding noise of an exact fit
            s = F.when(F.lit(6.0) * F.col("s") < F.lit(ZERO_SCALE) * F.col("y_scale"), 0.0).otherwise(F.col("s"))
            state = fits.join(drawn.median_residuals(fits), "resample", "left").withColumn("s", s)

    tail = (1 - coverage) / 2
    bounds = F.percentile("fit", F.array(F.lit(tail), F.lit(1 - tail)))
    return (fits.filter("fit is not null and not isnan(fit)").groupBy("x").agg(bounds.alias("bounds"))
            .select("x", F.col("bounds")[0].alias("lower"), F.col("bounds")[1].alias("upper")))
