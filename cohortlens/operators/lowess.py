"""Robust locally weighted linear regression (LOWESS) as a Spark job.

Method: W. S. Cleveland, "Robust Locally Weighted Regression and Smoothing
Scatterplots", JASA 74 (1979): a tricube-weighted straight line around every
x over the nearest ``frac`` of the rows, refitted with bisquare robustness
weights computed from the median absolute residual.

Distribution.  Distance weights depend only on x, so every fit reduces
exactly to per-x sums of the robustness weights ``R = sum(r)`` and
``Y = sum(r * y)``.  The job therefore

1. collapses the rows once into ``(group, x, y, count)`` with a partially
   aggregated ``groupBy`` (rows with equal x and y share every weight and
   residual), and writes that table to the checkpoint folder;
2. per pass, aggregates it to one row per ``(group, x)`` and fits the line at
   every x of a group from those sums: the per-group input is the group's
   distinct x values only (years, grid cells or measurements), over which a
   window slides, so memory grows with their number and not with its square;
3. joins the fit back, takes the exact median of the absolute residuals per
   group with ``percentile(e, 0.5, count)`` (its memory is bounded by the
   distinct residual values, and it is partially aggregated), and derives the
   next pass's weights.

Each pass's fit is checkpointed so the plan does not grow with the passes.
For continuous x at very large n, ``grid_step`` rounds x to a grid and
``approximate=True`` takes the median of residuals rounded to about four digits,
of which there are few different ones.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_GROUP = "_group"

# Relative size below which six median residuals count as zero.
ZERO_SCALE = 1e-7


def _tricube(u: np.ndarray) -> np.ndarray:
    rest = np.maximum(1.0 - u * u * u, 0.0)
    return rest * rest * rest


def neighbourhood_radius(xs: np.ndarray, counts: np.ndarray, k: int) -> np.ndarray:
    """Distance from every x to its k-th nearest row, for ascending ``xs``.

    The k nearest rows fill a window of neighbouring x.  A window that starts
    at ``lo`` reaches to the first x by which it holds k rows; as ``lo`` grows,
    its left arm shrinks and its right arm grows, so bisection finds where the
    longer of the two is shortest.
    """
    total = np.cumsum(counts)
    end = np.searchsorted(total, total - counts + k)
    reach = np.append(xs, np.inf)[np.minimum(end, len(xs))]
    at = np.arange(len(xs))
    low, high = np.zeros(len(xs), np.int64), at.copy()  # the first start whose right arm is the longer one
    while (low < high).any():
        middle = (low + high) // 2
        longer = reach[middle] - xs >= xs - xs[middle]
        low, high = np.where(longer, low, np.minimum(middle + 1, high)), np.where(longer, middle, high)
    arm = lambda start: np.maximum(xs - xs[start], reach[start] - xs)
    return np.minimum(arm(low), arm(np.maximum(low - 1, 0)))


def local_line_fit(xs: np.ndarray, counts: np.ndarray, r_sum: np.ndarray, ry_sum: np.ndarray,
                   k: int, previous: np.ndarray, cells: int = 1 << 18) -> np.ndarray:
    """Fit at every distinct x of one group, ascending, from its per-x sums.

    ``counts`` are row counts (they set the neighbourhood radius), ``r_sum``
    and ``ry_sum`` the sums of robustness weights and weighted y at each x.
    Where every weight is 0 the previous fit is kept; where the line is
    undetermined (a single x carries weight) the weighted mean is used.
    The window slides over x in blocks of at most ``cells`` pairs of x, or one row of them.
    """
    h = neighbourhood_radius(xs, counts, k)
    first, last = np.searchsorted(xs, xs - h), np.searchsorted(xs, xs + h, side="right")
    fit = np.empty(len(xs))
    start = 0
    while start < len(xs):
        stop = min(len(xs), start + math.isqrt(cells))
        while stop - start > 1 and (stop - start) * (last[stop - 1] - first[start]) > cells:
            stop = (start + stop) // 2
        own, near = slice(start, stop), slice(first[start], last[stop - 1])
        fit[own] = _lines(xs[own], h[own], xs[near], r_sum[near], ry_sum[near], previous[own])
        start = stop
    return fit


def _lines(at: np.ndarray, h: np.ndarray, xs: np.ndarray, r_sum: np.ndarray, ry_sum: np.ndarray,
           previous: np.ndarray) -> np.ndarray:
    """The weighted line through the sums at ``xs``, taken at each of ``at``."""
    dx = xs[None, :] - at[:, None]
    dist = np.abs(dx)
    with np.errstate(divide="ignore", invalid="ignore"):
        w = np.where(h[:, None] > 0, _tricube(dist / np.where(h > 0, h, 1.0)[:, None]), (dist == 0).astype(float))
        wr = w * r_sum
        wy = w * ry_sum
        s0 = wr.sum(axis=1)
        t0 = wy.sum(axis=1)
        s1 = np.einsum("ij,ij->i", wr, dx)
        t1 = np.einsum("ij,ij->i", wy, dx)
        s2 = np.einsum("ij,ij,ij->i", wr, dx, dx)
        den = s0 * s2 - s1 * s1
        line = (s2 * t0 - s1 * t1) / den
        mean = t0 / s0
    undetermined = den <= 1e-12 * s0 * s2
    fit = np.where(undetermined, mean, line)
    return np.where(s0 > 0, fit, previous)


def _fit_schema(group_cols: list[T.StructField]) -> T.StructType:
    return T.StructType(group_cols + [
        T.StructField("x", T.DoubleType()),
        T.StructField("fit", T.DoubleType()),
    ])


def _make_group_fitter(group_names: list[str]):
    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("x", kind="stable")
        xs = pdf["x"].to_numpy(dtype=float)
        prev = pdf["prev"].to_numpy(dtype=float, na_value=np.nan)
        s = pdf["s"].iloc[0]
        if s is not None and not pd.isna(s) and s == 0:
            fitted = prev
        else:
            fitted = local_line_fit(
                xs,
                pdf["c"].to_numpy(dtype=float),
                pdf["R"].to_numpy(dtype=float),
                pdf["Y"].to_numpy(dtype=float),
                int(pdf["k"].iloc[0]),
                prev,
            )
        out = pdf[group_names + ["x"]].copy()
        out["fit"] = fitted
        return out
    return fit_group


def _cut(df: DataFrame) -> DataFrame:
    """Cut lineage through the checkpoint folder (reliable, survives the loss
    of an executor)."""
    return df.checkpoint(eager=True)


def lowess(points: DataFrame, x: str, y: str, group: list[str] | None = None,
           frac: float = 0.3, robust_passes: int = 3, grid_step: float | None = None,
           approximate: bool = False, weight: str | None = None) -> DataFrame:
    """Robust LOWESS of ``y`` on ``x``, separately per ``group``.

    Returns one row per group and distinct x: the group columns, ``x``
    (double; the grid cell when ``grid_step`` is set), ``fitted`` from the
    last of ``robust_passes + 1`` fits, and ``n_rows``, the rows at that x.
    Rows with a NULL or non-finite x or y are left out.  ``weight`` names a
    column that tells how many rows each row stands for; the fit is also taken
    at an x where that is 0.
    """
    group = list(group or [])
    xv = F.col(x).cast("double")
    if grid_step:
        xv = F.round(xv / F.lit(grid_step)) * F.lit(grid_step)
    yv = F.col(y).cast("double")
    finite = (xv.isNotNull() & yv.isNotNull() & ~F.isnan(xv) & ~F.isnan(yv)
              & (F.abs(xv) != float("inf")) & (F.abs(yv) != float("inf")))
    gcols = [F.col(g) for g in group] if group else [F.lit(0).alias(_GROUP)]
    gnames = group if group else [_GROUP]
    times = F.col(weight) if weight else F.lit(1)
    rows = points.filter(finite).select(*gcols, xv.alias("x"), yv.alias("y"), times.cast("bigint").alias("cnt"))
    base = rows if approximate else rows.groupBy(*gnames, "x", "y").agg(F.sum("cnt").alias("cnt"))
    base = _cut(base)

    per_x = base.groupBy(*gnames, "x").agg(F.sum("cnt").alias("c"))
    sizes = (base.groupBy(*gnames)
             .agg(F.sum("cnt").alias("n"),
                  (F.sum(F.col("cnt") * F.abs(F.col("y"))) / F.sum("cnt")).alias("y_scale"))
             .select(*gnames, "n", "y_scale",
                     F.least(F.greatest(F.floor(F.lit(frac) * F.col("n") + F.lit(1e-10)),
                                        F.lit(2)), F.col("n")).cast("bigint").alias("k")))
    per_x = per_x.join(sizes.select(*gnames, "n", "k"), gnames)

    group_fields = [f for f in per_x.schema.fields if f.name in gnames]
    fit_schema = _fit_schema(group_fields)
    fitter = _make_group_fitter(gnames)

    summary = (base.groupBy(*gnames, "x")
               .agg(F.sum("cnt").cast("double").alias("R"),
                    F.sum(F.col("cnt") * F.col("y")).alias("Y"))
               .join(per_x, gnames + ["x"])
               .withColumn("prev", F.lit(None).cast("double"))
               .withColumn("s", F.lit(None).cast("double")))
    fit = _cut(summary.groupBy(*gnames).applyInPandas(fitter, fit_schema))

    for _ in range(robust_passes):
        resid = (base.join(fit, gnames + ["x"])
                 .withColumn("e", F.abs(F.col("y") - F.col("fit"))))
        e = F.coalesce(F.exp(F.round(F.log("e"), 4)), F.lit(0.0)) if approximate else F.col("e")
        med = F.percentile(e, F.lit(0.5), F.col("cnt"))
        # A median residual below 1e-7 of the mean |y| is rounding noise of an
        # exact fit and counts as zero, which stops the robustness passes.
        scale = (resid.groupBy(*gnames).agg(med.cast("double").alias("s_raw"))
                 .join(sizes.select(*gnames, "y_scale"), gnames)
                 .select(*gnames, F.when(F.lit(6.0) * F.col("s_raw") < F.lit(ZERO_SCALE) * F.col("y_scale"),
                                         F.lit(0.0)).otherwise(F.col("s_raw")).alias("s")))
        six_s = F.lit(6.0) * F.col("s")
        r = (F.when(F.col("s") == 0, F.lit(1.0))
             .when(F.col("e") < six_s, F.pow(1 - F.pow(F.col("e") / six_s, 2), 2))
             .otherwise(F.lit(0.0)))
        summary = (resid.join(scale, gnames)
                   .withColumn("r", r)
                   .groupBy(*gnames, "x")
                   .agg(F.sum(F.col("cnt") * F.col("r")).alias("R"),
                        F.sum(F.col("cnt") * F.col("r") * F.col("y")).alias("Y"),
                        F.first("fit").alias("prev"),
                        F.first("s").alias("s"))
                   .join(per_x, gnames + ["x"]))
        fit = _cut(summary.groupBy(*gnames).applyInPandas(fitter, fit_schema))

    result = (fit.join(per_x, gnames + ["x"])
              .select(*gnames, "x", F.col("fit").alias("fitted"), F.col("c").alias("n_rows")))
    return result.drop(_GROUP) if not group else result
