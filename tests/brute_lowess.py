"""Row-by-row LOWESS written straight from the method's definition, used to
check the distributed fit."""

from __future__ import annotations

import numpy as np


def brute_lowess(x, y, frac=0.3, passes=4):
    """Fitted value at every row, recomputing every weight row by row."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    n = len(x)
    k = min(max(int(np.floor(frac * n + 1e-10)), 2), n)
    r = np.ones(n)
    fit = np.full(n, np.nan)
    for _ in range(passes):
        new = np.empty(n)
        for i in range(n):
            d = np.abs(x - x[i])
            h = np.sort(d)[k - 1]
            if h > 0:
                u = d / h
                w = np.where(u < 1, (1 - u ** 3) ** 3, 0.0)
            else:
                w = (d == 0).astype(float)
            w = w * r
            s0 = w.sum()
            if s0 <= 0:
                new[i] = fit[i]
                continue
            dx = x - x[i]
            s1, s2 = (w * dx).sum(), (w * dx * dx).sum()
            t0, t1 = (w * y).sum(), (w * y * dx).sum()
            den = s0 * s2 - s1 * s1
            new[i] = t0 / s0 if den <= 1e-12 * s0 * s2 else (s2 * t0 - s1 * t1) / den
        fit = new
        e = np.abs(y - fit)
        s = np.median(e)
        if 6 * s < 1e-7 * np.mean(np.abs(y)):
            break
        r = np.where(e < 6 * s, (1 - (e / (6 * s)) ** 2) ** 2, 0.0)
    return fit
