"""A timeout learned from the gap distribution: two-component normal mixture on log gaps.

Gaps above zero are mapped to ``x = log10(seconds)``.  Spark counts them into a fixed
grid of ``x`` bins (0.0005 wide from -7 to 8, about 30,000 bins, so the summary is
bounded by parameters and not by data) and only those counts reach the driver, where
expectation-maximization fits the mixture from many starting points and keeps the
best likelihood.  Standard deviations are held at 0.01 or more.  The threshold is the
point between the two means where the weighted densities are equal.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

X_LOW, X_HIGH, X_STEP = -7.0, 8.0, 0.0005
MIN_SD = 0.01


def log_gap_histogram(gaps: DataFrame, micros_col: str = "gap_micros") -> DataFrame:
    """``bin, n`` counts of ``log10(gap seconds)`` over positive gaps."""
    x = F.log10(F.col(micros_col).cast("double") / F.lit(1e6))
    b = F.floor((x - F.lit(X_LOW)) / F.lit(X_STEP)).cast("int")
    return (
        gaps.where(F.col(micros_col) > 0)
        .select(b.alias("bin"), x.alias("x"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("x"))
    )


def _normal_logpdf(x, m, s):
    return -0.5 * ((x - m) / s) ** 2 - np.log(s) - 0.5 * math.log(2 * math.pi)


def fit_two_normals(x: np.ndarray, n: np.ndarray, starts: int = 40, iterations: int = 2000):
    """Weighted EM for a two-part normal mixture; returns (w1, m1, s1, w2, m2, s2) or None."""
    if len(x) < 2:
        return None
    total = n.sum()
    order = np.argsort(x)
    xs, ns = x[order], n[order]
    cdf = np.cumsum(ns) / total
    spread = math.sqrt(max(float(np.sum(n * (x - np.sum(n * x) / total) ** 2) / total), MIN_SD**2))
    best, best_ll = None, -np.inf
    rng = np.random.default_rng(7)
    # The best fit may spend one part on a single value that many gaps share, such as a fixed
    # refresh interval, which wide starts never find: also start with the narrowest part there.
    cells = np.round(x / (2 * MIN_SD)).astype(int)
    cells -= cells.min()
    dense = np.argsort(-np.bincount(cells, n))[: starts // 2]
    narrow = [float(np.average(x[cells == c], weights=n[cells == c])) for c in dense if n[cells == c].sum() > 0]
    for k in range(starts + len(narrow)):
        if k < starts // 2:
            q1, q2 = (k + 1) / (starts // 2 + 2) * 0.5, 0.5 + (k + 1) / (starts // 2 + 2) * 0.5
        else:
            q1, q2 = sorted(rng.uniform(0.02, 0.98, 2))
        m1 = xs[min(np.searchsorted(cdf, q1), len(xs) - 1)]
        m2 = xs[min(np.searchsorted(cdf, q2), len(xs) - 1)]
        s1 = s2 = max(spread / 2, MIN_SD)
        w1 = 0.5
        if k >= starts:
            m1, s1 = narrow[k - starts], MIN_SD
            m2, s2 = float(np.average(x, weights=n)), max(spread, MIN_SD)
            w1 = min(0.9, float(n[np.abs(x - m1) <= 2 * MIN_SD].sum() / total))
        prev = -np.inf
        for _ in range(iterations):
            l1 = np.log(w1) + _normal_logpdf(x, m1, s1)
            l2 = np.log(1 - w1) + _normal_logpdf(x, m2, s2)
            top = np.maximum(l1, l2)
            lse = top + np.log(np.exp(l1 - top) + np.exp(l2 - top))
            ll = float(np.sum(n * lse))
            r1 = n * np.exp(l1 - lse)
            r2 = n - r1
            a1, a2 = r1.sum(), r2.sum()
            if a1 <= 0 or a2 <= 0:
                break
            w1 = min(max(a1 / total, 1e-12), 1 - 1e-12)
            m1 = float(np.sum(r1 * x) / a1)
            m2 = float(np.sum(r2 * x) / a2)
            s1 = max(math.sqrt(float(np.sum(r1 * (x - m1) ** 2) / a1)), MIN_SD)
            s2 = max(math.sqrt(float(np.sum(r2 * (x - m2) ** 2) / a2)), MIN_SD)
            if abs(ll - prev) < 1e-10 * max(1.0, abs(ll)):
                break
            prev = ll
        if ll > best_ll:
            best_ll, best = ll, (w1, m1, s1, 1 - w1, m2, s2)
    if best is None:
        return None
    w1, m1, s1, w2, m2, s2 = best
    if m1 > m2:
        w1, m1, s1, w2, m2, s2 = w2, m2, s2, w1, m1, s1
    return w1, m1, s1, w2, m2, s2


def crossing(w1, m1, s1, w2, m2, s2):
    """The x between m1 and m2 where w1 N(m1, s1) = w2 N(m2, s2), or None."""
    a = 1 / (2 * s2**2) - 1 / (2 * s1**2)
    b = m1 / s1**2 - m2 / s2**2
    c = m2**2 / (2 * s2**2) - m1**2 / (2 * s1**2) + math.log((w1 * s2) / (w2 * s1))
    roots = []
    if abs(a) < 1e-15:
        if abs(b) > 1e-15:
            roots = [-c / b]
    else:
        d = b * b - 4 * a * c
        if d >= 0:
            roots = [(-b + math.sqrt(d)) / (2 * a), (-b - math.sqrt(d)) / (2 * a)]
    inside = [r for r in roots if m1 <= r <= m2]
    return inside[0] if inside else None
