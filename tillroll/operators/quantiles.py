"""Exact quantiles that never hold a column in one task or on the driver.

Exact quantiles use selection by counting. Each pass estimates values just below, at and just above
a wanted rank (``percentile_approx``), counts the values around them exactly, and goes on in the gap
that holds the rank. A pass leaves a few ten-thousandths of the values, so a handful of passes ends
on the value itself, and only counts reach the driver, whatever the column holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def target_ranks(n: int, probs: list[float], method: str) -> list[tuple[int, int, float]]:
    """For each probability: (lower rank, upper rank, weight of the upper), ranks 1-based.

    ``linear``: position h = (n - 1) p + 1, interpolating between ranks floor(h) and floor(h) + 1.
    ``lower``: rank ceil(p n) (at least 1), an observed value.
    """
    out = []
    for p in probs:
        if method == "linear":
            h = (n - 1) * p + 1
            lo = int(math.floor(h))
            frac = h - lo
            out.append((lo, min(lo + 1, n), frac))
        elif method == "lower":
            r = max(1, int(math.ceil(p * n)))
            out.append((r, r, 0.0))
        else:
            raise ValueError(f"unknown quantile method {method!r}")
    return out


def values_at_ranks(vals: DataFrame, n: int, ranks: set[int]) -> dict[int, object]:
    """The value at each rank (from 1) of the ``n`` non-null values in column ``x``."""
    found = {}
    # For each rank still sought: the open interval it lies in, the values up to it and inside it.
    gaps = {r: (F.lit(True), 0, n) for r in ranks}
    while gaps:
        near = {r: [min(1.0, max(1e-12, (r - before - 0.5) / inside + d)) for d in (-3 / DEFAULT_ACCURACY, 0, 3 / DEFAULT_ACCURACY)]
                for r, (_, before, inside) in gaps.items()}
        pivots = vals.agg(*[F.percentile_approx(F.when(gaps[r][0], F.col("x")), near[r], DEFAULT_ACCURACY).alias(str(r))
                            for r in gaps]).first()
        marks = {r: sorted(set(pivots[str(r)])) for r in gaps}
        counts = vals.agg(*[F.count_if(test).alias(f"{r} {i} {name}") for r in gaps for i, m in enumerate(marks[r])
                            for name, test in (("below", F.col("x") < F.lit(m)), ("upto", F.col("x") <= F.lit(m)))]).first()
        for r, (inside_gap, start, inside) in list(gaps.items()):
            low, end = start, start + inside
            for i, m in enumerate(marks[r]):
                below, upto = counts[f"{r} {i} below"], counts[f"{r} {i} upto"]
                if r <= below:
                    inside_gap, end = inside_gap & (F.col("x") < F.lit(m)), below
                    break
                if r <= upto:
                    found[r] = m
                    break
                inside_gap, low = inside_gap & (F.col("x") > F.lit(m)), upto
            gaps[r] = (inside_gap, low, end - low)
        gaps = {r: g for r, g in gaps.items() if r not in found}
    return found


def exact_quantiles(df: DataFrame, column, probs: list[float], method: str = "linear") -> tuple[int, list]:
    """Exact quantiles of the non-null values of ``column``; returns (n, values).

    Values are None when there are no non-null values.
    """
    vals = df.select(_col(column).alias("x")).where(F.col("x").isNotNull())
    n = vals.count()
    if n == 0:
        return 0, [None] * len(probs)
    targets = target_ranks(n, probs, method)
    at = values_at_ranks(vals, n, {lo for lo, _, _ in targets} | {hi for _, hi, frac in targets if frac > 0})
    if method == "lower":
        return n, [at[lo] for lo, _, _ in targets]
    return n, [float(at[lo]) if frac == 0 else at[lo] + frac * (at[hi] - at[lo]) for lo, hi, frac in targets]
