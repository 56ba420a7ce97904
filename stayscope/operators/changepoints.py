"""Lasting shifts in short series, by optimal partitioning."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

# Partitions whose sums differ by no more than this count as equally good.
SAME = 1e-6


def level_runs(levels: Sequence[float], weights: Sequence[float], penalty: float = 1.0) -> list[int]:
    """Number of the run that each entry of a series belongs to, from 0.

    Runs are chosen so that the weighted sum of squared differences from each
    run's weighted mean, plus ``penalty`` for each cut, is smallest. Of equally
    good choices the one with the fewest cuts counts, then the one that cuts
    first. Time grows with the cube of the length at worst.
    """
    x, w = np.asarray(levels, dtype=float), np.asarray(weights, dtype=float)
    n = len(x)
    if not n:
        return []
    # Differences from the mean, so that the price unit never costs precision.
    x = x - np.average(x, weights=w)
    total, sums, squares = (np.r_[0.0, np.cumsum(v)] for v in (w, w * x, w * x * x))
    begin, end = np.ogrid[: n + 1, : n + 1]
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (total[end] - total[begin])
    cost = np.where(end > begin, np.maximum(spread, 0), np.inf)
    # best[k][i]: cheapest way to cut the entries from i on k times.
    best = [cost[:, n]]
    while len(best) < n and penalty * len(best) <= best[0][0] + SAME:
        best.append(np.min(cost + best[-1][None, :], axis=1) + penalty)
    most = min(b[0] for b in best) + SAME
    left = next(k for k, b in enumerate(best) if b[0] <= most)
    runs, at = np.zeros(n, dtype=int), 0
    for k in range(left, 0, -1):
        options = cost[at] + best[k - 1] + penalty
        cut = int(np.argmax(options <= most))
        most -= cost[at, cut] + penalty
        runs[cut:] += 1
        at = cut
    return runs.tolist()


@F.pandas_udf(ArrayType(IntegerType()))
def runs_of(levels: pd.Series, weights: pd.Series) -> pd.Series:
    """``level_runs`` of arrays."""
    return pd.Series([level_runs(x, w) for x, w in zip(levels, weights)], dtype=object)
