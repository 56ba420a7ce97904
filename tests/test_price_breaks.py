"""Shifts of price levels against every possible partition."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

from stayscope.operators.changepoints import level_runs
from stayscope.plans.price_breaks import area_price_breaks


def exhaustive(levels, weights):
    """Runs of the best partition: smallest sum, fewest cuts, earliest cuts."""
    n, found = len(levels), []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            total = float(k)
            for a, b in zip((0, *cuts), (*cuts, n)):
                mean = sum(x * w for x, w in zip(levels[a:b], weights[a:b])) / sum(weights[a:b])
                total += sum(w * (x - mean) ** 2 for x, w in zip(levels[a:b], weights[a:b]))
            found.append((total, k, cuts))
    least = min(found)[0]
    cuts = min((k, cuts) for total, k, cuts in found if total <= least + 1e-6)[1]
    return [sum(i >= c for c in cuts) for i in range(n)]


def test_runs_equal_exhaustive_search():
    pick = random.Random(8)
    for _ in range(300):
        n = pick.randint(1, 9)
        # Few distinct values, so that equally good partitions are common.
        levels = [pick.choice([0, 1, 1, 2, pick.gauss(0, 1)]) + 5 for _ in range(n)]
        weights = [pick.choice([1, 1, 2, 5]) for _ in range(n)]
        assert level_runs(levels, weights) == exhaustive(levels, weights), (levels, weights)
    assert level_runs([], []) == []


def test_breaks_by_hand(spark):
    months = [dt.date(2020, m, 1) for m in range(1, 7)]
    rows = [("x", None, m, "t", p) for m, level in zip(months, (100, 100, 100, 900, 900, 900)) for p in (level, level, level - 50, level + 50)]
    rows += [("x", None, months[0], "f", 5000), ("x", None, months[0], "t", 0), ("y", "Tent", months[2], "t", 80), ("y", "Tent", months[2], "t", None)]
    schema = "lga_name string, property_type string, month_year date, has_availability string, price_per_night int"
    found = sorted(map(tuple, area_price_breaks(spark.createDataFrame(rows, schema)).collect()))
    rounded = [(*r[:5], round(r[5], 6), r[6] and round(r[6], 6)) for r in found]
    assert rounded == [
        ("x", None, months[0], months[2], 12, 100.0, None),
        ("x", None, months[3], months[5], 12, 900.0, 8.0),
        ("y", "Tent", months[2], months[2], 1, 80.0, None),
    ]
