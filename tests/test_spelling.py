"""Texts within a few edits, against a comparison of all pairs."""

from __future__ import annotations

import random

from stayscope.operators.spelling import similar_pairs
from stayscope.plans.location import match_misspelt_suburbs


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def names(seed, n):
    """Made-up names that often lie within a few edits of each other."""
    pick = random.Random(seed)
    made = lambda: "".join(pick.choice("ab é\t😀") for _ in range(pick.randint(0, 7)))
    return [*{made() for _ in range(n)}, None]


def test_pairs_equal_all_pairs_compared(spark):
    left, right = names(1, 120), names(2, 90)
    frame = lambda values, c: spark.createDataFrame([(v,) for v in values + values[:9]], f"{c} string")
    for edits in (1, 2):
        found = sorted(map(tuple, similar_pairs(frame(left, "a"), frame(right, "b"), edits).collect()))
        pairs = [(a, b, distance(a, b)) for a in left for b in right if a is not None and b is not None]
        assert found == sorted(p for p in pairs if p[2] <= edits)
    assert similar_pairs(frame(left, "a"), frame([], "b")).count() == 0


def test_misspelt_suburbs_by_hand(spark):
    unmapped = [("manly\t", 4), ("bondy", 2), ("elsewhere", 1), (None, 9), ("x" * 5000, 1)]
    known = [("a", "manly"), ("a", "manly"), ("b", "bondi"), ("b", "bonds"), ("c", "bodi"), ("d", None)]
    found = match_misspelt_suburbs(
        spark.createDataFrame(unmapped, "suburb_name string, listing_months bigint"),
        spark.createDataFrame(known, "lga_name string, suburb_name string"),
    )
    assert sorted(map(tuple, found.collect())) == [("bondy", 1, ["bondi", "bonds"], 2), ("manly\t", 1, ["manly"], 4)]
