"""Discovered rules against every candidate counted by hand."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from stayscope import jobs


def by_hand(columns, rows):
    """All rules as (given, determined, exceptions), by the definitions."""
    columns, count = sorted(columns), len(rows)
    exceptions = {}
    for size in range(3):
        for given in combinations(columns, size):
            for determined in [None, *(c for c in columns if c not in given)]:
                groups = defaultdict(Counter)
                for i, row in enumerate(rows):
                    groups[tuple(row[c] for c in given)][i if determined is None else row[determined]] += 1
                exceptions[given, determined] = count - sum(max(g.values()) for g in groups.values())
    holds = {k for k, n in exceptions.items() if 100 * n <= 3 * count} if count else set()
    keys = [set(g) for (g, d), n in exceptions.items() if d is None and not n]
    parts = lambda given: (p for n in range(len(given)) for p in combinations(given, n))
    return {
        (given, d, exceptions[given, d])
        for given, d in holds
        if not any((p, d) in holds for p in parts(given)) and (d is None or not any(k <= set(given) for k in keys))
    }


def found(df):
    return {(tuple(r.given_columns), r.determined_column, r.exceptions) for r in df.collect()}


def test_declared_rules_are_found(spark, data_root):
    rules = jobs.discover_table_rules(spark, f"{data_root}/sf0.001").collect()
    keys = {(r.table_name, *r.given_columns): r.exceptions for r in rules if r.determined_column is None}
    assert keys["stg_lga_codes", "lga_code"] == 1 and keys["stg_census", "lga_code"] == 0
    assert ["stg_lga_suburb", ["suburb_name"], "lga_name"] in [[r.table_name, r.given_columns, r.determined_column] for r in rules]
