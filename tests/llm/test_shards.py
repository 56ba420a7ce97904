"""Shards: least capacity against exhaustive cuts, equal texts together,
slots without gaps."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np

from stayscope.llm.shards import assign_shards, cut_points, write_shards
from tests.llm.texts import ODD, documents, prose


def loads(sizes, cuts):
    borders = [0, *cuts, len(sizes)]
    return [int(sum(sizes[a:b])) for a, b in zip(borders, borders[1:])]


def test_cuts_reach_the_least_capacity():
    pick = random.Random(3)
    for _ in range(150):
        sizes = np.array([pick.choice([0, 1, 2, 3, pick.randint(0, 60)]) for _ in range(pick.randint(1, 9))])
        shards = pick.randint(1, 4)
        cuts = cut_points(sizes, shards)
        assert cuts == sorted(cuts) and len(cuts) == shards - 1
        spread = lambda c: (max(loads(sizes, c)), -min(loads(sizes, c)))
        assert spread(cuts) == min(map(spread, combinations_with_replacement(range(len(sizes) + 1), shards - 1)))


def test_a_heavy_cell_leaves_the_other_shards_equal():
    sizes = np.full(8000, 10)
    sizes[3000] = 40000
    shares = sorted(loads(sizes, cut_points(sizes, 8)))
    assert shares[-1] == 40000 and shares[0] >= 9990


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(spark):
    texts = [(i, prose(i % 300, 5 + i % 50)) for i in range(900)] + ODD
    rows = assign_shards(documents(spark, texts, extra=True).repartition(5), shards=4).collect()
    assert len(rows) == len(texts)
    expected = sorted(((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts), key=repr)
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in rows), key=repr) == expected
    slots, shards_of = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        shards_of[r.size, r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards_of.values())


def test_written_shards_hold_the_rows_assigned(spark, tmp_path):
    docs = documents(spark, [(i, prose(i, 30)) for i in range(200)])
    write_shards(docs, f"{tmp_path}/out", shards=3)
    written = {(r.doc_id, r.shard) for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert written == {(r.doc_id, r.shard) for r in assign_shards(docs, shards=3).collect()}


def test_no_documents(spark):
    assert assign_shards(documents(spark, [])).count() == 0
