"""Benchmark passages against every window of every text compared."""

from __future__ import annotations

import random
import time

from stayscope.llm.benchmark_overlap import benchmark_overlaps
from tests.llm.texts import documents, prose


def compared(texts, items):
    """(doc, item) -> (start, end, fewest exchanged words)."""
    out = {}
    for doc, text in texts:
        for item, passage in items:
            words, sought = text.split(), passage.split()
            width = min(13, len(sought))
            if width < 5:
                continue
            hits = []
            for i in range(len(words) - width + 1):
                for j in range(len(sought) - width + 1):
                    exchanged = sum(a != b for a, b in zip(words[i : i + width], sought[j : j + width]))
                    if exchanged <= (2 if width == 13 else 0):
                        hits.append((i, exchanged))
            if hits:
                out[doc, item] = (min(hits)[0], max(hits)[0] + width, min(e for _, e in hits))
    return out


def found(df):
    return {(r.doc_id, r.item_id): (r.start_word, r.end_word, r.exchanged) for r in df.collect()}


def test_overlaps_equal_brute_force(spark):
    pick = random.Random(9)
    words = lambda n, kinds: " ".join(pick.choice("abcdefghij"[:kinds]) * 2 for _ in range(n))
    items = [(i, words(pick.randint(1, 18), pick.choice([1, 2, 8]))) for i in range(60)]
    texts = [(i, words(pick.randint(0, 60), pick.choice([1, 2, 3, 10]))) for i in range(80)]
    texts += [(100 + i, f"{prose(i, 9)} {passage} {prose(i + 50, 9)}") for i, passage in items]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    expected = compared([(i, " ".join(t.split())) for i, t in texts], items)
    assert found(benchmark_overlaps(documents(spark, texts), benchmark)) == expected
    assert sum(len(dict(items)[i].split()) < 13 for _, i in expected) > 50


def test_a_short_item_quoted_whole(spark):
    items = spark.createDataFrame([(1, "Who wrote the seventh sealed letter?"), (2, "Who wrote it?")], "item_id bigint, text string")
    texts = [(1, prose(1, 20) + ' "who wrote the SEVENTH sealed letter" ' + prose(2, 20)), (2, "who wrote the seventh letter"), (3, "Who wrote it?")]
    assert found(benchmark_overlaps(documents(spark, texts), items)) == {(1, 1): (20, 26, 0)}


def test_repetitive_texts_take_time_in_proportion(spark):
    items = spark.createDataFrame([(i, "so " * 200) for i in range(20)], "item_id bigint, text string")
    started = time.monotonic()
    rows = benchmark_overlaps(documents(spark, [(1, "so " * 20_000)]), items).collect()
    assert {(r.start_word, r.end_word, r.exchanged) for r in rows} == {(0, 20_000, 0)} and len(rows) == 20
    assert time.monotonic() - started < 60
