"""Repeated passages and near duplicates against brute-force versions."""

from __future__ import annotations

import random

import numpy as np

from stayscope.llm.components import components
from stayscope.llm.near_duplicates import near_duplicate_groups
from stayscope.llm.repeated_passages import parse, remove_repeated_passages, repeated_factors
from tests.llm.texts import ODD, documents, prose


def without_repeats(texts: dict[int, str], width: int) -> dict[int, str]:
    first, kept = {}, {}
    for doc, text in sorted(texts.items()):
        words = text.encode().split()
        for i in range(len(words) - width + 1):
            first.setdefault(tuple(words[i : i + width]), doc)
    for doc, text in texts.items():
        words = text.encode().split()
        gone = set()
        for i in range(len(words) - width + 1):
            if first[tuple(words[i : i + width])] < doc:
                gone.update(range(i, i + width))
        kept[doc] = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    return kept


def shared_texts() -> dict[int, str]:
    passages = [prose(100 + i, 30) for i in range(4)]
    texts = {}
    for i in range(40):
        pick = random.Random(i)
        parts = [prose(i, pick.randint(0, 40)), pick.choice(passages), prose(50 + i % 3, 14), pick.choice(passages)[:90]]
        pick.shuffle(parts)
        texts[i] = " ".join(parts)
    return texts


def test_passages_equal_brute_force(spark):
    texts = shared_texts()
    rows = remove_repeated_passages(documents(spark, texts.items(), extra=True)).collect()
    assert {r.doc_id: r.text for r in rows} == without_repeats(texts, 13)
    assert all(r.n_words - r.n_removed == len(r.text.split()) for r in rows)


def test_factors_copy_from_an_earlier_place(spark):
    texts = shared_texts() | {50: "so " * 90, 51: "so " * 70 + prose(1, 30), 52: prose(7, 60)}
    words = {i: t.split() for i, t in texts.items()}
    factors = repeated_factors(documents(spark, texts.items()).repartition(7)).collect()
    assert len(factors) > 40
    for f in factors:
        assert f.source_doc < f.doc_id
        n = f.length + 12
        assert words[f.doc_id][f.start : f.start + n] == words[f.source_doc][f.source_start : f.source_start + n]
        assert f.start + n <= len(words[f.doc_id])


def test_parsing_is_greedy():
    # Document 3 copies 10-14 from document 1 and 20-22 from document 2.
    window = np.array([10, 11, 12, 13, 14, 7, 20, 21, 22, 10, 11, 12, 13, 14, 20, 21, 22, 9, 14])
    doc = np.repeat([1, 2, 3], [6, 3, 10])
    start = np.r_[0:6, 0:3, 0:10]
    assert np.stack(parse(window, doc, start)).T.tolist() == [[9, 5, 0], [14, 3, 6], [18, 1, 4]]
    assert [len(x) for x in parse(window[:0], doc[:0], start[:0])] == [0, 0, 0]


def test_passages_in_odd_rows(spark):
    rows = remove_repeated_passages(documents(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    removed = {(r.doc_id, r.n_removed) for r in rows}
    assert {(None, 0), (1, 0), (2, 0), (3, 0), (7, 0), (8, 0), (9, 0)} <= removed
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def shingles(text: str | None, width: int) -> set:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def linked_groups(texts: dict[int, str], width: int) -> dict[int, int]:
    sets = {i: shingles(t, width) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def edited(text: str, share: float, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(f"new{pick.randint(0, 999)}" if pick.random() < share else w for w in text.split())


def test_near_duplicates_equal_brute_force(spark):
    texts = {}
    for family in range(5):
        base = prose(family, 80 + 60 * family)
        for copy in range(12):
            texts[100 * family + copy] = base if copy % 5 == 1 else edited(base, 0.012 * copy, copy)
    texts |= {900: "Same two", 901: "same TWO", 902: "other", 903: "", 904: " "}
    for width in (2, 5):
        rows = near_duplicate_groups(documents(spark, texts.items(), extra=True), width).collect()
        assert {r.doc_id: r.component_id for r in rows} == linked_groups(texts, width)
        assert {r.doc_id: r.n_shingles for r in rows} == {i: len(shingles(t, width)) for i, t in texts.items()}
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_duplicates_of_few_members_of_a_large_group(spark):
    texts = {}
    for family in range(6):
        base = prose(500 + family, 150)
        for copy in range(40):
            near = edited(base, 0.03, copy)
            texts[1000 * family + copy] = near
            if copy >= 30:
                texts[1000 * family + 500 + copy] = edited(near, 0.045, 100 + copy)
    rows = near_duplicate_groups(documents(spark, texts.items()), 2).collect()
    assert {r.doc_id: r.component_id for r in rows} == linked_groups(texts, 2)


def test_near_duplicates_in_odd_rows(spark):
    rows = near_duplicate_groups(documents(spark, ODD), 2).collect()
    assert len(rows) == len(ODD)
    groups = {r.doc_id: r.component_id for r in rows if r.doc_id}
    assert (groups[1], groups[2], groups[3], groups[4], groups[5], groups[7]) == (1, 2, 3, 4, 4, 7)
    assert not any(r.kept for r in rows if r.doc_id is None)
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}
