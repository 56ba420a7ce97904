"""Ranked search against a plain version that scores every document."""

from __future__ import annotations

import math
import random
from collections import Counter

from stayscope.llm.lexical_search import rank_documents, terms_of
from tests.llm.texts import ODD, documents, prose

ITEMS = "item_id long, text string, score int"


def ranked(docs, items, top):
    counted = [(i, Counter(terms_of(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n_docs, n_all = sum(n > 0 for n in sizes), sum(sizes)
    holders = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        found = []
        for (doc, held), n in zip(counted, sizes):
            score = 0
            for term in set(terms_of(text)) & set(held):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                score += weight * (1_000_000_000 * held[term] // (1000 * held[term] + 20 * (50 + 50 * n * n_docs // n_all)))
            if score:
                found.append((-score, doc is None, doc))
        found.sort(key=lambda x: (x[0], x[1], x[2] or 0))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(found[:top], 1)]
    return sorted(out, key=repr)


def rows(df):
    return sorted(map(tuple, df.select("item_id", "rank", "doc_id", "score").collect()), key=repr)


def test_terms_are_runs_of_letters_and_digits():
    assert terms_of("Don't STOP_at É9,ÀB c!") == ["don", "t", "stop", "at", "É9", "Àb c"]
    assert terms_of(None) == []


def test_ranks_equal_a_plain_search(spark):
    pick = random.Random(5)
    texts = [(i, prose(i % 170, pick.randint(0, 120))) for i in range(400)] + ODD
    pick.shuffle(texts)
    # Long items need more than one machine word of mask bits.
    items = [(i, prose(i, 12 + 40 * (i % 4)), 1) for i in range(12)] + [(20, "x" * 5000, 1), (21, "RA ra. Ra", None)]
    docs = documents(spark, texts, extra=True)
    assert rows(rank_documents(docs, spark.createDataFrame(items, ITEMS), top=7)) == ranked(texts, [i[:2] for i in items], 7)


def test_equal_scores_rank_by_id(spark):
    texts = [(i, "same words here") for i in range(90, 0, -1)] + [(None, "same words here"), (200, "other"), (201, "more"), (202, "text")]
    found = rows(rank_documents(documents(spark, texts), spark.createDataFrame([(1, "Words!", 0)], ITEMS), top=50))
    assert sorted(r[1:3] for r in found) == [(i, i) for i in range(1, 51)]
    assert found == ranked(texts, [(1, "Words!")], 50)


def test_items_without_terms_or_documents(spark):
    items = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "?!", 1)], ITEMS)
    docs = documents(spark, ODD)
    assert rank_documents(docs, items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    some = spark.createDataFrame([(3, "one", 1), (3, "two", 1), (None, "one", 1)], ITEMS)
    assert rank_documents(docs.limit(0), some).count() == 0
    merged = [(3, "one two"), (None, "one")]
    assert rows(rank_documents(docs, some, top=3)) == ranked(ODD, merged, 3)
