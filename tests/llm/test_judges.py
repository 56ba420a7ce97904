"""Finders and classifiers: brute force, hand-worked cases, held-out accuracy."""

from __future__ import annotations

import itertools
import re

import numpy as np

from stayscope.llm.benchmark_overlap import benchmark_overlaps
from stayscope.llm.crf import ChainModel
from stayscope.llm.line_quality import train_and_score as score_quality
from stayscope.llm.outliers import find_outliers
from stayscope.llm.personal_data import find_personal_data, mask_personal_data, pattern_spans
from stayscope.llm.toxicity import train_and_score as score_toxicity
from stayscope.sources.tables import read_table
from tests.llm.texts import ODD, documents, prose


def test_chain_equals_all_paths():
    random = np.random.default_rng(2)
    model = ChainModel(np.zeros((1, 3)), random.normal(size=(3, 3)))
    lengths = [4, 1, 0, 3, 4]
    first = np.r_[0, np.cumsum(lengths)]
    scores = random.normal(size=(first[-1], 3))
    labels = model.decode(scores, first)
    likely, _, partition = model.marginals(scores, first)
    total = 0.0
    for a, b in zip(first[:-1], first[1:]):
        if a == b:
            continue
        paths = list(itertools.product(range(3), repeat=b - a))
        worth = np.array([
            sum(scores[a + i, y] for i, y in enumerate(p)) + sum(model.transitions[y, z] for y, z in zip(p, p[1:])) for p in paths
        ])
        assert tuple(labels[a:b]) == paths[int(worth.argmax())]
        chance = np.exp(worth) / np.exp(worth).sum()
        for i in range(b - a):
            for y in range(3):
                assert np.isclose(likely[a + i, y], sum(c for c, p in zip(chance, paths) if p[i] == y))
        total += np.log(np.exp(worth).sum())
    assert np.isclose(partition, total)


# Made-up addresses and numbers.
PRIVATE = (
    "a@b.c_x@d.e @x.y ..@q-1.z.. 1.2.3.4.5 999.1.1.1 10.0.0.256 7.7.7.7 4929 1234-5678 9012 "
    "4111111111111111 4111 1111 1111 1112 +1 (017) 555-7713 +12 +49 30.1234567- 0001.02.3.4"
)


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    ]
    return [(k, *m.span()) for k, (rule, good) in enumerate(rules) for m in re.finditer(rule, text) if good(m.group())]


def test_patterns_equal_plain_expressions():
    parts = PRIVATE.split(" ")
    random = np.random.default_rng(3)
    for _ in range(300):
        text = "".join(random.choice(parts) + random.choice([" ", "", "-", "\n", "@", "."]) for _ in range(8))
        assert pattern_spans(text) == plain_spans(text)
    assert pattern_spans(PRIVATE) == plain_spans(PRIVATE)


def test_learned_finder_adds_spans(spark):
    # Made-up secrets and numbers.
    texts = [
        (1, 'é the token = "1f2e3d4c5b6a79881f2e3d4c5b6a79881f2e3d4c" was here'),
        (2, "Please call (020) 5551 7788 before noon, or write to kim@example.org."),
        (3, prose(5, 300)),
    ]
    found = {r.doc_id: [(s.kind, texts[r.doc_id - 1][1][s.start : s.end]) for s in r.spans] for r in find_personal_data(documents(spark, texts, extra=True)).collect()}
    assert found[1] == [("secret", "1f2e3d4c5b6a79881f2e3d4c5b6a79881f2e3d4c")]
    assert ("email", "kim@example.org") in found[2] and ("phone", "(020) 5551 7788") in found[2]
    assert found[3] == []
    masked = mask_personal_data(documents(spark, texts, extra=True))
    assert masked.columns == documents(spark, texts, extra=True).columns
    assert masked.where("doc_id = 2").first().text == "Please call <phone> before noon, or write to <email>."


def test_overlapping_personal_data_is_masked_as_one(spark):
    # Made up for the test: numbers and addresses that two patterns match.
    texts = {
        "+33.1.42.68.53.00 demain matin merci": "<phone> demain matin merci",
        "user@192.168.1.1 is the login": "<email> is the login",
        "user@192.168.1.1": "<email>",
    }
    masked = mask_personal_data(documents(spark, enumerate(texts))).collect()
    assert [r.text for r in sorted(masked, key=lambda r: r.doc_id)] == list(texts.values())


def test_personal_data_in_odd_rows(spark):
    assert find_personal_data(documents(spark, ODD)).count() == len(ODD)
    masked = mask_personal_data(documents(spark, ODD)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in masked) == sorted((i or 0, t or "") for i, t in ODD)
    assert mask_personal_data(documents(spark, [])).count() == 0


def test_benchmark_passages_with_exchanged_words(spark):
    items = [(1, prose(11, 20)), (2, prose(12, 13)), (3, "too short"), (None, prose(13, 20)), (4, None)]
    words = items[0][1].split()
    places = [(0, 12), (3, 4), (5, 9), (6, 6)]
    texts = [(0, prose(14, 400) + " " + re.sub("[a-z]", lambda m: m.group().upper(), items[1][1]) + "!")]
    for n, changed in enumerate(places, 1):
        part = [f"other{i}" if i in changed else w for i, w in enumerate(words[:13])]
        texts.append((n, prose(20 + n, 30) + " " + " ".join(part) + " " + prose(30 + n, 30)))
    texts.append((9, prose(40, 30) + " " + " ".join("other" if i in (1, 5, 9) else w for i, w in enumerate(words[:13]))))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = benchmark_overlaps(documents(spark, texts, extra=True), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.exchanged) for r in rows} == {(0, 2, 0), (1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 1, 1)}
    # The window one word further on also differs in two words only.
    assert {(r.start_word, r.end_word) for r in rows if r.doc_id == 1} == {(30, 44)}
    assert benchmark_overlaps(documents(spark, ODD), benchmark).count() == 0
    assert benchmark_overlaps(documents(spark, ODD), benchmark.limit(0)).count() == 0


def test_outliers_leave_ordinary_texts(spark):
    texts = [(i, prose(i, 60 + i % 50)) for i in range(200)]
    texts += [(900, " ".join(w + "%%%" for w in prose(900, 80).split())), (901, prose(901, 80).upper())]
    rows = {r.doc_id: r for r in find_outliers(documents(spark, texts)).collect()}
    assert {i for i, r in rows.items() if r.outlier} == {900, 901}
    text = "a b c d e a b c d e x\nline # one\nline # one\n \n \nÉ!"
    row = find_outliers(documents(spark, [(1, text)])).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (18, 29, 2, 1, 10)
    assert row.distance is None and not row.outlier


def test_outliers_of_a_rare_language(spark):
    texts = [(i, prose(i, 60 + i % 50)) for i in range(200)]
    texts += [(900, " ".join(w + "%%%" for w in prose(900, 80).split()))]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "if(doc_id >= 195, 'xx', lang) lang", "source")
    rows = find_outliers(docs).collect()
    assert {r.doc_id for r in rows if r.outlier} == {900}


def test_documents_without_source_are_judged_once(spark):
    texts = [(i, prose(i, 60 + i % 50)) for i in range(80)]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "lang", "if(doc_id < 70, null, '') source")
    assert sorted(r.doc_id for r in find_outliers(docs).collect()) == list(range(80))


def test_outliers_in_odd_rows(spark):
    odd = documents(spark, ODD).selectExpr("doc_id", "text", "if(doc_id = 4, null, lang) lang", "nullif(source, 'web') source")
    assert find_outliers(odd).count() == len(ODD)
    assert find_outliers(documents(spark, [])).count() == 0


def accuracy(rows, labels, column):
    known = [(labels[r.doc_id], r.score) for r in rows if r.held_out and r.doc_id in labels]
    ones, zeros = [s for y, s in known if y == 1], [s for y, s in known if y == 0]
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))


def test_held_out_accuracy(spark, data_root):
    docs, labels = (read_table(spark, f"{data_root}/sf0.01", t) for t in ("documents", "labels"))
    for score, column, least in ((score_quality, "quality", 0.97), (score_toxicity, "toxic", 0.8)):
        rows = score(docs, labels).collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
        assert accuracy(rows, {r.doc_id: r[column] for r in labels.collect()}, column) >= least


def test_scores_of_odd_and_unlabelled_rows(spark):
    labels = spark.createDataFrame([(4, None, 1), (5, 1, None), (None, 1, 1), (7, 0, 0), (7, 1, 0)], "doc_id bigint, quality int, toxic int")
    for score in (score_quality, score_toxicity):
        for table in (labels, labels.limit(0)):
            assert score(documents(spark, ODD, extra=True), table).count() == len(ODD)
        assert score(documents(spark, []), labels).count() == 0


def test_personal_data_in_a_text_full_of_it(spark):
    # Made-up addresses; every span lies behind characters of two and more bytes.
    line = "é😀 mail ann.b{0}@example.org or ann dot c{0} at example dot org, token=Zx9Qr{0}Lm4TyPa77Wd\n"
    short, long = (line.format(7) * n for n in (2, 4000))
    few, many = (r.spans for r in find_personal_data(documents(spark, [(1, short), (2, long)])).orderBy("doc_id").collect())
    width = len(line.format(7))
    own = lambda spans, i: [(s.kind, s.start - i * width, s.end - i * width) for s in spans if i * width <= s.start < (i + 1) * width]
    assert len(many) == 2000 * len(few) and own(few, 0) == own(few, 1) == own(many, 3999) != []
    masked = mask_personal_data(documents(spark, [(1, short), (2, long)])).orderBy("doc_id").collect()
    assert masked[1].text == masked[0].text * 2000
