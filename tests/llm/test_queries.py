"""Operations as applied to the landed tables, against plain Python versions."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stayscope.llm import queries
from stayscope.llm.tokens import tokenizer_path
from stayscope.sources.tables import read_table
from tests.llm.test_lexical_search import ranked
from tests.llm.test_passages_and_duplicates import without_repeats

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, source):
    return {r.doc_id: r.text or "" for r in read_table(spark, source, "documents").collect()}


def rows(df, types):
    assert dict(df.dtypes).items() >= types.items()
    return [r.asDict() for r in df.collect()]


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def encoded(texts, name, end):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return {i: tokenizer.encode(t, add_special_tokens=False).ids + [end] for i, t in texts.items()}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, source, texts):
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    types = {"doc_id": "bigint", "n_email": "bigint", "n_ip": "bigint", "n_card": "bigint", "n_phone": "bigint", "base_sha256": "string", "spans": "string"}
    for r in rows(queries.personal_data(spark, source), types):
        found = [(k, m.span()) for k, (p, good) in patterns.items() for m in re.finditer(p, texts[r["doc_id"]]) if good(m.group())]
        written = [f"{k}:{a}:{b}" for k, (a, b) in found]
        assert r["base_sha256"] == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert [r[f"n_{k}"] for k in patterns] == [sum(k == f for f, _ in found) for k in patterns]
        assert set(written) <= set(r["spans"].split(",")) or not written


def test_repeated_passages(spark, source, texts):
    kept = without_repeats(texts, 13)
    for r in rows(queries.repeated_passages(spark, source), {"n_words": "bigint", "n_removed": "bigint", "kept_sha256": "string"}):
        text = kept[r["doc_id"]]
        assert r["kept_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert r["n_words"] - r["n_removed"] == len(WORD.findall(text.encode()))


def test_quality_rules(spark, source, texts):
    types = {c: "bigint" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    for r in rows(queries.quality_rules(spark, source), types | {"base_failed": "boolean", "kept": "boolean"}):
        text = texts[r["doc_id"]]
        words = WORD.findall(text.encode())
        lines = [line for line in text.encode().split(b"\n") if WORD.search(line)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        counts = (len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[c] for c in types) == counts
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (r["base_failed"] and r["kept"])


def test_near_duplicates(spark, source, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(bytes(b + 32 if 65 <= b <= 90 else b for b in text.encode()))
        sets[i] = set(zip(words, words[1:])) or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    for r in rows(queries.near_duplicates(spark, source), {"n_shingles": "bigint", "component_id": "bigint", "kept": "boolean"}):
        i = r["doc_id"]
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), group[i], group[i] == i)


def test_packed_sequences_and_token_files(spark, source, texts):
    ids = encoded(texts, "word_bpe_49k.json", 1)
    types = {c: "bigint" for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")}
    held = defaultdict(int)
    for r in rows(queries.packed_sequences(spark, source), types):
        own = ids[r["doc_id"]]
        held[r["doc_id"]] += r["length"]
        assert r["ids_crc32"] == crc(own[r["start"] : r["start"] + r["length"]]) and r["doc_tokens"] == len(own)
    assert held == {i: len(own) for i, own in ids.items()}
    ids, start = encoded(texts, "byte_bpe_50k.json", 0), 0
    found = {r["doc_id"]: r for r in rows(queries.token_files(spark, source), {"start": "bigint", "n_tokens": "bigint", "ids_crc32": "bigint"})}
    for i in sorted(ids):
        assert found[i] == {"doc_id": i, "start": start, "n_tokens": len(ids[i]), "ids_crc32": crc(ids[i])}
        start += len(ids[i])


def test_page_archive(spark, source):
    pages = {r.page_id: (r.html or "").encode() for r in read_table(spark, source, "pages").collect()}
    first = {}
    for page in sorted(pages):
        first.setdefault(pages[page], page)
    types = {"page_id": "bigint", "payload_bytes": "bigint", "payload_digest": "string", "record_type": "string", "refers_to": "bigint"}
    for r in rows(queries.page_archive(spark, source), types):
        payload = pages[r["page_id"]]
        seen = first[payload] != r["page_id"]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert tuple(r.values()) == (r["page_id"], len(payload), digest, "revisit" if seen else "response", first[payload] if seen else None)


def test_ranked_documents_and_shards(spark, source, texts):
    items = [tuple(r) for r in read_table(spark, source, "benchmark").select("item_id", "text").collect()]
    found = rows(queries.ranked_documents(spark, source), {"item_id": "bigint", "rank": "int", "doc_id": "bigint", "score": "bigint"})
    assert sorted((tuple(r.values()) for r in found), key=repr) == ranked(texts.items(), items, 50)
    types = {"size": "bigint", "text_crc32": "bigint", "law": "string", "shard": "int", "slot": "bigint", "grown_shard": "int"}
    loads = Counter()
    for r in rows(queries.balanced_shards(spark, source), types):
        assert (r["size"], r["law"], r["grown_shard"]) == (len(texts[r["doc_id"]].encode()) + 1, "bytes", None)
        loads[r["shard"]] += r["size"]
    assert set(loads) == set(range(8))
