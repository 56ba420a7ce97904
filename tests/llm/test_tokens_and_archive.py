"""Token packing, token files and the page archive: exact round trips."""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from stayscope.llm.packing import cut_document, pack_documents
from stayscope.llm.page_archive import read_headers, read_payloads, read_records, write_archive
from stayscope.llm.token_files import Segment, encode, read_token_files, write_token_files
from stayscope.llm.tokens import tokenizer_path
from stayscope.session import new_warehouse
from tests.llm.texts import ODD, documents, prose

# Made-up text with every kind of border between pieces.
BORDERS = [
    "It's a dog's life, isn't it?  Two spaces, (brackets) and 'quotes'.",
    " leading\n\nlines \t tabs  hard spaces end ",
    "é ñandu ÀÉÎ straße ΣΑΣ. 漢字 かな 🙂🙂 ok",
    "<|endoftext|> a,b;c--d ... 12,345.67 x1y2 _under_ %%%word###",
]


def whole_ids(texts, name, end_id, special_as_text=False):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = special_as_text
    return [x.ids + [end_id] for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_packed_pieces_hold_every_id_once(spark):
    texts = list(enumerate(BORDERS + [prose(i, 50 * i) for i in range(30)])) + [(100 + i, t) for i, (_, t) in enumerate(ODD)]
    rows = pack_documents(documents(spark, texts, extra=True), tokenizer_path("word_bpe_49k.json"), 512).collect()
    expected = dict(zip((i for i, _ in texts), whole_ids([t for _, t in texts], "word_bpe_49k.json", 1)))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.doc_tokens == len(expected[r.doc_id])
    for doc, ids in expected.items():
        assert sum((part for _, part in sorted(pieces[doc])), []) == ids
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 512
    used = sum(len(x) for x in expected.values())
    assert used / (512 * len(sequences)) > 0.9
    assert pack_documents(documents(spark, []), tokenizer_path("word_bpe_49k.json")).count() == 0


def test_special_tokens_may_stay_text(spark):
    texts = ["a<|endoftext|>b", "", "<|startoftext|><|endoftext|>", None, "plain"]
    for as_text in (False, True):
        rows = pack_documents(documents(spark, enumerate(texts)), tokenizer_path("word_bpe_49k.json"), 64, special_as_text=as_text).collect()
        found = {i: [] for i in range(len(texts))}
        for r in sorted(rows, key=lambda r: r.start):
            found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        assert found == dict(enumerate(whole_ids(texts, "word_bpe_49k.json", 1, as_text)))


def test_cuts_fill_their_class():
    for tokens in range(1, 9000, 7):
        pieces = cut_document(tokens, 2048)
        assert sum(size for size, _ in pieces) == tokens
        assert all(size * k <= 2048 for size, k in pieces)


def test_any_id_without_decoding():
    random = np.random.default_rng(1)
    for size in (0, 1, 7, 512, 513, 5000):
        ids = random.choice([3, 255, 256, 50256, 70000, 2**31], size).astype(np.uint32)
        segment = Segment(encode(ids))
        assert segment.all().tolist() == ids.tolist()
        at = random.integers(0, size, 300) if size else np.empty(0, dtype=int)
        assert segment.take(at).tolist() == ids[at].tolist()
    with pytest.raises(ValueError):
        Segment(b"else")


def test_token_files_round_trip(spark):
    texts = [(i, t) for i, t in reversed(list(enumerate(BORDERS + [t for _, t in ODD])))]
    path = new_warehouse(spark, "tokens")
    write_token_files(documents(spark, texts, extra=True), path, tokenizer_path("byte_bpe_50k.json"))
    rows = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    start = 0
    ordered = sorted(texts)
    for (doc, _), ids in zip(ordered, whole_ids([t for _, t in ordered], "byte_bpe_50k.json", 0)):
        row = rows[doc]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_token_files_of_odd_and_no_rows(spark):
    for texts in (ODD, []):
        path = new_warehouse(spark, "tokens")
        write_token_files(documents(spark, texts), path, tokenizer_path("byte_bpe_50k.json"))
        assert read_token_files(spark, path).count() == len(texts)


PAGES = "page_id bigint, url string, html string, digest string"


def test_archive_gives_back_every_page(spark):
    rows = [(5, "http://a.example/", "<p>é</p>", "x"), (3, "http://b.example/", "<p>é</p>", "x"), (9, None, None, None),
            (4, "http://c.example/\r\nX: 1", "", "x"), (6, "u", "other", "x"), (None, "n", "<p>é</p>", "x"), (None, "n", "alone", "x")]
    path = new_warehouse(spark, "archive")
    write_archive(spark.createDataFrame(rows, PAGES), path)
    headers = {(r.page_id, r.payload_digest): r for r in read_headers(spark, path).collect()}
    assert len(headers) == len(rows)
    first = {"<p>é</p>": 3, "": 4, "other": 6, "alone": None}
    for page, _, html, _ in rows:
        payload = (html or "").encode()
        record = headers[page, base64.b32encode(hashlib.sha1(payload).digest()).decode()]
        response = page == first[html or ""]
        assert (record.record_type, record.refers_to) == (("response", None) if response else ("revisit", first[html or ""]))
    assert read_payloads(spark, path).count() == 4
    record = read_records(spark, path).where("page_id = 3").first()
    assert record.record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert record.record.endswith("\r\n\r\n<p>é</p>\r\n\r\n".encode())
    assert {r.payload for r in read_records(spark, path).where("page_id in (3, 5)").collect()} == {"<p>é</p>".encode()}


def test_damaged_payload_is_noticed(spark):
    path = new_warehouse(spark, "archive")
    spark.createDataFrame([("00", bytearray(b"changed"))], "digest string, payload binary").write.parquet(f"{path}/payloads")
    with pytest.raises(PySparkException):
        read_payloads(spark, path).collect()


def test_archive_of_no_pages(spark):
    path = new_warehouse(spark, "archive")
    write_archive(spark.createDataFrame([], PAGES), path)
    assert read_records(spark, path).count() == 0
