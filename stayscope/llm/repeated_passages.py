"""Remove passages that an earlier document already holds.

Relative Lempel-Ziv parsing over a distributed reference. The reference is cut
into blocks by content: the smallest hashed five-word run inside a window of
``width`` words names the block that indexes the window, so equal windows
always meet in the same block and neighbouring windows mostly share one. In
its block each document is parsed greedily: the next window that an earlier
document holds starts a factor, which copies from the first such place for as
long as the two texts agree. Every window belongs to exactly one block, those
across a factor's end too, so joining the factors at their boundaries loses
nothing.

Within each map task a document is first parsed against the task's own texts,
and only windows that none of them held before are sent on. A passage that a
third of all documents share therefore costs one entry per few megabytes of
text, not one per document. Five-word runs that are common in the whole corpus
would gather too many windows in one block; theirs are dealt out by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.storage import task_count
from stayscope.llm.tokens import gather
from stayscope.llm.words import hash_spans, mix, rolling, split_words, text_blocks, windows_inside

ANCHOR_WORDS = 5
# Text that one block of the reference indexes, on average.
BLOCK_TEXT = 4 << 20
# One document in so many shows which five-word runs are common.
SHOWN = 64

ENTRIES = (
    "block int, windows array<bigint>, doc array<bigint>, start array<int>, length array<int>, "
    "factor_doc array<bigint>, factor_start array<int>, factor_length array<int>, source_doc array<bigint>, source_start array<int>"
)
FACTORS = "doc_id bigint, start int, length int, source_doc bigint, source_start int"


def _runs(doc: np.ndarray, start: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """First index of each run of consecutive windows of one document, with
    equal ``columns``."""
    if not len(doc):
        return np.empty(0, dtype=np.int64)
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (start[1:] != start[:-1] + 1) | (doc[1:] != doc[:-1])
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _first_places(window: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each window, where it first occurs: in the least document, there at
    the least position."""
    order = np.lexsort((start, doc, window))
    heads = np.flatnonzero(np.r_[True, window[order][1:] != window[order][:-1]][: len(order)])
    first = np.empty(len(window), dtype=np.int64)
    first[order] = np.repeat(order[heads], np.diff(np.r_[heads, len(order)]))
    return first


def parse(window: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedy factors of every document against those with smaller ids: index
    of the first window, number of windows, and index of the window copied.

    Windows come in runs of consecutive ones. All runs are parsed side by side,
    one factor each at a time. How far a factor reaches is found by halving,
    since a running hash compares stretches of any length at once.
    """
    n = len(window)
    source = _first_places(window, doc, start)
    known = doc > doc[source] if n else np.empty(0, dtype=bool)
    heads = _runs(doc, start)
    ends = np.r_[heads[1:], n][: len(heads)]
    end_of = np.repeat(ends, ends - heads)
    following = np.r_[np.where(known, np.arange(n), n), n]
    following = np.minimum.accumulate(following[::-1])[::-1]
    # Sum of window * base^index; a stretch moved by d windows is base^d times as much.
    powers = np.cumprod(np.r_[1, np.full(n, 0x9E3779B97F4A7C15, dtype=np.uint64)].astype(np.uint64))
    sums = np.r_[np.zeros(1, dtype=np.uint64), np.cumsum(mix(window.view(np.uint64)) * powers[:n])]
    found = []
    at, limit = following[heads], ends
    live = at < limit
    at, limit = at[live], limit[live]
    while len(at):
        copied = source[at]
        low, high = np.ones(len(at), dtype=np.int64), np.minimum(limit - at, end_of[copied] - copied)
        while (low < high).any():
            middle = (low + high + 1) // 2
            near, far = np.minimum(at, copied), np.maximum(at, copied)
            same = (sums[near + middle] - sums[near]) * powers[far - near] == sums[far + middle] - sums[far]
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        found.append(np.stack([at, low, copied]))
        at = following[at + low]
        live = at < limit
        at, limit = at[live], limit[live]
    return tuple(np.concatenate(found, axis=1)) if found else (np.empty(0, dtype=np.int64),) * 3


def _lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values).cast(kind))


def _anchors(hashes: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """The smallest five-word run of each window."""
    runs = rolling(hashes, ANCHOR_WORDS)
    anchor = runs[at].copy()
    for step in range(1, width - ANCHOR_WORDS + 1):
        np.minimum(anchor, runs[at + step], out=anchor)
    return anchor


def _common_anchors(texts: DataFrame, width: int, blocks: int) -> np.ndarray:
    """Runs that more windows share than a fair block holds, as far as one
    document in 64 shows; no more than there are blocks. They decide where
    windows are compared, never whether."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_blocks(batches):
            words = split_words(data, offsets)
            at = np.flatnonzero(windows_inside(words.first, width))
            anchors, counts = np.unique(_anchors(hash_spans(data, words.starts, words.ends), at, width), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(counts)], ["anchor", "n"])

    shown = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SHOWN)) == 0).mapInArrow(count, "anchor bigint, n bigint")
    counted = shown.groupBy("anchor").agg(F.sum("n").alias("n"))
    common = counted.where(F.col("n") * blocks > shown.agg(F.sum("n")).scalar()).select("anchor").collect()
    return np.sort(np.array([r[0] for r in common], dtype=np.int64)).view(np.uint64)


def _block_entries(width: int, blocks: int, common: np.ndarray):
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            words = split_words(data, offsets)
            hashes = hash_spans(data, words.starts, words.ends)
            at = np.flatnonzero(windows_inside(words.first, width))
            if not len(at):
                continue
            owner = words.owner[at]
            doc = batch.column(0).to_numpy(zero_copy_only=False)[owner]
            start = at - words.first[owner]
            unsigned = rolling(hashes, width)[at]
            window = unsigned.view(np.int64)
            anchor = _anchors(hashes, at, width)
            anchor = np.where(np.isin(anchor, common), unsigned, anchor)
            block = (mix(anchor) % np.uint64(blocks)).astype(np.int64)

            begins, lengths, copied = parse(window, doc, start)
            new = np.ones(len(at), dtype=bool)
            new[gather(lengths, begins)] = False
            send = np.flatnonzero(new)
            send = send[np.argsort(block[send], kind="stable")]
            run = _runs(doc[send], start[send], block[send])
            # Factors are finished; any block may pass them on.
            to = block[begins]
            order = np.argsort(to, kind="stable")
            begins, lengths, copied, to = begins[order], lengths[order], copied[order], to[order]
            used = np.unique(np.r_[block[send], to])
            count = lambda values: np.bincount(np.searchsorted(used, values), minlength=len(used))
            per_run, per_factor = count(block[send][run]), count(to)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(used, pa.int32()),
                    _lists(window[send], count(block[send]), pa.int64()),
                    _lists(doc[send][run], per_run, pa.int64()),
                    _lists(start[send][run], per_run, pa.int32()),
                    _lists(np.diff(np.r_[run, len(send)]), per_run, pa.int32()),
                    _lists(doc[begins], per_factor, pa.int64()),
                    _lists(start[begins], per_factor, pa.int32()),
                    _lists(lengths, per_factor, pa.int32()),
                    _lists(doc[copied], per_factor, pa.int64()),
                    _lists(start[copied], per_factor, pa.int32()),
                ],
                names=[field.split()[0] for field in ENTRIES.split(", ")],
            )

    return entries


def _factor_block(table: pa.Table) -> pa.Table:
    """Parse every document's stretches against the windows of one block."""
    flat = lambda name: table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    window, length = flat("windows"), flat("length").astype(np.int64)
    doc = np.repeat(flat("doc"), length)
    start = gather(length, flat("start").astype(np.int64))
    begins, lengths, copied = parse(window, doc, start)
    return pa.table(
        {
            "doc_id": np.r_[doc[begins], flat("factor_doc")],
            "start": np.r_[start[begins], flat("factor_start")].astype(np.int32),
            "length": np.r_[lengths, flat("factor_length")].astype(np.int32),
            "source_doc": np.r_[doc[copied], flat("source_doc")],
            "source_start": np.r_[start[copied], flat("source_start")].astype(np.int32),
        }
    )


def repeated_factors(docs: DataFrame, width: int = 13) -> DataFrame:
    """Stretches of windows that a document with a smaller id also holds:
    ``doc_id``, first word ``start``, ``length`` in consecutive windows (that
    many words and ``width - 1`` more), and where the same words stand,
    ``source_doc`` and ``source_start``. Documents without ``doc_id`` take no
    part. The reference has as many blocks as its text needs."""
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(task_count(docs), size // BLOCK_TEXT + 1)
    entries = texts.mapInArrow(_block_entries(width, blocks, _common_anchors(texts, width, blocks)), ENTRIES)
    return entries.groupBy("block").applyInArrow(_factor_block, FACTORS)


def _drop_words(width: int):
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, factors in zip(batch.column("text"), batch.column("factors")):
                words = (text.as_py() or "").encode().split()
                totals.append(len(words))
                if factors.is_valid and len(factors):
                    gone = np.zeros(len(words) + 1, dtype=np.int64)
                    spans = factors.values
                    start = spans.field("start").to_numpy()
                    end = np.minimum(start + spans.field("length").to_numpy() + width - 1, len(words))
                    np.add.at(gone, np.minimum(start, len(words)), 1)
                    np.add.at(gone, end, -1)
                    keep = np.flatnonzero(np.cumsum(gone)[:-1] == 0)
                    words = [words[i] for i in keep]
                removed.append(totals[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"],
            )

    return kept


def remove_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Documents without the passages of ``width`` or more words that a
    document with a smaller ``doc_id`` also holds.

    Returns one row per input row: ``doc_id``, ``text`` (the kept words joined
    by single spaces), ``n_words`` before and ``n_removed``. Windows are judged
    on the input texts, not on what other removals leave. NULL and empty texts
    have no words; texts shorter than ``width`` words and rows without
    ``doc_id`` stay whole; rows that repeat a ``doc_id`` and its text are
    treated alike. Other columns are ignored.
    """
    factors = (
        repeated_factors(docs, width)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "length")).alias("factors"))
    )
    joined = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(factors, "doc_id", "left")
    return joined.mapInArrow(_drop_words(width), "doc_id bigint, text string, n_words bigint, n_removed bigint")
