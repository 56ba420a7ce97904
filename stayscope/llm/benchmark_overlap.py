"""Find benchmark passages in training documents, words exchanged or not.

Spaced seeds: a window of 13 words is hashed under six masks, each of which
ignores about half of the positions. Positions are dealt to four groups and a
mask ignores two of them, so whichever two words of a window are exchanged,
some mask sees none of them. A hit is then checked word by word. An item
shorter than a window is one window of its own length, and must be quoted as it
is.

The benchmark is the query set. It is searched in blocks of bounded size, each
sent to all tasks; documents are read where they lie and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.tokens import gather
from stayscope.llm.words import hash_spans, mix, rolling, text_blocks, trimmed_words, windows_inside

WIDTH = 13
EXCHANGED = 2
# Shorter items are phrases that any text may hold.
SHORTEST = 5
MASKS = [[i for i in range(WIDTH) if i % 4 not in ignored] for ignored in combinations(range(4), 2)]
BLOCK_BYTES = 2 << 20
FILTER_BITS = 22

OVERLAPS = "doc_id bigint, item_id bigint, start_word int, end_word int, exchanged int"


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, A-Z in lower case and without ASCII punctuation at
    either end, and each document's first word."""
    words = trimmed_words(data, offsets)
    return hash_spans(words.data, words.starts, words.ends), words.first


def seeds(hashes: np.ndarray, mask: list[int]) -> np.ndarray:
    """Hash of the seen positions of every window."""
    n = max(len(hashes) - WIDTH + 1, 0)
    out = np.zeros(n, dtype=np.uint64)
    for i in mask:
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return mix(out)


class BenchmarkIndex:
    """Seeds of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.item_ids = np.array([i for i, _ in items], dtype=np.int64)
        texts = [text.encode() for _, text in items]
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.hashes, first = plain_words(data, np.r_[0, np.cumsum([len(x) for x in texts])].astype(np.int64))
        self.owner = np.repeat(np.arange(len(items)), np.diff(first))
        at = self._distinct(windows_inside(first, WIDTH), WIDTH)
        self.tables = []
        for mask in MASKS:
            keys = seeds(self.hashes, mask)[at]
            order = np.argsort(keys, kind="stable")
            present = np.zeros(1 << FILTER_BITS, dtype=bool)
            present[keys >> np.uint64(64 - FILTER_BITS)] = True
            self.tables.append((keys[order], at[order], present))

        # Short items by length: hashes in order, and where their items begin.
        self.short = {}
        for width in range(SHORTEST, WIDTH):
            starts = first[:-1][np.diff(first) == width]
            if len(starts):
                keys = rolling(self.hashes, width)[starts]
                order = np.argsort(keys, kind="stable")
                self.short[width] = keys[order], starts[order]

    def _distinct(self, inside: np.ndarray, width: int) -> np.ndarray:
        """Windows without those that an item repeats."""
        at = np.flatnonzero(inside)
        windows = np.stack([self.owner[at].astype(np.uint64), rolling(self.hashes, width)[at]])
        return at[np.sort(np.unique(windows, axis=1, return_index=True)[1])]

    def quotes(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
        """What ``search`` finds, and the short items that are quoted whole, each
        with the width of its windows."""
        yield *self.search(hashes, windows_inside(first, WIDTH)), WIDTH
        for width, (keys, starts) in self.short.items():
            own = rolling(hashes, width)
            low = np.searchsorted(keys, own, "left")
            count = (np.searchsorted(keys, own, "right") - low) * windows_inside(first, width)[: len(own)]
            doc, item = np.repeat(np.arange(len(own)), count), starts[gather(count, low)]
            same = np.all([hashes[doc + i] == self.hashes[item + i] for i in range(width)], axis=0)
            yield doc[same], item[same], np.zeros(int(same.sum()), dtype=np.int64), width

    def search(self, hashes: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document windows, benchmark windows and exchanged words of every
        pair of windows that differ in at most ``EXCHANGED`` words."""
        found = []
        for mask, (keys, places, present) in zip(MASKS, self.tables):
            own = seeds(hashes, mask)
            at = np.flatnonzero(present[own >> np.uint64(64 - FILTER_BITS)] & inside[: len(own)])
            low = np.searchsorted(keys, own[at], "left")
            count = np.searchsorted(keys, own[at], "right") - low
            found.append(np.stack([np.repeat(at, count), places[gather(count, low)]]))
        doc, item = np.unique(np.concatenate(found, axis=1), axis=1)
        exchanged = np.zeros(len(doc), dtype=np.int64)
        for i in range(WIDTH):
            exchanged += hashes[doc + i] != self.hashes[item + i]
        good = exchanged <= EXCHANGED
        return doc[good], item[good], exchanged[good]


def _search(index: Broadcast):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark: BenchmarkIndex = index.value
        for batch, data, offsets in text_blocks(batches):
            hashes, first = plain_words(data, offsets)
            found = list(benchmark.quotes(hashes, first))
            doc, item, exchanged = (np.concatenate([f[i] for f in found]) for i in range(3))
            width = np.repeat([f[3] for f in found], [len(f[0]) for f in found])
            if not len(doc):
                continue
            row = np.searchsorted(first, doc, "right") - 1
            pair, which = np.unique(np.stack([row, benchmark.owner[item]]), axis=1, return_inverse=True)
            start = np.full(pair.shape[1], np.iinfo(np.int32).max)
            end = np.zeros(pair.shape[1], dtype=np.int64)
            least = np.full(pair.shape[1], WIDTH)
            np.minimum.at(start, which, doc - first[row])
            np.maximum.at(end, which, doc - first[row] + width)
            np.minimum.at(least, which, exchanged)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(pair[0])),
                    pa.array(benchmark.item_ids[pair[1]]),
                    pa.array(start, pa.int32()),
                    pa.array(end, pa.int32()),
                    pa.array(least, pa.int32()),
                ],
                names=["doc_id", "item_id", "start_word", "end_word", "exchanged"],
            )

    return rows


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that share 13 consecutive
    words, at most two of them exchanged, or all words of an item of 5 to 12.

    Returns ``doc_id``, ``item_id``, the range of words in the document that
    the shared windows span, and the fewest words exchanged in one window.
    Clean documents have no row. Case and punctuation around words are
    ignored. NULL texts, items of fewer than 5 words, and items without
    ``item_id`` match nothing; rows that repeat give repeated pairs.
    """
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), "text"
    )
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    results = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct()
        index = BenchmarkIndex(sorted(tuple(row) for row in own.collect()))
        results.append(texts.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(index)), OVERLAPS))
    return reduce(DataFrame.unionByName, results)
