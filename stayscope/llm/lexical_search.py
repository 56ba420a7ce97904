"""The documents that answer each text of a query table best, by their terms.

A term is a run of ASCII letters and digits and of characters beyond ASCII,
with A-Z in lower case. Rare terms weigh more, repeats add less and less, and
long documents count less; all of it in whole numbers, so ranks are the same
on every machine.

Documents are read once: each leaves a short list of the query terms that it
holds. Tasks then take these lists in blocks. For every query item, bitmaps of
its terms give each document a mask of the terms it holds; documents with one
mask form a group, whose score can't exceed the sum of the terms' highest
scores in the block. Groups are scored in descending order of that limit until
it falls below the item's last rank.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.llm.storage import stored
from stayscope.llm.tokens import gather
from stayscope.llm.words import LOWER, SIGN, hash_spans, split_words, text_blocks

# Query texts searched in one pass over the documents.
PASS_BYTES = 32 << 20
# One document in so many gives each item a first lower bound of its last rank.
SCOUTS = 64
# Documents whose masks are compared at once.
BLOCK_ROWS = 8192

_TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_SMALL = {c: c + 32 for c in range(65, 91)}
_NO_ID = (1 << 63) - 1
_HITS = "doc_id long, n_terms long, terms array<int>, counts array<int>"


def terms_of(text: str | None) -> list[str]:
    """All terms of a text, in order."""
    return _TERM.findall((text or "").translate(_SMALL))


def _hash_terms(terms: list[str]) -> np.ndarray:
    encoded = [t.encode() for t in terms]
    ends = np.cumsum([len(t) for t in encoded], dtype=np.int64)
    return hash_spans(np.frombuffer(b"".join(encoded), dtype=np.uint8), np.r_[0, ends[:-1]].astype(np.int64), ends)


def _lists(values: np.ndarray, borders: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(values, pa.int32()))


def _term_hits(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms, and which of the sorted hashes
    ``vocabulary`` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch, data, offsets in text_blocks(batches):
            words = split_words(LOWER[data], offsets, SIGN)
            hashes = hash_spans(words.data, words.starts, words.ends)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            held = known[at] == hashes
            pairs, counts = np.unique(words.owner[held] * len(known) + at[held], return_counts=True)
            borders = np.searchsorted(pairs, np.arange(len(offsets)) * len(known))
            columns = [batch.column(0), pa.array(np.diff(words.first)), _lists(pairs % len(known), borders), _lists(counts, borders)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"])

    numbered = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col("text"))
    return numbered.mapInArrow(find, _HITS)


class _Block:
    """Documents of one block with the score that each of their terms brings."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_all: int):
        self.ids, length, terms, counts = (batch.column(i) for i in range(4))
        self.ids = self.ids.to_numpy()
        # Python's integers: the product may exceed 64 bits.
        size = np.array([50 + 50 * n * n_docs // n_all for n in length.to_pylist()], dtype=np.int64)
        self.lengths = terms.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.terms = terms.flatten().to_numpy()
        counts = counts.flatten().to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(self.ids)), self.lengths)
        self.gain = weights[self.terms] * (1_000_000_000 * counts // (1000 * counts + 20 * size[owner]))
        # One bitmap of documents for each term that occurs, and its highest gain.
        present, row = np.unique(self.terms, return_inverse=True)
        bits = np.zeros((len(present) + 1, -(-len(self.ids) // 8)), dtype=np.uint8)
        np.bitwise_or.at(bits, (row, owner >> 3), (128 >> (owner & 7)).astype(np.uint8))
        self.bitmaps, self.peaks = bits, np.zeros(len(present) + 1, dtype=np.int64)
        np.maximum.at(self.peaks, row, self.gain)
        self.row_of = np.full(len(weights), len(present))
        self.row_of[present] = np.arange(len(present))

    def masks(self, rows: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents that may reach ``least`` ordered by mask, where each
        mask's documents begin, and the highest score each mask allows."""
        rows = rows[np.argsort(self.peaks[rows])]
        # Documents with none but the weakest terms stay below ``least``.
        decisive = rows[np.cumsum(self.peaks[rows]) >= max(least, 1)]
        docs = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(self.bitmaps[decisive], axis=0), count=len(self.ids)))
        held = (self.bitmaps[rows][:, docs >> 3] >> (7 - (docs & 7)).astype(np.uint8)) & 1
        masks = np.packbits(held, axis=0)
        order = np.lexsort(masks)
        masks = masks[:, order]
        begins = np.flatnonzero(np.r_[True, (masks[:, 1:] != masks[:, :-1]).any(axis=0)][: len(docs)])
        limits = self.peaks[rows].astype(float) @ held[:, order[begins]]
        return docs[order], begins, limits

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores for the terms that ``wanted`` marks."""
        lengths = self.lengths[docs]
        at = gather(lengths, self.starts[docs])
        gains = np.where(wanted[self.terms[at]], self.gain[at], 0)
        total = np.r_[0, np.cumsum(gains)]
        ends = np.cumsum(lengths)
        return total[ends] - total[ends - lengths]


class _Ranking:
    """The best documents of one item so far; ``least`` is the lowest score
    that may still enter."""

    def __init__(self, terms: np.ndarray, top: int, least: int):
        self.terms, self.top, self.least = terms, top, least
        self.ids = self.scores = np.empty(0, dtype=np.int64)

    def search(self, block: _Block, wanted: np.ndarray) -> None:
        rows = block.row_of[self.terms]
        rows = rows[rows < len(block.peaks) - 1]
        if block.peaks[rows].sum() < self.least:
            return
        docs, begins, limits = block.masks(rows, self.least)
        ends = np.r_[begins[1:], len(docs)]
        order = np.argsort(-limits, kind="stable")
        sizes = np.cumsum(ends[order] - begins[order])
        wanted[self.terms] = True
        at = 0
        while at < len(order) and limits[order[at]] >= self.least:
            # As many groups as hold four times the ranks, one at least.
            done = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, done + 4 * self.top)))
            some = order[at:end]
            chosen = docs[gather(ends[some] - begins[some], begins[some])]
            self.add(block.ids[chosen], block.scores(chosen, wanted))
            at = end
        wanted[self.terms] = False

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        keep = scores >= self.least
        ids, scores = np.r_[self.ids, ids[keep]], np.r_[self.scores, scores[keep]]
        best = np.lexsort((ids, -scores))[: self.top]
        self.ids, self.scores = ids[best], scores[best]
        if len(best) == self.top:
            self.least = int(self.scores[-1])


def _rank_tasks(hits: DataFrame, items: list[np.ndarray], weights: np.ndarray, totals: tuple[int, int], top: int, least: list[int]) -> DataFrame:
    """Each task's best documents of every item: ``item``, ``doc_id``, ``score``."""
    shared = hits.sparkSession.sparkContext.broadcast((items, weights, least))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, least = shared.value
        rankings = [_Ranking(terms, top, low) for terms, low in zip(items, least)]
        wanted = np.zeros(len(weights), dtype=bool)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = _Block(batch.slice(start, BLOCK_ROWS), weights, *totals)
                for ranking in rankings:
                    ranking.search(block, wanted)
        for i, ranking in enumerate(rankings):
            if len(ranking.ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ranking.ids), i)), pa.array(ranking.ids), pa.array(ranking.scores)], ["item", "doc_id", "score"]
                )

    return hits.mapInArrow(rank, "item long, doc_id long, score long")


def _best(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search(docs: DataFrame, items: dict[object, set[str]], item_type: str, top: int) -> DataFrame:
    """Rankings of the items of one pass."""
    spark = docs.sparkSession
    names = [name for name, terms in items.items() if terms]
    terms = sorted(set().union(*items.values()))
    hashes = _hash_terms(terms)
    vocabulary = np.unique(hashes)
    number = dict(zip(terms, np.searchsorted(vocabulary, hashes).tolist()))
    hits = stored(_term_hits(docs, vocabulary), "term-hits")
    n_docs, n_all = hits.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    for term, count in hits.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)
    wanted = [np.array(sorted({number[t] for t in items[name]})) for name in names]
    totals = (n_docs, max(n_all, 1))
    hits = hits.where(F.size("terms") > 0)
    scouts = hits.where(F.pmod(F.xxhash64("doc_id"), F.lit(SCOUTS)) == 0)
    least = [1] * len(names)
    for row in _best(_rank_tasks(scouts, wanted, weights, totals, top, least), top).where(F.col("rank") == top).collect():
        least[row.item] = row.score
    ranked = _best(_rank_tasks(hits, wanted, weights, totals, top, least), top)
    named = spark.createDataFrame(list(enumerate(names)), f"item long, item_id {item_type}")
    return ranked.join(F.broadcast(named), "item").select("item_id", "rank", F.expr(f"nullif(doc_id, {_NO_ID}L)").alias("doc_id"), "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` highest-scoring rows of ``docs(doc_id, text)`` for each
    ``item_id`` of ``items(item_id, text)``: ``item_id``, ``rank`` (from 1),
    ``doc_id``, ``score``.

    Equal scores rank by ``doc_id``, rows without one last; scores of 0 have
    no rank. Rows that share an ``item_id`` form one item with the terms of
    all; items without terms, and all items if there are no documents, have no
    rows. NULL text has no terms. Every document row counts by itself, repeated
    ones too. Items beyond 32 MB of text take further passes.
    """
    item_type = items.schema["item_id"].dataType.simpleString()
    texts = items.select("item_id", "text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = size // PASS_BYTES + 1
    found = []
    for i in range(passes):
        pending: dict[object, set[str]] = {}
        for row in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).toLocalIterator():
            pending.setdefault(row.item_id, set()).update(terms_of(row.text))
        if any(pending.values()):
            found.append(_search(docs, pending, item_type, top))
    if not found:
        return docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)
