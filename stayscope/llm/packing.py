"""Pack tokenized documents into fixed-length training sequences.

Harmonic packing: a piece longer than 1/(k+1) and at most 1/k of a sequence is
of class k, and a sequence of class k takes exactly k pieces. No task needs to
know what others pack. A document is first cut into whole sequences; the rest
goes to its class if that wastes little, or else gives up the largest piece
that fills the next class exactly and tries again with what is left. Pieces of
a few tokens share sequences filled to the brim. Each task pools the pieces of
its unfinished sequences at the end and packs them by size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.tokens import token_blocks

SMALL_CLASS = 48
SLACK = 0.03

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def cut_document(tokens: int, capacity: int, slack: float = SLACK) -> list[tuple[int, int]]:
    """Length and class of each piece of a document, in order."""
    pieces = [(capacity, 1)] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        k = min(capacity // rest, SMALL_CLASS)
        if k == SMALL_CLASS or rest >= (1 - slack) * (capacity // k):
            pieces.append((rest, k))
            break
        size = capacity // (k + 1)
        pieces.append((size, k + 1))
        rest -= size
    return pieces


class _Packer:
    """Open sequences of one task; ``ready`` collects finished ones' pieces."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}
        self.ready: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.ready.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1

    def add(self, piece: tuple, k: int) -> None:
        held = self.open.setdefault(k, [])
        if k == SMALL_CLASS and sum(x[2] for x in held) + piece[2] > self.capacity:
            self._close(held)
            held = self.open[k] = []
        held.append(piece)
        if k < SMALL_CLASS and len(held) == k:
            self._close(self.open.pop(k))

    def finish(self) -> None:
        rest = sorted((x for held in self.open.values() for x in held), key=lambda x: -x[2])
        bins: list[tuple[int, list[tuple]]] = []
        for piece in rest:
            for i, (free, held) in enumerate(bins):
                if piece[2] <= free:
                    held.append(piece)
                    bins[i] = (free - piece[2], held)
                    break
            else:
                bins.append((self.capacity - piece[2], [piece]))
        for _, held in bins:
            self._close(held)
        self.open = {}


def _packed(capacity: int, vocabulary: str, end_id: int, special_as_text: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)
        for batch, ids, begins in token_blocks(batches, vocabulary, end_id, special_as_text):
            for doc, at, end in zip(batch.column(0).to_pylist(), begins[:-1].tolist(), begins[1:].tolist()):
                start = 0
                for length, k in cut_document(end - at, capacity):
                    piece = ids[at + start : at + start + length].astype("<u4").tobytes()
                    packer.add((doc, start, length, piece, end - at), k)
                    start += length
            yield from _batch(packer)
        packer.finish()
        yield from _batch(packer)

    return rows


def _batch(packer: _Packer) -> Iterator[pa.RecordBatch]:
    if packer.ready:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        columns = [pa.array(values, kind) for values, kind in zip(zip(*packer.ready), kinds)]
        packer.ready = []
        yield pa.RecordBatch.from_arrays(columns, names=names)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1, special_as_text: bool = False) -> DataFrame:
    """Sequences of at most ``capacity`` token ids that together hold every id
    of every document once.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. ``end_id`` follows each
    document; NULL and empty texts consist of it alone. Rows that repeat or
    lack a ``doc_id`` are packed like any other. Other columns are ignored.
    With ``special_as_text``, text that spells a special token stays text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_packed(capacity, vocabulary, end_id, special_as_text), PIECES)
