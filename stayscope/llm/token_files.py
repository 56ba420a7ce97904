"""Token ids in files that give any single token without decoding its block.

Directly addressable codes: an id is split into chunks of eight bits. Level 0
holds the lowest chunk of every id, level 1 the next chunk of those ids that
need one, and so on. A bitmap per level tells which ids continue, and a rank
directory counts the marks before every 512th id, so the place of an id's next
chunk is one lookup and one small count away.

A corpus is a folder of segments in ascending ``doc_id`` order and a small
directory of the ids before each segment. Spark writes both, so they lie in any
store that Spark reaches.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.llm.storage import task_count
from stayscope.llm.tokens import token_blocks

MAGIC = b"DAC1"
RANK_STEP = 512

SEGMENTS = "part int, segment int, doc_ids array<bigint>, doc_tokens array<bigint>, n_tokens bigint, codes binary"


def encode(ids: np.ndarray) -> bytes:
    """One segment: magic, number of levels, then per level its number of
    chunks (little-endian unsigned 64-bit), the chunks, the bitmap and the
    rank directory."""
    levels, rest = [], ids.astype(np.uint64)
    while True:
        more = rest > 255
        marks = np.packbits(more, bitorder="little")
        ranks = np.r_[0, np.cumsum(np.add.reduceat(more, np.arange(0, len(more), RANK_STEP)))] if len(more) else [0]
        chunks = (rest & np.uint64(255)).astype(np.uint8)
        levels.append(struct.pack("<Q", len(rest)) + chunks.tobytes() + marks.tobytes() + np.array(ranks, "<u4").tobytes())
        if not more.any():
            return MAGIC + struct.pack("<I", len(levels)) + b"".join(levels)
        rest = rest[more] >> np.uint64(8)


class Segment:
    """Random access to the ids of one encoded segment."""

    def __init__(self, codes: bytes):
        if codes[:4] != MAGIC:
            raise ValueError("not a segment of token ids")
        (count,) = struct.unpack_from("<I", codes, 4)
        at, self.levels = 8, []
        for _ in range(count):
            (n,) = struct.unpack_from("<Q", codes, at)
            at += 8
            parts = []
            for kind, size in ((np.uint8, n), (np.uint8, (n + 7) // 8), (np.dtype("<u4"), (n + RANK_STEP - 1) // RANK_STEP + 1)):
                parts.append(np.frombuffer(codes, kind, size, at))
                at += parts[-1].nbytes
            self.levels.append(parts)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Ids at any positions, touching only their own chunks."""
        at = np.asarray(positions, dtype=np.int64)
        ids = np.zeros(len(at), dtype=np.uint64)
        left = np.arange(len(at))
        for level, (chunks, marks, ranks) in enumerate(self.levels):
            ids[left] |= chunks[at].astype(np.uint64) << np.uint64(8 * level)
            more = (marks[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            left, at = left[more], at[more]
            if not len(at):
                break
            at = self._rank(marks, ranks, at)
        return ids.astype(np.uint32)

    @staticmethod
    def _rank(marks: np.ndarray, ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Marks before each position."""
        block = at // RANK_STEP
        count = ranks[block].astype(np.int64)
        byte = block * (RANK_STEP // 8)
        for step in range(RANK_STEP // 8):
            whole = byte + step < at >> 3
            if not whole.any():
                break
            count[whole] += np.bitwise_count(marks[byte[whole] + step])
        return count + np.bitwise_count(marks[at >> 3] & ((1 << (at & 7)) - 1).astype(np.uint8))

    def all(self) -> np.ndarray:
        """Every id in order."""
        ids = np.zeros(len(self), dtype=np.uint32)
        at = np.arange(len(self))
        for level, (chunks, marks, _) in enumerate(self.levels):
            ids[at] |= chunks.astype(np.uint32) << np.uint32(8 * level)
            at = at[np.unpackbits(marks, count=len(chunks), bitorder="little").astype(bool)]
        return ids


def _segments(vocabulary: str, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, (batch, ids, begins) in enumerate(token_blocks(batches, vocabulary, end_id)):
            one = lambda values, kind: pa.array([values], kind)
            yield pa.RecordBatch.from_arrays(
                [
                    one(part, pa.int32()),
                    one(number, pa.int32()),
                    pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(0)),
                    one(np.diff(begins), pa.list_(pa.int64())),
                    one(len(ids), pa.int64()),
                    one(encode(ids), pa.binary()),
                ],
                names=["part", "segment", "doc_ids", "doc_tokens", "n_tokens", "codes"],
            )

    return rows


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode every text, add ``end_id``, and write the ids below ``path`` in
    ascending ``doc_id`` order.

    Rows without ``doc_id`` come first and rows that repeat one follow each
    other by text. NULL and empty texts are their end id alone. Other columns
    are ignored. Fails if ``path`` holds anything.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.repartitionByRange(task_count(docs), "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_segments(vocabulary, end_id), SEGMENTS).write.parquet(f"{path}/segments")

    sizes = docs.sparkSession.read.schema(SEGMENTS).parquet(f"{path}/segments").select("part", "segment", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before_part = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    before_segment = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_tokens")
    sizes.join(parts.select("part", before_part.alias("before")), "part").select(
        "part", "segment", (F.col("before") + before_segment).alias("first_token")
    ).write.parquet(f"{path}/directory")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            value = lambda name: batch.column(name)[row]
            ids = Segment(value("codes").as_py()).all().astype("<u4")
            lengths = value("doc_tokens").values.to_numpy()
            ends = np.cumsum(lengths)
            starts = value("first_token").as_py() + ends - lengths
            offsets = pa.array(np.r_[0, ends] * 4, pa.int32())
            blobs = pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [value("doc_ids").values, pa.array(starts), pa.array(lengths), blobs],
                names=["doc_id", "start", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder written by ``write_token_files``: ``doc_id``,
    ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit). A folder of no documents gives no rows."""
    segments = spark.read.schema(SEGMENTS).parquet(f"{path}/segments")
    directory = spark.read.schema("part int, segment int, first_token bigint").parquet(f"{path}/directory")
    return (
        segments.join(directory, ["part", "segment"])
        .select("doc_ids", "doc_tokens", "codes", "first_token")
        .mapInArrow(_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
    )
