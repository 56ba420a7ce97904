"""Words of many documents at once, straight from Arrow buffers.

A word is a run of bytes other than space and the control characters tab to
carriage return, so word borders never split a UTF-8 character. Documents are
handled in blocks of a few megabytes of text; a longer document is a block of
its own, so memory follows the block size or the longest document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
LONG_WORD = 48

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# ASCII characters that are neither letters nor digits.
SIGN = np.zeros(256, dtype=bool)
SIGN[[b for b in range(128) if not chr(b).isalnum()]] = True
MARK = np.zeros(256, dtype=bool)
MARK[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
# A-Z to a-z, everything else unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_PRIME = np.uint64(0x100000001B3)
_SEED = np.uint64(0xCBF29CE484222325)


@dataclass
class Words:
    """Words of one block: ``starts``/``ends`` are byte positions in ``data``;
    document ``i`` owns words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """Index of the document that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with at most ``block_bytes`` of text (or one row),
    each with its text bytes and row offsets into them; NULL text has none."""
    for batch in batches:
        text = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string())
        if text.null_count:
            text = text.fill_null("")
        at, n = 0, len(text)
        if not n:
            continue
        offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + n + 1]
        data = np.frombuffer(text.buffers()[2] or b"", dtype=np.uint8)
        while at < n:
            end = int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1
            end = min(max(end, at + 1), n)
            yield batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end


def split_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> Words:
    """Find the words of every document in a block: runs of bytes that
    ``between`` doesn't mark."""
    inside = ~between[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    borders = offsets[:-1]
    before[borders[borders < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    borders = offsets[1:] - 1
    after[borders[borders >= 0]] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def trimmed_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words in lower case (A-Z) without up to four ASCII punctuation marks at
    either end; a word of nothing else keeps one."""
    words = split_words(LOWER[data], offsets)
    for _ in range(4):
        words.ends = words.ends - (MARK[words.data[words.ends - 1]] & (words.ends - words.starts > 1))
        words.starts = words.starts + (MARK[words.data[words.starts]] & (words.ends - words.starts > 1))
    return words


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span. Spans advance together, one byte at a
    time; the few long ones are hashed on their own."""
    lengths = ends - starts
    short = np.minimum(lengths, LONG_WORD + 1).astype(np.uint8)
    order = np.argsort(short, kind="stable")[::-1]
    counts = np.bincount(short, minlength=LONG_WORD + 2)
    long_ones = int(counts[LONG_WORD + 1])
    position = starts[order]
    value = np.full(len(starts), _SEED, dtype=np.uint64)
    live = len(starts) - int(counts[0])
    for length in range(1, LONG_WORD + 1):
        if live <= long_ones:
            break
        value[:live] = (value[:live] ^ data[position[:live]]) * _PRIME
        position[:live] += 1
        live -= int(counts[length])
    for i in range(long_ones):
        span = data[starts[order[i]] : ends[order[i]]].tobytes()
        value[i] = int.from_bytes(hashlib.blake2b(span, digest_size=8).digest(), "little")
    out = np.empty_like(value)
    out[order] = value
    return mix(out)


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """Order-dependent hash of every ``width`` consecutive values; the result
    at ``i`` covers ``i`` to ``i + width - 1``."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + values[j : j + n]
    return mix(out)


def windows_inside(first: np.ndarray, width: int) -> np.ndarray:
    """Whether the window starting at each word ends in the same document."""
    n = int(first[-1])
    ok = np.zeros(max(n, 0), dtype=bool)
    if n >= width:
        ok[: n - width + 1] = True
        for back in range(1, width):
            late = first[1:] - back
            late = late[late >= 0]
            ok[late] = False
    return ok
