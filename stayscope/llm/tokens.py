"""Token ids of many texts, encoding each distinct piece of text once per task.

Pre-tokenization never joins text across a single space between two non-space
characters, nor ASCII letters with ASCII punctuation other than an apostrophe,
so texts are cut there and the pieces encoded one by one. Pieces repeat far
more often than texts do: each is looked up among those that the worker has
encoded before, and only new ones reach the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stayscope.llm.words import LOWER, SPACE, hash_spans, text_blocks

MOST_PIECES = 2_000_000

_LETTER, _PUNCTUATION = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_LETTER[[b for b in range(128) if chr(b).isalpha()]] = True
_PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = True


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """A vocabulary file below ``folder``, or below the folder that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def gather(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions of consecutive runs: ``starts[i]`` to ``starts[i] + lengths[i]``."""
    begins = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - begins, lengths)


class PieceEncoder:
    """Encodes blocks of texts with one vocabulary file, remembering pieces by
    a 64-bit hash. Text that spells a special token becomes that token, as the
    tokenizers library has it, or ordinary text if ``special_as_text``."""

    def __init__(self, vocabulary: str, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(vocabulary)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [] if special_as_text else [token.content.encode() for token in added]
        # Pieces never hold a whole special token.
        self.tokenizer.encode_special_tokens = True
        same = lambda a, b: self.tokenizer.encode(a).ids == self.tokenizer.encode(b).ids
        self.ignores_case, self.ignores_space = same("Word", "word"), same(" word", "word")
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, dtype=np.uint64)
        self.slots = np.empty(0, dtype=np.int64)
        self.begins = np.zeros(1, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        at = np.searchsorted(self.keys, keys)
        self.slots = np.insert(self.slots, at, np.arange(len(pieces)) + len(self.begins) - 1)
        self.keys = np.insert(self.keys, at, keys)
        self.begins = np.r_[self.begins, self.begins[-1] + np.cumsum(lengths)]
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum()))]

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where pieces start and end, and the first piece of each text."""
        space, letter, mark = SPACE[data], _LETTER[data], _PUNCTUATION[data]
        lone = np.zeros(len(data) + 1, dtype=bool)
        lone[1:-2] = (data[1:-1] == 32) & ~space[:-2] & ~space[2:]
        cut = lone.copy()
        cut[1:-1] |= (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])
        cut[offsets] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        first = np.searchsorted(starts, offsets)
        ends = np.r_[starts[1:], len(data)]
        if self.ignores_space:
            lone[offsets] = False
            starts = starts + lone[starts]
        return starts, ends, first

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts, and where each text's ids begin."""
        ids, begins = self._encode(data, offsets)
        raw = data.tobytes() if self.special else b""
        whole = {int(np.searchsorted(offsets, m.start(), "right")) - 1 for token in self.special for m in re.finditer(re.escape(token), raw)}
        if not whole:
            return ids, begins
        parts = np.split(ids, begins[1:-1])
        self.tokenizer.encode_special_tokens = False
        for row in whole:
            text = raw[offsets[row] : offsets[row + 1]].decode()
            parts[row] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        self.tokenizer.encode_special_tokens = True
        return np.concatenate(parts), np.r_[0, np.cumsum([len(part) for part in parts])]

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.empty(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        if self.ignores_case:
            data = LOWER[data]
        starts, ends, first = self._cut(data, offsets)
        keys, example, piece = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > MOST_PIECES:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), dtype=bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            raw = data.tobytes()
            spans = zip(starts[example[new]].tolist(), ends[example[new]].tolist())
            self._learn(keys[new], [raw[a:b].decode() for a, b in spans])
            at = np.searchsorted(self.keys, keys)
        slot = self.slots[at]
        begins = self.begins[slot]
        lengths = (self.begins[slot + 1] - begins)[piece]
        total = np.r_[0, np.cumsum(lengths)]
        return self.ids[gather(lengths, begins[piece])], total[first]


@lru_cache(maxsize=2)
def encoder_for(vocabulary: str, special_as_text: bool) -> PieceEncoder:
    """This process's encoder, kept from task to task."""
    return PieceEncoder(vocabulary, special_as_text)


def token_blocks(
    batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, special_as_text: bool = False
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Blocks of documents with their ids, each text's followed by ``end_id``,
    and the offsets of each document's ids. NULL text is empty."""
    encoder = encoder_for(vocabulary, special_as_text)
    for batch, data, offsets in text_blocks(batches):
        ids, begins = encoder.encode(data, offsets)
        yield batch, np.insert(ids, begins[1:], end_id), begins + np.arange(len(begins))
