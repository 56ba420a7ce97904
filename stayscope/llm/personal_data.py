"""Find personal data in texts: fixed patterns and a learned finder.

Patterns give the plain forms of e-mail addresses, IP addresses, card and
phone numbers. A linear-chain conditional random field over word shapes adds
what they miss: other spellings of the same and secrets such as keys and
passwords. It is trained on a small labelled table and labels the words of
each line together, many lines at a time.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.crf import ChainModel, fit
from stayscope.llm.personal_data_examples import EXAMPLES
from stayscope.llm.words import LOWER, hash_spans, mix, split_words, text_blocks

KINDS = ["email", "ip", "card", "phone", "secret"]
FILTER_BITS = 20

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
# Characters by shape: letters a, digits 0, the rest as they are.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[[b for b in range(128) if chr(b).isalpha()]] = ord("a")
_SHAPE[128:] = ord("a")
_SHAPE[48:58] = ord("0")


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of every span that a pattern finds, by kind and
    start. All patterns take time in proportion to the text."""
    spans = []
    if "@" in text:
        taken = 0
        for match in _DOMAIN.finditer(text):
            start = match.start()
            while start > taken and text[start - 1] in _LOCAL:
                start -= 1
            if start < match.start():
                taken = match.end()
                spans.append((0, start, taken))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.group().split(".")):
            spans.append((1, *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = _digits(match.group())
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append((2, *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 8 <= len(_digits(match.group())) <= 15:
                spans.append((3, *match.span()))
    return spans


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes that describe each word: itself, its shape, its number of
    digits, and the same of its neighbours on the line."""
    n = len(starts)
    words = hash_spans(LOWER[data], starts, ends)
    shape = _SHAPE[data]
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = shape[1:] != shape[:-1]
    keep[starts] = True
    before = np.r_[0, np.cumsum(keep)]
    shapes = hash_spans(shape[keep], before[starts], before[ends])
    digits = np.r_[0, np.cumsum(_DIGIT[data])]
    count = digits[ends] - digits[starts]
    size = np.searchsorted([1, 2, 3, 5, 8, 12, 16, 20, 30], count, "right").astype(np.uint64)
    length = np.where(count > 0, np.searchsorted([6, 12, 20, 32], ends - starts, "right"), 0).astype(np.uint64)
    sized = mix(size * np.uint64(8) + length + np.uint64(1000))
    opens, closes = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
    opens[first[:-1]] = True
    closes[first[1:] - 1] = True
    columns = [words, shapes, sized, mix(shapes + sized)]
    for step, edge in ((1, opens), (-1, closes)):
        for kind, values in enumerate((words, shapes, mix(size + np.uint64(2000)))):
            moved = mix(np.roll(values, step) + np.uint64(10 * kind + step + 5))
            columns.append(np.where(edge, np.uint64(kind + 77 + step), moved))
    return np.stack([mix(c + np.uint64(i)) for i, c in enumerate(columns)], axis=1)


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, and the first word of each line that has any."""
    words = split_words(data, offsets)
    breaks = np.unique(np.r_[0, np.flatnonzero(data == 10) + 1, offsets])
    _, first = np.unique(np.searchsorted(breaks, words.starts, "right"), return_index=True)
    return words.starts, words.ends, np.r_[first, len(words.starts)]


@dataclass
class PersonalDataModel:
    """Known feature hashes in order, their codes' weights and transitions.
    Label 0 is ordinary text, the others follow ``KINDS``."""

    keys: np.ndarray
    chain: ChainModel

    def codes(self, features: np.ndarray) -> np.ndarray:
        """Code of each feature; 0 for those that training never saw."""
        known = np.zeros(1 << FILTER_BITS, dtype=bool)
        known[self.keys >> np.uint64(64 - FILTER_BITS)] = True
        out = np.zeros(features.shape, dtype=np.int32)
        maybe = known[features >> np.uint64(64 - FILTER_BITS)]
        values = features[maybe]
        at = np.minimum(np.searchsorted(self.keys, values), len(self.keys) - 1)
        out[maybe] = np.where(self.keys[at] == values, at + 1, 0)
        return out

    def label(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.empty(0, dtype=np.int64)
        scores = self.chain.scores(self.codes(word_features(data, starts, ends, first)))
        # A line where ordinary text wins everywhere by more than all
        # transitions could make up for needs no search.
        moves = self.chain.transitions
        lead = scores[:, 0] - scores[:, 1:].max(axis=1)
        open_line = np.minimum.reduceat(lead, first[:-1]) <= 2 * (moves.max() - moves[0, 0])
        labels = np.zeros(len(starts), dtype=np.int64)
        lengths = np.diff(first)
        inside = np.repeat(open_line, lengths)
        labels[inside] = self.chain.decode(scores[inside], np.r_[0, np.cumsum(lengths[open_line])])
        return labels


def parse_example(line: str) -> tuple[str, list[tuple[int, int, int]]]:
    """Text and labelled spans (label, start, end) of a marked-up line."""
    text, spans, at = "", [], 0
    for match in re.finditer(r"\[\[(\w+):(.*?)\]\](?!\])", line):
        text += line[at : match.start()]
        spans.append((KINDS.index(match[1]) + 1, len(text), len(text) + len(match[2])))
        text += match[2]
        at = match.end()
    return text + line[at:], spans


@lru_cache(maxsize=4)
def fit_personal_data(examples: tuple[str, ...] = tuple(EXAMPLES)) -> PersonalDataModel:
    """Train on marked-up lines of ASCII text; what a pattern finds is labelled
    with its kind too."""
    texts, labels = [], []
    for line in examples:
        text, spans = parse_example(line)
        spans += [(kind + 1, a, b) for kind, a, b in pattern_spans(text)]
        texts.append(text)
        for word in re.finditer(r"\S+", text):
            labels.append(next((k for k, a, b in spans if word.start() < b and word.end() > a), 0))
    data = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    starts, ends, first = _lines(data, np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64))
    features = word_features(data, starts, ends, first)
    keys, codes = np.unique(features, return_inverse=True)
    chain = fit(codes.reshape(features.shape) + 1, np.array(labels), first, len(keys) + 1, len(KINDS) + 1, decay=2e-4)
    return PersonalDataModel(keys, chain)


def _plausible(kind: str, text: str) -> bool:
    """Whether a learned span holds what its kind cannot do without."""
    digits = len(_digits(text))
    if kind == "email":
        return bool(re.search(r"@|\bat\b", text) and re.search(r"\.|\bdot\b", text))
    if kind == "ip":
        return digits > 0 and (text.count(":") >= 2 or text.count(".") == 3)
    if kind == "card":
        return 12 <= digits <= 19
    if kind == "phone":
        return 7 <= digits <= 15
    return digits > 0 and len(text) >= 8


def _found(model: PersonalDataModel):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            starts, ends, first = _lines(data, offsets)
            labels = model.label(data, starts, ends, first)
            at = np.flatnonzero(labels)
            line = np.searchsorted(first, at, "right")
            new = np.ones(len(at), dtype=bool)
            new[1:] = (np.diff(at) > 1) | (labels[at[1:]] != labels[at[:-1]]) | (np.diff(line) > 0)
            head = np.flatnonzero(new)
            tail = np.r_[head[1:], len(at)][: len(head)] - 1
            stretches = list(zip(labels[at[head]].tolist(), starts[at[head]].tolist(), ends[at[tail]].tolist()))
            owner = np.searchsorted(offsets, starts[at[head]], "right") - 1
            learned: dict[int, list] = {}
            for row, stretch in zip(owner.tolist(), stretches):
                learned.setdefault(row, []).append(stretch)
            raw = data.tobytes()
            # Characters before each byte of the block.
            characters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
            spans = []
            for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                text = raw[a:b].decode()
                own = [(kind, start, end, True) for kind, start, end in pattern_spans(text)]
                taken = _merged([dict(kind=k, start=s, end=e) for k, s, e, _ in own])
                begins = [s for _, s, _ in taken]
                for label, start, end in learned.get(row, ()):
                    start, end = _trimmed(text, int(characters[start] - characters[a]), int(characters[end] - characters[a]))
                    before = bisect_left(begins, end) - 1
                    apart = before < 0 or taken[before][2] <= start
                    if apart and _plausible(KINDS[label - 1], text[start:end]):
                        own.append((label - 1, start, end, False))
                spans.append([dict(kind=KINDS[k], start=s, end=e, by_pattern=p) for k, s, e, p in sorted(own)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], names=["doc_id", "spans"])

    return rows


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without punctuation around it."""
    while start < end and not (text[start].isalnum() or text[start] in "(+"):
        start += 1
    while start < end and not (text[end - 1].isalnum() or text[end - 1] == ")"):
        end -= 1
    return start, end


_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])
)
SPANS = "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"


def find_personal_data(docs: DataFrame, model: PersonalDataModel | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` of personal data of every row, by kind and
    start: ``kind``, ``start``, ``end`` (in characters, end exclusive) and
    ``by_pattern``. Learned spans never touch those of a pattern. NULL and
    empty texts have none. Other columns are ignored."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_found(model or fit_personal_data()), f"doc_id bigint, spans {SPANS}")


def _merged(spans: list[dict]) -> list[tuple[str, int, int]]:
    """Kind, start and end of the stretches that the spans cover, in order.
    Spans that overlap make one stretch, of the longest one's kind."""
    merged, longest = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        kind, start, end = span["kind"], span["start"], span["end"]
        if merged and start < merged[-1][2]:
            before = merged.pop()
            kind = kind if end - start > longest else before[0]
            longest = max(longest, end - start)
            merged.append((kind, before[1], max(before[2], end)))
        else:
            longest = end - start
            merged.append((kind, start, end))
    return merged


def _masked(model: PersonalDataModel, schema_names: list[str]):
    find = _found(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            ids = pa.array(np.arange(len(batch)))
            found = find(iter([pa.RecordBatch.from_arrays([ids, batch.column(place)], names=["doc_id", "text"])]))
            spans = [x for part in found for x in part.column("spans").to_pylist()]
            texts = []
            for text, own in zip(batch.column(place).to_pylist(), spans):
                parts, at = [], 0
                for kind, start, end in _merged(own):
                    parts += [text[at:start], f"<{kind}>"]
                    at = end
                texts.append("".join([*parts, text[at:]]) if parts else text)
            columns = list(batch.columns)
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, names=schema_names)

    return rows


def mask_personal_data(docs: DataFrame, model: PersonalDataModel | None = None) -> DataFrame:
    """The same rows and columns with each span in ``text`` replaced by its
    kind, such as ``<email>``; spans that overlap are replaced as one. NULL
    texts stay NULL."""
    return docs.mapInArrow(_masked(model or fit_personal_data(), docs.columns), docs.schema)
