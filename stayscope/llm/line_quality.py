"""Judge documents by their lines.

A linear-chain conditional random field labels every line good or bad. A line
is described by its own statistics and by those of the lines before and after
it, each in a few ranges. The probability of being good, from the
forward-backward marginals, is averaged over the lines by length and turned
into the probability that the document is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.crf import ChainModel, fit
from stayscope.llm.labels import fold, labelled_sample
from stayscope.llm.words import hash_spans, mix, split_words, text_blocks

GOOD = 1

# Range borders of each line statistic; the last four are seen of neighbours too.
RANGES = {
    "words": [2, 4, 8, 16, 32, 64, 128, 512],
    "word_length": [3, 4, 5, 6, 7, 8, 10, 14],
    "digits": [0.001, 0.02, 0.1, 0.3],
    "repeats_earlier_line": [0.5],
    "symbols": [0.001, 0.02, 0.1, 0.2, 0.5, 1, 2],
    "capitals": [0.05, 0.15, 0.3, 0.6],
    "exclamations": [0.001, 0.05, 0.3, 1],
    "distinct": [0.05, 0.15, 0.3, 0.45, 0.6, 0.75, 0.9],
}
NEIGHBOURED = ["symbols", "capitals", "exclamations", "distinct"]
N_CODES = 1 + sum(len(x) + 1 for x in RANGES.values()) + 2 * sum(len(RANGES[x]) + 2 for x in NEIGHBOURED)

_SYMBOL, _CAPITAL, _EXCLAMATION, _DIGIT = (np.zeros(256, dtype=bool) for _ in range(4))
_SYMBOL[[ord(c) for c in "#*$%&|<>{}[]=_~^\\"]] = True
_CAPITAL[65:91] = True
_EXCLAMATION[[33, 63]] = True
_DIGIT[48:58] = True


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes and bytes of words of every line that has a word, and the first
    such line of each document."""
    words = split_words(data, offsets)
    breaks = np.unique(np.r_[0, np.flatnonzero(data == 10) + 1, offsets])
    line = np.searchsorted(breaks, words.starts, "right") - 1
    lines, head = np.unique(line, return_index=True)
    if not len(lines):
        return np.empty((0, 1), dtype=np.int64), np.empty(0), np.zeros(len(offsets), dtype=np.int64)
    first = np.searchsorted(head, words.first)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    ends = np.r_[head[1:], len(words.starts)]
    begin, end = words.starts[head], words.ends[ends - 1]
    n_words = ends - head
    size = np.add.reduceat(words.ends - words.starts, head)

    def per_word(kind: np.ndarray) -> np.ndarray:
        before = np.r_[0, np.cumsum(kind[data])]
        return before[end] - before[begin]

    of_line = np.repeat(np.arange(len(lines)), n_words)
    hashes = hash_spans(data, words.starts, words.ends)
    _, once = np.unique(mix(hashes + mix(of_line.astype(np.uint64))), return_index=True)
    distinct = np.bincount(of_line[once], minlength=len(lines))
    ordered = np.cumsum(hashes * (2 * np.arange(len(hashes), dtype=np.uint64) + np.uint64(1)))
    place = head.astype(np.uint64)
    plain = np.cumsum(hashes)
    total = lambda sums: sums[ends - 1] - np.where(head > 0, sums[head - 1], np.uint64(0))
    same = mix(total(ordered) - np.uint64(2) * place * total(plain) + mix(owner.astype(np.uint64)))
    _, earliest = np.unique(same, return_index=True)
    repeated = np.ones(len(lines))
    repeated[earliest] = 0

    values = {
        "words": n_words,
        "word_length": size / n_words,
        "digits": per_word(_DIGIT) / size,
        "repeats_earlier_line": repeated,
        "symbols": per_word(_SYMBOL) / n_words,
        "capitals": per_word(_CAPITAL) / size,
        "exclamations": per_word(_EXCLAMATION) / n_words,
        "distinct": distinct / n_words,
    }
    columns, base = [], 1
    opens = np.zeros(len(lines), dtype=bool)
    opens[first[:-1][np.diff(first) > 0]] = True
    closes = np.r_[opens[1:], True]
    for name, borders in RANGES.items():
        columns.append(base + np.searchsorted(borders, values[name], "right"))
        base += len(borders) + 1
    for name in NEIGHBOURED:
        own = np.searchsorted(RANGES[name], values[name], "right") + 1
        for edge, step in ((opens, 1), (closes, -1)):
            columns.append(base + np.where(edge, 0, np.roll(own, step)))
            base += len(RANGES[name]) + 2
    return np.stack(columns, axis=1), size, first


@dataclass
class LineQualityModel:
    """Line model and the logistic curve from mean line quality to document
    quality."""

    chain: ChainModel
    slope: float
    middle: float

    def line_quality(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.chain.marginals(self.chain.scores(codes), first)[0][:, GOOD]

    def document_quality(self, good: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability that each document is good; 0 without any word."""
        mean = share_of_good(good, size, first)
        return np.where(np.diff(first) > 0, 1 / (1 + np.exp(-self.slope * (mean - self.middle))), 0.0)


def share_of_good(good: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.r_[0, np.cumsum(good * size)]
    sizes = np.r_[0, np.cumsum(size)]
    return (sums[first[1:]] - sums[first[:-1]]) / np.maximum(sizes[first[1:]] - sizes[first[:-1]], 1)


def _training_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_blocks(batches):
        codes, size, first = line_features(data, offsets)
        bounds = pa.array(first, pa.int32())
        flat = pa.array((first * codes.shape[1]).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("label"),
                pa.ListArray.from_arrays(flat, pa.array(codes.reshape(-1).astype(np.int16))),
                pa.ListArray.from_arrays(bounds, pa.array(size, pa.int64())),
            ],
            names=["label", "codes", "size"],
        )


def _calibrated(mean: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve, by a small grid of likelihoods."""
    best = (-np.inf, 8.0, 0.5)
    for slope in (4, 6, 8, 12, 16, 24):
        for middle in np.linspace(0.05, 0.95, 37):
            chance = np.clip(1 / (1 + np.exp(-slope * (mean - middle))), 1e-4, 1 - 1e-4)
            best = max(best, (float(np.where(labels == 1, np.log(chance), np.log(1 - chance)).sum()), slope, middle))
    return best[1], best[2]


def fit_line_quality(sample: DataFrame, most_lines: int = 400) -> LineQualityModel:
    """Train on documents with a 0/1 ``label``, each line taking its
    document's. Only the ranges of line statistics reach the driver; sampled
    documents of more than ``most_lines`` lines are left out of the training.
    Without any sample every document is as likely good as bad."""
    rows = (
        sample.select("label", "text")
        .mapInArrow(_training_lines, "label int, codes array<smallint>, size array<bigint>")
        .where(F.size("size").between(1, most_lines))
        .toArrow()
        .combine_chunks()
    )
    if not rows.num_rows:
        return LineQualityModel(ChainModel(np.zeros((N_CODES, 2)), np.zeros((2, 2))), 1.0, 0.5)
    labels = rows.column("label").to_numpy()
    size = rows.column("size").combine_chunks()
    first = np.r_[0, np.cumsum(size.value_lengths().to_numpy())].astype(np.int64)
    size = size.flatten().to_numpy()
    codes = rows.column("codes").combine_chunks().flatten().to_numpy().astype(np.int64).reshape(len(size), -1)
    chain = fit(codes, np.repeat(labels, np.diff(first)), first, N_CODES, 2)
    good = chain.marginals(chain.scores(codes), first)[0][:, GOOD]
    return LineQualityModel(chain, *_calibrated(share_of_good(good, size, first), labels))


def _scored(model: LineQualityModel):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            codes, size, first = line_features(data, offsets)
            good = model.line_quality(codes, first) if len(codes) else np.empty(0)
            bad = np.r_[0, np.cumsum(good < 0.5)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(model.document_quality(good, size, first)),
                    pa.array(np.diff(first), pa.int64()),
                    pa.array(bad[first[1:]] - bad[first[:-1]], pa.int64()),
                ],
                names=["doc_id", "score", "n_lines", "n_bad_lines"],
            )

    return rows


def score_quality(docs: DataFrame, model: LineQualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better), ``n_lines`` with a
    word and ``n_bad_lines`` of every row. Only the text counts. NULL, empty
    and blank texts score 0; other columns are ignored."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_scored(model), "doc_id bigint, score double, n_lines bigint, n_bad_lines bigint")


def _filtered(model: LineQualityModel, least: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            codes, size, first = line_features(data, offsets)
            good = model.line_quality(codes, first) if len(codes) else np.empty(0)
            yield batch.filter(pa.array(model.document_quality(good, size, first) >= least))

    return rows


def filter_quality(docs: DataFrame, model: LineQualityModel, least: float) -> DataFrame:
    """Rows of ``docs``, all columns, whose text scores ``least`` or more."""
    return docs.mapInArrow(_filtered(model, least), docs.schema)


def train_and_score(docs: DataFrame, labels: DataFrame, most_labelled: int = 6000) -> DataFrame:
    """Train on at most ``most_labelled`` documents with a ``quality`` label
    outside fold 0 of 5, then score every document; ``held_out`` marks fold 0."""
    model = fit_line_quality(labelled_sample(docs, labels, "quality", 5, 0, most_labelled))
    return score_quality(docs, model).withColumn("held_out", fold(F.col("doc_id"), 5) == 0)
