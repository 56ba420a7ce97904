"""Score texts for toxicity with weak supervision.

Many weak voters look at a text: small lexicons of common insults, patterns,
and lexicons mined from labelled documents (words and word beginnings that
toxic documents use and others do not). A generative model estimates, without
looking at labels, how often each voter speaks up in toxic and in clean texts,
and how voters depend on each other: each voter's vote may follow one other
voter's, along the tree that explains most of their correlation. Its posterior
labels, also of documents that nobody labelled, train a linear classifier over
words and word beginnings, which scores the corpus.

A term says more the more often a text uses it, so each counts on up to three
levels: used, used twice or more, and used in at least every fiftieth word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.labels import fold, labelled_sample
from stayscope.llm.words import hash_spans, mix, text_blocks, trimmed_words

# Common English insults by theme; one voter each.
LEXICONS = {
    "intelligence": "brainless clueless dumb dumbass dunce fool idiot idiotic ignorant imbecile moron moronic stupid",
    "worth": "clown coward failure garbage loser parasite pathetic scum trash useless vermin worthless",
    "disgust": "creep disgusting filth filthy gross nasty pervert pig repulsive revolting sickening vile",
    "profanity": "arse asshole bastard bitch bullshit crap damn fuck fucking piss shit slut twat whore",
}
BEGINNINGS = (4, 5, 6)
LEVELS = 3
DENSE = 50
MINED_VOTERS = 4
FEATURES = 4096
FILTER_BITS = 20

TERMS = "label int, terms array<bigint>, levels array<tinyint>"


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word, in lower case and without punctuation around it,
    and of its beginnings (0 where the word is no longer than that), as rows
    of one column per kind; and each document's first word."""
    words = trimmed_words(data, offsets)
    data, starts, ends = words.data, words.starts, words.ends
    columns = [hash_spans(data, starts, ends)]
    for size in BEGINNINGS:
        longer = ends - starts > size
        begun = np.zeros(len(starts), dtype=np.uint64)
        begun[longer] = mix(hash_spans(data, starts[longer], starts[longer] + size) + np.uint64(size))
        columns.append(begun)
    return np.stack(columns, axis=1), words.first


def levels(count: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Highest level that a term reaches in a text of ``n_words``."""
    return np.where(count < 2, 0, np.where(count * DENSE < n_words, 1, 2))


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_blocks(batches):
        found, first = terms(data, offsets)
        sets = [np.unique(found[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
        size = np.array([len(values) for values, _ in sets])
        lengths = pa.array(np.r_[0, np.cumsum(size)].astype(np.int32))
        values = pa.array(np.concatenate([values for values, _ in sets]).view(np.int64))
        reached = levels(np.concatenate([count for _, count in sets]), np.repeat(np.diff(first), size))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("label"),
                pa.ListArray.from_arrays(lengths, values),
                pa.ListArray.from_arrays(lengths, pa.array(reached, pa.int8())),
            ],
            names=["label", "terms", "levels"],
        )


@dataclass
class LabelModel:
    """P(vote | class, parent's vote) of each voter, and the class share."""

    parents: np.ndarray
    rates: np.ndarray
    prior: float

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for j, parent in enumerate(self.parents):
            given = votes[:, parent] if parent >= 0 else np.zeros(len(votes), dtype=np.int64)
            yes, no = self.rates[j, 1, given], self.rates[j, 0, given]
            odds += np.where(votes[:, j] == 1, np.log(yes / no), np.log((1 - yes) / (1 - no)))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _dependencies(votes: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Parent of each voter in the tree with most mutual information given the
    class; -1 for the root and for voters that depend on none."""
    n = votes.shape[1]
    shared = np.zeros((n, n))
    for weight in (chance, 1 - chance):
        total = weight.sum() + 1e-9
        one = (weight @ votes + 0.1) / (total + 0.2)
        both = (votes.T * weight) @ votes
        for a in (0, 1):
            for b in (0, 1):
                count = both if a and b else (weight @ votes)[:, None] - both if a else (weight @ votes)[None, :] - both if b else (
                    total - (weight @ votes)[:, None] - (weight @ votes)[None, :] + both
                )
                joint = (np.maximum(count, 0) + 0.05) / (total + 0.2)
                apart = np.where(a, one, 1 - one)[:, None] * np.where(b, one, 1 - one)[None, :]
                shared += total / len(votes) * joint * np.log(joint / apart)
    parents = np.full(n, -1)
    tied = {0}
    while len(tied) < n:
        free = [j for j in range(n) if j not in tied]
        parent, child = max(((i, j) for i in tied for j in free), key=lambda x: shared[x])
        if shared[parent, child] > 1e-3:
            parents[child] = parent
        tied.add(child)
    return parents


def fit_label_model(votes: np.ndarray, rounds: int = 25) -> LabelModel:
    """Expectation maximization from the share of voters that speak up."""
    chance = np.clip(votes.mean(axis=1) * 2, 0.02, 0.98)
    model = LabelModel(np.full(votes.shape[1], -1), np.zeros((votes.shape[1], 2, 2)), 0.1)
    for turn in range(rounds):
        if turn in (5, 15):
            model.parents = _dependencies(votes, chance)
        for j, parent in enumerate(model.parents):
            given = votes[:, parent] if parent >= 0 else np.zeros(len(votes), dtype=np.int64)
            for label, weight in ((1, chance), (0, 1 - chance)):
                base = ((weight * votes[:, j]).sum() + 0.5) / (weight.sum() + 2)
                for value in (0, 1):
                    own = weight * (given == value)
                    model.rates[j, label, value] = ((own * votes[:, j]).sum() + 2 * base) / (own.sum() + 2)
        model.rates = np.clip(model.rates, 1e-3, 1 - 1e-3)
        model.prior = float(np.clip(chance.mean(), 1e-3, 1 - 1e-3))
        chance = model.posterior(votes)
    return model


@dataclass
class ToxicityModel:
    """Weights of known terms by level, sorted by their hash."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, found: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Score of each document from its terms."""
        known = np.zeros(1 << FILTER_BITS, dtype=bool)
        known[self.keys >> np.uint64(64 - FILTER_BITS)] = True
        total = np.full(len(first) - 1, self.bias)
        word, kind = np.nonzero(known[found >> np.uint64(64 - FILTER_BITS)])
        if len(word) and len(self.keys):
            value = found[word, kind]
            at = np.minimum(np.searchsorted(self.keys, value), len(self.keys) - 1)
            hit = self.keys[at] == value
            owner = np.searchsorted(first, word[hit], "right") - 1
            (doc, term), count = np.unique(np.stack([owner, at[hit]]), axis=1, return_counts=True)
            reached = levels(count, np.diff(first)[doc])
            np.add.at(total, doc, np.cumsum(self.weights, axis=1)[term, reached])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _mined(present: np.ndarray, owner: np.ndarray, n_features: int, labels: np.ndarray) -> np.ndarray:
    """Features that labelled toxic documents have and labelled clean ones
    hardly do, beyond what chance gives among so many."""
    toxic = np.bincount(present[labels[owner] == 1], minlength=n_features)
    clean = np.bincount(present[labels[owner] == 0], minlength=n_features)
    share = max((labels == 1).sum(), 1) / max((labels == 0).sum(), 1)
    return np.flatnonzero((toxic >= 6) & (toxic > 20 * share * clean))


def _votes(present: np.ndarray, owner: np.ndarray, keys: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """One column per voter: the themes, then the mined lexicons. Features are
    ``LEVELS`` per key."""
    n = LEVELS * len(keys)
    lexicons = []
    for words in LEXICONS.values():
        raw = [np.frombuffer(w.encode(), dtype=np.uint8) for w in words.split()]
        ends = np.cumsum([len(x) for x in raw])
        own = hash_spans(np.concatenate(raw), np.r_[0, ends[:-1]], ends)
        lexicon = np.zeros(n, dtype=bool)
        lexicon[::LEVELS] = np.isin(keys, own)
        lexicons.append(lexicon)
    mined = np.zeros(n, dtype=bool)
    mined[_mined(present, owner, n, labels)] = True
    for part in range(MINED_VOTERS):
        lexicons.append(mined & np.repeat(keys % np.uint64(MINED_VOTERS) == part, LEVELS))
    votes = np.zeros((len(labels), len(lexicons) + 1), dtype=np.int64)
    for j, lexicon in enumerate(lexicons):
        votes[owner[lexicon[present]], j] = 1
    insults = np.bincount(owner[mined[present]], minlength=len(labels))
    votes[:, -1] = insults >= 4
    return votes


def _linear(present: np.ndarray, owner: np.ndarray, keys: np.ndarray, chance: np.ndarray) -> ToxicityModel:
    """Logistic regression on posterior labels, over the features that
    differ most between likely toxic and likely clean documents."""
    size = LEVELS * len(keys)
    n = np.bincount(present, minlength=size)
    toxic = np.bincount(present, chance[owner], size)
    expected = n * chance.mean()
    tells = np.where((n >= 3) & (toxic > 0.6 * n), (toxic - expected) / np.sqrt(expected + 0.5), 0)
    chosen = np.sort(np.argsort(-tells, kind="stable")[:FEATURES])
    chosen = chosen[tells[chosen] > 2]
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))
    own = place[present] >= 0
    column, row = place[present[own]], owner[own]
    weights, bias = np.zeros(len(chosen)), -2.0
    square, bias_square = np.full(len(chosen), 1e-6), 1e-6
    for _ in range(400):
        total = bias + np.bincount(row, weights[column], len(chance))
        error = chance - 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        slope = np.bincount(column, error[row], len(chosen)) - 0.05 * weights
        square += slope**2
        bias_square += error.sum() ** 2
        weights = np.maximum(weights + 0.3 * slope / np.sqrt(square), 0)
        bias += 0.3 * error.sum() / np.sqrt(bias_square)
    known = np.unique(chosen // LEVELS)
    table = np.zeros((len(known), LEVELS))
    table[np.searchsorted(known, chosen // LEVELS), chosen % LEVELS] = weights
    return ToxicityModel(keys[known], table, min(bias, -2.0))


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Train on a bounded sample of documents: ``text`` and ``label`` (1 toxic,
    0 clean, NULL unknown). Only hashes of distinct terms reach the driver."""
    rows = sample.select("label", "text").mapInArrow(_distinct_terms, TERMS).toArrow()
    lists = rows.column("terms").combine_chunks()
    labels = rows.column("label").fill_null(-1).to_numpy()
    if not len(labels):
        return ToxicityModel(np.empty(0, dtype=np.uint64), np.empty((0, LEVELS)), -2.0)
    owner = np.repeat(np.arange(len(labels)), lists.value_lengths().to_numpy())
    values = lists.flatten().to_numpy().view(np.uint64)
    keys, present = np.unique(values, return_inverse=True)
    reached = rows.column("levels").combine_chunks().flatten().to_numpy()
    real = keys[present] != 0
    owner, present, reached = owner[real], present[real], reached[real]
    every = [(owner[reached >= level], LEVELS * present[reached >= level] + level) for level in range(LEVELS)]
    owner, present = (np.concatenate(x) for x in zip(*every))
    votes = _votes(present, owner, keys, labels)
    return _linear(present, owner, keys, fit_label_model(votes).posterior(votes))


def _scored(model: ToxicityModel):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            scores = model.score(*terms(data, offsets))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return rows


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row.
    Only the text counts. NULL, empty and blank texts get the score of a text
    without any telling word. Other columns are ignored."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_scored(model), "doc_id bigint, score double")


def train_and_score(docs: DataFrame, labels: DataFrame, most_labelled: int = 5000, most_unlabelled: int = 3000) -> DataFrame:
    """Train on at most ``most_labelled`` documents with a ``toxic`` label
    outside fold 1 of 3 and ``most_unlabelled`` others, then score every
    document; ``held_out`` marks fold 1."""
    labelled = labelled_sample(docs, labels, "toxic", 3, 1, most_labelled)
    chosen = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"))
        .where("doc_id is not null")
        .join(labels.select("doc_id"), "doc_id", "left_anti")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_unlabelled)
    )
    others = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
    sample = labelled.select("label", "text").unionByName(others.select(F.lit(None).cast("int").alias("label"), "text"))
    return score_toxicity(docs, fit_toxicity(sample)).withColumn("held_out", fold(F.col("doc_id"), 3) == 1)
