"""Linear-chain conditional random fields over many sequences at once.

Sequences lie end to end in flat arrays; ``first`` holds where each begins and
where the last one ends. All sequences advance together, one position at a
time, the longer ones first, so a step is a few numpy calls however many
sequences there are.

A position is described by codes, one per feature; each code has a weight per
label. Code 0 of any feature stands for "unknown" and weighs nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def steps(first: np.ndarray) -> Iterator[np.ndarray]:
    """For each step, the positions of all sequences that reach it. A shorter
    step holds the same leading sequences as the one before."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins, sorted_lengths = first[:-1][order], lengths[order]
    live = int(np.count_nonzero(sorted_lengths))
    at = 0
    while live:
        yield begins[:live] + at
        at += 1
        while live and sorted_lengths[live - 1] <= at:
            live -= 1


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class ChainModel:
    """``weights`` by code and label, ``transitions`` by label and next label."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Label scores of each position, from its row of codes."""
        out = np.zeros((len(codes), self.weights.shape[1]))
        for column in codes.T:
            out += self.weights[column]
        return out

    def decode(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The most likely labels (Viterbi)."""
        labels = np.zeros(len(scores), dtype=np.int64)
        came = np.zeros(scores.shape, dtype=np.int8)
        best = scores.copy()
        places = list(steps(first))
        for before, now in zip(places, places[1:]):
            ways = best[before[: len(now)], :, None] + self.transitions
            came[now] = ways.argmax(axis=1)
            best[now] += ways.max(axis=1)
        for at in range(len(places) - 1, -1, -1):
            now = places[at]
            going_on = len(places[at + 1]) if at + 1 < len(places) else 0
            labels[now[going_on:]] = best[now[going_on:]].argmax(axis=1)
            if going_on:
                later = places[at + 1]
                labels[now[:going_on]] = came[later, labels[later]]
        return labels

    def marginals(self, scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Probability of each label at each position (forward-backward), the
        expected number of each transition, and the log-partition sum."""
        forward, backward = scores.copy(), np.zeros_like(scores)
        places = list(steps(first))
        for before, now in zip(places, places[1:]):
            forward[now] += _log_sum(forward[before[: len(now)], :, None] + self.transitions, 1)
        for before, now in zip(places[-2::-1], places[:0:-1]):
            onward = (scores[now] + backward[now])[:, None, :] + self.transitions
            backward[before[: len(now)]] = _log_sum(onward, 2)
        total = np.zeros(len(scores))
        pairs = np.zeros_like(self.transitions)
        partition = 0.0
        if places:
            whole = _log_sum(forward[places[0]] + backward[places[0]], 1)
            partition = float(whole.sum())
            total[places[0]] = whole
            for before, now in zip(places, places[1:]):
                total[now] = whole[: len(now)]
                joint = forward[before[: len(now)], :, None] + self.transitions + (scores[now] + backward[now])[:, None, :]
                pairs += np.exp(joint - whole[: len(now), None, None]).sum(axis=0)
        return np.exp(forward + backward - total[:, None]), pairs, partition


def fit(
    codes: np.ndarray,
    labels: np.ndarray,
    first: np.ndarray,
    n_codes: int,
    n_labels: int,
    rounds: int = 150,
    rate: float = 0.15,
    decay: float = 1e-4,
) -> ChainModel:
    """Maximum-likelihood weights with a quadratic penalty, by adaptive
    gradient steps over all sequences."""
    model = ChainModel(np.zeros((n_codes, n_labels)), np.zeros((n_labels, n_labels)))
    gold = np.zeros((len(labels), n_labels))
    gold[np.arange(len(labels)), labels] = 1
    followed = np.ones(len(labels), dtype=bool)
    followed[first[1:][np.diff(first) > 0] - 1] = False
    here = np.flatnonzero(followed)
    gold_pairs = np.zeros((n_labels, n_labels))
    np.add.at(gold_pairs, (labels[here], labels[here + 1]), 1)
    moments = [np.zeros_like(x) for x in (model.weights, model.transitions) * 2]
    for turn in range(1, rounds + 1):
        likely, pairs, _ = model.marginals(model.scores(codes), first)
        error = gold - likely
        slope = np.zeros_like(model.weights)
        for column in codes.T:
            for label in range(n_labels):
                slope[:, label] += np.bincount(column, error[:, label], n_codes)
        slopes = (slope / len(labels) - decay * model.weights, (gold_pairs - pairs) / len(labels) - decay * model.transitions)
        for i, (values, step) in enumerate(zip((model.weights, model.transitions), slopes)):
            mean, square = moments[i], moments[i + 2]
            mean += 0.1 * (step - mean)
            square += 0.001 * (step**2 - square)
            values += rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
        model.weights[0] = 0
    return model
