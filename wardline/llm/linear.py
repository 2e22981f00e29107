"""Sparse multinomial logistic regression over hashed n-grams.

Trained one example at a time with follow-the-regularised-leader and
elastic-net penalties, which keeps most weights at exactly zero, and calibrated
with a temperature afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SLOTS = 1 << 15  # at most 2**16
HASH_SHIFT = np.uint32(32 - (SLOTS - 1).bit_length())
CODES_PER_STEP = 1 << 20


def ngram_counts(codes: np.ndarray, longest: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The occupied slots and counts of all 1- to ``longest``-grams of a sequence of character codes."""
    hashed = [np.zeros(0, dtype=np.uint16)]
    for start in range(0, len(codes), CODES_PER_STEP):
        part = codes[start:start + CODES_PER_STEP + longest - 1].astype(np.uint32)
        owned = min(CODES_PER_STEP, len(codes) - start)
        mixed = np.zeros(len(part), dtype=np.uint32)
        for n in range(1, min(longest, len(part)) + 1):
            mixed = (mixed[:len(part) - n + 1] ^ part[n - 1:]) * np.uint32(2654435761) + np.uint32(n)
            hashed.append((mixed[:owned] >> HASH_SHIFT).astype(np.uint16))
    ordered = np.sort(np.concatenate(hashed), kind="stable")  # a radix sort for 16 bits
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, np.int64)
    return ordered[starts].astype(np.int64), np.diff(np.r_[starts, len(ordered)])


def weighted(slots: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF values of the slots, scaled to length one."""
    values = np.log1p(counts) * idf[slots]
    norm = np.sqrt((values ** 2).sum())
    return values / norm if norm > 0 else values


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max())
    return grown / grown.sum()


@dataclass
class LinearModel:
    """Weights by slot and class, with the temperature that divides the scores."""

    weights: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def scores(self, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values @ self.weights[slots]

    def probabilities(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return softmax(self.scores(slots, weighted(slots, counts, self.idf)) / self.temperature)


def train(examples: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, idf: np.ndarray, *,
          epochs: int = 3, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02,
          seed: int = 7) -> LinearModel:
    """Fit on (slots, counts) examples; ``targets`` holds a probability per example and class."""
    classes = targets.shape[1]
    z, n = np.zeros((classes, len(idf))), np.zeros((classes, len(idf)))

    def weights_at(slots):
        pull, seen = z[:, slots], n[:, slots]
        return np.where(np.abs(pull) <= l1, 0.0,
                        (np.sign(pull) * l1 - pull) / ((beta + np.sqrt(seen)) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            slots, counts = examples[i]
            values = weighted(slots, counts, idf)  # computed again each time: all of them would fill the driver
            w = weights_at(slots)
            gradient = (softmax(w @ values) - targets[i])[:, None] * values[None, :]
            seen = n[:, slots]
            z[:, slots] += gradient - (np.sqrt(seen + gradient ** 2) - np.sqrt(seen)) / alpha * w
            n[:, slots] = seen + gradient ** 2
    return LinearModel(np.ascontiguousarray(weights_at(np.arange(len(idf))).T), idf)


def calibrate(model: LinearModel, examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> LinearModel:
    """Set the temperature that makes examples the model has not seen most likely.

    Without examples the temperature stays at 1.
    """
    if not len(examples):
        return model
    scores = np.array([model.scores(slots, weighted(slots, counts, model.idf)) for slots, counts in examples])

    def loss(temperature: float) -> float:
        scaled = scores / temperature
        top = scaled.max(axis=1, keepdims=True)
        total = top[:, 0] + np.log(np.exp(scaled - top).sum(axis=1))
        return float((total - scaled[np.arange(len(labels)), labels]).mean())

    return LinearModel(model.weights, model.idf, min(np.geomspace(0.02, 20, 121), key=loss))
