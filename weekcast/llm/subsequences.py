"""A gapped subsequence kernel between words.

Two words are alike when they share letters in the same order, even with other
letters between them; each gap lowers the weight.  The features are triples of
letters at most four places apart, so up to two inserted letters leave a match.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

ALPHABET = 32
DECAY = 0.7
LONGEST = 40
#: Places of a triple's second and third letter behind its first.
STEPS = [(j, k) for j, k in combinations(range(1, 5), 2)]


def letter_codes(words: list[str]) -> np.ndarray:
    """One row for each word: a start mark, a-z as 1 to 26, and 0 after its end.
    Letters outside a-z share the codes 28 to 31."""
    width = min(max(map(len, words), default=0), LONGEST) + 1
    codes = np.zeros((len(words), width + 4), np.int64)
    for row, word in enumerate(words):
        codes[row, 0] = 27
        codes[row, 1:len(word[:LONGEST]) + 1] = [
            c - 96 if 97 <= c <= 122 else 28 + c % 4 for c in map(ord, word[:LONGEST])]
    return codes


def triples(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and weights of every triple, one row for each word."""
    width = codes.shape[1] - 4
    first = codes[:, :width]
    numbers, weights = [], []
    for j, k in STEPS:
        second, third = codes[:, j:width + j], codes[:, k:width + k]
        numbers.append((first * ALPHABET + second) * ALPHABET + third)
        weights.append(np.where(third > 0, DECAY ** (k - 2), 0.0))
    return np.hstack(numbers), np.hstack(weights).astype(np.float32)


class Landmarks:
    """Kernel values between any words and a fixed list of them."""

    def __init__(self, words: list[str], power: int = 3):
        self.words, self.power = words, power
        numbers, weights = triples(letter_codes(words))
        self.features = np.zeros((ALPHABET ** 3, len(words)), np.float32)
        np.add.at(self.features, (numbers, np.arange(len(words))[:, None]), weights)
        self.features /= np.maximum(np.linalg.norm(self.features, axis=0), 1e-9)

    def kernel(self, words: list[str]) -> np.ndarray:
        """One row for each word; equal words have 1, words without common triples 0."""
        out = np.zeros((len(words), len(self.words)), np.float32)
        by_length = np.argsort([len(w) for w in words], kind="stable")
        for start in range(0, len(words), 256):
            rows = by_length[start:start + 256]
            numbers, weights = triples(letter_codes([words[r] for r in rows]))
            shared = np.einsum("nt,ntl->nl", weights, self.features[numbers])
            # A word's own norm: weights of equal triples add up before squaring.
            order = np.argsort(numbers, axis=1)
            sorted_numbers = np.take_along_axis(numbers, order, 1)
            sums = np.cumsum(np.take_along_axis(weights, order, 1), axis=1, dtype=np.float64)
            last = np.c_[sorted_numbers[:, 1:] != sorted_numbers[:, :-1], np.ones(len(rows), bool)]
            ends = np.where(last, sums, 0)
            before = np.c_[np.zeros(len(rows)), np.maximum.accumulate(ends, axis=1)[:, :-1]]
            norm = np.sqrt((np.where(last, sums - before, 0) ** 2).sum(axis=1))
            out[rows] = shared / np.maximum(norm, 1e-9)[:, None]
        return np.clip(out, 0, 1) ** self.power
