"""Sets of hashed word shingles, and MinHash keys that similar sets share."""

from __future__ import annotations

import numpy as np
import xxhash

MAX_WORDS = 500_000
BANDS, ROWS = 48, 4
_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _combine(columns: list[np.ndarray]) -> np.ndarray:
    """One well-mixed 64-bit hash from several, in order."""
    value = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        value = (value ^ column) * _MIX
        value ^= value >> np.uint64(29)
    return value


def shingle_set(text: bytes, hashes: WordHashes, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words, A-Z in lower case.

    A shorter text is one run; a text without words has none.
    """
    split = text.lower().split()
    if not split:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, split), np.uint64, len(split))
    length = min(words, len(ids))
    runs = len(ids) - length + 1
    found = _combine([ids[i:i + runs] for i in range(length)])
    found.sort()
    return found[np.r_[True, found[1:] != found[:-1]]]


def band_keys(tokens: np.ndarray) -> np.ndarray:
    """Keys of a non-empty set.  Two sets of similarity s share none of them with a
    chance of (1 - s^4)^48: 1 in 80 million at s = 0.75, and less above."""
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 4096):
        part = short[start:start + 4096, None]
        np.minimum(least, (part * _FACTORS + _SHIFTS).min(axis=0), out=least)
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    return _combine([np.arange(BANDS, dtype=np.uint64), *rows.T])
