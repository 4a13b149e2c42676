"""FM-index over word ids: find many phrases in a text at once."""

from __future__ import annotations

import numpy as np

from weekcast.llm.suffixes import sort_suffixes


class WaveletRanks:
    """Counts symbols before a place, one bit of the symbol for each level."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for shift in range(int(symbols.max(initial=1)).bit_length() - 1, -1, -1):
            bits = (symbols >> shift) & 1
            ones = np.r_[0, np.cumsum(bits)]
            zeros = len(symbols) - int(ones[-1])
            self.levels.append((shift, ones, zeros))
            symbols = np.r_[symbols[bits == 0], symbols[bits == 1]]

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before ``place``."""
        start = np.zeros_like(place)
        for shift, ones, zeros in self.levels:
            one = (symbol >> shift) & 1 == 1
            place = np.where(one, zeros + ones[place], place - ones[place])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return place - start

    def symbol(self, place: np.ndarray) -> np.ndarray:
        """The symbol at ``place``."""
        found = np.zeros_like(place)
        for shift, ones, zeros in self.levels:
            bit = ones[place + 1] - ones[place]
            found |= bit << shift
            place = np.where(bit == 1, zeros + ones[place], place - ones[place])
        return found


class FMIndex:
    """``words`` holds ids from 1, with 0 between stretches that no phrase may span."""

    def __init__(self, words: np.ndarray, sample_every: int = 16):
        breaks = words == 0
        # Every break is a symbol of its own, so no two suffixes are equal.
        keys = np.where(breaks, -np.arange(1, len(words) + 1), words)
        suffixes, _ = sort_suffixes(keys)
        self.size = len(words)
        self.ranks = WaveletRanks(words[suffixes - 1])
        self.before = np.r_[0, np.cumsum(np.bincount(words, minlength=1))]
        starts = np.r_[True, breaks[:-1]]
        self.sampled = (starts | (np.arange(len(words)) % sample_every == 0))[suffixes]
        self.sampled_at = np.cumsum(self.sampled) - 1
        self.samples = suffixes[self.sampled]

    def _step(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self.before[symbol] + self.ranks.rank(symbol, place)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix array ranges [low, high) of the phrases, one in each row."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        for column in phrases.T[::-1]:
            known = np.where(column < len(self.before) - 1, column, 0)
            low, high = self._step(known, low), self._step(known, high)
            high = np.where((known > 0) & (high > low), high, low)
        return low, high

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Text positions of suffix array places: walk back to the nearest sample."""
        places, walked = places.copy(), np.zeros_like(places)
        while len(open_ := np.flatnonzero(~self.sampled[places])):
            at = places[open_]
            places[open_] = self._step(self.ranks.symbol(at), at)
            walked[open_] += 1
        return self.samples[self.sampled_at[places]] + walked
