"""Suffix arrays over integer sequences."""

from __future__ import annotations

import numpy as np


def sort_suffixes(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``keys``, and the suffixes' ranks by their first 1, 2, 4 ... keys.

    Prefix doubling: each round orders only the suffixes still tied, by the rank
    of what follows them.  Suffixes that agree to such a length share the rank,
    which is the place of the first of them.
    """
    n = len(keys)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    rank = np.empty(n, np.int64)
    rank[order] = _first_of_equal(ordered[1:] != ordered[:-1])
    ranks, step = [rank], 1
    while len(tied := _tied(order, rank)):
        suffixes = order[tied]
        after = np.where(suffixes + step < n, rank[np.minimum(suffixes + step, n - 1)] + 1, 0)
        again = np.lexsort((after, rank[suffixes]))
        order[tied] = suffixes[again]
        group, after = rank[suffixes][again], after[again]
        first = _first_of_equal((group[1:] != group[:-1]) | (after[1:] != after[:-1]))
        rank = rank.copy()
        rank[order[tied]] = tied[first]
        ranks.append(rank)
        step *= 2
    return order, ranks


def _first_of_equal(changes: np.ndarray) -> np.ndarray:
    """For each of len(changes) + 1 sorted items, the place of the first one equal to it."""
    new = np.r_[True, changes]
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _tied(order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Places in the suffix array whose rank is shared."""
    same = rank[order[1:]] == rank[order[:-1]]
    return np.flatnonzero(np.r_[False, same] | np.r_[same, False])
