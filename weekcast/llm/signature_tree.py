"""Signature trees over sets of hashed tokens, and their self-join.

A node holds the OR of its sets' bitmaps and the range of their sizes.  Two
nodes can hold a similar pair only if the bits they share leave room for the
overlap that the smallest sizes need; otherwise all pairs below them are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORDS = 32
FANOUT = 8
PAIRS_AT_ONCE = 1 << 15


@dataclass
class Level:
    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    #: Largest number of tokens of a set that fall on bits already taken.
    spare: np.ndarray


def build(sets: list[np.ndarray]) -> list[Level]:
    """Levels from the sets themselves up to one root."""
    sizes = np.array([len(s) for s in sets], np.int64)
    bitmap = np.zeros((len(sets), WORDS * 64), bool)
    for row, tokens in enumerate(sets):
        bitmap[row, tokens % np.uint64(WORDS * 64)] = True
    bits = np.packbits(bitmap, axis=1).view(np.uint64)
    levels = [Level(bits, sizes, sizes, sizes - bitmap.sum(axis=1))]
    while len(levels[-1].least) > 1:
        below = levels[-1]
        starts = np.arange(0, len(below.least), FANOUT)
        levels.append(Level(np.bitwise_or.reduceat(below.bits, starts),
                            np.minimum.reduceat(below.least, starts),
                            np.maximum.reduceat(below.most, starts),
                            np.maximum.reduceat(below.spare, starts)))
    return levels


def possible(level: Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether nodes a and b may hold sets with at least ``percent`` similarity."""
    shared = np.bitwise_count(level.bits[a] & level.bits[b]).sum(axis=1, dtype=np.int64)
    overlap = np.minimum(shared + np.minimum(level.spare[a], level.spare[b]),
                         np.minimum(level.most[a], level.most[b]))
    # overlap / (x + y - overlap) >= percent / 100 for the smallest sizes x and y
    return (100 + percent) * overlap >= percent * (level.least[a] + level.least[b])


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Exact test on two sorted sets of distinct tokens."""
    both = np.concatenate((x, y))
    both.sort()
    overlap = int((both[1:] == both[:-1]).sum())
    return 100 * overlap >= percent * (len(both) - overlap)


def join(sets: list[np.ndarray], percent: int,
         groups: np.ndarray | None = None) -> np.ndarray:
    """A component number for each set, equal for all that links connect.

    Both sides of the join walk the same tree from the root.  A pair inside one
    component already needs no test, so a family of near copies costs about one
    test for each member.  ``groups`` gives components known beforehand.
    """
    levels = build(sets)
    root = np.arange(len(sets)) if groups is None else groups.copy()

    def walk(depth: int, a: np.ndarray, b: np.ndarray) -> None:
        for start in range(0, len(a), PAIRS_AT_ONCE):
            x, y = a[start:start + PAIRS_AT_ONCE], b[start:start + PAIRS_AT_ONCE]
            if depth == 0:
                apart = root[x] != root[y]
                x, y = x[apart], y[apart]
            room = possible(levels[depth], x, y, percent)
            x, y = x[room], y[room]
            if depth:
                expand(depth - 1, x, y)
            else:
                compare(x, y)

    def expand(depth: int, a: np.ndarray, b: np.ndarray) -> None:
        child = np.arange(FANOUT)
        size = len(levels[depth].least)
        x = np.repeat(a[:, None] * FANOUT + child, FANOUT, axis=1).ravel()
        y = np.tile(b[:, None] * FANOUT + child, (1, FANOUT)).ravel()
        real = (x < size) & (y < size) & ((x < y) if depth == 0 else (x <= y))
        if real.any():
            walk(depth, x[real], y[real])

    def compare(x: np.ndarray, y: np.ndarray) -> None:
        while len(x):
            i, j = int(x[0]), int(y[0])
            x, y = x[1:], y[1:]
            if similar(sets[i], sets[j], percent):
                root[root == root[j]] = root[i]
                apart = root[x] != root[y]
                x, y = x[apart], y[apart]

    top = np.zeros(1, np.int64)
    if len(sets) > 1:
        walk(len(levels) - 1, top, top)
    return root
