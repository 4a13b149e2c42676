"""A bidirectional LSTM that labels each block of a page, in numpy."""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np

PATH_SLOTS, WORD_SLOTS = 512, 1024
SIZE, HIDDEN = 12, 12
#: Pages scored together have so many places for blocks, or are one page.
MOST_PLACES = 1 << 16


@lru_cache(maxsize=200_000)
def _slot(word: str, slots: int) -> int:
    return zlib.crc32(word.encode(errors="replace")) % slots


def block_slots(path: tuple[str, ...], text: str) -> tuple[list[int], list[int]]:
    """Hashed names of the block's path and hashed words of its text."""
    return [_slot(p, PATH_SLOTS) for p in path] or [0], [_slot(w, WORD_SLOTS) for w in text.split()]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Scores a block by its own vectors and by what precedes and follows it."""

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return random.normal(0, 1 / np.sqrt(shape[0]), shape)

        width = 2 * SIZE + 1 + HIDDEN
        self.weights = {"path": random.normal(0, 0.3, (PATH_SLOTS, SIZE)),
                        "words": random.normal(0, 0.1, (WORD_SLOTS, SIZE)),
                        "forward": start(width + 1, 4 * HIDDEN),
                        "backward": start(width + 1, 4 * HIDDEN),
                        "out": start(2 * HIDDEN + 2 * SIZE + 2)}

    def _inputs(self, pages: list[list[tuple[list[int], list[int]]]]) -> tuple:
        """Vectors (page, block, feature), and a mark on real blocks."""
        longest = max(map(len, pages))
        x = np.zeros((len(pages), longest, 2 * SIZE + 1))
        real = np.zeros((len(pages), longest), bool)
        for row, page in enumerate(pages):
            real[row, :len(page)] = True
        for part, table in enumerate(("path", "words")):
            slots = [block[part] or [0] for page in pages for block in page]
            sizes = np.array([len(s) for s in slots])
            values = self.weights[table][np.concatenate([np.asarray(s) for s in slots])]
            starts = np.r_[0, np.cumsum(sizes)[:-1]]
            sums = np.add.reduceat(values, starts, axis=0)
            # Every name of a path counts in full; words are averaged.
            x[real, part * SIZE:(part + 1) * SIZE] = sums if part == 0 else sums / sizes[:, None]
        x[real, -1] = [np.log1p(len(b[1])) / 5 for page in pages for b in page]
        return x, real

    def _pass(self, x: np.ndarray, real: np.ndarray, name: str) -> tuple[np.ndarray, list]:
        """Hidden states for one direction; steps holds what training needs."""
        pages, length, _ = x.shape
        hidden, cell = np.zeros((pages, HIDDEN)), np.zeros((pages, HIDDEN))
        states, steps = np.zeros((pages, length, HIDDEN)), []
        order = range(length) if name == "forward" else range(length - 1, -1, -1)
        for t in order:
            joined = np.hstack([x[:, t], hidden, np.ones((pages, 1))])
            gates = joined @ self.weights[name]
            inside, forget, out = (_sigmoid(gates[:, i * HIDDEN:(i + 1) * HIDDEN]) for i in range(3))
            new = np.tanh(gates[:, 3 * HIDDEN:])
            live = real[:, t, None]
            before = cell
            cell = np.where(live, forget * cell + inside * new, 0)
            hidden = np.where(live, out * np.tanh(cell), 0)
            states[:, t] = hidden
            steps.append((t, joined, inside, forget, out, new, before, cell, live))
        return states, steps

    def _forward(self, pages: list) -> tuple:
        x, real = self._inputs(pages)
        ahead, ahead_steps = self._pass(x, real, "forward")
        back, back_steps = self._pass(x, real, "backward")
        features = np.concatenate([ahead, back, x, np.ones((*real.shape, 1))], axis=2)
        return x, real, features, ahead_steps, back_steps, _sigmoid(features @ self.weights["out"])

    def scores(self, pages: list) -> list[np.ndarray]:
        """For each page, the chance of each block to belong to the main text."""
        found: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        rows: list[int] = []
        for i, after in zip(order, [*order[1:], None]):
            rows.append(i)
            if after is None or len(rows) == 128 or (len(rows) + 1) * len(pages[after]) > MOST_PLACES:
                chances = self._forward([pages[r] for r in rows])[-1]
                for row, r in enumerate(rows):
                    found[r] = chances[row, :len(pages[r])]
                rows = []
        return found

    def _gradients(self, pages: list, labels: list[list[int]]) -> dict[str, np.ndarray]:
        x, real, features, ahead, back, chances = self._forward(pages)
        target = np.zeros(real.shape)
        target[real] = [y for page in labels for y in page]
        error = np.where(real, chances - target, 0) / real.sum()
        found = {"out": np.einsum("pt,ptf->f", error, features)}
        into = error[:, :, None] * self.weights["out"]
        dx = into[:, :, 2 * HIDDEN:-1].copy()
        for name, steps, part in (("forward", ahead, into[:, :, :HIDDEN]),
                                  ("backward", back, into[:, :, HIDDEN:2 * HIDDEN])):
            total = np.zeros_like(self.weights[name])
            dh, dc = np.zeros((len(pages), HIDDEN)), np.zeros((len(pages), HIDDEN))
            for t, joined, inside, forget, out, new, before, cell, live in reversed(steps):
                dh = np.where(live, dh + part[:, t], 0)
                squashed = np.tanh(cell)
                dc = np.where(live, dc + dh * out * (1 - squashed ** 2), 0)
                dgates = np.hstack([dc * new * inside * (1 - inside), dc * before * forget * (1 - forget),
                                    dh * squashed * out * (1 - out), dc * inside * (1 - new ** 2)])
                total += joined.T @ dgates
                below = dgates @ self.weights[name].T
                dx[:, t] += below[:, :x.shape[2]]
                dh, dc = below[:, x.shape[2]:-1], dc * forget
            found[name] = total
        dx = dx[real]
        for part, table in enumerate(("path", "words")):
            slots = [block[part] or [0] for page in pages for block in page]
            sizes = np.array([len(s) for s in slots])
            each = dx[:, part * SIZE:(part + 1) * SIZE]
            each = each if part == 0 else each / sizes[:, None]
            found[table] = np.zeros_like(self.weights[table])
            np.add.at(found[table], np.concatenate([np.asarray(s) for s in slots]),
                      np.repeat(each, sizes, axis=0))
        return found

    def fit(self, pages: list, labels: list[list[int]], rounds: int = 10, rate: float = 0.02,
            batch: int = 32, seed: int = 2) -> BlockLabeller:
        """Train with Adam on log loss."""
        random = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(rounds):
            order = random.permutation(len(pages))
            for start in range(0, len(order), batch):
                rows = order[start:start + batch]
                step += 1
                for k, g in self._gradients([pages[i] for i in rows], [labels[i] for i in rows]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
        return self
