"""A linear-chain conditional random field on NumPy arrays.

Items (words, or blocks of a page) stand in sequences. Each has some features,
given as numbers below the model's size; a label's score is the sum of its
weights for them, plus a learned weight for each pair of neighbouring labels.
Many sequences are handled at once, position by position.
"""

from __future__ import annotations

import numpy as np

#: One group of features: their numbers, and the items they belong to in rising
#: order. None stands for one feature for each item.
Features = list[tuple[np.ndarray, np.ndarray | None]]


def _grid(lengths: np.ndarray) -> np.ndarray:
    """For each position (row) and sequence (column) the item's number, else -1."""
    at = np.arange(lengths.max(initial=0))[:, None]
    starts = np.cumsum(lengths) - lengths
    return np.where(at < lengths, starts + at, -1)


class Crf:
    def __init__(self, labels: int, size: int) -> None:
        self.weights = np.zeros((size, labels), np.float32)
        self.moves = np.zeros((labels, labels), np.float32)

    def scores(self, features: Features, items: int) -> np.ndarray:
        out = np.zeros((items, self.weights.shape[1]), np.float32)
        for ids, owners in features:
            if owners is None:
                out += self.weights[ids]
            elif len(owners):
                first = np.flatnonzero(np.diff(owners, prepend=-1))
                out[owners[first]] += np.add.reduceat(self.weights[ids], first, axis=0)
        return out

    def _passes(self, scores: np.ndarray, grid: np.ndarray) -> tuple[np.ndarray, ...]:
        """Forward and backward messages, each position's scaled to a sum of one."""
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        chances = np.concatenate([chances, np.ones((1, scores.shape[1]), np.float32)])[grid]
        step, ahead = np.exp(self.moves), np.empty_like(chances)
        back = np.ones_like(chances)
        for t in range(len(grid)):
            ahead[t] = chances[t] if t == 0 else (ahead[t - 1] @ step) * chances[t]
            ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
        for t in range(len(grid) - 2, -1, -1):
            message = (chances[t + 1] * back[t + 1]) @ step.T
            message /= message.sum(axis=1, keepdims=True)
            back[t] = np.where(grid[t + 1][:, None] < 0, np.float32(1), message)
        return chances, ahead, back

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The probability of each label for each item."""
        out = np.zeros_like(scores)
        if len(scores):
            grid = _grid(lengths)
            _, ahead, back = self._passes(scores, grid)
            both = ahead * back
            both /= both.sum(axis=2, keepdims=True)
            out[grid[grid >= 0]] = both[grid >= 0]
        return out

    def best(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The labels of the most probable sequences (Viterbi)."""
        out = np.zeros(len(scores), np.int64)
        if not len(scores):
            return out
        grid, zero = _grid(lengths), np.zeros((1, scores.shape[1]), np.float32)
        scores, filled = np.concatenate([scores, zero])[grid], grid >= 0
        reached, came = scores[0], []
        for t in range(1, len(grid)):
            options = reached[:, :, None] + self.moves
            came.append(options.argmax(axis=1))
            reached = np.where(filled[t][:, None], options.max(axis=1) + scores[t], reached)
        label, every = reached.argmax(axis=1), np.arange(grid.shape[1])
        for t in range(len(grid) - 1, -1, -1):
            out[grid[t][filled[t]]] = label[filled[t]]
            if t:
                label = np.where(filled[t], came[t - 1][every, label], label)
        return out

    def fit(
        self,
        batches: list[tuple[Features, np.ndarray, np.ndarray]],
        rounds: int = 6,
        rate: float = 0.3,
        decay: float = 1e-6,
    ) -> Crf:
        """Maximises the likelihood of the labels. A batch holds features, labels
        and sequence lengths; steps shrink with each weight's past gradients."""
        past = [np.full_like(x, 1e-6) for x in (self.weights, self.moves)]
        labels = np.arange(self.weights.shape[1])
        for _ in range(rounds):
            for features, truth, lengths in batches:
                grid = _grid(lengths)
                chances, ahead, back = self._passes(self.scores(features, len(truth)), grid)
                both = ahead * back
                both /= both.sum(axis=2, keepdims=True)
                error = np.zeros((len(truth), len(labels)), np.float32)
                error[grid[grid >= 0]] = both[grid >= 0]
                error -= truth[:, None] == labels
                slope = decay * self.weights
                for ids, owners in features:
                    if len(ids):
                        order = np.argsort(ids, kind="stable")
                        first = np.flatnonzero(np.diff(ids[order], prepend=-1))
                        own = error[order if owners is None else owners[order]]
                        slope[ids[order[first]]] += np.add.reduceat(own, first, axis=0) / len(lengths)
                # Sums over all neighbours, without a table of label pairs for each.
                step, inner = np.exp(self.moves), grid[1:] >= 0
                before, after = ahead[:-1][inner], (chances * back)[1:][inner]
                before = before / ((before @ step) * after).sum(axis=1, keepdims=True)
                moved = step * (before.T @ after)
                old, new = truth[grid[:-1][grid[1:] >= 0]], truth[grid[1:][grid[1:] >= 0]]
                np.subtract.at(moved, (old, new), 1)
                for x, g, seen in ((self.weights, slope, past[0]), (self.moves, moved / len(lengths), past[1])):
                    seen += g * g
                    x -= (rate * g / np.sqrt(seen)).astype(np.float32)
        return self
