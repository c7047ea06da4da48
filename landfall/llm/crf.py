"""A linear-chain conditional random field over sets of named features."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@dataclass
class Chain:
    """Weights of each feature for each tag, and of each pair of neighbouring tags."""

    numbers: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, features: Iterable[list[str]]) -> np.ndarray:
        """Score of each tag for each token; unknown features count nothing.

        One token's features are held at a time, so long sequences need little memory.
        """
        get = self.numbers.get
        found = (self.weights[[i for f in own if (i := get(f)) is not None]].sum(0) for own in features)
        return np.fromiter(found, np.dtype((float, self.weights.shape[1])))

    def decode(self, features: Iterable[list[str]]) -> np.ndarray:
        """The best sequence of tags (Viterbi)."""
        scores = self.scores(features)
        best, back = scores[0].copy(), np.zeros(scores.shape, np.int8)
        best[1] = -np.inf  # nothing starts inside
        for i in range(1, len(scores)):
            ways = best[:, None] + self.moves
            back[i] = ways.argmax(0)
            best = ways.max(0) + scores[i]
        tags = np.empty(len(scores), np.int64)
        tags[-1] = best.argmax()
        for i in range(len(scores) - 1, 0, -1):
            tags[i - 1] = back[i, tags[i]]
        return tags

    @classmethod
    def fit(cls, features: list[list[list[str]]], tags: list[list[int]], n_tags: int, rounds: int = 80, decay: float = 1e-3) -> Chain:
        """Maximum likelihood with weight decay. All sequences are trained side by
        side, padded to the longest. Tag 1 only follows tags 0 and 1."""
        numbers: dict[str, int] = {}
        longest, most = max(map(len, tags)), max(len(f) for own in features for f in own)
        at = np.full((len(tags), longest, most), -1)
        gold = np.full((len(tags), longest), -1)
        for i, own in enumerate(features):
            gold[i, : len(own)] = tags[i]
            for j, names in enumerate(own):
                at[i, j, : len(names)] = [numbers.setdefault(f, len(numbers)) for f in names]
        real = gold >= 0
        at = np.where(at < 0, len(numbers), at)
        allowed = np.zeros((n_tags, n_tags))
        allowed[2:, 1] = -1e4
        weights, moves = np.zeros((len(numbers) + 1, n_tags)), np.zeros((n_tags, n_tags))
        steps = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(moves), np.zeros_like(moves)]
        truth = np.eye(n_tags)[gold] * real[..., None]
        pairs = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
        for r in range(1, rounds + 1):
            own = weights[at].sum(2)
            step = moves + allowed
            ahead, behind = np.zeros(own.shape), np.zeros(own.shape)
            ahead[:, 0] = own[:, 0] + [0, -1e4, *[0] * (n_tags - 2)]
            for t in range(1, longest):
                new = log_sum(ahead[:, t - 1, :, None] + step, 1) + own[:, t]
                ahead[:, t] = np.where(real[:, t, None], new, ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                new = log_sum(step + (own[:, t + 1] + behind[:, t + 1])[:, None], 2)
                behind[:, t] = np.where(real[:, t + 1, None], new, 0)
            total = log_sum(ahead[:, -1], 1)[:, None, None]
            odds = np.exp(ahead + behind - total) * real[..., None]
            joint = ahead[:, :-1, :, None] + step + (own + behind)[:, 1:, None] - total[..., None]
            joint = (np.exp(np.minimum(joint, 0)) * real[:, 1:, None, None]).sum((0, 1))
            error = np.repeat((odds - truth)[:, :, None], most, 2).reshape(-1, n_tags)
            slope = np.stack([np.bincount(at.ravel(), error[:, k], len(weights)) for k in range(n_tags)], 1)
            for k, (value, grad) in enumerate(((weights, slope / len(tags)), (moves, (joint - pairs) / len(tags)))):
                grad = grad + decay * value
                mean, square = steps[2 * k], steps[2 * k + 1]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad**2 - square)
                value -= 0.1 * (mean / (1 - 0.9**r)) / (np.sqrt(square / (1 - 0.99**r)) + 1e-8)
            weights[-1] = 0
        return cls(numbers, weights[:-1], moves + allowed)
