"""A generalised additive model with pairwise interactions, for yes-or-no labels.

Every feature is cut into bins, and the model is a table of scores for each feature and for
some pairs of features. The tables are learnt by boosting: shallow trees, each on one
feature or one pair, take turns and add a small part of what they find to their table. To
score a row is to look up its bins and add.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

_PAIR_BINS = 8
_LEAST_ROWS = 5
_PRIOR = 2.0  # rows' worth of pull towards 0 for each leaf


def _leaves(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int) -> tuple[np.ndarray, float]:
    """The scores of a tree over ordered bins, and how much it explains."""
    total = gradient.sum() ** 2 / (weight.sum() + _PRIOR)
    if depth and len(gradient) > 1:
        g, h, n = (np.cumsum(x)[:-1] for x in (gradient, weight, rows))
        gain = g ** 2 / (h + _PRIOR) + (gradient.sum() - g) ** 2 / (weight.sum() - h + _PRIOR)
        gain[(n < _LEAST_ROWS) | (rows.sum() - n < _LEAST_ROWS)] = -1
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > total + 1e-9:
            parts = [_leaves(gradient[s], weight[s], rows[s], depth - 1) for s in (slice(0, cut), slice(cut, None))]
            return np.concatenate([p[0] for p in parts]), sum(p[1] for p in parts)
    return np.full(len(gradient), gradient.sum() / (weight.sum() + _PRIOR)), total


def _pair_leaves(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree over two features: one cut on the first, then one on the second on each side."""
    best, scores = -1.0, np.zeros_like(gradient)
    for cut in range(1, len(gradient)):
        sides = [_leaves(*(x[s].sum(0) for x in (gradient, weight, rows)), 1) for s in (slice(0, cut), slice(cut, None))]
        if (gain := sides[0][1] + sides[1][1]) > best:
            best = gain
            scores = np.repeat(np.stack([sides[0][0], sides[1][0]]), [cut, len(gradient) - cut], axis=0)
    return scores, best


@dataclass
class AdditiveModel:
    """``edges`` holds each feature's cuts; ``tables`` and ``pairs`` hold the scores."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @staticmethod
    def _bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(edges)], 1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total = np.full(len(features), self.base)
        if self.edges and len(features):
            bins, coarse = self._bins(features, self.edges), self._bins(features, self.coarse)
            for k, table in enumerate(self.tables):
                total += table[bins[:, k]]
            for (a, b), table in self.pairs.items():
                total += table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit(features: np.ndarray, labels: np.ndarray, bins: int = 64, rounds: int = 120, rate: float = 0.15,
        interactions: int = 6, depth: int = 2) -> AdditiveModel:
    """Learn from ``features`` (a row per example) and ``labels`` (0 or 1).

    Single features are learnt first. Then the ``interactions`` pairs that explain most of
    what is left get tables of their own. Without examples, every score is a half; with one
    label only, scores lie near it.
    """
    if not len(labels):
        return AdditiveModel()
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(base=float(np.log(share / (1 - share))))
    cuts = lambda k, n: np.unique(np.quantile(features[:, k], np.linspace(0, 1, n + 1)[1:-1]))
    model.edges = [cuts(k, bins) for k in range(features.shape[1])]
    model.coarse = [cuts(k, _PAIR_BINS) for k in range(features.shape[1])]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    fine, coarse = model._bins(features, model.edges), model._bins(features, model.coarse)
    total = np.full(len(labels), model.base)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return (np.bincount(at, labels - chance, size), np.bincount(at, chance * (1 - chance), size),
                np.bincount(at, minlength=size))

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            step = rate * _leaves(*sums(fine[:, k], len(table)), depth)[0]
            table += step
            total += step[fine[:, k]]
    shapes = [len(e) + 1 for e in model.coarse]
    cell = {(a, b): coarse[:, a] * shapes[b] + coarse[:, b] for a, b in combinations(range(len(shapes)), 2)}

    def tree(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        shape = shapes[pair[0]], shapes[pair[1]]
        return _pair_leaves(*(x.reshape(shape) for x in sums(cell[pair], shape[0] * shape[1])))

    chosen = sorted(cell, key=lambda pair: -tree(pair)[1])[:interactions]
    model.pairs = {(a, b): np.zeros((shapes[a], shapes[b])) for a, b in chosen}
    for _ in range(rounds // 4):
        for pair, table in model.pairs.items():
            step = rate * tree(pair)[0]
            table += step
            total += step.ravel()[cell[pair]]
    return model
