"""A generalised additive model with pairwise interactions, fitted by cyclic boosting of shallow trees.

Every feature is cut into bins.  Boosting visits the features in turn and fits a tree of at most four leaves to the
current error along one feature's bins; the trees of a feature add up to one lookup table.  Pairs of features are then
boosted the same way with trees that cut both.  Scoring is a sum of table entries, so it is vectorised and easy to explain.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

_SMOOTH = 1.0


def _gain(gradient, weight):
    return gradient * gradient / (weight + _SMOOTH)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values per bin of the best tree over ordered bins."""
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    total_g, total_w = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        gains = _gain(left_g, left_w) + _gain(total_g - left_g, total_w - left_w)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(total_g, total_w) + 1e-9:
            return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1),
                                   _tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), total_g / (total_w + _SMOOTH))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of both axes of a grid: its gain and its four leaf values spread over the grid."""
    sums_g, sums_w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    rows, columns = gradient.shape
    parts = []
    for sums in (sums_g, sums_w):
        low, top, side, all_ = sums[1:-1, 1:-1], sums[1:-1, -1:], sums[-1:, 1:-1], sums[-1, -1]
        parts.append((low, top - low, side - low, all_ - top - side + low))
    gains = sum(_gain(g, w) for g, w in zip(*parts))
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    leaves = [g[i, j] / (w[i, j] + _SMOOTH) for g, w in zip(*parts)]
    values = np.empty((rows, columns))
    values[:i + 1, :j + 1], values[:i + 1, j + 1:], values[i + 1:, :j + 1], values[i + 1:, j + 1:] = leaves
    return float(gains[i, j]), values


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


@dataclass
class AdditiveModel:
    """Lookup tables over feature bins; ``pairs`` holds (first feature, second feature, grid)."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def _binned(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, features[:, i], side="right") for i, edges in enumerate(self.edges)]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        bins = self._binned(features)
        margin = np.full(len(features), self.intercept)
        for table, at in zip(self.tables, bins):
            margin += table[at]
        for i, j, grid in self.pairs:
            margin += grid[bins[i], bins[j]]
        return _sigmoid(margin)

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, bins: int = 24, rounds: int = 150, pair_rounds: int = 60,
            pairs: int = 4, rate: float = 0.15) -> AdditiveModel:
        """Fit to rows of features and 0/1 labels.  Without rows every score is one half."""
        width = features.shape[1]
        if not len(labels):
            return cls(0.0, [np.empty(0)] * width, [np.zeros(1)] * width)
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        model = cls(float(np.log(share / (1 - share))))
        cuts = np.linspace(0, 1, bins + 1)[1:-1]
        # Cuts lie between values that occur, so a large group of equal values does not hide its neighbours.
        for column in features.T:
            values = np.unique(column)
            middles = (values[:-1] + values[1:]) / 2
            chosen = np.concatenate([np.quantile(column, cuts), np.quantile(values, cuts)])
            model.edges.append(np.unique(middles[np.clip(np.searchsorted(middles, chosen), 0, len(middles) - 1)])
                               if len(middles) else np.empty(0))
        model.tables = [np.zeros(len(edges) + 1) for edges in model.edges]
        at = model._binned(features)
        margin = np.full(len(labels), model.intercept)

        def slopes(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            expected = _sigmoid(margin)
            return (np.bincount(cells, labels - expected, size),
                    np.bincount(cells, expected * (1 - expected), size))

        for _ in range(rounds):
            for table, cells in zip(model.tables, at):
                step = rate * _tree(*slopes(cells, len(table)))
                table += step
                margin += step[cells]

        def grid_step(i: int, j: int) -> tuple[float, np.ndarray]:
            shape = len(model.tables[i]), len(model.tables[j])
            if min(shape) < 2:
                return 0.0, np.zeros(shape)
            return _quadrants(*(x.reshape(shape) for x in slopes(at[i] * shape[1] + at[j], shape[0] * shape[1])))

        gains = sorted(((grid_step(i, j)[0], i, j) for i, j in combinations(range(width), 2)), reverse=True)
        model.pairs = [(i, j, np.zeros((len(model.tables[i]), len(model.tables[j])))) for _, i, j in gains[:pairs]]
        for _ in range(pair_rounds):
            for i, j, grid in model.pairs:
                step = rate * grid_step(i, j)[1]
                grid += step
                margin += step[at[i], at[j]]
        return model
