"""Gradient-boosted trees with monotonic constraints, flattened into node arrays.

Fitting works on a small matrix in one process; scoring is vectorised over any
number of rows and needs the node arrays only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeEnsemble:
    """All trees in flat arrays: node ``i`` sends a row left if its feature is at most ``threshold[i]``.

    Leaves point to themselves, so every row can take ``depth`` steps in every tree.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        return 1 / (1 + np.exp(-self.margin(rows)))

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of label 1 for each row."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                node = np.where(rows[every, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, monotone: dict[int, int], trees: int = 60, depth: int = 4,
              rate: float = 0.2, bins: int = 64, least_weight: float = 2.0, penalty: float = 1.0) -> TreeEnsemble:
    """Fit on 0/1 labels.

    ``monotone`` maps a feature to +1 or -1: the score then never falls, or never
    rises, as that feature grows. A split keeps the constraint by ordering its two
    sides and bounding everything below them by the middle of their values.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(edge, column, side="left") for edge, column in zip(edges, rows.T)], axis=1)
    rate_of_ones = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots = []
    total = np.full(len(rows), base)

    def grow(members: np.ndarray, gradient: np.ndarray, weight: np.ndarray, low: float, high: float, level: int) -> int:
        gains, weights = gradient[members].sum(), weight[members].sum()
        value = float(np.clip(gains / (weights + penalty), low, high))
        at = len(nodes)
        nodes.append([0, np.inf, at, at, value * rate])
        best = (1e-6, None)
        for feature, edge in enumerate(edges) if level < depth else ():
            if not len(edge):
                continue
            own = binned[members, feature]
            left_gain = np.cumsum(np.bincount(own, gradient[members], len(edge) + 1))[:-1]
            left_weight = np.cumsum(np.bincount(own, weight[members], len(edge) + 1))[:-1]
            right_gain, right_weight = gains - left_gain, weights - left_weight
            left, right = left_gain / (left_weight + penalty), right_gain / (right_weight + penalty)
            gain = left_gain * left + right_gain * right - gains**2 / (weights + penalty)
            allowed = (left_weight >= least_weight) & (right_weight >= least_weight)
            allowed &= (right - left) * monotone.get(feature, 0) >= 0
            gain = np.where(allowed, gain, 0)
            split = int(np.argmax(gain))
            if gain[split] > best[0]:
                best = (gain[split], (feature, split, left[split], right[split]))
        if best[1]:
            feature, split, left, right = best[1]
            middle = float(np.clip((left + right) / 2, low, high))
            direction = monotone.get(feature, 0)
            goes_left = binned[members, feature] <= split
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(direction, ((low, high),) * 2)
            nodes[at][:2] = feature, edges[feature][split]
            nodes[at][2] = grow(members[goes_left], gradient, weight, *bounds[0], level + 1)
            nodes[at][3] = grow(members[~goes_left], gradient, weight, *bounds[1], level + 1)
        return at

    def flattened(first_tree: int, start: float) -> TreeEnsemble:
        table = np.array(nodes, dtype=np.float64)
        links = table[:, [0, 2, 3]].astype(np.int64)
        return TreeEnsemble(links[:, 0], table[:, 1], links[:, 1], links[:, 2], table[:, 4],
                            np.array(roots[first_tree:], dtype=np.int64), depth, start)

    for number in range(trees):
        chance = 1 / (1 + np.exp(-total))
        roots.append(len(nodes))
        grow(np.arange(len(rows)), labels - chance, chance * (1 - chance), -np.inf, np.inf, 0)
        total += flattened(number, 0.0).margin(rows)
    return flattened(0, base)
