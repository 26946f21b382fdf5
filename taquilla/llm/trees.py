"""Small gradient-boosted decision trees, fitted to a sample in memory."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32


class Forest(NamedTuple):
    """All trees' nodes in shared arrays. A leaf has feature -1 and is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of each row: all rows go down all trees at once, level by level."""
        if not len(self.roots):
            return np.full(len(rows), self.base)
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        row = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[row, self.feature[at]] < self.threshold[at], self.below[at], self.above[at])
        return self.base + self.value[at].sum(axis=1)


def log_odds(labels: np.ndarray) -> float:
    """Log-odds of label 1, as if one more row had each label."""
    ones = labels.sum() + 1
    return float(np.log(ones / (len(labels) + 2 - ones)))


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, trend: tuple[int, ...] | None = None,
    trees: int = 40, depth: int = 3, rate: float = 0.2, least: int = 10, penalty: float = 1.0,
) -> Forest:
    """Boosted trees for the chance that a row has label 1.

    ``trend`` has a number for each feature: 1 if the score may only rise with
    it, -1 if it may only fall, 0 if it is free. A split that goes against the
    trend is not made, and later splits below it keep to their side of the
    middle between its two values. ``least`` is the fewest rows in a leaf.
    """
    trend = trend or (0,) * rows.shape[1]
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.empty(0) for x in rows.T]
    binned = [np.searchsorted(c, x, side="right") for c, x in zip(cuts, rows.T)]
    margin = np.full(len(rows), log_odds(labels))
    nodes: list[list] = []
    roots = []

    def weight(gradient, hessian):
        return rate * gradient / (hessian + penalty)

    def grow(chosen: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = slope[chosen], curve[chosen]
        number = len(nodes)
        nodes.append([-1, 0.0, number, number, float(np.clip(weight(g.sum(), h.sum()), low, high))])
        best = (1e-6, 0, 0, 0.0, 0.0)
        if level == depth:
            return number
        whole = g.sum() ** 2 / (h.sum() + penalty)
        for f, (cut, bins) in enumerate(zip(cuts, binned)):
            sums = [np.cumsum(np.bincount(bins[chosen], w, minlength=len(cut) + 1)) for w in (g, h, None)]
            gl, hl, nl = (s[:-1] for s in sums)
            gr, hr, nr = (s[-1] - s[:-1] for s in sums)
            left, right = np.clip(weight(gl, hl), low, high), np.clip(weight(gr, hr), low, high)
            gain = gl**2 / (hl + penalty) + gr**2 / (hr + penalty) - whole
            gain[(nl < least) | (nr < least) | (trend[f] * (right - left) < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                at = int(gain.argmax())
                best = (gain[at], f, at, left[at], right[at])
        gain, f, at, left, right = best
        if gain > 1e-6:
            middle = (left + right) / 2
            below = binned[f][chosen] <= at
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[trend[f]]
            nodes[number][:4] = f, cuts[f][at], grow(chosen[below], level + 1, *bounds[0]), grow(chosen[~below], level + 1, *bounds[1])
        return number

    base = log_odds(labels)
    for _ in range(trees if len(rows) >= 2 * least else 0):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        roots.append(grow(np.arange(len(rows)), 0, -np.inf, np.inf))
        margin = _forest(roots, nodes, base, depth).margins(rows)
    return _forest(roots, nodes, base, depth)


def _forest(roots: list[int], nodes: list[list], base: float, depth: int) -> Forest:
    feature, threshold, below, above, value = (np.array(x) for x in zip(*nodes)) if nodes else (np.empty(0),) * 5
    return Forest(np.array(roots, dtype=np.int64), feature, threshold, below, above, value, base, depth)
