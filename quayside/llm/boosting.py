"""Two small boosted classifiers. They are fitted on a bounded sample and applied to whole arrays inside tasks.

`AdditiveModel` follows Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise
Interactions" (2013). `BoostedTrees` is gradient boosting on histograms with Newton steps.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_L2_REGULARIZATION = 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Half of the edges follow the quantiles, and half are evenly spaced so that they fall into gaps too."""
    steps = np.linspace(0, 1, bins // 2 + 1)[:-1]
    return np.unique(
        np.concatenate(
            [np.quantile(values, steps), values.min() + steps * np.ptp(values)]
        )
    )


@dataclass
class Term:
    """A lookup table of log odds over the bins of one feature or of two."""

    columns: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, features: np.ndarray) -> np.ndarray:
        """Each row's place in the flattened table."""
        bins = [
            np.searchsorted(edges, features[:, column])
            for column, edges in zip(self.columns, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """The log odds of a row are an intercept plus one table entry per term."""

    intercept: float
    terms: Sequence[Term]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        steps: int = 60,
        pairs: int = 8,
        learning_rate: float = 0.1,
    ) -> AdditiveModel:
        """Boost the single features in turn, then the `pairs` pairs that explain most of what is left.

        Both labels, 0 and 1, must occur.
        """
        intercept = float(np.log(labels.mean() / (1 - labels.mean())))
        log_odds = np.full(len(labels), intercept)
        fine = [bin_edges(values, 128) for values in features.T]
        singles = [_empty_term((column,), fine) for column in range(features.shape[1])]
        _boost_cyclically(
            singles,
            _fit_interval_tree,
            features,
            labels,
            log_odds,
            steps,
            learning_rate,
        )
        interactions = _rank_feature_pairs(
            features, *_gradient_and_hessian(labels, log_odds)
        )[:pairs]
        _boost_cyclically(
            interactions,
            _fit_quadrant_tree,
            features,
            labels,
            log_odds,
            steps,
            learning_rate,
        )
        return cls(intercept, [*singles, *interactions])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(features), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(features)]
        return sigmoid(log_odds)


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. A row goes right where its feature exceeds the node's threshold."""

    levels: Sequence[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def values(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))
        nodes = np.zeros(len(features), np.intp)
        for columns, thresholds in self.levels:
            nodes = 2 * nodes + (features[rows, columns[nodes]] > thresholds[nodes])
        return self.leaves[nodes]


@dataclass(frozen=True)
class BoostedTrees:
    """The log odds of a row are the sum of its leaves."""

    trees: Sequence[Tree]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        steps: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        width, bins = features.shape[1], 64
        edges = np.full((width, bins + 1), np.inf)
        for column, values in enumerate(features.T):
            found = bin_edges(values, bins)
            edges[column, : len(found)] = found
        binned = np.column_stack(
            [np.searchsorted(each, values) for each, values in zip(edges, features.T)]
        )
        rows = np.arange(len(labels))
        log_odds = np.zeros(len(labels))
        trees = []
        for _ in range(steps):
            gradient, hessian = _gradient_and_hessian(labels, log_odds)
            nodes, levels = np.zeros(len(labels), np.intp), []
            for level in range(depth):
                cells = (
                    nodes[:, None] * edges.size + np.arange(width) * (bins + 1) + binned
                ).ravel()
                sums = _histograms(
                    cells,
                    (2**level, *edges.shape),
                    gradient.repeat(width),
                    hessian.repeat(width),
                )
                columns, cuts = np.divmod(
                    _split_gains(*sums).reshape(2**level, -1).argmax(axis=1), bins + 1
                )
                levels.append((columns, edges[columns, cuts]))
                nodes = 2 * nodes + (binned[rows, columns[nodes]] > cuts[nodes])
            leaves = learning_rate * _newton_step(
                *_histograms(nodes, (2**depth,), gradient, hessian)
            )
            trees.append(Tree(levels, leaves))
            log_odds += leaves[nodes]
        return cls(trees)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (tree.values(features) for tree in self.trees), np.zeros(len(features))
        )


def _gradient_and_hessian(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The first and second derivative of each row's log likelihood."""
    predicted = sigmoid(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _histograms(
    cells: np.ndarray, shape: tuple[int, ...], *weights: np.ndarray
) -> list[np.ndarray]:
    return [
        np.bincount(cells, each, int(np.prod(shape))).reshape(shape) for each in weights
    ]


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient / (hessian + _L2_REGULARIZATION)


def _gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient * _newton_step(gradient, hessian)


def _split_gains(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """What a cut after each bin of the last axis would be worth."""
    left = gradient.cumsum(axis=-1)
    weight = hessian.cumsum(axis=-1)
    return _gain(left, weight) + _gain(left[..., -1:] - left, weight[..., -1:] - weight)


def _empty_term(columns: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
    own = tuple(edges[column] for column in columns)
    return Term(columns, own, np.zeros([len(each) + 1 for each in own]))


def _boost_cyclically(
    terms: Sequence[Term],
    grow: Callable[[np.ndarray, np.ndarray], np.ndarray],
    features: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    steps: int,
    learning_rate: float,
) -> None:
    """Add one shallow tree to each term's table, `steps` times over, and keep `log_odds` current."""
    cells_by_term = [term.cells(features) for term in terms]
    for _ in range(steps):
        for term, cells in zip(terms, cells_by_term):
            step = learning_rate * grow(
                *_histograms(
                    cells, term.table.shape, *_gradient_and_hessian(labels, log_odds)
                )
            )
            term.table += step
            log_odds += step.ravel()[cells]


def _fit_interval_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int = 2
) -> np.ndarray:
    """A tree on one feature, as its value in each bin. Of equally good cuts, the middle one is taken."""
    if depth == 0 or len(gradient) == 1:
        return np.full(len(gradient), _newton_step(gradient.sum(), hessian.sum()))
    gains = _split_gains(gradient, hessian)[:-1]
    best = np.flatnonzero(gains == gains.max())
    cut = best[len(best) // 2] + 1
    sides = (slice(cut), slice(cut, None))
    return np.concatenate(
        [_fit_interval_tree(gradient[side], hessian[side], depth - 1) for side in sides]
    )


def _quadrant_sums(histogram: np.ndarray) -> np.ndarray:
    """For each pair of cuts, the sums of the four quadrants that they make."""
    corner = histogram.cumsum(axis=0).cumsum(axis=1)
    rows = corner[:, -1:]
    columns = corner[-1:, :]
    total = corner[-1, -1]
    return np.stack(
        [corner, rows - corner, columns - corner, total - rows - columns + corner]
    )


def _fit_quadrant_tree(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """A tree with one cut on each of two features, as its value in each cell."""
    sums = _quadrant_sums(gradient)
    weights = _quadrant_sums(hessian)
    row, column = np.unravel_index(
        _gain(sums, weights).sum(axis=0).argmax(), gradient.shape
    )
    rows, columns = np.indices(gradient.shape)
    return _newton_step(sums, weights)[
        2 * (rows > row) + (columns > column), row, column
    ]


def _rank_feature_pairs(
    features: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> list[Term]:
    """All pairs of features, ranked by what their best quadrant tree would gain."""
    edges = [bin_edges(values, 16) for values in features.T]
    binned = [np.searchsorted(each, values) for each, values in zip(edges, features.T)]

    def strength(term: Term) -> float:
        cells = np.ravel_multi_index(
            [binned[column] for column in term.columns], term.table.shape
        )
        sums, weights = map(
            _quadrant_sums, _histograms(cells, term.table.shape, gradient, hessian)
        )
        return _gain(sums, weights).sum(axis=0).max()

    return sorted(
        (_empty_term(pair, edges) for pair in combinations(range(len(edges)), 2)),
        key=strength,
        reverse=True,
    )
