"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds of label 1 are the sum of an intercept, a lookup value for each binned feature and one
for each selected feature pair. The lookup tables are learned by cyclic gradient boosting: each in
turn takes a small step towards a depth-2 tree fitted to the residuals on its own features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to each leaf's Hessian to shrink updates for leaves with few rows or confident predictions.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for boosting the lookup tables."""

    cycles: int = 60
    learning_rate: float = 0.05
    bins: int = 64
    pairs: int = 6
    pair_bins: int = 16


@dataclass(frozen=True)
class Term:
    """A lookup table over one or two binned features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> "Term":
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features, term_edges, np.zeros([len(splits) + 1 for splits in term_edges])
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(splits, values[:, f])
            for f, splits in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(values)]
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_additive(
    values: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    With no training rows, the model always predicts 0.5.
    """
    if not len(labels):
        return AdditiveModel(0.0, ())
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)
    features = range(values.shape[1])

    edges = [_bin_edges(column, params.bins) for column in values.T]
    main_effects = [Term.blank((feature,), edges) for feature in features]
    _boost(main_effects, values, labels, log_odds, params)

    def interaction_gain(term: Term) -> float:
        return _best_tree(*_histograms(term, term.cells(values), labels, log_odds))[0]

    edges = [_bin_edges(column, params.pair_bins) for column in values.T]
    interactions = [Term.blank(pair, edges) for pair in combinations(features, 2)]
    interactions = sorted(interactions, key=interaction_gain, reverse=True)[
        : params.pairs
    ]
    _boost(interactions, values, labels, log_odds, params)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute quantile bin edges, each shifted halfway to the next distinct value."""
    distinct = np.unique(column)
    quantiles = np.quantile(column, np.arange(1, n_bins) / n_bins, method="lower")
    lower_idx = np.unique(np.searchsorted(distinct, quantiles))
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    params: BoostingParams,
) -> None:
    """Cycle through the terms, updating their tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(params.cycles):
        for term, cells in zip(terms, cells_by_term):
            _, leaf_values = _best_tree(*_histograms(term, cells, labels, log_odds))
            step = params.learning_rate * leaf_values
            term.table[...] += step
            log_odds += step.ravel()[cells]


def _histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the gradient and negative Hessian of the log-likelihood for each table cell."""
    probs = sigmoid(log_odds)
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - probs, probs * (1 - probs))
    ]


def _best_tree(gradient: np.ndarray, hessian: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a depth-2 tree over the table and return its gain and each cell's Newton step."""
    hist = np.stack([gradient, hessian])
    if gradient.ndim == 1:
        trees = [_interval_leaves(hist)]
    else:
        trees = [_quadrant_leaves(hist), _quadrant_leaves(hist.transpose(0, 2, 1)).T]
    fits = []
    for leaves in trees:
        totals = np.stack([np.bincount(leaves.ravel(), stat.ravel()) for stat in hist])
        fits.append(
            (
                float(_gain(totals).sum()),
                (totals[0] / (totals[1] + _L2_PENALTY))[leaves],
            )
        )
    return max(fits, key=lambda fit: fit[0])


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _split_gains(hist: np.ndarray) -> np.ndarray:
    """Return the gain of a split after each bin of the last axis. The final split is a no-op."""
    left = np.cumsum(hist, axis=-1)
    return _gain(left) + _gain(left[..., -1:] - left)


def _interval_leaves(hist: np.ndarray) -> np.ndarray:
    """Assign one feature's bins to leaves using the best root split, then the best on each side."""
    n_bins = hist.shape[1]
    root_split = int(_split_gains(hist).argmax()) + 1
    splits = [int(_split_gains(hist[:, :root_split]).argmax()) + 1, root_split]
    if root_split < n_bins:
        splits.append(root_split + int(_split_gains(hist[:, root_split:]).argmax()) + 1)
    return np.searchsorted(splits, np.arange(n_bins), "right")


def _quadrant_leaves(hist: np.ndarray) -> np.ndarray:
    """Assign cells to leaves by splitting on the first feature, then each side on the second.

    The three splits are optimised jointly, since a pure interaction has no marginal effect.
    """
    cumulative = np.cumsum(hist, axis=1)
    upper = _split_gains(cumulative)
    lower = _split_gains(cumulative[:, -1:] - cumulative)
    row = int((upper.max(axis=1) + lower.max(axis=1)).argmax())
    rows, columns = np.indices(hist.shape[1:])
    return np.where(
        rows <= row, columns > upper[row].argmax(), 2 + (columns > lower[row].argmax())
    )
