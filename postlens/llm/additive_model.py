"""Generalised additive model with pairwise interactions (GA2M; Lou et al., 2013).

The log odds are a sum of lookup table entries indexed by bin: one per feature and one per selected
feature pair. Cyclic boosting updates each table in turn with a shallow tree scaled by the learning rate.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

from postlens.llm.training import sigmoid

Term = tuple[int, ...]


class BoostingSettings(NamedTuple):
    """Boosting hyperparameters: ``rounds`` over the main effects, then ``pair_rounds`` over the top ``n_pairs`` pairs."""

    bins: int = 48
    depth: int = 1
    rounds: int = 100
    n_pairs: int = 8
    pair_rounds: int = 25
    learning_rate: float = 0.1
    l2: float = 0.3


class AdditiveModel(NamedTuple):
    """Fitted model with bin edges per feature and a lookup table per term (a tuple of one or two feature indices)."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Map an (n_samples, n_features) matrix to bin indices of shape (n_features, n_samples)."""
        return np.array(
            [
                edges.searchsorted(values)
                for edges, values in zip(self.edges, features.T)
            ]
        )

    def score(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        bin_indices = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bin_indices[list(term)])]
        return sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> AdditiveModel:
    """Boost the main effects, rank all feature pairs by gain on the residuals, then boost the top pairs."""
    intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    if not len(labels):
        return AdditiveModel([], intercept, {})
    model = AdditiveModel(
        [_compute_bin_edges(values, settings.bins) for values in features.T],
        intercept,
        {},
    )
    bin_indices = model.bins(features)
    log_odds = np.full(len(labels), intercept)

    def get_cell_indices(term: Term) -> np.ndarray:
        return np.ravel_multi_index(
            bin_indices[list(term)], [settings.bins] * len(term)
        )

    def build_histogram(term: Term, probs: np.ndarray) -> np.ndarray:
        """Sum the residuals (index 0) and Hessians (index 1) for each cell of the term's lookup table."""
        cell_indices = get_cell_indices(term)
        n_cells = settings.bins ** len(term)
        sums = [
            np.bincount(cell_indices, weights, n_cells)
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, [2] + [settings.bins] * len(term))

    def boost(terms: list[Term], rounds: int) -> None:
        for term in terms * rounds:
            hist = build_histogram(term, sigmoid(log_odds))
            tree = (
                _fit_single_feature_tree(hist, settings.depth, settings.l2)
                if len(term) == 1
                else _fit_pair_tree(hist, settings.l2)[1]
            )
            update = settings.learning_rate * tree
            model.tables[term] = model.tables.get(term, 0) + update
            log_odds[:] += update.ravel()[get_cell_indices(term)]

    boost([(feature,) for feature in range(len(bin_indices))], settings.rounds)
    probs = sigmoid(log_odds)
    pairs = combinations(range(len(bin_indices)), 2)
    pair_gains = {
        pair: _fit_pair_tree(build_histogram(pair, probs), settings.l2)[0]
        for pair in pairs
    }
    boost(
        sorted(pair_gains, key=pair_gains.get, reverse=True)[: settings.n_pairs],
        settings.pair_rounds,
    )
    return model


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Combine quantile edges with a third as many equal-width edges, which add resolution in the tails."""
    n_uniform = n_bins // 4
    quantiles = np.quantile(values, np.linspace(0, 1, n_bins - n_uniform + 1)[1:-1])
    return np.union1d(
        quantiles, np.linspace(values.min(), values.max(), n_uniform + 2)[1:-1]
    )


def _leaf_gain(sums: np.ndarray, l2: float) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + l2)


def _split_gains(hist: np.ndarray, l2: float) -> np.ndarray:
    """Compute the gain of splitting after each bin on the last axis. The final position means no split."""
    left = hist.cumsum(axis=-1)
    return _leaf_gain(left, l2) + _leaf_gain(left[..., -1:] - left, l2)


def _find_best_split(gains: np.ndarray) -> int:
    """Return the best split index. Empty bins cause ties, so pick the middle one to leave a margin on both sides."""
    best_indices = np.flatnonzero(gains == gains.max())
    return best_indices[len(best_indices) // 2] + 1


def _fit_single_feature_tree(hist: np.ndarray, depth: int, l2: float) -> np.ndarray:
    """Fit a greedy regression tree on one feature and return the Newton step for each bin."""
    split = _find_best_split(_split_gains(hist, l2))
    if not depth or split == hist.shape[1]:
        return np.full(hist.shape[1], hist[0].sum() / (hist[1].sum() + l2))
    return np.concatenate(
        [
            _fit_single_feature_tree(child_hist, depth - 1, l2)
            for child_hist in np.split(hist, [split], axis=1)
        ]
    )


def _fit_pair_tree(hist: np.ndarray, l2: float) -> tuple[float, np.ndarray]:
    """Return the gain and Newton steps of the best tree that splits on one feature, then on the other in each child.

    Every root split is evaluated with its best child splits, since a pure interaction has no gain from one split.
    """

    def fit_rows_first(pair_hist: np.ndarray) -> tuple[float, np.ndarray]:
        cumulative_hist = pair_hist.cumsum(axis=1)
        child_hists = (cumulative_hist, cumulative_hist[:, -1:] - cumulative_hist)
        gains = sum(
            _split_gains(child_hist, l2).max(axis=1) for child_hist in child_hists
        )
        split = _find_best_split(gains)
        steps = [
            _fit_single_feature_tree(child_hist[:, split - 1], 1, l2)
            for child_hist in child_hists
        ]
        return gains.max(), np.repeat(steps, [split, len(gains) - split], axis=0)

    (gain, steps), (transposed_gain, transposed_steps) = fit_rows_first(
        hist
    ), fit_rows_first(hist.swapaxes(1, 2))
    return (
        (gain, steps)
        if gain >= transposed_gain
        else (transposed_gain, transposed_steps.T)
    )
