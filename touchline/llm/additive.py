"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Cyclic boosting fits a shallow tree to one feature at a time and adds it to that feature's lookup
table. The feature pairs that best explain the residuals then get 2D tables in the same way. The
trees are discarded: a prediction is the sum of one cell from each table.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

from touchline.llm.trees import (
    BINS,
    FeatureBins,
    compute_gain,
    grow_tree,
    build_histograms,
    compute_leaf_values,
    compute_residuals_and_weights,
)

_LEARNING_RATE = 0.05

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """One log-odds lookup table per feature or feature pair, indexed by bin."""

    binning: FeatureBins
    intercept: float
    tables: dict[Term, np.ndarray]

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log odds, with one row per term."""
        bins = self.binning.bins(features)
        return np.array(
            [table[tuple(bins[list(term)])] for term, table in self.tables.items()]
        )


def _get_cell_indices(bins: np.ndarray, term: Term) -> np.ndarray:
    return np.ravel_multi_index(tuple(bins[list(term)]), (BINS,) * len(term))


def _compute_quadrant_sums(histograms: np.ndarray) -> np.ndarray:
    """Sum a feature pair's histograms over the four quadrants of every candidate pair of splits."""
    both_low = histograms.reshape(2, BINS, BINS).cumsum(axis=1).cumsum(axis=2)
    row_low = both_low[:, :, -1:]
    col_low = both_low[:, -1:, :]
    total = both_low[:, -1:, -1:]
    return np.stack(
        [
            both_low,
            row_low - both_low,
            col_low - both_low,
            total - row_low - col_low + both_low,
        ],
        axis=1,
    )


def _fit_term_tree(histograms: np.ndarray, term: Term) -> np.ndarray:
    """Fit a four-leaf tree and return its prediction for every cell of the term's table.

    A pair's two splits are searched jointly, because neither may yield any gain on its own.
    """
    grid = np.indices((BINS,) * len(term)).reshape(len(term), -1)
    if len(term) == 1:
        return grow_tree(grid, *histograms, depth=2, rate=_LEARNING_RATE).predict(grid)
    quadrants = _compute_quadrant_sums(histograms)
    row_split, col_split = np.divmod(compute_gain(quadrants).sum(axis=0).argmax(), BINS)
    leaf_values = _LEARNING_RATE * compute_leaf_values(
        quadrants[:, :, row_split, col_split]
    )
    return leaf_values[2 * (grid[0] > row_split) + (grid[1] > col_split)]


def _boost_terms(
    bins: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    terms: list[Term],
    n_rounds: int,
) -> dict[Term, np.ndarray]:
    """Fit a lookup table for each term by cyclic boosting, updating ``log_odds`` in place."""
    cell_indices = {term: _get_cell_indices(bins, term) for term in terms}
    tables = {term: np.zeros((BINS,) * len(term)) for term in terms}
    for _, (term, table) in itertools.product(range(n_rounds), tables.items()):
        histograms = build_histograms(
            cell_indices[term],
            *compute_residuals_and_weights(labels, log_odds),
            table.size,
        )
        update = _fit_term_tree(histograms, term)
        table += update.reshape(table.shape)
        log_odds += update[cell_indices[term]]
    return tables


def fit_additive(
    features: np.ndarray, labels: np.ndarray, n_pairs: int = 6, n_rounds: int = 50
) -> AdditiveModel:
    """Fit a table for every feature, then for the ``n_pairs`` strongest interactions."""
    binning = FeatureBins.of(features)
    bins = binning.bins(features)
    columns = range(features.shape[1])
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    log_odds = np.full(len(labels), intercept)
    tables = _boost_terms(
        bins, labels, log_odds, [(column,) for column in columns], n_rounds
    )

    residuals_and_weights = compute_residuals_and_weights(labels, log_odds)

    def score_interaction(pair: Term) -> float:
        histograms = build_histograms(
            _get_cell_indices(bins, pair), *residuals_and_weights, BINS**2
        )
        return compute_gain(_compute_quadrant_sums(histograms)).sum(axis=0).max()

    ranked_pairs = sorted(
        itertools.combinations(columns, 2), key=score_interaction, reverse=True
    )
    tables |= _boost_terms(bins, labels, log_odds, ranked_pairs[:n_pairs], n_rounds)
    return AdditiveModel(binning, intercept, tables)
