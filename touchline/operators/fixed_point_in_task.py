"""Anderson acceleration helpers for ``iterate_to_fixed_point``, and an equivalent in-memory solver."""

import itertools
import sys
from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS_PER_BLOCK = 5
ANDERSON_HISTORY_SIZE = 4
# Anderson acceleration may not converge, so fall back to plain iteration after this many blocks.
MAX_ANDERSON_BLOCKS = 20


def anderson_window_size(block: int) -> int:
    """Return the number of recent results to combine after the given block (1-based)."""
    return min(block, ANDERSON_HISTORY_SIZE) if block <= MAX_ANDERSON_BLOCKS else 1


def anderson_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Compute weights summing to 1 that minimize the residual, given the residuals' Gram matrix."""
    n = len(gram_matrix)
    weights = np.linalg.solve(
        gram_matrix + 1e-12 * gram_matrix[0, 0] * np.eye(n), np.ones(n)
    )
    return weights / weights.sum()


def solve_fixed_point(
    current: np.ndarray, step: Callable[[np.ndarray], np.ndarray], tolerance: float
) -> np.ndarray:
    """Run the same steps as ``iterate_to_fixed_point`` on an in-memory vector."""
    results, residuals = [], []
    for block in itertools.count(1):
        previous, n = current, anderson_window_size(block)
        for _ in range(STEPS_PER_BLOCK):
            current = step(current)
        results = [current, *results][:n]
        residuals = [current - previous, *residuals][:n]
        if (np.abs(residuals[0]) / np.maximum(np.abs(current), 1)).max() <= tolerance:
            return current
        current = anderson_weights(np.inner(residuals, residuals)) @ results
