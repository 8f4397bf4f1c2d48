"""In-memory Newton solver used by ``ridge`` for a small group or one part of a large group."""

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_NEWTON_STEPS = 500
MAX_GRADIENT_STEPS = 10_000
# Newton's method has converged once no coefficient would change by more than this.
TOLERANCE = 1e-7
# Up to this many terms, a direct solve of the Newton step is faster than conjugate gradients.
MAX_DENSE_TERMS = 200


def safe_step_size(max_change: float) -> float:
    """Return a Newton step size guaranteed to reduce the Poisson loss; near 1 for small steps."""
    return float(np.log1p(max_change) / max_change) if max_change else 1.0


def step_tolerance(poisson: bool, last_step_norm: float) -> float:
    """Return the solver tolerance: tight for a one-step linear fit, else loose until near convergence."""
    return min(0.3, max(last_step_norm, 0.01)) if poisson else 1e-10


class _DesignMatrix:
    """A sparse matrix with one row per observation and a fixed number of entries per row.

    The first ``n_shared`` entries of each row are stored separately in ``shared_factors``.
    """

    def __init__(self, observations: pa.Table, n_shared: int = 0) -> None:
        terms, factors = (
            observations[name].combine_chunks() for name in ("terms", "factors")
        )
        encoded = pc.list_slice(terms, n_shared).flatten().dictionary_encode()
        self.terms = encoded.dictionary
        self._index = (
            encoded.indices.to_numpy().reshape(len(observations), -1).T.astype(int, "C")
        )
        factors = factors.flatten().to_numpy().reshape(len(observations), -1).T.copy()
        self.shared_factors = factors[:n_shared]
        self._factors = factors[n_shared:]

    def predict(self, coefficients: np.ndarray) -> np.ndarray:
        return (coefficients[self._index] * self._factors).sum(axis=0)

    def per_term(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._index.ravel(), (self._factors * values).ravel())

    def solve(
        self, weights: np.ndarray, penalty: float, rhs: np.ndarray, rtol: float
    ) -> np.ndarray:
        """Solve ``per_term(weights * predict(x)) + penalty * x = rhs`` for ``x``."""
        n_terms = len(self.terms)
        if n_terms <= MAX_DENSE_TERMS:
            flat_indices = self._index[:, None] * n_terms + self._index
            products = self._factors[:, None] * self._factors * weights
            gram = np.bincount(flat_indices.ravel(), products.ravel()).reshape(
                n_terms, n_terms
            )
            return np.linalg.solve(gram + penalty * np.eye(n_terms), rhs)

        diagonal = self.per_term(weights * self._factors) + penalty
        solution = np.zeros(n_terms)
        residual = rhs
        direction = rhs / diagonal
        residual_sq = initial_residual_sq = residual @ direction
        for _ in range(MAX_GRADIENT_STEPS):
            if residual_sq <= rtol**2 * initial_residual_sq:
                return solution
            product = (
                self.per_term(weights * self.predict(direction)) + penalty * direction
            )
            alpha = residual_sq / (direction @ product)
            solution = solution + alpha * direction
            residual = residual - alpha * product
            residual_sq, prev_residual_sq = (
                residual @ (residual / diagonal),
                residual_sq,
            )
            direction = residual / diagonal + residual_sq / prev_residual_sq * direction
        raise ArithmeticError("the linear system did not converge")


def _minimise_loss(
    design: _DesignMatrix,
    observations: pa.Table,
    offsets: np.ndarray,
    poisson: bool,
    penalty: float,
) -> np.ndarray:
    """Return the coefficients that minimize the loss, with ``offsets`` added to the predictions."""
    count = observations["n"].to_numpy()
    total = observations["total"].to_numpy()
    coefs = np.zeros(len(design.terms))
    predicted = offsets
    step_norm = 1.0
    for _ in range(MAX_NEWTON_STEPS):
        expected = count * (np.exp(predicted) if poisson else predicted)
        neg_gradient = design.per_term(total - expected) - penalty * coefs
        weights = expected if poisson else count
        step = design.solve(
            weights, penalty, neg_gradient, step_tolerance(poisson, step_norm)
        )
        delta = design.predict(step)
        step_norm = np.abs(step).max()
        step_size = safe_step_size(np.abs(delta).max()) if poisson else 1.0
        coefs = coefs + step_size * step
        predicted = predicted + step_size * delta
        if not poisson or step_norm <= TOLERANCE:
            return coefs
    raise ArithmeticError(f"the fit of {observations['group'][0]} did not converge")


def fit_group(observations: pa.Table, poisson: bool, penalty: float) -> pa.Table:
    """Fit one group's observations and return a coefficient per term."""
    design = _DesignMatrix(observations)
    coefs = _minimise_loss(
        design, observations, np.zeros(len(observations)), poisson, penalty
    )
    group = pa.repeat(observations["group"][0], len(coefs))
    return pa.table({"group": group, "term": design.terms, "coefficient": coefs})


def fit_part(
    observations: pa.Table,
    shared: Mapping[str, np.ndarray],
    poisson: bool,
    penalty: float,
) -> pa.Table:
    """Fit a part's local terms with its group's ``shared`` coefficients held fixed.

    Returns one row with the local ``terms`` and ``coefficients``. ``slope`` and ``curvature`` are
    the negative gradient and Hessian of the part's loss with respect to the shared coefficients,
    with the local ones profiled out. ``reach`` is the largest resulting change in a prediction
    per unit change in a shared coefficient.
    """
    group = observations["group"][0].as_py()
    design = _DesignMatrix(observations, len(shared[group]))
    offsets = shared[group] @ design.shared_factors
    coefs = _minimise_loss(design, observations, offsets, poisson, penalty)

    count = observations["n"].to_numpy()
    predicted = offsets + design.predict(coefs)
    expected = count * (np.exp(predicted) if poisson else predicted)
    residuals = observations["total"].to_numpy() - expected
    weights = expected if poisson else count
    projections = np.zeros((len(shared[group]), len(coefs)))
    net_factors = design.shared_factors.copy()
    for k, factors in enumerate(design.shared_factors):
        projections[k] = design.solve(
            weights, penalty, design.per_term(weights * factors), 1e-6
        )
        net_factors[k] -= design.predict(projections[k])
    arrays = {
        "terms": design.terms,
        "coefficients": coefs,
        "slope": net_factors @ residuals + penalty * projections @ coefs,
        "curvature": (
            (net_factors * weights) @ net_factors.T
            + penalty * projections @ projections.T
        ).ravel(),
    }
    list_cols = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table(
        {"group": [group], **list_cols, "reach": [np.abs(net_factors).max(initial=0.0)]}
    )
