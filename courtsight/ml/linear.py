"""Least squares, ridge and lasso, solved from `Moments` that Spark aggregates in one pass.

The resulting system has one equation per feature, regardless of the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from courtsight.functions.arithmetic import to_sql_double
from courtsight.ml.convergence import warn_not_converged
from courtsight.ml.forecaster import FormulaModel
from courtsight.ml.moments import Moments
from courtsight.ml.scaling import Scaling
from courtsight.operators.round_robin import Factors

# Eigenvalues of the normalised Gram matrix below this are treated as exact collinearity.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel(FormulaModel):
    """A linear model that predicts `intercept + coefficients . x`."""

    coefficients: np.ndarray
    intercept: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this rounds identical rows the same way at any batch position.
        return self.intercept + (features * self.coefficients).sum(axis=1)

    def formula(self, features: Sequence[str]) -> str:
        terms = [
            f"{to_sql_double(weight)} * {x}"
            for weight, x in zip(self.coefficients, features)
        ]
        return " + ".join([to_sql_double(self.intercept), *terms])

    def factors(self, spark: SparkSession, scaling: Scaling) -> Factors:
        first, second = (self.coefficients / scaling.spread).reshape(2, -1)
        offset = self.intercept - self.coefficients @ (scaling.center / scaling.spread)

        def compute_factors(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            ones = np.ones(len(features))
            first_term, second_term = (
                (features * coefs).sum(axis=1) for coefs in (first, second)
            )
            return np.stack([offset + first_term, ones]), np.stack([ones, second_term])

        return Factors(np.ones(2), compute_factors)

    def mse(self, rows: Moments) -> float:
        """Compute the mean squared error from the moments of a dataset."""
        error_coefs = np.append(self.coefficients, -1.0)
        bias = error_coefs @ rows.mean + self.intercept
        return float(
            max(error_coefs @ rows.scatter @ error_coefs / rows.weight, 0.0) + bias**2
        )

    def r2(self, rows: Moments) -> float | None:
        """Compute R-squared from the moments of a dataset, or None if the label is constant."""
        if not rows.varies[-1]:
            return None
        return float(1 - self.mse(rows) * rows.weight / rows.scatter[-1, -1])


def least_squares(rows: Moments, intercept: bool = True) -> LinearModel:
    """Fit ordinary least squares, choosing the minimum-norm solution if there are several."""
    if intercept:
        return _build_model_with_intercept(
            rows, _solve_min_norm(rows.scatter, rows.varies[:-1])
        )
    products = rows.scatter + rows.weight * np.outer(rows.mean, rows.mean)
    return LinearModel(_solve_min_norm(products, products.diagonal()[:-1] > 0), 0.0)


def ridge(rows: Moments, alpha: float = 1.0) -> LinearModel:
    """Minimise the sum of squared errors plus `alpha` times the coefficients' squared L2 norm."""
    mask = rows.varies[:-1]
    gram, rhs, norms = _scale_normal_equations(rows.scatter, mask)
    solution = np.linalg.solve(gram + np.diag(alpha / norms**2), rhs)
    return _build_model_with_intercept(
        rows, _expand_coefficients(solution / norms, mask)
    )


def lasso(rows: Moments, alpha: float = 0.1, max_steps: int = 2_000) -> LinearModel:
    """Minimise half the mean squared error plus `alpha` times the coefficients' L1 norm.

    An active-set method (Lee et al., 2006) finds the exact optimum, where inactive coefficients are
    exactly 0. Each step activates one feature. Warns `NotConverged` if `max_steps` is exhausted.
    """
    mask = rows.varies[:-1]
    gram, rhs, norms = _scale_normal_equations(rows.scatter, mask)
    gram = gram + _RANK_TOLERANCE * np.eye(len(gram))
    penalty = alpha * rows.weight / norms
    solution = np.zeros(len(gram))
    signs = np.zeros(len(gram))

    for _ in range(max_steps):
        neg_gradient = rhs - gram @ solution
        violations = np.where(signs == 0, abs(neg_gradient) - penalty, 0.0)
        if violations.max(initial=0) <= _RANK_TOLERANCE * abs(rhs).max(initial=0):
            break
        signs[violations.argmax()] = np.sign(neg_gradient[violations.argmax()])
        while (active := np.flatnonzero(signs)).size:
            candidate = np.linalg.solve(
                gram[active][:, active], (rhs - penalty * signs)[active]
            )
            sign_flips = np.flatnonzero(candidate * signs[active] < 0)
            if not sign_flips.size:
                solution[active] = candidate
                break
            # Step towards the candidate until the first coefficient reaches 0, then deactivate it.
            current = solution[active]
            step_sizes = current[sign_flips] / (
                current[sign_flips] - candidate[sign_flips]
            )
            solution[active] = current + step_sizes.min() * (candidate - current)
            drop_idx = active[sign_flips[step_sizes.argmin()]]
            solution[drop_idx] = signs[drop_idx] = 0.0
    else:
        warn_not_converged("the lasso", max_steps, "max_steps")
    return _build_model_with_intercept(
        rows, _expand_coefficients(solution / norms, mask)
    )


def _scale_normal_equations(
    products: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the unit-norm normal equations of the features in `mask`, and their original norms."""
    indices = np.flatnonzero(mask)
    norms = np.sqrt(products.diagonal()[indices])
    gram = products[indices][:, indices] / np.outer(norms, norms)
    return gram, products[indices, -1] / norms, norms


def _solve_min_norm(products: np.ndarray, mask: np.ndarray) -> np.ndarray:
    gram, rhs, norms = _scale_normal_equations(products, mask)
    eigvals, eigvecs = np.linalg.eigh(gram)
    nonzero = eigvals > _RANK_TOLERANCE
    solution = (
        eigvecs[:, nonzero] @ (rhs @ eigvecs[:, nonzero] / eigvals[nonzero]) / norms
    )
    # Null-space components do not affect predictions, so project them out to minimise the norm.
    null_basis, _ = np.linalg.qr(eigvecs[:, ~nonzero] / norms[:, None])
    return _expand_coefficients(solution - null_basis @ (solution @ null_basis), mask)


def _expand_coefficients(solution: np.ndarray, mask: np.ndarray) -> np.ndarray:
    coefficients = np.zeros(len(mask))
    coefficients[mask] = solution
    return coefficients


def _build_model_with_intercept(rows: Moments, coefficients: np.ndarray) -> LinearModel:
    return LinearModel(
        coefficients, float(rows.mean[-1] - rows.mean[:-1] @ coefficients)
    )
