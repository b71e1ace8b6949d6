"""Nystroem kernel approximation using a small set of landmark rows (Williams and Seeger, 2001).

An exact kernel method compares every pair of rows. With landmarks, every row still contributes to
the loss, at a constant cost per row.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from courtsight.functions.arithmetic import to_sql_double
from courtsight.ml.forecaster import FormulaModel
from courtsight.ml.linear import LinearModel

LANDMARKS = 128
KERNELS = ("linear", "poly", "rbf", "sigmoid")

# Eigenvalues below this fraction of the largest magnitude would only amplify rounding error.
_EIGENVALUE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Landmarks:
    """A feature map whose dot products approximate a kernel."""

    points: np.ndarray
    kernel: str
    gamma: float
    degree: int
    coef0: float
    whitening: np.ndarray | None = None

    @classmethod
    def among(
        cls,
        points: np.ndarray,
        kernel: str = "rbf",
        gamma: str | float = "scale",
        degree: int = 3,
        coef0: float = 0.0,
        variance: float = 1.0,
    ) -> Landmarks:
        """Fit the feature map on the landmark `points`.

        `gamma` is a number, 'auto' for 1 / n_features, or 'scale' for 1 / (n_features * variance).
        """
        if kernel not in KERNELS:
            raise ValueError(f"unknown kernel '{kernel}'; choose from {KERNELS}")
        if isinstance(gamma, str):
            gamma = 1 / (
                points.shape[1] * {"auto": 1.0, "scale": variance or 1.0}[gamma]
            )
        feature_map = cls(points, kernel, float(gamma), degree, coef0)
        eigenvalues, eigenvectors = np.linalg.eigh(
            feature_map.similarities(feature_map.points)
        )
        mask = abs(eigenvalues) > _EIGENVALUE_TOLERANCE * abs(eigenvalues).max()
        return replace(
            feature_map,
            whitening=eigenvectors[:, mask] / np.sqrt(abs(eigenvalues[mask])),
        )

    def similarities(self, features: np.ndarray) -> np.ndarray:
        """Compute the kernel between each row and each landmark."""
        gram = features @ self.points.T
        if self.kernel == "linear":
            return gram
        if self.kernel == "rbf":
            gram *= 2
            gram -= (features**2).sum(axis=1)[:, None] + (self.points**2).sum(axis=1)
            np.minimum(gram, 0.0, out=gram)
            gram *= self.gamma
            return np.exp(gram, out=gram)
        gram *= self.gamma
        gram += self.coef0
        return (
            _power(gram, self.degree)
            if self.kernel == "poly"
            else np.tanh(gram, out=gram)
        )

    def formula(self, row: str, landmark: str) -> str:
        """Build the SQL kernel expression for two arrays whose leading elements are features."""
        pairs = [
            (f"{row}[{i}]", f"{landmark}[{i}]") for i in range(self.points.shape[1])
        ]
        gamma = to_sql_double(self.gamma)
        if self.kernel == "rbf":
            return f"exp(-{gamma} * ({' + '.join(f'pow({x} - {y}, 2)' for x, y in pairs)}))"
        dot = f"({' + '.join(f'{x} * {y}' for x, y in pairs)})"
        affine = f"{gamma} * {dot} + {to_sql_double(self.coef0)}"
        nonlinear_exprs = {
            "poly": f"pow({affine}, {self.degree})",
            "sigmoid": f"tanh({affine})",
        }
        return nonlinear_exprs.get(self.kernel, dot)

    def transform(self, features: np.ndarray) -> np.ndarray:
        """Map features to the space in which a linear model approximates a kernel model."""
        return self.similarities(features) @ self.whitening


@dataclass(frozen=True)
class KernelModel(FormulaModel):
    """A linear model over kernel similarities to the landmarks."""

    landmarks: Landmarks
    linear: LinearModel

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.linear.predict(self.landmarks.similarities(features))

    def formula(self, feature_cols: Sequence[str]) -> str:
        # Embed the landmarks and weights as one literal so the query plan does not grow with them.
        table = np.column_stack(
            [self.landmarks.points, self.linear.coefficients]
        ).tolist()
        landmarks_sql = f"from_json('{json.dumps(table)}', 'array<array<double>>')"
        term = f"_mark[{len(feature_cols)}] * {self.landmarks.formula('_row', '_mark')}"
        intercept = to_sql_double(self.linear.intercept)
        total = (
            f"aggregate({landmarks_sql}, {intercept}, (_sum, _mark) -> _sum + {term})"
        )
        return f"transform(array(array({', '.join(feature_cols)})), _row -> {total})[0]"


def _power(values: np.ndarray, degree: float) -> np.ndarray:
    """Raise `values` to `degree`, using much faster repeated multiplication for integer degrees."""
    if degree < 2 or degree % 1:
        return values**degree
    power = values * values
    for _ in range(int(degree) - 2):
        power *= values
    return power
