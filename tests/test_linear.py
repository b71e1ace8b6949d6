"""Property-based tests for the linear model solvers on rank-deficient problems."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtsight.ml.linear import lasso, least_squares, ridge
from courtsight.ml.moments import Moments
from courtsight.ml.scaling import Scaling
from tests.helpers import fit_numpy_ridge

property_test_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
penalties = st.sampled_from([0.001, 0.1, 1.0, 10.0])


@st.composite
def problems(draw):
    """Generate (features, labels) with mixed scales and constant, all-zero and collinear columns."""
    rng = np.random.default_rng(draw(st.integers(0, 10_000)))
    n_rows = draw(st.sampled_from([1, 3, 8, 200]))
    features = rng.normal(size=(n_rows, 10)) @ rng.normal(size=(10, 10))
    features = features * 10.0 ** rng.integers(-1, 3, 10) + rng.normal(size=10)
    features[:, 0], features[:, 1], features[:, 2] = 3.7, 0.0, 2 * features[:, 3]
    return features, features[:, 3:6].sum(axis=1) + rng.normal(size=n_rows)


@property_test_settings
@given(problems())
def test_merged_and_rescaled_moments_match_full_dataset(problem):
    features, labels = problem
    scaling = Scaling.of("standard", range(10), features.mean(axis=0), np.arange(10))
    merged = Moments.of(features[:1], labels[:1]) + Moments.of(features[1:], labels[1:])
    expected = Moments.of(scaling.transform(features), labels)
    actual = Moments.unpack(merged.pack()).rescaled(scaling)
    np.testing.assert_allclose(actual.pack(), expected.pack(), rtol=1e-9, atol=1e-6)


@property_test_settings
@given(problems())
def test_least_squares_returns_minimum_norm_solution(problem):
    features, labels = problem
    moments = Moments.of(features, labels)
    expected_no_intercept = np.linalg.lstsq(features, labels, rcond=1e-12)[0]
    model = least_squares(moments, intercept=False)
    np.testing.assert_allclose(model.coefficients, expected_no_intercept, atol=1e-5)

    model = least_squares(moments)
    coefficients, intercept = fit_numpy_ridge(features[:, 2:], labels, 0)
    np.testing.assert_allclose(model.coefficients, [0, 0, *coefficients], atol=1e-5)
    assert model.intercept == pytest.approx(intercept, abs=1e-4)


@property_test_settings
@given(problems(), penalties)
def test_ridge_coefficients_and_metrics_match_numpy(problem, alpha):
    features, labels = problem
    moments = Moments.of(features, labels)
    model = ridge(moments, alpha)
    np.testing.assert_allclose(
        model.coefficients, fit_numpy_ridge(*problem, alpha)[0], atol=1e-5
    )
    assert not model.coefficients[:2].any()

    mse = np.mean((model.predict(features) - labels) ** 2)
    assert model.mse(moments) == pytest.approx(mse, abs=1e-7)
    assert model.r2(moments) == (
        pytest.approx(1 - mse / labels.var()) if labels.var() else None
    )


@property_test_settings
@given(problems(), penalties)
def test_lasso_satisfies_kkt_conditions(problem, alpha):
    features, labels = problem
    model = lasso(Moments.of(features, labels), alpha)
    residuals = labels - model.predict(features)
    neg_gradient = residuals @ features / len(labels)
    active = model.coefficients != 0
    assert residuals.mean() == pytest.approx(0, abs=1e-8)
    np.testing.assert_allclose(
        neg_gradient[active], alpha * np.sign(model.coefficients[active]), atol=1e-4
    )
    assert (abs(neg_gradient[~active]) <= alpha + 1e-4).all()
