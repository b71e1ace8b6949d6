"""Test that neural networks share data passes across folds and scalers and match separate fits."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest

from courtsight.ml import examples as examples_module
from courtsight.ml.examples import Examples, Fold, Task
from courtsight.ml.lbfgs import minimize_lbfgs, minimize_lbfgs_batch
from courtsight.ml.search import Pair, SearchSpace, Tuner, build_model_scaler_pairs
from courtsight.ml.shared_scans import SharedScans
from courtsight.runtime import run_concurrently
from tests.test_grid_searches import separate_score

CURVE_TASK = Task("curve", "label", ("x", "y"), ("season", "id"))


def test_networks_share_passes_across_folds_and_scalers(spark, monkeypatch):
    monkeypatch.setattr(examples_module, "MAX_PARTITION_ROWS", 500)
    original_run, passes = SharedScans.run, []
    monkeypatch.setattr(
        SharedScans, "run", lambda *args: passes.append(1) or original_run(*args)
    )
    columns = ("id", "int(id % 5) season", "'L' lgid", "id / 1500 x", "sin(id) y")
    df = (
        spark.range(1_500)
        .selectExpr(*columns)
        .selectExpr("*", "9 * x * x + y AS label")
    )
    examples = Examples.of(CURVE_TASK, df, stored=True)
    params = {"hidden": [5], "epochs": 5}

    scalers = ["None", "standard", "maxabs", "unit"]
    space = SearchSpace({"neural": [params]}, [3, 4], for_comparison=True)
    trials = Tuner(
        examples, build_model_scaler_pairs(["neural"], scalers), space
    ).validate("neural", scalers)
    assert [len(trial.scores) for (trial,) in trials.values()] == [3] * 4 and 5 < len(
        passes
    ) < 20

    cases = {"standard": Fold(3, 1, 4), "unit": Fold(4, 0, 4)}
    score_separately = partial(separate_score, examples)
    jobs = [
        partial(score_separately, Pair("neural", scaler), params, fold)
        for scaler, fold in cases.items()
    ]
    actual_scores = [trials[scaler][0].by_fold[fold] for scaler, fold in cases.items()]
    assert actual_scores == pytest.approx(run_concurrently(spark, jobs), abs=1e-7)


def test_converged_lbfgs_run_does_not_affect_rest_of_batch():
    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        return np.cosh(weights).sum(), np.sinh(weights)

    def batch_objective(weights_by_run: dict) -> dict:
        evaluated_runs.append(list(weights_by_run))
        return {
            run_index: objective(weights)
            for run_index, weights in weights_by_run.items()
        }

    start_points = [np.zeros(2), np.array([3.0, -1.0]), np.array([0.1, 5.0])]
    evaluated_runs = []
    actual = minimize_lbfgs_batch(batch_objective, start_points, 4)
    np.testing.assert_equal(
        actual, [minimize_lbfgs(objective, start, 4) for start in start_points]
    )
    assert evaluated_runs[:2] == [[0, 1, 2], [1, 2]]
