"""Test grid searches that share computation against separate fits per parameter set and fold."""

from __future__ import annotations

import json
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from courtsight.ml import margins
from courtsight.ml.examples import Examples, Fold, Task, sliding_folds
from courtsight.ml.families import FAMILIES, build_param_grid
from courtsight.ml.search import (
    Pair,
    SearchSpace,
    Tuner,
    fit_one,
    build_model_scaler_pairs,
    train_missing,
)
from courtsight.ml.shared_scans import SharedScans
from courtsight.ml.store import ModelStore
from courtsight.plans.tasks import EFFICIENCY
from courtsight.runtime import run_concurrently
from courtsight.sources.outputs import Outputs
from tests.helpers import to_sorted_pandas, rmse

WAVES_TASK = Task("waves", "label", ("x", "y", "z"), ("season", "id"))
NESTED_PARAMS = {"depth": 7, "leaf": 1, "grove": 2, "features_per_split": "all"}


@pytest.fixture(scope="module")
def waves(spark) -> Examples:
    """Generate ten seasons with a noisy nonlinear boundary and feature drift so every fold differs."""
    x, y, z, noise = np.random.default_rng(0).normal(size=(4, 800))
    data = pd.DataFrame(
        {"id": range(800), "season": np.arange(800) % 10 + 1, "y": y, "z": z}
    )
    data = data.assign(lgid=data.id // 10 % 2, x=5 * x + data.season)
    data["label"] = (np.sin(2 * x) + y + noise / 2 > 0).astype(int)
    return Examples.of(WAVES_TASK, spark.createDataFrame(pa.table(data)))


def separate_score(examples: Examples, pair: Pair, setting: dict, fold: Fold) -> float:
    """Fit one parameter set on a single fold and return its test R-squared or accuracy."""
    model = fit_one(examples.within(fold.training_span), *pair, **setting)
    predictions = to_sorted_pandas(
        model.score(examples.within(fold.test_span).rows, "output")
    )
    labels = predictions[examples.task.label]
    threshold = FAMILIES[pair.model_name].threshold
    if threshold is None:
        return 1 - rmse(predictions.output, labels) ** 2 / labels.var(ddof=0)
    return ((predictions.output > threshold) == labels).mean()


@pytest.mark.parametrize(
    ("model_name", "settings"),
    [
        (
            "kernel",
            build_param_grid(
                C=[0.1, 100.0], kernel=["poly"], coef0=[1], landmarks=[12]
            ),
        ),
        (
            "kernel_svc",
            build_param_grid(
                C=[1000.0, 1.0], kernel=["sigmoid", "rbf"], landmarks=[12]
            )[::3],
        ),
        ("linear_svc", build_param_grid(C=[0.01], penalty=["l1", "l2"])),
        ("boosting", build_param_grid(trees=[3, 1], depth=[2], rate=[0.5])),
        (
            "forest",
            build_param_grid(
                trees=[3], depth=[2, 5], leaf=[1], features_per_split=["all"]
            ),
        ),
        ("forest", build_param_grid(trees=[3], depth=[4], split=[2, 60])),
        (
            "forest",
            [
                NESTED_PARAMS | {"trees": 2, "depth": None},
                NESTED_PARAMS | {"trees": 4, "split": 25},
            ],
        ),
        ("voting", build_param_grid(voting=["soft", "hard"], trees=[3], depth=[2])),
        (
            "neighbors",
            [{"k": 1}, {"k": 5, "weights": "distance", "metric": "chebyshev"}],
        ),
        ("neighbors", build_param_grid(k=[3], metric=["manhattan"], everywhere=[True])),
        ("bayes", build_param_grid()),
    ],
)
def test_grid_search_scores_match_separate_fits(spark, waves, model_name, settings):
    pairs = build_model_scaler_pairs([model_name], ["minmax", "unit"])
    space = SearchSpace({model_name: settings}, [8], for_comparison=True)
    trials = Tuner(waves.training, pairs, space).validate(
        model_name, ["minmax", "unit"]
    )
    folds = sliding_folds(range(1, 10), [8])
    cases = [
        (pair, trial, fold)
        for pair, fold in zip(pairs, folds)
        for trial in trials[pair.scaler]
    ]
    jobs = [
        partial(separate_score, waves, pair, trial.setting, fold)
        for pair, trial, fold in cases
    ]
    actual_scores = [trial.by_fold[fold] for _, trial, fold in cases]
    assert actual_scores == pytest.approx(run_concurrently(spark, jobs), abs=1e-6)


@pytest.mark.parametrize(
    ("pair", "settings"),
    [
        (Pair("forest", "None"), build_param_grid(trees=[2], depth=[2])),
        (Pair("kernel", "standard"), build_param_grid(C=[0.01, 1.0], landmarks=[8])),
    ],
)
def test_best_score_is_mean_over_all_25_folds(spark, waves, tmp_path, pair, settings):
    space = SearchSpace({pair.model_name: settings}, for_comparison=True)
    result = train_missing(waves, [pair], ModelStore(Outputs(spark, tmp_path)), space)[
        pair
    ].result
    score_best_params = partial(
        separate_score, waves, pair, json.loads(result["best_params"])
    )
    scores = run_concurrently(
        spark,
        [partial(score_best_params, fold) for fold in sliding_folds(range(1, 10))],
    )
    assert len(scores) == 25 and result["best_score"] == pytest.approx(
        np.mean(scores), abs=1e-7
    )


def test_pass_count_does_not_scale_with_folds_scalers_or_grid_size(waves, monkeypatch):
    original_run, passes = SharedScans.run, []
    monkeypatch.setattr(
        SharedScans, "run", lambda *args: passes.append(1) or original_run(*args)
    )

    def run_search(
        widths: list[int], scalers: list[str], c_values: list[float]
    ) -> tuple[int, list]:
        passes.clear()
        space = SearchSpace(
            {"kernel": build_param_grid(C=c_values, landmarks=[12])}, widths
        )
        tuner = Tuner(
            waves.training, build_model_scaler_pairs(["kernel"], scalers), space
        )
        trials = tuner.validate("kernel", scalers)
        return len(passes), [
            trial.scores for scaler in scalers for trial in trials[scaler]
        ]

    baseline_passes, baseline_scores = run_search(
        [9], ["standard", "unit"], [0.1, 10.0]
    )
    large_search_passes, large_search_scores = run_search(
        range(3, 8), ["standard", "unit", "minmax"], [0.1, 1.0, 10.0]
    )
    assert (
        np.shape(large_search_scores) == (9, 25)
        and large_search_passes <= baseline_passes + 4
    )

    monkeypatch.setattr(margins, "MAX_KERNEL_BYTES", 1)
    sequential_passes, sequential_scores = run_search(
        [9], ["standard", "unit"], [0.1, 10.0]
    )
    assert sequential_scores == baseline_scores and sequential_passes > baseline_passes
