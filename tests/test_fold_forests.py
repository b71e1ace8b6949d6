"""Test that random forests on large folds are scored without MLlib models."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor

from courtsight.ml import trees
from courtsight.ml.examples import Examples, Fold, Task
from courtsight.ml.families import build_param_grid
from courtsight.ml.search import SearchSpace, Tuner, build_model_scaler_pairs
from courtsight.runtime import run_concurrently
from tests.test_grid_searches import separate_score

WAVE_TASK = Task("wave", "label", ("x", "y", "few"), ("season", "id"))
SCALERS = ["None", "unit"]


def test_pruned_forest_scores_on_large_fold_match_separate_wide_fits(
    spark, monkeypatch
):
    columns = (
        "id",
        "int(id >= 10000) season",
        "'L' lgid",
        "sin(id) x",
        "cos(7 * id) y",
    )
    df = spark.range(11_000, numPartitions=2).selectExpr(*columns, "id % 5 few")
    examples = Examples.of(WAVE_TASK, df.selectExpr("*", "x * y + x + few label"))
    fold = Fold(1, 0, 1)
    param_grid = build_param_grid(
        trees=[50], depth=[2, 4], split=[2, 2_000], features_per_split=["all"]
    )
    (unscaled_pair, unit_pair), space = build_model_scaler_pairs(
        ["forest"], SCALERS
    ), SearchSpace({"forest": param_grid}, [1])
    with monkeypatch.context() as patch:
        patch.setattr(
            RandomForestRegressor, "fit", lambda *_: pytest.fail("grown by MLlib")
        )
        patch.setattr(
            RandomForestRegressionModel, "load", lambda *_: pytest.fail("loaded")
        )
        trials = Tuner(examples, [unscaled_pair, unit_pair], space).validate(
            "forest", SCALERS
        )

    monkeypatch.setattr(trees, "MIN_WIDE_DRAWS", 0)
    cases = [
        *((unscaled_pair, trial) for trial in trials["None"][1:]),
        (unit_pair, trials["unit"][0]),
    ]
    jobs = [
        partial(separate_score, examples, pair, trial.setting, fold)
        for pair, trial in cases
    ]
    actual_scores = [trial.by_fold[fold] for _, trial in cases]
    assert actual_scores == pytest.approx(run_concurrently(spark, jobs), abs=1e-12)
    assert len(set(actual_scores)) == len(actual_scores)
