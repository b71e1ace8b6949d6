"""Test that boosted trees share data passes across folds and match the scores of separate fits."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import GBTRegressor

from courtsight.ml import fold_boosting
from courtsight.ml.examples import Examples, Fold, Task
from courtsight.ml.families import build_param_grid
from courtsight.ml.search import Pair, SearchSpace, Tuner, build_model_scaler_pairs
from courtsight.runtime import run_concurrently
from tests.test_grid_searches import separate_score

WAVE_TASK = Task("wave", "label", ("x", "rare", "few"), ("season", "id"))
SCALERS = ["None", "unit"]


def cross_validate_boosting(
    examples: Examples, param_grid: list[dict], widths: list[int]
) -> dict:
    space = SearchSpace({"boosting": param_grid}, widths, for_comparison=True)
    return Tuner(
        examples, build_model_scaler_pairs(["boosting"], SCALERS), space
    ).validate("boosting", SCALERS)


def test_all_folds_share_one_pass_per_tree_level(spark, monkeypatch):
    rng = np.random.default_rng(3)
    ids = np.arange(1_500)
    x, y, noise = rng.normal(size=(3, len(ids)))
    sparse = y * (rng.random(len(ids)) < 0.2)
    discrete = rng.integers(1, 5, size=len(ids))
    data = {
        "id": ids,
        "season": ids % 5,
        "lgid": ids % 2,
        "x": x,
        "rare": sparse,
        "few": discrete,
    }
    data["label"] = np.sin(2 * x) + 2 * sparse + discrete + noise / 10
    examples = Examples.of(
        WAVE_TASK, spark.createDataFrame(pa.table(data)), stored=True
    )

    original_summarize = fold_boosting.summarize
    passes = []
    with monkeypatch.context() as patch:
        patch.setattr(
            GBTRegressor, "fit", lambda *_: pytest.fail("a fit for one fold alone")
        )
        patch.setattr(
            fold_boosting,
            "summarize",
            lambda *args: passes.append(1) or original_summarize(*args),
        )
        patch.setattr(fold_boosting, "TREES_PER_CACHE", 2)
        patch.setattr(fold_boosting, "_BINNED_ROWS", 800)
        patch.setattr(fold_boosting, "_MIN_TASK_ROWS", 2_500)
        trials = cross_validate_boosting(
            examples, build_param_grid(trees=[4, 1], rate=[0.5]), [3, 4]
        )
    assert len(passes) == 4 * 3

    cases = [
        ("None", trials["None"][0], Fold(3, 1, 4)),
        ("unit", trials["unit"][1], Fold(4, 0, 4)),
    ]
    jobs = [
        partial(separate_score, examples, Pair("boosting", scaler), trial.setting, fold)
        for scaler, trial, fold in cases
    ]
    actual_scores = [trial.by_fold[fold] for _, trial, fold in cases]
    assert actual_scores == pytest.approx(run_concurrently(spark, jobs), abs=1e-7)


def test_counts_are_exact_for_full_packs_of_max_labels_and_pure_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(fold_boosting, "MAX_CACHED_ROWS", 1)
    columns = (
        "id",
        "int(id >= 70000) season",
        "'L' lgid",
        "int(id % 9999 > 0) x",
        "0 rare",
    )
    df = (
        spark.range(80_000)
        .selectExpr(*columns)
        .selectExpr("*", "1 few", "1e6 + x label")
    )
    trials = cross_validate_boosting(
        Examples.of(WAVE_TASK, df, stored=True),
        build_param_grid(trees=[1], depth=[2]),
        [1],
    )
    assert [trial.mean for (trial,) in trials.values()] == pytest.approx(
        [1, 1], abs=1e-9
    )
