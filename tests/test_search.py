"""Test hyperparameter tuning, leaderboards and resuming from the model store."""

from __future__ import annotations

import inspect
import json
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.regression import DecisionTreeRegressor

from courtsight.ml.examples import Examples, Task
from courtsight.ml.families import (
    COMPACT_GRIDS,
    DEFAULT_GRIDS,
    FAMILIES,
    FULL_GRIDS,
    register_family,
    build_param_grid,
)
from courtsight.ml.search import (
    Pair,
    SearchSpace,
    Tuner,
    build_model_scaler_pairs,
    train_missing,
)
from courtsight.ml.store import ModelKey, ModelStore
from courtsight.ml.trees import Forest
from courtsight.plans.forecast_run import ForecastRun, ModelChoice
from courtsight.plans.tasks import DEFENSE, EFFICIENCY, MATCHUP
from courtsight.sources.outputs import Outputs
from tests.helpers import to_sorted_pandas, rmse, list_stored_models

STRIPES_TASK = Task("stripes", "label", ("x", "y"), ("season", "id"))
# Use the default grids with small MLlib models, and only the fold with the longest training window.
SMALL_SEARCH_SPACE = {
    "grids": {
        "forest": build_param_grid(trees=[3], depth=[2, 4]),
        "boosting": build_param_grid(trees=[1, 3], rate=[0.5], depth=[2]),
        "neural": build_param_grid(hidden=[[4]], epochs=[3]),
        "voting": build_param_grid(voting=["soft", "hard"], trees=[3]),
    },
    "fold_widths": [9],
}


@pytest.fixture(scope="module")
def search_dir(spark, one_league, tmp_path_factory):
    """Return an output directory with a small active efficiency model for model comparisons."""
    output_dir = tmp_path_factory.mktemp("search")
    choice = ModelChoice(forests={"eff": {"trees": 5}})
    ForecastRun(spark, one_league, output_dir, choice=choice).model(EFFICIENCY)
    return output_dir


def make_stripes_examples(spark, holdout_label: str = "label") -> Examples:
    """Build examples with labels alternating along x, which only a deep tree or k-NN can fit."""
    df = spark.range(1500).selectExpr(
        "id",
        "int(id % 5 + 1) season",
        "'L' lgid",
        "id / 1500 x",
        "1D y",
        "id div 250 % 2 label",
    )
    df = df.selectExpr(
        "* EXCEPT (label)", f"if(season = 5, {holdout_label}, label) label"
    )
    return Examples.of(STRIPES_TASK, df, stored=True)


def test_families_requiring_refit_are_tuned_by_cross_validation(spark, tmp_path):
    grids = {
        "forest": build_param_grid(trees=[1], depth=[1, 6], features_per_split=["all"])
    }
    grids["neighbors"] = build_param_grid(k=[400, 1])
    store = ModelStore(Outputs(spark, tmp_path))
    search_space = SearchSpace(grids, fold_widths=[4])
    trained_models = train_missing(
        make_stripes_examples(spark),
        build_model_scaler_pairs(list(grids), ["minmax"]),
        store,
        search_space,
    )
    forest_result, knn_result = (
        stored_model.result for stored_model in trained_models.values()
    )
    assert json.loads(forest_result["best_params"])["depth"] == 6
    assert json.loads(knn_result["best_params"]) == {"k": 1}
    assert min(forest_result["best_score"], forest_result["r2"]) > 0.8
    assert min(knn_result["best_score"], knn_result["accuracy"]) > 0.95


@pytest.mark.parametrize("estimator", [DecisionTreeRegressor, DecisionTreeClassifier])
def test_registered_mllib_estimator_is_tuned_and_stored(spark, tmp_path, estimator):
    store = ModelStore(Outputs(spark, tmp_path))
    examples = make_stripes_examples(spark)
    with patch.dict(FAMILIES), patch.dict(DEFAULT_GRIDS):
        register_family("own", estimator(), build_param_grid(maxDepth=[1, 6]))
        train_missing(
            examples, [Pair("own", "standard")], store, SearchSpace(fold_widths=[4])
        )
    stored_model = store.find(ModelKey.of(STRIPES_TASK, "own", "standard"))
    assert json.loads(stored_model.result["best_params"]) == {"maxDepth": 6}

    null_feature_df = examples.holdout.rows.replace(4 / 1500, None, "x")
    scored_pdf = to_sorted_pandas(
        stored_model.forecaster.score(null_feature_df, "output"), "id"
    )
    assert list(scored_pdf.output.isna()) == [True] + [False] * 299
    assert (scored_pdf.output.round() == scored_pdf.label).mean() > 0.9


def test_stored_models_are_reused_until_data_or_grid_change(spark, tmp_path):
    store = ModelStore(Outputs(spark, tmp_path))
    pairs = build_model_scaler_pairs(["ridge"], ["standard"])

    def run_search(examples, search_space=SearchSpace()):
        return train_missing(examples, pairs, store, search_space)[pairs[0]].result

    initial_result = run_search(make_stripes_examples(spark))
    assert run_search(make_stripes_examples(spark)) == initial_result
    assert len(list_stored_models(tmp_path)) == 1

    relabelled_result = run_search(
        make_stripes_examples(spark, holdout_label="1 - label")
    )
    assert relabelled_result["rmse"] > initial_result["rmse"]
    assert relabelled_result["best_score"] == pytest.approx(
        initial_result["best_score"]
    )
    assert (
        run_search(
            make_stripes_examples(spark),
            SearchSpace({"ridge": build_param_grid(alpha=[5])}),
        )["best_score"]
        is None
    )


def test_interrupted_search_resumes_without_repeating_trials(
    spark, tmp_path, monkeypatch
):
    search_space = SearchSpace(
        {"forest": build_param_grid(trees=[1], depth=[1, 6])}, fold_widths=[3]
    )
    original_score = Tuner._score
    scored_trials = []
    failing_trials = {(6, 4)}

    def score_or_fail(tuner, model_name, scalers, settings, folds):
        trial = (settings[0]["depth"], folds[0].test_season)
        if trial in failing_trials:
            raise OSError("stopped")
        scored_trials.append(trial)
        return original_score(tuner, model_name, scalers, settings, folds)

    def run_search(dir_name):
        store = ModelStore(Outputs(spark, tmp_path / dir_name))
        pair = Pair("forest", "None")
        return train_missing(make_stripes_examples(spark), [pair], store, search_space)[
            pair
        ].result

    uninterrupted_result = run_search("at once")
    monkeypatch.setattr(Tuner, "_score", score_or_fail)
    with pytest.raises(OSError, match="stopped"):
        run_search("in two sittings")
    failing_trials.clear()
    assert run_search("in two sittings") == uninterrupted_result
    assert sorted(scored_trials) == [(1, 3), (1, 4), (6, 3), (6, 4)]


@pytest.mark.parametrize("model_name", FAMILIES)
def test_model_family_accepts_all_grid_params(model_name):
    family = FAMILIES[model_name]
    model_fn = Forest if model_name == "forest" else family.fit or family.solve
    for params in [*FULL_GRIDS[model_name], *COMPACT_GRIDS[model_name]]:
        inspect.signature(model_fn).bind_partial(**params)
