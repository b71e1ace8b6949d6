"""Tests for scalers and model families on synthetic data with a known signal."""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression

from courtsight.ml import examples as examples_module
from courtsight.ml import margins, shared_scans
from courtsight.ml import trees as trees_module
from courtsight.ml.convergence import NotConverged
from courtsight.ml.examples import Examples, Fold, NoTrainingRows, Task, sliding_folds
from courtsight.ml.families import FAMILIES
from courtsight.ml.forecaster import Forecaster
from courtsight.ml.kernels import KERNELS, Landmarks
from courtsight.ml.pipelines import Scaler, to_pipeline_model
from courtsight.ml.scaling import SCALERS, Scaling, fit_scalings
from courtsight.ml.search import fit_one
from courtsight.ml.store import ModelKey, ModelNotFound, ModelStore, StoredModel
from courtsight.runtime import create_small_dataframe
from courtsight.sources.outputs import Outputs
from tests.helpers import to_sorted_pandas, get_physical_plan, collect_sorted_rows

FEATURES = ["x", "y", "noise", "constant"]
BOWL_TASK = Task("bowl", "bowl", tuple(FEATURES), ("season", "id"))
RING_TASK = replace(BOWL_TASK, name="ring", label="ring")
SLOPE_TASK = replace(BOWL_TASK, name="slope", label="slope")

# A learnable task for each model family. Linear models cannot fit the bowl or ring targets.
LEARNABLE_CASES = {
    "forest": (BOWL_TASK, {"trees": 8, "features_per_split": "all"}),
    "boosting": (BOWL_TASK, {"trees": 6, "rate": 0.5}),
    "kernel": (BOWL_TASK, {}),
    "neural": (BOWL_TASK, {"hidden": [30, 30], "epochs": 100}),
    "linear_svc": (SLOPE_TASK, {}),
    "bayes": (SLOPE_TASK, {}),
    "neighbors": (RING_TASK, {"weights": "distance"}),
    "kernel_svc": (RING_TASK, {}),
    "voting": (SLOPE_TASK, {"voting": "hard"}),
}


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    rng, num_rows = np.random.default_rng(5), 3000
    x, y, noise, error = rng.normal(size=(4, num_rows))
    data = {
        "id": np.arange(num_rows),
        "season": np.arange(num_rows) % 5 + 1,
        "lgid": "L",
    }
    data |= {"x": 100 * x + 500, "y": y, "noise": noise, "constant": 3.7}
    data |= {"bowl": x**2 + y**2 + error / 10, "ring": (x**2 + y**2 > 1.4).astype(int)}
    return pd.DataFrame(data | {"slope": (x - y + error / 4 > 0).astype(int)})


@pytest.fixture(scope="module")
def rows(spark, planted):
    return spark.createDataFrame(pa.table(planted))


@pytest.mark.parametrize("model_name", LEARNABLE_CASES)
def test_model_learns_without_holdout_leakage_and_round_trips(
    spark, planted, rows, tmp_path, model_name
):
    task, params = LEARNABLE_CASES[model_name]
    examples = Examples.of(task, rows, stored=True)
    fitted = fit_one(examples.training, model_name, "standard", **params)
    scored_pdf = to_sorted_pandas(fitted.score(examples.holdout.rows, "output"), "id")
    labels = scored_pdf[task.label]
    threshold = FAMILIES[model_name].threshold
    if threshold is None:
        assert np.mean((scored_pdf.output - labels) ** 2) < 0.25 * labels.var()
    else:
        assert np.mean((scored_pdf.output > threshold) == labels) > 0.85

    # Refit on the same training data with a different row order, partitioning and holdout.
    modified_pdf = planted.sample(frac=1, random_state=0, ignore_index=True)
    modified_pdf.loc[modified_pdf.season == 5, [task.label, "x"]] = 0
    modified_examples = Examples.of(
        task, spark.createDataFrame(pa.table(modified_pdf)).repartition(3)
    )
    store = ModelStore(Outputs(spark, tmp_path))
    key = ModelKey.of(task, model_name, "standard")
    store.save(
        key,
        StoredModel(
            fit_one(modified_examples.training, model_name, "standard", **params)
        ),
    )

    null_feature_df = examples.holdout.rows.replace(float(scored_pdf.y[0]), None, "y")
    rescored_pdf = to_sorted_pandas(
        store.load(key).score(null_feature_df, "output"), "id"
    )
    assert np.isnan(rescored_pdf.output[0])
    np.testing.assert_allclose(
        rescored_pdf.output[1:], scored_pdf.output[1:], atol=1e-7
    )

    if model_name != "neighbors":
        to_pipeline_model(store.load(key), "output").save(str(tmp_path / "pipeline"))
        pipeline_df = PipelineModel.load(str(tmp_path / "pipeline")).transform(
            null_feature_df
        )
        assert "Python" not in get_physical_plan(pipeline_df)
        pd.testing.assert_frame_equal(
            to_sorted_pandas(pipeline_df, "id"), rescored_pdf, rtol=1e-12
        )


@pytest.mark.parametrize(
    "model_name", ["forest", "kernel", "neural", "ridge", "linear_svc"]
)
def test_single_season_raises_no_training_rows(rows, model_name):
    examples = Examples.of(SLOPE_TASK, rows.where("season = 3"), stored=True)
    with pytest.raises(NoTrainingRows):
        fit_one(examples.training, model_name, "None")


def test_kernel_coefficients_are_stable_when_partitions_are_recomputed(
    rows, monkeypatch
):
    examples = Examples.of(BOWL_TASK, rows.repartition(5), stored=True)

    def fit_coefficients() -> np.ndarray:
        return fit_one(
            examples, "kernel", "standard", landmarks=9
        ).model.linear.coefficients

    single_partition_coefficients = fit_coefficients()
    monkeypatch.setattr(examples_module, "MAX_PARTITION_ROWS", 1000)
    monkeypatch.setattr(shared_scans, "FAN_IN", 2)
    cached_coefficients = fit_coefficients()
    np.testing.assert_allclose(
        cached_coefficients, single_partition_coefficients, rtol=1e-9
    )
    # Without caching, every pass recomputes from the source, as it would after executor loss.
    monkeypatch.setattr(shared_scans, "cached", nullcontext)
    np.testing.assert_array_equal(fit_coefficients(), cached_coefficients)


def test_naive_bayes_predicts_null_when_trained_on_one_class(rows):
    examples = Examples.of(SLOPE_TASK, rows.where("slope = 1"), stored=True)
    scored_df = fit_one(examples.training, "bayes", "None").score(
        examples.holdout.rows, "output"
    )
    assert collect_sorted_rows(scored_df.select("output").distinct()) == [(None,)]


@pytest.mark.parametrize("kernel", KERNELS)
def test_kernel_model_jvm_scoring_matches_numpy(rows, kernel):
    examples = Examples.of(BOWL_TASK, rows, stored=True)
    fitted = fit_one(
        examples, "kernel", "minmax", kernel=kernel, coef0=1, landmarks=20, tol=0.01
    )
    scored_df = fitted.score(rows.repartition(2), "output")
    assert "Python" not in get_physical_plan(
        scored_df
    ) and "from_json" not in get_physical_plan(scored_df)
    actual_pdf = to_sorted_pandas(scored_df)
    expected = fitted.model.predict(
        fitted.scaling.transform(actual_pdf[FEATURES].to_numpy())
    )
    np.testing.assert_allclose(actual_pdf.output, expected, rtol=1e-9, atol=1e-9)


def test_deep_forest_averages_trees_across_ensembles(rows):
    params = {"trees": 11, "depth": 9, "batch_mb": 1, "checkpoint_every": 2}
    fitted = fit_one(
        Examples.of(BOWL_TASK, rows, stored=True), "forest", "None", **params
    )
    ensembles = fitted.model.ensembles
    row = fitted.score(rows, "output").first()
    assert {
        (ensemble.getMaxMemoryInMB(), ensemble.getCheckpointInterval())
        for ensemble in ensembles
    } == {(1, 2)}
    features = Vectors.dense([row[name] for name in FEATURES])
    predictions = [
        tree.predict(features) for ensemble in ensembles for tree in ensemble.trees
    ]
    assert len(set(predictions)) == 11 and row.output == pytest.approx(
        np.mean(predictions)
    )


def test_deep_forest_round_trips_and_scores_in_jvm(spark, rows, tmp_path):
    examples = Examples.of(BOWL_TASK, rows, stored=True)
    key = ModelKey.of(BOWL_TASK, "forest", "robust")
    fitted = fit_one(examples, "forest", "robust", trees=3, depth=20, leaf=1)
    ModelStore(Outputs(spark, tmp_path)).save(key, StoredModel(fitted))
    loaded = ModelStore(Outputs(spark, tmp_path)).load(key)
    assert max(loaded.model.depths()) == 20
    scored_df = loaded.score(rows, "output")
    assert collect_sorted_rows(scored_df, "id", "output") == collect_sorted_rows(
        fitted.score(rows, "output"), "id", "output"
    )
    assert "Python" not in get_physical_plan(scored_df)


def test_node_id_caching_does_not_change_deep_forest_predictions(rows, monkeypatch):
    examples = Examples.of(BOWL_TASK, rows, stored=True)
    outputs = {}
    for max_uncached_depth in (14, 15):
        monkeypatch.setattr(trees_module, "MAX_WALKED_DEPTH", max_uncached_depth)
        fitted = fit_one(examples, "forest", "None", trees=3, depth=15, leaf=1)
        cache_node_ids = fitted.model.pipeline.stages[0].getCacheNodeIds()
        outputs[cache_node_ids] = collect_sorted_rows(
            fitted.score(rows, "output"), "id", "output"
        )
    assert outputs[True] == outputs[False]


@pytest.mark.parametrize(
    ("model_name", "limit", "setting"),
    [
        ("kernel_svc", "max_passes", {}),
        ("neural", "max_epochs", {"schedule": "constant"}),
        ("lasso", "max_steps", {}),
    ],
)
def test_fit_warns_when_iteration_limit_is_reached(rows, model_name, limit, setting):
    examples = Examples.of(SLOPE_TASK, rows, stored=True)
    with pytest.warns(NotConverged, match=limit):
        fit_one(examples, model_name, "standard", **setting, **{limit: 1})


def test_kernel_respects_landmark_count_and_derives_gamma_from_all_rows(rows, planted):
    fitted = fit_one(
        Examples.of(BOWL_TASK, rows, stored=True), "kernel", "None", landmarks=7
    )
    assert len(fitted.model.landmarks.points) == 7
    assert 1 / fitted.model.landmarks.gamma == pytest.approx(
        4 * planted[FEATURES].to_numpy().var()
    )


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_linear_svc_converges_to_optimum(rows, planted, penalty):
    examples = Examples.of(SLOPE_TASK, rows, stored=True)
    scaling = Scaling.of("None", FEATURES)
    (model,) = margins.LINEAR_SVC.fit(examples, [scaling], 0, C=0.01, penalty=penalty)
    features = planted[FEATURES].to_numpy()
    signed_labels = 2 * planted.slope.to_numpy() - 1
    dual_coefficients = (
        2
        * 0.01
        * signed_labels
        * np.maximum(1 - signed_labels * model.predict(features), 0)
    )
    assert dual_coefficients.sum() == pytest.approx(0, abs=1e-6)
    if penalty == "l2":
        np.testing.assert_allclose(
            dual_coefficients @ features, model.coefficients, atol=1e-3
        )
    else:
        np.testing.assert_allclose(
            (dual_coefficients @ features)[:2], [1, -1], atol=1e-3
        )
        assert not model.coefficients[2:].any()


def test_logistic_regression_converges_to_optimum(rows, planted):
    scaling = Scaling.of("standard", FEATURES, [500, 0, 0, 3.7], [100, 1, 1, 1])
    (model,) = margins.LOGISTIC.fit(
        Examples.of(SLOPE_TASK, rows, stored=True), [scaling], 0
    )
    features = scaling.transform(planted[FEATURES].to_numpy())
    residuals = planted.slope.to_numpy() - margins.sigmoid(model.predict(features))
    np.testing.assert_allclose(residuals @ features, model.coefficients, atol=1e-3)


@pytest.mark.parametrize("kernel", ["linear", "poly", "rbf"])
def test_nystroem_features_reproduce_kernel_matrix(kernel):
    points = np.random.default_rng(0).normal(size=(20, 4))
    feature_map = Landmarks.among(np.vstack([points, points]), kernel, "auto", 2, 1.0)
    expected = {
        "linear": points @ points.T,
        "poly": (points @ points.T / 4 + 1) ** 2,
        "rbf": np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 4),
    }[kernel]
    features = feature_map.transform(points)
    np.testing.assert_allclose(features @ features.T, expected, atol=1e-7)


@pytest.mark.parametrize(
    "machine", ["LINEAR_SVC", "LOGISTIC", "KERNEL_SVC", "KERNEL_REGRESSOR"]
)
def test_loss_derivatives_match_finite_differences(machine):
    loss_fn = getattr(margins, machine).loss_for(0.7)
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=200)
    outputs = rng.normal(size=200) * 2
    lower, center, upper = (
        loss_fn(labels, outputs + shift) for shift in (-1e-6, 0, 1e-6)
    )
    np.testing.assert_allclose(
        center.slope, (upper.loss - lower.loss) / 2e-6, atol=1e-7
    )
    np.testing.assert_allclose(
        center.curvature, (upper.slope - lower.slope) / 2e-6, atol=1e-7
    )


@pytest.mark.parametrize("kind", SCALERS)
def test_scaler_fits_and_round_trips_as_pipeline_stage(rows, planted, tmp_path, kind):
    stages = [
        Scaler(kind=kind, inputCols=FEATURES),
        LinearRegression(labelCol="bowl", regParam=1),
    ]
    fitted = Pipeline(stages=stages).fit(rows.where("season < 5"))
    fitted.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    actual = collect_sorted_rows(loaded.transform(rows), "id", "prediction", "features")
    assert actual == collect_sorted_rows(
        fitted.transform(rows), "id", "prediction", "features"
    )
    scaling = fit_scalings(rows, FEATURES, [kind], [(1, 5)])[kind, (1, 5)]
    scaled = scaling.transform(planted[FEATURES].to_numpy())
    np.testing.assert_allclose([row[2].toArray() for row in actual], scaled, atol=1e-12)


def test_scalers_fit_only_on_their_season_range(spark):
    data = [
        (1, 1.0, 3.7),
        (1, 2.0, 3.7),
        (2, 4.0, 3.7),
        (2, 10.0, 3.7),
        (3, -20.0, 4.7),
    ]
    df = create_small_dataframe(spark, data, "season int, x double, constant double")
    scalings = fit_scalings(df, ["x", "constant"], SCALERS, [(1, 3), (8, 9)])
    x, constant = np.array(data)[:, 1:].T
    expected = {
        "None": (x, constant),
        "standard": ((x - 4.25) / np.sqrt(12.1875), constant - 3.7),
        "minmax": ((x - 1) / 9, constant - 3.7),
        "robust": ((x - 3) / 3.75, constant - 3.7),
        "maxabs": (x / 10, constant / 3.7),
        "unit": (x, constant) / np.hypot(x, constant),
    }
    for kind, columns in expected.items():
        scaling = scalings[kind, (1, 3)]
        np.testing.assert_allclose(
            np.array(scaling.apply(df).collect())[:, 1:].T, columns
        )
        np.testing.assert_allclose(scaling.transform(np.array(data)[:, 1:]).T, columns)
    for kind in ("standard", "minmax", "robust", "maxabs"):
        assert (
            collect_sorted_rows(scalings[kind, (8, 9)].apply(df), "x") == [(None,)] * 5
        )


def test_sliding_folds_train_on_preceding_seasons():
    folds = sliding_folds(range(1, 10))
    assert (len(folds), folds[0]) == (25, Fold(3, 0, 3))
    assert sliding_folds([1, 6], widths=[3, 5]) == [Fold(5, 1, 6)]


def test_store_overwrites_by_key_and_ignores_partial_writes(spark, tmp_path):
    def make_stored_model(center: float) -> StoredModel:
        return StoredModel(Forecaster(Scaling.of("robust", ["x"], center), None))

    store = ModelStore(Outputs(spark, tmp_path))
    robust_key, minmax_key = (
        ModelKey("t", "y", "ridge", scaler) for scaler in ("robust", "minmax")
    )
    for key, center in ((robust_key, 1), (minmax_key, 2), (robust_key, 3)):
        store.save(key, make_stored_model(center))
    assert [store.load(key).scaling.center[0] for key in (robust_key, minmax_key)] == [
        3,
        2,
    ]

    partial_dir = tmp_path / "models/t/y/lasso/None/v00000001"
    partial_dir.mkdir(parents=True)
    (partial_dir / "model.json").write_text('{"$class": ')
    with pytest.raises(ModelNotFound, match="t/y/lasso/None"):
        store.load(ModelKey("t", "y", "lasso", "None"))
