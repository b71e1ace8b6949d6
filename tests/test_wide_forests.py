"""Test histogram-based forest training against a brute-force split search on the bootstrap samples."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor

from courtsight.ml import trees
from courtsight.ml.examples import Examples, Task
from courtsight.ml.histograms import compute_bin_edges, draw_bootstrap_sample
from courtsight.ml.pipelines import to_pipeline_model
from courtsight.ml.search import DEFAULT_SEED, fit_one
from courtsight.ml.store import ModelKey, ModelStore, StoredModel
from courtsight.ml.wide_forests import generate_bootstrap_seeds
from courtsight.sources.outputs import Outputs
from tests.helpers import to_sorted_pandas, rmse, collect_sorted_rows

WAVE_TASK = Task(
    "wave", "label", ("x", "rare", "few", "noise", "constant"), ("season", "id")
)


@pytest.fixture(scope="module")
def examples(spark) -> Examples:
    rng, num_rows = np.random.default_rng(3), 4_000
    x, y, noise, error = rng.normal(size=(4, num_rows))
    sparse = y * (rng.random(num_rows) < 0.2)
    discrete = rng.integers(4, size=num_rows)
    data = {
        "id": np.arange(num_rows),
        "season": 1,
        "lgid": "L",
        "x": x,
        "rare": sparse,
        "few": discrete,
    }
    data |= {
        "noise": noise,
        "constant": 2.0,
        "label": np.sin(2 * x) + 2 * sparse + discrete + error / 10,
    }
    return Examples.of(WAVE_TASK, spark.createDataFrame(pa.table(pd.DataFrame(data))))


@pytest.fixture
def always_wide(monkeypatch):
    monkeypatch.setattr(trees, "MIN_WIDE_DRAWS", 0)


def test_large_forest_bypasses_mllib_training(spark, monkeypatch):
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("grown by MLlib")
    )
    df = spark.range(50_000).selectExpr(
        "id", "1 season", "'L' lgid", "id % 4 x", "id % 4 label"
    )
    examples = Examples.of(
        Task("stairs", "label", ("x",), WAVE_TASK.key), df, stored=True
    )
    fitted = fit_one(examples, "forest", "None")
    scored_pdf = to_sorted_pandas(fitted.score(df, "output"))
    assert (
        fitted.model.ensembles[0].getNumTrees == 200
        and scored_pdf.output.between(0, 3).all()
    )
    np.testing.assert_allclose(scored_pdf.output, scored_pdf.label, atol=1e-9)


def test_splits_minimize_squared_error_and_leaves_predict_weighted_mean(
    examples, always_wide
):
    params = {"trees": 3, "depth": 4, "leaf": 60, "features_per_split": "all"}
    nodes = fit_one(examples, "forest", "None", **params).model.nodes
    train_pdf = to_sorted_pandas(
        examples.rows.withColumn("lot", examples.lot(DEFAULT_SEED))
    )
    columns = train_pdf[list(WAVE_TASK.features)].to_numpy().T
    labels = train_pdf.label.to_numpy()
    candidate_splits = [
        column <= edge for column in columns for edge in compute_bin_edges(column)
    ]

    def compute_split_error(weights: np.ndarray, left_mask: np.ndarray) -> float:
        child_weights = (weights * left_mask, weights * ~left_mask)
        if min(w.sum() for w in child_weights) < 60:
            return np.inf
        return sum(
            w @ (labels - np.average(labels, weights=w)) ** 2 for w in child_weights
        )

    def check_subtree(node: int, weights: np.ndarray, depth: int) -> None:
        min_error = (
            min(compute_split_error(weights, mask) for mask in candidate_splits)
            if depth < 4
            else np.inf
        )
        assert nodes.is_leaf[node] == np.isinf(min_error)
        if nodes.is_leaf[node]:
            assert nodes.value[node] == pytest.approx(
                np.average(labels, weights=weights), abs=1e-8
            )
            return
        left_mask = columns[nodes.feature[node]] <= nodes.value[node]
        assert compute_split_error(weights, left_mask) == pytest.approx(
            min_error, rel=1e-8
        )
        check_subtree(node + 1, weights * left_mask, depth + 1)
        check_subtree(nodes.right[node], weights * ~left_mask, depth + 1)

    for root, seed in zip(
        nodes.roots, generate_bootstrap_seeds(DEFAULT_SEED, 3), strict=True
    ):
        indices, counts = draw_bootstrap_sample(
            train_pdf.lot.to_numpy().view(np.uint64), seed
        )
        check_subtree(root, np.bincount(indices, counts, len(train_pdf)), 0)


def test_bootstrap_samples_are_independent_and_match_dataset_size():
    row_hashes = np.random.PCG64(0).random_raw(200_000)
    counts = np.array(
        [
            np.bincount(*draw_bootstrap_sample(row_hashes, seed), len(row_hashes))
            for seed in generate_bootstrap_seeds(1, 20)
        ]
    )
    np.testing.assert_allclose(counts.mean(axis=1), 1, atol=0.01)
    np.testing.assert_allclose(np.cov(counts), np.eye(20), atol=0.02)


def test_forest_is_independent_of_partitioning_and_batch_size(examples, always_wide):
    repartitioned = Examples.of(WAVE_TASK, examples.rows.repartition(3, "x"))
    expected, actual = (
        fit_one(
            dataset, "forest", "None", trees=2, depth=8, batch_mb=batch_mb
        ).model.nodes
        for dataset, batch_mb in ((examples, 256), (repartitioned, 1))
    )
    np.testing.assert_equal(vars(expected), vars(actual))


@pytest.mark.parametrize(("scaler", "split"), [("robust", 2), ("unit", 100)])
def test_reloaded_forest_predictions_match_mllib_exactly(
    spark, examples, always_wide, tmp_path, scaler, split
):
    fitted = fit_one(examples, "forest", scaler, trees=9, split=split)
    key = ModelKey.of(WAVE_TASK, "forest", scaler)
    ModelStore(Outputs(spark, tmp_path)).save(key, StoredModel(fitted))
    loaded = ModelStore(Outputs(spark, tmp_path)).load(key)
    df = examples.rows.selectExpr("* EXCEPT (few)", "if(id = 0, NULL, few) AS few")
    scored_df = loaded.score(df, "output")
    mllib_df = to_pipeline_model(loaded, "output").transform(df)
    assert (
        collect_sorted_rows(scored_df)
        == collect_sorted_rows(mllib_df)
        == collect_sorted_rows(fitted.score(df, "output"))
    )
    scored_pdf = to_sorted_pandas(scored_df, "id")
    assert np.isnan(scored_pdf.output[0])
    assert (
        rmse(scored_pdf.output[1:], scored_pdf.label[1:]) < 0.6 * scored_pdf.label.std()
    )
