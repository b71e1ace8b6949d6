"""Test window- and join-based forest pruning against row-by-row tree traversal."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col

from courtsight.ml.pruning import PruningSpec, cut_back, score_pruned_forests
from tests.helpers import rmse, collect_sorted_rows

POINTS = np.random.default_rng(0).normal(size=(150, 3))
LABELS = np.sin(2 * POINTS[:, 0]) + POINTS[:, 1] * POINTS[:, 2]


@pytest.fixture(scope="module")
def rows(spark):
    table = pa.table(
        {"key": range(len(POINTS)), "features": list(POINTS), "label": LABELS}
    )
    df = spark.createDataFrame(table).coalesce(1)
    return df.withColumn("features", array_to_vector(col("features")))


@pytest.fixture(scope="module")
def groves(rows):
    return [
        RandomForestRegressor(numTrees=n, maxDepth=9, seed=n).fit(rows) for n in (3, 2)
    ]


@pytest.fixture(scope="module")
def trees(groves, tmp_path_factory) -> list[dict]:
    """Return a mapping from node ID to node data for each tree."""
    nodes_by_tree = {}
    for forest_index, forest in enumerate(groves):
        model_dir = tmp_path_factory.mktemp("grove") / "model"
        forest.save(str(model_dir))
        for row in pq.read_table(model_dir / "data").to_pylist():
            nodes_by_tree.setdefault((forest_index, row["treeID"]), {})[
                row["nodeData"]["id"]
            ] = row["nodeData"]
    return [nodes_by_tree[tree_key] for tree_key in sorted(nodes_by_tree)]


def reference_predictions(trees: list[dict], spec: PruningSpec) -> np.ndarray:
    def predict(nodes: dict, point: np.ndarray) -> float:
        node = nodes[0]
        for _ in range(spec.depth):
            if node["leftChild"] >= 0 and node["rawCount"] >= spec.split:
                feature, (threshold,), _ = node["split"].values()
                node = nodes[
                    node["leftChild" if point[feature] <= threshold else "rightChild"]
                ]
        return node["prediction"]

    return np.mean(
        [[predict(nodes, point) for point in POINTS] for nodes in trees[: spec.trees]],
        0,
    )


def test_pruned_forest_scores_match_reference(rows, groves, trees):
    specs = [
        PruningSpec(*params)
        for params in product([1, 4, 5], [0, 1, 4, 7, 30], [0, 10, 1_000])
    ]
    expected_r2 = [
        1 - rmse(reference_predictions(trees, spec), LABELS) ** 2 / LABELS.var()
        for spec in specs
    ]
    assert score_pruned_forests(groves, rows, specs) == pytest.approx(expected_r2)


@pytest.mark.parametrize("condition", ["key < 0", "key = 0"])
def test_score_is_none_without_label_variance(rows, groves, condition):
    assert score_pruned_forests(
        groves[:1], rows.filter(condition), [PruningSpec(3, 2, 0)]
    ) == [None]


@pytest.mark.parametrize("split", [10, 1_000])
def test_pruned_forest_predictions_match_reference(spark, rows, groves, trees, split):
    pruned_forest = cut_back(spark, groves[0], split)
    actual = [
        value
        for _, value in collect_sorted_rows(
            pruned_forest.transform(rows), "key", "prediction"
        )
    ]
    np.testing.assert_allclose(
        actual, reference_predictions(trees, PruningSpec(3, 30, split))
    )
    assert pruned_forest.totalNumNodes < groves[0].totalNumNodes
