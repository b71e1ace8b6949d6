"""Test vectorized forest scoring against a row-by-row tree traversal."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from courtsight.ml.scaling import Scaling
from courtsight.ml.tree_nodes import TreeNodes
from courtsight.ml.trees import WideTrees
from tests.helpers import collect_sorted_rows


def random_forest(trees: int, depth: int, split_probability: float) -> TreeNodes:
    rng, nodes = np.random.default_rng(depth), []

    def build_subtree(remaining_depth: int) -> int:
        node_id = len(nodes)
        nodes.append([rng.integers(3), rng.normal(), node_id])
        if remaining_depth and rng.random() < split_probability:
            build_subtree(remaining_depth - 1)
            nodes[node_id][2] = build_subtree(remaining_depth - 1)
        return node_id

    roots = np.array([build_subtree(depth) for _ in range(trees)])
    return TreeNodes(np.full(trees, 1 / trees), roots, *map(np.array, zip(*nodes)))


def reference_prediction(forest: TreeNodes, point) -> float:
    total = 0.0
    for node in forest.roots:
        while forest.right[node] != node:
            go_left = point[forest.feature[node]] <= forest.value[node]
            node = node + 1 if go_left else forest.right[node]
        total += forest.value[node]
    return total / len(forest.roots)


@pytest.mark.parametrize(
    ("depth", "chance"), [(0, 1), (1, 0.5), (5, 0.8), (8, 0.8), (8, 1)]
)
@pytest.mark.parametrize("size", [0, 1, 61])
def test_vectorized_predictions_match_row_by_row_traversal(depth, chance, size):
    forest = random_forest(19, depth, chance)
    values = [*forest.value[:20], np.nan, np.inf, -np.inf]
    points = np.random.default_rng(0).choice(values, (size, 3))
    assert forest.mean_prediction(points.T).tolist() == [
        reference_prediction(forest, point) for point in points
    ]


def test_peak_memory_is_well_below_one_byte_per_split_per_row():
    forest = random_forest(200, 5, 1)
    columns = np.random.default_rng(0).normal(size=(3, 10_000))
    tracemalloc.start()
    try:
        forest.mean_prediction(columns)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < np.count_nonzero(~forest.is_leaf) * 10_000 / 3


def test_output_is_null_only_when_a_feature_is_null(spark):
    forest = random_forest(3, 3, 1)
    rows = [
        (0, 0.5, 1, 0.0),
        (1, np.nan, -1, 0.0),
        (2, None, 1, 0.0),
        (3, 0.5, None, 0.0),
    ]
    df = spark.createDataFrame(rows, "id int, a double, b int, c double").coalesce(1)
    scored_df = WideTrees(None, nodes=forest).score(
        df, Scaling.of("None", list("abc")), "output"
    )
    expected = [
        reference_prediction(forest, rows[0][1:]),
        reference_prediction(forest, rows[1][1:]),
        None,
        None,
    ]
    assert collect_sorted_rows(scored_df, "id", "output") == list(enumerate(expected))
