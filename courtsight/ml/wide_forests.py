"""Histogram-based training of random forests with many shallow trees on large datasets.

Trees are grown level-wise, one level per pass. Histograms are computed only for the smaller of two
siblings; the larger one's are derived by subtraction. The result is a standard MLlib model.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import SparkSession

from courtsight.ml.examples import Examples
from courtsight.ml.histograms import (
    BINS,
    BinnedExamples,
    NodeLocation,
    SplitCondition,
    binned_examples,
)
from courtsight.ml.pruning import SAVED_NODES_SCHEMA, PruningSpec
from courtsight.ml.tree_nodes import TreeNodes
from courtsight.runtime import (
    new_scratch_path,
    run_concurrently,
    create_small_dataframe,
)
from courtsight.sources.folders import Folder

# Number of candidate features per split, keyed by MLlib's featureSubsetStrategy.
FEATURES_PER_SPLIT = {
    "all": lambda width: width,
    "onethird": lambda width: math.ceil(width / 3),
    "sqrt": lambda width: math.ceil(math.sqrt(width)),
}

_BYTES_PER_BIN = 16


@dataclass
class _Node:
    """A tree node with its sample count (`rows`), quantized label sum (`steps`) and split gain."""

    place: NodeLocation
    rows: int = 0
    steps: int = 0
    gain: float = -1.0
    children: Sequence[_Node] = ()


def fit_wide_forests(
    forest: RandomForestRegressor, examples: Examples, tree_counts: Sequence[int]
) -> list[RandomForestRegressionModel]:
    """Fit one model per tree count.

    Uses the estimator's depth, leaf size, feature subset strategy, memory limit and seed. A tree
    depends only on its index, so each smaller forest is a prefix of the largest.
    """
    binned, roots = _grow_trees(forest, examples, max(tree_counts))
    width = len(binned.edges)
    trees = [_serialize_subtree(binned, root) for root in roots]
    spark = examples.rows.sparkSession
    estimators = (forest.copy().setNumTrees(n) for n in tree_counts)
    builders = [
        partial(_build_mllib_model, spark, rf, width, trees[: rf.getNumTrees()])
        for rf in estimators
    ]
    return run_concurrently(spark, builders)


def fit_pruned_wide_forests(
    forest: RandomForestRegressor, examples: Examples, specs: Sequence[PruningSpec]
) -> list[TreeNodes]:
    """Fit a forest and return its nodes for each pruning spec, skipping the MLlib save and load."""
    binned, roots = _grow_trees(forest, examples, max(spec.trees for spec in specs))
    return [_build_pruned_nodes(binned, roots, spec) for spec in specs]


def generate_bootstrap_seeds(seed: int, trees: int) -> list[int]:
    """Return an odd bootstrap sampling seed for each tree."""
    return [
        value | 1 for value in np.random.PCG64(seed % 2**64).random_raw(trees).tolist()
    ]


def _grow_trees(
    forest: RandomForestRegressor, examples: Examples, trees: int
) -> tuple[BinnedExamples, list[_Node]]:
    width = len(examples.task.features)
    seed = forest.getSeed()
    roots = [
        _Node(NodeLocation((), tree_seed))
        for tree_seed in generate_bootstrap_seeds(seed, trees)
    ]
    bytes_per_tree = width * BINS * _BYTES_PER_BIN << forest.getMaxDepth()
    batch_size = max(1, (forest.getMaxMemoryInMB() << 20) // bytes_per_tree)
    with binned_examples(examples, seed) as binned:
        for start in range(0, len(roots), batch_size):
            _grow_levels(forest, binned, roots[start : start + batch_size])
    return binned, roots


def _grow_levels(
    forest: RandomForestRegressor, binned: BinnedExamples, roots: Sequence[_Node]
) -> None:
    level, hists = roots, binned.histograms([root.place for root in roots])
    for root in roots:
        root.rows, root.steps = hists[root.place][0].sum(axis=0).tolist()
    for depth in range(1, forest.getMaxDepth() + 1):
        for node in level:
            _split(forest, node, hists[node.place], binned.step)
        parents = [node for node in level if node.children]
        if not parents or depth == forest.getMaxDepth():
            return
        siblings = [
            sorted(node.children, key=lambda child: child.rows) for node in parents
        ]
        parent_hists = hists
        hists = binned.histograms([smaller.place for smaller, _ in siblings])
        for parent, (smaller, larger) in zip(parents, siblings):
            hists[larger.place] = parent_hists[parent.place] - hists[smaller.place]
        level = [child for node in parents for child in node.children]


def _split(
    forest: RandomForestRegressor, node: _Node, hist: np.ndarray, label_step: float
) -> None:
    """Split a node in place to maximize variance reduction over a random feature subset."""
    (path, tree_seed), width = node.place, len(hist)
    rng = np.random.default_rng(
        [tree_seed, len(path), *(condition.above for condition in path)]
    )
    subset_size = FEATURES_PER_SPLIT[forest.getFeatureSubsetStrategy()](width)
    features = np.sort(rng.permutation(width)[:subset_size])
    left_totals = hist[features].cumsum(axis=1)
    counts, label_sums = np.moveaxis(
        [left_totals, left_totals[:, -1:] - left_totals], -1, 0
    )
    means = label_sums / np.maximum(counts, 1)
    gains = (counts / max(node.rows, 1)).prod(axis=0) * np.square(means[0] - means[1])
    gains[counts.min(axis=0) < forest.getMinInstancesPerNode()] = 0
    subset_idx, bin_idx = divmod(int(gains.argmax()), BINS)
    if gains[subset_idx, bin_idx] > 0:
        node.gain = float(gains[subset_idx, bin_idx]) * label_step * label_step
        sides = zip(
            (False, True),
            counts[:, subset_idx, bin_idx].tolist(),
            label_sums[:, subset_idx, bin_idx].tolist(),
        )
        node.children = [
            _Node(
                NodeLocation(
                    (*path, SplitCondition(int(features[subset_idx]), bin_idx, above)),
                    tree_seed,
                ),
                *stats,
            )
            for above, *stats in sides
        ]


def _build_pruned_nodes(
    binned: BinnedExamples, roots: Sequence[_Node], spec: PruningSpec
) -> TreeNodes:
    nodes = []

    def append_subtree(node: _Node) -> int:
        node_id = len(nodes)
        nodes.append((0, binned.mean_label(node.rows, node.steps), node_id))
        if (
            node.children
            and len(node.place.path) < spec.depth
            and node.rows >= spec.split
        ):
            feature, bin_idx, _ = node.children[0].place.path[-1]
            _, right_id = map(append_subtree, node.children)
            nodes[node_id] = (feature, binned.edges[feature][bin_idx], right_id)
        return node_id

    root_ids = np.array([append_subtree(root) for root in roots[: spec.trees]])
    return TreeNodes(
        np.full(spec.trees, 1 / spec.trees), root_ids, *map(np.array, zip(*nodes))
    )


def _serialize_subtree(
    binned: BinnedExamples, node: _Node, node_id: int = 0
) -> list[tuple]:
    """Serialize a subtree depth-first. Squared labels are never summed, so impurities are NaN."""
    mean = binned.mean_label(node.rows, node.steps)
    descendants = []
    split_fields = (-1, -1, (-1, [], -1))
    if node.children:
        left, right = node.children
        feature, bin_idx, _ = left.place.path[-1]
        descendants = _serialize_subtree(binned, left, node_id + 1)
        split_fields = (
            node_id + 1,
            node_id + 1 + len(descendants),
            (feature, [binned.edges[feature][bin_idx]], -1),
        )
        descendants += _serialize_subtree(binned, right, split_fields[1])
    impurity_stats = [node.rows, node.rows * mean, math.nan]
    return [
        (node_id, mean, math.nan, impurity_stats, node.rows, node.gain, *split_fields),
        *descendants,
    ]


def _build_mllib_model(
    spark: SparkSession,
    forest: RandomForestRegressor,
    width: int,
    trees: Sequence[list[tuple]],
) -> RandomForestRegressionModel:
    """Write the trees in MLlib's persistence format and load them back as a model."""
    shared_params = (
        "impurity",
        "maxDepth",
        "minInstancesPerNode",
        "maxMemoryInMB",
        "seed",
    )

    def build_metadata(model_type: str, *extra_params: str) -> str:
        params = {
            name: forest.getOrDefault(name) for name in (*shared_params, *extra_params)
        }
        header = {
            "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
            "timestamp": 0,
        }
        header |= {"sparkVersion": spark.version, "uid": forest.uid}
        sizes = {"numFeatures": width, "numTrees": len(trees)}
        return json.dumps(
            {**header, **sizes, "paramMap": params, "defaultParamMap": {}}
        )

    forest_metadata = build_metadata(
        "RandomForest", "numTrees", "featureSubsetStrategy", "predictionCol"
    )
    tree_metadata = build_metadata("DecisionTree")
    node_rows = [(tree_id, node) for tree_id, tree in enumerate(trees) for node in tree]
    tree_rows = [(tree_id, tree_metadata, 1.0) for tree_id in range(len(trees))]
    model_dir = Folder(spark, new_scratch_path(spark, "forest"))

    def write(
        name: str, rows: list[tuple], schema: str, file_format: str = "parquet"
    ) -> None:
        create_small_dataframe(spark, rows, schema).coalesce(1).write.save(
            (model_dir / name).path, file_format
        )

    writers = [
        lambda: write("data", node_rows, SAVED_NODES_SCHEMA),
        lambda: write(
            "treesMetadata", tree_rows, "treeID int, metadata string, weights double"
        ),
        lambda: write("metadata", [(forest_metadata,)], "value string", "text"),
    ]
    try:
        run_concurrently(spark, writers)
        return RandomForestRegressionModel.load(model_dir.path)
    finally:
        model_dir.remove()
