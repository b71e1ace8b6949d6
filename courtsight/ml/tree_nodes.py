"""Array representation of tree models, for operations beyond MLlib's row-at-a-time scoring.

Round-robin scoring finds the leaves each team can reach from either side of a matchup, which avoids
materializing a row per pairing. Large tables are scored faster by evaluating each split condition
on a whole column at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import SparkSession

from courtsight.operators.round_robin import Factors
from courtsight.runtime import new_scratch_path, run_concurrently
from courtsight.sources.folders import Folder

# The nodes are sent to every task, at 20 bytes each.
MAX_NODES = 4_000_000

# Small enough for the trees' bitmasks over a batch of rows to fit in the CPU cache.
_TREES_PER_BATCH = 16

Ensemble = RandomForestRegressionModel | GBTRegressionModel


@dataclass(frozen=True)
class TreeNodes:
    """A weighted sum of trees, with nodes indexed in depth-first order.

    A row goes to the left child (the next node) if its `feature` is at most `value`, and to `right`
    otherwise. For a leaf, `right` is its own index and `value` is its prediction.
    """

    weights: np.ndarray
    roots: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    right: np.ndarray

    @property
    def is_leaf(self) -> np.ndarray:
        """Boolean mask of the leaf nodes."""
        return self.right == np.arange(len(self.right))

    def mean_prediction(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return the mean tree prediction per row of `columns`. Tree depth must be at most eight.

        Each distinct split condition is evaluated once and stored as a bitmask, one bit per row.
        """
        num_rows, (*levels, leaves) = len(columns[0]), self._levels()
        split_nodes = np.flatnonzero(~self.is_leaf)
        conditions = list(
            zip(self.feature[split_nodes].tolist(), self.value[split_nodes].tolist())
        )
        mask_ids = {
            condition: mask_id for mask_id, condition in enumerate(set(conditions), 1)
        }
        node_mask_ids = np.zeros(len(self.right), np.intp)
        node_mask_ids[split_nodes] = [mask_ids[condition] for condition in conditions]
        right_masks = np.zeros((len(mask_ids) + 1, math.ceil(num_rows / 8)), np.uint8)
        for (feature, threshold), mask_id in mask_ids.items():
            right_masks[mask_id] = ~np.packbits(columns[feature] <= threshold)

        total = np.zeros(num_rows)
        for start in range(0, len(leaves), _TREES_PER_BATCH):
            trees = slice(start, start + _TREES_PER_BATCH)
            leaf_indices = np.zeros((len(leaves[trees]), num_rows), np.uint8)
            for mask in _compute_branch_masks(
                right_masks[node_mask_ids[nodes[trees].T]] for nodes in levels
            ):
                leaf_indices += leaf_indices + np.unpackbits(
                    mask, axis=1, count=num_rows
                )
            for leaf_values, indices in zip(self.value[leaves[trees]], leaf_indices):
                total += leaf_values.take(indices)
        return total / len(self.roots)

    def _levels(self) -> list[np.ndarray]:
        """Return node indices by level and tree, left to right.

        Shorter branches are padded by repeating a leaf as both of its children.
        """
        levels = [self.roots[:, None]]
        is_leaf = self.is_leaf
        while not is_leaf[nodes := levels[-1]].all():
            children = np.stack([nodes + ~is_leaf[nodes], self.right[nodes]], axis=-1)
            levels.append(children.reshape(len(nodes), -1))
        return levels

    def factors(self, features_per_side: int) -> Factors:
        """Factorize the model by the leaves each side can reach given its own raw features."""
        is_leaf = self.is_leaf
        leaves = np.flatnonzero(is_leaf)
        levels, frontier = [], self.roots
        while (split_nodes := frontier[~is_leaf[frontier]]).size:
            levels.append(split_nodes)
            frontier = np.append(split_nodes + 1, self.right[split_nodes])

        def find_reachable_leaves(
            features: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            columns = np.ascontiguousarray(np.hstack([features, features]).T)
            reachable = np.ones((len(self.right), 2, len(features)), dtype=bool)
            for nodes in levels:
                goes_right = (columns[self.feature[nodes]] > self.value[nodes, None])[
                    :, None
                ]
                is_other_side = (
                    self.feature[nodes, None] // features_per_side != np.arange(2)
                )[:, :, None]
                parent_reachable = reachable[nodes]
                reachable[nodes + 1] = parent_reachable & (is_other_side | ~goes_right)
                reachable[self.right[nodes]] = parent_reachable & (
                    is_other_side | goes_right
                )
            return reachable[leaves, 0], reachable[leaves, 1]

        tree_ids = np.searchsorted(self.roots, leaves, side="right") - 1
        return Factors(
            self.weights[tree_ids] * self.value[leaves], find_reachable_leaves
        )


def _compute_branch_masks(masks_by_level: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Reduce each level's node bitmasks to one bitmask per tree of the rows that branch right."""
    branch_masks = []
    for node_masks in masks_by_level:
        for branch_mask in branch_masks:
            left = node_masks[: len(node_masks) // 2]
            right = node_masks[len(node_masks) // 2 :]
            node_masks = left ^ ((left ^ right) & branch_mask)
        branch_masks.append(node_masks[0])
    return branch_masks


def read_nodes(spark: SparkSession, ensembles: Sequence[Ensemble]) -> TreeNodes:
    """Extract the nodes of a gradient-boosted model, or of one random forest's subforests."""
    if (num_nodes := sum(model.totalNumNodes for model in ensembles)) > MAX_NODES:
        raise ValueError(
            f"a round robin takes at most {MAX_NODES} nodes, not {num_nodes}; "
            "grow smaller trees, or score a list of fixtures instead"
        )
    tables = run_concurrently(
        spark, [partial(_read_saved_nodes, spark, model) for model in ensembles]
    )
    _, node_id, feature, value, right_offset = (
        column.to_numpy() for column in pa.concat_tables(tables)
    )
    weights = np.concatenate([model.treeWeights for model in ensembles])
    if isinstance(ensembles[0], RandomForestRegressionModel):
        weights /= len(weights)
    right = np.arange(num_nodes) + right_offset
    return TreeNodes(weights, np.flatnonzero(node_id == 0), feature, value, right)


def _read_saved_nodes(spark: SparkSession, model: Ensemble) -> pa.Table:
    """Save the model to a scratch folder and read its nodes from MLlib's Parquet output."""
    scratch_folder = Folder(spark, new_scratch_path(spark, "trees"))
    try:
        model.save(scratch_folder.path)
        nodes = spark.read.parquet((scratch_folder / "data").path).select(
            "treeID", "nodeData.*"
        )
        nodes = nodes.selectExpr(
            "treeID",
            "id",
            "greatest(split.featureIndex, 0)",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), prediction)",
            "greatest(rightChild - id, 0)",
        ).toArrow()
    finally:
        scratch_folder.remove()
    return nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
