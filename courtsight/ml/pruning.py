"""Prune a fitted random forest to derive smaller and shallower forests without refitting.

Trees grow greedily from the root, so a tree that stops early is the top of a deeper one. MLlib
saves a forest as a table of nodes in depth-first preorder. Window functions over that table
determine which nodes a `PruningSpec` keeps and the resulting prediction for each original leaf.
MLlib assigns each row to its leaves once, and a join gives its prediction under every spec.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, expr, posexplode

from courtsight.operators.metrics import error_measures
from courtsight.operators.panel import union_by_name
from courtsight.runtime import new_scratch_path, run_concurrently
from courtsight.sources.folders import Folder

# Schema that MLlib uses to save the nodes of a forest.
SAVED_NODES_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount long, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)
_PREORDER_WINDOW = "PARTITION BY tree ORDER BY id"
# A node and its right child have the same `debt`; all nodes between them have a higher value.
_RIGHT_SPINE_WINDOW = "PARTITION BY tree, debt ORDER BY id"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class PruningSpec(NamedTuple):
    """Pruning limits: the first `trees` trees, maximum `depth`, and minimum rows to `split` a node."""

    trees: int
    depth: int
    split: int

    @property
    def keeps(self) -> str:
        """SQL predicate on `depth` and `parent_rows` that selects the nodes kept after pruning."""
        return f"(id = 0 OR depth <= {self.depth} AND parent_rows >= {self.split})"


def score_pruned_forests(
    groves: Sequence[RandomForestRegressionModel],
    df: DataFrame,
    specs: Sequence[PruningSpec],
) -> list[float | None]:
    """Return R-squared for each pruning spec. `df` needs `features`, `label` and a unique `key`."""
    predicate_cols = {
        predicate: f"p{i}"
        for i, predicate in enumerate(dict.fromkeys(spec.keeps for spec in specs))
    }
    # In preorder, the last retained node before a pruned leaf is its lowest retained ancestor.
    prediction_exprs = [
        f"last(if({predicate}, prediction, NULL), true) OVER ({_PREORDER_WINDOW}) AS {name}"
        for predicate, name in predicate_cols.items()
    ]
    leaf_index_expr = f"count_if(is_leaf) OVER ({_PREORDER_WINDOW}) - 1 AS leaf"
    means = [
        expr(f"avg(if(tree < {spec.trees}, {predicate_cols[spec.keeps]}, NULL))")
        for spec in specs
    ]

    with _save_to_temp_folders(df.sparkSession, groves) as folders:
        nodes_df = _load_nodes(folders, groves).selectExpr(
            "tree", "is_leaf", leaf_index_expr, *prediction_exprs
        )
        joined_df = _predict_leaves(df, groves).join(
            nodes_df.filter("is_leaf"), ["tree", "leaf"]
        )
        outputs_df = joined_df.groupBy("key", "label").agg(
            array(*means).alias("outputs")
        )
        outputs_df = outputs_df.selectExpr(
            "label", "posexplode(outputs) AS (cut, output)"
        )
        metrics_df = outputs_df.groupBy("cut").agg(*error_measures("label", "output"))
        scores = dict(metrics_df.select("cut", "r2").collect())
    return [scores.get(i) for i in range(len(specs))]


def cut_back(
    spark: SparkSession, grove: RandomForestRegressionModel, split: int
) -> RandomForestRegressionModel:
    """Return a pruned MLlib model in which nodes with fewer than `split` rows are not split."""
    spec = PruningSpec(grove.getNumTrees, grove.getMaxDepth(), split)
    with _save_to_temp_folders(spark, [grove]) as (model_dir,):
        retained_df = _load_nodes([model_dir], [grove]).filter(spec.keeps)
        retained_df = retained_df.withColumn(
            "place", expr(f"row_number() OVER ({_PREORDER_WINDOW}) - 1")
        )
        is_internal = f"NOT is_leaf AND rawCount >= {split}"
        node_fields = (
            "place AS id, prediction, impurity, impurityStats, rawCount, "
            f"if({is_internal}, gain, -1D) AS gain, "
            f"if({is_internal}, place + 1, -1) AS leftChild, "
            f"if({is_internal}, lead(place) OVER ({_RIGHT_SPINE_WINDOW}), -1) AS rightChild, split"
        )
        pruned_dir = model_dir / "cut"
        nodes_df = retained_df.selectExpr(
            "tree AS treeID", f"struct({node_fields}) AS nodeData"
        )
        nodes_df.write.parquet((pruned_dir / "data").path)
        for name, fmt in (("metadata", "text"), ("treesMetadata", "parquet")):
            spark.read.load((model_dir / name).path, fmt).write.save(
                (pruned_dir / name).path, fmt
            )
        return RandomForestRegressionModel.load(pruned_dir.path)


@contextmanager
def _save_to_temp_folders(
    spark: SparkSession, groves: Sequence[RandomForestRegressionModel]
) -> Iterator[list[Folder]]:
    """Save each sub-forest to its own temporary folder, and delete the folders on exit."""
    temp_dir = Folder(spark, new_scratch_path(spark, "groves"))
    folders = [temp_dir / str(i) for i in range(len(groves))]
    try:
        run_concurrently(
            spark,
            [
                partial(model.save, folder.path)
                for model, folder in zip(groves, folders)
            ],
        )
        yield folders
    finally:
        temp_dir.remove()


def _load_nodes(
    folders: Sequence[Folder], groves: Sequence[RandomForestRegressionModel]
) -> DataFrame:
    """Load the saved nodes, adding a forest-wide `tree` index, `is_leaf`, `depth` and `parent_rows`.

    A node's `debt` counts the right children of earlier nodes that are still to be visited. Its depth
    is the number of earlier nodes with unfinished subtrees; a leaf ends a chain of right children.
    """
    reader = folders[0].spark.read.schema(SAVED_NODES_SCHEMA)
    tree_offsets = accumulate((model.getNumTrees for model in groves), initial=0)
    nodes_df = union_by_name(
        reader.parquet((folder / "data").path).selectExpr(
            f"treeID + {offset} tree", "nodeData.*"
        )
        for folder, offset in zip(folders, tree_offsets)
    )
    nodes_df = nodes_df.selectExpr(
        "*",
        "leftChild < 0 AS is_leaf",
        f"coalesce(sum(if(leftChild < 0, -1, 1)) OVER ({_PREORDER_WINDOW} {_PRECEDING_ROWS_FRAME}), 0) AS debt",
        f"lag(if(leftChild < 0, NULL, rawCount)) OVER ({_PREORDER_WINDOW}) AS above_left",
    )
    nodes_df = nodes_df.selectExpr(
        "*",
        f"coalesce(above_left, lag(rawCount) OVER ({_RIGHT_SPINE_WINDOW})) AS parent_rows",
        f"if(is_leaf, row_number() OVER ({_RIGHT_SPINE_WINDOW}), NULL) AS closed",
    )
    closes_expr = f"closed - coalesce(max(closed) OVER ({_RIGHT_SPINE_WINDOW} {_PRECEDING_ROWS_FRAME}), 0)"
    depth_expr = f"id - coalesce(sum(closes) OVER ({_PREORDER_WINDOW} {_PRECEDING_ROWS_FRAME}), 0)"
    return nodes_df.withColumn("closes", expr(closes_expr)).withColumn(
        "depth", expr(depth_expr)
    )


def _predict_leaves(
    df: DataFrame, groves: Sequence[RandomForestRegressionModel]
) -> DataFrame:
    """Return the `key`, `label` and predicted `leaf` index for each input row and `tree`."""
    leaf_cols = [f"leaves_{i}" for i in range(len(groves))]
    for model, name in zip(groves, leaf_cols):
        df = model.transform(df, {model.leafCol: name, model.predictionCol: ""})
    leaf_indices = concat(*(vector_to_array(col(name)) for name in leaf_cols)).cast(
        "array<long>"
    )
    return df.select("key", "label", posexplode(leaf_indices).alias("tree", "leaf"))
