"""Random forests, gradient-boosted trees and decision trees backed by MLlib.

Every fit uses the full training set. Trees only compare values within a column, so they are
invariant to column-wise scaling and all such scalers share one model fitted on the raw features.
Shallow forests on large datasets are trained by `wide_forests`, which yields regular MLlib models.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode, expr, lit, var_pop

from courtsight.ml.estimators import (
    MllibModel,
    build_training_vectors,
    with_feature_vector,
)
from courtsight.ml.examples import MAX_PARTITION_ROWS, Examples, Scores, Split
from courtsight.ml.forecaster import Model
from courtsight.ml.pruning import PruningSpec, cut_back, score_pruned_forests
from courtsight.ml.scaling import Scaling
from courtsight.ml.tree_nodes import Ensemble, TreeNodes, read_nodes
from courtsight.ml.wide_forests import (
    FEATURES_PER_SPLIT,
    fit_pruned_wide_forests,
    fit_wide_forests,
)
from courtsight.operators.metrics import error_measures
from courtsight.operators.round_robin import Factors
from courtsight.runtime import cached, ensure_checkpoint_folder, run_concurrently

# MLlib's maximum tree depth, used to mean "no limit".
MAX_DEPTH = 30
# Beyond this depth, cache each row's node IDs, which is cheaper than sending the trees to the
# executors and traversing them from the root on every pass. The fitted forest is the same.
MAX_WALKED_DEPTH = 12
# Beyond this depth, cost is dominated by nodes rather than rows. Such forests are trained as
# concurrent subforests on as few partitions as possible, since each partition emits statistics for
# every node.
MAX_SHALLOW_DEPTH = 8
NUM_SUBFORESTS = 8
# Minimum rows * trees at which cheaper passes offset binning the rows and loading the model.
MIN_WIDE_DRAWS = 10_000_000
# Validation folds skip loading the model, so their break-even point is much lower.
MIN_WIDE_FOLD_DRAWS = 500_000
BOOSTED_TREES = 50
BOOSTING_RATE = 0.1
BOOSTED_DEPTH = 3
# Boosting makes hundreds of short passes, so smaller partitions are not worth the task overhead.
_MIN_BOOSTED_ROWS = 20_000


class BoostingStage(NamedTuple):
    """Training RMSE and test R-squared after a given number of boosting iterations."""

    train_rmse: float
    r2: float | None


@dataclass(frozen=True)
class Trees(MllibModel):
    """A fitted MLlib tree model that is scored entirely in the JVM."""

    @property
    def ensembles(self) -> list[Ensemble]:
        """The pipeline's single model, or the subforests averaged by its last stage."""
        return [
            stage
            for stage in self.pipeline.stages
            if not isinstance(stage, SQLTransformer)
        ]

    def view(self, scaling: Scaling) -> Scaling:
        return get_effective_tree_scaling(scaling)

    def outputs(self, rows: DataFrame, scalings: Mapping[str, Scaling]) -> DataFrame:
        scaling, *_ = scalings.values()
        scored_df = self.score(rows, scaling, "output").drop(*scaling.columns)
        return scored_df.select(explode(lit(list(scalings))).alias("scaler"), "*")

    def factors(self, spark: SparkSession, scaling: Scaling) -> Factors:
        return read_nodes(spark, self.ensembles).factors(len(scaling.columns) // 2)

    def depths(self) -> list[int]:
        """Return the depth of each tree in the forest: the number of splits on its longest path."""
        return [tree.depth for subforest in self.ensembles for tree in subforest.trees]


@dataclass(frozen=True)
class WideTrees(Trees):
    """A shallow forest for large tables. Batch scoring with `nodes` matches MLlib's predictions."""

    nodes: TreeNodes = field(kw_only=True)

    def score(self, rows: DataFrame, scaling: Scaling, output: str) -> DataFrame:
        if scaling.by_row:
            return super().score(rows, scaling, output)
        return rows.withColumn(output, _mean_prediction(self.nodes, scaling.columns))

    def factors(self, spark: SparkSession, scaling: Scaling) -> Factors:
        return self.nodes.factors(len(scaling.columns) // 2)


@dataclass(frozen=True)
class FoldTrees(Model):
    """A shallow forest fitted for a validation fold, which is evaluated but never persisted."""

    nodes: TreeNodes

    def score(self, rows: DataFrame, scaling: Scaling, output: str) -> DataFrame:
        if not scaling.by_row:
            return rows.withColumn(
                output, _mean_prediction(self.nodes, scaling.columns)
            )
        scaled_cols = scaling.working_columns
        prediction = _mean_prediction(self.nodes, scaled_cols)
        return (
            scaling.apply(rows, scaled_cols)
            .withColumn(output, prediction)
            .drop(*scaled_cols)
        )


@dataclass(frozen=True)
class Forest:
    """A random forest estimator that averages `trees` trees, each fitted on a bootstrap sample.

    A node is split if it is shallower than `depth`, has at least `split` sampled rows, and leaves
    at least `leaf` rows in each child. Setting `grove` fixes the number of trees per subforest
    regardless of forest size and depth, so that a smaller forest is a prefix of a larger one.

    Each pass splits as many nodes as a task can hold statistics for in `batch_mb` megabytes. Deep
    forests take many passes, so the cached node IDs are checkpointed to shared storage every
    `checkpoint_every` passes, which bounds the recomputation after an executor is lost.
    """

    trees: int = 200
    depth: int | None = 5
    leaf: int = 4
    features_per_split: str = "onethird"
    split: int = 2
    grove: int | None = None
    batch_mb: int = 256
    checkpoint_every: int = 10

    @property
    def cut(self) -> PruningSpec:
        """The spec that prunes a larger forest to this one. Omits a `split` implied by `leaf`."""
        min_split_rows = self.split if self.split > 2 * self.leaf else 0
        return PruningSpec(
            self.trees, min(self.depth or MAX_DEPTH, MAX_DEPTH), min_split_rows
        )

    @property
    def groves(self) -> list[int]:
        """The number of trees in each concurrently trained subforest."""
        if self.grove:
            return [
                min(self.grove, remaining)
                for remaining in range(self.trees, 0, -self.grove)
            ]
        if self.cut.depth <= MAX_SHALLOW_DEPTH:
            return [self.trees]
        return [
            len(range(n, self.trees, NUM_SUBFORESTS))
            for n in range(min(self.trees, NUM_SUBFORESTS))
        ]

    @property
    def lineage(self) -> tuple:
        """A grouping key for forests whose common trees and nodes use the same random draws."""
        has_full_subforests = self.grove and self.trees % self.grove == 0
        # The order in which nodes sample their features depends on how deep the others grow.
        depth = None if self.features_per_split == "all" else self.cut.depth
        return replace(
            self, trees=0, depth=depth, split=0
        ), has_full_subforests or tuple(self.groves)

    def is_wide(self, size: int, *, on_fold: bool = False) -> bool:
        """Return whether to use `wide_forests` for `size` examples, as row cost dominates."""
        is_shallow = (
            not self.grove and self.trees > 1 and self.cut.depth <= MAX_SHALLOW_DEPTH
        )
        is_large = size * self.trees >= (
            MIN_WIDE_FOLD_DRAWS if on_fold else MIN_WIDE_DRAWS
        )
        return is_shallow and is_large and self.features_per_split in FEATURES_PER_SPLIT

    def fit(
        self, examples: Examples, scalings: Sequence[Scaling], seed: int
    ) -> list[Trees]:
        """Return a fitted forest for each scaling."""
        spark = examples.rows.sparkSession
        ensure_checkpoint_folder(spark)
        if self.is_wide(examples.size):
            fit_wide = partial(self._grow_wide, examples, seed, [self.trees])
            return _fit_per_distinct_scaling(
                spark, scalings, lambda scaling: fit_wide(scaling)[0]
            )
        estimators = self._estimators(seed)
        use_subforests = self.grove or len(estimators) > 1
        num_partitions = (
            math.ceil(examples.size / MAX_PARTITION_ROWS) if use_subforests else None
        )
        return _fit_estimators(
            estimators, examples, scalings, seed, num_partitions, self.cut.split
        )

    def fit_sizes(
        self, examples: Examples, scaling: Scaling, seed: int, sizes: Sequence[int]
    ) -> list[Trees]:
        """Fit a forest for each tree count in `sizes`. Wide forests train shared trees once."""
        forests = {size: replace(self, trees=size) for size in sorted(sizes)}
        wide_sizes = [
            size for size, forest in forests.items() if forest.is_wide(examples.size)
        ]
        mllib_sizes = [size for size in forests if size not in wide_sizes]
        jobs = [
            partial(forests[size].fit, examples, [scaling], seed)
            for size in mllib_sizes
        ]
        if wide_sizes:
            largest = forests[wide_sizes[-1]]
            jobs.append(
                partial(
                    largest._grow_wide,
                    examples,
                    seed,
                    wide_sizes,
                    get_effective_tree_scaling(scaling),
                )
            )
        models = dict(
            zip(
                mllib_sizes + wide_sizes,
                sum(run_concurrently(examples.rows.sparkSession, jobs), []),
            )
        )
        return [models[size] for size in sizes]

    def fit_cuts(
        self,
        examples: Examples,
        scaling: Scaling,
        seed: int,
        specs: Sequence[PruningSpec],
    ) -> list[FoldTrees]:
        """Fit one pruned forest per spec, on a fold's examples for which `is_wide` is true."""
        train_df = scaling.apply(examples.rows) if scaling.by_row else examples.rows
        (estimator,) = self._estimators(seed)
        return list(
            map(
                FoldTrees,
                fit_pruned_wide_forests(
                    estimator, replace(examples, rows=train_df), specs
                ),
            )
        )

    def _grow_wide(
        self, examples: Examples, seed: int, sizes: Sequence[int], scaling: Scaling
    ) -> list[WideTrees]:
        spark, (estimator,) = examples.rows.sparkSession, self._estimators(seed)
        train_df = scaling.apply(examples.rows) if scaling.by_row else examples.rows
        forests = fit_wide_forests(estimator, replace(examples, rows=train_df), sizes)

        def build_model(forest: Ensemble) -> WideTrees:
            stages = [
                cut_back(spark, forest, self.cut.split) if self.cut.split else forest
            ]
            return WideTrees(PipelineModel(stages), nodes=read_nodes(spark, stages))

        return run_concurrently(
            spark, [partial(build_model, forest) for forest in forests]
        )

    def _estimators(self, seed: int) -> list[RandomForestRegressor]:
        depth = self.cut.depth
        # MLlib adds the partition index to the seed, so subforest seeds must be spaced far apart.
        return [
            RandomForestRegressor(
                numTrees=num_trees,
                seed=seed + (index << 32),
                predictionCol=f"_p{index}" if num_trees < self.trees else "prediction",
                maxDepth=depth,
                minInstancesPerNode=self.leaf,
                featureSubsetStrategy=self.features_per_split,
                maxMemoryInMB=self.batch_mb,
                cacheNodeIds=depth > MAX_WALKED_DEPTH,
                checkpointInterval=self.checkpoint_every,
            )
            for index, num_trees in enumerate(self.groves)
        ]


def fit_forest(
    examples: Examples, scalings: Sequence[Scaling], seed: int, **setting
) -> list[Trees]:
    """Fit a `Forest` with the hyperparameters in `setting`."""
    return Forest(**setting).fit(examples, scalings, seed)


def validate_forests(
    examples: Examples, splits: Sequence[Split], settings: Sequence[Mapping], seed: int
) -> Scores:
    """Compute R-squared per split for forests of one `lineage` by pruning a superset forest."""
    forests = [Forest(**setting) for setting in settings]
    distinct_splits = {(split.fold, split.scaling.by_row): split for split in splits}
    jobs = [
        partial(_score_related_forests, examples, split, forests, seed)
        for split in distinct_splits.values()
    ]
    scores = dict(
        zip(distinct_splits, run_concurrently(examples.rows.sparkSession, jobs))
    )
    return [scores[fold, scaling.by_row] for fold, scaling in splits]


def _score_related_forests(
    examples: Examples, split: Split, forests: Sequence[Forest], seed: int
) -> list[float | None]:
    (fold, scaling), task, specs = (
        split,
        examples.task,
        [forest.cut for forest in forests],
    )
    tree_counts, depths, min_split_rows = zip(*specs)
    largest = replace(
        forests[0], trees=max(tree_counts), depth=max(depths), split=min(min_split_rows)
    )
    train_set = examples.within(fold.training_span)
    test_df = examples.within(fold.test_span).rows
    if largest.is_wide(train_set.size, on_fold=True):
        models = largest.fit_cuts(train_set, scaling, seed, specs)
        return [
            _r2(model.score(test_df, scaling, "output"), task.label) for model in models
        ]
    (full_model,) = largest.fit(train_set, [scaling], seed)
    vectors_df = with_feature_vector(
        test_df, get_effective_tree_scaling(scaling)
    ).selectExpr(
        f"struct({', '.join(task.key)}) AS key", "features", f"{task.label} AS label"
    )
    if len(set(specs)) > 1:
        return score_pruned_forests(full_model.ensembles, vectors_df, specs)
    return [_r2(full_model.score_vectors(vectors_df, "output"), "label")] * len(specs)


def _r2(scored_df: DataFrame, label: str) -> float | None:
    return scored_df.agg(*error_measures(label, "output")).collect()[0]["r2"]


def fit_boosting(
    examples: Examples,
    scalings: Sequence[Scaling],
    seed: int,
    trees: int = BOOSTED_TREES,
    rate: float = BOOSTING_RATE,
    depth: int = BOOSTED_DEPTH,
) -> list[Trees]:
    """Fit gradient-boosted trees with squared error loss.

    Each tree after the first adds `rate` (the learning rate) times its predicted residual.
    """
    ensure_checkpoint_folder(examples.rows.sparkSession)
    # MLlib fits each tree to the negative gradient of squared error, which is twice the residual.
    estimator = GBTRegressor(
        maxIter=trees, stepSize=rate / 2, maxDepth=depth, seed=seed
    )
    num_partitions = min(
        examples.partitions, math.ceil(examples.size / _MIN_BOOSTED_ROWS)
    )
    return _fit_estimators([estimator], examples, scalings, seed, num_partitions)


def evaluate_boosting_stages(
    examples: Examples, split: Split, seed: int, sizes: Sequence[int], **setting
) -> list[BoostingStage]:
    """Fit one boosted model on a fold and return its metrics at each tree count in `sizes`."""
    (fold, scaling), label = split, examples.task.label
    train_set = examples.within(fold.training_span)
    test_set = examples.within(fold.test_span)
    (model,) = fit_boosting(train_set, [scaling], seed, max(sizes), **setting)

    def compute_staged_mse(dataset: Examples) -> list[float]:
        df = with_feature_vector(dataset.rows, get_effective_tree_scaling(scaling))
        df = df.selectExpr("features", f"{label} AS label")
        return model.ensembles[0].evaluateEachIteration(df, "squared")

    train_mse = compute_staged_mse(train_set)
    test_mse = compute_staged_mse(test_set)
    label_varies, variance = test_set.rows.agg(
        F.min(label) < F.max(label), var_pop(label)
    ).first()
    return [
        BoostingStage(
            math.sqrt(train_mse[n - 1]),
            1 - test_mse[n - 1] / variance if label_varies else None,
        )
        for n in sizes
    ]


def validate_boosting(
    examples: Examples, splits: Sequence[Split], settings: Sequence[Mapping], seed: int
) -> Scores:
    """Compute R-squared per split for settings that differ only in their number of trees."""
    sizes = [setting.get("trees", BOOSTED_TREES) for setting in settings]
    shared_params = {
        name: value for name, value in settings[0].items() if name != "trees"
    }
    distinct_splits = {(split.fold, split.scaling.by_row): split for split in splits}
    stages = {
        key: evaluate_boosting_stages(examples, split, seed, sizes, **shared_params)
        for key, split in distinct_splits.items()
    }
    return [
        [stage.r2 for stage in stages[fold, scaling.by_row]] for fold, scaling in splits
    ]


def fit_tree(
    examples: Examples,
    scalings: Sequence[Scaling],
    seed: int,
    depth: int | None,
    leaf: int,
) -> list[Trees]:
    """Fit a single regression tree.

    With 0/1 labels it is equivalent to a Gini tree and predicts the probability of class 1.
    """
    tree = DecisionTreeRegressor(
        maxDepth=depth or MAX_DEPTH, minInstancesPerNode=leaf, seed=seed
    )
    return _fit_estimators([tree], examples, scalings, seed)


def get_effective_tree_scaling(scaling: Scaling) -> Scaling:
    """Return the part of a scaling that affects trees: row normalization, or no scaling at all."""
    return Scaling.of("unit" if scaling.by_row else "None", scaling.columns)


def _fit_estimators(
    estimators: Sequence[Estimator],
    examples: Examples,
    scalings: Sequence[Scaling],
    seed: int,
    num_partitions: int | None = None,
    split: int = 0,
) -> list[Trees]:
    """Fit a single estimator, or a forest's subforests, for each scaling.

    MLlib has no minimum split size, so `split` is enforced by pruning after training.
    """
    spark = examples.rows.sparkSession

    def fit_model(scaling: Scaling) -> Trees:
        with cached(
            build_training_vectors(examples, scaling, seed, num_partitions)
        ) as train_df:
            stages = run_concurrently(
                spark, [partial(estimator.fit, train_df) for estimator in estimators]
            )
        if split:
            pruning_jobs = [
                partial(cut_back, spark, subforest, split) for subforest in stages
            ]
            stages = run_concurrently(spark, pruning_jobs)
        return Trees(
            PipelineModel(
                [*stages, _build_averaging_transformer(stages)]
                if len(stages) > 1
                else stages
            )
        )

    return _fit_per_distinct_scaling(spark, scalings, fit_model)


def _fit_per_distinct_scaling(
    spark: SparkSession, scalings: Sequence[Scaling], grown: Callable[[Scaling], Trees]
) -> list[Trees]:
    """Return a model per scaling, calling `grown` to fit each distinct effective scaling once."""
    effective_scalings = {
        scaling.by_row: get_effective_tree_scaling(scaling) for scaling in scalings
    }
    jobs = [partial(grown, scaling) for scaling in effective_scalings.values()]
    models = dict(zip(effective_scalings, run_concurrently(spark, jobs)))
    return [models[scaling.by_row] for scaling in scalings]


def _mean_prediction(nodes: TreeNodes, names: Sequence[str]) -> Column:
    """Return the mean prediction of shallow trees on the columns `names`; null if any is null."""

    @arrow_udf("double")
    def predict(*features: pa.Array) -> pa.Array:
        columns = [column.to_numpy(zero_copy_only=False) for column in features]
        null_masks = [
            column.is_null().to_numpy(False) for column in features if column.null_count
        ]
        return pa.array(
            nodes.mean_prediction(columns),
            mask=np.any(null_masks, 0) if null_masks else None,
        )

    return predict(*(expr(f"double(`{name}`)") for name in names))


def _build_averaging_transformer(groves: Sequence[Ensemble]) -> SQLTransformer:
    weighted_sum = " + ".join(
        f"{model.getNumTrees} * {model.getPredictionCol()}" for model in groves
    )
    num_trees = sum(model.getNumTrees for model in groves)
    return SQLTransformer(
        statement=f"SELECT *, ({weighted_sum}) / {num_trees} AS prediction FROM __THIS__"
    )
