"""Train gradient-boosted trees for all folds in the number of passes needed for one model.

Each fold's rows are binned with its own edges and cached. Each pass builds residual histograms for
one level of every fold's next tree. Spark aggregates the histograms, which determine the best
splits. Residuals are quantized to integers, so the sums do not depend on partitioning.

The trees match those of `fit_boosting`, except that the two compute bin edges from different
samples when a fold has more than `EDGE_SAMPLE_ROWS` examples.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from courtsight.ml.bin_sums import (
    BINS,
    EDGE_SAMPLE_ROWS,
    LABEL_BITS,
    MAX_PACKED_COUNT,
    build_histograms,
    pack_label_stats,
    encode_bin_pairs,
    unpack_label_stats,
)
from courtsight.ml.examples import Examples, Fold, Scores, Split
from courtsight.ml.scaling import Scaling
from courtsight.ml.shared_scans import score_on_folds, shared_scans
from courtsight.ml.trees import (
    BOOSTED_DEPTH,
    BOOSTED_TREES,
    BOOSTING_RATE,
    get_effective_tree_scaling,
)
from courtsight.operators.summaries import (
    KeyedSummaries,
    as_matrix,
    as_vector,
    sample_vectors,
    summarize,
)
from courtsight.runtime import cached, run_concurrently

# Every split condition is evaluated for every row, which is only faster for shallow trees.
MAX_DEPTH = 6
# Limits on the model count and total row count of a batch of models that share passes.
MAX_MODELS = 64
MAX_CACHED_ROWS = 32_000_000
# Cache refresh interval. Each pass must apply all trees fitted since the residuals were cached.
TREES_PER_CACHE = 25

_BINNED_ROWS = 50_000
_MIN_TASK_ROWS = 200_000
_MAX_TASK_ROWS = 4_000_000


class _Trees(NamedTuple):
    """Complete binary trees: level-order (feature, edge) splits in `tests`, values in `leaves`.

    An unsplit node uses the last bin as its threshold, so all of its rows go left.
    """

    tests: np.ndarray
    leaves: np.ndarray

    def part(self, *index: int | slice) -> _Trees:
        """Select a subset of the trees. With multiple models, the first axis is the model."""
        return _Trees(self.tests[index], self.leaves[index])

    def total(self, bins: np.ndarray) -> np.ndarray:
        """Sum the predictions of one model's trees for each binned row."""
        return sum(
            map(np.take, self.leaves, _get_node_indices(self.tests, bins)),
            np.zeros(bins.shape[1]),
        )


@dataclass(frozen=True)
class _FoldModel:
    """Model for one `split`, with its training row count `size` and per-feature bin `edges`."""

    split: Split
    size: int
    edges: Sequence[np.ndarray]
    trees: _Trees | None = None

    def binned(self, features: np.ndarray) -> np.ndarray:
        """Return bin indices shaped (features, rows), zero-padded to an even feature count."""
        bins = np.zeros(
            (len(self.edges) + len(self.edges) % 2, len(features)), np.uint8
        )
        for feature_idx, edges in enumerate(self.edges):
            bins[feature_idx] = np.searchsorted(edges, features[:, feature_idx])
        return bins

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the sum of the tree predictions for each row."""
        return self.trees.total(self.binned(features))


def has_shallow_trees(setting: Mapping) -> bool:
    """Return whether a `fit_boosting` setting has a depth between 1 and `MAX_DEPTH`."""
    return setting.get("depth", BOOSTED_DEPTH) in range(1, MAX_DEPTH + 1)


def validate_boosted_folds(
    examples: Examples, splits: Sequence[Split], settings: Sequence[Mapping], seed: int
) -> Scores:
    """Compute R-squared on each split for settings that differ only in their number of trees."""
    tree_counts = [setting.get("trees", BOOSTED_TREES) for setting in settings]
    shared_params = {
        name: value for name, value in settings[0].items() if name != "trees"
    }
    tree_scalings = {
        scaling.by_row: get_effective_tree_scaling(scaling) for _, scaling in splits
    }
    folds = dict.fromkeys(fold for fold, _ in splits)
    jobs = [
        partial(_init_models, examples, fold, list(tree_scalings.values()), seed)
        for fold in folds
    ]
    models = sum(run_concurrently(examples.rows.sparkSession, jobs), [])
    fitted = [
        model
        for batch in _batch_models(models)
        for model in _boost(examples, batch, max(tree_counts), **shared_params)
    ]

    staged_models = [
        [replace(model, trees=model.trees.part(slice(n))) for n in tree_counts]
        for model in fitted
    ]
    distinct_splits = [model.split for model in fitted]
    with shared_scans(examples, 1) as scans:
        results = score_on_folds(scans, distinct_splits, staged_models, None)
    scores = {
        (fold, scaling.by_row): result
        for (fold, scaling), result in zip(distinct_splits, results)
    }
    return [scores[fold, scaling.by_row] for fold, scaling in splits]


def quantile_edges(values: np.ndarray) -> np.ndarray:
    """Return strictly increasing bin edges, using the nearest available midpoint per quantile."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= BINS:
        return midpoints
    bin_numbers = np.arange(1, BINS)
    midranks = counts.cumsum() - counts / 2
    nearest = np.searchsorted(
        midranks[1:], bin_numbers * len(values) / BINS, side="right"
    )
    indices = np.maximum.accumulate(nearest - bin_numbers) + bin_numbers
    return midpoints[indices[indices < len(midpoints)]]


def _init_models(
    examples: Examples, fold: Fold, views: Sequence[Scaling], seed: int
) -> list[_FoldModel]:
    training = examples.within(fold.training_span)
    vector = as_vector(examples.task.features).alias("features")
    sample = sample_vectors(
        training.rows, training.size, vector, examples.lot(seed), EDGE_SAMPLE_ROWS
    )
    return [
        _FoldModel(
            Split(fold, scaling),
            training.size,
            list(map(quantile_edges, scaling.transform(sample).T)),
        )
        for scaling in views
    ]


def _batch_models(models: Sequence[_FoldModel]) -> Iterator[Sequence[_FoldModel]]:
    while models:
        cumulative_rows = np.cumsum([model.size for model in models[:MAX_MODELS]])
        batch_size = max(1, np.count_nonzero(cumulative_rows <= MAX_CACHED_ROWS))
        yield models[:batch_size]
        models = models[batch_size:]


def _boost(
    examples: Examples,
    models: Sequence[_FoldModel],
    trees: int,
    rate: float = BOOSTING_RATE,
    depth: int = BOOSTED_DEPTH,
) -> list[_FoldModel]:
    """Fit each model's trees, shrinking every tree after the first by the learning `rate`."""
    label = col(examples.task.label).cast("double")
    row_counts = [model.size for model in models]
    min_label, max_label = examples.rows.agg(F.min(label), F.max(label)).first()
    if not math.isfinite(max_label - min_label):
        raise ValueError(f"the labels of task '{examples.task.name}' must be finite")
    # The sum of a model's quantized residuals must be exactly representable as a double.
    n_steps = 2.0 ** np.array(
        [min(LABEL_BITS, 53 - n_rows.bit_length()) for n_rows in row_counts]
    )
    cores = examples.rows.sparkSession.sparkContext.defaultParallelism
    waves = math.ceil(sum(row_counts) / _MAX_TASK_ROWS / cores)
    n_tasks = min(math.ceil(sum(row_counts) / _MIN_TASK_ROWS), cores * waves)
    shape = (len(models), trees)
    ensembles = _Trees(
        np.zeros((*shape, 2**depth - 1, 2), np.int32), np.zeros((*shape, 2**depth))
    )

    def get_staged_models(count: int) -> list[_FoldModel]:
        return [
            replace(model, trees=ensembles.part(i, slice(count)))
            for i, model in enumerate(models)
        ]

    for start in range(0, trees, TREES_PER_CACHE):
        with cached(
            _compute_residuals(examples, get_staged_models(start), n_tasks)
        ) as packed_df:
            for tree_idx in range(start, min(start + TREES_PER_CACHE, trees)):
                low = min_label - ensembles.leaves.max(axis=2).sum(axis=1)
                high = max_label - ensembles.leaves.min(axis=2).sum(axis=1)
                step = np.where(high > low, (high - low) / n_steps, 1.0)
                new_trees = ensembles.part(slice(None), slice(start, tree_idx))
                histogram_fn = partial(
                    _histograms,
                    packed_df,
                    n_tasks,
                    new_trees,
                    np.c_[low, step, n_steps],
                )
                ensembles.tests[:, tree_idx], quantized_means = _fit_next_trees(
                    histogram_fn, len(models), depth
                )
                means = low[:, None] + step[:, None] * quantized_means
                ensembles.leaves[:, tree_idx] = rate * means if tree_idx else means
    return get_staged_models(trees)


def _compute_residuals(
    examples: Examples, models: Sequence[_FoldModel], tasks: int
) -> DataFrame:
    """Pack each model's binned rows and residuals into `tasks` partitions of few models each."""
    task = examples.task
    n_partitions = math.ceil(examples.size / _BINNED_ROWS)
    *offsets, total_rows = np.cumsum([0, *(model.size for model in models)]).tolist()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (non_empty_batches := list(filter(len, batches))):
            return
        seasons, features, labels = pa.Table.from_batches(non_empty_batches).columns
        seasons = seasons.to_numpy()
        features = as_matrix(features)
        labels = labels.to_numpy()
        if not np.isfinite(features).all():
            raise ValueError("the features of boosted trees must be finite")
        for model_idx, (model, offset) in enumerate(zip(models, offsets)):
            fold, scaling = model.split
            position = (
                offset + model.size * TaskContext.get().partitionId() // n_partitions
            )
            train_idx = np.flatnonzero(
                (seasons >= fold.start_season) & (seasons < fold.test_season)
            )
            for rows in (
                train_idx[i : i + MAX_PACKED_COUNT]
                for i in range(0, len(train_idx), MAX_PACKED_COUNT)
            ):
                bins = model.binned(scaling.transform(features[rows]))
                residuals = labels[rows] - model.trees.total(bins)
                record = (
                    position * tasks // total_rows,
                    model_idx,
                    bins.tobytes(),
                    residuals.tobytes(),
                )
                names = ("task", "model", "bins", "residuals")
                yield pa.record_batch([[value] for value in record], names=names)

    input_df = examples.rows.repartition(n_partitions, examples.lot(0)).select(
        "season",
        as_vector(task.features).alias("features"),
        col(task.label).cast("double"),
    )
    packed_df = input_df.mapInArrow(
        pack_partition, "task long, model long, bins binary, residuals binary"
    )
    return packed_df.repartitionById(tasks, expr("int(task)")).drop("task")


def _histograms(
    packs: DataFrame,
    tasks: int,
    since: _Trees,
    scales: np.ndarray,
    tests: np.ndarray,
    nodes: np.ndarray,
) -> np.ndarray:
    """Aggregate row counts and quantized residuals by model, node, feature and bin in one pass.

    `nodes` selects nodes in the level below `tests`. `since` holds the trees fitted after the
    residuals were cached, whose predictions are subtracted first. Each row of `scales` holds one
    model's quantization offset, step size and maximum number of steps.
    """

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> KeyedSummaries:
        for model_idx, bins, residuals in (
            record for batch in batches for record in zip(*batch.columns)
        ):
            model_idx, residuals = model_idx.as_py(), np.frombuffer(
                residuals.as_buffer()
            )
            bins = np.frombuffer(bins.as_buffer(), np.uint8).reshape(-1, len(residuals))
            low, step, n_steps = scales[model_idx]
            quantized = np.rint(
                (residuals - since.part(model_idx).total(bins) - low) / step
            )
            bin_pairs, stats = encode_bin_pairs(bins), pack_label_stats(
                quantized.clip(0, n_steps)
            )
            (node_indices,) = _get_node_indices(tests[model_idx, None], bins)
            node_rows = (
                np.flatnonzero(node_indices == node)
                for node in nodes[model_idx].tolist()
            )
            sums = [
                build_histograms([pair[rows] for pair in bin_pairs], stats[rows])
                for rows in node_rows
            ]
            yield model_idx, unpack_label_stats(np.array(sums)).ravel().astype(float)

    totals = summarize(packs, aggregate_partition, np.add, tasks)
    return np.reshape(
        [totals[model_idx] for model_idx in range(len(nodes))],
        (*nodes.shape, -1, BINS, 2),
    )


def _fit_next_trees(
    count: Callable[[np.ndarray, np.ndarray], np.ndarray], n_models: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one more tree per model and return its splits and mean quantized residual per leaf.

    Uses histogram subtraction: only the smaller child is aggregated, and its sibling is derived
    from the parent.
    """
    tests = np.zeros((n_models, 0, 2), int)
    sums = count(tests, np.zeros((n_models, 1), int))
    for level in range(depth):
        best_splits, row_counts, residual_sums = _find_best_splits(sums)
        tests = np.concatenate([tests, best_splits], axis=1)
        if level + 1 < depth:
            is_right_smaller = row_counts[..., 1] < row_counts[..., 0]
            smaller = count(tests, 2 * np.arange(2**level) + is_right_smaller)
            right = np.where(
                is_right_smaller[..., None, None, None], smaller, sums - smaller
            )
            sums = np.stack([sums - right, right], axis=2).reshape(
                n_models, -1, *sums.shape[2:]
            )
    row_counts = row_counts.reshape(n_models, -1)
    residual_sums = residual_sums.reshape(n_models, -1)
    # Fill empty leaves with the overall mean so that they do not widen the tree's output range.
    overall_mean = residual_sums.sum(axis=1, keepdims=True) / row_counts.sum(
        axis=1, keepdims=True
    )
    return tests, np.where(
        row_counts > 0, residual_sums / np.maximum(row_counts, 1), overall_mean
    )


def _find_best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split by variance reduction, with child counts and residual sums."""
    left_sums = sums.cumsum(axis=-2)
    row_counts, residual_sums = np.moveaxis(
        [left_sums, left_sums[..., -1:, :] - left_sums], -1, 0
    )
    means = residual_sums / np.maximum(row_counts, 1)
    gains = (row_counts[0] * row_counts[1] * np.square(means[0] - means[1])).reshape(
        *sums.shape[:2], -1
    )
    split = np.divmod(
        np.where(gains.max(axis=-1) > 0, gains.argmax(axis=-1), BINS - 1), BINS
    )
    best = (*np.indices(sums.shape[:2]), *split)
    return (
        np.stack(split, axis=-1),
        np.moveaxis(row_counts, 0, -1)[best],
        np.moveaxis(residual_sums, 0, -1)[best],
    )


def _get_node_indices(tests: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the node each row reaches in each tree after all `tests`, indexed from the left."""
    features = tests[..., 0]
    edges = tests[..., 1:].astype(np.uint8)
    nodes = np.zeros((len(tests), bins.shape[1]), np.uint8)
    for level in range(tests.shape[1].bit_length()):
        goes_right = np.zeros(nodes.shape, bool)
        for node, split_idx in enumerate(range(2**level - 1, 2 ** (level + 1) - 1)):
            goes_right |= (nodes == node) & (
                bins[features[:, split_idx]] > edges[:, split_idx]
            )
        nodes += nodes + goes_right.view(np.uint8)
    return nodes
