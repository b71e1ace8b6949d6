"""Train networks for all folds and scalers in the number of passes needed for one network.

Each network uses the same initial weights, sample weights and precision as `fit_neural`, so it
takes the same optimization steps. Only weights and gradients move between driver and executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, row_number

from courtsight.ml import neural
from courtsight.ml.examples import Examples, Scores, Split
from courtsight.ml.lbfgs import LossAndGradient, minimize_lbfgs_batch
from courtsight.ml.network_passes import MultilayerPerceptron
from courtsight.ml.neural import LabelBins, init_weights
from courtsight.ml.shared_scans import (
    SeasonRows,
    SharedScans,
    score_on_folds,
    shared_scans,
)
from courtsight.operators.statistics import Span
from courtsight.runtime import broadcast, run_concurrently, create_small_dataframe

# L-BFGS stores about 25 values per weight. Above this limit, networks are trained in batches.
MAX_WEIGHTS = 1 << 20


class _PartialBlocks(NamedTuple):
    """Sorted hashes (`lots`) of the rows in partial blocks, and the `sizes` of those blocks.

    A trailing sentinel entry holds the full block size, which applies to all other rows.
    """

    lots: np.ndarray
    sizes: np.ndarray

    def shares(self, row_hashes: np.ndarray) -> np.ndarray:
        """Return each row's sample weight, the reciprocal of its block size."""
        indices = np.searchsorted(self.lots, row_hashes)
        return 1 / self.sizes[np.where(self.lots[indices] == row_hashes, indices, -1)]


@dataclass(frozen=True)
class _Network:
    """Network for one `split`, trained with the NumPy dtype `kind`."""

    split: Split
    bins: LabelBins
    last_rows: _PartialBlocks
    layers: Sequence[int]
    kind: str
    weights: np.ndarray

    def measure(self, weights: np.ndarray, rows: SeasonRows) -> Iterator[np.ndarray]:
        """Yield each training block's total sample weight, loss and gradient at `weights`."""
        (fold, scaling), perceptron = self.split, MultilayerPerceptron(
            self.layers, weights, self.kind
        )
        for block in rows.blocks(fold.training_span):
            features = scaling.transform(rows.features[block]).astype(
                self.kind, copy=False
            )
            classes = np.searchsorted(self.bins.edges, rows.labels[block], side="right")
            yield perceptron.backward(
                features, classes, self.last_rows.shares(rows.lots[block])
            )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability-weighted average of the bins' mean labels."""
        _, log_probs = MultilayerPerceptron(self.layers, self.weights, "f8").forward(
            features
        )
        return np.array(self.bins.means) @ np.exp(log_probs)


def has_fixed_epochs(setting: Mapping) -> bool:
    """Return whether a `fit_neural` setting has no early stopping parameters."""
    return setting.keys() <= {"hidden", "epochs", "bins", "block_rows"}


def validate_networks(
    examples: Examples, splits: Sequence[Split], settings: Sequence[Mapping], seed: int
) -> Scores:
    """Compute R-squared on each split for settings with a fixed number of epochs."""
    with shared_scans(examples, len(splits), seed) as scans:
        trained = [
            _fit_splits(scans, examples, splits, seed, **setting)
            for setting in settings
        ]
        return score_on_folds(scans, splits, list(zip(*trained)), None)


def _fit_splits(
    scans: SharedScans,
    examples: Examples,
    splits: Sequence[Split],
    seed: int,
    hidden: Sequence[int] = neural.HIDDEN_LAYERS,
    epochs: int = neural.EPOCHS,
    bins: int = neural.BINS,
    block_rows: int = neural.BLOCK_ROWS,
) -> list[_Network]:
    spark = examples.rows.sparkSession
    layers = [len(examples.task.features), *hidden]
    spans = sorted({fold.training_span for fold, _ in splits})
    jobs = [partial(_find_partial_blocks, examples, spans, seed, block_rows)]
    jobs += [partial(LabelBins.of, examples.within(span), bins) for span in spans]
    partial_blocks, *label_bins = run_concurrently(spark, jobs)
    bins_by_span = dict(zip(spans, label_bins))
    bins_by_size = {len(b.means): b for b in label_bins}
    initial_weights = {
        size: init_weights(spark, layers, b, seed) for size, b in bins_by_size.items()
    }

    def init_network(split: Split) -> _Network:
        span = split.fold.training_span
        dtype = "f8" if examples.count(span) < neural.MIN_PACKED_ROWS else "f4"
        size = len(bins_by_span[span].means)
        return _Network(
            split,
            bins_by_span[span],
            partial_blocks[span],
            [*layers, size],
            dtype,
            initial_weights[size],
        )

    networks = list(map(init_network, splits))
    batch_size = max(1, MAX_WEIGHTS // max(map(len, initial_weights.values())))
    batches = (
        networks[start : start + batch_size]
        for start in range(0, len(networks), batch_size)
    )
    return [network for batch in batches for network in _train(scans, batch, epochs)]


def _train(
    scans: SharedScans, networks: Sequence[_Network], epochs: int
) -> list[_Network]:
    spark = scans.rows.sparkSession
    networks_bc = broadcast(spark, networks)

    def evaluate_objectives(
        candidates: dict[int, np.ndarray],
    ) -> dict[int, LossAndGradient]:
        weights_bc = broadcast(spark, candidates)
        try:
            totals = scans.run(
                sorted(candidates, key=lambda key: networks[key].split.fold),
                lambda key, rows: networks_bc.value[key].measure(
                    weights_bc.value[key], rows
                ),
                np.add,
                lambda _, total: total[1:] / total[0],
            )
        finally:
            weights_bc.destroy()
        return {key: (totals[key][0], totals[key][1:]) for key in candidates}

    try:
        fitted_weights = minimize_lbfgs_batch(
            evaluate_objectives, [network.weights for network in networks], epochs
        )
    finally:
        networks_bc.destroy()
    return [
        replace(network, weights=weights)
        for network, weights in zip(networks, fitted_weights)
    ]


def _find_partial_blocks(
    examples: Examples, spans: Sequence[Span], seed: int, block_rows: int
) -> dict[Span, _PartialBlocks]:
    """For each span, find the rows in the trailing partial block of each `shuffled` partition."""
    subsets = enumerate(map(examples.within, spans))
    span_lookup = [
        (span_id, season, subset.partitions)
        for span_id, subset in subsets
        for season in subset.seasons
    ]
    span_lookup = create_small_dataframe(
        examples.rows.sparkSession, span_lookup, "span int, season int, partitions int"
    )
    df = examples.rows.select("season", examples.lot(seed).alias("lot"))
    df = df.join(F.broadcast(span_lookup), "season")
    window = Window.partitionBy("span", "part")
    ranked_df = df.withColumn("part", expr("pmod(hash(lot), partitions)")).select(
        "span",
        "lot",
        (count("*").over(window) % block_rows).alias("size"),
        row_number().over(window.orderBy(desc("lot"))).alias("from_end"),
    )
    trailing_rows = (
        ranked_df.filter("from_end <= size").drop("from_end").toArrow().sort_by("lot")
    )
    span_ids, row_hashes, sizes = (
        column.to_numpy() for column in trailing_rows.columns
    )
    return {
        span: _PartialBlocks(
            np.append(row_hashes[span_ids == span_id], np.iinfo(np.int64).max),
            np.append(sizes[span_ids == span_id], block_rows),
        )
        for span_id, span in enumerate(spans)
    }
