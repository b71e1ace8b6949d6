"""Compute per-node label histograms for many bootstrapped trees from binned examples.

Each example is binned once. Its bootstrap count for each tree is derived from its key, so samples
are never stored. Labels are quantized to integers, which makes the sums exact and independent of
row order and partitioning.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from courtsight.ml.bin_sums import (
    BINS,
    EDGE_SAMPLE_ROWS,
    LABEL_BITS,
    MAX_PACKED_COUNT,
    build_histograms,
    pack_label_stats,
    assign_bins,
    encode_bin_pairs,
    unpack_label_stats,
)
from courtsight.ml.examples import Examples
from courtsight.operators.summaries import as_vector, sample_vectors
from courtsight.runtime import cached

# Each task emits a histogram for every node, so tasks below the minimum are not worth the overhead.
MIN_TASK_ROWS, MAX_TASK_ROWS = 40_000, 2_000_000

_ROWS_PER_PACK = 5_000
_PACKS_PER_BATCH = 64
_NODES_PER_GROUP = 32
_LEADING_FEATURES = 3
# The total bootstrap count of this many rows almost always fits within MAX_PACKED_COUNT.
_SHARED_ROWS = 30_000
# Map each 16-bit random number to a bootstrap count from a Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)
_OUT_OF_BAG_THRESHOLD = np.uint64(int(np.count_nonzero(_POISSON_LOOKUP == 0)) << 48)


class SplitCondition(NamedTuple):
    """A predicate on the bin of `feature`: `bin > edge` if `above`, otherwise `bin <= edge`."""

    feature: int
    edge: int
    above: bool


class NodeLocation(NamedTuple):
    """A node's `path` from the root, and its tree's odd bootstrap hash multiplier, `sampler`."""

    path: tuple[SplitCondition, ...]
    sampler: int


@dataclass(frozen=True)
class BinnedExamples:
    """Cached, packed rows with features binned by `edges` and labels quantized over [low, high]."""

    packs: DataFrame
    edges: Sequence[np.ndarray]
    low: float
    high: float
    step: float
    tasks: int

    def mean_label(self, rows: int, quantized_sum: int) -> float:
        """Return the mean label given a row count and the sum of the quantized labels."""
        return min(self.low + self.step * quantized_sum / max(rows, 1), self.high)

    def histograms(
        self, places: Sequence[NodeLocation]
    ) -> dict[NodeLocation, np.ndarray]:
        """Sum bootstrap counts and quantized labels by node, feature and bin in one pass."""
        places, n_features = sorted(places), len(self.edges)
        split_counts = Counter(
            condition.feature for node in places for condition in node.path
        )
        sort_features = [
            feature for feature, _ in split_counts.most_common(_LEADING_FEATURES)
        ]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((len(places), n_features, BINS, 2), np.int64)
            packs = (pack.as_py() for batch in batches for pack in batch["pack"])
            while buffer := b"".join(islice(packs, _PACKS_PER_BATCH)):
                block = _Block(
                    np.frombuffer(buffer, _record_dtype(n_features)), sort_features
                )
                for total, sums in zip(totals, block.histograms(places)):
                    total += sums[:n_features]
            for start in range(0, len(places), _NODES_PER_GROUP):
                sums = totals[start : start + _NODES_PER_GROUP].tobytes()
                yield pa.record_batch({"first": [start], "sums": [sums]})

        def merge_histograms(group: pa.Table) -> pa.Table:
            sums = sum(
                np.frombuffer(part.as_buffer(), np.int64) for part in group["sums"]
            )
            return pa.table({"first": group["first"][:1], "sums": [sums.tobytes()]})

        schema = "first long, sums binary"
        n_partitions = min(_get_default_parallelism(self.packs), self.tasks)
        partials_df = self.packs.mapInArrow(aggregate_partition, schema).repartition(
            n_partitions, "first"
        )
        totals = (
            partials_df.groupBy("first")
            .applyInArrow(merge_histograms, schema)
            .toArrow()
            .sort_by("first")
        )
        sums = np.frombuffer(b"".join(totals["sums"].to_pylist()), np.int64)
        return dict(zip(places, sums.reshape(len(places), n_features, BINS, 2)))


@contextmanager
def binned_examples(examples: Examples, seed: int) -> Iterator[BinnedExamples]:
    """Bin and cache the examples at one byte per feature, in even partitions of bounded size."""
    task = examples.require_rows().task
    df = examples.rows
    n_rows = examples.size
    vector = as_vector(task.features).alias("features")
    label = col(task.label).cast("double")
    sample = sample_vectors(
        df, n_rows, vector, examples.lot(seed + 1), EDGE_SAMPLE_ROWS
    )
    edges = [compute_bin_edges(values) for values in sample.T]
    low, high = df.agg(F.min(label), F.max(label)).first()
    if not math.isfinite(high - low):
        raise ValueError(f"the labels of task '{task.name}' must be finite")
    # The sum of all quantized labels must fit in a long.
    step = (high - low) / 2 ** min(LABEL_BITS, 62 - n_rows.bit_length()) or 1.0

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            records = np.zeros(len(batch), _record_dtype(len(edges)))
            row_hashes, labels, *features = (
                column.to_numpy() for column in batch.columns
            )
            records["lot"], records["steps"] = row_hashes.view(np.uint64), np.rint(
                (labels - low) / step
            )
            for feature_idx, values in enumerate(features):
                if not np.isfinite(values).all():
                    raise ValueError("the features of a forest must be finite")
                records["bins"][:, feature_idx] = assign_bins(
                    values, edges[feature_idx]
                )
            chunks = np.array_split(records, math.ceil(len(records) / _ROWS_PER_PACK))
            yield pa.record_batch({"pack": [chunk.tobytes() for chunk in chunks]})

    n_tasks = _get_default_parallelism(df) * math.ceil(
        n_rows / MAX_TASK_ROWS / _get_default_parallelism(df)
    )
    n_tasks = min(n_tasks, math.ceil(n_rows / MIN_TASK_ROWS))
    double_cols = [col(name).cast("double") for name in (task.label, *task.features)]
    input_df = df.select(examples.lot(seed).alias("_lot"), *double_cols)
    with cached(
        input_df.mapInArrow(pack_partition, "pack binary").repartition(n_tasks)
    ) as packed_df:
        yield BinnedExamples(packed_df, edges, low, high, step, n_tasks)


def compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoint edges for equal-frequency bins, limiting a frequent value to one bin."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= BINS:
        return midpoints
    cumulative_counts = np.minimum(counts, len(values) / BINS).cumsum()
    indices = np.searchsorted(
        cumulative_counts, cumulative_counts[-1] * np.arange(1, BINS) / BINS
    )
    return midpoints[np.unique(np.minimum(indices, len(midpoints) - 1))]


def draw_bootstrap_sample(
    row_hashes: np.ndarray, multiplier: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tree's sampled row indices and bootstrap counts, using multiply-shift hashing."""
    tree_hashes = row_hashes * np.uint64(multiplier)
    in_bag = np.flatnonzero(tree_hashes >= _OUT_OF_BAG_THRESHOLD)
    return in_bag, _times(tree_hashes.take(in_bag))


def _times(tree_hashes: np.ndarray) -> np.ndarray:
    return _POISSON_LOOKUP.take((tree_hashes >> np.uint64(48)).view(np.int64))


class _Block:
    """A block of rows that a task aggregates together.

    Rows are sorted so that each feature pair ends in a run of its most frequent bin pair, which is
    aggregated in bulk. Ties are sorted by `sort_features`, the features the trees split on most
    often, to improve memory locality for each node's rows.
    """

    def __init__(self, records: np.ndarray, sort_features: Sequence[int] = ()):
        bins = np.ascontiguousarray(records["bins"].T)
        feature_order = np.argsort(
            [np.bincount(column).max() for column in bins], kind="stable"
        )
        bin_pairs = encode_bin_pairs(bins[feature_order])
        modes = np.array([np.bincount(column).argmax() for column in bin_pairs])
        last_non_mode = np.zeros(len(records), np.int16)
        for pair_number, (column, mode) in enumerate(zip(bin_pairs, modes), 1):
            last_non_mode[column != mode] = pair_number
        row_order = np.lexsort(
            [*(bins[feature] for feature in reversed(sort_features)), -last_non_mode]
        )
        self._ends = np.array(
            [np.count_nonzero(last_non_mode > pair) for pair in range(len(bin_pairs))]
        )
        self._bins = bins.take(row_order, axis=1)
        self._cells = bin_pairs.take(row_order, axis=1)
        self._lots = records["lot"][row_order]
        self._tallies = pack_label_stats(records["steps"][row_order])
        self._usual_bins = (
            np.arange(len(bins)),
            np.column_stack(divmod(modes, BINS)).ravel(),
        )
        self._by_feature = np.argsort(feature_order)

    def histograms(self, places: Sequence[NodeLocation]) -> Iterator[np.ndarray]:
        """Yield each node's bootstrap counts and quantized label sums by feature and bin.

        Filtered row indices are reused for any prefix that a path shares with the previous path.
        """
        prev_path = ()
        row_stack = [np.arange(len(self._lots))]
        for path, nodes in groupby(places, lambda node: node.path):
            while prev_path[: len(row_stack) - 1] != path[: len(row_stack) - 1]:
                row_stack.pop()
            for feature, edge, above in path[len(row_stack) - 1 :]:
                bins = self._bins[feature].take(row_stack[-1])
                row_stack.append(
                    row_stack[-1].compress(bins > edge if above else bins <= edge)
                )
            prev_path = path
            multipliers = [node.sampler for node in nodes]
            if len(multipliers) > 1:
                yield from self._of_trees(row_stack[-1], multipliers)[
                    :, self._by_feature
                ]
            else:
                yield self._of_tree(row_stack[-1], *multipliers)[self._by_feature]

    def _of_tree(self, rows: np.ndarray, multiplier: int) -> np.ndarray:
        in_bag, counts = draw_bootstrap_sample(self._lots.take(rows), multiplier)
        return self._counted(rows.take(in_bag), counts)

    def _of_trees(self, rows: np.ndarray, multipliers: Sequence[int]) -> np.ndarray:
        """Build histograms for trees sharing a node, reading its rows once, even if out-of-bag."""
        totals = np.zeros((len(multipliers), len(self._bins), BINS, 2), np.int64)
        for chunk in np.array_split(rows, len(rows) // _SHARED_ROWS + 1):
            bin_pairs = self._cells_of(chunk)
            row_hashes = self._lots[chunk]
            stats = self._tallies[chunk]
            for total, multiplier in zip(totals, multipliers):
                counts = _times(row_hashes * np.uint64(multiplier))
                within_limit = counts.sum() <= MAX_PACKED_COUNT
                total += (
                    self._added(bin_pairs, stats * counts)
                    if within_limit
                    else self._counted(chunk, counts)
                )
        return totals

    def _counted(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        if (n_chunks := math.ceil(int(counts.sum()) / MAX_PACKED_COUNT)) > 1:
            return sum(
                map(
                    self._counted,
                    *(np.array_split(array, n_chunks) for array in (rows, counts)),
                )
            )
        return self._added(self._cells_of(rows), self._tallies.take(rows) * counts)

    def _cells_of(self, rows: np.ndarray) -> list[np.ndarray]:
        ends = np.searchsorted(rows, self._ends).tolist()
        return [bin_pairs.take(rows[:end]) for bin_pairs, end in zip(self._cells, ends)]

    def _added(self, bin_pairs: Sequence[np.ndarray], stats: np.ndarray) -> np.ndarray:
        sums = build_histograms(bin_pairs, stats)
        sums[self._usual_bins] += stats.sum() - sums.sum(axis=1)
        return unpack_label_stats(sums)


def _record_dtype(width: int) -> np.dtype:
    """Return the dtype of a packed row, padded with a constant feature if `width` is odd."""
    return np.dtype(
        [("lot", "<u8"), ("steps", "<f8"), ("bins", "u1", (width + width % 2,))]
    )


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism
