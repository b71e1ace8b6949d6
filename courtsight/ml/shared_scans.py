"""Shared scans over cached examples that evaluate many models and folds in a single pass.

Each model is identified by a key. Every task computes partial aggregates for its keys, Spark groups
them by key, and a task merges them into a small final result. Only those results are collected.
When the data is too small to saturate the cluster, it is replicated and the keys are distributed
across the replicas ("lanes"), which run in parallel. Partial aggregates are merged in a fixed
order, so results are deterministic across lanes and reruns. Rows are cached as packed matrices to
avoid per-value conversion on each pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from courtsight.ml.examples import MAX_PARTITION_ROWS, Examples, Scores, Split
from courtsight.ml.forecaster import FormulaModel
from courtsight.ml.moments import Moments, merge_packed
from courtsight.operators.statistics import Span
from courtsight.operators.summaries import MergeFn, as_matrix, as_vector
from courtsight.runtime import cached

# Maximum number of partial aggregates that one task merges per key.
FAN_IN = 64
# Each partition emits a partial aggregate per key. With at least this many keys, use as few
# partitions as possible and rely on lanes for parallelism.
MANY_KEYS = 64

# Small enough for a batch's features to fit in the CPU cache.
_ROWS_PER_BATCH = 1_024
_PACK_SCHEMA = "seasons binary, lots binary, features binary, labels binary"
_SUMMARY_SCHEMA = "key long, part long, summary binary"
_NUM_LABEL_STATS = 3


class SeasonRows(NamedTuple):
    """The examples in one partition, sorted by season and then by random sort key (`lots`)."""

    seasons: np.ndarray
    lots: np.ndarray
    features: np.ndarray
    labels: np.ndarray

    @classmethod
    def unpack(cls, table: pa.Table) -> SeasonRows:
        """Deserialize rows from a table of packed batches."""
        seasons, sort_keys, features, labels = (
            np.concatenate([np.frombuffer(blob.as_buffer(), dtype) for blob in column])
            for column, dtype in zip(table.columns, (np.int64, np.int64, float, float))
        )
        return cls(seasons, sort_keys, features.reshape(len(labels), -1), labels)

    def blocks(self, span: Span) -> Iterator[slice]:
        """Yield batch-sized slices covering the rows in a season range."""
        first, end = np.searchsorted(self.seasons, span)
        for start in range(first, end, _ROWS_PER_BATCH):
            yield slice(start, min(start + _ROWS_PER_BATCH, end))

    def within(self, span: Span) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of unscaled features and labels for a season range."""
        return (
            (self.features[block], self.labels[block]) for block in self.blocks(span)
        )


@dataclass(frozen=True)
class SharedScans:
    """Packed `rows`, split into `parts` size-bounded partitions and replicated `lanes` times."""

    rows: DataFrame
    parts: int
    lanes: int

    def run(
        self,
        keys: Iterable[int],
        summarize: Callable[[int, SeasonRows], Iterable[np.ndarray]],
        merge: MergeFn,
        finalize: Callable[[int, np.ndarray], np.ndarray] = lambda key, total: total,
    ) -> dict[int, np.ndarray]:
        """Aggregate by key in one pass: `summarize` the rows, then `merge` and `finalize`."""
        keys, num_partitions, num_lanes = list(keys), self.parts, self.lanes

        def aggregate(
            key: int, part: int, summaries: Iterable, is_final: bool
        ) -> pa.RecordBatch:
            total = reduce(merge, summaries)
            total = finalize(key, total) if is_final else total
            return pa.record_batch(
                {"key": [key], "part": [part], "summary": [_to_bytes(total)]}
            )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lane, part = divmod(TaskContext.get().partitionId(), num_partitions)
            if non_empty_batches := list(filter(len, batches)):
                rows = SeasonRows.unpack(pa.Table.from_batches(non_empty_batches))
                for key in keys[lane::num_lanes]:
                    summaries = iter(summarize(key, rows))
                    if (first := next(summaries, None)) is not None:
                        yield aggregate(
                            key, part, chain([first], summaries), num_partitions == 1
                        )

        def make_group_merger(is_final: bool) -> Callable[[pa.Table], pa.Table]:
            def merge_group(group: pa.Table) -> pa.Table:
                key, part, packed = (
                    column.to_pylist() for column in group.sort_by("part")
                )
                total = aggregate(
                    key[0], part[0] // FAN_IN, map(_from_bytes, packed), is_final
                )
                return pa.Table.from_batches([total])

            return merge_group

        partials_df, remaining = (
            self.rows.mapInArrow(aggregate_partition, _SUMMARY_SCHEMA),
            num_partitions,
        )
        while remaining > 1:
            remaining = math.ceil(remaining / FAN_IN)
            groups = partials_df.groupBy("key", expr(f"part div {FAN_IN}"))
            partials_df = groups.applyInArrow(
                make_group_merger(remaining == 1), _SUMMARY_SCHEMA
            )
        return {
            row["key"]: _from_bytes(row["summary"])
            for row in partials_df.toArrow().to_pylist()
        }


@contextmanager
def shared_scans(examples: Examples, keys: int, seed: int = 0) -> Iterator[SharedScans]:
    """Cache the examples for scans of about `keys` keys each; `seed` sets the random row order."""
    task = examples.require_rows().task
    num_partitions = examples.partitions
    if keys >= MANY_KEYS:
        num_partitions = math.ceil(examples.size / MAX_PARTITION_ROWS)
    num_cores = examples.rows.sparkSession.sparkContext.defaultParallelism
    num_lanes = max(1, min(keys, num_cores // num_partitions))
    replicated_df = examples.rows.select(
        col("season").cast("long").alias("season"),
        examples.lot(seed).alias("lot"),
        as_vector(task.features).alias("features"),
        col(task.label).cast("double").alias("label"),
        expr(f"explode(sequence(0, {num_lanes - 1})) AS lane"),
    )
    partition_id = expr(f"int(lane * {num_partitions} + pmod(lot, {num_partitions}))")
    sorted_df = replicated_df.repartitionById(
        num_lanes * num_partitions, partition_id
    ).sortWithinPartitions("season", "lot")
    with cached(
        sorted_df.drop("lane").mapInArrow(_pack_batches, _PACK_SCHEMA)
    ) as packed_df:
        yield SharedScans(packed_df, num_partitions, num_lanes)


def score_on_folds(
    scans: SharedScans,
    splits: Sequence[Split],
    models: Sequence[Sequence[FormulaModel]],
    threshold: float | None,
) -> Scores:
    """Evaluate each split's models on its test rows in a single pass.

    Return R-squared if `threshold` is None, and accuracy otherwise.
    """

    def summarize(key: int, rows: SeasonRows) -> Iterator[np.ndarray]:
        for raw_features, labels in rows.within(splits[key].fold.test_span):
            features = splits[key].scaling.transform(raw_features)
            predictions = np.array([model.predict(features) for model in models[key]])
            if threshold is None:
                row_metrics = np.square(predictions - labels)
            else:
                row_metrics = np.where(
                    labels == 1, predictions > threshold, predictions <= threshold
                )
            yield np.append(
                compute_column_moments(labels).pack(), row_metrics.sum(axis=1)
            )

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        moments = merge_packed(left[:_NUM_LABEL_STATS], right[:_NUM_LABEL_STATS])
        return np.append(moments, (left + right)[_NUM_LABEL_STATS:])

    def compute_scores(total: np.ndarray) -> list[float | None]:
        moments = Moments.unpack(total[:_NUM_LABEL_STATS])
        sums = total[_NUM_LABEL_STATS:]
        if threshold is not None:
            return (sums / moments.weight).tolist()
        return (
            (1 - sums / moments.scatter[0]).tolist()
            if moments.varies[0]
            else [None] * len(sums)
        )

    totals = scans.run(range(len(splits)), summarize, merge)
    return [compute_scores(totals[key]) for key in range(len(splits))]


def compute_column_moments(values: np.ndarray) -> Moments:
    """Compute the moments of `values`, flattened into a single column."""
    return Moments.of(np.empty((values.size, 0)), values.ravel())


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        seasons, sort_keys, features, labels = batch.columns
        arrays = (
            seasons.to_numpy(),
            sort_keys.to_numpy(),
            as_matrix(features),
            labels.to_numpy(),
        )
        yield pa.record_batch(
            [[array.tobytes()] for array in arrays], names=SeasonRows._fields
        )


def _to_bytes(summary: np.ndarray) -> bytes:
    return np.concatenate(
        [[summary.ndim, *summary.shape], summary.ravel()], dtype=float
    ).tobytes()


def _from_bytes(packed: bytes) -> np.ndarray:
    flat = np.frombuffer(packed)
    shape, values = np.split(flat[1:], [int(flat[0])])
    return values.reshape(shape.astype(int))
