"""Bigram count tables over integer unit IDs, packed in a binary format for cheap repeated reads.

Keys encode a unit and side in the high bits and a neighbour in the low bits. Each row stores a run
of sorted keys as binary columns: `heads` (the distinct high bits), `neighbours` and `counts`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from courtsight.llm.batches import Batches

UNIT_BITS = 31
# Maximum number of hot words whose neighbours are spread across all buckets to reduce skew.
MAX_HOT_WORDS = 8_192

_PACKED_SCHEMA = "bucket long, heads binary, neighbours binary, counts binary"
_PAIRS_PER_BUCKET = 500_000
_PAIRS_PER_ROW = 512
_ROWS_PER_BATCH = 256
_TOKENS_PER_TASK = 1 << 25

# Takes a batch of packed rows and returns a function mapping the unit IDs it references to values.
LookUp = Callable[[pa.RecordBatch], Callable[[np.ndarray], np.ndarray]]


class AdjacencyRuns(NamedTuple):
    """Adjacency lists: flat `neighbours` and `counts`, with per-run `units`, `sides` and `sizes`.

    A side of 1 means the neighbours precede their unit.
    """

    units: np.ndarray
    sides: np.ndarray
    sizes: np.ndarray
    neighbours: np.ndarray
    counts: np.ndarray

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand the runs into parallel arrays of units, neighbours and counts."""
        return self.units.repeat(self.sizes), self.neighbours, self.counts


class UnitValues(NamedTuple):
    """Per-unit values: the array `first` for low IDs, and a (`unit`, `value`) DataFrame `rest`.

    The array has a bounded length, and `rest` is set only if some units do not fit in it.
    """

    first: np.ndarray
    rest: DataFrame | None = None

    @contextmanager
    def beside(self, rows: DataFrame) -> Iterator[tuple[DataFrame, LookUp]]:
        """Make the values available to tasks that read the materialized, packed `rows`.

        The array is broadcast. Each row is joined only to the units in `rest` that it references.
        """
        broadcast = rows.sparkSession.sparkContext.broadcast(self.first)
        array_size = len(self.first)

        def extract_overflow_units(batches: Batches) -> Batches:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                ((units, _, _, neighbours, _),) = entries(row)
                ids = np.union1d(
                    units[units >= array_size], neighbours[neighbours >= array_size]
                )
                yield pa.record_batch(
                    {"row": pa.repeat(row["row"][0], len(ids)), "unit": ids}
                )

        def make_lookup(batch: pa.RecordBatch) -> Callable[[np.ndarray], np.ndarray]:
            if "rest" not in batch.column_names or not len(batch["rest"].flatten()):
                return broadcast.value.take
            ids, values = (
                field.to_numpy() for field in batch["rest"].flatten().sort().flatten()
            )
            return lambda units: np.where(
                units < array_size,
                broadcast.value.take(units, mode="clip"),
                values.take(np.searchsorted(ids, units), mode="clip"),
            )

        if self.rest is not None:
            lookup_df = rows.mapInArrow(
                extract_overflow_units, "row long, unit long"
            ).join(self.rest, "unit")
            lookup_df = lookup_df.groupBy("row").agg(
                expr("collect_list(struct(unit, value)) AS rest")
            )
            rows = rows.join(lookup_df, "row", "left")
        try:
            yield rows, make_lookup
        finally:
            broadcast.destroy()


def estimate_hot_words(num_tokens: int) -> int:
    """Estimate how many frequent words could have more neighbours than fit in one bucket."""
    return min(num_tokens // _PAIRS_PER_BUCKET, MAX_HOT_WORDS)


def count_pairs(
    rows: DataFrame,
    extract_pairs: Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray]]],
    num_tokens: int,
) -> DataFrame:
    """Count each pair that `extract_pairs` finds in `rows`. `num_tokens` may be approximate."""
    num_buckets = num_tokens // _PAIRS_PER_BUCKET + 1

    def bucket_by_pair(batches: Batches) -> Batches:
        for first, second in extract_pairs(batches):
            keys, counts = np.unique(
                _encode_pair_keys(first, 0, second), return_counts=True
            )
            yield _pack_by_bucket(keys, counts, keys % 1_000_000_007 % num_buckets)

    return _sum_pair_counts(rows.mapInArrow(bucket_by_pair, _PACKED_SCHEMA))


def build_adjacency_lists(
    pairs: DataFrame, num_tokens: int, num_hot_units: int
) -> DataFrame:
    """Build adjacency lists that index each pair under both of its units.

    A unit's neighbours are stored in one row, or across many for the first `num_hot_units` units.
    """
    num_buckets = num_tokens // _PAIRS_PER_BUCKET + 1

    def bucket_by_unit(batches: Batches) -> Batches:
        for batch in batches:
            for first, second, counts in map(AdjacencyRuns.pairs, entries(batch)):
                keys = np.append(
                    _encode_pair_keys(first, 0, second),
                    _encode_pair_keys(second, 1, first),
                )
                units = np.append(first, second)
                bucket_keys = np.where(
                    units < num_hot_units, keys % 1_000_000_007, units
                )
                yield _pack_by_bucket(
                    keys, np.tile(counts, 2), bucket_keys % num_buckets
                )

    return _sum_pair_counts(pairs.mapInArrow(bucket_by_unit, _PACKED_SCHEMA))


def coalesce_by_tokens(packed_df: DataFrame, num_tokens: int) -> DataFrame:
    """Coalesce a materialized table to a few task waves, as each task emits fixed-size totals."""
    num_cores = packed_df.sparkSession.sparkContext.defaultParallelism
    return packed_df.coalesce(
        num_cores * (num_tokens // (num_cores * _TOKENS_PER_TASK) + 1)
    )


def entries(batch: pa.RecordBatch) -> Iterator[AdjacencyRuns]:
    """Decode packed rows into `AdjacencyRuns`, up to `_ROWS_PER_BATCH` rows at a time."""
    for start in range(0, len(batch), _ROWS_PER_BATCH):
        (heads, sizes), neighbours, counts = _unpack_pairs(
            batch.slice(start, _ROWS_PER_BATCH)
        )
        yield AdjacencyRuns(
            *np.divmod(heads.astype(int), 2), sizes.astype(int), neighbours, counts
        )


def _encode_pair_keys(
    units: np.ndarray, side: int, neighbours: np.ndarray
) -> np.ndarray:
    return units.astype(np.int64) << UNIT_BITS + 1 | side << UNIT_BITS | neighbours


def _sum_pair_counts(bucketed_df: DataFrame) -> DataFrame:
    def sum_bucket(rows: pa.Table) -> pa.Table:
        (heads, sizes), neighbours, counts = _unpack_pairs(rows)
        keys = heads.astype(np.int64).repeat(sizes) << UNIT_BITS | neighbours
        order = keys.argsort()
        keys = keys[order]
        key_starts = _run_starts(keys)
        keys = keys[key_starts]
        counts = np.add.reduceat(counts[order], key_starts, dtype=np.int64)
        unit_starts = _run_starts(keys >> UNIT_BITS + 1)
        row_starts = unit_starts[_run_starts(unit_starts // _PAIRS_PER_ROW)]
        buckets = np.full(len(row_starts), rows["bucket"][0].as_py())
        return pa.Table.from_batches([_pack_pairs(buckets, keys, counts, row_starts)])

    aggregated_df = bucketed_df.groupBy("bucket").applyInArrow(
        sum_bucket, _PACKED_SCHEMA
    )
    return aggregated_df.drop("bucket").withColumn("row", monotonically_increasing_id())


def _pack_by_bucket(
    keys: np.ndarray, counts: np.ndarray, buckets: np.ndarray
) -> pa.RecordBatch:
    order = _downcast(buckets).argsort(kind="stable")
    row_starts = _run_starts(buckets[order])
    return _pack_pairs(
        buckets[order[row_starts]], keys[order], counts[order], row_starts
    )


def _pack_pairs(
    buckets: np.ndarray, keys: np.ndarray, counts: np.ndarray, row_starts: np.ndarray
) -> pa.RecordBatch:
    def split_runs(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        return (
            values[start:end]
            for start, end in pairwise([*offsets.tolist(), len(values)])
        )

    is_head = np.diff(keys >> UNIT_BITS, prepend=-1) != 0
    is_head[row_starts] = True
    head_starts = np.flatnonzero(is_head)
    heads = np.column_stack(
        [keys[head_starts] >> UNIT_BITS, np.diff(head_starts, append=len(keys))]
    )
    heads = split_runs(
        heads.astype(np.uint32), np.searchsorted(head_starts, row_starts)
    )
    neighbours = split_runs((keys & (1 << UNIT_BITS) - 1).astype(np.int32), row_starts)
    return pa.record_batch(
        {
            "bucket": buckets,
            "heads": [run.tobytes() for run in heads],
            "neighbours": [run.tobytes() for run in neighbours],
            "counts": [
                _downcast(run).tobytes() for run in split_runs(counts, row_starts)
            ],
        }
    )


def _unpack_pairs(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Decode packed rows into a 2 x n array of heads and run lengths, neighbours, and counts."""
    heads, neighbours, counts = (
        rows[col].to_pylist() for col in ("heads", "neighbours", "counts")
    )
    widths = (
        4 * len(run) // len(neighbour_run)
        for run, neighbour_run in zip(counts, neighbours)
    )
    return (
        np.frombuffer(b"".join(heads), np.uint32).reshape(-1, 2).T,
        np.frombuffer(b"".join(neighbours), np.int32),
        np.concatenate(
            [np.frombuffer(run, f"u{width}") for run, width in zip(counts, widths)]
        ),
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))
