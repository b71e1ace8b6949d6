"""Fixed-size NumPy aggregates of a DataFrame, computed per partition and merged in a fixed order.

Intended for sums of outer products, where a native aggregate would need one expression per pair of
columns. Merging in partition ID order makes the results bitwise reproducible across runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

KeyedSummaries = Iterable[tuple[int, np.ndarray]]
MergeFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Maximum number of summaries per key collected to the driver, regardless of the partition count.
MAX_COLLECTED = 256
# Approximate number of matrix cells that a task processes at a time.
MATRIX_CELLS = 4_000_000

_SCHEMA = "key long, part long, summary array<double>"


def as_vector(columns: Sequence[str], kind: str = "double") -> Column:
    """Combine numeric columns into an array of SQL type `kind`, as expected by `as_matrix`."""
    return expr(f"array({', '.join(f'{kind}(`{name}`)' for name in columns)})")


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length arrays to the rows of a NumPy matrix, mapping nulls to NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def row_slices(rows: int, cells_per_row: int) -> list[slice]:
    """Return slices that split the rows into batches of about `MATRIX_CELLS` cells."""
    batch_size = max(1, MATRIX_CELLS // cells_per_row)
    return [slice(start, start + batch_size) for start in range(0, rows, batch_size)]


def sample_vectors(
    rows: DataFrame, size: int, vector: Column, row_hash: Column, count: int
) -> np.ndarray:
    """Sample `vector` from the `count` rows with the lowest `row_hash`, out of `size` total rows."""
    # Filter out most rows within each partition so that tasks don't each send a full top-N.
    fraction = min(1.0, 4 * count / size)
    candidates = rows.select(row_hash.alias("lot"), vector).filter(
        col("lot") <= (2 * fraction - 1) * 2.0**63
    )
    return as_matrix(candidates.orderBy("lot").limit(count).toArrow()[1])


def summarize(
    rows: DataFrame,
    of_partition: Callable[[Iterator[pa.RecordBatch]], KeyedSummaries],
    merge: MergeFn,
    partitions: int | None = None,
) -> dict[int, np.ndarray]:
    """Apply `of_partition` to each partition and merge the results into one vector per key.

    Keys must have low cardinality, such as seasons or candidate models. If `partitions` is given
    and is at most `MAX_COLLECTED`, the intermediate merge and its shuffle are skipped.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = _merge_by_key(
            of_partition(batch for batch in batches if batch.num_rows), merge
        )
        yield from _to_table(summaries, TaskContext.get().partitionId()).to_batches()

    def merge_bucket(table: pa.Table) -> pa.Table:
        bucket_id = table["part"][0].as_py() % MAX_COLLECTED
        return _to_table(_merge_by_key(_iter_sorted_summaries(table), merge), bucket_id)

    partials = rows.mapInArrow(summarize_partition, _SCHEMA)
    if partitions is None or partitions > MAX_COLLECTED:
        buckets = partials.groupBy("key", expr(f"part % {MAX_COLLECTED}"))
        partials = buckets.applyInArrow(merge_bucket, _SCHEMA)
    return _merge_by_key(_iter_sorted_summaries(partials.toArrow()), merge)


def _merge_by_key(summaries: KeyedSummaries, merge: MergeFn) -> dict[int, np.ndarray]:
    merged = {}
    for key, summary in summaries:
        merged[key] = merge(merged[key], summary) if key in merged else summary
    return merged


def _to_table(summaries: dict[int, np.ndarray], part: int) -> pa.Table:
    return pa.table(
        {
            "key": pa.array(list(summaries), pa.int64()),
            "part": pa.array([part] * len(summaries), pa.int64()),
            "summary": pa.array(list(summaries.values()), pa.list_(pa.float64())),
        }
    )


def _iter_sorted_summaries(table: pa.Table) -> KeyedSummaries:
    sorted_table = table.sort_by([("key", "ascending"), ("part", "ascending")])
    for key, summary in zip(sorted_table["key"].to_pylist(), sorted_table["summary"]):
        yield key, summary.values.to_numpy(zero_copy_only=False)
