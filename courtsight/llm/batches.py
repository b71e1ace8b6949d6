"""Utilities for running NumPy code on a DataFrame's Arrow batches with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Batches = Iterator[pa.RecordBatch]

# Target text size per slice. Limits memory use, as intermediate arrays are many times larger.
SLICE_BYTES = 4 << 20


def make_arrow_udf(func: Callable, return_type_ddl: str) -> Callable[..., Column]:
    """Create an Arrow UDF that transfers whole batches to Python and applies `func` to each row."""
    spark_type = DataType.fromDDL(return_type_ddl)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_rows(*columns: pa.Array) -> pa.Array:
        rows = ((value.as_py() for value in row) for row in zip(*columns))
        return pa.array([func(*row) for row in rows], arrow_type)

    return arrow_udf(apply_to_rows, spark_type)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches at row boundaries into slices with about `SLICE_BYTES` of `text` each."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        split_indices = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
        for start, end in pairwise([0, *split_indices.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n Arrow strings and their n + 1 offsets."""
    strings = pc.cast(strings, pa.large_binary())
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rebatch_by_key(batches: Batches, key: str, batch_size: int) -> Iterator[pa.Table]:
    """Rebatch input sorted by integer `key` to about `batch_size` rows, never splitting a key."""
    pending = None
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            table = pa.Table.from_batches([batch.slice(start, batch_size)])
            if pending is not None:
                table = pa.concat_tables([pending, table])
            keys = table[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            pending = table.slice(last_group_start)
            if last_group_start:
                yield table.slice(0, last_group_start)
    if pending is not None:
        yield pending


def sum_arrays(
    df: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Accumulate all batches of `df` into an array of the given `shape` using `add_batch`.

    Each task computes a partial sum, and Spark adds them element-wise, so only one array is
    collected to the driver regardless of the number of partitions.
    """

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for batch in filter(len, batches):
            add_batch(total, batch)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell long, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return result
