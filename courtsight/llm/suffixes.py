"""Minimizer-based suffix sampling that detects every long repeat.

A window is any `min_length` consecutive bytes of a text. Among the suffixes whose first `depth`
bytes it contains, each window selects the one with the smallest hash (a minimizer; Roberts et al.,
2004). Identical windows have the same minimizer, so every repeated window yields two sampled
suffixes with a common prefix of `depth` bytes. Adjacent windows usually share a minimizer, which
keeps the sample small. A suffix's context is the span of the windows that selected it, and every
window belongs to exactly one context.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtsight.llm.batches import Batches

# Number of leading bytes hashed per suffix, and therefore the minimum depth.
HASHED_BYTES = 8

_SUFFIX_SCHEMA = "prefix binary, start long, lead int, length int, digest binary, copies long, end long"
_WINDOWS_AT_ONCE = 1 << 16
_ROWS_PER_BATCH = 20_000
# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


def sample_suffixes(texts: DataFrame, min_length: int, depth: int) -> DataFrame:
    """Sample suffixes from a DataFrame with `document` and binary `text` columns.

    `prefix` holds a suffix's first `depth` bytes. Its context spans `length` bytes from `start`,
    with `lead` bytes before the suffix, and has the 128-bit hash `digest`. Periodic text produces
    runs of identical contexts; each run becomes one row with its `copies` count and `end` offset.
    """
    if not HASHED_BYTES <= depth <= min_length:
        raise ValueError(
            f"the depth must lie between {HASHED_BYTES} and the minimum length"
        )
    suffix_schema = StructType.fromDDL(_SUFFIX_SCHEMA)
    types = to_arrow_schema(suffix_schema).types

    def sample_partition(batches: Batches) -> Batches:
        for batch in batches:
            rows = (
                (index, *suffix)
                for index, text in enumerate(batch["text"])
                for suffix in _iter_suffixes(text.as_py(), min_length, depth)
            )
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                indices, *columns = zip(*chunk)
                arrays = [
                    batch["document"].take(list(indices)),
                    *map(pa.array, columns, types),
                ]
                yield pa.record_batch(arrays, ["document", *suffix_schema.names])

    schema = StructType([texts.schema["document"], *suffix_schema])
    return texts.select("document", "text").mapInArrow(sample_partition, schema)


def _iter_suffixes(text: bytes, min_length: int, depth: int) -> Iterator[tuple]:
    minimizers = _iter_minimizers(text, min_length, depth)
    for context, group in groupby(minimizers, lambda run: text[run[0] : run[2]]):
        start, position, end = next(group)
        copies = 1
        for _, _, next_end in group:
            copies, end = copies + 1, next_end
        prefix = text[position : position + depth]
        digest = xxhash.xxh3_128_digest(context)
        yield prefix, start, position - start, len(context), digest, copies, end


def _iter_minimizers(
    text: bytes, min_length: int, depth: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, minimizer position, end) for each run of windows that share a minimizer."""
    n_candidates = min_length - depth + 1
    total_windows = len(text) - min_length + 1
    for base in range(0, total_windows, _WINDOWS_AT_ONCE):
        n_windows = min(_WINDOWS_AT_ONCE, total_windows - base)
        prefixes = np.ndarray(
            n_windows + n_candidates - 1, "<u8", text, base, strides=1
        )
        # Pack the position into the low bits so that hash ties resolve to the leftmost suffix.
        keys = prefixes * _HASH_FACTOR & _HIGH_32_BITS_MASK | np.arange(
            len(prefixes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(keys, n_candidates).astype(np.uint32)
        run_starts = [
            0,
            *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist(),
        ]
        for (start, stop), position in zip(
            pairwise([*run_starts, n_windows]), minimizers[run_starts].tolist()
        ):
            yield base + start, base + position, base + stop - 1 + min_length


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
