"""Detect and collapse periodic runs: spans that repeat the same word sequence consecutively.

A run is a maximal span containing several repeats of its smallest period. It therefore covers a
full grid-aligned block that recurs one period later. For power-of-two block sizes, a convolution
computes the squared differences between each block and the following window. Offsets where the
difference is 0 are candidate periods, and each match is extended in both directions.

This takes about O(n log^2 n) time for a text of n words, regardless of how periodic it is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from courtsight.llm.batches import slice_text_batches
from courtsight.llm.corpus import text_or_empty, make_temp_column_name
from courtsight.llm.lexicon import EncodedWords
from courtsight.llm.ntt import PRIME, BlockMatcher, modular_powers

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "n_words long, runs array<struct<start long, length long, period long>>, collapsed string"
# Total window elements per transform batch, sized to fit in the CPU cache.
_CELLS_PER_BATCH = 1 << 16


def add_periodic_runs(
    docs: DataFrame, min_repeats: int = 4, min_length: int = 6
) -> DataFrame:
    """Add each document's `n_words`, periodic `runs` and `collapsed` text without a shuffle.

    A run spans at least `min_length` words and `min_repeats` periods. Each has a `start` (zero-based
    word index), `length` and `period`. Runs are sorted by start, then period, and may overlap.
    `collapsed` drops everything after the first period of each run and joins the remaining words
    with spaces. Words are split on ASCII whitespace and compared exactly.

    Null or empty text has no runs and collapses to an empty string. Long texts are searched in
    full. Rows are processed independently, so null IDs and duplicate rows do not affect the result.
    Other columns are preserved.
    """
    if min_repeats < 2:
        raise ValueError("a run has to hold its period at least twice")
    result_type = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def detect_runs(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        results = [
            _analyze_texts(batch["text"], min_repeats, min_length) for batch in batches
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it again.
    temp_col = make_temp_column_name(docs)
    with_runs = docs.withColumn(
        temp_col, detect_runs.asNondeterministic()(text_or_empty())
    )
    return with_runs.withColumns({n: col(temp_col)[n] for n in result_type.names}).drop(
        temp_col
    )


def find_runs(
    codes: np.ndarray, offsets: np.ndarray, min_repeats: int, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return the starts, ends and periods of all runs in `codes`, split into texts at `offsets`.

    Words are mapped to random residues. Sums modulo a prime can collide, causing false positives
    but never false negatives. Each run is therefore verified word by word, and in the rare case of
    a mismatch the search is retried with new residues.
    """
    # Surround each text with unique sentinels so that runs cannot cross text boundaries.
    sequence = np.insert(
        codes, offsets, codes.max(initial=0) + 1 + np.arange(len(offsets))
    )
    boundaries = offsets + np.arange(len(offsets))
    for attempt in count():
        search = _RunSearch(sequence, boundaries, np.random.default_rng(attempt))
        starts, ends, periods = search.runs(min_repeats, min_length)
        indices = _expand_ranges(starts, ends - periods)
        if (
            sequence[indices]
            == sequence[indices + np.repeat(periods, ends - periods - starts)]
        ).all():
            sentinels_before = np.searchsorted(boundaries, starts)
            return starts - sentinels_before, ends - sentinels_before, periods


class _SearchScale(NamedTuple):
    """Block and window sizes in words, with the minimum run period and length at that scale."""

    block: int
    window: int
    least_period: int
    least_length: int


class _RunSearch:
    """One randomized search over a `sequence` of texts with sentinels at `boundaries`."""

    def __init__(
        self, sequence: np.ndarray, boundaries: np.ndarray, rng: np.random.Generator
    ):
        self._fences = boundaries
        self._symbols = rng.integers(PRIME, size=sequence.max() + 1, dtype=np.uint64)[
            sequence
        ]
        self._powers = modular_powers(int(rng.integers(2, PRIME)), len(sequence))
        self._prefix_sums = np.zeros(len(sequence) + 1, np.uint64)
        np.cumsum(self._symbols * self._powers % PRIME, out=self._prefix_sums[1:])

    def runs(self, min_repeats: int, min_length: int) -> np.ndarray:
        """Return a 3 x n array of run starts, ends and periods, sorted by start, then period."""
        runs_by_scale = [np.empty((3, 0), np.int64)]
        max_period = np.diff(self._fences).max() // min_repeats
        for scale in _iter_scales(min_repeats, min_length, max_period):
            starts, ends, periods = self._seeds(scale)
            starts, ends = self._extended(starts, ends, periods, scale.block)
            long_enough = ends - starts >= np.maximum(min_length, min_repeats * periods)
            runs_by_scale.append(np.array([starts, ends, periods])[:, long_enough])
        runs = np.hstack(runs_by_scale)
        # Multiples of a period match the same span, so deduplicate and keep the smallest period.
        runs = runs[:, np.lexsort(runs[::-1])]
        runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
        return runs[:, np.lexsort(runs[[2, 0]])]

    def _seeds(self, scale: _SearchScale) -> tuple[np.ndarray, ...]:
        """Return starts, ends and periods of spans of adjacent blocks that recur at the same lag."""
        symbols, boundaries = self._symbols, self._fences
        block_size, window_size, min_period, min_length = scale
        block_starts = np.arange(block_size, len(symbols), block_size)
        end_idx = np.searchsorted(boundaries, block_starts)
        in_bounds = block_starts + block_size + min_period <= boundaries[end_idx]
        block_starts = block_starts[
            in_bounds & (boundaries[end_idx] - boundaries[end_idx - 1] > min_length)
        ]

        matcher = BlockMatcher(window_size)
        matches = [np.empty((2, 0), np.int64)]
        batch_size = max(1, _CELLS_PER_BATCH // window_size)
        for batch in (
            block_starts[i : i + batch_size]
            for i in range(0, len(block_starts), batch_size)
        ):
            windows = symbols.take(
                batch + np.arange(window_size + 1)[:, None], mode="clip"
            )
            distances = matcher.squared_differences(windows[:block_size], windows[1:])
            lag_idx, block_idx = np.divmod(
                np.flatnonzero(distances[min_period - 1 :] == 0), len(batch)
            )
            matches.append(np.array([batch[block_idx], min_period + lag_idx]))

        matches = np.hstack(matches)
        matches = matches[:, matches.sum(axis=0) + block_size < len(symbols)]
        starts, periods = matches[:, np.lexsort(matches)]
        is_first = (np.diff(starts, prepend=0) != block_size) | (
            np.diff(periods, prepend=0) != 0
        )
        return (
            starts[is_first],
            starts[np.roll(is_first, -1)] + block_size,
            periods[is_first],
        )

    def _extended(
        self, starts: np.ndarray, ends: np.ndarray, periods: np.ndarray, block_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each seed to its maximal periodic span. Matches grow by under a block per side."""
        for step in (
            block_size >> shift for shift in range(1, block_size.bit_length())
        ):
            starts = starts - step * self._recurs(starts - step, step, periods)
            ends = ends + step * self._recurs(ends, step, periods)
        return starts, ends + periods

    def _recurs(
        self, starts: np.ndarray, length: int, periods: np.ndarray
    ) -> np.ndarray:
        """Check whether each span has the same polynomial hash as the span one period later."""

        def hash_spans(positions: np.ndarray) -> np.ndarray:
            before, after = (
                self._prefix_sums.take(positions + n, mode="clip") for n in (0, length)
            )
            return (after - before) % PRIME

        in_bounds = (starts >= 0) & (starts + periods + length <= len(self._symbols))
        return in_bounds & (
            hash_spans(starts) * self._powers[periods] % PRIME
            == hash_spans(starts + periods)
        )


def _iter_scales(
    min_repeats: int, min_length: int, max_period: int
) -> Iterator[_SearchScale]:
    """Yield search scales that together cover every period up to `max_period`.

    Every word before a run's last period recurs, and any span of 2b - 1 words contains an aligned
    block of size b.
    """
    period = 1
    while period <= max_period:
        length = max(min_length, min_repeats * period)
        n_recurring = math.ceil(length * (min_repeats - 1) / min_repeats)
        block_size = 1 << (n_recurring + 1).bit_length() - 2
        window_size = 1 << (2 * max(period, block_size) + block_size).bit_length()
        yield _SearchScale(block_size, window_size, period, length)
        period = window_size - block_size + 2


def _analyze_texts(
    texts: pa.Array, min_repeats: int, min_length: int
) -> pa.StructArray:
    words = EncodedWords.of(texts, fold_case=False)
    offsets = np.searchsorted(words.owners, np.arange(words.texts + 1))
    starts, ends, periods = find_runs(words.codes, offsets, min_repeats, min_length)
    relative_starts = starts - offsets[words.owners[starts]]
    runs = pa.StructArray.from_arrays(
        [relative_starts, ends - starts, periods], _RUN_FIELDS
    )

    keep_mask = np.ones(len(words.codes), bool)
    keep_mask[_expand_ranges(starts + periods, ends)] = False
    kept_indices = np.flatnonzero(keep_mask)
    kept_words = words.distinct.take(words.codes[kept_indices])
    word_lists = pa.ListArray.from_arrays(
        np.searchsorted(kept_indices, offsets), kept_words
    )
    columns = {
        "n_words": np.diff(offsets),
        "runs": pa.ListArray.from_arrays(np.searchsorted(starts, offsets), runs),
        "collapsed": pc.binary_join(word_lists, " "),
    }
    return pa.record_batch(columns).to_struct_array()


def _expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the half-open ranges [start, end)."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(ends - np.cumsum(lengths), lengths)
