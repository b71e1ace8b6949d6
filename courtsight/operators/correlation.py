"""Pearson correlations between all numeric columns, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtsight.operators.profiling import numeric_columns
from courtsight.operators.summaries import (
    KeyedSummaries,
    as_matrix,
    as_vector,
    summarize,
)
from courtsight.runtime import create_small_dataframe

# Variation below this fraction of a column's magnitude is treated as floating-point error.
_ROUNDOFF_TOLERANCE = 1e-13


def correlations(rows: DataFrame) -> DataFrame:
    """Compute the correlation of each ordered pair of numeric columns in a single pass.

    `pearson` is null if a pair has fewer than two complete rows or either column is constant
    over those rows.
    """
    columns = numeric_columns(rows)
    num_cols = len(columns)
    moments = summarize(
        rows.select(as_vector(columns)), _compute_pairwise_moments, _merge
    ).get(0)
    if moments is None:
        moments = np.zeros(4 * num_cols * num_cols)
    n, mean, sum_squares, comoments = moments.reshape(4, num_cols, num_cols)

    has_variance = sum_squares > n * (_ROUNDOFF_TOLERANCE * mean) ** 2
    is_defined = (n > 1) & has_variance & has_variance.T
    denominator = np.sqrt(np.where(is_defined, sum_squares * sum_squares.T, 1.0))
    pearson = np.clip((comoments + comoments.T) / 2 / denominator, -1.0, 1.0)
    np.fill_diagonal(pearson, 1.0)
    pairs = [
        (
            columns[a],
            columns[b],
            int(n[a, b]),
            float(pearson[a, b]) if is_defined[a, b] else None,
        )
        for a, b in product(range(num_cols), repeat=2)
    ]
    return create_small_dataframe(
        rows.sparkSession,
        pairs,
        "column_a string, column_b string, n long, pearson double",
    )


def _compute_pairwise_moments(batches: Iterator[pa.RecordBatch]) -> KeyedSummaries:
    """Yield four flattened matrices of pairwise statistics for each batch.

    Entry [a, b] covers the rows where neither column is missing. The matrices hold the row count,
    a's mean, a's sum of squared deviations and the co-moment of a and b.
    """
    for batch in batches:
        values = as_matrix(batch[0])
        is_present = ~np.isnan(values)
        shift = np.nan_to_num(
            values[is_present.argmax(axis=0), np.arange(values.shape[1])]
        )
        shifted = np.where(is_present, values - shift, 0.0)
        mask = is_present.astype(float)

        n = mask.T @ mask
        sums = shifted.T @ mask
        raw_sum_squares = (shifted**2).T @ mask
        mean = sums / np.maximum(n, 1)
        sum_squares = raw_sum_squares - sums * mean
        sum_squares[sum_squares <= _ROUNDOFF_TOLERANCE * raw_sum_squares] = 0.0
        comoments = shifted.T @ shifted - sums * mean.T
        yield 0, np.stack([n, mean + shift[:, None], sum_squares, comoments]).ravel()


def _merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    num_cols = round(np.sqrt(len(first) / 4))
    n1, mean1, sum_squares1, comoments1 = first.reshape(4, num_cols, num_cols)
    n2, mean2, sum_squares2, comoments2 = second.reshape(4, num_cols, num_cols)
    delta = mean2 - mean1
    second_weight = n2 / np.maximum(n1 + n2, 1)
    correction_weight = n1 * second_weight
    merged = [
        n1 + n2,
        np.where(n1 > 0, mean1 + delta * second_weight, mean2),
        sum_squares1 + sum_squares2 + correction_weight * delta * delta,
        comoments1 + comoments2 + correction_weight * delta * delta.T,
    ]
    return np.stack(merged).ravel()
