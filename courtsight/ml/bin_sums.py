"""Histograms of row counts and label sums, using one integer addition per row and feature pair.

The bins of two features are encoded as one joint bin index. Each row's statistics are packed into
one integer, with a count of 1 in the low bits and the quantized label in the high bits, so a single
sum yields both the row count and the label sum.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# As in MLlib, each feature has up to 32 bins, with edges at the quantiles of a 10,000-row sample.
BINS = 32
EDGE_SAMPLE_ROWS = 10_000

# Labels are quantized to at most 2^33 levels, so MAX_PACKED_COUNT packed values can be summed
# without overflowing an int64.
LABEL_BITS = 33
_COUNT_BITS = 15
MAX_PACKED_COUNT = (1 << _COUNT_BITS) - 1


def assign_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each value's bin index, which is the number of `edges` below it.

    With so few edges, comparing against all of them is faster than a binary search.
    """
    return (values > edges[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)


def encode_bin_pairs(bins: np.ndarray) -> np.ndarray:
    """Return joint bin indices for a (features, rows) array with an even number of features."""
    return bins[::2].astype(np.uint16) * BINS + bins[1::2]


def pack_label_stats(quantized_labels: np.ndarray) -> np.ndarray:
    """Pack each quantized label and a row count of 1 into an int64."""
    return quantized_labels.astype(np.int64) << _COUNT_BITS | 1


def build_histograms(
    joint_bins: Sequence[np.ndarray], packed_stats: np.ndarray
) -> np.ndarray:
    """Sum `packed_stats` per feature and bin.

    A feature pair with n entries in `joint_bins` uses only the first n packed values.
    """
    sums = np.zeros((len(joint_bins), BINS * BINS), np.int64)
    for histogram, bin_indices in zip(sums, joint_bins):
        np.add.at(
            histogram, bin_indices.astype(np.intp), packed_stats[: len(bin_indices)]
        )
    sums_2d = sums.reshape(-1, BINS, BINS)
    return np.hstack(
        [np.einsum("pab->pa", sums_2d), np.einsum("pab->pb", sums_2d)]
    ).reshape(-1, BINS)


def unpack_label_stats(packed_sums: np.ndarray) -> np.ndarray:
    """Unpack the row counts and label sums, stacked along a new last axis."""
    return np.stack(
        [packed_sums & MAX_PACKED_COUNT, packed_sums >> _COUNT_BITS], axis=-1
    )
