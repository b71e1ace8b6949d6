"""Test that trees sharing a node fetch its rows once but each count only their own bootstrap sample."""

from __future__ import annotations

import numpy as np
import pytest

from courtsight.ml.bin_sums import assign_bins
from courtsight.ml.histograms import (
    BINS,
    NodeLocation,
    SplitCondition,
    _Block,
    _record_dtype,
    draw_bootstrap_sample,
)
from courtsight.ml.wide_forests import generate_bootstrap_seeds


@pytest.mark.parametrize("is_extreme", [False, True])
def test_shared_and_unshared_node_histograms_match_bootstrap_samples(
    monkeypatch, is_extreme
):
    rng = np.random.default_rng(0)
    records = np.zeros(70_000, _record_dtype(6))
    records["bins"] = rng.integers(BINS, size=(70_000, 6)) * (
        rng.random((70_000, 6)) < 0.5
    )
    records["lot"] = np.random.PCG64(0).random_raw(len(records))
    records["steps"] = rng.integers(2**33, size=len(records))
    if is_extreme:
        # Every row has the maximum label, and seed 1 samples each row the maximum number of times.
        records["lot"], records["steps"] = 2**64 - 1, 2**33
    nodes = [NodeLocation((), seed) for seed in [1, *generate_bootstrap_seeds(7, 39)]]
    nodes += [
        NodeLocation((SplitCondition(2, 9, True),), 1),
        *(NodeLocation((SplitCondition(3, 31, True),), n) for n in (1, 3)),
    ]

    original_cells_of = _Block._cells_of
    fetched_indices = []
    monkeypatch.setattr(
        _Block,
        "_cells_of",
        lambda *args: fetched_indices.append(args[1]) or original_cells_of(*args),
    )
    histograms = list(_Block(records).histograms(nodes))
    assert is_extreme or sum(map(len, fetched_indices)) < 2 * len(records)
    for (path, seed), histogram in zip(nodes, histograms, strict=True):
        sample = records[np.repeat(*draw_bootstrap_sample(records["lot"], seed))]
        for feature, threshold, _ in path:
            sample = sample[sample["bins"][:, feature] > threshold]
        for bins, (row_counts, label_sums) in zip(
            sample["bins"].T, histogram.transpose(0, 2, 1), strict=True
        ):
            np.testing.assert_array_equal(row_counts, np.bincount(bins, minlength=BINS))
            np.testing.assert_array_equal(
                label_sums, np.bincount(bins, sample["steps"], BINS)
            )


def test_sorting_by_features_clusters_node_rows_and_preserves_histograms(monkeypatch):
    rng = np.random.default_rng(0)
    records = np.zeros(5_000, _record_dtype(4))
    records["bins"] = rng.integers(BINS, size=(len(records), 4))
    records["lot"] = np.random.PCG64(0).random_raw(len(records))
    records["steps"] = rng.integers(2**33, size=len(records))
    nodes = [
        NodeLocation((SplitCondition(2, 20, True),), seed)
        for seed in generate_bootstrap_seeds(7, 2)
    ]
    expected = list(_Block(records).histograms(nodes))

    original_cells_of = _Block._cells_of
    fetched_indices = []
    monkeypatch.setattr(
        _Block,
        "_cells_of",
        lambda *args: fetched_indices.append(args[1]) or original_cells_of(*args),
    )
    np.testing.assert_array_equal(
        list(_Block(records, [2, 0]).histograms(nodes)), expected
    )
    assert np.count_nonzero(np.diff(np.concatenate(fetched_indices)) > 1) <= 2


@pytest.mark.parametrize("edges", [0, 1, BINS - 1])
def test_value_on_bin_edge_is_assigned_to_lower_bin(edges):
    edges = np.arange(edges, dtype=float)
    values = np.arange(-1, BINS + 1, 0.5)
    np.testing.assert_array_equal(
        assign_bins(values, edges), np.searchsorted(edges, values)
    )
