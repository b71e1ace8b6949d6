"""Tests that nearest-neighbor search drops candidates beyond each query's search radius."""

from __future__ import annotations

import numpy as np
import pytest

from courtsight.operators.neighbors import (
    METRICS,
    find_nearest_candidates,
    nearest_neighbors,
)
from courtsight.runtime import create_small_dataframe
from tests.helpers import collect_sorted_rows


@pytest.mark.parametrize("norm", METRICS.values())
def test_neighbors_within_radius_match_brute_force(norm):
    rng = np.random.default_rng(0)
    points, candidates = (rng.integers(0, 4, (n, 6)) / 10 for n in (150, 400))
    distances = np.linalg.norm(points[:, None] - candidates, norm, axis=2)
    radii = np.sort(distances)[np.arange(150), np.arange(150) % 8]
    expected = [
        (query_idx, reference_idx)
        for query_idx, row in enumerate(distances.round(9))
        for reference_idx in row.argsort(kind="stable")[:5]
        if row[reference_idx] <= radii[query_idx].round(9)
    ]
    query_indices, reference_indices, _ = find_nearest_candidates(
        points, candidates, 5, norm, radii
    )
    assert list(zip(query_indices, reference_indices)) == expected


def test_cell_without_references_in_radius_returns_no_neighbors(spark):
    query_rows = [(cell, "q", [0.0], 2.0) for cell in (0, 1)]
    reference_rows = [(n // 4, n, [float(n)]) for n in range(8)]
    query_df = create_small_dataframe(
        spark, query_rows, "cell int, id string, point array<double>, reach double"
    )
    reference_df = create_small_dataframe(
        spark, reference_rows, "cell int, n int, point array<double>"
    )
    neighbors_df = nearest_neighbors(
        query_df, reference_df, ["cell"], 5, ["manhattan"], "reach"
    )
    assert collect_sorted_rows(neighbors_df, "id", "n", "neighbor_rank") == [
        ("q", 0, 1),
        ("q", 1, 2),
        ("q", 2, 3),
    ]
