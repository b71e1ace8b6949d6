"""Test batched model scoring of small round-robin groups."""

from __future__ import annotations

import numpy as np

from courtsight.operators import round_robin
from courtsight.operators.round_robin import Factors


def test_small_groups_are_batched_without_cross_group_matchups(monkeypatch):
    monkeypatch.setattr(round_robin, "MATRIX_CELLS", 3 * 10)
    rng = np.random.default_rng(0)
    weights = np.array([0.5, -1.0, 2.0])
    batch_sizes = []

    def compute_factor_matrices(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        batch_sizes.append(len(points))
        return points.T > 0, np.cos(points.T)

    factors = Factors(weights, compute_factor_matrices)
    groups = [rng.normal(size=(size, 3)) for size in (4, 1, 5, 3, 12, 2, 6, 2, 2)]
    groups[0][3] = groups[0][0]
    blocks = [(points, None) for points in groups]
    blocks[6] = (groups[6][:3], factors.totals(groups[6]))
    batch_sizes.clear()
    actual = list(factors.leads_of_blocks(blocks))
    assert batch_sizes == [10, 3, 12, 2, 3, 4] and actual[0][3] == actual[0][0]
    for points, (query_points, _), margins in zip(groups, blocks, actual, strict=True):
        pair_scores = (points > 0) * weights @ np.cos(points.T)
        np.testing.assert_allclose(
            margins,
            (pair_scores - pair_scores.T).sum(axis=1)[: len(query_points)],
            atol=1e-12,
        )
