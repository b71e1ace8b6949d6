"""Test that a large search distributes models across tasks without shuffling partial aggregates."""

from __future__ import annotations

import numpy as np
import pytest

from courtsight.ml import shared_scans as scans_module
from courtsight.ml.examples import Examples, Task
from courtsight.ml.kernels import Landmarks
from courtsight.ml.shared_scans import shared_scans

COUNTS_TASK = Task("counts", "label", ("x", "y"), ("season", "id"))


@pytest.mark.parametrize(("task_rows", "parts"), [(200_000, 1), (15_000, 3)])
def test_shared_scan_covers_all_rows_per_model_with_few_partitions(
    spark, monkeypatch, task_rows, parts
):
    monkeypatch.setattr(scans_module, "MAX_PARTITION_ROWS", task_rows, raising=False)
    columns = ("id", "int(id % 4) season", "'L' lgid", "id x", "-2 * id y", "1 label")
    examples = Examples.of(
        COUNTS_TASK, spark.range(40_000).selectExpr(*columns), stored=True
    )

    def compute_partial_sums(key, partition):
        for features, labels in partition.within((0, key % 5)):
            yield np.append(features.sum(axis=0), labels.sum())

    with shared_scans(examples, 100) as scans:
        assert scans.parts == parts
        totals = scans.run(range(100), compute_partial_sums, np.add)
    assert set(totals) == {key for key in range(100) if key % 5}
    for key, total in totals.items():
        expected_ids = np.flatnonzero(np.arange(40_000) % 4 < key % 5)
        assert list(total) == [
            expected_ids.sum(),
            -2 * expected_ids.sum(),
            len(expected_ids),
        ]


@pytest.mark.parametrize("degree", [0, 1, 2, 2.5, 5])
def test_polynomial_kernel_matches_formula(degree):
    features, landmarks = np.random.default_rng(0).random((2, 6, 3))
    actual = Landmarks(landmarks, "poly", 0.5, degree, 1.0).similarities(features)
    np.testing.assert_allclose(
        actual, (0.5 * features @ landmarks.T + 1) ** degree, rtol=1e-14
    )
