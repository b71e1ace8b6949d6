"""Tests that networks trained on packed rows match MLlib's updates in fewer data passes."""

from __future__ import annotations

import numpy as np
import pytest

from courtsight.ml import examples as examples_module
from courtsight.ml import neural
from courtsight.ml.convergence import NotConverged
from courtsight.ml.examples import Examples, Task
from courtsight.ml.network_passes import NetworkPasses
from courtsight.ml.scaling import Scaling

CURVE_TASK = Task("curve", "label", ("x", "y"), ("season", "id"))
SCALING = Scaling.of("standard", CURVE_TASK.features, [0.5, 0], [0.3, 0.7])


@pytest.fixture
def examples(spark, monkeypatch) -> Examples:
    monkeypatch.setattr(examples_module, "MAX_PARTITION_ROWS", 1_500)
    df = spark.range(3_000).selectExpr(
        "id", "1 season", "'L' lgid", "id / 3000 x", "sin(id) y"
    )
    return Examples.of(
        CURVE_TASK, df.selectExpr("*", "9 * x * x + y AS label"), stored=True
    )


@pytest.fixture
def passes(monkeypatch) -> list:
    """Spy on ``NetworkPasses.run``, recording one entry per pass over the packed rows."""
    original_run, calls = NetworkPasses.run, []
    monkeypatch.setattr(
        NetworkPasses, "run", lambda *args: calls.append(1) or original_run(*args)
    )
    return calls


def weights(network) -> np.ndarray:
    return network.pipeline.stages[0].weights.toArray()


def test_packed_early_stopping_matches_mllib_with_one_pass_per_epoch(
    examples, passes, monkeypatch
):
    def train(min_packed_rows: int) -> neural.TrainingHistory:
        monkeypatch.setattr(neural, "MIN_PACKED_ROWS", min_packed_rows)
        criteria = neural.StoppingCriteria(rate=2.0, max_epochs=4)
        with pytest.warns(NotConverged):
            return neural.EarlyStopping(
                examples, SCALING, 7, [6, 4], rule=criteria
            ).train()["adaptive"]

    expected, actual = train(3_001), train(3_000)
    assert len(passes) == 1 + 4 and actual.kept.number == expected.kept.number
    np.testing.assert_allclose(actual.epochs, expected.epochs, atol=1e-6)
    np.testing.assert_allclose(
        weights(actual.network), weights(expected.network), atol=1e-6
    )


@pytest.mark.parametrize(("hidden", "block_rows"), [([20], 128), ([6, 4], 1)])
def test_packed_training_matches_mllib_weights(
    examples, passes, monkeypatch, hidden, block_rows
):
    def fit_weights(min_packed_rows: int) -> np.ndarray:
        monkeypatch.setattr(neural, "MIN_PACKED_ROWS", min_packed_rows)
        (network,) = neural.fit_neural(
            examples, [SCALING], 7, hidden, 10, block_rows=block_rows
        )
        return weights(network)

    np.testing.assert_allclose(fit_weights(3_000), fit_weights(3_001), atol=1e-3)
    assert 10 < len(passes) <= 20
