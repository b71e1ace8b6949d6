"""Tests for the binned-label neural network and its early stopping criteria."""

from __future__ import annotations

import numpy as np
import pytest

from courtsight.ml import examples as examples_module
from courtsight.ml.examples import Examples, Task
from courtsight.ml.neural import LabelBins, StoppingCriteria, run_schedules
from courtsight.ml.search import fit_one
from courtsight.plans.tasks import EFFICIENCY
from tests.helpers import to_sorted_pandas, rmse

LINE_TASK = Task("line", "label", ("x",), ("season", "id"))


def make_line_examples(spark, label_expr: str, size: int = 1_280) -> Examples:
    df = spark.range(size).selectExpr("id", "1 season", "'L' lgid", f"id / {size} x")
    return Examples.of(
        LINE_TASK, df.selectExpr("*", f"{label_expr} AS label"), stored=True
    )


def follow(scores: list[float | None], **criteria) -> dict:
    """Return each schedule's training history for the given validation scores.

    The last score repeats once the list is exhausted. The epoch number stands in for the network.
    """

    def train_epoch(previous_epoch: int | None, learning_rate: float) -> tuple:
        epoch = (previous_epoch or 0) + 1
        return epoch, scores[min(epoch, len(scores)) - 1]

    return run_schedules(
        train_epoch, StoppingCriteria(**criteria), ["constant", "adaptive"]
    )


def test_eleven_epoch_plateau_stops_constant_schedule_and_decays_adaptive_rate():
    # Epoch 3 is the best so far but improves by less than the tolerance; epoch 15 exceeds it.
    histories = follow([0.1, 0.3, 0.30005, *[0.2] * 11, 0.4], rate=1e-5)
    constant, adaptive = histories.values()
    assert (len(constant.epochs), constant.kept.number, constant.network) == (13, 3, 3)
    assert adaptive.epochs[:13] == constant.epochs and adaptive.network == 15
    learning_rates = [epoch.rate for epoch in adaptive.epochs]
    assert learning_rates == pytest.approx([1e-5] * 13 + [2e-6] * 13 + [4e-7] * 11)


def test_keeps_first_network_without_validation_score():
    assert [
        (len(history.epochs), history.network)
        for history in follow([None], rate=1e-6).values()
    ] == [
        (12, 1),
        (12, 1),
    ]


def test_drops_empty_bins(spark):
    bins = LabelBins.of(make_line_examples(spark, "int(x < 0.3)"), 10)
    assert bins.means == (0, 1) and 0 < bins.edges[0] <= 1


def test_predicts_constant_label(spark):
    examples = make_line_examples(spark, "7", size=3)
    scored_df = fit_one(examples, "neural", "None", hidden=[2], epochs=2).score(
        examples.rows, "p"
    )
    np.testing.assert_allclose(to_sorted_pandas(scored_df).p, 7)


def test_training_is_independent_of_partitioning(spark, monkeypatch):
    examples = make_line_examples(spark, "10 * x", size=3_000)
    predictions = []
    for rows_per_partition in (3_000, 1_000):
        monkeypatch.setattr(examples_module, "MAX_PARTITION_ROWS", rows_per_partition)
        fitted = fit_one(
            examples, "neural", "standard", hidden=[5], epochs=25, block_rows=1
        )
        predictions.append(to_sorted_pandas(fitted.score(examples.rows, "p"), "id").p)
    labels = np.arange(3_000) / 300
    assert (
        rmse(*predictions) < 1e-9
        and rmse(predictions[0], labels) ** 2 < 0.1 * labels.var()
    )
