"""Test that the model families in a comparison are tuned concurrently."""

from __future__ import annotations

from threading import Barrier

import pytest

from courtsight.ml.examples import Examples, Task
from courtsight.ml.families import FAMILIES
from courtsight.ml.search import Tuner, build_model_scaler_pairs, train_missing
from courtsight.ml.store import ModelStore
from courtsight.sources.outputs import Outputs


class AllFamiliesStarted(Exception):
    """Raised to abort a comparison once tuning has started for every model family."""


def test_all_families_are_tuned_concurrently(spark, tmp_path, monkeypatch):
    barrier = Barrier(len(FAMILIES), timeout=60)

    def fake_validate(*_):
        barrier.wait()
        raise AllFamiliesStarted

    monkeypatch.setattr(Tuner, "validate", fake_validate)
    df = spark.range(4).selectExpr(
        "id", "int(id % 2) season", "'L' lgid", "id x", "1 label"
    )
    examples = Examples.of(
        Task("flat", "label", ("x",), ("season", "id")), df, stored=True
    )
    store = ModelStore(Outputs(spark, tmp_path))
    with pytest.raises(AllFamiliesStarted):
        train_missing(
            examples, build_model_scaler_pairs(list(FAMILIES), ["None"]), store
        )
