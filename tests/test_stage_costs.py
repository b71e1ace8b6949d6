"""Test that the stages shared by all forecasts keep their efficient data layouts."""

from __future__ import annotations

from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courtsight.ml import histograms
from courtsight.ml.examples import Examples, Task
from courtsight.ml.histograms import NodeLocation, SplitCondition, binned_examples
from courtsight.operators import quantiles
from courtsight.operators.statistics import ALL_PERIODS, unpivot_values
from courtsight.plans.forecast_run import ForecastRun
from courtsight.plans.inputs import read_player_features
from tests.helpers import collect_sorted_rows, make_stint, write_inputs


def test_feature_table_is_written_without_dictionary_encoding(spark, tmp_path):
    stints = [make_stint("p", season, points=100 + season % 2) for season in range(50)]
    input_dir = write_inputs(
        tmp_path / "in", players=[{"bioid": "p", "pos": "G"}], players_teams=stints
    )
    stored_df = ForecastRun(spark, input_dir, str(tmp_path / "out")).player_table
    assert stored_df.count() == 50 and collect_sorted_rows(
        stored_df
    ) == collect_sorted_rows(read_player_features(spark, input_dir))
    for file_uri in stored_df.inputFiles():
        for row_group in pq.read_metadata(urlparse(file_uri).path).to_dict()[
            "row_groups"
        ]:
            assert not any(
                "DICTIONARY" in str(column["encodings"])
                for column in row_group["columns"]
            )


def test_quantile_range_broadcast_join_uses_packed_key(spark, monkeypatch):
    values = np.random.default_rng(0).normal(10, size=5_000)
    plans = []
    original_histograms = quantiles._histograms

    def histograms_spy(bucketed_df, by):
        plans.append(bucketed_df._jdf.queryExecution().executedPlan().toString())
        return original_histograms(bucketed_df, by)

    monkeypatch.setattr(quantiles, "_histograms", histograms_spy)
    unpivoted_df = unpivot_values(spark.createDataFrame(pa.table({"x": values})), ["x"])
    actual = quantiles.compute_quantiles(unpivoted_df)[0, ALL_PERIODS]
    assert actual.values == pytest.approx(
        np.quantile(values, quantiles.QUARTILES), rel=1e-15
    )
    assert plans[1:] and all(
        "BroadcastMode(List((shiftleft(" in plan for plan in plans[1:]
    )


def test_small_input_uses_fewer_partitions_with_identical_histograms(
    spark, monkeypatch
):
    df = spark.range(3_000, numPartitions=3).selectExpr(
        "id", "1 season", "'L' lgid", "sin(id) x"
    )
    examples = Examples.of(
        Task("wave", "id", ("x",), ("season", "id")), df, stored=True
    )
    node_locations = [
        NodeLocation((), 1),
        NodeLocation((SplitCondition(0, 9, True),), 3),
    ]

    def compute_histograms() -> tuple[int, dict]:
        with binned_examples(examples, 0) as binned:
            return binned.packs.rdd.getNumPartitions(), binned.histograms(
                node_locations
            )

    num_partitions, expected_histograms = compute_histograms()
    assert num_partitions == 1
    monkeypatch.setattr(histograms, "MIN_TASK_ROWS", 1_000)
    monkeypatch.setattr(histograms, "MAX_TASK_ROWS", 1_000)
    np.testing.assert_equal(compute_histograms(), (3, expected_histograms))
