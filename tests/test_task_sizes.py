"""Career sorts scale their task count with input size, regardless of the session's partition count."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from courtsight.cli import discover_jobs
from courtsight.features import players
from courtsight.operators.lags import add_lags
from courtsight.plans.inputs import read_player_features
from courtsight.runtime import TASK_INPUT_SETTING, make_partitioner
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    settings,
    make_stint,
    write_inputs,
)

CAREER_JOBS = [
    "next_player_rows",
    "rolling_folds",
    "player_feature_table",
    "team_scores",
    "team_feature_table",
    "approx_nearest_teams",
    "fit_kernel_classifier",
    "fit_linear_svc",
    "fit_naive_bayes",
    "walk_forward_playoffs",
    "fit_voting",
    "knn_classify",
]


class LagsPlanned(Exception):
    """Raised to stop a job early and capture the physical plan of its lag features."""


@pytest.fixture(scope="module")
def careers(tmp_path_factory) -> str:
    player_ids = [f"p{i}" for i in range(50)]
    stints = [
        make_stint(player_id, season, points=10 * season)
        for player_id in player_ids
        for season in (1, 2, 2, 3)
    ]
    player_rows = [{"bioid": player_id, "pos": "G"} for player_id in player_ids[1:]]
    return write_inputs(
        tmp_path_factory.mktemp("careers"), players=player_rows, players_teams=stints
    )


def override_task_count(spark, input_dir: str, num_tasks: int):
    size_bytes = Path(input_dir, "players_teams.parquet").stat().st_size
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    return settings(
        spark, {TASK_INPUT_SETTING: str(size_bytes // num_tasks), **no_broadcast}
    )


@pytest.mark.parametrize("name", CAREER_JOBS)
def test_careers_are_shuffled_once_with_partition_count_from_input_size(
    spark, careers, monkeypatch, name
):
    def capture_lag_plan(*args, **kwargs):
        raise LagsPlanned(get_physical_plan(add_lags(*args, **kwargs)))

    monkeypatch.setattr(players, "add_lags", capture_lag_plan)
    with override_task_count(spark, careers, 300), pytest.raises(
        LagsPlanned
    ) as exc_info:
        discover_jobs()[name](spark, careers)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*?, (\d+)\)", str(exc_info.value)
    )
    stint_partitions, player_partitions, *award_shuffles = partition_counts
    assert int(stint_partitions) == int(player_partitions) >= 300
    assert len(award_shuffles) == (2 if name == "player_feature_table" else 0)


def test_lags_are_independent_of_task_count(spark, careers):
    with override_task_count(spark, careers, 20):
        repartitioned = read_player_features(spark, careers).toArrow()
    assert len(repartitioned) == 49 * 3
    assert_same_rows(repartitioned, read_player_features(spark, careers))


def test_unknown_input_size_falls_back_to_adaptive_execution(spark):
    df = spark.sparkContext.parallelize([(1,)]).toDF("id int")
    assert "REPARTITION_BY_COL" in get_physical_plan(make_partitioner(df, "id")(df))
