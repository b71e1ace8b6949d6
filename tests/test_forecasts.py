"""Test the training and scoring entry points against the stored output of each stage."""

from __future__ import annotations

import shutil
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courtsight.ml.search import Pair
from courtsight.plans import fixtures
from courtsight.plans.forecast_run import ModelChoice
from courtsight.plans.tasks import DEFAULT_MODELS, DEFENSE, EFFICIENCY, MATCHUP, PLAYOFF
from courtsight.sources.schemas import SCHEMAS, STINT_KEY, TEAM_KEY
from tests.helpers import (
    rmse,
    collect_sorted_rows,
    table,
    write_inputs,
)

TEAM, STINT = list(TEAM_KEY), list(STINT_KEY)


def assert_ranked_within_leagues(teams: pd.DataFrame) -> None:
    sorted_teams = teams.sort_values(["playoff_score", "tmid"], ascending=[False, True])
    assert (
        sorted_teams.standing == sorted_teams.groupby(["lgid", "season"]).cumcount() + 1
    ).all()


def copy_inputs_with_table(
    source_dir: str, output_dir, table_name: str, replacement: pa.Table
) -> str:
    """Create an input directory that replaces one table and symlinks the rest from `source_dir`."""
    output_dir.mkdir()
    for other_name in set(SCHEMAS) - {table_name}:
        (output_dir / f"{other_name}.parquet").symlink_to(
            f"{source_dir}/{other_name}.parquet"
        )
    pq.write_table(replacement, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def test_scored_games_count_toward_both_teams(spark, tmp_path):
    games = [
        ("A", "B", 0.75),
        ("B", "A", 1.25),
        ("A", "C", float("nan")),
        ("C", "B", None),
    ]
    games += [("A", "A", 0.5), ("C", "D", float("-inf")), ("E", "D", 0.5000000001)]
    records = [
        {
            "fixture_id": i,
            "season": 1,
            "lgid": "L",
            "team1": team1,
            "team2": team2,
            "p_team1": p_team1,
        }
        for i, (team1, team2, p_team1) in enumerate(games)
    ]
    wins_df = fixtures.fixture_wins(
        spark, write_inputs(tmp_path, fixtures=records + records[:1])
    )
    assert collect_sorted_rows(wins_df.drop("season", "lgid")) == [
        ("A", 3, 2, 0.5, 2, "Y"),
        ("B", 3, 2, 1.5, 1, "Y"),
        ("C", 3, 0, None, None, None),
        ("D", 2, 1, pytest.approx(0.5), 2, "Y"),
        ("E", 1, 1, pytest.approx(0.5), 2, "Y"),
    ]


def make_forest_log(*fits: tuple[str, int, str | None]) -> list[dict]:
    """Build random forest training log records from (task, day, serialized params) tuples."""
    return [
        {
            "result_id": i,
            "task": task,
            "finished_at": datetime(2021, 1, day),
            "best_params": best_params,
        }
        | {"run_id": 1, "model_name": "forest", "scaler": "robust"}
        for i, (task, day, best_params) in enumerate(fits)
    ]


def test_model_choice_prefers_requested_model_and_falls_back_to_first_trained():
    ridge = Pair("ridge", "minmax")
    lasso = Pair("lasso", "None")
    choice = ModelChoice(
        {"dpr": ridge}, {"eff": [ridge, lasso], "playoff": [ridge, lasso]}
    )
    selected_pairs = [
        choice.used(task) for task in (EFFICIENCY, DEFENSE, PLAYOFF, MATCHUP)
    ]
    assert selected_pairs == [ridge, ridge, lasso, Pair("forest", "robust")]
