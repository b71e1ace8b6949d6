"""Tests for physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from courtsight.cli import discover_jobs
from courtsight.features.players import compute_stint_metrics
from courtsight.ml.examples import Task
from courtsight.ml.grouped import fit_ridge_per_group
from courtsight.operators.encoding import build_dictionary, encode
from courtsight.operators.tiles import blocks
from courtsight.plans import new_season
from courtsight.plans.inputs import read_player_features
from courtsight.runtime import materialize
from courtsight.sources.schemas import STINT_KEY
from courtsight.sources.tables import stream_table
from courtsight.streaming.stints import track_latest_form
from tests.helpers import override_skew_threshold, get_physical_plan, settings


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_join_deduplication_and_lags_share_one_stints_shuffle(spark, one_league):
    plan = get_physical_plan(read_player_features(spark, one_league))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "playerid",
        "playerid",
    ]
    assert plan.count("Window ") == 1
    assert "SortAggregate" not in plan


def test_stints_scan_uses_predicate_pushdown_and_column_pruning(spark, one_league):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_physical_plan(discover_jobs()["team_scores"](spark, one_league))
    scan = next(line for line in plan.splitlines() if "players_teams.parquet" in line)
    pushed_filters, read_schema = scan.split("PushedFilters")[1].split("ReadSchema")
    assert "Not(EqualTo(fgattempted,0))" in pushed_filters
    assert (
        "points" in read_schema
        and "postpoints" not in read_schema
        and "drebounds" not in read_schema
    )


@pytest.mark.parametrize(
    "name", ["team_scores", "new_season_team_features", "validate_references"]
)
def test_relational_jobs_avoid_forced_broadcasts_and_run_in_jvm(
    spark, one_league, name
):
    plan = get_physical_plan(discover_jobs()[name](spark, one_league))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|InArrow", plan)


def test_stream_keeps_only_latest_stints_per_player_before_shuffle(
    spark, one_league, tmp_path
):
    stints_df = compute_stint_metrics(stream_table(spark, one_league, "players_teams"))
    writer = track_latest_form(stints_df.select(*STINT_KEY, "eff")).writeStream.trigger(
        availableNow=True
    )
    query = writer.start(
        format="noop", outputMode="update", checkpointLocation=str(tmp_path)
    )
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert re.search(
        "WithState.*Exchange.*MapInPandas _latest_in_batches", plan, re.DOTALL
    )


def test_top_n_avoids_global_sort(spark, one_league):
    assert "TakeOrderedAndProject" in get_physical_plan(
        discover_jobs()["top_coach_stints"](spark, one_league)
    )


def test_skewed_player_is_not_partitioned_by_playerid_alone(spark, messy):
    with override_skew_threshold(spark, 500):
        unskewed_plan, skewed_plan = get_physical_plan(
            read_player_features(spark, messy)
        ).split("\n   +- ", 1)
    assert "LeftAnti" in unskewed_plan.split("Exchange hashpartitioning(playerid")[1]
    assert not re.search(r"hashpartitioning\(playerid#\d+, \d+\)", skewed_plan)


def test_salted_groups_are_repartitioned_after_group_size_join(spark):
    df = spark.range(9).selectExpr(
        "id", "1 AS season", "'L' || id AS lgid", "1D AS x", "2D AS y"
    )
    task = Task("t", "y", ("x",), ("season", "id"))
    for salted_df in (
        blocks(df, ["lgid"]),
        fit_ridge_per_group(task, df, 1.0, sized_by=df),
    ):
        post_join_plan = get_physical_plan(salted_df).split("SortMergeJoin")[0]
        assert re.search(
            r"Exchange hashpartitioning\((_salted|_groupingexpression)", post_join_plan
        )


@pytest.mark.parametrize("hot", ["'academy'", "NULL"])
def test_encode_uses_skew_join_for_hot_key(spark, hot):
    team_expr = f"if(id % 3 = 0, {hot}, string(id % 99)) AS tmid"
    df = spark.range(0, 60_000, 1, 8).selectExpr("id", team_expr)
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        encoded_df = encode(df, build_dictionary(df, "tmid"), "tmid", "code")
        assert len({row.code for row in encoded_df.collect()}) == 67
    assert re.search(r"skew=true.*\btmid#", get_physical_plan(encoded_df))


def test_new_season_scans_and_shuffles_stints_once(spark, one_league, monkeypatch):
    plans = []

    def spy_materialize(df, label):
        plans.append(get_physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(new_season, "materialize", spy_materialize)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        season = new_season.NewSeasonFeatures(spark, one_league)
        entrants_df = season.entrants(
            season.roster.withColumnRenamed("eff_lag_1", "predicted_eff")
        )
        plans.append(get_physical_plan(season.with_coaches(entrants_df)))
    assert "".join(plans).count("players_teams.parquet") == 1
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plans[0]) == [
        "playerid",
        "playerid",
    ]
