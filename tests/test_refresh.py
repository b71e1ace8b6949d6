"""Test incremental merges into the stored player feature table."""

from __future__ import annotations

import re

from courtsight.features.players import build_player_bios, player_features
from courtsight.plans.players import PLAYER_FEATURES_TABLE, merge_delivery
from courtsight.runtime import materialize
from courtsight.sources.outputs import Outputs
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    make_stint,
    table,
)


def test_merging_late_new_and_corrected_stints_matches_full_rebuild(spark, tmp_path):
    players_df = table(
        spark, "players", [{"bioid": player_id, "pos": "G"} for player_id in "abc"]
    )
    bios_df = build_player_bios(players_df)
    outputs = Outputs(spark, tmp_path)
    unchanged_stints = [
        make_stint("a", 1),
        make_stint("a", 3),
        make_stint("b", 2),
        make_stint("c", 1),
    ]
    initial_df = table(spark, "players_teams", [*unchanged_stints, make_stint("b", 1)])
    outputs.write(PLAYER_FEATURES_TABLE, player_features(bios_df, initial_df))

    incoming_stints = [make_stint("a", 2, points=50)] * 2 + [
        make_stint("a", 4),
        make_stint("b", 1, points=70),
    ]
    incoming_stints += [make_stint("unknown", 4), make_stint("c", 4, gp=0)]
    incoming_df = table(spark, "players_teams", incoming_stints)
    merged_df = merge_delivery(outputs, bios_df, incoming_df)
    assert collect_sorted_rows(merged_df, "playerid", "season", "merge_action") == [
        ("a", 1, "unchanged"),
        ("a", 2, "inserted"),
        ("a", 3, "updated"),
        ("a", 4, "inserted"),
        ("b", 1, "updated"),
        ("b", 2, "updated"),
        ("c", 1, "unchanged"),
    ]

    rerun_df = merge_delivery(outputs, bios_df, incoming_df)
    assert collect_sorted_rows(rerun_df.select("merge_action").distinct()) == [
        ("unchanged",)
    ]
    rebuilt_df = player_features(
        bios_df, table(spark, "players_teams", unchanged_stints + incoming_stints)
    )
    assert_same_rows(rerun_df.drop("merge_action"), rebuilt_df)


def test_merge_scans_stored_lags_once_and_preserves_columns(
    spark, tmp_path, monkeypatch
):
    players_df = table(
        spark, "players", [{"bioid": player_id, "pos": "G"} for player_id in "ab"]
    )
    bios_df = build_player_bios(players_df)
    outputs = Outputs(spark, tmp_path)
    plans = []
    initial_stints = [make_stint("a", 1), make_stint("a", 3), make_stint("b", 1)]
    late_stints = [make_stint("a", 2, points=50)]
    outputs.write(
        PLAYER_FEATURES_TABLE,
        player_features(bios_df, table(spark, "players_teams", initial_stints)),
    )

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return df

    def write_spy(name, df, **options):
        return Outputs.write(outputs, name, record_plan(df), **options)

    monkeypatch.setattr(outputs, "write", write_spy)
    monkeypatch.setattr(
        "courtsight.plans.players.materialize",
        lambda df, _: materialize(record_plan(df)),
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        merged_df = merge_delivery(
            outputs, bios_df, table(spark, "players_teams", late_stints)
        )
    assert len(re.findall(r"FileScan parquet .*_lag_1.*v00000001", "".join(plans))) == 1
    assert "Join" not in get_physical_plan(merged_df)
    rebuilt_df = player_features(
        bios_df, table(spark, "players_teams", initial_stints + late_stints)
    )
    assert_same_rows(outputs.read(PLAYER_FEATURES_TABLE), rebuilt_df)
