"""Tests for the player form stream with sharded state, where many players share a state key."""

from __future__ import annotations

import pyarrow.parquet as pq

from courtsight.streaming import stints
from tests.helpers import make_arrow_table, collect_sorted_rows, make_stint


def test_state_is_sharded_and_only_changed_players_are_upserted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stints, "FORM_SHARDS", 2)
    input_dir = tmp_path / "players_teams.parquet"
    output_dir = tmp_path / "out"
    input_dir.mkdir()

    def ingest_batch(filename: str, player_seasons: list[tuple[str, int]]):
        records = [
            make_stint(player, season, points=10 * season - 25)
            for player, season in player_seasons
        ]
        pq.write_table(make_arrow_table("players_teams", records), input_dir / filename)
        return stints.stream_player_form(spark, str(tmp_path), output_dir)

    ingest_batch(
        "1.parquet",
        [(f"p{n:02}", season) for n in range(20) for season in range(10, 28, 2)],
    )
    duplicate = ("p00", 26)
    too_old = ("p01", 11)
    late_arrival = ("p02", 25)
    new_player = ("q", 5)
    form_df = ingest_batch("2.parquet", [duplicate, too_old, late_arrival, new_player])

    expected = {f"p{n:02}": (26, 0, "T", 26, 24, 22, 20, 18, 16, 14) for n in range(20)}
    expected |= {
        "p02": (26, 0, "T", 26, 25, 24, 22, 20, 18, 16),
        "q": (5, 0, "T", 5, *[0] * 6),
    }
    assert {player: tuple(rest) for player, *rest in form_df.collect()} == expected
    upserted_df = spark.read.parquet(f"{output_dir}/{stints.PLAYER_FORM.name}").filter(
        "batch_id = 1"
    )
    assert collect_sorted_rows(upserted_df, "playerid") == [("p02",), ("q",)]
    state_df = spark.read.format("statestore").load(
        f"{output_dir}/checkpoints/{stints.PLAYER_FORM.name}"
    )
    assert state_df.count() == 2
