"""Tests for metric formulas and feature tables, using inputs small enough to verify by hand."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from courtsight.features import players, series, teams
from courtsight.functions import basketball
from courtsight.functions.arithmetic import stable_mean
from courtsight.runtime import create_small_dataframe
from tests.helpers import collect_sorted_rows, make_stint, table


def make_player(bioid, pos="G", birthdate="1980-05-17"):
    return {"bioid": bioid, "pos": pos, "birthdate": birthdate}


def test_player_metrics(spark):
    stints_df = players.add_metrics(table(spark, "players_teams", [make_stint("a", 1)]))
    assert collect_sorted_rows(stints_df, "eff", "dpr", "fg_pct", "ft_pct", "ppg") == [
        (12.5, 1000, 50, 75, 10)
    ]


def test_undefined_rates_are_null_and_exclude_stint_from_training(spark):
    stints_df = table(
        spark,
        "players_teams",
        [
            make_stint("no_games", 1, gp=0),
            make_stint("no_throws", 1, ftmade=0, ftattempted=0),
            make_stint("no_steals", 1, steals=None),
        ],
    )
    assert collect_sorted_rows(
        players.add_metrics(stints_df), "playerid", "eff", "ft_pct", "ppg"
    ) == [
        ("no_games", None, 75, None),
        ("no_steals", None, 75, 10),
        ("no_throws", 13, None, 10),
    ]
    assert collect_sorted_rows(
        players.compute_stint_metrics(stints_df), "playerid"
    ) == [("no_steals",)]


def test_parse_year_returns_null_for_invalid_dates(spark):
    dates = [
        "1984-02-29",
        "1983-02-29",
        "1985-00-00",
        "02/12/1986",
        "1984-2-9",
        " 1984-02-09",
    ]
    dates += ["1984-02-09\n", "0000-01-01", "", None]
    df = create_small_dataframe(spark, enumerate(dates), "n int, born string")
    years = collect_sorted_rows(df.withColumn("born", basketball.parse_year("born")))
    assert [year for _, year in years] == [1984] + [None] * 9


def test_player_bios_keep_null_dates_and_empty_positions_and_count_awards(spark):
    player_records = [
        make_player("a"),
        make_player("b", pos=""),
        make_player("c", birthdate=None),
    ]
    player_records += [
        make_player("coach", pos=None),
        make_player("ghost", birthdate="0000-00-00"),
    ]
    awards = [{"playerid": "a", "award": "MVP"}] * 2 + [
        {"playerid": "b", "award": None}
    ]
    bios_df = players.build_player_bios(
        table(spark, "players", player_records), table(spark, "awards_players", awards)
    )
    assert collect_sorted_rows(bios_df) == [
        ("a", 1980, 2),
        ("b", 1980, 0),
        ("c", None, 0),
    ]


def test_team_offense_and_defense(spark):
    offense_stats = {
        "pts": 244,
        "fga": 200,
        "fta": 100,
        "fgm": 100,
        "3pm": 25,
        "3pa": 50,
    }
    offense_stats |= {"asts": 60, "to": 29, "oreb": 40}
    defense_stats = {"fgm": 100, "3pm": 22, "fga": 200, "fta": 100, "3pa": 44}
    defense_stats |= {"dreb": 80, "stl": 20, "blk": 9, "pts": 250}
    totals = {f"o_{k}": v for k, v in offense_stats.items()} | {
        f"d_{k}": v for k, v in defense_stats.items()
    }
    seasons = [{"season": 1, "gp": 10, **totals}, {"season": 2, "gp": 0, **totals}]
    metrics_df = teams.compute_team_metrics(table(spark, "teams", seasons))
    assert collect_sorted_rows(metrics_df, "season", "offense", "defense") == [
        (1, pytest.approx(4.35), pytest.approx(-14)),
        (2, None, None),
    ]


def test_playoff_progress(spark):
    rounds = [(None, None, None), ("L", None, None), ("W", "L", None), ("W", "W", "L")]
    rounds += [("W", "W", "W"), ("W", None, None)]
    df = create_small_dataframe(
        spark, rounds, "firstround string, semis string, finals string"
    )
    progress = [row[0] for row in df.select(basketball.playoff_progress()).collect()]
    assert progress == [0, 0.5, 1.5, 2.5, 3, 3]


def test_last_coach_nulls_are_forward_filled_from_previous_coach(spark):
    team = {"season": 1, "tmid": "T", "won": 3, "lost": 1}
    coaches = [
        {**team, "coachid": "a", "stint": 1, "post_wins": 1, "post_losses": 1},
        {
            **team,
            "coachid": "c",
            "stint": 2,
            "post_wins": 0,
            "post_losses": 0,
            "won": 0,
        },
        {**team, "coachid": "b", "stint": 2, "post_wins": 0, "post_losses": 0},
    ]
    last_coaches_df = teams.get_last_coaches(table(spark, "coaches", coaches))
    assert collect_sorted_rows(
        last_coaches_df, "coachid", "wl_ratio", "post_wins", "post_ratio"
    ) == [("b", 0.75, 0, 0.5)]


def test_next_season_keeps_first_team_and_flags_retired_players(spark):
    bios_df = players.build_player_bios(
        table(spark, "players", [make_player("a"), make_player("b")])
    )
    stints = [
        make_stint("a", 2),
        make_stint("b", 5, 1, "Z"),
        make_stint("b", 5, 2, "A", points=200),
    ]
    features_df = players.player_features(
        bios_df, table(spark, "players_teams", stints)
    )
    future_df = players.with_next_player_seasons(features_df, active_only=False).filter(
        "is_future"
    )
    assert collect_sorted_rows(
        future_df, "playerid", "season", "tmid", "active", "ppg_lag_1", "ppg_lag_2"
    ) == [
        ("a", 3, "T", False, 10, 0),
        ("b", 6, "Z", True, 20, 10),
    ]
    extended_df = players.with_next_player_seasons(features_df, active_only=True)
    assert collect_sorted_rows(
        extended_df.filter("is_future"), "playerid", "stint", "eff"
    ) == [("b", 0, None)]


def test_roster_rows_sort_after_history_even_with_same_key(spark):
    bios_df = players.build_player_bios(
        table(spark, "players", [make_player("a"), make_player("new")])
    )
    stints_df = table(
        spark, "players_teams", [make_stint("a", 1), make_stint("a", 2, points=200)]
    )
    entries = [
        make_stint("a", 2),
        make_stint("a", 2),
        make_stint("a", 2, 0, "U"),
        make_stint("new", 2),
        make_stint("x", 2),
    ]
    features_df = players.build_roster_features(
        bios_df, stints_df, table(spark, "roster_players", entries)
    )
    assert collect_sorted_rows(
        features_df, "playerid", "tmid", "ppg_lag_1", "ppg_lag_2"
    ) == [
        ("a", "T", 20, 10),
        ("a", "U", 0, 20),
        ("new", "T", 0, 0),
    ]


def test_first_season_lags_use_default_values(spark):
    seasons = [
        {"season": n, "tmid": "T", "playoff": "Y", "won": 3, "lost": 1}
        for n in (1, 4, 4)
    ]
    schema = "season int, tmid string, eff double, eff_lag_1 double"
    features_df = teams.build_team_features(
        table(spark, "teams", seasons), create_small_dataframe(spark, [], schema)
    )
    lag_columns = (
        "playoff_lag_1",
        "games_ratio_lag_1",
        "team_score_lag_1",
        "playoff_lag_2",
    )
    assert collect_sorted_rows(features_df, "season", *lag_columns) == [
        (1, 0.5, -1, -1, 0.5),
        (4, 1, 0.75, -1, 0.5),
    ]


def test_side_randomization_is_unbiased_and_independent_of_other_series(spark):
    base_record = {
        "season": 1,
        "series": "A",
        "tmidwinner": "won",
        "tmidloser": "lost",
        "w": 3,
        "l": 1,
    }
    records = [{**base_record, "lgidwinner": f"L{n}"} for n in range(1600)]
    randomized_rows = collect_sorted_rows(
        series.randomize_series_sides(table(spark, "series_post", records * 2), 1)
    )
    sides = {row[4:] for row in randomized_rows}
    assert sides == {("won", "lost", 0.75, 0.25), ("lost", "won", 0.25, 0.75)}
    assert abs(sum(row[4] == "won" for row in randomized_rows) - 800) <= 100

    subset_df = table(spark, "series_post", records[::-40])
    assert set(collect_sorted_rows(series.randomize_series_sides(subset_df, 1))) <= set(
        randomized_rows
    )
    assert not set(
        collect_sorted_rows(series.randomize_series_sides(subset_df, 2))
    ) <= set(randomized_rows)


def test_side_feature_join_does_not_fan_out_and_drops_unmatched_rows(spark):
    fixtures = [(1, "a", "b"), (1, "a", "b"), (1, "a", "nobody"), (2, "a", "b")]
    fixtures = create_small_dataframe(
        spark, fixtures, "season int, team1 string, team2 string"
    )
    features_df = create_small_dataframe(
        spark, [(1, "a", 1.0), (1, "b", 2.0)], "season int, tmid string, x double"
    )
    assert (
        collect_sorted_rows(series.join_side_features(fixtures, features_df, ["x"]))
        == [(1, "a", "b", 1, 2)] * 2
    )


def test_stable_mean_of_equal_values_is_independent_of_group_size(spark):
    df = spark.range(1, 30).selectExpr(
        "id", "explode(array_repeat(0.1D, int(id))) AS x"
    )
    means_df = df.repartition(5).groupBy("id").agg(stable_mean("x").alias("mean"))
    assert collect_sorted_rows(means_df.select(col("mean")).distinct()) == [(0.1,)]
