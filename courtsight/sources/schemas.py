"""Schemas and keys of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_COUNT = LongType()
_REAL, _TIME = DoubleType(), TimestampType()

# Player box-score totals. Playoff totals are prefixed with "post".
_PLAYER_TOTALS = (
    "gp gs mins points orebounds drebounds rebounds assists steals blocks turnovers pf "
    "fgattempted fgmade ftattempted ftmade threeattempted threemade dq"
)
# Team box-score totals, prefixed with "o_" for the team and "d_" for its opponents.
_TEAM_TOTALS = "fgm fga ftm fta 3pm 3pa oreb dreb reb asts pf stl to blk pts"


def _add_prefix(prefix: str, names: str) -> str:
    return " ".join(prefix + name for name in names.split())


def _build_schema(*column_groups: tuple[DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, dtype)
            for dtype, names in column_groups
            for name in names.split()
        ]
    )


SCHEMAS = {
    "players": _build_schema(
        (_TEXT, "bioid pos"),
        (_COUNT, "firstseason lastseason"),
        (_REAL, "height"),
        (_COUNT, "weight"),
        (_TEXT, "college collegeother birthdate deathdate"),
    ),
    "players_teams": _build_schema(
        (_TEXT, "playerid"),
        (_INT, "season stint"),
        (_TEXT, "tmid lgid"),
        (_COUNT, _PLAYER_TOTALS),
        (_COUNT, _add_prefix("post", _PLAYER_TOTALS)),
    ),
    "teams": _build_schema(
        (_INT, "season"),
        (_TEXT, "lgid tmid franchid confid divid"),
        (_COUNT, "confrank"),
        (_TEXT, "playoff"),
        (_COUNT, "placed"),
        (_TEXT, "firstround semis finals tmname"),
        (_COUNT, _add_prefix("o_", _TEAM_TOTALS)),
        (_COUNT, _add_prefix("d_", _TEAM_TOTALS)),
        (_COUNT, "tmorb tmdrb tmtrb opptmorb opptmdrb opptmtrb"),
        (_COUNT, "won lost gp homew homel awayw awayl confw confl mins attend"),
        (_TEXT, "arena"),
    ),
    "coaches": _build_schema(
        (_TEXT, "coachid"),
        (_INT, "season"),
        (_TEXT, "tmid lgid"),
        (_INT, "stint"),
        (_COUNT, "won lost post_wins post_losses"),
    ),
    "awards_players": _build_schema(
        (_TEXT, "playerid award"), (_INT, "season"), (_TEXT, "lgid")
    ),
    "series_post": _build_schema(
        (_INT, "season"),
        (_TEXT, "rnd series tmidwinner lgidwinner tmidloser lgidloser"),
        (_COUNT, "w l"),
    ),
    "teams_post": _build_schema(
        (_INT, "season"), (_TEXT, "tmid lgid"), (_COUNT, "w l")
    ),
    "roster_players": _build_schema(
        (_TEXT, "playerid"), (_INT, "season stint"), (_TEXT, "tmid lgid")
    ),
    "roster_coaches": _build_schema(
        (_TEXT, "coachid"), (_INT, "season"), (_TEXT, "tmid lgid"), (_INT, "stint")
    ),
    "roster_teams": _build_schema(
        (_INT, "season"), (_TEXT, "lgid tmid franchid confid tmname arena")
    ),
    "roster_files": _build_schema(
        (_COUNT, "file_id"),
        (_TEXT, "lgid"),
        (_TIME, "received_at"),
        (_TEXT, "csv_text"),
    ),
    "model_results": _build_schema(
        (_COUNT, "result_id run_id"),
        (_TEXT, "task model_name scaler"),
        (_TIME, "finished_at"),
        (_TEXT, "best_params"),
        (_REAL, "best_score mae mse rmse r2 accuracy recall prec f1"),
    ),
    "fixtures": _build_schema(
        (_COUNT, "fixture_id"),
        (_INT, "season"),
        (_TEXT, "lgid team1 team2"),
        (_REAL, "p_team1"),
    ),
}

HISTORY_TABLES = (
    "players",
    "players_teams",
    "teams",
    "coaches",
    "awards_players",
    "series_post",
    "teams_post",
)

# Maps each upcoming-season roster table to the history table it extends.
ROSTER_TABLES = {
    "roster_players": "players_teams",
    "roster_coaches": "coaches",
    "roster_teams": "teams",
}

# Deduplication keys: rows in a table that share a key are duplicates.
STINT_KEY = ("playerid", "season", "stint", "tmid")
TEAM_KEY = ("season", "tmid")
SERIES_KEY = ("lgid", "season", "series")

# Grouping key for teams that compete for the same playoff spots.
LEAGUE_SEASON = ("lgid", "season")
