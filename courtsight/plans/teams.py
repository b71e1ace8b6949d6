"""Jobs that prepare team and coach records for training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from courtsight.features import teams
from courtsight.features.teams import TEAM_DETAIL_COLUMNS, TEAM_IDS, TEAM_LAGS
from courtsight.operators.encoding import build_dictionary, decode, encode
from courtsight.operators.panel import union_by_name
from courtsight.plans.inputs import read_player_features, read_team_features
from courtsight.plans.players import new_season_player_features
from courtsight.runtime import materialize
from courtsight.sources.outputs import Outputs
from courtsight.sources.tables import read_table, read_tables

# The (table, column) pairs that hold a team id.
TEAM_ID_COLUMNS = (
    ("teams", "tmid"),
    ("players_teams", "tmid"),
    ("coaches", "tmid"),
    ("teams_post", "tmid"),
    ("roster_teams", "tmid"),
    ("series_post", "tmidwinner"),
    ("series_post", "tmidloser"),
)


def last_coach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last coach of each team-season, with win ratios."""
    return teams.get_last_coaches(read_table(spark, data_dir, "coaches"))


def team_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win ratios, offense, defense, playoff progress and playoff label per team-season."""
    return teams.compute_team_metrics(read_table(spark, data_dir, "teams"))


def team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team-season's mean player efficiency, previous form and last coach's score."""
    team_seasons = read_table(spark, data_dir, "teams").select(*TEAM_IDS).distinct()
    scored = teams.add_player_scores(
        team_seasons, read_player_features(spark, data_dir)
    )
    return teams.add_coach_score(scored, read_table(spark, data_dir, "coaches"))


def team_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the team training table: label, roster form, three lags of nine metrics."""
    features = read_team_features(spark, data_dir)
    table = features.selectExpr(*TEAM_IDS, "playoff", "form_score", *TEAM_LAGS.columns)
    return Outputs(spark, output_dir).write("team_features", table)


def next_team_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a next-season scoring row per team, and write these rows along with the history."""
    features = materialize(read_team_features(spark, data_dir), "teams")
    extended = teams.with_next_team_seasons(features, active_only=False)
    stored = Outputs(spark, output_dir).write("teams_with_next_season", extended)
    id_columns = ("tmid", "season", "lgid", *TEAM_DETAIL_COLUMNS)
    return stored.filter("is_future").selectExpr(
        *id_columns, "active", *TEAM_LAGS.columns
    )


def new_season_team_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scoring features for an upcoming season's teams from their history and actual rosters."""
    features = teams.build_roster_team_features(
        read_table(spark, data_dir, "roster_teams"), read_team_features(spark, data_dir)
    )
    roster = new_season_player_features(spark, data_dir)
    scored = teams.add_player_aggregates(
        features, roster, "n_players", form_score="eff_lag_1"
    )
    return scored.selectExpr(*TEAM_IDS, "n_players", "form_score", *TEAM_LAGS.columns)


def encode_team_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode team ids with a shared dictionary, write the tables, and return row counts per code.

    The result includes each code's decoded id. Rows whose id is not in `teams` are kept with a
    null code.
    """
    outputs = Outputs(spark, output_dir)
    tables = read_tables(spark, data_dir, *dict(TEAM_ID_COLUMNS))
    dictionary = outputs.write("team_codes", build_dictionary(tables["teams"], "tmid"))
    for name, column in TEAM_ID_COLUMNS:
        tables[name] = encode(tables[name], dictionary, column, f"{column}_code")
    encoded_tables = outputs.write_all(tables, prefix="coded/")

    references = union_by_name(
        encoded_tables[name].selectExpr(
            f"'{name}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS tmid",
            f"{column}_code AS team_code",
        )
        for name, column in TEAM_ID_COLUMNS
    )
    counts = references.groupBy(*references.columns).agg(count("*").alias("n_rows"))
    decoded = decode(counts, dictionary, "team_code", "decoded")
    return decoded.select(*references.columns, "decoded", "n_rows")
