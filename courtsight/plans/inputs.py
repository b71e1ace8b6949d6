"""Readers that return an input directory's feature tables and model search log as lazy DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtsight.features.players import build_player_bios, player_features
from courtsight.features.teams import build_team_features
from courtsight.runtime import create_small_dataframe
from courtsight.sources.schemas import SCHEMAS
from courtsight.sources.tables import has_table, read_table

MODEL_RESULTS_TABLE = "model_results"


def read_biographies(
    spark: SparkSession, data_dir: str, *, awards: bool = False
) -> DataFrame:
    """Return the biographies of valid players, optionally with their award counts."""
    player_awards = read_table(spark, data_dir, "awards_players") if awards else None
    return build_player_bios(read_table(spark, data_dir, "players"), player_awards)


def read_player_features(
    spark: SparkSession, data_dir: str, *, awards: bool = False
) -> DataFrame:
    """Return the player feature table used for training."""
    bios = read_biographies(spark, data_dir, awards=awards)
    return player_features(bios, read_table(spark, data_dir, "players_teams"))


def read_team_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team feature table used for training."""
    players = read_player_features(spark, data_dir)
    return build_team_features(read_table(spark, data_dir, "teams"), players)


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model search log, or an empty DataFrame if the table does not exist."""
    if not has_table(spark, data_dir, MODEL_RESULTS_TABLE):
        return create_small_dataframe(
            spark, [], SCHEMAS[MODEL_RESULTS_TABLE].simpleString()
        )
    return read_table(spark, data_dir, MODEL_RESULTS_TABLE)
