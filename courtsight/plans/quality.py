"""Data quality checks for bad input that would silently drop rows or features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from courtsight.features.players import STINT_ID_COLUMNS, has_birthdate, has_position
from courtsight.functions.basketball import rates_defined
from courtsight.operators.panel import union_with_source_label
from courtsight.sources.tables import read_table


def validate_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity and return each orphaned id with its row count per season."""

    def count_references(table: str, id_expr: str) -> DataFrame:
        # Pre-aggregate to one row per season and id to avoid skew in the joins below.
        df = read_table(spark, data_dir, table).selectExpr(
            "season", f"{id_expr} AS offender"
        )
        return df.groupBy("season", "offender").agg(count("*").alias("n_rows"))

    def find_orphans(child: DataFrame, parent: DataFrame) -> DataFrame:
        parent = parent.drop("n_rows")
        return child.join(parent, parent.columns, "left_anti").select(*child.columns)

    player_ids = read_table(spark, data_dir, "players").selectExpr("bioid AS offender")
    teams = count_references("teams", "tmid")
    stint_teams = count_references("players_teams", "tmid")
    series_teams = count_references(
        "series_post", "explode(array(tmidwinner, tmidloser))"
    )
    violations = {
        "stint_without_player": find_orphans(
            count_references("players_teams", "playerid"), player_ids
        ),
        "roster_without_player": find_orphans(
            count_references("roster_players", "playerid"), player_ids
        ),
        "award_without_player": find_orphans(
            count_references("awards_players", "playerid"), player_ids
        ),
        "stint_without_team": find_orphans(stint_teams, teams),
        "series_without_team": find_orphans(series_teams, teams),
        "team_without_stints": find_orphans(teams, stint_teams),
        "team_without_coach": find_orphans(teams, count_references("coaches", "tmid")),
    }
    return union_with_source_label(violations, "check_name")


def audit_dropped_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stints with rows dropped from the training table, with the first matching reason."""
    stints = read_table(spark, data_dir, "players_teams")
    stint_counts = stints.groupBy(
        *STINT_ID_COLUMNS, rates_defined().alias("rated")
    ).count()
    players = read_table(spark, data_dir, "players")
    reason = (
        when(~col("rated"), "undefined_rate")
        .when(isnull("bioid"), "unknown_player")
        .when(~has_position(), "no_position")
        .when(~has_birthdate(), "no_birthdate")
        .when(col("count") > 1, "repeated")
    )
    return (
        stint_counts.join(players, col("playerid") == col("bioid"), "left")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .selectExpr(
            *STINT_ID_COLUMNS,
            "reason",
            "count - if(reason = 'repeated', 1, 0) AS n_dropped",
        )
    )
