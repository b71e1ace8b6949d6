"""Convert model predictions into league standings and playoff picks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from courtsight.features.teams import TEAM_IDS
from courtsight.functions.basketball import PLAYOFF_PLACES, predicted_playoff_flag
from courtsight.ml.forecaster import Forecaster
from courtsight.operators.ranking import add_rank, add_row_number
from courtsight.plans.tasks import PLAYOFF
from courtsight.runtime import materialize
from courtsight.sources.schemas import LEAGUE_SEASON

# Scores that are equal when rounded to this many decimals are tied.
SCORE_DECIMALS = 6


def playoff_standings(teams: DataFrame, model: Forecaster) -> DataFrame:
    """Add `playoff_score` (not a probability) and the resulting `standing` per league and season."""
    scored = model.score(teams, "playoff_score")
    return add_row_number(
        scored, LEAGUE_SEASON, [desc("playoff_score"), "tmid"], sized_by=teams
    )


def wins_standings(
    teams: DataFrame, matchup_model: Forecaster, *extra_columns: str
) -> DataFrame:
    """Rank the teams that have a predicted score by their expected round-robin wins.

    With ties, more teams can qualify than there are playoff places.
    """
    eligible = teams.filter("predicted_team_score IS NOT NULL")
    eligible = eligible.selectExpr(*TEAM_IDS, *extra_columns, *PLAYOFF.features)
    wins = matchup_model.round_robin(eligible, LEAGUE_SEASON, PLAYOFF.features)
    ranked = add_rank(
        wins, LEAGUE_SEASON, col("team_wins"), "wins_rank", sized_by=teams
    )
    return ranked.select(
        *TEAM_IDS,
        "team_wins",
        "wins_rank",
        predicted_playoff_flag("wins_rank"),
        *extra_columns,
    )


def fixture_standings(games: DataFrame, share_column: str) -> DataFrame:
    """Compute expected wins and playoff picks from any schedule with one row per game.

    Each game adds `share_column` to the wins of `team1` and 1 minus that to `team2`, unclipped.
    Games with a null or non-finite share are counted but not scored, and games of a team against
    itself are ignored. Teams with no scored games have a null rank. With ties, more teams can
    qualify than there are playoff places.
    """
    finite_share = f"if(abs({share_column}) < double('inf'), {share_column}, NULL)"
    team_games = games.filter("team1 <> team2").selectExpr(
        "season",
        "lgid",
        f"stack(2, team1, {finite_share}, team2, 1 - {finite_share}) AS (tmid, credit)",
    )
    wins = team_games.groupBy("season", "lgid", "tmid").agg(
        count("*").alias("n_games"),
        count("credit").alias("n_scored"),
        F.sum("credit").alias("team_wins"),
    )
    score = F.round("team_wins", SCORE_DECIMALS)
    ranked = add_rank(materialize(wins, "wins"), LEAGUE_SEASON, score, "wins_rank")
    has_scored_games = col("team_wins").isNotNull()
    return ranked.select(
        *wins.columns,
        when(has_scored_games, col("wins_rank")).alias("wins_rank"),
        when(has_scored_games, predicted_playoff_flag("wins_rank")).alias(
            "predicted_playoff"
        ),
    )


def pick_playoff_teams(outputs: DataFrame, *model: str) -> DataFrame:
    """Flag the top-scoring teams of each league and season as `picked`, per `model` and `scaler`."""
    ranked = add_row_number(
        outputs, [*model, "scaler", *LEAGUE_SEASON], [desc("output"), "tmid"]
    )
    return ranked.withColumn("picked", col("standing") <= PLAYOFF_PLACES)
