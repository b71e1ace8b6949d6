"""Baseline forecasts and their metrics. They need no training, and trained models must beat them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, expr, lag, lit, try_divide

from courtsight.features.teams import TEAM_IDS, aggregate_players
from courtsight.functions.arithmetic import share
from courtsight.functions.basketball import predicted_playoff_flag
from courtsight.operators import metrics
from courtsight.operators.panel import union_with_source_label
from courtsight.operators.ranking import add_rank, add_row_number
from courtsight.operators.round_robin import wins_by_formula
from courtsight.plans.inputs import read_player_features
from courtsight.plans.standings import SCORE_DECIMALS
from courtsight.sources.schemas import LEAGUE_SEASON, TEAM_KEY
from courtsight.sources.tables import read_table


def form_playoff_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick the top eight teams per league and season by lagged player efficiency, including ties."""
    teams = read_table(spark, data_dir, "teams")
    form_scores = aggregate_players(
        read_player_features(spark, data_dir), "n_stints", form_score="eff_lag_1"
    )
    scored = (
        teams.select(*TEAM_IDS, _actual_playoff_flag())
        .distinct()
        .join(form_scores, list(TEAM_KEY))
    )
    score = F.round("form_score", SCORE_DECIMALS)
    ranked = add_rank(scored, LEAGUE_SEASON, score, "form_rank", sized_by=teams)
    return ranked.select(
        *TEAM_IDS,
        "form_score",
        "form_rank",
        predicted_playoff_flag("form_rank"),
        "playoff",
    )


def top_eight_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick exactly eight teams per league and season, ranked by their previous win ratio."""
    teams = read_table(spark, data_dir, "teams")
    seasons = teams.select(
        *TEAM_IDS, share("won", "lost").alias("ratio"), _actual_playoff_flag()
    ).distinct()
    # After deduplication each team has one row per season, so the window partitions stay small.
    previous_ratio = lag("ratio").over(Window.partitionBy("tmid").orderBy("season"))
    scored = seasons.withColumn("score", previous_ratio)
    ranked = add_row_number(
        scored, LEAGUE_SEASON, [desc("score"), "tmid"], sized_by=teams
    )
    return ranked.select(
        *TEAM_IDS, "score", "standing", predicted_playoff_flag("standing"), "playoff"
    )


def expected_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by expected wins in a home-and-away round robin within their league.

    The home win probability weighs the home team's home win ratio against the away team's away
    win ratio. For individually scored games, see `fixture_wins`.
    """
    teams = read_table(spark, data_dir, "teams")
    ratios = {"home": share("homew", "homel"), "away": share("awayw", "awayl")}
    team_ratios = (
        teams.withColumns(ratios).select(*TEAM_IDS, *ratios).dropna().distinct()
    )
    wins = wins_by_formula(
        team_ratios, LEAGUE_SEASON, list(ratios), _home_win_probability
    )
    order_by = [F.round("team_wins", SCORE_DECIMALS).desc(), "tmid"]
    ranked = add_row_number(wins, LEAGUE_SEASON, order_by, sized_by=teams)
    return ranked.select(*TEAM_IDS, "n_opponents", "team_wins", "standing")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors per target and season for a naive forecast that repeats the previous stint."""
    unpivot_expr = "stack(2, 'eff', eff, eff_lag_1, 'dpr', dpr, dpr_lag_1)"
    return (
        read_player_features(spark, data_dir)
        .selectExpr("season", f"{unpivot_expr} AS (target_name, actual, forecast)")
        .filter("actual IS NOT NULL")
        .groupBy("target_name", "season")
        .agg(count("*").alias("n"), *metrics.error_measures("actual", "forecast"))
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-season classification metrics for the player-form and team-record baselines."""
    predictions = {
        "form": form_playoff_picks(spark, data_dir),
        "record": top_eight_labels(spark, data_dir),
    }
    label_exprs = ("playoff = 'Y'", "predicted_playoff = 'Y'")
    return (
        union_with_source_label(predictions, "picker")
        .filter("playoff IS NOT NULL")
        .groupBy("picker", "season")
        .agg(
            *metrics.confusion_counts(*label_exprs),
            *metrics.pick_measures(*label_exprs),
        )
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-league confusion matrix for the team-record baseline's playoff predictions."""
    predictions = top_eight_labels(spark, data_dir).filter("playoff IS NOT NULL")
    return metrics.build_confusion_matrix(
        predictions, ["lgid"], "playoff", "predicted_playoff"
    )


def _actual_playoff_flag() -> Column:
    return expr("if(playoff IN ('Y', 'N'), playoff, NULL) AS playoff")


def _home_win_probability(host: Column, visitor: Column) -> Column:
    home_ratio, away_ratio = host[0], visitor[1]
    return coalesce(try_divide(home_ratio, home_ratio + away_ratio), lit(0.5))
