"""Team metrics, player and coach aggregates, and lag features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from courtsight.functions import basketball
from courtsight.functions.arithmetic import stable_mean
from courtsight.operators.lags import (
    LagSpec,
    add_lags,
    add_lags_as_of,
    build_next_period_rows,
)
from courtsight.operators.panel import (
    append_future,
    deduplicate_by_key,
    get_first_non_null,
)
from courtsight.sources.schemas import TEAM_KEY

# Team metrics to lag, mapped to the fill value used when there is no earlier season.
TEAM_FILL_VALUES = {
    "team_score": -1.0,
    "defense": -1.0,
    "offense": -1.0,
    "games_ratio": -1.0,
    "home_ratio": -1.0,
    "away_ratio": -1.0,
    "conf_ratio": -1.0,
    "progress": -1.0,
    "playoff": 0.5,
}
TEAM_LAGS = LagSpec("tmid", TEAM_FILL_VALUES, depth=3)
TEAM_IDS = (*TEAM_KEY, "lgid")
TEAM_DETAIL_COLUMNS = ("franchid", "confid", "tmname")

# Maximum coach score, corresponding to a 100% win rate.
TOP_COACH_SCORE = 10


def compute_team_metrics(teams: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per team-season with ratios, offense, defense, progress and `playoff` label."""
    metrics = {
        **basketball.team_ratios(),
        "offense": basketball.team_offense(),
        "defense": basketball.team_defense(),
        "progress": basketball.playoff_progress(),
        "playoff": basketball.flag_to_label("playoff"),
    }
    metrics_df = teams.withColumns(metrics).select(*TEAM_IDS, *extra_cols, *metrics)
    return deduplicate_by_key(metrics_df, TEAM_KEY)


def get_last_coaches(coaches: DataFrame) -> DataFrame:
    """Return the last coach's record per team-season, filling nulls from earlier coaches."""
    ratios_df = coaches.withColumns(basketball.coach_ratios())
    return get_first_non_null(
        ratios_df, TEAM_KEY, [-col("stint").cast("long"), col("coachid")]
    )


def add_coach_score(teams: DataFrame, coaches: DataFrame) -> DataFrame:
    """Add `coach_score`, the last coach's win ratio on a scale of 0 to `TOP_COACH_SCORE`."""
    score = (TOP_COACH_SCORE * col("wl_ratio")).alias("coach_score")
    return teams.join(
        get_last_coaches(coaches).select(*TEAM_KEY, score), list(TEAM_KEY), "left"
    )


def aggregate_players(players: DataFrame, count: str, **mean_cols: str) -> DataFrame:
    """Aggregate players by team-season into a row `count` and unweighted means of `mean_cols`."""
    mean_exprs = [stable_mean(column).alias(name) for name, column in mean_cols.items()]
    return players.groupBy(*TEAM_KEY).agg(F.count("*").alias(count), *mean_exprs)


def add_player_aggregates(
    teams: DataFrame, players: DataFrame, count: str, **mean_cols: str
) -> DataFrame:
    """Left join `aggregate_players` onto team-seasons; unmatched rows get count 0 and null means.

    Players are aggregated before the join, so even a heavily skewed team contributes only one row.
    """
    aggregated_df = aggregate_players(players, count, **mean_cols)
    return teams.join(aggregated_df, list(TEAM_KEY), "left").fillna({count: 0})


def add_player_scores(teams: DataFrame, players: DataFrame) -> DataFrame:
    """Add mean player efficiency for the current (`team_score`) and prior (`form_score`) stint."""
    return add_player_aggregates(
        teams, players, "n_stints", team_score="eff", form_score="eff_lag_1"
    )


def add_predicted_score(teams: DataFrame, players: DataFrame) -> DataFrame:
    """Add `n_players` and their mean predicted efficiency, `predicted_team_score`."""
    return add_player_aggregates(
        teams, players, "n_players", predicted_team_score="predicted_eff"
    )


def build_team_features(teams: DataFrame, players: DataFrame) -> DataFrame:
    """Build the team training table from raw teams and the player training table."""
    scored_df = add_player_scores(
        compute_team_metrics(teams, *TEAM_DETAIL_COLUMNS), players
    )
    return add_lags(scored_df, TEAM_LAGS, sized_by=teams)


def next_team_seasons(features: DataFrame) -> DataFrame:
    """Build a next-season row per team, keeping its latest name and using `tmid` as `franchid`."""
    next_season_df = build_next_period_rows(
        features, TEAM_LAGS, carried=["lgid", "confid", "tmname"]
    )
    return next_season_df.withColumn("franchid", col("tmid"))


def with_next_team_seasons(features: DataFrame, *, active_only: bool) -> DataFrame:
    """Append `next_team_seasons` rows to the historical features. See `append_future`."""
    return append_future(features, next_team_seasons, active_only=active_only)


def build_roster_team_features(
    roster_teams: DataFrame, features: DataFrame
) -> DataFrame:
    """Return an upcoming season's distinct teams with lag features from their earlier seasons."""
    distinct_teams = roster_teams.select(*TEAM_IDS, "tmname").distinct()
    return add_lags_as_of(distinct_teams, features, TEAM_LAGS)
