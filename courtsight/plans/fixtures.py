"""Expected wins over the actual schedule, from supplied or model-predicted game scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from courtsight.features.series import SIDES, join_side_features
from courtsight.ml.search import DEFAULT_SEED
from courtsight.plans.forecast_run import ForecastRun, ModelChoice
from courtsight.plans.new_season import NewSeasonFeatures
from courtsight.plans.standings import fixture_standings
from courtsight.plans.tasks import EFFICIENCY, MATCHUP, PLAYOFF
from courtsight.runtime import materialize, run_concurrently
from courtsight.sources.schemas import TEAM_KEY
from courtsight.sources.tables import validate_tables, read_table

FIXTURE_TABLES = (
    "players",
    "players_teams",
    "teams",
    "roster_players",
    "roster_teams",
    "fixtures",
)
SCORED_GAMES_TABLE = "fixtures/games"
FIXTURE_WINS_TABLE = "fixtures/wins"

_GAME_COLUMNS = ("fixture_id", "season", "lgid", *SIDES)


def fixture_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected wins and playoff predictions from the schedule's win probabilities."""
    return fixture_standings(
        read_table(spark, data_dir, "fixtures").distinct(), "p_team1"
    )


def forecast_fixtures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    choice: ModelChoice = ModelChoice(),
) -> DataFrame:
    """Score all scheduled games with the stored matchup model and write the expected wins.

    Team features come from the played season if available, otherwise from the roster. A game is
    scored only if its teams differ and both have a predicted team score. Models are trained only
    if they are missing.
    """
    validate_tables(spark, data_dir, FIXTURE_TABLES)
    run = ForecastRun(spark, data_dir, output_dir, seed, choice, scoring=True)
    new_season = NewSeasonFeatures(spark, data_dir)

    def build_roster_teams() -> DataFrame:
        return new_season.entrants(
            run.model(EFFICIENCY).score(new_season.roster, "predicted_eff")
        )

    matchup_model, team_seasons, upcoming = run_concurrently(
        spark,
        [lambda: run.model(MATCHUP), lambda: run.team_seasons, build_roster_teams],
    )
    history = team_seasons.filter("NOT is_future")
    history, upcoming = (
        df.select(*TEAM_KEY, *PLAYOFF.features) for df in (history, upcoming)
    )
    team_features = materialize(
        history.union(upcoming.join(history, list(TEAM_KEY), "left_anti")), "sides"
    )

    games = read_table(spark, data_dir, "fixtures").select(*_GAME_COLUMNS).distinct()
    scored = matchup_model.score(
        join_side_features(games, team_features, PLAYOFF.features, "left"), "share"
    )
    scored = scored.withColumn(
        "is_scored", expr("share IS NOT NULL AND team1 <> team2")
    )
    scored = scored.selectExpr(
        *_GAME_COLUMNS,
        "is_scored",
        *[f"predicted_team_score_{side} AS {side}_score" for side in SIDES],
        "if(is_scored, share, NULL) AS predicted_share",
    )
    scored = run.outputs.write(SCORED_GAMES_TABLE, scored)
    run.outputs.write(FIXTURE_WINS_TABLE, fixture_standings(scored, "predicted_share"))
    return scored
