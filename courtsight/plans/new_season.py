"""Jobs that score the actual rosters of an upcoming season with stored models.

Roster rows are appended to the player, team and coach history to compute their lag features.
Stored models are never overwritten. A model missing from the output directory is trained first,
using the stored upstream model it depends on.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courtsight.features import players, teams
from courtsight.features.players import PLAYER_LAGS, STINT_ID_COLUMNS
from courtsight.ml.search import DEFAULT_SEED
from courtsight.operators.panel import union_by_name
from courtsight.plans.forecast_run import ForecastRun, ModelChoice
from courtsight.plans.inputs import read_biographies
from courtsight.plans.standings import playoff_standings, wins_standings
from courtsight.plans.tasks import DEFENSE, EFFICIENCY, MATCHUP, PLAYOFF
from courtsight.runtime import materialize, run_concurrently, stage
from courtsight.sources.schemas import ROSTER_TABLES, TEAM_KEY
from courtsight.sources.tables import validate_tables, read_table

SCORING_TABLES = ("players", *ROSTER_TABLES, *ROSTER_TABLES.values())
PLAYERS_TABLE = "new_season/players"
STANDINGS_TABLE = "new_season/standings"
WINS_TABLE = "new_season/wins"


class NewSeasonFeatures:
    """Features for an upcoming season, computed with a single shuffle of the player history."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    @stage
    def careers(self) -> DataFrame:
        """Roster rows with their `lags`, plus history pruned to the columns team aggregates need."""
        bios = read_biographies(self._spark, self._data_dir)
        lagged = players.build_roster_history(
            bios, *map(self._read, ("players_teams", "roster_players"))
        )
        lags_expr = (
            f"if(on_roster, struct({', '.join(PLAYER_LAGS.columns)}), NULL) AS lags"
        )
        projected = lagged.selectExpr(
            *STINT_ID_COLUMNS, "on_roster", "eff", "eff_lag_1", lags_expr
        )
        return materialize(projected, "careers")

    @property
    def roster(self) -> DataFrame:
        """Roster rows for valid players, with their lag features."""
        return self.careers.filter("on_roster").select(*STINT_ID_COLUMNS, "lags.*")

    def entrants(self, scored_roster: DataFrame) -> DataFrame:
        """Return the season's teams with lag features and their roster's mean `predicted_eff`."""
        roster_teams = self._read("roster_teams")
        past_seasons = self._read("teams").join(
            roster_teams.select("tmid").distinct(), "tmid", "left_semi"
        )
        history = teams.build_team_features(
            past_seasons, self.careers.filter("NOT on_roster")
        )
        lagged = teams.build_roster_team_features(roster_teams, history)
        return materialize(teams.add_predicted_score(lagged, scored_roster), "entrants")

    def with_coaches(self, team_features: DataFrame) -> DataFrame:
        """Add each team's last coach of the season as `coachid`."""
        join_keys = list(TEAM_KEY)
        coaches = union_by_name(map(self._read, ("coaches", "roster_coaches")))
        last_coaches = teams.get_last_coaches(
            coaches.join(team_features.select(*join_keys), join_keys, "left_semi")
        )
        return team_features.join(
            last_coaches.select(*join_keys, "coachid"), join_keys, "left"
        )

    def _read(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)


def score_new_season(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    choice: ModelChoice = ModelChoice(),
) -> DataFrame:
    """Rank an upcoming season's teams by their actual rosters. This is the scoring entry point.

    Also writes the predicted efficiency and defense rating for each roster row. Other seasons are
    preserved in both output tables.
    """
    validate_tables(spark, data_dir, SCORING_TABLES)
    run = ForecastRun(
        spark, data_dir, output_dir, seed, choice, stacked=True, scoring=True
    )
    new_season = NewSeasonFeatures(spark, data_dir)
    loaders = [partial(run.model, task) for task in (EFFICIENCY, DEFENSE, PLAYOFF)]
    roster, eff_model, defense_model, playoff_model = run_concurrently(
        spark, [lambda: new_season.roster, *loaders]
    )

    roster = defense_model.score(
        eff_model.score(roster, "predicted_eff"), "predicted_dpr"
    )
    roster = roster.select(*STINT_ID_COLUMNS, "predicted_eff", "predicted_dpr")
    roster = run.outputs.replace_periods(PLAYERS_TABLE, roster)

    ranked = playoff_standings(
        new_season.with_coaches(new_season.entrants(roster)), playoff_model
    )
    metric_cols = ("n_players", "predicted_team_score", "playoff_score", "standing")
    standings = ranked.select(*teams.TEAM_IDS, "tmname", *metric_cols, "coachid")
    return run.outputs.replace_periods(STANDINGS_TABLE, standings).drop("coachid")


def new_season_wins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    choice: ModelChoice = ModelChoice(),
) -> DataFrame:
    """Predict an upcoming season's playoff teams from the expected wins of their actual rosters.

    This provides an alternative forecast to `score_new_season`.
    """
    validate_tables(spark, data_dir, SCORING_TABLES)
    run = ForecastRun(spark, data_dir, output_dir, seed, choice, scoring=True)
    new_season = NewSeasonFeatures(spark, data_dir)
    loaders = [partial(run.model, task) for task in (EFFICIENCY, MATCHUP)]
    roster, eff_model, matchup_model = run_concurrently(
        spark, [lambda: new_season.roster, *loaders]
    )
    team_features = new_season.entrants(eff_model.score(roster, "predicted_eff"))
    return run.outputs.replace_periods(
        WINS_TABLE, wins_standings(team_features, matchup_model, "tmname")
    )
