"""Pipeline stages from raw history to playoff forecasts, each computed at most once per run.

    players -> efficiency model -> player forecasts -> defense model
                                          |
    teams  ------------------------> team seasons -> playoff model -> standings
                                          |
    series ------------------------>  matchups    -> matchup model -> expected wins -> backtest

Reused stages are written to storage, so executor loss never triggers recomputation of earlier stages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from courtsight.features import players, series, teams
from courtsight.functions.basketball import PLAYOFF_PLACES, to_flag
from courtsight.ml.examples import Examples, Task
from courtsight.ml.families import ParamGrids, Hyperparams, build_param_grid
from courtsight.ml.forecaster import Forecaster
from courtsight.ml.search import (
    DEFAULT_SEED,
    Pair,
    SearchSpace,
    build_results_table,
    train_missing,
)
from courtsight.ml.store import ModelKey, ModelStore, StoredModel
from courtsight.operators.metrics import confusion_counts, pick_measures
from courtsight.operators.panel import is_complete, latest_period
from courtsight.operators.ranking import add_rank
from courtsight.plans import tasks
from courtsight.plans.inputs import read_biographies
from courtsight.plans.standings import (
    pick_playoff_teams,
    playoff_standings,
    wins_standings,
)
from courtsight.runtime import materialize, once, run_concurrently, stage
from courtsight.sources.outputs import Outputs
from courtsight.sources.schemas import LEAGUE_SEASON
from courtsight.sources.tables import InputError, read_table


class ModelMismatchError(InputError):
    """Raised when a stored model was stacked on a different efficiency model than the current one."""


@dataclass(frozen=True)
class ModelChoice:
    """Configuration of which models to train and which to forecast with, keyed by task name.

    A task without `candidates` trains only its `preferred` model/scaler pair. `grids` overrides a
    model family's default parameter grid; lasso uses a fixed penalty unless tuning is requested.
    `forests` sets each task's random forest `trees`, `depth` (None for no limit) and `leaf`.
    """

    preferred: Mapping[str, Pair] = field(default_factory=dict)
    candidates: Mapping[str, Sequence[Pair]] = field(default_factory=dict)
    grids: ParamGrids = field(default_factory=dict)
    forests: Mapping[str, Hyperparams] = field(default_factory=dict)

    def grids_of(self, task: Task) -> ParamGrids:
        """Return the parameter grid overrides for a task."""
        forest_grid = (
            {"forest": [self.forests[task.name]]} if task.name in self.forests else {}
        )
        return {"lasso": build_param_grid(alpha=[0.1]), **self.grids, **forest_grid}

    def covers(self, task: Task) -> bool:
        """Return whether a preferred model or candidates are explicitly configured for a task."""
        return task.name in self.preferred or task.name in self.candidates

    def trained(self, task: Task) -> Sequence[Pair]:
        """Return the model/scaler pairs to train for a task."""
        return self.candidates.get(task.name) or [self._named(task)]

    def used(self, task: Task) -> Pair:
        """Return the preferred (or default) pair if it is a candidate, else the first candidate."""
        candidates = self.trained(task)
        return self._named(task) if self._named(task) in candidates else candidates[0]

    def _named(self, task: Task) -> Pair:
        return self.preferred.get(task.name, tasks.DEFAULT_MODELS[task.name])


class ForecastRun:
    """A single pipeline run. Accessing a stage lazily computes it and its dependencies.

    The defense stages require `stacked`, which reads all stint columns to find complete records
    and stores the efficiency forecast with its features. `annotate` adds award counts and coach
    scores to the output tables; they are not used as model features.

    A `scoring` run reuses stored models, trains only the missing ones, and does not overwrite the
    tables written by training.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        seed: int = DEFAULT_SEED,
        choice: ModelChoice = ModelChoice(),
        *,
        stacked: bool = False,
        annotate: bool = False,
        scoring: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.seed = seed
        self.choice = choice
        self.stacked = stacked
        self.annotate = annotate
        self.scoring = scoring
        self.outputs = Outputs(spark, output_dir)
        self.store = ModelStore(self.outputs)

    def compare(
        self, task: Task, pairs: Sequence[Pair], search_space: SearchSpace
    ) -> dict[Pair, StoredModel]:
        """Return a stored model for each model/scaler pair, training any that are missing."""
        pick_fn = pick_playoff_teams if task == tasks.PLAYOFF else None
        examples = self.examples(task)
        return train_missing(
            examples, pairs, self.store, search_space, pick_fn, self._foundation(task)
        )

    def examples(self, task: Task) -> Examples:
        """Return the labelled examples for one of the four tasks."""
        stages = {
            tasks.EFFICIENCY: lambda: self.efficiency_examples,
            tasks.DEFENSE: lambda: self.defense_examples,
            tasks.PLAYOFF: lambda: self.playoff_examples,
            tasks.MATCHUP: lambda: self.matchup_examples,
        }
        return stages[task]()

    def model(self, task: Task) -> Forecaster:
        """Return the forecaster selected for a task."""
        return self.trained(task).forecaster

    @once
    def trained(self, task: Task) -> StoredModel:
        """Train a task's configured models, write their results and promote the selected model."""
        if self.scoring and (stored_model := self._stored(task)):
            return stored_model
        search_space = SearchSpace(self.choice.grids_of(task), seed=self.seed)
        models = self.compare(task, self.choice.trained(task), search_space)
        self.outputs.write(
            f"results/{task.name}", build_results_table(self.spark, models)
        )
        selected_model = models[self.choice.used(task)]
        is_run_override = self.scoring and any(
            map(self.choice.covers, (task, tasks.EFFICIENCY))
        )
        if not is_run_override:
            self.store.hand_on(task.name, selected_model)
        return selected_model

    @stage
    def player_table(self) -> DataFrame:
        """Player features; `is_complete` flags stints whose raw record has no missing values."""
        stints = self._read("players_teams")
        stints = stints.withColumn("is_complete", is_complete(stints.columns))
        bios = read_biographies(self.spark, self.data_dir, awards=self.annotate)
        features = players.player_features(bios, stints, "is_complete")
        if not self.stacked:
            features = features.drop("is_complete")
        return self._keep("features/players", features)

    @stage
    def team_table(self) -> DataFrame:
        """Team features for all played seasons."""
        features = teams.build_team_features(self._read("teams"), self.player_table)
        if self.annotate:
            features = teams.add_coach_score(features, self._read("coaches"))
        return self._keep("features/teams", features)

    @stage
    def efficiency_examples(self) -> Examples:
        """Stints with an efficiency label."""
        return Examples.of(tasks.EFFICIENCY, self.player_table, stored=True)

    @stage
    def efficiency_forecast(self) -> DataFrame:
        """All stints plus each active player's next season, scored with `predicted_eff`."""
        features = players.with_next_player_seasons(self.player_table, active_only=True)
        scored = self.model(tasks.EFFICIENCY).score(features, "predicted_eff")
        if not self.stacked:
            scored = scored.select(
                *players.STINT_ID_COLUMNS, "is_future", "eff", "predicted_eff"
            )
        return self._keep("forecasts/efficiency", scored)

    @stage
    def defense_examples(self) -> Examples:
        """Stints with no missing values, with predicted efficiency as an additional feature."""
        if not self.stacked:
            raise ValueError("the defense model needs a run with stacked=True")
        is_complete_record = col("is_complete") & is_complete(
            ["birthyear", *players.PLAYER_METRICS]
        )
        return Examples.of(
            tasks.DEFENSE,
            self.efficiency_forecast.filter(is_complete_record),
            stored=True,
        )

    @stage
    def defense_forecast(self) -> DataFrame:
        """The efficiency forecast rows, scored with `predicted_dpr`."""
        scored = self.model(tasks.DEFENSE).score(
            self.efficiency_forecast, "predicted_dpr"
        )
        columns = (
            *players.STINT_ID_COLUMNS,
            "is_future",
            "dpr",
            "predicted_eff",
            "predicted_dpr",
        )
        return self.outputs.write(
            "forecasts/defense", scored.select(*columns), plain=True
        )

    @stage
    def team_seasons(self) -> DataFrame:
        """All team-seasons plus each active team's next season, with the predicted roster score."""
        history, forecast = run_concurrently(
            self.spark, [lambda: self.team_table, lambda: self.efficiency_forecast]
        )
        features = teams.with_next_team_seasons(history, active_only=True)
        return materialize(
            teams.add_predicted_score(features, forecast), "team-seasons"
        )

    @stage
    def playoff_examples(self) -> Examples:
        """Team-seasons with a playoff label and a predicted score."""
        return Examples.of(tasks.PLAYOFF, self.team_seasons, stored=True)

    @stage
    def playoff_forecast(self) -> DataFrame:
        """Next-season standings per league; the output table also includes all played seasons."""
        model = self.model(tasks.PLAYOFF)
        ranked = playoff_standings(self.team_seasons.filter("is_future"), model)
        history = self.team_seasons.filter("NOT is_future")
        all_seasons = history.unionByName(ranked, allowMissingColumns=True)
        return self.outputs.write("forecasts/playoffs", all_seasons).filter("is_future")

    @stage
    def matchup_examples(self) -> Examples:
        """Playoff series with randomly assigned sides, joined to both teams' features."""
        fixtures = series.randomize_series_sides(self._read("series_post"), self.seed)
        history = self.team_seasons.filter("NOT is_future")
        matchups = series.join_side_features(fixtures, history, tasks.PLAYOFF.features)
        stored_matchups = self._keep("features/matchups", matchups)
        return Examples.of(tasks.MATCHUP, stored_matchups, stored=True)

    @stage
    def wins_forecast(self) -> DataFrame:
        """Each team's expected wins within its league, sorted by season and wins descending."""
        flagged = self.team_seasons.withColumn("playoff", to_flag(col("playoff") == 1))
        standings = wins_standings(flagged, self.model(tasks.MATCHUP), "playoff")
        sorted_standings = standings.orderBy(desc("season"), desc("team_wins"), "tmid")
        return self.outputs.write("forecasts/wins", sorted_standings)

    @stage
    def backtest(self) -> DataFrame:
        """Per-league metrics for expected-wins playoff predictions in the latest played season."""
        is_latest_season = col("season") == latest_period(self.team_table)
        labelled = self.wins_forecast.filter(
            is_latest_season & col("playoff").isNotNull()
        )
        ranked = add_rank(labelled, LEAGUE_SEASON, col("team_wins"), "place")
        label_exprs = ("playoff = 'Y'", f"place <= {PLAYOFF_PLACES}")
        metrics = ranked.groupBy(*LEAGUE_SEASON).agg(
            expr("count(*) AS n_teams"),
            expr("count_if(playoff = 'Y') AS n_qualified"),
            *confusion_counts(*label_exprs),
            *pick_measures(*label_exprs),
        )
        return self.outputs.write("backtest", metrics)

    def _stored(self, task: Task) -> StoredModel | None:
        """Load the model configured for this run, defaulting to the one promoted by training."""
        if self.choice.covers(task):
            stored_model = self.store.find(ModelKey.of(task, *self.choice.used(task)))
        else:
            stored_model = self.store.handed_on(task.name)
        if stored_model and stored_model.built_on != self._foundation(task):
            raise ModelMismatchError(
                f"the stored '{task.name}' model learned from another efficiency model than the "
                "one in use; run train_and_forecast to train them together"
            )
        return stored_model

    def _foundation(self, task: Task) -> str:
        """Return the efficiency model's fingerprint if the task is trained on its predictions."""
        return (
            ""
            if task == tasks.EFFICIENCY
            else self.trained(tasks.EFFICIENCY).fingerprint
        )

    def _keep(self, table_name: str, df: DataFrame) -> DataFrame:
        return (
            materialize(df)
            if self.scoring
            else self.outputs.write(table_name, df, plain=True)
        )

    def _read(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table_name)
