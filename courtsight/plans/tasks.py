"""The four prediction tasks and their candidate models."""

from __future__ import annotations

from dataclasses import replace

from courtsight.features.players import PLAYER_LAGS
from courtsight.features.series import side_columns
from courtsight.features.teams import TEAM_LAGS
from courtsight.ml.examples import Task
from courtsight.ml.families import FAMILIES, REGRESSORS
from courtsight.ml.search import Pair
from courtsight.sources.schemas import SERIES_KEY, STINT_KEY, TEAM_KEY

EFFICIENCY = Task("eff", "eff", PLAYER_LAGS.columns, STINT_KEY)
DEFENSE = Task("dpr", "dpr", (*PLAYER_LAGS.columns, "predicted_eff"), STINT_KEY)
PLAYOFF = Task(
    "playoff", "playoff", (*TEAM_LAGS.columns, "predicted_team_score"), TEAM_KEY
)
MATCHUP = Task("matchup", "team1_share", side_columns(PLAYOFF.features), SERIES_KEY)
TASKS = (EFFICIENCY, DEFENSE, MATCHUP, PLAYOFF)

# Playoff task without a player model: uses the roster's previous form instead of its predicted score.
PLAYOFF_BY_FORM = replace(
    PLAYOFF, name="playoff_form", features=(*TEAM_LAGS.columns, "form_score")
)

# The model used downstream for each task unless another is specified.
DEFAULT_MODELS = {
    EFFICIENCY.name: Pair("forest", "robust"),
    DEFENSE.name: Pair("forest", "robust"),
    MATCHUP.name: Pair("forest", "robust"),
    PLAYOFF.name: Pair("lasso", "None"),
}

# The model families evaluated for each task in a full comparison.
TASK_FAMILIES = {
    EFFICIENCY.name: tuple(REGRESSORS),
    DEFENSE.name: tuple(REGRESSORS),
    MATCHUP.name: tuple(REGRESSORS),
    PLAYOFF.name: tuple(FAMILIES),
}
