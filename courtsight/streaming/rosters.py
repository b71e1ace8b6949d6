"""Streaming jobs that update the new season's roster and predicted team scores from signings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, struct

from courtsight.features.players import (
    PLAYER_LAGS,
    STINT_ID_COLUMNS,
    next_player_seasons,
)
from courtsight.ml.forecaster import Forecaster
from courtsight.ml.linear import ridge
from courtsight.ml.moments import SeasonMoments
from courtsight.ml.scaling import Scaling
from courtsight.ml.store import ModelKey, ModelStore, StoredModel
from courtsight.plans.inputs import read_biographies, read_player_features
from courtsight.plans.tasks import EFFICIENCY
from courtsight.runtime import materialize
from courtsight.sources.outputs import Outputs
from courtsight.sources.roster_files import (
    select_rejected_lines,
    select_valid_lines,
    roster_lines,
)
from courtsight.sources.schemas import STINT_KEY, TEAM_KEY
from courtsight.sources.tables import stream_table
from courtsight.streaming.runner import StreamSpec, LiveTable, Pace, run_streams
from courtsight.streaming.team_means import TeamMeanSpec, maintain_team_means

LINE_KEY = ("file_id", "line_no")
ROSTER = LiveTable("live/roster", STINT_KEY)
QUARANTINE = LiveTable("live/rejected_roster_lines", LINE_KEY)
PLAYER_PREDICTIONS_TABLE = "live/player_outlooks"
SCORED_ENTRIES = LiveTable("live/scored_entries", STINT_KEY)
PREDICTED_SCORES = LiveTable("live/predicted_team_scores", TEAM_KEY)
SCORING_MODEL = ModelKey("live_eff", EFFICIENCY.label, "ridge", "None")

_PRECEDENCE_COLUMNS = ("received_at", *LINE_KEY)


def stream_roster_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert incoming roster files, keeping the latest entry by `received_at`, not arrival order.

    The roster is seeded with signed players, which any matching file entry overrides. The state
    store holds the latest record per key. Each invalid line is recorded once in a quarantine table.
    """
    lines_df = roster_lines(
        stream_table(spark, data_dir, "roster_files", pace.files_per_batch)
    )
    signings_df = stream_table(spark, data_dir, "roster_players")
    entries_df = select_valid_lines(lines_df).unionByName(
        signings_df, allowMissingColumns=True
    )
    latest_df = entries_df.groupBy(*STINT_KEY).agg(
        F.max(struct(*_PRECEDENCE_COLUMNS, "lgid")).alias("winner"),
        every(col("file_id").isNotNull()).alias("is_new"),
    )
    roster_df = latest_df.select("*", "winner.*").select(
        *STINT_ID_COLUMNS, *LINE_KEY, "is_new"
    )
    streams = StreamSpec(QUARANTINE, select_rejected_lines(lines_df)), StreamSpec(
        ROSTER, roster_df
    )
    return run_streams(Outputs(spark, output_dir), pace, *streams)


def stream_roster_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Deduplicate and score incoming roster entries, and update each team's predicted score."""
    outputs = Outputs(spark, output_dir)
    if not outputs.exists(PLAYER_PREDICTIONS_TABLE):
        outputs.write(
            PLAYER_PREDICTIONS_TABLE,
            _predict_player_efficiency(spark, data_dir, ModelStore(outputs)),
        )
    entries_df = stream_table(spark, data_dir, "roster_players", pace.files_per_batch)
    deduped_df = entries_df.dropDuplicates(list(STINT_KEY))
    metric_cols = ("n_players", "predicted_team_score", "predicted_eff")
    spec = TeamMeanSpec(SCORED_ENTRIES, PREDICTED_SCORES, *metric_cols)
    return maintain_team_means(
        deduped_df, outputs.read(PLAYER_PREDICTIONS_TABLE), spec, outputs, pace
    )


def _predict_player_efficiency(
    spark: SparkSession, data_dir: str, store: ModelStore
) -> DataFrame:
    """Predict each valid player's efficiency with the stored model, fitting it first if missing.

    The model and history do not change while streaming, so predictions are precomputed and
    the stream joins a single value instead of 35 lag features.
    """
    history_df = materialize(read_player_features(spark, data_dir), "features")
    if store.find(SCORING_MODEL) is None:
        train_moments, _ = SeasonMoments(EFFICIENCY, history_df).split()
        model = Forecaster(
            Scaling.of("None", EFFICIENCY.features), ridge(train_moments, alpha=1.0)
        )
        store.save(SCORING_MODEL, StoredModel(model))
    players_df = read_biographies(spark, data_dir)
    lags_df = players_df.join(next_player_seasons(history_df), "playerid", "left")
    features_df = lags_df.fillna(0.0, list(PLAYER_LAGS.columns))
    predictions_df = store.load(SCORING_MODEL).score(features_df, "predicted_eff")
    return predictions_df.select("playerid", "predicted_eff")
