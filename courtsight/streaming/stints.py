"""Streaming jobs that update team scores and player form as player stints arrive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from courtsight.features.players import PLAYER_LAGS, compute_stint_metrics
from courtsight.operators.lags import lag_name
from courtsight.plans.inputs import read_biographies
from courtsight.sources.outputs import Outputs
from courtsight.sources.schemas import STINT_KEY, TEAM_KEY
from courtsight.sources.tables import stream_table
from courtsight.streaming.runner import StreamSpec, LiveTable, Pace, run_streams
from courtsight.streaming.team_means import TeamMeanSpec, maintain_team_means

REAL_PLAYERS_TABLE = "live/real_players"
COUNTED_STINTS = LiveTable("live/counted_stints", STINT_KEY)
TEAM_SCORES = LiveTable("live/team_scores", TEAM_KEY)
PLAYER_FORM = LiveTable("live/player_form", ["playerid"])

# Number of state shards that players are hashed into. Changing it invalidates checkpoints.
FORM_SHARDS = 4096

_DEPTH = PLAYER_LAGS.depth
_CAREER_ORDER = list(PLAYER_LAGS.order)
_EFF_LAGS = [lag_name("eff", offset) for offset in range(1, _DEPTH + 1)]
_STINT_SCHEMA = pa.schema(
    zip(
        [*STINT_KEY, "eff"],
        [pa.string(), pa.int32(), pa.int32(), pa.string(), pa.float64()],
    )
)
_FORM_SCHEMA = (
    "playerid string, last_season int, last_stint int, last_tmid string, "
    + ", ".join(f"{name} double" for name in _EFF_LAGS)
)


def stream_team_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the mean player efficiency per team-season over deduplicated stints.

    Only valid players are included, based on a snapshot taken when the stream first starts.
    """
    outputs = Outputs(spark, output_dir)
    if not outputs.exists(REAL_PLAYERS_TABLE):
        outputs.write(
            REAL_PLAYERS_TABLE, read_biographies(spark, data_dir).select("playerid")
        )
    spec = TeamMeanSpec(COUNTED_STINTS, TEAM_SCORES, "n_stints", "team_score", "eff")
    stints_df = _read_stint_stream(spark, data_dir, pace)
    return maintain_team_means(
        stints_df, outputs.read(REAL_PLAYERS_TABLE), spec, outputs, pace
    )


def stream_player_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each player's latest team and last seven efficiency values."""
    form_df = track_latest_form(_read_stint_stream(spark, data_dir, pace))
    return run_streams(
        Outputs(spark, output_dir), pace, StreamSpec(PLAYER_FORM, form_df)
    )


def track_latest_form(stints_df: DataFrame) -> DataFrame:
    """Emit an updated row whenever a player's latest stints in the stream change.

    State holds only those stints and is unaffected by arrival order or duplicates. Each task
    keeps only its latest stints per player before the shuffle, which limits skew from hot keys.
    Python call overhead far exceeds the work per player, so players are updated one shard at a time.
    """
    latest_df = stints_df.fillna(0.0, "eff").mapInPandas(
        _latest_in_batches, stints_df.schema
    )
    sharded_df = latest_df.withColumn(
        "shard", pmod(xxhash64("playerid"), lit(FORM_SHARDS))
    )
    return sharded_df.groupBy("shard").applyInPandasWithState(
        _update_form_state,
        _FORM_SCHEMA,
        "stints binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _read_stint_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    stints_df = compute_stint_metrics(
        stream_table(spark, data_dir, "players_teams", pace.files_per_batch)
    )
    return stints_df.select(*STINT_KEY, "eff")


def _latest_in_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pdf.drop_duplicates().sort_values(_CAREER_ORDER).groupby("playerid").tail(
            _DEPTH
        )


def _update_form_state(
    _shard: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    def add_is_new_flag(stints: pa.Table, is_new: bool) -> pa.Table:
        return stints.append_column("is_new", pa.repeat(is_new, len(stints)))

    state_tables = (
        [add_is_new_flag(pa.ipc.open_stream(state.get[0]).read_all(), False)]
        if state.exists
        else []
    )
    for pdf in batches:
        columns = [
            pa.array(pdf[f.name].to_numpy(), f.type, from_pandas=True)
            for f in _STINT_SCHEMA
        ]
        incoming_stints = add_is_new_flag(pa.table(columns, schema=_STINT_SCHEMA), True)
        state_tables = [
            _get_latest_stints(pa.concat_tables([*state_tables, incoming_stints]))
        ]
    (latest_stints,) = state_tables
    if len(updates_pdf := _build_form_updates(latest_stints)):
        state.update((_serialize_stints(latest_stints.select(_STINT_SCHEMA.names)),))
        yield updates_pdf


def _get_latest_stints(stints: pa.Table) -> pa.Table:
    """Return each player's latest distinct stints. `is_new` is false for those already in state."""
    deduped = stints.group_by(_STINT_SCHEMA.names, use_threads=False).aggregate(
        [("is_new", "all")]
    )
    sorted_stints = deduped.sort_by(
        [(name, "descending") for name in _STINT_SCHEMA.names]
    )
    _, ranks = _places(sorted_stints)
    return sorted_stints.filter(ranks < _DEPTH).rename_columns({"is_new_all": "is_new"})


def _places(sorted_stints: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each stint's player index and its zero-based rank within that player's stints."""
    player_idx = (
        sorted_stints["playerid"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    return player_idx, np.arange(len(player_idx)) - np.searchsorted(
        player_idx, player_idx
    )


def _build_form_updates(latest_stints: pa.Table) -> pd.DataFrame:
    """Build one form row for each player whose latest stints include a new one."""
    player_idx, ranks = _places(latest_stints)
    group_starts = np.flatnonzero(ranks == 0)
    changed_idx = np.unique(player_idx[latest_stints["is_new"].to_numpy()])
    lags = np.zeros((_DEPTH, len(group_starts)))
    lags[ranks, player_idx] = latest_stints["eff"].to_numpy()
    latest_keys = (
        column.to_numpy()
        for column in latest_stints.select(STINT_KEY).take(group_starts[changed_idx])
    )
    names = ["playerid", *(f"last_{name}" for name in _CAREER_ORDER), *_EFF_LAGS]
    return pd.DataFrame(dict(zip(names, [*latest_keys, *lags[:, changed_idx]])))


def _serialize_stints(stints: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, stints.schema, options=options) as writer:
        writer.write_table(stints)
    return sink.getvalue().to_pybytes()
